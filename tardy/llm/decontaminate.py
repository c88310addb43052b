"""Find and remove benchmark passages with a suffix automaton over the test items.

The items' words form one automaton that accepts every run of words of any item.
Each document streams through it; the longest match that ends at a word tells which
windows of the items end there. A window is ``window`` consecutive item words; a
shorter item is one window as a whole. Every document word in a window is hit.

NULL and wordless texts have no words and no hits, wordless items match nothing.
Repeated items count once; an item without an id still hits, but is not listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.texts import scan_texts

#: Lower-cases A-Z and blanks all ASCII that is neither digit nor letter; other characters belong to words.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))
#: Words of items held in one automaton; more items take further passes over the documents.
AUTOMATON_WORDS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton of the items' words, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for name, text in items:
            if words := text.translate(WORD_BYTES).split():
                coded.append((name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]))
                last = 0
                for word in coded[-1][1]:
                    last = self._extend(last, word)
        self.shortest = min((min(window, len(words)) for _, words in coded), default=0)
        self.windows: list[dict[int, set]] = [{} for _ in self.steps]
        for name, words in coded:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.steps[state][word]
                if i + 1 >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows[at].setdefault(size, set()).add(name)
        # The nearest state with windows along the links, the state itself included.
        self.report = [-1] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.length.__getitem__):
            self.report[state] = state if self.windows[state] else self.report[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` behind state ``last``; the state of the longer run."""
        known = self.steps[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.steps[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, last: int, word: int, target: int) -> int:
        """Part the shorter runs of ``target`` that come from ``last`` off into a state of their own."""
        part = self._state(self.length[last] + 1, dict(self.steps[target]), self.link[target])
        self.link[target] = part
        while last >= 0 and self.steps[last].get(word) == target:
            self.steps[last][word] = part
            last = self.link[last]
        return part

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.steps) - 1

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words are hit, and the names of the items with a window among them."""
        hit, found = np.zeros(len(words), bool), set()
        if not self.shortest or len(words) < self.shortest:
            return hit, found
        find = self.vocabulary.get
        codes = np.fromiter([find(w, -1) for w in words], np.int64, len(words))
        borders = np.flatnonzero(np.diff(np.concatenate(([False], codes >= 0, [False]))))
        for start, end in borders.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                self._follow(codes[start:end].tolist(), hit[start:end], found)
        return hit, found

    def _follow(self, codes: list[int], hit: np.ndarray, found: set) -> None:
        state = longest = 0
        for i, word in enumerate(codes):
            while state and word not in self.steps[state]:
                state = self.link[state]
                longest = self.length[state]
            state = self.steps[state].get(word, 0)
            longest = longest + 1 if state else 0
            at = self.report[state]
            while at > 0:
                for size, names in self.windows[at].items():
                    if size <= longest:
                        hit[i + 1 - size:i + 1] = True
                        found |= names
                at = self.report[self.link[at]]


def item_groups(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The test items in groups of at most ``most_words`` words (or one longer item); at least one group.

    The items are read one partition at a time, and only one group is held.
    """
    group, words = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text is not null").distinct()
    for name, text in items.toLocalIterator():
        size = len(text.translate(WORD_BYTES).split())
        if words and words + size > most_words:
            yield group
            group, words = [], 0
        group.append((name, bytes(text)))
        words += size
    yield group


def shared_groups(benchmark: DataFrame, most_words: int) -> list[Broadcast]:
    """The groups of :func:`item_groups` for the tasks; Spark keeps them in files, not in the driver's memory."""
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(group) for group in item_groups(benchmark, most_words)]


def _marker(items, window: int) -> Callable[[], Callable[[bytes], tuple]]:
    """Scan a text for word count, runs of hit words (start and end in turn) and item names."""
    def make() -> Callable[[bytes], tuple]:
        automaton = ItemAutomaton(items.value, window)

        def scan(text: bytes) -> tuple:
            words = text.translate(WORD_BYTES).split()
            hit, found = automaton.match(words)
            runs = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).tolist() if found else []
            return len(words), runs, sorted(name for name in found if name is not None)
        return scan
    return make


def find_benchmark_words(documents: DataFrame, benchmark: DataFrame, window: int = 10,
                         automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``doc_id, n_words, hit_runs, items`` for every row of ``documents``.

    ``hit_runs`` lists the first and the following word number of every run of hit
    words in turn, ``items`` the ids of the items with a window in the document. With
    more than one group of items the rows of a document are brought together again by
    ``doc_id`` and text, so equal rows then give one row each with the same values.
    """
    return _scan_groups(documents, shared_groups(benchmark, automaton_words), window).drop("text_hash")


def _scan_groups(documents: DataFrame, groups: list[Broadcast], window: int) -> DataFrame:
    """``doc_id, text_hash, n_words, hit_runs, items``, with the hits of all groups in the whole text."""
    found = None
    for items in groups:
        texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        part = scan_texts(texts, _marker(items, window),
                          "n_words bigint, hit_runs array<bigint>, items array<string>")
        found = part if found is None else found.join(
            part.select(*[F.col(c).alias(f"{c}_2") for c in part.columns]).dropDuplicates(["doc_id_2", "text_hash_2"]),
            F.col("doc_id").eqNullSafe(F.col("doc_id_2")) & (F.col("text_hash") == F.col("text_hash_2"))).select(
            "doc_id", "text_hash", "n_words", _merged_runs("hit_runs", "hit_runs_2").alias("hit_runs"),
            F.array_sort(F.array_union("items", "items_2")).alias("items"))
    return found


def _merged_runs(one: str, other: str) -> F.Column:
    """Two lists of runs as one list of runs that do not touch."""
    def words(runs: str) -> F.Column:
        pairs = F.transform(F.sequence(F.lit(0), (F.size(runs) / 2).cast("int") - 1),
                            lambda i: F.sequence(F.col(runs)[2 * i], F.col(runs)[2 * i + 1] - 1))
        return F.when(F.size(runs) > 0, F.flatten(pairs)).otherwise(F.array().cast("array<bigint>"))

    both = F.array_union(words(one), words(other))
    starts = F.filter(both, lambda w: ~F.array_contains(both, w - 1))
    ends = F.transform(F.filter(both, lambda w: ~F.array_contains(both, w + 1)), lambda w: w + 1)
    return F.array_sort(F.concat(starts, ends))


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5,
                              automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``documents`` without the passages that match the benchmark.

    A run of hit words is cut out from the first to the last of its words. A document
    with more than ``most_covered`` of its words hit is removed whole; all others stay,
    unchanged where nothing was hit. All items count together, in however many groups
    they are matched.
    """
    columns, groups = documents.columns, shared_groups(benchmark, automaton_words)
    rows = documents.select(F.col("text").alias("whole"), F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("rest"), "text")
    if len(groups) == 1:
        scanned = scan_texts(rows, _cutter(groups[0], window), "covered double, cleaned string")
    else:
        hits = _scan_groups(documents, groups, window).filter(F.size("hit_runs") > 0).select(
            F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hit_runs").dropDuplicates(["hit_id", "hit_hash"])
        here = F.col("rest.doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_hash"))
        scanned = scan_texts(rows.join(hits, here, "left").drop("hit_id", "hit_hash"), lambda: _without_runs, "covered double, cleaned string", ("hit_runs",))
    return scanned.filter(F.col("covered") <= most_covered).select(
        *[F.coalesce("cleaned", "whole").alias("text") if c == "text" else F.col(f"rest.`{c}`") for c in columns])


def _cutter(items, window: int) -> Callable[[], Callable[[bytes], tuple]]:
    """Scan a text for its share of hit words and, if there are any, the text without them."""
    def make() -> Callable[[bytes], tuple]:
        mark = _marker(items, window)()
        return lambda text: _without_runs(text, mark(text)[1])
    return make


def _without_runs(text: bytes, runs: list[int] | None) -> tuple[float, str | None]:
    """The share of words in ``runs`` and, if there are any, the text without them."""
    if not runs:
        return 0.0, None
    filled = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 0x20
    borders = np.flatnonzero(np.diff(np.concatenate(([False], filled, [False])))).reshape(-1, 2)
    kept, at = [], 0
    for start, end in zip(runs[::2], runs[1::2]):
        kept.append(text[at:borders[start, 0]])
        at = borders[end - 1, 1]
    hit = sum(runs[1::2]) - sum(runs[::2])
    return hit / len(borders), b"".join([*kept, text[at:]]).decode()
