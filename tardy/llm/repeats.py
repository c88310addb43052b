"""Remove every byte that lies in a long string occurring more than once in a corpus.

A string of ``length`` bytes (400) counts as repeated if it starts at two places,
in one document or in two. The texts are parsed at triggers: of the ``SPAN`` rolling
hashes that follow a place, the smallest one marks the phrase the place belongs to.
The choice depends on the next ``length`` bytes alone, so equal strings always meet
at the same phrase, and consecutive places share one phrase.

* A phrase start that occurs once rules out all its places.
* Places whose whole surroundings occur again, as inside copies, are repeated together.
* What is left, the borders of copied passages, forms the dictionary: the distinct
  surroundings of each phrase. Two suffix arrays put equal ones side by side: one orders
  what follows the triggers, the other what precedes them, read backwards.

Phrases overlap by ``length`` bytes, so every string lies whole in the surroundings of its
phrase. Suffixes that agree in ``length`` bytes are repeats in any order, which is why the
suffix arrays stop there and need no other one over the sequence of phrases. The places
ruled in together match in two 64-bit polynomial fingerprints, and so do the strings of a
phrase with more than ``PHRASE_EXCERPTS`` surroundings, which are counted as single rows.

NULL and short texts lose nothing. Equal rows are documents of their own and hence
repeats of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.key_filter import flag_listed, key_filter
from tardy.session import scratch_path

#: Places that may share a phrase, and the bytes under one rolling hash.
SPAN, GRAM = 256, 16
#: Bytes hashed at once.
PART = 1 << 20
#: Excerpts of one phrase that are compared in one piece; the places of others are compared as single rows.
PHRASE_EXCERPTS = 4_000

_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 24) - 1)


class RollingHash:
    """Fingerprints of any part of a byte string, from running sums modulo 2^64."""

    def __init__(self, most: int):
        factors = np.full((2, most + 1), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        factors[:, 0] = 1
        self.power, self.inverse = np.cumprod(factors, axis=1, dtype=np.uint64)
        # Odd values without a pattern, one for each byte.
        self.values = np.array([int.from_bytes(hashlib.sha256(bytes([b])).digest()[:8], "big") | 1 for b in range(256)], np.uint64)

    def load(self, data: bytes) -> None:
        terms = self.values[np.frombuffer(data, np.uint8)]
        terms *= self.power[:len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def all(self, size: int) -> np.ndarray:
        """The fingerprint of every part of ``size`` bytes, by its start."""
        parts = self.sums[size:] - self.sums[:-size]
        parts *= self.inverse[:len(parts)]
        return parts

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse[starts]


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values


def phrases(pieces: list[tuple[int, int, bytes]], length: int, rolling: RollingHash) -> list[np.ndarray]:
    """Runs of places that share a phrase, in ``pieces`` (document, offset, bytes) laid end to end.

    Returns document, first and last place, the fingerprint of what every place of the
    phrase has in common, and that of all bytes in strings that start in the run.
    """
    data = b"".join(piece for _, _, piece in pieces)
    rolling.load(data)
    least = (_mixed(rolling.all(GRAM)) & ~_LOW) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    width = 1
    while width < SPAN:
        step = min(width, SPAN - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    trigger = (least & _LOW).astype(np.int64)
    sizes = np.array([len(piece) for _, _, piece in pieces])
    starts = np.cumsum(sizes) - sizes
    # A run begins with each piece and wherever the trigger changes; it ends with the last whole string of its piece.
    change = np.zeros(len(trigger) + 1, bool)
    change[1:-1] = trigger[1:] != trigger[:-1]
    change[starts] = True
    first = np.flatnonzero(change[:-1])
    owner = np.searchsorted(starts, first, side="right") - 1
    last = np.minimum(np.concatenate((first[1:], [len(trigger)])) - 1, (starts + sizes - length)[owner])
    first, last, owner = (x[first <= last] for x in (first, last, owner))
    at = trigger[first]
    common, whole = rolling.parts(at, at + length + 1 - SPAN), rolling.parts(first, last + length)
    documents, offsets = (np.array([piece[i] for piece in pieces], np.int64)[owner] for i in (0, 1))
    move = offsets - starts[owner]
    return [documents, first + move, last + move, common.view(np.int64), whole.view(np.int64)]


def _parse(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc", "first", "last", "common", "whole"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, pieces, held = RollingHash(2 * PART + 2 * length), [], 0

        def parsed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x) for x in phrases(pieces, length, rolling)], names)

        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary())):
                size = len(text.as_buffer()) if text.is_valid else 0
                whole = text.as_py() if size >= length else b""
                for start in range(0, len(whole) - length + 1, PART):
                    pieces.append((doc, start, whole[start:start + PART + length - 1]))
                    held += len(pieces[-1][2])
                    if held >= PART:
                        yield parsed()
                        pieces, held = [], 0
        if pieces:
            yield parsed()
    return run


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and following index of every run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8))).reshape(-1, 2)


def suffix_array(data: bytes, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the ``length`` bytes that follow them, and which equal the one before."""
    strings = sliding_window_view(np.frombuffer(data, np.uint8), length)[places].view(f"S{length}").ravel()
    order = np.argsort(strings, kind="stable")
    return places[order], np.concatenate(([False], strings[order[1:]] == strings[order[:-1]]))[:len(places)]


def _groups(data: bytes, places: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """A row for each place with its group at each depth: the places that so many equal bytes follow."""
    length = int(depths.max())
    data += bytes(length)
    ordered, same = suffix_array(data, places, length)
    strings = sliding_window_view(np.frombuffer(data, np.uint8), length)[ordered]
    shared = np.where(same[1:], length, (strings[1:] != strings[:-1]).argmax(axis=1))
    groups = np.zeros((len(places), len(depths)), np.int64)
    np.cumsum(shared[:, None] < depths, axis=0, out=groups[1:])
    found = np.empty_like(groups)
    found[np.argsort(places)] = groups[np.argsort(ordered)]
    return found


def repeated_places(excerpts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places in ``excerpts`` whose strings start at two places: excerpt, first and last place.

    The places of an excerpt share a trigger, and equal strings lie at the same distance from theirs. So they are
    equal if as many bytes agree before the trigger as the distance says, and the rest of them from the trigger on.
    """
    data, sizes = b"".join(excerpts), np.array([len(excerpt) for excerpt in excerpts])
    starts = np.cumsum(sizes) - sizes
    rolling = RollingHash(len(data))
    rolling.load(data)
    before = sliding_window_view(_mixed(rolling.all(GRAM)) & ~_LOW, SPAN)[starts].argmin(axis=1)
    distance = np.arange(SPAN)
    left = _groups(data[::-1], len(data) - starts - before, distance)
    right = _groups(data, starts + before, length - distance)
    inside = (distance <= before[:, None]) & (distance >= (before - sizes + length)[:, None])
    keys = ((left * len(excerpts) + right) * SPAN + distance)[inside]
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    # A column without places keeps the runs of different excerpts apart.
    flags = np.zeros((len(excerpts), SPAN + 1), bool)
    flags[:, :SPAN][inside] = again
    runs = _runs(flags.ravel())
    owner = runs[:, 0] // (SPAN + 1)
    nearest, farthest = runs[:, 0] % (SPAN + 1), (runs[:, 1] - 1) % (SPAN + 1)
    return owner, before[owner] - farthest, before[owner] - nearest


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated strings among excerpts that arrive sorted by phrase; a phrase is compared as a whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, phrase = [], 0, None

        def compared() -> pa.RecordBatch:
            docs, firsts, excerpts = zip(*held)
            owner, low, high = repeated_places(excerpts, length)
            move = np.array(firsts, np.int64)[owner]
            return pa.RecordBatch.from_arrays([pa.array(np.array(docs, np.int64)[owner]), pa.array(low + move), pa.array(high + move + length)],
                                              ["doc", "from", "to"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("common", "doc", "first", "excerpt")]
            for common, doc, first, excerpt in zip(*columns):
                if common != phrase and size >= PART:
                    yield compared()
                    held, size = [], 0
                phrase = common
                held.append((doc, first, excerpt))
                size += len(excerpt)
        if held:
            yield compared()
    return run


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The excerpts of a text around its open places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                found = []
                batch = whole.slice(start, 256)
                for doc, text, opened in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("open")):
                    data = text.as_py()
                    found += [(o["common"], doc, o["first"], o["kinds"], data[o["first"]:o["last"] + length]) for o in opened.as_py()]
                kinds = [pa.int64()] * 4 + [pa.binary()]
                columns = list(zip(*found)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["common", "doc", "first", "kinds", "excerpt"])
    return run


def _places(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row with two fingerprints for each string of an excerpt."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(SPAN + length)
        for batch in batches:
            for doc, first, excerpt in zip(*[batch.column(c).to_pylist() for c in ("doc", "first", "excerpt")]):
                rolling.load(excerpt)
                prints = rolling.all(length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(prints), doc)), pa.array(first + np.arange(len(prints))),
                                                  pa.array(prints)], ["doc", "from", "print"])
    return run


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc, spans``: for each document with repeats the byte ranges they cover (they may overlap).

    ``doc`` is the hash of ``doc_id`` and ``text`` that :func:`document_key` gives.
    """
    spark = documents.sparkSession
    texts = documents.select(document_key().alias("doc"), "text")
    table = scratch_path(spark, "phrases")
    texts.mapInArrow(_parse(length), "doc bigint, first bigint, last bigint, common bigint, whole bigint").write.parquet(table)
    runs = spark.read.parquet(table).withColumn("place", F.xxhash64("doc", "first"))
    # Most phrases occur once, and so do their strings: they need not be shuffled with their places.
    recurring = key_filter(runs.groupBy("common").agg(F.count("*").alias("times")).filter("times > 1"), "common")
    runs = flag_listed(runs, "common", recurring).filter("listed").drop("listed")
    kinds = runs.groupBy("common", "whole").agg(F.count("*").alias("times"), F.min("place").alias("witness"))
    # A phrase with several surroundings is open where they occur once; one witness stands for those that recur.
    several = kinds.groupBy("common").agg(F.count("*").alias("kinds")).filter("kinds > 1").withColumnRenamed("common", "phrase")
    known = (kinds.join(several, F.col("common") == F.col("phrase"), "left").filter("times > 1 or kinds > 1")
             .select(F.col("common").alias("phrase"), F.col("whole").alias("surroundings"), "times", "witness", "kinds"))
    judged = runs.join(known, (F.col("common") == F.col("phrase")) & (F.col("whole") == F.col("surroundings"))).select(
        "doc", "first", "last", "common", "kinds", (F.col("times") > 1).alias("repeated"),
        (F.col("kinds").isNotNull() & (F.col("place") == F.col("witness"))).alias("open"))
    judged = judged.filter("repeated or open").checkpoint()

    opened = judged.filter("open").groupBy(F.col("doc").alias("of")).agg(F.collect_list(F.struct("common", "first", "last", "kinds")).alias("open"))
    open_texts = flag_listed(texts, "doc", key_filter(judged.filter("open").select("doc"), "doc")).filter("listed")
    excerpts = (open_texts.join(opened, F.col("doc") == F.col("of")).select("doc", "text", "open")
                .mapInArrow(_cut(length), "common bigint, doc bigint, first bigint, kinds bigint, excerpt binary"))
    excerpts = excerpts.checkpoint()
    found = (excerpts.filter(F.col("kinds") <= PHRASE_EXCERPTS).repartition("common").sortWithinPartitions("common")
             .select("common", "doc", "first", "excerpt").mapInArrow(_compare(length), "doc bigint, `from` bigint, `to` bigint"))
    single = excerpts.filter(F.col("kinds") > PHRASE_EXCERPTS).mapInArrow(_places(length), "doc bigint, `from` bigint, print bigint")
    again = single.groupBy("print").agg(F.count("*").alias("times")).filter("times > 1").select(F.col("print").alias("known"))
    single = single.join(again, F.col("print") == F.col("known")).select("doc", "from", (F.col("from") + length).alias("to"))
    together = judged.filter("repeated").select("doc", F.col("first").alias("from"), (F.col("last") + length).alias("to"))
    return together.union(found).union(single).groupBy("doc").agg(F.collect_list(F.struct("from", "to")).alias("spans"))


def document_key() -> F.Column:
    return F.xxhash64("doc_id", "text")


def merged(spans: list[dict]) -> list[list[int]]:
    """Ranges without overlaps or gaps of no bytes, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((s["from"], s["to"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 256):
            batch, found = whole.slice(start, 256), []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist()):
                data, runs, at, kept = text.as_py() or b"", merged(spans or []), 0, []
                for low, high in runs:
                    kept.append(data[at:low])
                    at = high
                found.append((len(data), sum(high - low for low, high in runs), len(runs), b"".join([*kept, data[at:]])))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*found), kinds)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and the bytes ``kept`` of every document.

    Removal can split a character, so ``kept`` is binary.
    """
    spans = repeated_spans(documents, length).withColumnRenamed("doc", "of").checkpoint()
    rows = flag_listed(documents.select("doc_id", "text", document_key().alias("doc")), "doc", key_filter(spans, "of"))
    touched = rows.filter("listed").join(spans, F.col("doc") == F.col("of"), "left").select("doc_id", "text", "spans")
    others = rows.filter("not listed").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return touched.union(others).mapInArrow(
        _remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
