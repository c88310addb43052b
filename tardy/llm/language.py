"""Language identification by cross-parsing against labelled text.

For every language a suffix automaton accepts all substrings of a piece of labelled
text. A document is parsed greedily into the longest phrases that occur in that text;
a language that fits needs few phrases. A phrase costs the bits that point to it in the
labelled text, so texts of different lengths compare fairly, and those that spell out the
letter which ended it, so that a language with hardly any text does not seem cheap. The
language with the fewest bits wins (ties: the first in code point order).
Labels whose text has no letters are left out.

A NULL text, a text without letters and any text when nothing is labelled are ``und``
with score 0. Whole texts are parsed, in blocks of :data:`BLOCK` characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
#: Symbols of a phrase table. Every language writes its own letters with them, one symbol each or, beyond its most
#: frequent ones, two; a letter that its labelled text lacks is UNSEEN and ends every phrase.
SYMBOLS = 64
GAP, UNSEEN, PAD = 0, 1, SYMBOLS - 1
#: Number of the first letter; the numbers below are the gap, letters without labelled text, and padding.
FIRST_LETTER, PADDING = 3, 2
BLOCK = 256
#: Characters parsed at once.
PART = 1 << 21


def labelled_text(documents: DataFrame, per_language: int = 400, piece: int = 2048) -> dict[str, list[str]]:
    """Up to about ``per_language`` pieces of text of every label, for fitting.

    The documents are those with the smallest hashes of id and text, the pieces start at
    a hashed position; what is fitted is therefore the same for every run. Repeated rows
    count once, so neither they nor an id shared by many documents add to the bound.
    """
    usable = documents.select("doc_id", "lang", "text").filter("lang is not null and text is not null")
    counts = usable.groupBy("lang").count().withColumnRenamed("lang", "of")
    place = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - piece, F.lit(1))) + 1
    chosen = (usable.join(F.broadcast(counts), F.col("lang") == F.col("of"))
              .filter(place < per_language / F.col("count"))
              .select("lang", "doc_id", F.substring(F.col("text"), start.cast("int"), F.lit(piece)).alias("piece")).distinct())
    pieces: dict[str, list[str]] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r["lang"], str(r["doc_id"]), r["piece"])):
        pieces.setdefault(row["lang"], []).append(row["piece"])
    return pieces


def letter_numbers(pieces: dict[str, list[str]]) -> np.ndarray:
    """The number of every character: labelled letters without case, all other letters alike, all else a gap."""
    letters = sorted({ch for texts in pieces.values() for text in texts for ch in text.lower() if ch.isalpha()})
    known = {ch: FIRST_LETTER + i for i, ch in enumerate(letters)}
    return np.fromiter((known.get(ch.lower(), UNSEEN) if (ch := chr(point)).isalpha() else GAP
                        for point in range(0x110000)), np.int32, 0x110000)


def encode(text: str, numbers: np.ndarray) -> np.ndarray:
    """Letter numbers of a text; of consecutive gaps the first stays."""
    found = numbers[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    return found[(found != GAP) | (np.concatenate(([UNSEEN], found[:-1])) != GAP)]


def spelling(held: np.ndarray, count: int) -> np.ndarray:
    """How a language with the text ``held`` writes the letter numbers up to ``count``: a row of symbols for each.

    Letters have one symbol, as far as these suffice; otherwise the rarer ones have two,
    the first of which stands for nothing else. That is enough for 3,721 letters.
    """
    used, times = np.unique(held[held >= FIRST_LETTER], return_counts=True)
    ranked = used[np.lexsort((used, -times))]
    free = PAD - UNSEEN - 1
    leads = min(free, max(0, -(-(len(ranked) - free) // (free - 1))))
    written = np.full((count, 2 if leads else 1), PAD, np.uint8)
    written[:, 0] = UNSEEN
    written[GAP, 0], written[PADDING, 0] = GAP, PAD
    single, double = ranked[:free - leads], ranked[free - leads:free - leads + leads * free]
    written[single, 0] = UNSEEN + 1 + leads + np.arange(len(single))
    if leads:
        written[double, 0] = UNSEEN + 1 + np.arange(len(double)) // free
        written[double, 1] = UNSEEN + 1 + np.arange(len(double)) % free
    return written


def phrase_table(symbols: list[int]) -> np.ndarray:
    """Steps of the suffix automaton of ``symbols``, ready for parsing many texts at once.

    Entry ``state * SYMBOLS + symbol`` holds twice the offset of the next state, plus one
    if a new phrase begins because the symbol can't continue the old one.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] != length[at] + 1:
                part = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = part
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = part
                    at = link[at]
                target = part
            link[new] = target
        last = new
    table = np.full((len(steps), SYMBOLS), -1, np.int32)
    for state, following in enumerate(steps):
        table[state, list(following)] = list(following.values())
    begun = np.where(table[0] >= 0, table[0], 0) * (2 * SYMBOLS) + 1
    table = np.where(table >= 0, table * (2 * SYMBOLS), begun)
    table[0] = begun
    table[:, PAD] = np.arange(len(steps)) * (2 * SYMBOLS)
    return table.astype(np.int32).ravel()


def fit(documents: DataFrame, characters: int = 12_000) -> dict:
    """The parser: letter numbers, and spelling and phrase table of up to ``characters`` characters per language."""
    pieces = labelled_text(documents)
    numbers = letter_numbers(pieces)
    letter_bits = np.log2(numbers.max() + 1)
    spellings, tables, bits = [], {}, []
    for lang, texts in sorted(pieces.items()):
        coded = [encode(text, numbers) for text in texts]
        share = -(-characters // len(coded))
        held = np.concatenate([c[:share] for c in coded] + [c[share:] for c in coded])[:characters]
        if not (held != GAP).any():
            continue
        spellings.append(spelling(held, max(FIRST_LETTER, numbers.max() + 1)))
        symbols = spellings[-1][held].ravel()
        tables[lang] = phrase_table(symbols[symbols != PAD].tolist())
        bits.append(np.log2(len(held) + 1) + letter_bits)
    return {"numbers": numbers, "spellings": spellings, "tables": tables, "bits": np.array(bits)}


def phrases(blocks: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases per row of ``blocks``; one row is parsed from left to right."""
    state, count = np.zeros(len(blocks), np.int32), np.zeros(len(blocks), np.int32)
    for column in np.ascontiguousarray(blocks.T):
        state = table[(state >> 1) + column]
        count += state & 1
        state &= -2
    return count


def _predict(texts: list[str | None], model: dict) -> tuple[list[str], list[float]]:
    """Language and score of each text."""
    tables = model["tables"]
    coded = [encode(text or "", model["numbers"]) for text in texts]
    lettered = np.array([bool((c != GAP).any()) for c in coded])
    rows = np.array([-(-len(c) // BLOCK) for c in coded])
    blocks = np.full((rows.sum(), BLOCK), PADDING, np.int32)
    flat, ends = blocks.reshape(-1), np.cumsum(rows)
    for letters, end, count in zip(coded, ends, rows):
        flat[(end - count) * BLOCK:(end - count) * BLOCK + len(letters)] = letters
    owner = np.repeat(np.arange(len(coded)), rows)
    cost = np.stack([bits * np.bincount(owner, phrases(written[blocks].reshape(len(blocks), -1), table), len(coded))
                     for written, table, bits in zip(model["spellings"], tables.values(), model["bits"])], axis=1)
    best = cost.argmin(axis=1)
    score = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -60)).sum(axis=1)
    names = list(tables)
    return ([names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0).tolist())


def _parser(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = batch.column("text"), 0, 0
            lengths = [len(t.as_buffer()) if t.is_valid else 0 for t in texts]
            for end in range(1, len(texts) + 1):
                size += lengths[end - 1]
                if size >= PART or end == len(texts):
                    part = batch.slice(start, end - start)
                    lang, score = _predict(part.column("text").to_pylist(), model.value)
                    yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                                     ["row", "lang_pred", "score"])
                    start, size = end, 0
    return run


def identify_languages(documents: DataFrame, labelled: DataFrame, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of ``documents`` with ``lang_pred`` and ``score`` (0 to 1).

    ``labelled`` has ``doc_id, text, lang``; only a bounded part of it is fitted
    (:func:`labelled_text`). The prediction looks at nothing but the text.
    """
    model = fit(labelled)
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "text")
    if not model["tables"]:
        return rows.select(*[F.col(f"row.`{c}`") for c in kept], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType(rows.schema.fields[:1]).add("lang_pred", "string").add("score", "double")
    found = rows.mapInArrow(_parser(shared), schema)
    return found.select(*[F.col(f"row.`{c}`") for c in kept], "lang_pred", "score")


def held_out(doc_id: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a document is kept back from fitting, by the checksum of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == part


def drop_unidentified(documents: DataFrame) -> DataFrame:
    """``documents`` without NULL texts and texts without letters, which are in no language.

    A missing ``lang`` is filled with the prediction; that is ``und`` when no document is labelled for fitting.
    """
    whole = documents.filter(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("document"), "text")
    found = identify_languages(whole, documents.filter(~held_out(F.col("doc_id"))), ["document"])
    return found.select(
        *[F.coalesce("document.lang", "lang_pred").alias("lang") if c == "lang" else F.col(f"document.`{c}`") for c in documents.columns])
