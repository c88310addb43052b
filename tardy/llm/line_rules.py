"""Quality rules: shape rules for single documents and line frequency across documents.

Base rules fail short documents and those that repeat themselves. Then every line is
normalised (lower case, single blanks) and hashed, and the different texts of a host
that hold it are counted; a line in more than ``most_texts`` of them, and in more than the
share ``most_share`` of all texts of the host, is taken for boilerplate and removed. In a large host
even ordinary short lines recur some dozens of times. A document left with less than ``least_left`` of its words is
depleted and rejected. So is one whose remaining text fails the base rules, as when its menu made up for a short article.

Equal texts count as one: a copy is no evidence of boilerplate. NULL texts have no
words and fail the base rules; a NULL host is a host of its own.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.key_filter import flag_listed, key_filter
from tardy.llm.texts import scan_texts
from tardy.session import checkpoint_root

SYMBOL_BYTES = b"#*$%&|<>"
#: White space and the bytes that continue a character: what is left counts code points in words.
NOT_COUNTED = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    known: dict[bytes, int] = {}
    codes = np.fromiter([known.setdefault(w, len(known)) for w in words], np.int64, len(words))
    runs = codes
    for i in range(1, window):
        runs = np.unique(runs[:len(codes) - i] * len(known) + codes[i:], return_inverse=True)[1]
    again = np.bincount(runs)[runs] > 1
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i:i + len(again)] |= again
    return int(covered.sum())


def line_key(line: list[bytes]) -> int:
    """The hash of a line, given as its words."""
    return xxhash.xxh64_intdigest(b" ".join(line).lower()) - (1 << 63)


def line_sizes(text: bytes) -> tuple:
    """The different lines of one text: their hashes and numbers of words."""
    lines: dict[int, int] = {}
    for line in text.split(b"\n"):
        if parts := line.split():
            key = line_key(parts)
            lines[key] = lines.get(key, 0) + len(parts)
    return list(lines), list(lines.values())


def measure(text: bytes, frequent: list[int] | None) -> tuple:
    """The base counts of one text, those that judge what is left without its ``frequent`` lines, and the text left."""
    words, seen, repeated = text.split(), set(), 0
    for line in text.split(b"\n"):
        if line.split():
            repeated += line in seen
            seen.add(line)
    again = left_again = repeated_words(words)
    left, left_words = text, len(words)
    if frequent:
        known = set(frequent)
        left = b"\n".join(line for line in text.split(b"\n") if not (parts := line.split()) or line_key(parts) not in known)
        left_words, left_again = len(left.split()), repeated_words(left.split())
    return (len(words), len(text.translate(None, NOT_COUNTED)), len(text) - len(text.translate(None, SYMBOL_BYTES)),
            repeated, again, left_words, left_again, left)


def apply_rules(documents: DataFrame, host: str = "source", least_words: int = 50, most_repeated: float = 0.5,
                most_texts: int = 20, most_share: float = 0.0005, least_left: float = 0.5) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed``, ``n_removed`` (words in frequent lines), ``kept`` and the ``text`` left, per row."""
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    scanned = scan_texts(texts.drop("doc_id"), lambda: line_sizes, "lines array<bigint>, line_words array<bigint>").checkpoint()
    lines = scanned.select("host", "text_hash", F.explode("lines").alias("line"))
    # One row for each host, line and text; the texts are counted next, after a partial count in every task.
    held = lines.distinct()
    # A few numbers per host: how many different texts it has, to within 2%.
    sizes = scanned.groupBy(F.col("host").alias("sized")).agg((most_share * F.approx_count_distinct("text_hash", 0.02)).alias("enough"))
    counted = held.groupBy("host", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") > most_texts)
    frequent = counted.join(sizes, F.col("host").eqNullSafe(F.col("sized"))).filter(F.col("texts") > F.col("enough")).select(
        F.col("host").alias("in_host"), F.col("line").alias("frequent_line")).checkpoint()
    same = F.col("host").eqNullSafe(F.col("in_host")) & (F.col("line") == F.col("frequent_line"))
    found = (held.join(frequent, same).groupBy("host", "text_hash").agg(F.collect_list("line").alias("frequent"))
             .select(F.col("host").alias("in_host"), F.col("text_hash").alias("of_text"), "frequent")).checkpoint()
    of_text = F.col("host").eqNullSafe(F.col("in_host")) & (F.col("text_hash") == F.col("of_text"))
    # Only texts with frequent lines are shuffled to meet them.
    rows = flag_listed(texts.withColumn("missing", F.col("text").isNull()), "text_hash", key_filter(found, "of_text"))
    touched = rows.filter("listed").join(found, of_text, "left").select("doc_id", "missing", "text", "frequent")
    others = rows.filter("not listed").select("doc_id", "missing", "text", F.lit(None).cast("array<bigint>").alias("frequent"))
    measured = scan_texts(touched.union(others), lambda: measure, f"{COUNTS}, left_words bigint, left_repeat_words bigint, text binary", ("frequent",))

    def failed(words: str, repeat_words: str) -> F.Column:
        return (F.col(words) < least_words) | (F.col(repeat_words) > most_repeated * F.col(words))

    rejected = failed("n_words", "n_repeat_words") | failed("left_words", "left_repeat_words") | (F.col("left_words") < least_left * F.col("n_words"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           failed("n_words", "n_repeat_words").alias("base_failed"), (F.col("n_words") - F.col("left_words")).alias("n_removed"),
                           (~rejected).alias("kept"), F.when(~F.col("missing"), F.col("text").cast("string")).alias("text"))
