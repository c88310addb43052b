"""Near-duplicate detection with SimHash fingerprints and covering bit masks.

Two documents are linked when their 64-bit fingerprints differ in at most
``radius`` bits; linked documents form groups. Candidates come from a family of
2^(radius+1)-1 masks in which every set of at most ``radius`` bits is left out by
at least one mask, so every pair within the radius agrees under some mask and no
link is missed.

NULL and blank texts have fingerprint 0 and are linked like any other. Repeated
rows and equal texts share a fingerprint and therefore a group. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.components import connected_components
from tardy.llm.texts import scan_texts
from tardy.session import checkpoint_root

BITS = 64
#: Fingerprints of one bucket that are compared in one piece; fuller buckets are split by a second mask.
BUCKET_SIZE = 2048


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the word shingles of one text (repeats count)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 65536):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], seed)
                            for s, e in zip(starts[at:at + 65536], ends[at:at + 65536])])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them are all left out by some mask.

    Bit number i gets the vector 1 + i mod (2^(radius+1)-1); the mask of vector v
    keeps the bits whose vector has an odd number of ones in common with v. Any
    ``radius`` vectors of radius+1 dimensions are orthogonal to some v.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((1 + i % vectors) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masked(masks: list[int], *first: F.Column) -> F.Column:
    """One struct (table, part of the fingerprint under its mask) for each mask."""
    return F.explode(F.array(*[
        F.struct(*first, F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("part"))
        for i, m in enumerate(masks)]))


def _link_buckets(radius: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect what is connected within each bucket: one per member at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for bucket in batch.column("prints"):
                left = bucket.values.to_numpy(zero_copy_only=False)
                while len(left) > 1:
                    frontier, left = [left[0]], left[1:]
                    while frontier and len(left):
                        one = frontier.pop()
                        near = np.bitwise_count(left ^ one) <= radius
                        if near.any():
                            found = left[near].tolist()
                            a += [int(one)] * len(found)
                            b += found
                            frontier += found
                            left = left[~near]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has one row per different fingerprint in ``print``. A bucket holds the
    fingerprints that agree under one mask. Two members are compared by Spark itself.
    Buckets over :data:`BUCKET_SIZE` are split by a second family of masks over the
    bits still free; at radius 3 their parts agree in all but 14 bits, so none can
    exceed 2^14 fingerprints however many documents there are.
    """
    masks = covering_masks(list(range(BITS)), radius)
    keyed = prints.select("print", _masked(masks).alias("key")).select("print", "key.*")
    buckets = keyed.groupBy("mask", "part").agg(F.count("*").alias("members"), F.min("print").alias("a"),
                                               F.max("print").alias("b")).filter("members > 1").checkpoint()
    pairs = buckets.filter("members = 2").filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    crowded = keyed.join(buckets.filter("members > 2").select("mask", "part", "members"), ["mask", "part"])
    whole = crowded.filter(F.col("members") <= BUCKET_SIZE).groupBy("mask", "part").agg(F.collect_list("print").alias("prints"))
    finer = F.lit(None)
    for i, mask in enumerate(masks):
        free = [bit for bit in range(BITS) if not mask >> bit & 1]
        parts = [F.struct(F.lit(j).alias("second"), F.col("print").bitwiseAND(F.lit(_signed(m)).cast("long")).alias("rest"))
                 for j, m in enumerate(covering_masks(free, radius))]
        finer = F.when(F.col("mask") == i, F.array(*parts)).otherwise(finer)
    split = (crowded.filter(F.col("members") > BUCKET_SIZE).select("mask", "part", "print", F.explode(finer).alias("key"))
             .groupBy("mask", "part", "key").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1))
    linked = whole.select("prints").union(split.select("prints")).mapInArrow(_link_buckets(radius), "a bigint, b bigint")
    return pairs.select("a", "b").union(linked)


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, text_hash, print, root, component_id`` for every row of ``documents``.

    Rows of one group share ``root``, its smallest fingerprint. ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included (NULL if no
    document of the group has one). ``text_hash`` tells rows with the same ``doc_id`` apart.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    printed = scan_texts(texts, lambda: lambda text: (fingerprint(text, shingle_words),), "print bigint").checkpoint()
    first = printed.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(first.select("print"), radius))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")).checkpoint()
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return printed.join(rooted.join(groups, "root").select("print", "root", "component_id"), "print")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that with the smallest ``doc_id``.

    NULL ids come last; among rows with equal ids the smallest text hash stays.
    """
    groups = near_duplicate_groups(documents, shingle_words, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    joined = rows.join(kept, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left_semi")
    return joined.dropDuplicates(["id", "hash"]).select("row.*")
