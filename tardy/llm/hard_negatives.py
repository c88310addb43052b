"""Hard negatives for contrastive training, from exact integer scores of embeddings.

The score of two vectors is the inner product of their components times ``scale``,
rounded down. It is computed without rounding by matrix products in a residue number
system: the components modulo a few small primes are multiplied in float32, where every
sum stays below 2^24 and so is exact, and the remainders are put together again by
Chinese remaindering.

Anchors meet all vectors in blocks: both sides are dealt into tiles of bounded size, and
every pair of tiles is one group of work. Each group returns its best few candidates, so
no task holds more than two tiles and nothing but candidates is shuffled afterwards.

Rows without an id or label, and vectors that are NULL, hold a NULL or non-finite
component or are too long for 64-bit scores take no part. Rows with equal ids count once,
with the smallest label and vector. Vectors of different sizes are compared as if
the shorter one went on with zeros. Equal scores are ordered by id. Other columns are
not carried along, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

TILE_VECTORS, TILE_ANCHORS = 2048, 1024
#: The largest primes below 256: 1,024 products of two balanced remainders sum up below 2^24.
PRIMES = [251, 241, 239, 233, 229, 227, 223, 211, 199, 197]
EXACT_TERMS = 1024
#: Squared length of the largest vector that takes part; all scores then fit into 64 bits.
LONGEST = float(1 << 60)
LOWEST = np.iinfo(np.int64).min


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of smallest absolute value."""
    half = prime // 2
    return (values + half) % prime - half


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of the rows of two int64 matrices, exact for sums below 2^62."""
    longest = [isqrt(int((side.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) + 1) + 1 for side in (left, right)]
    count = next(k for k in range(1, len(PRIMES) + 1) if prod(PRIMES[:k]) > 2 * longest[0] * longest[1] + 1)
    scores, modulus = np.zeros((len(left), len(right)), np.int64), 1
    for prime in PRIMES[:count]:
        a, b = (balanced(side, prime).astype(np.float32) for side in (left, right))
        remainder = np.zeros(scores.shape, np.int64)
        for at in range(0, left.shape[1], EXACT_TERMS):
            remainder += (a[:, at:at + EXACT_TERMS] @ b[:, at:at + EXACT_TERMS].T).astype(np.int64)
        digit = balanced((remainder - scores) % prime * pow(modulus, -1, prime), prime)
        scores += digit * modulus
        modulus *= prime
    return scores


def _matrix(vectors: pa.ChunkedArray, scale: int, size: int) -> np.ndarray:
    """The scaled components as int64, padded with zeros to ``size``."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), size), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(size) < lengths[:, None]] = np.floor(flat * scale).astype(np.int64)
    return out


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, column, score`` of the highest allowed scores of every row, the first column first."""
    left, rows = np.where(allowed, scores, LOWEST), np.arange(len(scores))
    for _ in range(min(count, scores.shape[1])):
        column = left.argmax(axis=1)
        top = left[rows, column]
        found = top != LOWEST
        yield rows[found], column[found], top[found]
        left[rows, column] = LOWEST


def _percent(values: np.ndarray, percent: int) -> np.ndarray:
    """``floor(values * percent / 100)`` without leaving 64 bits."""
    return values // 100 * percent + values % 100 * percent // 100


def _candidates(vectors: DataFrame, anchors: DataFrame, tiles: int, blocks: int, scale: int, score, schema: str) -> DataFrame:
    """What ``score(anchor table, vector table, scores)`` returns for every pair of tiles, as rows of ``schema``."""
    def run(some: pa.Table, queries: pa.Table) -> pa.Table:
        some = some.sort_by("vec_id")
        size = max(max(t.column("embedding").combine_chunks().value_lengths().to_numpy(), default=0) for t in (some, queries))
        scores = exact_scores(*(_matrix(t.column("embedding"), scale, size) for t in (queries, some)))
        parts = [np.concatenate(c) for c in zip(*score(queries, some, scores))]
        return pa.table(parts or [np.empty(0, np.int64)] * len(names), names)

    names = [field.split()[0] for field in schema.split(", ")]
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    tile = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = vectors.select("*", tile(tiles).alias("tile"), every(blocks).alias("block"))
    own = [F.col(name).alias(name) for name in anchors.columns]  # else the two sides share columns
    right = anchors.select(*own, tile(blocks).alias("block"), every(tiles).alias("tile"))
    return left.groupBy("tile", "block").cogroup(right.groupBy("tile", "block")).applyInArrow(run, schema)


def _ranked(rows: DataFrame, group: list[str], score: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` tells anchors by
    ``vec_id``. An anchor's positives are the ``positives`` other vectors of its label with the
    highest scores. For each of them come the ``negatives`` highest-scoring vectors of other
    labels whose score lies between ``low_percent`` and ``high_percent`` of the positive's:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    checkpoint_root(vectors.sparkSession)
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square * scale * scale < LONGEST))
    usable = (usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
              .select("vec_id", "row.*").withColumn("is_anchor", is_anchor).checkpoint())
    total, anchor_count = usable.agg(F.count("*"), F.count_if("is_anchor")).first()
    tiles, blocks = -(-total // TILE_VECTORS) or 1, -(-anchor_count // TILE_ANCHORS) or 1
    anchors, usable = usable.filter("is_anchor").drop("is_anchor"), usable.drop("is_anchor")

    def same_label(queries: pa.Table, some: pa.Table, scores: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        (anchor, own), (other, label) = (_names(t) for t in (queries, some))
        allowed = (own[:, None] == label) & (anchor[:, None] != other)
        for row, column, top in _best(scores, allowed, positives):
            yield anchor[row], other[column], top

    def other_labels(queries: pa.Table, some: pa.Table, scores: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        (anchor, own), (other, label) = (_names(t) for t in (queries, some))
        pairs = queries.column("positives").combine_chunks()
        row_of = np.repeat(np.arange(len(anchor)), pairs.value_lengths().to_numpy())
        pairs = pairs.flatten()
        positive, wanted = (pairs.field(name).to_numpy(zero_copy_only=False) for name in ("positive_id", "positive_score"))
        low, high = -_percent(-wanted, low_percent), _percent(wanted, high_percent)
        for at in range(0, len(row_of), TILE_ANCHORS):
            part = slice(at, at + TILE_ANCHORS)
            rows = row_of[part]
            near = scores[rows]
            allowed = (own[rows][:, None] != label) & (near >= low[part, None]) & (near <= high[part, None])
            for row, column, top in _best(near, allowed, negatives):
                yield anchor[rows[row]], positive[part][row], wanted[part][row], other[column], top

    near = _candidates(usable, anchors, tiles, blocks, scale, same_label, "vec_id bigint, positive_id bigint, positive_score bigint")
    chosen = _ranked(near, ["vec_id"], "positive_score", "positive_id", positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _candidates(usable, anchors.join(chosen, "vec_id"), tiles, blocks, scale, other_labels,
                        "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _names(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return tuple(rows.column(name).to_numpy() for name in ("vec_id", "label"))
