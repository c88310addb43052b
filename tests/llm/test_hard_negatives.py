"""Hard negatives equal those of a search through all pairs in plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tardy.llm import hard_negatives
from tardy.llm.hard_negatives import exact_scores, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, extra string"


def search_all(rows, positives=5, negatives=3):
    score = lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))
    found = []
    for anchor, vector, label in rows:
        if anchor % 5:
            continue
        scored = sorted((-score(vector, v), i, lab) for i, v, lab in rows)
        same = [(s, i) for s, i, lab in scored if lab == label and i != anchor][:positives]
        for s, i in same:
            hard = [(n, j) for n, j, lab in scored if lab != label and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            found += [(anchor, i, rank, j, -s, -n) for rank, (n, j) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [7, 2048])
def test_same_as_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_VECTORS", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    rng = random.Random(3)
    vectors = [[float(np.float32(rng.gauss(0.2, 0.3))) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.choice(vectors) if i % 3 else [float(np.float32(rng.gauss(0.2, 0.3))) for _ in range(6)], rng.randrange(3))
            for i in range(90)]
    inf, nan = math.inf, math.nan
    odd = [(100, None, 1), (105, [0.1, None], 1), (110, [inf] * 6, 1), (115, [nan] * 6, 1), (120, [1.0] * 6, None), (None, [1.0] * 6, 1),
           (125, [3e38] * 6, 2), rows[5], rows[10]]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA).repartition(4)
    found = mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == search_all(rows)


@pytest.mark.parametrize("largest, size", [(1, 3), (300, 64), (40_000, 2500), (2**28, 30)])
def test_products_are_exact(largest, size):
    rng = np.random.default_rng(size)
    a, b = (rng.integers(-largest, largest, (n, size), endpoint=True) for n in (9, 11))
    a[0], b[0], b[1] = largest, largest, -largest
    assert (exact_scores(a, b) == (a.astype(object) @ b.T.astype(object))).all()


def test_small_tables(spark):
    mine = lambda rows: mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert mine([]) == [] and mine([(1, [1.0], 1, "")]) == []
    # Sizes differ: the shorter vector goes on with zeros.
    assert [tuple(r) for r in mine([(1, [1.0], 1, ""), (2, [1.0, 5.0], 1, ""), (3, [0.75], 2, ""), (4, [], 3, "")])] == [
        (1, 2, 1, 3, 65536, 49152), (2, 1, 1, 3, 65536, 49152)]
