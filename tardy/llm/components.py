"""Connected components of a link table, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link; ``root`` is the smallest node it reaches.

    ``links`` has two columns of one orderable type, ``a`` and ``b``. Each round
    hangs all neighbours of a node on the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest chain. Every round is written
    to the checkpoint folder, so a lost executor costs one round at most.
    """
    tree = (links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
            .distinct().checkpoint())
    before = None
    while (now := _signature(tree)) != before:
        before = now
        tree = _small_star(_large_star(tree)).checkpoint()
    return tree


def _signature(tree: DataFrame) -> tuple:
    return tuple(tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _large_star(tree: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = tree.union(tree.select("root", "node")).toDF("node", "other")
    # Written before the join, so that Spark can split the neighbours of one node over several tasks.
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low")).checkpoint()
    return both.filter("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root"))


def _small_star(tree: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = tree.groupBy("node").agg(F.min("root").alias("low")).checkpoint()
    moved = tree.join(lowest, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(lowest.select("node", "low")).distinct()
