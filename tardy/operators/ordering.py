"""Ordered numbering that stays balanced when one group is huge.

``row_number()`` over ``Window.partitionBy(key)`` sorts every group inside
one task, so a stop that carries a third of the rows would be numbered by a
single task.  ``sequence_within`` numbers rows through a global range sort
instead: the range partitioner splits a hot group across many tasks by its
ordering columns, each task numbers its rows locally, and per-partition row
counts (one row per partition, a size bounded by the partition count) turn
local numbers into global positions.  A group's numbers are its global
positions minus the position of its first row, found with a partial-
aggregated ``min``.

The sorted, locally numbered rows are checkpointed to the session's
checkpoint folder before they are used: the numbering depends on how the
sort laid rows out over partitions, so every consumer must read the same
materialised layout, also when an executor is lost and work is redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def sequence_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... per group of ``keys`` following ``order``."""
    checkpoint_root(df.sparkSession)
    key_cols = [F.col(k).asc_nulls_first() for k in keys]
    ranked = (df.orderBy(*key_cols, *order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
              .checkpoint(eager=True))
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition of the sort: a bound known before the join.
    positioned = ranked.join(F.broadcast(offsets), "_part").withColumn(
        "_pos", F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
    firsts = positioned.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    numbered = positioned.join(firsts, [positioned[k].eqNullSafe(firsts[k]) for k in keys])
    for k in keys:
        numbered = numbered.drop(firsts[k])
    return numbered.withColumn(
        name, (F.col("_pos") - F.col("_first") + 1).cast("int")
    ).drop("_mid", "_part", "_local", "_offset", "_pos", "_first")
