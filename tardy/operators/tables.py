"""Maintenance of the delay history and the staging tables.

* ``keyed_upsert``: insert new keys, replace every column of matched keys
  (NULLs included), keep the rest.  The update set must have unique,
  non-NULL keys.
* ``purge``: drop staging rows strictly older than a cutoff.
* ``refresh_delays``: the hourly job, which recomputes delays from the
  staged data, lets the stored change of a stop compete with the staged
  ones (so an expired change never resets a stored delay), upserts the
  result and purges expired staging rows.

Stored rows of keys that are not being updated never leave their
partitions: the merge is an anti join of the history against the update
keys plus the updates, and adaptive execution broadcasts the update keys
when they turn out small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.times import format_compact_time
from tardy.operators.delays import DELAY_COLUMNS, delays_from, latest_by, latest_plans

DELAYS_SCHEMA = T.StructType([
    T.StructField("stop_id", T.StringType(), False),
    T.StructField("c", T.StringType()),
    T.StructField("f", T.StringType()),
    T.StructField("n", T.StringType()),
    T.StructField("pt", T.TimestampNTZType()),
    T.StructField("ct", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("delay", T.DoubleType()),
])


class InvalidUpdateKeys(ValueError):
    """The update set of an upsert has NULL or repeated keys."""


def check_update_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`InvalidUpdateKeys` if a key is NULL or occurs twice.

    One aggregation over the updates; it stops at the first offending key.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (updates.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .filter((F.col("_n") > 1) | null_key).limit(1).collect())
    if bad:
        raise InvalidUpdateKeys(f"update keys must be unique and not NULL, found {bad[0].asDict()}")


def keyed_upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str] = ("stop_id",),
                 validate: bool = True) -> DataFrame:
    """The target with every update applied as a whole-row replacement or insert."""
    keys = list(keys)
    if validate:
        check_update_keys(updates, keys)
    cols = target.columns
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(updates.select(*cols))


def cutoff_column(now: dt.datetime | Column, ttl: dt.timedelta) -> Column:
    base = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    return base - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl.total_seconds()))


def purge(staging: DataFrame, cutoff: Column, column: str = "ingested_at") -> DataFrame:
    """Rows at or after the cutoff, and rows without a time; values and repeats unchanged."""
    return staging.filter((F.col(column) >= cutoff) | F.col(column).isNull())


def refreshed_delays(timetable: DataFrame, changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Delays recomputed from staging, with each stop's stored change competing.

    The stored change (its ct, code and ingestion time) of a stop that is
    being recomputed ranks like one more staged change, so a later stored
    change beats an older staged one and a change that expired from
    staging keeps its delay.
    """
    plans = latest_plans(timetable)
    staged = changes.filter(F.col("ct").isNotNull() & F.col("stop_id").isNotNull()).select(
        "stop_id", "ct", "code", "ingested_at")
    kept = (stored.filter(F.col("ingested_at").isNotNull())
            .join(plans.select("stop_id"), "stop_id", "left_semi")
            .select("stop_id", format_compact_time("ct").alias("ct"), "code", "ingested_at"))
    latest = latest_by(staged.unionByName(kept), ["stop_id"], ["ingested_at", "ct", "code"])
    return delays_from(plans, latest)


def changed_rows(stored: DataFrame, updates: DataFrame, key: str = "stop_id") -> DataFrame:
    """The updates that differ from the stored row of their key, or have none."""
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in updates.columns])
    same = F.col(key) == F.col(f"_old_{key}")
    for name in updates.columns:
        same = same & F.col(name).eqNullSafe(F.col(f"_old_{name}"))
    return updates.join(old, same, "left_anti")


def refresh(timetable: DataFrame, changes: DataFrame, stored: DataFrame) -> DataFrame:
    """The new delay history after one refresh (before the staging purge)."""
    updates = refreshed_delays(timetable, changes, stored)
    return keyed_upsert(stored.select(*DELAY_COLUMNS), updates)
