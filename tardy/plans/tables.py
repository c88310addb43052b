"""Jobs that maintain the delay history and the staging tables.

Each job reads the current tables, computes the new version with the
operators of :mod:`tardy.operators.tables` and writes it: the delay
history in place, partition by partition (:mod:`tardy.sources.history`),
the staging tables as new snapshots (:mod:`tardy.sources.store`).  The
named jobs over a folder of tables never touch that folder: they write the
partitions that change into the session's checkpoint folder and read all
others from where they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import delays as delay_ops
from tardy.operators import tables as ops
from tardy.plans.sql import COMPUTE_DELAYS_SQL
from tardy.session import scratch_path, use_utc
from tardy.sources import history, store
from tardy.sources.tables import changes, delays, read_table, timetable
from tardy.sources.topics import OffsetRanges
from tardy.streaming.ingest import run_backfill, staging_target

TTL = dt.timedelta(hours=24)


def _newest_staged(tt: DataFrame, ch: DataFrame) -> dt.datetime | None:
    """The newest staging time: the default "now" of a replay (one value to the driver)."""
    return tt.select("ingested_at").unionByName(ch.select("ingested_at")).agg(
        F.max("ingested_at")).first()[0]


def _cutoff(tt: DataFrame, ch: DataFrame, now: dt.datetime | None, ttl: dt.timedelta) -> Column:
    now = now if now is not None else _newest_staged(tt, ch)
    if now is None:
        return F.lit(None).cast("timestamp")
    return ops.cutoff_column(now, ttl)


def staging_union(tt: DataFrame, ch: DataFrame) -> DataFrame:
    """Both staging tables in one frame, tagged by source, the other table's columns NULL."""
    null = F.lit(None).cast("string")
    a = tt.select(F.lit("timetable").alias("source"), "stop_id", "c", "f", "n", "pt",
                  null.alias("ct"), null.alias("code"), "ingested_at")
    b = ch.select(F.lit("changes").alias("source"), "stop_id", null.alias("c"), null.alias("f"),
                  null.alias("n"), null.alias("pt"), "ct", "code", "ingested_at")
    return a.unionByName(b)


def upsert_into(history_table: str, updates: DataFrame, granularity: str = "month") -> DataFrame:
    """Upsert ``updates`` into the delay history kept at ``history_table``.

    Rejects NULL or repeated update keys before anything is written, creates
    the history with its nine typed columns if absent, and replaces only the
    partitions that receive a row (see :mod:`tardy.sources.history`).
    """
    spark = updates.sparkSession
    updates = updates.select(*ops.DELAYS_SCHEMA.fieldNames()).persist()
    try:
        ops.check_update_keys(updates, ["stop_id"])
        if not store.exists(spark, history_table):
            history.create_history(spark.createDataFrame([], ops.DELAYS_SCHEMA), history_table,
                                   granularity=granularity)
        return history.upsert_history(updates, history_table, granularity=granularity).select(
            *ops.DELAYS_SCHEMA.fieldNames())
    finally:
        updates.unpersist()


def upsert_beside(stored: DataFrame, updates: DataFrame, table: str) -> DataFrame:
    """The stored delays with ``updates`` applied; only the touched partitions are written, to ``table``."""
    updates = updates.select(*ops.DELAYS_SCHEMA.fieldNames()).persist()
    try:
        ops.check_update_keys(updates, ["stop_id"])
        return history.upsert_beside(stored, updates, table)
    finally:
        updates.unpersist()


def purge_tables(tt: DataFrame, ch: DataFrame, timetable_table: str, changes_table: str,
                 cutoff: Column) -> tuple[DataFrame, DataFrame]:
    """Rewrite both staging tables without rows staged strictly before ``cutoff``."""
    spark = tt.sparkSession
    kept_tt = spark.read.parquet(store.write(ops.purge(tt, cutoff), timetable_table))
    kept_ch = spark.read.parquet(store.write(ops.purge(ch, cutoff), changes_table))
    return kept_tt, kept_ch


def upsert_delays(spark: SparkSession, root: str) -> DataFrame:
    """Upsert freshly computed delays into the history: new stops inserted, others replaced."""
    use_utc(spark)
    updates = delay_ops.compute_delays(timetable(spark, root), changes(spark, root))
    return upsert_beside(delays(spark, root), updates, f"{scratch_path(spark, 'upsert')}/delays")


def purge_staging(spark: SparkSession, root: str, now: dt.datetime | None = None,
                  ttl: dt.timedelta = TTL) -> DataFrame:
    """Staging rows that survive the retention cut, from both tables.

    ``now`` defaults to the newest staging time, which replays the purge
    as it would have run right after the last staged batch.
    """
    use_utc(spark)
    tt, ch = timetable(spark, root), changes(spark, root)
    out = scratch_path(spark, "purge")
    kept_tt, kept_ch = purge_tables(tt, ch, f"{out}/timetable", f"{out}/changes", _cutoff(tt, ch, now, ttl))
    return staging_union(kept_tt, kept_ch)


def refresh_delays(spark: SparkSession, root: str, now: dt.datetime | None = None,
                   ttl: dt.timedelta = TTL) -> DataFrame:
    """The hourly refresh: recompute, let stored changes compete, upsert, then purge staging."""
    use_utc(spark)
    tt, ch = timetable(spark, root), changes(spark, root)
    out, stored = scratch_path(spark, "refresh"), delays(spark, root).select(*ops.DELAYS_SCHEMA.fieldNames())
    new_history = upsert_beside(stored, ops.refreshed_delays(tt, ch, stored), f"{out}/delays")
    purge_tables(tt, ch, f"{out}/timetable", f"{out}/changes", _cutoff(tt, ch, now, ttl))
    return new_history


def run_refresh(spark: SparkSession, tt: DataFrame, ch: DataFrame, history_table: str, staging_out: str,
                now: dt.datetime | None = None, ttl: dt.timedelta = TTL, granularity: str = "month") -> DataFrame:
    """One refresh over staged plans and changes into the history at ``history_table``.

    The stored change of every recomputed stop competes with the staged
    ones, the result is upserted, and the purged staging tables are written
    as new snapshots under ``staging_out``.  ``granularity`` ("month" or
    "day") sets the partitions of a history created by this run.  Returns
    the new history.
    """
    if not store.exists(spark, history_table):
        history.create_history(spark.createDataFrame([], ops.DELAYS_SCHEMA), history_table,
                               granularity=granularity)
    stored = history.read_history(spark, history_table, ops.DELAYS_SCHEMA).select(*ops.DELAYS_SCHEMA.fieldNames())
    new_history = upsert_into(history_table, ops.refreshed_delays(tt, ch, stored), granularity)
    purge_tables(tt, ch, f"{staging_out}/timetable", f"{staging_out}/changes", _cutoff(tt, ch, now, ttl))
    return new_history


def backfill_staging(spark: SparkSession, root: str, ranges: Mapping[str, OffsetRanges] | None = None,
                     staging: str | None = None) -> DataFrame:
    """Append a range of both topics to the staging tables; returns the appended rows.

    ``staging`` is the folder of the staging tables that the ingestion streams write
    (default: a new one). Messages that cannot be decoded go to the quarantine tables.
    Offsets recorded in the folder's backfill ledger are skipped, so running the same
    range again appends nothing.
    """
    use_utc(spark)
    staging = staging or scratch_path(spark, "backfill")
    return run_backfill(read_table(spark, root, "plan_messages"), read_table(spark, root, "change_messages"),
                        staging_target(staging, "timetable"), staging_target(staging, "changes"),
                        f"{staging}/backfill_ledger", ranges)


PURGE_STAGING_SQL = """
WITH cut AS (
  SELECT max(t) - INTERVAL 24 HOUR AS cutoff
  FROM (SELECT ingested_at AS t FROM timetable UNION ALL SELECT ingested_at FROM changes)
)
SELECT 'timetable' AS source, stop_id, c, f, n, pt, NULL AS ct, NULL AS code, ingested_at
FROM timetable, cut WHERE ingested_at >= cutoff OR ingested_at IS NULL
UNION ALL
SELECT 'changes', stop_id, NULL, NULL, NULL, NULL, ct, code, ingested_at
FROM changes, cut WHERE ingested_at >= cutoff OR ingested_at IS NULL
"""


UPSERT_DELAYS_SQL = f"""
WITH u AS ({COMPUTE_DELAYS_SQL})
SELECT stop_id, c, f, n, pt, ct, code, ingested_at, delay FROM delays
WHERE stop_id NOT IN (SELECT stop_id FROM u)
UNION ALL
SELECT stop_id, c, f, n, pt, ct, code, ingested_at, delay FROM u
"""
