"""The scheduled hour over live tables: stage new messages, expire old rows, refresh the history.

The two staging tables and the consumed offsets live under one manifest
(:mod:`tardy.sources.live_tables`), so new rows appear and expired ones go in one commit.
The delay history follows from the remaining rows. If a run fails before the commit,
nothing has changed; if it fails after it, the next run brings the history up to date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions import messages as msg
from tardy.operators import ingest as ingest_ops
from tardy.operators import tables as ops
from tardy.session import scratch_path, use_utc
from tardy.sources import history, live_tables
from tardy.sources.live_tables import Manifest
from tardy.sources.tables import delays, read_table, table_path
from tardy.sources.topics import in_ranges

TTL = dt.timedelta(hours=24)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
TIMETABLE, CHANGES = "timetable", "changes"
#: Table, columns, topic decoder and row builder of each topic.
STAGING = {
    TIMETABLE: (ingest_ops.PLAN_COLUMNS, msg.decode_plan, ingest_ops.plan_rows),
    CHANGES: (ingest_ops.CHANGE_COLUMNS, msg.decode_change, ingest_ops.change_rows),
}
SCHEMAS = {name: T.StructType([*[T.StructField(c, T.StringType()) for c in columns], T.StructField("ingested_at", T.TimestampType())])
           for name, (columns, _, _) in STAGING.items()}


def take_over(spark: SparkSession, paths: dict[str, str]) -> Manifest:
    """A first manifest over staging tables that exist already; their files are only read."""
    found = {name: live_tables.describe(spark, path) for name, path in paths.items()}
    return Manifest(tables={name: [batch] if batch else [] for name, batch in found.items()})


def stage_messages(manifest: Manifest, folder: str, topics: dict[str, DataFrame], run_at: dt.datetime) -> Manifest:
    """``manifest`` with the messages that no earlier run has staged, stamped with ``run_at``.

    Rows equal in every column are staged once. Undecodable messages go to the table
    ``<name>_quarantine`` with their topic, partition and offset; they do not expire.
    """
    tables, offsets = dict(manifest.tables), dict(manifest.offsets)
    for name, messages in topics.items():
        _, decoder, to_rows = STAGING[name]
        done = offsets.get(name, {})
        ends = {r.partition: r.end for r in messages.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}
        fresh = {p: (done.get(p), end) for p, end in ends.items() if end > done.get(p, -1)}
        if not fresh:
            continue
        new = in_ranges(messages.filter(F.col("partition").isin(*fresh)), fresh)
        tables[name] = tables.get(name, []) + live_tables.add_batch(
            to_rows(new, F.lit(run_at).cast("timestamp")).dropDuplicates(), folder, name)
        rejected = ingest_ops.quarantine(new, decoder).withColumn("ingested_at", F.lit(run_at).cast("timestamp"))
        tables[f"{name}_quarantine"] = tables.get(f"{name}_quarantine", []) + live_tables.add_batch(rejected, folder, f"{name}_quarantine")
        offsets[name] = done | ends
    return replace(manifest, tables=tables, offsets=offsets)


def run_hour(topics: dict[str, DataFrame], folder: str, run_at: dt.datetime, stored: DataFrame | None = None,
             start: Manifest | None = None, ttl: dt.timedelta = TTL) -> DataFrame:
    """One hour over the live tables in ``folder``; returns the delay history after it.

    ``topics`` has the messages for each staging table. ``start`` and ``stored`` are the staging
    tables and the history to build on; their files are never written. Without them the
    first run begins with empty tables. A repeated run without new messages writes nothing.
    """
    spark = next(iter(topics.values())).sparkSession
    now = run_at if run_at.tzinfo else run_at.replace(tzinfo=dt.timezone.utc)
    manifest = live_tables.read_manifest(spark, folder) or start or Manifest()
    staged = stage_messages(manifest, folder, topics, now)
    kept = live_tables.expire(spark, folder, staged, now - ttl, SCHEMAS)
    if kept != manifest or not manifest.version:
        kept = live_tables.commit(spark, folder, kept)

    plans, changes = (live_tables.read_rows(spark, kept, name, SCHEMAS[name]) for name in (TIMETABLE, CHANGES))
    table, below = f"{folder}/delays", (stored if stored is not None else spark.createDataFrame([], ops.DELAYS_SCHEMA))
    before = history.read_layered(spark, table, below)
    updates = ops.changed_rows(before.select(*ops.DELAYS_SCHEMA.fieldNames()), ops.refreshed_delays(plans, changes, before)).persist()
    try:
        ops.check_update_keys(updates, ["stop_id"])
        return history.upsert_layered(updates, table, below).select(*ops.DELAYS_SCHEMA.fieldNames())
    finally:
        updates.unpersist()


def hourly_run(spark: SparkSession, root: str, run_at: dt.datetime | None = None, folder: str | None = None) -> DataFrame:
    """Stage the messages of both topics, expire old staging rows, and refresh the delay history.

    ``folder`` holds the live tables (default: a new one). Its first run builds on the stored
    staging tables and history. ``run_at`` defaults to the newest staging time there.
    """
    use_utc(spark)
    start = take_over(spark, {name: table_path(root, name) for name in (TIMETABLE, CHANGES)})
    if run_at is None:
        newest = max((batch.last for batches in start.tables.values() for batch in batches if batch.last is not None), default=None)
        run_at = dt.datetime.now(dt.timezone.utc) if newest is None else EPOCH + dt.timedelta(microseconds=newest)
    topics = {TIMETABLE: read_table(spark, root, "plan_messages"), CHANGES: read_table(spark, root, "change_messages")}
    return run_hour(topics, folder or scratch_path(spark, "hourly"), run_at, delays(spark, root).select(*ops.DELAYS_SCHEMA.fieldNames()), start)
