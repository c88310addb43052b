"""Tables derived from staging and history that later runs build on: announcement periods, report counts and the late-risk model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import periods, report, risk
from tardy.operators import tables as ops
from tardy.session import scratch_path, use_utc
from tardy.sources import history, store
from tardy.sources.tables import changes, delays, timetable

_UPDATING, _DONE = "updating", "done"


def announcement_periods(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring the table of announcement periods up to date with the staged changes; returns it.

    ``table`` (default: a new one) keeps the periods of changes that have since expired.
    """
    use_utc(spark)
    table = table or f"{scratch_path(spark, 'periods')}/periods"
    found = periods.announcement_periods(changes(spark, root), store.read(spark, table, periods.PERIOD_SCHEMA))
    store.write(found.select(*periods.PERIOD_SCHEMA.fieldNames()), table)
    return store.read(spark, table, periods.PERIOD_SCHEMA).drop("last_poll")


def refresh_report_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Refresh the delay history and adjust the counts behind the report's charts; returns the counts.

    ``folder`` (default: a new one) holds the refreshed history, laid over the stored one, and the
    counts. Counts are adjusted by the stops that the refresh changed. A marker tells when a
    run ended between the two; the next one then counts the whole history anew.
    """
    use_utc(spark)
    folder = folder or scratch_path(spark, "report-counts")
    table, counts, marker = f"{folder}/delays", f"{folder}/counts", f"{folder}/_counts_state"
    below, columns = delays(spark, root).select(*ops.DELAYS_SCHEMA.fieldNames()), ops.DELAYS_SCHEMA.fieldNames()
    stored = history.read_layered(spark, table, below)
    if store.read_text(spark, marker) != _DONE:
        if store.exists(spark, table):
            history.finish_pending_swap(spark, table)
            stored = history.read_layered(spark, table, below)
        store.write(report.report_counts(stored), counts)

    updates = ops.changed_rows(stored.select(*columns), ops.refreshed_delays(timetable(spark, root), changes(spark, root), stored)).persist()
    try:
        ops.check_update_keys(updates, ["stop_id"])
        if not updates.isEmpty():
            replaced = stored.join(updates.select("stop_id"), "stop_id", "left_semi")
            adjusted = report.adjusted_counts(store.read(spark, counts), report.report_counts(updates), report.report_counts(replaced)).checkpoint()
            store.write_text(spark, marker, _UPDATING)
            history.upsert_layered(updates, table, below)
            store.write(adjusted, counts)
    finally:
        updates.unpersist()
    store.write_text(spark, marker, _DONE)
    return store.read(spark, counts)


def late_risk(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1), table: str | None = None) -> DataFrame:
    """The chance that each departure planned at or after ``cutoff`` leaves more than five minutes late.

    The model is learned from the departures before ``cutoff`` and saved in ``table`` (default: a new
    one). A table that already has a model is used as it is, without learning again.
    """
    use_utc(spark)
    table = table or f"{scratch_path(spark, 'late-risk')}/model"
    if store.latest_snapshot(spark, table) is None:
        store.write(risk.learn_late_risk(delays(spark, root), cutoff), table)
    planned = delays(spark, root).filter(F.col("pt") >= F.lit(cutoff).cast("timestamp_ntz"))
    return risk.late_risk(planned, store.read(spark, table))


REPORT_COUNTS_SQL = """
SELECT CAST(pt AS DATE) AS date, CAST(hour(pt) AS SMALLINT) AS hour, c, f, CAST(trunc(coalesce(delay, 0)) AS BIGINT) AS delay, count(*) AS stops
FROM delays WHERE pt IS NOT NULL GROUP BY ALL
"""
