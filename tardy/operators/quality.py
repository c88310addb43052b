"""Data-quality checks and monitoring over the two staging tables.

Every check aggregates before it joins: per-stop counts are reduced with a
map-side partial aggregation first, so a stop that holds a large share of
the rows costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.times import local_to_instant, minutes_between, parse_compact_time
from tardy.operators.delays import latest_plans

DAY = 24


def orphan_changes(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Stops with staged changes but no staged plan, with their revision counts."""
    per_stop = changes.filter(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
    planned = timetable.select("stop_id").filter(F.col("stop_id").isNotNull()).distinct()
    return per_stop.join(planned, "stop_id", "left_anti")


def duplicate_plans(timetable: DataFrame) -> DataFrame:
    """Stops staged more than once, with the number of distinct planned times."""
    per_pt = timetable.filter(F.col("stop_id").isNotNull()).groupBy("stop_id", "pt").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("ingested_at").alias("_first"),
        F.max("ingested_at").alias("_last"))
    return per_pt.groupBy("stop_id").agg(
        F.sum("_rows").alias("plan_rows"),
        F.count("pt").alias("distinct_pt"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    ).filter(F.col("plan_rows") > 1)


def malformed_times(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct planned and changed time strings that are not valid ``yyMMddHHmm``."""
    values = (timetable.select(F.lit("timetable.pt").alias("source"), F.col("pt").alias("value"))
              .unionByName(changes.select(F.lit("changes.ct").alias("source"), F.col("ct").alias("value"))))
    bad = values.filter(F.col("value").isNotNull() & parse_compact_time("value").isNull())
    return bad.groupBy("source", "value").agg(F.count(F.lit(1)).alias("rows"))


def revision_churn(changes: DataFrame) -> DataFrame:
    """How often each stop's change was revised and how far its changed time moved.

    Three aggregation levels, (stop, ct, code) -> (stop, ct) -> stop, each
    with fixed-width buffers, so distinct counts need no row expansion and
    every level is reduced map-side.
    """
    per_pair = changes.filter(F.col("stop_id").isNotNull()).groupBy("stop_id", "ct", "code").agg(
        F.count(F.lit(1)).alias("_rows"))
    per_ct = per_pair.groupBy("stop_id", "ct").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_pairs"))
    ct_ts = parse_compact_time("ct")
    per_stop = per_ct.groupBy("stop_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_pairs").alias("revisions"),
        F.count("ct").alias("distinct_ct"),
        F.sum(F.when(F.col("ct").isNull(), F.col("_rows")).otherwise(0)).alias("null_ct_rows"),
        F.min(ct_ts).alias("_lo"),
        F.max(ct_ts).alias("_hi"))
    return per_stop.select("stop_id", "rows", "revisions", "distinct_ct",
                           F.col("null_ct_rows").cast("bigint").alias("null_ct_rows"),
                           minutes_between("_lo", "_hi").alias("span_minutes"))


def ingest_volume_by_hour(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows, distinct stops and rows without a time staged per UTC hour and table."""
    staged = (timetable.select(F.lit("timetable").alias("source"), "stop_id",
                               F.col("pt").isNull().alias("_no_time"), "ingested_at")
              .unionByName(changes.select(F.lit("changes").alias("source"), "stop_id",
                                          F.col("ct").isNull().alias("_no_time"), "ingested_at")))
    return staged.groupBy("source", F.date_trunc("hour", "ingested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("stop_id").alias("stops"),
        F.count(F.when(F.col("_no_time"), 1)).alias("null_times"))


def _planned_instants(timetable: DataFrame) -> DataFrame:
    """Latest plan per stop with a valid planned time, read as feed-local time."""
    plans = latest_plans(timetable).select("stop_id", parse_compact_time("pt").alias("pt"))
    plans = plans.filter(F.col("pt").isNotNull())
    return plans.withColumn("_pt_instant", local_to_instant("pt"))


def late_changes(timetable: DataFrame, changes: DataFrame, lag_hours: float = DAY) -> DataFrame:
    """Change rows staged more than ``lag_hours`` after their planned departure."""
    plans = _planned_instants(timetable)
    joined = changes.select("stop_id", "ct", "code", "ingested_at").join(
        plans.select("stop_id", "_pt_instant"), "stop_id", "inner")
    late_micros = F.unix_micros("ingested_at") - F.unix_micros("_pt_instant")
    return joined.filter(late_micros > F.lit(int(lag_hours * 3600 * 1_000_000))).select(
        "stop_id", "ct", "code", "ingested_at",
        (late_micros / F.lit(3600.0 * 1_000_000)).alias("late_hours"))


def change_lead_time(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """How long before the planned departure a deviation was first staged."""
    plans = _planned_instants(timetable)
    first_by_ct = changes.filter(F.col("stop_id").isNotNull()).groupBy("stop_id", "ct").agg(
        F.min("ingested_at").alias("_first"))
    revised = (first_by_ct.withColumn("_ct", parse_compact_time("ct"))
               .filter(F.col("_ct").isNotNull())
               .join(plans, "stop_id", "inner")
               .filter(F.col("_ct") != F.col("pt")))
    firsts = revised.groupBy("stop_id", "pt", "_pt_instant").agg(F.min("_first").alias("first_notice"))
    lead = (F.unix_micros("_pt_instant") - F.unix_micros("first_notice")) / F.lit(60.0 * 1_000_000)
    return firsts.select("stop_id", "pt", "first_notice", lead.alias("lead_minutes"))


def newest_changes(changes: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recently staged change rows, newest first, numbered from 1."""
    order = [F.col("ingested_at").desc_nulls_last(), F.col("stop_id").asc_nulls_last(),
             F.col("ct").desc_nulls_last(), F.col("code").desc_nulls_last()]
    top = changes.select("stop_id", "ct", "code", "ingested_at").orderBy(*order).limit(int(k))
    # At most k rows remain, so one ordered window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "stop_id", "ct", "code", "ingested_at")


def approx_distinct_stops_per_day(changes: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Rows and approximate distinct stops per UTC date of ingestion.

    A HyperLogLog sketch (``hll_sketch_agg``) per day keeps exact coupon
    lists while a day has few stops and bounded registers beyond that
    (about 0.6% standard error at ``lg_config_k`` 15), whatever the row count.
    """
    return changes.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("stop_id", lg_config_k)).alias("approx_stops"))
