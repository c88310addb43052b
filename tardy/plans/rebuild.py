"""The delay history rebuilt from the stored feed responses, with the station of every stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.times import minutes_between, parse_compact_time
from tardy.operators import feeds as feed_ops
from tardy.operators import tables as ops
from tardy.session import scratch_path, use_utc
from tardy.sources import history, store
from tardy.sources.tables import read_table

REBUILT_SCHEMA = T.StructType([ops.DELAYS_SCHEMA["stop_id"], T.StructField("station_eva", T.LongType()), *ops.DELAYS_SCHEMA.fields[1:]])
ORDER = ("requested_at", "request_id", "position")


def delays_from_responses(responses: DataFrame) -> DataFrame:
    """The delay of every stop that a plan response listed, from its latest plan and latest changed time."""
    records = feed_ops.xml_stop_records(responses, ("request_id", "station_eva", "feed", "requested_at"))
    plan = F.max(F.when(F.col("feed") == "plan", F.struct(*ORDER, "station_eva", "c", "f", "n", "pt"))).alias("plan")
    change = F.max(F.when((F.col("feed") == "rchg") & F.col("ct").isNotNull(), F.struct(*ORDER, "ct", "code"))).alias("change")
    latest = records.filter(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(plan, change).filter(F.col("plan").isNotNull())
    pt = parse_compact_time(F.col("plan.pt"))
    rows = latest.select("stop_id", "plan.station_eva", "plan.c", "plan.f", "plan.n", pt.alias("pt"),
                         F.when(F.col("change").isNull(), pt).otherwise(parse_compact_time(F.col("change.ct"))).alias("ct"),
                         F.col("change.code").alias("code"), F.col("change.requested_at").alias("ingested_at"))
    return rows.withColumn("delay", minutes_between("pt", "ct"))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that gave no stops because the request failed or the body is malformed."""
    judged = feed_ops.response_stop_counts(responses)
    return judged.filter(F.col("outcome").isin("failed", "malformed")).select("request_id", "station_eva", "feed", "status", "outcome")


def rebuild_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fill the table ``delays`` in ``folder`` (default: a new one) from the stored responses; returns it.

    The table is created with its columns, keyed by stop, if it does not exist. Only stops that differ from
    their stored row are written, so a second run adds nothing. Responses that could not be
    used are listed in the table ``rejected_responses`` beside it.
    """
    use_utc(spark)
    folder, responses = folder or scratch_path(spark, "rebuild"), read_table(spark, root, "feed_responses")
    table = f"{folder}/delays"
    if not store.exists(spark, table):
        history.create_history(spark.createDataFrame([], REBUILT_SCHEMA), table)
    columns = REBUILT_SCHEMA.fieldNames()
    stored = history.read_history(spark, table, REBUILT_SCHEMA).select(*columns)
    updates = ops.changed_rows(stored, delays_from_responses(responses).select(*columns)).persist()
    try:
        ops.check_update_keys(updates, ["stop_id"])
        history.upsert_history(updates, table)
    finally:
        updates.unpersist()
    store.write(rejected_responses(responses), f"{folder}/rejected_responses")
    return history.read_history(spark, table, REBUILT_SCHEMA).select(*columns)
