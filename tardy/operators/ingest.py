"""Turning topic messages into staging rows, shared by streaming and batch ingestion.

A message becomes a staging row when its value is a JSON object; other
values are quarantined with their topic, partition and offset.  Rows keep
the text exactly as sent; a record without ``@id`` still gives a row (its
stop id is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions import messages as msg

PLAN_COLUMNS = ("stop_id", "c", "f", "n", "pt")
CHANGE_COLUMNS = ("stop_id", "ct", "code")
TARGET_COLUMNS = ("target", "stop_id", "c", "f", "n", "pt", "ct", "code", "ingested_at")
PLAN_TOPIC = "timetable"
CHANGE_TOPIC = "changes"


def _decoded(messages: DataFrame, decoder) -> DataFrame:
    text = msg.payload_text("value")
    return messages.withColumn("_text", text).withColumn("_r", msg.once(decoder(F.col("_text"))))


def _usable(df: DataFrame) -> Column:
    return F.col("_text").isNotNull() & F.col(f"_r.{msg.CORRUPT}").isNull()


def plan_rows(messages: DataFrame, stamp: Column) -> DataFrame:
    """Staging rows of the decodable plan messages, stamped with ``stamp``."""
    d = _decoded(messages, msg.decode_plan)
    return d.filter(_usable(d)).select(*msg.plan_fields(F.col("_r")), stamp.alias("ingested_at"))


def change_rows(messages: DataFrame, stamp: Column) -> DataFrame:
    """Staging rows of the decodable change messages, stamped with ``stamp``."""
    d = _decoded(messages, msg.decode_change)
    return d.filter(_usable(d)).select(*msg.change_fields(F.col("_r")), stamp.alias("ingested_at"))


def quarantine(messages: DataFrame, decoder) -> DataFrame:
    """Messages whose value is not a JSON object, with where they came from."""
    d = _decoded(messages, decoder)
    return d.filter(~_usable(d)).select("topic", "partition", "offset", "timestamp",
                                        F.col("_text").alias("value"))


def as_targets(plans: DataFrame | None, changes: DataFrame | None) -> DataFrame:
    """Plan and change staging rows in one frame, tagged by target table."""
    null = F.lit(None).cast("string")
    parts = []
    if plans is not None:
        parts.append(plans.select(F.lit("timetable").alias("target"), "stop_id", "c", "f", "n", "pt",
                                  null.alias("ct"), null.alias("code"), "ingested_at"))
    if changes is not None:
        parts.append(changes.select(F.lit("changes").alias("target"), "stop_id", null.alias("c"),
                                    null.alias("f"), null.alias("n"), null.alias("pt"), "ct", "code",
                                    "ingested_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_consumed(messages: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Messages outside every recorded (topic, partition, offset range)."""
    if ledger is None:
        return messages
    done = ledger.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"),
                         F.col("min_offset").alias("_lo"), F.col("max_offset").alias("_hi"))
    cond = ((messages["topic"] == done["_t"]) & (messages["partition"] == done["_p"])
            & messages["offset"].between(done["_lo"], done["_hi"]))
    return messages.join(done, cond, "left_anti")


def offset_ranges(messages: DataFrame) -> DataFrame:
    """The first and last offset of every topic partition."""
    return messages.groupBy("topic", "partition").agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
