"""Draining both topics into the stop document collection.

Each run consumes the messages that arrived after the committed offsets
(``availableNow`` with a checkpoint), keeps per (collection, ``@id``) the
message latest by (timestamp, partition, offset), and replaces those
documents whole.  Plan documents get the hour bucket of the run as an
integer ``timestamp`` field.  Each document is stored with the position
of the message it came from, so a later run only replaces a document with
a newer message.  The collection is a history partitioned by the month a
document was first seen (:mod:`tardy.sources.history`), so a run rewrites
only the partitions of the documents it replaces or adds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.messages import json_object, once, payload_text, string_id
from tardy.functions.times import hour_bucket
from tardy.operators.delays import latest_by
from tardy.sources import store
from tardy.sources.history import create_history, read_history, upsert_history

TOPIC_COLLECTIONS = {"timetable": "timetable", "changes": "changes"}
ORDER = ["_ts", "_partition", "_offset"]
COLLECTION_COLUMNS = ["doc_id", "collection", "hour_bucket", "doc"]
KEYS = ["collection", "doc_id"]
SEEN = "_first_seen"
STORED = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("collection", T.StringType()),
    T.StructField("hour_bucket", T.IntegerType()), T.StructField("doc", T.StringType()),
    T.StructField("_ts", T.TimestampType()), T.StructField("_partition", T.IntegerType()),
    T.StructField("_offset", T.LongType()), T.StructField(SEEN, T.TimestampType()),
])


def with_field(json_object: Column, name: str, value: Column) -> Column:
    """A JSON object text with one more trailing field (a later duplicate key wins on parse)."""
    body = F.regexp_replace(json_object, r"\s+$", "")
    member = F.concat(F.lit(f'"{name}":'), value.cast("string"))
    return F.when(body.rlike(r"^\s*\{\s*\}$"), F.concat(F.lit("{"), member, F.lit("}"))).otherwise(
        F.concat(F.regexp_replace(body, r"\}$", ""), F.lit(","), member, F.lit("}")))


def message_documents(messages: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Documents carried by messages: JSON objects with a string ``@id``, one per message."""
    collection = F.create_map(*[x for k, v in TOPIC_COLLECTIONS.items() for x in (F.lit(k), F.lit(v))])
    text = payload_text("value")
    both = once(F.struct(json_object(text).alias("_object"), F.try_parse_json(text).alias("_v")))
    parsed = messages.select(collection[F.col("topic")].alias("collection"), text.alias("_text"),
                             both.alias("_both"), F.col("timestamp").alias("_ts"),
                             F.col("partition").alias("_partition"), F.col("offset").alias("_offset")).select("*", "_both.*")
    usable = F.col("_object").isNotNull() & F.col("doc_id").isNotNull() & F.col("collection").isNotNull()
    bucket = hour_bucket(F.lit(run_at).cast("timestamp"), 1)
    is_plan = F.col("collection") == "timetable"
    return parsed.withColumn("doc_id", string_id("_text", F.col("_v"))).filter(usable).select(
        "doc_id", "collection",
        F.when(is_plan, bucket).alias("hour_bucket"),
        F.when(is_plan, with_field(F.col("_text"), "timestamp", bucket)).otherwise(F.col("_text")).alias("doc"),
        *ORDER)


def merge_documents(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per (collection, doc_id), the document from the latest message; others unchanged.

    Stored documents without a message position rank below any message.
    """
    both = current.select(*COLLECTION_COLUMNS, *ORDER).unionByName(incoming.select(*COLLECTION_COLUMNS, *ORDER))
    return latest_by(both, ["collection", "doc_id"], ORDER, ["hour_bucket", "doc"]).select(
        *COLLECTION_COLUMNS, *ORDER)


def seed_collection(documents: DataFrame) -> DataFrame:
    """An existing collection in the stored layout, without message positions."""
    return documents.select(*COLLECTION_COLUMNS, F.lit(None).cast("timestamp").alias("_ts"),
                            F.lit(None).cast("int").alias("_partition"), F.lit(None).cast("long").alias("_offset"))


def newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming documents whose message is newer than the stored one (or that are new)."""
    positions = stored.select(*KEYS, *[F.col(c).alias(f"_stored{c}") for c in ORDER]).join(
        incoming.select(*KEYS), KEYS, "left_semi")
    joined = incoming.join(positions, KEYS, "left")
    newer = F.struct(*[F.col(c) for c in ORDER]) > F.struct(*[F.col(f"_stored{c}") for c in ORDER])
    return joined.filter(F.col("_stored_ts").isNull() | newer).drop(*[f"_stored{c}" for c in ORDER])


def laid_over(documents: DataFrame, drained: DataFrame) -> DataFrame:
    """``documents`` with every document of ``drained`` in place of the stored one or beside them.

    Nothing is written: the stored documents are read from where they are.
    """
    kept = documents.select(*COLLECTION_COLUMNS).join(drained.select(*KEYS), KEYS, "left_anti")
    return kept.select(*COLLECTION_COLUMNS).unionByName(drained.select(*COLLECTION_COLUMNS))


def drain(messages: DataFrame, collection_table: str, checkpoint: str, run_at: dt.datetime) -> DataFrame:
    """Consume the new messages of a streaming frame into the collection, then stop.

    The table is created if absent.  Returns the collection after the run.
    """
    spark = messages.sparkSession
    if not store.exists(spark, collection_table):
        create_history(spark.createDataFrame([], STORED), collection_table, date_column=SEEN)

    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = latest_by(message_documents(batch, run_at), KEYS, ORDER, ["hour_bucket", "doc"])
        incoming = incoming.withColumn(SEEN, F.lit(run_at).cast("timestamp"))
        stored = read_history(spark, collection_table, STORED)
        fresh = newer_than_stored(incoming, stored).select(*STORED.fieldNames()).persist()
        try:
            upsert_history(fresh, collection_table, keys=KEYS, date_column=SEEN)
        finally:
            fresh.unpersist()

    query = (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_history(spark, collection_table, STORED).select(*COLLECTION_COLUMNS, *ORDER)
