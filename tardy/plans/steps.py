"""The single steps of the feed pipeline, each runnable as a job over a folder of tables.

Every step here is also used inside the larger jobs; as a job of its own it
reads the tables it needs so it can be inspected and checked in isolation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions import messages as msg
from tardy.functions.times import minutes_between, parse_compact_time
from tardy.operators import delays as delay_ops
from tardy.operators import documents as doc_ops
from tardy.operators import ingest as ingest_ops
from tardy.operators import report as rep
from tardy.operators import tables as table_ops
from tardy.operators.feeds import publish_feed_stops
from tardy.operators.nested import nested_project as project_paths
from tardy.operators.nested import struct_expand as expand_struct
from tardy.plans.messages import all_messages, change_messages, plan_messages
from tardy.plans.sql import LATEST_CHANGE_SQL, LATEST_PLANS_SQL, parse_time_sql, whole_number_sql
from tardy.session import checkpoint_root, scratch_path, small_batches, use_utc
from tardy.sources import documents as doc_src
from tardy.sources import store, topics
from tardy.streaming.joins import covering_delay
from tardy.sources.tables import changes, delays, read_table, table_names, table_path, timetable
from tardy.streaming import documents as doc_sync
from tardy.streaming import ingest as ing


# Topics ---------------------------------------------------------------------------------

def payload_to_string(spark: SparkSession, root: str) -> DataFrame:
    """Both topics with key and value decoded to text."""
    use_utc(spark)
    return all_messages(spark, root).select(
        "topic", "partition", "offset", msg.payload_text("key").alias("key"),
        msg.payload_text("value").alias("value"))


def kafka_batch_source(spark: SparkSession, root: str) -> DataFrame:
    """Both topics read as one bounded table with their record metadata."""
    use_utc(spark)
    return topics.file_batch(spark, f"{root.rstrip('/')}/{{plan_messages,change_messages}}.parquet")


def _drain_to_table(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    base = scratch_path(spark, purpose)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/records/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint")
             .trigger(availableNow=True).start())
    ing.run_until_done(query)
    return spark.read.parquet(f"{base}/records").drop("batch")


def kafka_stream_source(spark: SparkSession, root: str) -> DataFrame:
    """The plan topic consumed as a stream from the earliest offset; the records it delivered."""
    use_utc(spark)
    stream = topics.file_stream(spark, table_path(root, "plan_messages"))
    return _drain_to_table(spark, stream, "topic-stream")


def kafka_multi_topic(spark: SparkSession, root: str) -> DataFrame:
    """One subscription to both topics, routed by topic: records per topic and partition."""
    use_utc(spark)
    stream = topics.file_stream(spark, f"{root.rstrip('/')}/{{plan_messages,change_messages}}.parquet")
    records = _drain_to_table(spark, stream, "multi-topic")
    return records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))


def kafka_json_sink(spark: SparkSession, root: str) -> DataFrame:
    """Every stop of the usable feed responses published as a keyed UTF-8 JSON message.

    Messages go to a topic store with the broker's record layout (one
    folder per topic); the job returns what was written.
    """
    use_utc(spark)
    out = scratch_path(spark, "published")
    messages = publish_feed_stops(read_table(spark, root, "feed_responses")).select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"), "topic")
    with small_batches(spark):
        messages.write.partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select(F.col("key").cast("string").alias("key"),
                                          F.col("value").cast("string").alias("value"), "topic")


def stream_preview_sink(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    """A preview of a stream: the first ``rows`` decoded changes of every micro-batch."""
    use_utc(spark)
    stream = topics.file_stream(spark, table_path(root, "change_messages"))
    decoded = stream.select("partition", "offset", msg.once(msg.decode_change(msg.payload_text("value"))).alias("_r"))
    preview = decoded.select("partition", "offset", *msg.change_fields(F.col("_r")))
    base = scratch_path(spark, "preview")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.limit(rows).write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    query = (preview.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/_checkpoint")
             .trigger(availableNow=True).start())
    ing.run_until_done(query)
    return spark.read.parquet(base).drop("batch")


# Decoding ---------------------------------------------------------------------------------

def json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Change messages decoded against their schema, rejects kept as text."""
    use_utc(spark)
    return change_messages(spark, root).select(
        "partition", "offset", msg.once(msg.decode_change(msg.payload_text("value"))).alias("record"))


def struct_expand(spark: SparkSession, root: str) -> DataFrame:
    """The decoded change record's fields promoted to columns."""
    return expand_struct(json_decode(spark, root), "record")


def json_raw_subtree(spark: SparkSession, root: str) -> DataFrame:
    """The message subtree of every change record as JSON text, whatever its shape."""
    d = json_decode(spark, root)
    return d.select("partition", "offset", F.col("record.@id").alias("stop_id"),
                    F.col("record.dp.m").alias("m_raw"))


def message_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of each change record's messages in order, and the last one."""
    raw = json_raw_subtree(spark, root)
    return raw.select("partition", "offset", "stop_id", msg.message_codes("m_raw").alias("codes"),
                      msg.last_code("m_raw").alias("code"))


def flatten_timetable(spark: SparkSession, root: str) -> DataFrame:
    """Plan messages flattened to the five plan fields (undecodable ones dropped)."""
    use_utc(spark)
    return ingest_ops.plan_rows(plan_messages(spark, root), F.col("timestamp")).drop("ingested_at")


def flatten_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change messages flattened to stop id, changed time and last code."""
    use_utc(spark)
    return ingest_ops.change_rows(change_messages(spark, root), F.col("timestamp")).drop("ingested_at")


def ingest_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Decoded plan rows stamped with the processing time, one value for the whole run."""
    use_utc(spark)
    return ingest_ops.plan_rows(plan_messages(spark, root), F.current_timestamp())


# Staging and delays ---------------------------------------------------------------------------

def drop_null_changes(spark: SparkSession, root: str) -> DataFrame:
    """Staged changes that carry a changed time."""
    use_utc(spark)
    return changes(spark, root).filter(F.col("ct").isNotNull())


def sort_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Staged changes ordered by ingestion time, newest first (a range-partitioned sort)."""
    use_utc(spark)
    return changes(spark, root).orderBy(F.col("ingested_at").desc_nulls_last(), F.col("stop_id"),
                                        F.col("ct").desc_nulls_last(), F.col("code").desc_nulls_last())


def preview_limit(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` staged changes in newest-first order (a top-k, not a full sort)."""
    return sort_newest_first(spark, root).limit(n)


def plan_change_join(spark: SparkSession, root: str) -> DataFrame:
    """Latest plan per stop left-joined to its latest change, all values raw."""
    use_utc(spark)
    plans = delay_ops.latest_plans(timetable(spark, root)).drop("ingested_at")
    latest = delay_ops.latest_change(changes(spark, root))
    return plans.select("stop_id", "c", "f", "n", "pt").join(latest, "stop_id", "left")


def default_to_planned(spark: SparkSession, root: str) -> DataFrame:
    """The departure used per stop: the changed time, or the planned one without a change."""
    j = plan_change_join(spark, root)
    return j.select("stop_id", "pt", "ct", F.coalesce("ct", "pt").alias("departure"))


def compact_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every staged planned and changed time string with its parsed wall-clock value."""
    use_utc(spark)
    values = (timetable(spark, root).select(F.lit("timetable.pt").alias("source"), F.col("pt").alias("value"))
              .unionByName(changes(spark, root).select(F.lit("changes.ct").alias("source"),
                                                       F.col("ct").alias("value"))))
    return values.select("source", "value", parse_compact_time("value").alias("parsed"))


def delay_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The delay of every stored stop recomputed from its planned and used departures."""
    use_utc(spark)
    return delays(spark, root).select("stop_id", "pt", "ct", minutes_between("pt", "ct").alias("delay"))


def square_values(spark: SparkSession, root: str) -> DataFrame:
    """Each stored delay and its square (the terms of a variance)."""
    use_utc(spark)
    d = delays(spark, root)
    return d.select("stop_id", "delay", (F.col("delay") * F.col("delay")).alias("delay_squared"))


def report_casts(spark: SparkSession, root: str) -> DataFrame:
    """Train number as a whole number and delay as whole minutes, per stored stop."""
    use_utc(spark)
    e = rep.enrich(delays(spark, root))
    return e.select("stop_id", "n", "delay")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Minute, hour, day, weekday, month and year of every stored planned departure."""
    use_utc(spark)
    e = rep.enrich(delays(spark, root))
    return e.select("stop_id", "pt", "minute", "hour", "day", "weekday", "month", "year")


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every table in the folder."""
    use_utc(spark)
    counts = None
    for name in table_names(spark, root):
        part = read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def sql_over_view(spark: SparkSession, root: str) -> DataFrame:
    """Departures and mean delay per train type, written in SQL over a view of the history."""
    use_utc(spark)
    name = f"delays_{abs(hash(root)) % 10**8}"
    delays(spark, root).createOrReplaceTempView(name)
    return spark.sql(f"SELECT c, count(*) AS stops, avg(delay) AS mean_delay FROM {name} GROUP BY c")


# Tables ---------------------------------------------------------------------------------------

def create_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """A new delay history: created empty and typed as it is absent, then filled with the stored rows."""
    use_utc(spark)
    table = f"{scratch_path(spark, 'history')}/delays"
    store.create_if_absent(spark, table, table_ops.DELAYS_SCHEMA)
    created = store.read(spark, table)
    return created.unionByName(delays(spark, root).select(*created.columns))


def stage_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The computed delays written over a staging table (what it held before is replaced)."""
    use_utc(spark)
    path = f"{scratch_path(spark, 'stage')}/temp_table"
    computed = delay_ops.compute_delays(timetable(spark, root), changes(spark, root))
    computed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The history with the computed delays upserted (the stored table stays as it is)."""
    use_utc(spark)
    checkpoint_root(spark)
    # The key check and the result both read the updates.
    updates = delay_ops.compute_delays(timetable(spark, root), changes(spark, root)).checkpoint()
    return table_ops.keyed_upsert(delays(spark, root), updates)


def retention_purge(spark: SparkSession, root: str) -> DataFrame:
    """Staged changes that survive a 24-hour retention as of the newest staged change (lazy)."""
    use_utc(spark)
    ch = changes(spark, root)
    newest = ch.agg(F.max("ingested_at")).scalar()
    return table_ops.purge(ch, table_ops.cutoff_column(newest, dt.timedelta(hours=24)))


# Documents ------------------------------------------------------------------------------------

def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_documents")


def nested_project(spark: SparkSession, root: str) -> DataFrame:
    """Six nested document paths flattened to path-named columns."""
    use_utc(spark)
    parsed = doc_src.document_scan(_documents(spark, root), "collection = 'timetable'")
    return project_paths(parsed, ["tl.@f", "tl.@n", "tl.@c", "dp.@pt", "dp.@ppth", "ar"])


def hour_bucket_filter(spark: SparkSession, root: str) -> DataFrame:
    """Plan documents of the newest hour bucket."""
    use_utc(spark)
    docs = _documents(spark, root)
    newest = docs.filter(F.col("collection") == "timetable").agg(F.max("hour_bucket")).scalar()
    return docs.filter(F.col("hour_bucket") == newest)


def unwind_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per plan document and attached change, keeping plans without any change."""
    use_utc(spark)
    nested = doc_ops.lookup_nested(_documents(spark, root))
    return nested.select("doc_id", "pt", F.explode_outer("changes").alias("change")).select(
        "doc_id", "pt", F.col("change.ct").alias("ct"), F.col("change.code").alias("code"))


def document_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The collection with every topic message applied in one batch: the latest message per id wins."""
    use_utc(spark)
    run_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    incoming = doc_sync.message_documents(all_messages(spark, root), run_at)
    merged = doc_sync.merge_documents(doc_sync.seed_collection(_documents(spark, root)), incoming)
    return merged.select(*doc_sync.COLLECTION_COLUMNS)


# Streams --------------------------------------------------------------------------------------

def stream_dedup(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Staged plan rows read as a stream, whole-row repeats removed with bounded state.

    ``delay`` is how far rows may arrive behind newer ones; by default the time that the
    stored rows span, so that no order of their files makes a row late.
    """
    use_utc(spark)
    path = table_path(root, "timetable")
    schema = spark.read.parquet(path).schema
    stream = spark.readStream.schema(schema).parquet(topics.as_glob(path))
    delay = delay or covering_delay(timetable(spark, root), "ingested_at")
    deduped = stream.withWatermark("ingested_at", delay).dropDuplicates()
    return _drain_to_table(spark, deduped, "dedup")


def stream_watermark(spark: SparkSession, root: str, delay: str | None = None) -> DataFrame:
    """Both topics as one stream with a watermark on the message time.

    The watermark bounds the state that removes redelivered copies of a
    message (same topic, partition and offset). ``delay`` is how far messages may
    arrive behind newer ones; by default the time that both topics span.
    """
    use_utc(spark)
    both = read_table(spark, root, "plan_messages").unionByName(read_table(spark, root, "change_messages"))
    delay = delay or covering_delay(both, "timestamp")
    stream = topics.file_stream(spark, f"{root.rstrip('/')}/{{plan_messages,change_messages}}.parquet")
    unique = (stream.withWatermark("timestamp", delay)
              .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    return _drain_to_table(spark, unique.select("topic", "partition", "offset", "timestamp"), "watermark")


def resumable_drain(spark: SparkSession, root: str) -> DataFrame:
    """The change topic drained twice from one checkpoint: the second run adds nothing."""
    use_utc(spark)
    base = scratch_path(spark, "drain")
    target = ing.IngestTarget(f"{base}/changes", f"{base}/quarantine", f"{base}/_checkpoint")
    for _ in range(2):
        ing.run_until_done(ing.start_change_ingest(
            topics.file_stream(spark, table_path(root, "change_messages")), target))
    return spark.read.parquet(target.table).drop("batch", "ingest_date")


# Reference statements (DuckDB) --------------------------------------------------------------

DROP_NULL_CHANGES_SQL = "SELECT * FROM changes WHERE ct IS NOT NULL"

PLAN_CHANGE_JOIN_SQL = f"""
WITH plans AS ({LATEST_PLANS_SQL}), latest AS ({LATEST_CHANGE_SQL})
SELECT p.stop_id, p.c, p.f, p.n, p.pt, l.ct, l.code, l.ingested_at
FROM plans p LEFT JOIN latest l USING (stop_id)
"""

DEFAULT_TO_PLANNED_SQL = f"""
SELECT stop_id, pt, ct, coalesce(ct, pt) AS departure FROM ({PLAN_CHANGE_JOIN_SQL})
"""

COMPACT_TIME_PARSE_SQL = f"""
SELECT 'timetable.pt' AS source, pt AS value, {parse_time_sql('pt')} AS parsed FROM timetable
UNION ALL
SELECT 'changes.ct', ct, {parse_time_sql('ct')} FROM changes
"""

DELAY_MINUTES_SQL = """
SELECT stop_id, pt, ct, CAST(date_diff('second', pt, ct) AS DOUBLE) / 60 AS delay FROM delays
"""

SQUARE_VALUES_SQL = "SELECT stop_id, delay, delay * delay AS delay_squared FROM delays"

REPORT_CASTS_SQL = f"""
SELECT stop_id, {whole_number_sql('n')} AS n, CAST(trunc(coalesce(delay, 0)) AS BIGINT) AS delay FROM delays
"""

CALENDAR_PARTS_SQL = """
SELECT stop_id, pt, CAST(coalesce(minute(pt), 0) AS SMALLINT) AS minute, CAST(coalesce(hour(pt), 0) AS SMALLINT) AS hour,
       CAST(coalesce(day(pt), 0) AS SMALLINT) AS day, dayname(pt) AS weekday, monthname(pt) AS month,
       strftime(pt, '%Y') AS year
FROM delays
"""

SQL_OVER_VIEW_SQL = "SELECT c, count(*) AS stops, avg(delay) AS mean_delay FROM delays GROUP BY c"

RETENTION_PURGE_SQL = """
SELECT * FROM changes
WHERE ingested_at >= (SELECT max(ingested_at) FROM changes) - INTERVAL 24 HOUR OR ingested_at IS NULL
"""

STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM timetable"

STREAM_WATERMARK_SQL = """
SELECT DISTINCT topic, partition, "offset", timestamp
FROM (SELECT * FROM plan_messages UNION ALL SELECT * FROM change_messages)
"""

PREVIEW_LIMIT_SQL = """
SELECT * FROM changes
ORDER BY ingested_at DESC NULLS LAST, stop_id ASC NULLS LAST, ct DESC NULLS LAST, code DESC NULLS LAST
LIMIT 20
"""
