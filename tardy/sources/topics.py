"""Message topics as DataFrames, in batch and as streams.

A topic is read either from a Kafka cluster (``kafka_*``) or from files
holding the same record layout as Spark's Kafka source: ``key binary,
value binary, topic string, partition int, offset bigint, timestamp
timestamp, timestampType int``.  Everything downstream only relies on
those columns, so the decoders and jobs are the same for both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.functions.messages import payload_text

RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OffsetRanges = Mapping[int, tuple[int | None, int | None]]


def kafka_batch(spark: SparkSession, servers: str, topics: Sequence[str],
                starting: str = "earliest", ending: str = "latest",
                options: Mapping[str, str] | None = None) -> DataFrame:
    """A bounded read of Kafka topics (needs the Kafka connector on the classpath)."""
    reader = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting).option("endingOffsets", ending))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str],
                 starting: str = "earliest", options: Mapping[str, str] | None = None) -> DataFrame:
    """A streaming read of one or several Kafka topics from the given starting offsets."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_batch(spark: SparkSession, path: str) -> DataFrame:
    """Topic records stored as Parquet with the Kafka record layout."""
    return spark.read.schema(RECORD).parquet(path)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Topic records stored as Parquet, read as a stream: new files are new messages.

    A backlog is read in micro-batches of ``max_files_per_trigger`` files, so that its
    length does not decide the size of a batch.
    """
    return (spark.readStream.schema(RECORD).format("parquet")
            .option("maxFilesPerTrigger", max_files_per_trigger).load(as_glob(path)))


def as_glob(path: str) -> str:
    """A path as a glob, so a stream can watch a single file as well as a folder."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"


def in_ranges(messages: DataFrame, ranges: OffsetRanges | None) -> DataFrame:
    """Keep messages whose offset lies in ``[start, end)`` of their partition's range.

    ``None`` keeps everything; a partition missing from ``ranges`` is read
    whole, and a ``None`` bound means the earliest or latest offset.
    """
    if not ranges:
        return messages
    listed = F.lit(False)
    cond = F.lit(False)
    for part, (start, end) in ranges.items():
        clause = F.col("partition") == int(part)
        listed = listed | clause
        if start is not None:
            clause = clause & (F.col("offset") >= int(start))
        if end is not None:
            clause = clause & (F.col("offset") < int(end))
        cond = cond | clause
    return messages.filter(cond | ~listed)


def topic_snapshot(messages: DataFrame, topic: str | None = None,
                   ranges: OffsetRanges | None = None) -> DataFrame:
    """A bounded range of a topic with its metadata and text payload, nothing parsed."""
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    messages = in_ranges(messages, ranges)
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("key").isNotNull(), payload_text("key")).alias("key"),
        F.when(F.col("value").isNotNull(), payload_text("value")).alias("value"))
