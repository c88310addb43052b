"""Jobs over the two message topics: decoding, quarantine and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import current
from tardy.operators import fields
from tardy.operators import messages as ops
from tardy.session import use_utc
from tardy.sources import topics
from tardy.sources.tables import read_table


def plan_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plan_messages")


def change_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_messages")


def all_messages(spark: SparkSession, root: str) -> DataFrame:
    return plan_messages(spark, root).unionByName(change_messages(spark, root))


def decode_plan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every plan message decoded to flat plan fields."""
    use_utc(spark)
    return ops.decode_plan_messages(plan_messages(spark, root))


def decode_change_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every change message decoded, with its codes and raw message subtree."""
    use_utc(spark)
    return ops.decode_change_messages(change_messages(spark, root))


def unwind_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message inside the change records."""
    use_utc(spark)
    return ops.unwind_messages(change_messages(spark, root))


def corrupt_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages of both topics that cannot become staging rows."""
    use_utc(spark)
    return ops.corrupt_messages(all_messages(spark, root))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Offset range and ordering health per topic partition."""
    use_utc(spark)
    return ops.topic_partition_stats(all_messages(spark, root))


def topic_snapshot(spark: SparkSession, root: str, topic: str | None = None,
                   ranges: topics.OffsetRanges | None = None) -> DataFrame:
    """Both topics (or one) as a bounded table with text payloads."""
    use_utc(spark)
    return topics.topic_snapshot(all_messages(spark, root), topic, ranges)


def hot_stops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Change-message keys sent most often."""
    use_utc(spark)
    return ops.hot_stops(change_messages(spark, root), k)


def station_message_volume(spark: SparkSession, root: str) -> DataFrame:
    """Change-message volume per station."""
    use_utc(spark)
    return ops.station_message_volume(change_messages(spark, root), read_table(spark, root, "stations"))


# Reference statements (DuckDB) ------------------------------------------------

def punctuality_to_station(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality of the departures towards every station that their planned route names."""
    use_utc(spark)
    return current.punctuality_to_station(plan_messages(spark, root), change_messages(spark, root))


def cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled departures per train type, and how many of them pass as punctual by their delay."""
    use_utc(spark)
    return current.cancellation_rate(plan_messages(spark, root), change_messages(spark, root))


def message_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field that the messages of each topic hold, with its kinds, and since when."""
    use_utc(spark)
    return fields.message_fields(all_messages(spark, root))


TOPIC_PARTITION_STATS_SQL = """
WITH m AS (
  SELECT topic, partition, "offset", timestamp, key,
         max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM (SELECT * FROM plan_messages UNION ALL SELECT * FROM change_messages)
)
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS gaps, min(timestamp) AS first_ts,
       max(timestamp) AS last_ts, count(*) FILTER (WHERE timestamp < before) AS late,
       count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM m GROUP BY topic, partition
"""

HOT_STOPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, stop_id ASC) AS INTEGER) AS rank, *
FROM (
  SELECT CAST(key AS VARCHAR) AS stop_id, count(*) AS messages, count(DISTINCT value) AS distinct_values,
         count(*) / (SELECT count(*) FROM change_messages) AS share
  FROM change_messages WHERE key IS NOT NULL GROUP BY key
) QUALIFY rank <= 10
"""
