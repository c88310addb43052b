"""Relational tables through Spark's JDBC source and sink.

Scans are split across tasks either by a numeric or time column range
(``partition_column`` with bounds) or by explicit predicates, so no single
task reads a whole table; filters on the returned frame are pushed into
the database's WHERE clause by Spark.  Streaming appends go through
``foreachBatch``; each batch carries its id, and a batch that is already
present is not appended again, which makes a retried batch idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | str | None = None,
              upper: int | str | None = None, num_partitions: int | None = None,
              predicates: Sequence[str] | None = None) -> DataFrame:
    """Read a whole table in parallel: by column range, by predicates, or in one task."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions or 8, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace a (staging) table with ``df``; ``truncate`` keeps the table's declared types."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=dict(properties or {}))


def stream_to_jdbc(stream: DataFrame, url: str, table: str, checkpoint: str,
                   properties: Mapping[str, str] | None = None,
                   batch_column: str = "batch_id") -> StreamingQuery:
    """Append every micro-batch of ``stream`` to a table, once per batch id.

    A batch that is written again after a failure adds the rows that its first
    attempt did not get into the table.
    """
    props = dict(properties or {})

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(batch_column, F.lit(int(batch_id)))
        # Creates the table before the first batch; an existing one stays as it is.
        rows.limit(0).write.jdbc(url, table, mode="append", properties=props)
        query = f"(SELECT * FROM {table} WHERE {batch_column} = {int(batch_id)}) t"
        stored = batch.sparkSession.read.jdbc(url, query, properties=props).select(*rows.columns)
        # Checkpointed, as the rows to add depend on the table that they are added to.
        rows.exceptAll(stored).checkpoint().write.jdbc(url, table, mode="append", properties=props)

    return stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).start()
