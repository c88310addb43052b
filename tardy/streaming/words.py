"""Running word count over a stream of text records, reported in complete mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.sources import store


def words(texts: DataFrame, column: str = "text") -> DataFrame:
    """One row per word: texts split on the single space character only.

    Other white space stays inside words; leading, trailing or repeated
    spaces give empty words.  NULL text gives no words.
    """
    return texts.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))


def word_counts(texts: DataFrame, column: str = "text") -> DataFrame:
    return words(texts, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_count(texts: DataFrame, table: str, checkpoint: str, column: str = "text",
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep running counts across micro-batches and write the full table after each one.

    The counts live in the aggregation state; complete mode hands every
    micro-batch the whole table, which becomes the table's new snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, table)

    return (word_counts(texts, column).writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
