"""Looking at a stream while developing: console output or a named in-memory table.

Both sinks bring rows to the driver, so they are for inspection only; use
``rows`` to bound what each micro-batch shows.  Production jobs write
through ``foreachBatch`` to tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def to_console(stream: DataFrame, mode: str = "append", rows: int = 20,
               checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch (append, update or complete mode)."""
    writer = (stream.writeStream.format("console").outputMode(mode)
              .option("numRows", str(rows)).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def to_memory_table(stream: DataFrame, name: str, mode: str = "append") -> StreamingQuery:
    """Expose the stream as the queryable in-memory table ``name`` (``spark.table(name)``)."""
    return stream.writeStream.format("memory").queryName(name).outputMode(mode).start()
