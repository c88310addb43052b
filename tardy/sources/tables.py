"""Read the project's tables from a folder of Parquet files.

Each table is stored as ``<root>/<name>.parquet`` (a file or a folder of
part files).  Readers only declare the scan; Spark prunes columns and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stations", "feed_responses", "plan_messages", "change_messages",
    "timetable", "changes", "delays", "stop_documents", "documents",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_names(spark: SparkSession, root: str) -> list[str]:
    """The names of all tables in the folder ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in files]
    return sorted(name.removesuffix(".parquet") for name in names if name.endswith(".parquet"))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def timetable(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "timetable")


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "changes")


def delays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delays")
