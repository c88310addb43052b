"""The corpus pipeline: from raw documents to shuffled, deduplicated, mixed training shards.

Each stage takes ``(spark, docs, root)`` and returns the rows it keeps; all but the last
return the columns of ``documents``. :func:`run` writes every stage's result as Parquet
and reads it again for the next one, so a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.llm import decontaminate, language, mixing, ring, simhash
from tardy.llm.jobs import SHARDS, SOURCE_WEIGHTS
from tardy.session import scratch_path
from tardy.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language and label those without a label."""
    return language.drop_unidentified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut benchmark passages out and drop documents that mostly consist of them."""
    return decontaminate.remove_benchmark_passages(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return ring.assign_shards(docs, SHARDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
