"""Jobs over the stop document collection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.operators import documents as ops
from tardy.session import scratch_path, use_utc
from tardy.sources import documents as src
from tardy.sources.tables import read_table
from tardy.sources.topics import file_stream
from tardy.streaming import documents as sync


def stop_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_documents")


def document_scan(spark: SparkSession, root: str, where: Column | str | None = None) -> DataFrame:
    """The document collection parsed with a schema inferred from the documents."""
    use_utc(spark)
    return src.document_scan(stop_documents(spark, root), where)


def document_hour_view(spark: SparkSession, root: str, bucket: int | None = None) -> DataFrame:
    """Plan documents of one hour with their change document; default the newest hour."""
    use_utc(spark)
    docs = stop_documents(spark, root)
    if bucket is None:
        newest = docs.filter(F.col("collection") == "timetable").agg(F.max("hour_bucket")).scalar()
        return ops.document_hour_view(docs, newest)
    return ops.document_hour_view(docs, bucket)


def lookup_nested(spark: SparkSession, root: str) -> DataFrame:
    """Every plan document with the list of its change documents."""
    use_utc(spark)
    return ops.lookup_nested(stop_documents(spark, root))


def document_sync(spark: SparkSession, root: str, run_at: dt.datetime | None = None) -> DataFrame:
    """Drain both topics once and return the document collection with their documents.

    Only the documents that arrived are written; no stored document came from a message,
    so each of them gives way to the drained one with its key.
    """
    use_utc(spark)
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    base = scratch_path(spark, "documents")
    messages = file_stream(spark, f"{root.rstrip('/')}/{{plan_messages,change_messages}}.parquet")
    drained = sync.drain(messages, f"{base}/stop_documents", f"{base}/_checkpoint", run_at)
    return sync.laid_over(stop_documents(spark, root), drained)


_PLAN_DOCS = "SELECT DISTINCT * FROM stop_documents WHERE collection = 'timetable'"
_CHANGE_DOCS = "SELECT DISTINCT * FROM stop_documents WHERE collection = 'changes'"

DOCUMENT_HOUR_VIEW_NEWEST_SQL = f"""
SELECT json_extract_string(p.doc, '$.tl."@f"') AS tl_f, json_extract_string(p.doc, '$.tl."@n"') AS tl_n,
       json_extract_string(p.doc, '$.tl."@c"') AS tl_c, json_extract_string(p.doc, '$.dp."@pt"') AS dp_pt,
       json_extract_string(ch.doc, '$.dp."@ct"') AS changes_dp_ct,
       CAST(json_extract(ch.doc, '$.dp.m') AS VARCHAR) AS changes_dp_m
FROM ({_PLAN_DOCS}) p LEFT JOIN ({_CHANGE_DOCS}) ch USING (doc_id)
WHERE p.hour_bucket = (SELECT max(hour_bucket) FROM stop_documents WHERE collection = 'timetable')
"""
