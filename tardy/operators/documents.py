"""Operators over the stop document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.messages import last_code
from tardy.sources.documents import DOCUMENT

PLAN = "timetable"
CHANGE = "changes"


def _parsed(documents: DataFrame, collection: str) -> DataFrame:
    # Copies of a document are identical rows: keep one.
    return (documents.filter(F.col("collection") == collection).distinct()
            .withColumn("_d", F.from_json("doc", DOCUMENT)))


def document_hour_view(documents: DataFrame, bucket: int | Column) -> DataFrame:
    """Plan documents of one hour bucket with their change document, six fields flattened."""
    b = bucket if isinstance(bucket, Column) else F.lit(int(bucket))
    plans = _parsed(documents.filter(F.col("hour_bucket") == b), PLAN).select(
        "doc_id", F.col("_d.tl.@f").alias("tl_f"), F.col("_d.tl.@n").alias("tl_n"),
        F.col("_d.tl.@c").alias("tl_c"), F.col("_d.dp.@pt").alias("dp_pt"))
    changes = _parsed(documents, CHANGE).select(
        "doc_id", F.col("_d.dp.@ct").alias("changes_dp_ct"), F.col("_d.dp.m").alias("changes_dp_m"))
    return plans.join(changes, "doc_id", "left").select(
        "tl_f", "tl_n", "tl_c", "dp_pt", "changes_dp_ct", "changes_dp_m")


def lookup_nested(documents: DataFrame) -> DataFrame:
    """Every plan document with the (ct, code) list of its change documents.

    The list is sorted by ct, then code, NULLs first, and is empty when no
    change document matches.  Change documents are reduced to their list
    per id before the join, so each plan meets one row.
    """
    plans = _parsed(documents, PLAN).select("doc_id", F.col("_d.dp.@pt").alias("pt"))
    changes = _parsed(documents, CHANGE).select(
        "doc_id", F.struct(F.col("_d.dp.@ct").alias("ct"), last_code(F.col("_d.dp.m")).alias("code")).alias("_c"))
    lists = changes.groupBy("doc_id").agg(F.sort_array(F.collect_list("_c")).alias("changes"))
    empty = F.array().cast("array<struct<ct:string,code:string>>")
    return plans.join(lists, "doc_id", "left").select(
        "doc_id", "pt", F.coalesce(F.col("changes"), empty).alias("changes"))
