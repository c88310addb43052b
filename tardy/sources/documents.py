"""The stop document collection: whole stop records as JSON, keyed by ``@id`` per collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DOCUMENT = T.StructType([
    T.StructField("@id", T.StringType()),
    T.StructField("tl", T.StructType([
        T.StructField("@f", T.StringType()),
        T.StructField("@n", T.StringType()),
        T.StructField("@c", T.StringType()),
    ])),
    T.StructField("dp", T.StructType([
        T.StructField("@pt", T.StringType()),
        T.StructField("@ct", T.StringType()),
        T.StructField("m", T.StringType()),
    ])),
])


def inferred_schema(documents: DataFrame) -> str:
    """The merged schema of every document, as DDL, from one aggregation over the collection.

    ``schema_of_variant_agg`` merges the shapes of all documents on the
    executors; only the resulting schema string reaches the driver.
    Fields whose shape differs between documents become ``VARIANT``.
    """
    row = documents.select(F.schema_of_variant_agg(F.parse_json("doc")).alias("s")).first()
    schema = row.s if row is not None and row.s else "OBJECT<>"
    return schema.replace("OBJECT<", "STRUCT<")


def document_scan(documents: DataFrame, where: Column | str | None = None,
                  schema: str | None = None) -> DataFrame:
    """The collection with each document parsed against a schema inferred from the documents.

    ``where`` filters on the stored columns (collection, doc_id,
    hour_bucket) before anything is parsed, so the filter reaches the
    Parquet scan; the schema is inferred from the filtered documents.
    """
    if where is not None:
        documents = documents.filter(where)
    ddl = schema or inferred_schema(documents)
    parsed = documents.select("doc_id", "collection", "hour_bucket",
                              F.try_variant_get(F.parse_json("doc"), "$", ddl).alias("record"))
    return parsed.select("doc_id", "collection", "hour_bucket", "record.*")
