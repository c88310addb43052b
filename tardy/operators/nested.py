"""Projection of nested records into flat, path-named columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _path_name(parts: Sequence[str]) -> str:
    return "_".join(p.replace("@", "") for p in parts)


def _leaves(dtype: T.DataType, parts: list[str]) -> list[list[str]]:
    if isinstance(dtype, T.StructType):
        out = []
        for field in dtype.fields:
            out.extend(_leaves(field.dataType, [*parts, field.name]))
        return out
    return [parts]


def _resolve(schema: T.StructType, parts: Sequence[str]) -> T.DataType | None:
    dtype: T.DataType = schema
    for p in parts:
        if not isinstance(dtype, T.StructType) or p not in dtype.fieldNames():
            return None
        dtype = dtype[p].dataType
    return dtype


def _column(parts: Sequence[str]) -> Column:
    col = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        col = col[p]
    return col


def nested_project(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Keep the given dotted paths, flattened to columns named by their parts joined with ``_``.

    A path that ends in a struct contributes each of its leaves; arrays are
    kept whole; ``@`` is dropped from names.  A path missing from the
    schema gives a NULL string column.
    """
    cols = []
    for path in paths:
        parts = path.split(".")
        dtype = _resolve(df.schema, parts)
        if dtype is None:
            cols.append(F.lit(None).cast("string").alias(_path_name(parts)))
            continue
        for leaf in _leaves(dtype, parts):
            cols.append(_column(leaf).alias(_path_name(leaf)))
    return df.select(*cols)


def struct_expand(df: DataFrame, column: str) -> DataFrame:
    """Promote every field of a struct column to a column of its own."""
    others = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*others, F.col(f"`{column}`.*"))
