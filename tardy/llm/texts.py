"""Run a function over every whole text of a table, inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARROW_TYPES = {
    "bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}


def scan_texts(rows: DataFrame, make_scan: Callable[[], Callable[..., tuple]], added: str, beside: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the column ``text`` replaced by what a scan of it returns.

    ``make_scan`` runs once per task and returns the function that takes one
    whole text as UTF-8 bytes (a NULL text as empty bytes) and returns one value
    for each column of ``added``, a schema string. One text is held at a time. The scan
    also takes the values of the columns ``beside``, which are replaced as well.
    """
    fields = StructType.fromDDL(added)
    kept = [f for f in rows.schema.fields if f.name not in ("text", *beside)]
    kinds = [ARROW_TYPES[f.dataType.simpleString()] for f in fields]
    names = [f.name for f in kept] + fields.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = make_scan()
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                texts = batch.column("text").cast(pa.binary())
                values = zip(texts, *(batch.column(name) for name in beside))
                found = zip(*(scan(text.as_py() or b"", *(v.as_py() for v in others)) for text, *others in values))
                new = [pa.array(values, kind) for values, kind in zip(found, kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + new, names)

    return rows.mapInArrow(run, StructType(kept + fields.fields))
