"""Which fields and shapes the topics' messages hold, to notice a field that the feed has changed.

Every value inside a message is named by its path: the keys from the top joined by ``.``, with
``[]`` for any element of an array. The tasks count whole batches of messages, so the shuffle
carries one row per field and task, not one per value.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fields that a task counts before it passes them on; messages whose keys are ids have any number of them.
HELD_FIELDS = 100_000

_KINDS = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
_COUNTS = pa.schema([("topic", pa.string()), ("path", pa.string()), ("kind", pa.string()),
                     ("messages", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def fields_of(payload: bytes | None) -> set[tuple[str, str]]:
    """Path and kind of every value inside a JSON object; nothing for any other payload.

    Of a repeated key the last value counts. Invalid UTF-8 reads as U+FFFD.
    """
    try:
        message = json.loads((payload or b"").decode("utf-8", "replace"), parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [(None, message)] if isinstance(message, dict) else []
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner: Iterable = ((key if path is None else f"{path}.{key}", child) for key, child in value.items())
        else:
            inner = ((f"{path}[]", child) for child in value)
        for name, child in inner:
            found.add((name, _KINDS[type(child)]))
            if isinstance(child, (dict, list)):
                waiting.append((name, child))
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[tuple, list] = {}

    def counted() -> pa.RecordBatch:
        rows = [(topic, path.encode("utf-8", "replace").decode(), kind, *counts) for (topic, path, kind), counts in held.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COUNTS)], schema=_COUNTS)

    for batch in batches:
        for topic, value, at in zip(*(batch.column(c).to_pylist() for c in ("topic", "value", "at"))):
            for path, kind in fields_of(value):
                counts = held.setdefault((topic, path, kind), [0, at, at])
                counts[0] += 1
                if at is not None:
                    counts[1] = at if counts[1] is None else min(counts[1], at)
                    counts[2] = at if counts[2] is None else max(counts[2], at)
            if len(held) >= HELD_FIELDS:
                yield counted()
                held.clear()
    if held:
        yield counted()


def message_fields(messages: DataFrame) -> DataFrame:
    """One row per topic, path and kind: the messages with such a value, and the times of the first and last of them."""
    counts = messages.select("topic", "value", F.unix_micros("timestamp").alias("at")).mapInArrow(
        _count, "topic string, path string, kind string, messages bigint, first bigint, last bigint")
    return counts.groupBy("topic", "path", "kind").agg(
        F.sum("messages").alias("messages"), F.timestamp_micros(F.min("first")).alias("first_at"),
        F.timestamp_micros(F.max("last")).alias("last_at"))
