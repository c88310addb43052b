"""The field inventory of the topics against a plain recursive version."""

import datetime as dt
import json

from tardy.operators import fields
from tardy.plans import messages

from .conftest import data_root, duck, spark_rows


def walk(value, path, found):
    kinds = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
    if path is not None:
        found.add((path, kinds[type(value)]))
    if isinstance(value, dict):
        for key, child in value.items():
            walk(child, key if path is None else f"{path}.{key}", found)
    if isinstance(value, list):
        for child in value:
            walk(child, f"{path}[]", found)


def test_fields_of_stored_topics(spark):
    for scale in ("sf0.01", "odd"):
        expected = {}
        rows = duck(data_root(scale)).execute(
            "SELECT topic, value, timestamp FROM plan_messages UNION ALL SELECT topic, value, timestamp FROM change_messages").fetchall()
        for topic, value, at in rows:
            found = set()
            try:
                message = json.loads((value or b"").decode("utf-8", "replace"))
            except ValueError:
                continue
            if isinstance(message, dict):
                walk(message, None, found)
            for field in found:
                expected.setdefault((topic, *field), []).append(at.replace(tzinfo=None))
        got = {r[:3]: r[3:] for r in map(tuple, messages.message_fields(spark, data_root(scale)).collect())}
        assert got == {key: (len(times), min(times), max(times)) for key, times in expected.items()}


def test_shapes_keys_and_broken_values(spark, monkeypatch):
    monkeypatch.setattr(fields, "HELD_FIELDS", 2)
    at = dt.datetime(2024, 3, 1)
    values = [
        b'{"a": {}, "a": [1, {"b": null}, {"b": 2e999}], "\\u0063": true}', b' {"a":[]}\n', b'{"\\ud800": 1}', b'{"": {"x": "\xff"}}',
        b'{"a": NaN}', b'{"a": 1} x', b'[{"a": 1}]', b'"a"', b"", None, b'{"a": ' + b"[" * 100_000, b'{"n": ' + b"9" * 5000 + b"}",
    ]
    rows = spark.createDataFrame([("t", v, at if i else None) for i, v in enumerate(values)], "topic string, value binary, timestamp timestamp")
    found = spark_rows(fields.message_fields(rows), ["path", "kind", "messages", "first_at"])
    assert sorted(found, key=lambda r: r[:2]) == [
        ("", "object", 1, at), (".x", "string", 1, at), ("?", "number", 1, at), ("a", "array", 2, at), ("a[]", "number", 1, None),
        ("a[]", "object", 1, None), ("a[].b", "null", 1, None), ("a[].b", "number", 1, None), ("c", "boolean", 1, None), ("n", "number", 1, at)]
