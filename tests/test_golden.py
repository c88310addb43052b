"""Hand-worked cases for decoding, time parsing and in-batch repeats."""

import datetime as dt
import json
import tempfile

from tardy.functions.times import parse_compact_time
from tardy.sources.topics import RECORD, file_stream


def _messages(spark, values, topic="changes"):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if v is None else v.encode("utf-8"), topic, 0, i, t, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD)


def test_time_parsing_rules(spark):
    df = spark.createDataFrame([("9901010000",), ("2413010000",), ("24013123",), ("",), ("2402300815",),
                                ("2403010860",), (None,), ("2403310230",)], "s string")
    got = [r[0] for r in df.select(parse_compact_time("s")).collect()]
    assert got == [dt.datetime(2099, 1, 1), None, None, None, None, None, None, dt.datetime(2024, 3, 31, 2, 30)]
