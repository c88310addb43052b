import collections
import datetime as dt
import json
import tempfile
from tardy.sources.topics import RECORD, file_stream

from .conftest import data_root, duck


def _parse(s):
    if s is None or len(s) != 10 or not s.isdigit():
        return None
    try:
        return dt.datetime.strptime("20" + s, "%Y%m%d%H%M")
    except ValueError:
        return None


def _messages(spark, rows, topic):
    recs = [(None, json.dumps(doc).encode(), topic, 0, i, ts, 0) for i, (doc, ts) in enumerate(rows)]
    return spark.createDataFrame(recs, RECORD)


def test_memory_preview_is_queryable(spark):
    from tardy.streaming.preview import to_memory_table
    root = data_root("sf0.001")
    query = to_memory_table(file_stream(spark, f"{root}/change_messages.parquet").select("partition", "offset"),
                            "change_preview")
    query.processAllAvailable()
    query.stop()
    assert spark.table("change_preview").count() == duck(root).execute(
        "SELECT count(*) FROM change_messages").fetchall()[0][0]


def test_console_preview_runs_and_stops(spark, capsys):
    from tardy.streaming.preview import to_console
    root = data_root("sf0.001")
    query = to_console(file_stream(spark, f"{root}/plan_messages.parquet").select("partition", "offset"), rows=3)
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None and query.lastProgress["numInputRows"] > 0
