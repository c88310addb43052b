"""The scheduled hour over live tables, on messages made up for the tests and on the stored tables."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tardy.operators import ingest, tables as ops
from tardy.plans import hourly
from tardy.sources import live_tables
from tardy.sources.topics import RECORD

from .conftest import assert_same_rows, data_root, spark_rows

HOUR = dt.datetime(2024, 3, 1, 8, tzinfo=dt.timezone.utc)


def topic(spark, name, values, first=0):
    rows = [(None, v.encode() if isinstance(v, str) else json.dumps(v).encode(), name, i % 2, first + i // 2, HOUR, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD)


def plan(stop, pt="2403010900"):
    return {"@id": stop, "tl": {"@c": "RE", "@f": "N", "@n": "1"}, "dp": {"@pt": pt}}


def change(stop, ct, code="7"):
    return {"@id": stop, "dp": {"@ct": ct, "m": {"@c": code}}}


def versions(spark, folder):
    return live_tables.read_manifest(spark, folder).version


def test_hours_follow_each_other(spark, tmp_path):
    folder = str(tmp_path / "live")
    plans = topic(spark, "timetable", [plan("a"), plan("b"), plan("a"), "{broken"])
    changes = topic(spark, "changes", [change("a", "2403010905"), "[]"])
    run = lambda p, c, hours: {r.stop_id: (r.delay, r.code) for r in hourly.run_hour(
        {"timetable": p, "changes": c}, folder, HOUR + dt.timedelta(hours=hours)).collect()}
    first = run(plans, changes, 0)
    assert first == {"a": (5.0, "7"), "b": (0.0, None)}
    assert run(plans, changes, 0) == first and versions(spark, folder) == 1
    manifest = live_tables.read_manifest(spark, folder)
    count = lambda m, name: live_tables.read_rows(spark, m, name, hourly.SCHEMAS.get(name.split("_")[0])).count()
    assert [count(manifest, n) for n in ("timetable", "changes", "timetable_quarantine", "changes_quarantine")] == [2, 1, 1, 1]

    # New messages only: the offsets before 2 have been staged.
    later = plans.unionByName(topic(spark, "timetable", [plan("c")], first=2))
    assert run(later, changes, 1) == first | {"c": (0.0, None)}
    assert count(live_tables.read_manifest(spark, folder), "timetable") == 3

    # A day later the first rows are gone from staging, but no delay is lost or reset.
    newer = changes.unionByName(topic(spark, "changes", [change("b", "2403010930", "9")], first=1))
    after = run(later, newer, 24.5)
    assert after == first | {"c": (0.0, None)}
    kept = live_tables.read_manifest(spark, folder)
    assert (count(kept, "timetable"), count(kept, "changes")) == (1, 1)
    # Both expired batches, and two quarantine batches that came out empty.
    assert len(live_tables.unlisted_batches(spark, folder)) == 4


def test_failed_commit_changes_nothing(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "live")
    topics = {"timetable": topic(spark, "timetable", [plan("a")]), "changes": topic(spark, "changes", [])}
    with monkeypatch.context() as broken:
        broken.setattr(live_tables.store, "write_new_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            hourly.run_hour(topics, folder, HOUR)
    assert live_tables.read_manifest(spark, folder) is None
    assert [r.stop_id for r in hourly.run_hour(topics, folder, HOUR).collect()] == ["a"]
    with pytest.raises(FileExistsError):
        live_tables.commit(spark, folder, live_tables.Manifest())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_tables(spark, tmp_path, scale):
    root, folder = data_root(scale), str(tmp_path / "live")
    found = hourly.hourly_run(spark, root, folder=folder)
    read = lambda name: spark.read.parquet(f"{root}/{name}.parquet")
    now = read("timetable").select("ingested_at").union(read("changes").select("ingested_at")).agg(F.max("ingested_at")).first()[0]
    staged = [ops.purge(read(name).unionByName(build(read(messages), F.lit(now).cast("timestamp"))), F.lit(now) - F.expr("INTERVAL 24 HOURS"))
              for name, messages, build in (("timetable", "plan_messages", ingest.plan_rows), ("changes", "change_messages", ingest.change_rows))]
    expected = ops.refresh(*staged, read("delays"))
    rows = spark_rows(found)
    assert rows == spark_rows(expected, found.columns)
    assert spark_rows(hourly.hourly_run(spark, root, folder=folder)) == rows and versions(spark, folder) == 1
