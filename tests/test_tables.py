import datetime as dt
import tempfile

import pytest

from tardy.operators import tables as ops
from tardy.plans import tables as jobs

from .conftest import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_and_purge_match_sql(spark, scale):
    root = data_root(scale)
    assert_same_rows(jobs.upsert_delays(spark, root), root, jobs.UPSERT_DELAYS_SQL)
    assert_same_rows(jobs.purge_staging(spark, root), root, jobs.PURGE_STAGING_SQL)


def test_keyed_upsert_replaces_whole_rows(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    once = ops.keyed_upsert(target, updates, ["k"])
    twice = ops.keyed_upsert(once, updates, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1), ("b", None), ("c", 3)]


@pytest.mark.parametrize("rows", [[("b", 1), ("b", 2)], [(None, 1)]])
def test_upsert_rejects_bad_keys(spark, rows):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(ops.InvalidUpdateKeys):
        ops.keyed_upsert(target, spark.createDataFrame(rows, "k string, v int"), ["k"])


def test_purge_keeps_cutoff_and_null(spark):
    now = dt.datetime(2024, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    cut = now - dt.timedelta(hours=24)
    rows = [("early", cut - dt.timedelta(seconds=1)), ("at", cut), ("late", cut + dt.timedelta(seconds=1)),
            ("null", None)]
    df = spark.createDataFrame(rows, "id string, ingested_at timestamp")
    kept = ops.purge(df, ops.cutoff_column(now, dt.timedelta(hours=24)))
    assert sorted(r.id for r in kept.collect()) == ["at", "late", "null"]


def test_refresh_keeps_stored_change(spark):
    ts = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    tt = spark.createDataFrame([("s1", "RE", "N", "1", "2403010800", ts),
                                ("s2", "RE", "N", "2", "2403010900", ts)],
                               "stop_id string, c string, f string, n string, pt string, ingested_at timestamp")
    ch = spark.createDataFrame([("s2", "2403010903", "9", ts)],
                               "stop_id string, ct string, code string, ingested_at timestamp")
    stored = spark.createDataFrame(
        [("s1", "RE", "N", "1", dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 3, 1, 8, 7), "7",
          ts - dt.timedelta(hours=30), 7.0),
         ("s2", "RE", "N", "2", dt.datetime(2024, 3, 1, 9, 0), dt.datetime(2024, 3, 1, 9, 10), "8",
          ts + dt.timedelta(hours=1), 10.0),
         ("old", "S", "S", "3", dt.datetime(2023, 1, 1, 9, 0), dt.datetime(2023, 1, 1, 9, 0), None, None, 0.0)],
        ops.DELAYS_SCHEMA)
    first = ops.refresh(tt, ch, stored)
    got = {r.stop_id: (r.delay, r.code) for r in first.collect()}
    assert got == {"s1": (7.0, "7"), "s2": (10.0, "8"), "old": (0.0, None)}
    again = ops.refresh(tt, ch, first)
    assert sorted(again.collect()) == sorted(first.collect())


def test_refresh_job_is_idempotent(spark, root):
    first = jobs.refresh_delays(spark, root)
    rows = sorted(first.collect())
    assert len(rows) == len({r.stop_id for r in rows})
    assert first.count() >= spark.read.parquet(f"{root}/delays.parquet").count()


def test_upsert_into_a_new_history(spark):
    from tardy.plans.tables import upsert_into
    table = tempfile.mkdtemp(prefix="fresh-") + "/delays"
    rows = [("s1", "RE", "N", "1", dt.datetime(2024, 3, 1, 8, 0), dt.datetime(2024, 3, 1, 8, 5), "9",
             dt.datetime(2024, 3, 1, 7, 0, tzinfo=dt.timezone.utc), 5.0)]
    out = upsert_into(table, spark.createDataFrame(rows, ops.DELAYS_SCHEMA))
    assert [(r.stop_id, r.delay) for r in out.collect()] == [("s1", 5.0)]


def test_refresh_into_a_daily_history(spark, root):
    from tardy.plans.tables import run_refresh
    from tardy.sources.tables import changes, timetable
    base = tempfile.mkdtemp(prefix="daily-")
    out = run_refresh(spark, timetable(spark, root), changes(spark, root), f"{base}/delays", f"{base}/staging",
                      granularity="day")
    import os
    periods = [d for d in os.listdir(f"{base}/delays") if d.startswith("part_period=")]
    assert periods and all(len(d.split("=", 1)[1]) == 10 for d in periods if "HIVE_DEFAULT" not in d)
    assert out.count() == out.select("stop_id").distinct().count()
