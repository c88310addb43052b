"""Announcement periods and report counts, also over several runs."""

import datetime as dt
import itertools

import pytest

from tardy.operators import periods, report
from tardy.operators import tables as ops
from tardy.plans import derived, tables

from .conftest import data_root, duck


def periods_of(rows):
    """Plain Python version over (stop_id, ct, code, ingested_at)."""
    states = {}
    for stop, ct, code, at in rows:
        if stop is not None and ct is not None:
            states[stop, at] = max(states.get((stop, at), ("", "")), (ct, "\1" + code if code is not None else ""))
    found = []
    for stop, group in itertools.groupby(sorted(states.items()), key=lambda s: s[0][0]):
        runs = [list(run) for _, run in itertools.groupby(group, key=lambda s: s[1])]
        for i, run in enumerate(runs):
            (_, start), (ct, code) = run[0]
            found.append((stop, i + 1, ct, code[1:] if code else None, start, runs[i + 1][0][0][1] if i + 1 < len(runs) else None, len(run)))
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods(spark, scale):
    rows = [(stop, ct, code, at.replace(tzinfo=None)) for stop, ct, code, at in duck(data_root(scale)).execute(
        "SELECT stop_id, ct, code, ingested_at FROM changes").fetchall()]
    found = [tuple(r) for r in derived.announcement_periods(spark, data_root(scale)).collect()]
    assert sorted(found) == sorted(periods_of(rows))


def test_periods_go_on_after_changes_have_expired(spark):
    at = lambda minute: dt.datetime(2024, 3, 1, 8, minute)
    # A stop that stays, one that changes and returns, and one that is new later.
    rows = [("a", "1", None, at(m)) for m in range(6)] + [("b", "12334411"[m], "7", at(m)) for m in range(8)] + [("c", "5", None, at(7))]
    frame = lambda some: spark.createDataFrame(some, "stop_id string, ct string, code string, ingested_at timestamp")
    whole = sorted(periods_of(rows))
    for cut, kept in ((3, 3), (4, 2), (6, 0)):
        first = periods.announcement_periods(frame([r for r in rows if r[3] < at(cut)]))
        both = periods.announcement_periods(frame([r for r in rows if r[3] >= at(kept)]), first.checkpoint())
        assert sorted(tuple(r) for r in both.drop("last_poll").collect()) == whole


def test_a_combination_without_stops_disappears(spark):
    day = dt.datetime(2024, 3, 1, 8)
    rows = lambda *delays: report.report_counts(spark.createDataFrame([("s", "RE", None, "1", day, day, None, None, d) for d in delays], ops.DELAYS_SCHEMA))
    found = report.adjusted_counts(rows(1.5, 1.2, None), rows(7.0), rows(None)).orderBy("delay").select("delay", "stops")
    assert [tuple(r) for r in found.collect()] == [(1, 2), (7, 1)]
