"""Jobs over the current plan and change of every stop, against plain Python."""

import datetime as dt
import json
import statistics

import pytest
from tardy.plans import messages as plans
from tardy.sources.topics import RECORD

from .conftest import data_root, duck

AT = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def parse(text):
    if not isinstance(text, str) or len(text) != 10 or not text.isascii() or not text.isdigit():
        return None
    try:
        return dt.datetime.strptime("20" + text, "%Y%m%d%H%M")
    except ValueError:
        return None


def latest(root):
    """The latest plan, change and word about the departure of every stop."""
    best = {}
    for table, kind in (("plan_messages", "plan"), ("change_messages", "change")):
        for value, *order in duck(root).execute(f'SELECT value, timestamp, partition, "offset" FROM {table}').fetchall():
            try:
                doc = json.loads(value.decode("utf-8", errors="replace"))
            except (ValueError, AttributeError):
                continue
            if not isinstance(doc, dict) or doc.get("@id") is None:
                continue
            dp = doc.get("dp")
            kinds = ["plan"] if kind == "plan" else [k for k, on in (("word", isinstance(dp, dict)), ("change", (dp or {}).get("@ct") is not None)) if on]
            for k in kinds:
                if (doc["@id"], k) not in best or best[doc["@id"], k][0] < order:
                    best[doc["@id"], k] = (order, doc)
    for (stop, kind), (_, plan) in best.items():
        if kind == "plan":
            dp, change = plan.get("dp") or {}, best.get((stop, "change"))
            pt = parse(dp.get("@pt"))
            ct = parse(change[1]["dp"]["@ct"]) if change else pt
            delay = (ct - pt).total_seconds() / 60 if ct and pt else None
            cancelled = (stop, "word") in best and best[stop, "word"][1]["dp"].get("@cs") == "c"
            yield (plan.get("tl") or {}).get("c", (plan.get("tl") or {}).get("@c")), pt, delay, dp.get("@ppth"), cancelled


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_punctuality_to_station(spark, scale):
    by_station = {}
    for _, _, delay, route, _ in latest(data_root(scale)):
        for name in set((route or "").split("|")) - {""} if delay is not None else ():
            by_station.setdefault(name, []).append(delay)
    found = {r.station: r for r in plans.punctuality_to_station(spark, data_root(scale)).collect()}
    assert set(found) == set(by_station)
    for name, delays in by_station.items():
        r, punctual = found[name], sum(d <= 5 for d in delays)
        assert (r.stops, r.on_time, r.median_delay) == (len(delays), punctual, statistics.median(delays))
        assert r.share == pytest.approx(punctual / len(delays))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cancellation_rate(spark, scale):
    by_type = {}
    for c, pt, delay, _, cancelled in latest(data_root(scale)):
        if pt is not None:
            counts = by_type.setdefault(c, [0, 0, 0])
            for i, on in enumerate((True, cancelled, cancelled and (delay or 0) <= 5)):
                counts[i] += on
    found = {r.c: r for r in plans.cancellation_rate(spark, data_root(scale)).collect()}
    assert {c: [r.stops, r.cancelled, r.counted_on_time] for c, r in found.items()} == by_type
    assert all(r.cancelled_share == pytest.approx(r.cancelled / r.stops) for r in found.values())


def records(spark, docs, start=0):
    """Messages made up for the test, one second apart."""
    rows = [(None, json.dumps(doc).encode(), "t", 0, start + i, AT + dt.timedelta(seconds=start + i), 0) for i, doc in enumerate(docs)]
    return spark.createDataFrame(rows, RECORD)
