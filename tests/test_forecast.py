"""Forecast accuracy, against SQL and against plain Python on tied and late rows made up for the test."""

import datetime as dt
import random
import statistics

import pytest

from tardy.operators.forecast import forecast_accuracy
from tardy.plans import quality

from .conftest import assert_same_rows, data_root

UTC = dt.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_as_sql(spark, scale):
    assert_same_rows(quality.forecast_accuracy(spark, data_root(scale)), data_root(scale), quality.FORECAST_ACCURACY_SQL)


def test_tied_and_late_rows(spark):
    rng = random.Random(5)
    departure = dt.datetime(2024, 7, 1, 6, 0, tzinfo=UTC)  # 08:00 in Berlin
    plans = [(f"s{i}", "2407010800") for i in range(40)] + [("malformed", "24070108"), (None, "2407010800")]
    changes = []
    for i in range(45):
        for _ in range(rng.randint(0, 6)):
            staged = departure - dt.timedelta(minutes=rng.choice([200, 120, 119, 60, 30, 15, 0, -1, -90]))
            changes.append((f"s{i}", rng.choice(["2407010800", "2407010803", "2407010812", "2407010755", "24070108", None]), rng.choice(["1", None]), staged))
    found = {r.horizon: r for r in forecast_accuracy(
        spark.createDataFrame([(s, None, None, None, pt, departure) for s, pt in plans], "stop_id string, c string, f string, n string, pt string, ingested_at timestamp"),
        spark.createDataFrame(changes + changes[:9], "stop_id string, ct string, code string, ingested_at timestamp"), [90, 30, 0]).collect()}
    delay = lambda ct: int(ct[6:8]) * 60 + int(ct[8:]) - 480
    winner = lambda rows: max(rows, key=lambda r: (r[3], r[1], r[2] or ""), default=None)
    for horizon in (90, 30, 0):
        errors, announced = [], 0
        for stop, _ in plans[:40]:
            rows = [r for r in changes if r[0] == stop and r[1] and len(r[1]) == 10]
            early = winner([r for r in rows if r[3] <= departure - dt.timedelta(minutes=horizon)])
            if rows:
                announced += early is not None
                errors.append(abs((delay(early[1]) if early else 0) - delay(winner(rows)[1])))
        r = found.pop(horizon)
        assert (r.stops, r.announced, r.median_error) == (len(errors), announced, statistics.median(errors))
        assert r.exact_share == pytest.approx(sum(e == 0 for e in errors) / len(errors))
        assert r.within_5_share == pytest.approx(sum(e <= 5 for e in errors) / len(errors))
    assert not found
