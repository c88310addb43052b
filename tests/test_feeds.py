import datetime as dt
import json
import xml.etree.ElementTree as ET

import pytest
from tardy.plans import steps
from tardy.sources import feeds as src

from .conftest import  duck


def _responses(root):
    return duck(root).execute(
        "SELECT request_id, station_eva, feed, status, body, requested_at FROM feed_responses").fetchall()


def _parse(body):
    if body is None:
        return None
    try:
        doc = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    return doc if doc.tag == "timetable" else None


def test_request_plan_paths(spark):
    st = spark.createDataFrame([(8000105,), (42,)], "eva long")
    t = dt.datetime(2024, 3, 31, 0, 30, tzinfo=dt.timezone.utc)
    rows = src.request_plan(st, [t, t]).collect()
    got = sorted((r.eva, r.feed, r.path) for r in rows)
    assert got == [(42, "plan", "plan/42/240331/03"), (42, "rchg", "rchg/42"),
                   (8000105, "plan", "plan/8000105/240331/03"), (8000105, "rchg", "rchg/8000105")]


def test_fetch_keeps_every_outcome(spark):
    # Made-up responses from an in-process stand-in for the feed service.
    def transport(url, headers):
        if url.endswith("rchg/1"):
            return 200, "<timetable/>", None
        if url.endswith("rchg/2"):
            return 404, "<html>not found</html>", None
        return None, None, "Connection reset by peer"
    st = spark.createDataFrame([(1,), (2,), (3,)], "eva long")
    out = src.fetch(src.request_plan(st, []), "https://feed.invalid/v1", transport, partitions=2)
    got = sorted((r.station_eva, r.status, r.error) for r in out.collect())
    assert got == [(1, 200, None), (2, 404, None), (3, None, "Connection reset by peer")]


def test_pauses_and_rate_of_a_task():
    now, answers = [0.0], iter([(None, None, "reset"), (503, "", None), (200, "x", None), (404, "", None), (200, "y", None)])
    at = []

    def send(url, headers):
        at.append(now[0])
        return next(answers)

    get = src.patient(send, src.FetchPolicy(attempts=4, first_pause=2, requests_per_second=2), lambda: now[0],
                      lambda pause: now.__setitem__(0, now[0] + pause))
    assert [get("u", {}) for _ in range(3)] == [(200, "x", None, 3), (404, "", None, 1), (200, "y", None, 1)]
    assert at == [0, 2, 6, 6.5, 7]


def test_read_saved_response_files(spark, root):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="responses-")
    bodies = [b for _, _, _, status, b, _ in _responses(root) if status == 200 and _parse(b) is not None]
    for i, body in enumerate(bodies):
        with open(os.path.join(folder, f"r{i}.xml"), "w", encoding="utf-8") as fh:
            fh.write(body)
    def key(t):
        return tuple((v is None, v or "") for v in t)
    got = sorted(((r.stop_id, r.n, r.pt, r.ct, r.code) for r in src.read_stop_files(spark, folder).collect()),
                 key=key)
    want = []
    for body in bodies:
        for s in _parse(body).findall("s"):
            tl, dp = s.find("tl"), s.find("dp")
            ms = dp.findall("m") if dp is not None else []
            want.append((s.get("id"), tl.get("n") if tl is not None else None,
                         dp.get("pt") if dp is not None else None, dp.get("ct") if dp is not None else None,
                         ms[-1].get("c") if ms else None))
    assert got == sorted(want, key=key)
