import json

import pytest

from tardy.plans import messages as plans

from .conftest import assert_same_rows, data_root, duck


def _decode(value):
    try:
        return json.loads(value)
    except (ValueError, TypeError):
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partition_stats_and_hot_stops(spark, scale):
    root = data_root(scale)
    assert_same_rows(plans.topic_partition_stats(spark, root), root, plans.TOPIC_PARTITION_STATS_SQL)
    assert_same_rows(plans.hot_stops(spark, root), root, plans.HOT_STOPS_SQL)


def _values(root, table):
    rows = duck(root).execute(f'SELECT partition, "offset", value, key FROM {table}').fetchall()
    return [(p, o, v if v is not None else None, k) for p, o, v, k in rows]


def _text(value):
    return None if value is None else value.decode("utf-8", errors="replace")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_decoding_against_python_json(spark, scale):
    root = data_root(scale)
    got = {(r.partition, r.offset): r for r in plans.decode_plan_messages(spark, root).collect()}
    rows = _values(root, "plan_messages")
    assert len(got) == len({(p, o) for p, o, _, _ in rows})
    for part, off, value, _ in rows:
        text = _text(value)
        doc = _decode(text)
        r = got[(part, off)]
        if isinstance(doc, dict):
            tl, dp = doc.get("tl") or {}, doc.get("dp") or {}
            assert r.corrupt is None
            assert (r.stop_id, r.c, r.f, r.n, r.pt) == (
                doc.get("@id"), tl.get("@c"), tl.get("@f"), tl.get("@n"), dp.get("@pt"))
        else:
            assert r.corrupt == text and r.stop_id is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_decoding_against_python_json(spark, scale):
    root = data_root(scale)
    got = {(r.partition, r.offset): r for r in plans.decode_change_messages(spark, root).collect()}
    unwound = {}
    for r in plans.unwind_messages(spark, root).collect():
        unwound.setdefault((r.partition, r.offset), []).append(r)
    for part, off, value, _ in _values(root, "change_messages"):
        text = _text(value)
        doc = _decode(text)
        r = got[(part, off)]
        if not isinstance(doc, dict):
            assert r.corrupt == text
            continue
        dp = doc.get("dp") or {}
        m = dp.get("m")
        msgs = None if m is None else (m if isinstance(m, list) else [m])
        codes = None if msgs is None else [x.get("@c") for x in msgs]
        assert r.stop_id == doc.get("@id") and r.ct == dp.get("@ct")
        assert (r.codes is None and codes is None) or list(r.codes) == codes
        assert r.code == (codes[-1] if codes else None)
        assert (_decode(r.m_raw) if r.m_raw is not None else None) == m
        rows = sorted(unwound.get((part, off), []), key=lambda x: x.pos)
        assert [x.code for x in rows] == (codes or [])
        assert [x.pos for x in rows] == list(range(len(codes or [])))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrupt_reasons(spark, scale):
    root = data_root(scale)
    got = {(r.topic, r.partition, r.offset): r.reason for r in plans.corrupt_messages(spark, root).collect()}
    want = {}
    for table, topic in (("plan_messages", "timetable"), ("change_messages", "changes")):
        for part, off, value, _ in _values(root, table):
            text = _text(value)
            try:
                doc = json.loads(text)
            except (ValueError, TypeError):
                want[(topic, part, off)] = "not_json"
                continue
            if not isinstance(doc, dict):
                want[(topic, part, off)] = "not_object"
            elif not isinstance(doc.get("@id"), str):
                want[(topic, part, off)] = "no_id"
    assert got == want


def test_station_volume(spark, root):
    got = {r.eva: (r.messages, r.stops) for r in plans.station_message_volume(spark, root).collect()}
    counts, stops = {}, {}
    for _, _, value, _ in _values(root, "change_messages"):
        doc = _decode(_text(value))
        if isinstance(doc, dict) and isinstance(doc.get("@eva"), str) and doc["@eva"].isdigit():
            eva = int(doc["@eva"])
            counts[eva] = counts.get(eva, 0) + 1
            if doc.get("@id") is not None:
                stops.setdefault(eva, set()).add(doc["@id"])
    stations = [r[0] for r in duck(root).execute("SELECT eva FROM stations").fetchall()]
    assert set(got) == set(stations)
    for eva in stations:
        assert got[eva] == (counts.get(eva, 0), len(stops.get(eva, ())))


def test_snapshot_is_whole_topic(spark, root):
    snap = plans.topic_snapshot(spark, root)
    n = duck(root).execute(
        "SELECT (SELECT count(*) FROM plan_messages) + (SELECT count(*) FROM change_messages)").fetchall()[0][0]
    assert snap.count() == n
    one = plans.topic_snapshot(spark, root, "changes", {0: (5, 10)})
    rows = one.filter("partition = 0").select("offset").collect()
    assert sorted(r.offset for r in rows) == [5, 6, 7, 8, 9]
