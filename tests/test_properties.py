"""Properties over generated inputs: order independence, idempotence, round trips."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tardy.functions import messages as msg
from tardy.operators import delays as delay_ops
from tardy.operators import report as rep
from tardy.operators import stats
from tardy.operators import tables as table_ops

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

stop_ids = st.sampled_from(["a", "b", "c", "d", None])
times = st.one_of(st.none(), st.sampled_from(["2403010800", "2403010815", "2402300815", "9901010000", "x"]))
codes = st.one_of(st.none(), st.sampled_from(["10", "11", "99"]))
batches = st.integers(min_value=0, max_value=3)


def _ts(batch):
    return dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=batch)


@SETTINGS
@given(plans=st.lists(st.tuples(stop_ids, st.sampled_from(["S", "RE"]), times, batches), max_size=8),
       changes=st.lists(st.tuples(stop_ids, times, codes, batches), max_size=10),
       seed=st.integers(0, 1000))
def test_delays_do_not_depend_on_input_order(spark, plans, changes, seed):
    tt_rows = [(s, c, "N", "1", pt, _ts(b)) for s, c, pt, b in plans]
    ch_rows = [(s, ct, code, _ts(b)) for s, ct, code, b in changes]
    tt = spark.createDataFrame(tt_rows, "stop_id string, c string, f string, n string, pt string, "
                                        "ingested_at timestamp")
    ch = spark.createDataFrame(ch_rows, "stop_id string, ct string, code string, ingested_at timestamp")
    first = sorted(delay_ops.compute_delays(tt, ch).collect())
    shuffled = sorted(delay_ops.compute_delays(tt.orderBy(F.rand(seed)).repartition(3),
                                               ch.orderBy(F.rand(seed + 1)).repartition(3)).collect())
    assert first == shuffled
    assert len({r.stop_id for r in first}) == len(first) == len({s for s, *_ in plans if s is not None})


@SETTINGS
@given(delays=st.lists(st.one_of(st.none(), st.floats(-30, 400, allow_nan=False)), min_size=1, max_size=30),
       width=st.integers(1, 15))
def test_histogram_counts_sum_to_rows(spark, delays, width):
    df = spark.createDataFrame([(f"s{i}", d) for i, d in enumerate(delays)], "stop_id string, delay double")
    df = df.select("stop_id", F.lit("S").alias("c"), F.lit("S").alias("f"), F.lit("1").alias("n"),
                   F.lit("2024-03-01 08:00:00").cast("timestamp_ntz").alias("pt"), "delay")
    hist = stats.delay_histogram(rep.enrich(df), width).collect()
    assert sum(r.stops for r in hist) == len(delays)
    assert all(r.bin_end - r.bin_start == width and r.bin_start % width == 0 for r in hist)


@SETTINGS
@given(updates=st.lists(st.tuples(st.sampled_from(["a", "b", "c", "e"]), st.one_of(st.none(), st.integers(0, 9))),
                        max_size=4, unique_by=lambda t: t[0]))
def test_upsert_is_idempotent(spark, updates):
    target = spark.createDataFrame([("a", 1), ("b", 2), ("d", 4)], "k string, v int")
    up = spark.createDataFrame(updates, "k string, v int")
    once = table_ops.keyed_upsert(target, up, ["k"])
    twice = table_ops.keyed_upsert(once, up, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r.k: r.v for r in once.collect()}
    assert got == {**{"a": 1, "b": 2, "d": 4}, **dict(updates)}


text = st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=12)


@SETTINGS
@given(records=st.lists(st.tuples(text, text, st.one_of(st.none(), text)), min_size=1, max_size=6))
def test_plan_records_round_trip(spark, records):
    docs = [{"@id": i, "tl": {"@c": c, "@n": "7"}, **({"dp": {"@pt": p}} if p is not None else {})}
            for i, c, p in records]
    df = spark.createDataFrame([(json.dumps(d, ensure_ascii=bool(k % 2)),) for k, d in enumerate(docs)], "v string")
    rows = df.select(msg.decode_plan("v").alias("r")).select(*msg.plan_fields(F.col("r"))).collect()
    assert [(r.stop_id, r.c, r.pt) for r in rows] == [(i, c, p) for i, c, p in records]
