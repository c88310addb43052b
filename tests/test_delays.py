from datetime import datetime

import pytest

from tardy.operators import delays as ops
from tardy.plans import delays as plans
from tardy.plans.sql import COMPUTE_DELAYS_SQL

from .conftest import assert_same_rows, data_root

TT = "stop_id string, c string, f string, n string, pt string, ingested_at timestamp"
CH = "stop_id string, ct string, code string, ingested_at timestamp"


def ts(batch: int) -> datetime:
    return datetime(2024, 3, 1, 12, batch)


def test_golden_delays(spark):
    # Made-up plans and changes; each stop pins one rule of the delay computation.
    plans_rows = [
        ("g1", "RE", "N", "1", "2403010800", ts(0)),
        ("g2", "RE", "N", "1", "2403010810", ts(0)),
        ("g3", "RE", "N", "1", "2403010820", ts(0)),
        ("g4", "RE", "N", "1", "2403010830", ts(0)),
        ("g5", "RE", "N", "1", "2312312355", ts(0)),
        ("g6", "RE", "N", "1", None, ts(0)),
        ("g7", "RE", "N", "1", None, ts(0)),
        ("g8", "RE", "N", "1", "2403010840", ts(0)),
        ("g9", "RE", "N", "1", "2403310155", ts(0)),
        ("g10", "RE", "N", "1", "2403010850", ts(0)),
        ("g11", "RE", "N", "1", "2403010900", ts(0)),
        (None, "RE", "N", "1", "2403010900", ts(0)),
        ("q5", "RE", "N", "1", "2403010900", ts(1)),
        ("q5", "RE", "N", "1", "2403010910", ts(2)),
    ]
    change_rows = [
        ("g2", "2403010825", "10", ts(1)), ("g2", "2403010817", "11", ts(2)),
        ("g3", "2403010825", "10", ts(1)), ("g3", None, "99", ts(2)),
        ("g4", "2403010828", None, ts(1)),
        ("g5", "2401010010", "12", ts(1)),
        ("g7", "2403010900", "13", ts(1)),
        ("g8", "2403010841", "14", ts(1)), ("g8", "2403010843", "15", ts(1)),
        ("g9", "2403310305", None, ts(1)),
        ("g10", "2403010852", "16", ts(1)), ("g10", "2403010859", "17", ts(2)),
        ("g10", "2403010852", "16", ts(3)),
        ("g11", "2403010904", "18", ts(1)), ("g11", "2403010906", None, ts(2)),
        ("orphan", "2403010906", None, ts(2)),
    ]
    tt = spark.createDataFrame(plans_rows, TT)
    ch = spark.createDataFrame(change_rows, CH)
    got = {r.stop_id: r for r in ops.compute_delays(tt, ch).collect()}
    expected = {"g1": (0, None), "g2": (7, "11"), "g3": (5, "10"), "g4": (-2, None),
                "g5": (15, "12"), "g6": (None, None), "g7": (None, "13"), "g8": (3, "15"),
                "g9": (70, None), "g10": (2, "16"), "g11": (6, None), "q5": (0, None)}
    assert set(got) == set(expected)
    for stop, (delay, code) in expected.items():
        assert got[stop].delay == delay, stop
        assert got[stop].code == code, stop
    assert got["q5"].pt == datetime(2024, 3, 1, 9, 10)
    assert got["g1"].ingested_at is None


def test_compute_delays_matches_sql(spark, root):
    assert_same_rows(plans.compute_delays(spark, root), root, COMPUTE_DELAYS_SQL)


def test_compute_delays_odd_rows(spark):
    root = data_root("odd")
    assert_same_rows(plans.compute_delays(spark, root), root, COMPUTE_DELAYS_SQL)


@pytest.mark.parametrize("job,sql", [
    (plans.latest_change, plans.LATEST_CHANGE_BY_STOP_SQL),
    (plans.revision_history_join, plans.REVISION_HISTORY_SQL),
    (plans.delay_diff, plans.DELAY_DIFF_SQL),
    (plans.stop_revision_timeline, plans.STOP_REVISION_TIMELINE_ALL_SQL),
])
def test_delay_jobs_match_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


def test_sequence_numbers_follow_order(spark):
    from pyspark.sql import functions as F

    from tardy.operators.ordering import sequence_within
    rows = [("hot", i % 7, i) for i in range(500)] + [("a", 1, 1), ("a", 0, 2), (None, 3, 3)]
    df = spark.createDataFrame(rows, "k string, o int, v int").repartition(5)
    out = sequence_within(df, ["k"], [F.col("o").asc(), F.col("v").asc()]).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.o, r.v, r.seq))
    for key, items in by_key.items():
        items.sort()
        assert [s for _, _, s in items] == list(range(1, len(items) + 1)), key
