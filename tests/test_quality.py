import pytest

from tardy.plans import quality as plans

from .conftest import assert_same_rows, data_root, duck

CASES = [
    (plans.orphan_changes, plans.ORPHAN_CHANGES_SQL),
    (plans.duplicate_plans, plans.DUPLICATE_PLANS_SQL),
    (plans.malformed_times, plans.MALFORMED_TIMES_SQL),
    (plans.revision_churn, plans.REVISION_CHURN_SQL),
    (plans.ingest_volume_by_hour, plans.INGEST_VOLUME_BY_HOUR_SQL),
    (plans.late_changes, plans.LATE_CHANGES_SQL),
    (plans.change_lead_time, plans.CHANGE_LEAD_TIME_SQL),
    (plans.newest_changes, plans.NEWEST_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_quality_jobs_match_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, scale):
    root = data_root(scale)
    got = {r.day: (r.rows, r.approx_stops)
           for r in plans.approx_distinct_stops_per_day(spark, root).collect()}
    exact = duck(root).execute(
        "SELECT CAST(ingested_at AS DATE) AS day, count(*), count(DISTINCT stop_id) "
        "FROM changes GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, rows, stops in exact:
        got_rows, approx = got[day]
        assert got_rows == rows
        if stops <= 100:
            assert approx == stops
        else:
            assert abs(approx - stops) <= 0.05 * stops
