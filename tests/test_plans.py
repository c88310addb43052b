"""Physical plans: filters reach the scan, no Python in the hot path, no whole-group sorts."""

import datetime as dt

from tardy.operators import report as rep
from tardy.plans import delays as delay_jobs
from tardy.plans import report as report_jobs
from tardy.sources.tables import changes, delays, timetable


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delays_plan_has_no_python_and_no_window(spark, root):
    text = plan_text(delay_jobs.compute_delays(spark, root))
    assert "Python" not in text and "ArrowEval" not in text
    assert "Window" not in text
    assert "partial_max" in text


def test_date_filter_reaches_the_scan(spark, root):
    df = rep.date_range_filter(delays(spark, root), dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(pt), GreaterThanOrEqual(pt" in text


def test_stop_choice_reaches_the_scans(spark, root):
    from tardy.operators.delays import latest_plans, stop_revision_timeline
    df = stop_revision_timeline(timetable(spark, root), changes(spark, root), ["a", "b"])
    # The numbered changes come from a checkpoint; the plan side is scanned in this plan.
    assert "In(stop_id, [a,b])" in plan_text(df)
    plans = latest_plans(timetable(spark, root).filter("stop_id IN ('a', 'b')"))
    assert "In(stop_id, [a,b])" in plan_text(plans)


def test_report_reads_only_needed_columns(spark, root):
    text = plan_text(report_jobs.delay_by_hour(spark, root))
    assert "ReadSchema: struct<pt:timestamp_ntz,delay:double>" in text
    assert "Python" not in text


def test_box_plot_reads_the_rows_once(spark, root):
    text = plan_text(report_jobs.delay_by_weekday(spark, root))
    assert text.count("FileScan parquet") == 1
    text = plan_text(report_jobs.delay_density(spark, root))
    assert text.count("FileScan parquet") == 1 and "BroadcastNestedLoopJoin" not in text
