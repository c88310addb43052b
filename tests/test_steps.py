import os

import pytest

from tardy.plans import steps

from .conftest import assert_same_rows, data_root, duck

CASES = [
    (steps.drop_null_changes, steps.DROP_NULL_CHANGES_SQL),
    (steps.plan_change_join, steps.PLAN_CHANGE_JOIN_SQL),
    (steps.default_to_planned, steps.DEFAULT_TO_PLANNED_SQL),
    (steps.compact_time_parse, steps.COMPACT_TIME_PARSE_SQL),
    (steps.delay_minutes, steps.DELAY_MINUTES_SQL),
    (steps.square_values, steps.SQUARE_VALUES_SQL),
    (steps.report_casts, steps.REPORT_CASTS_SQL),
    (steps.calendar_parts, steps.CALENDAR_PARTS_SQL),
    (steps.sql_over_view, steps.SQL_OVER_VIEW_SQL),
    (steps.retention_purge, steps.RETENTION_PURGE_SQL),
    (steps.stream_dedup, steps.STREAM_DEDUP_SQL),
    (steps.preview_limit, steps.PREVIEW_LIMIT_SQL),
    (steps.stream_watermark, steps.STREAM_WATERMARK_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_steps_match_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_row_count(spark, root):
    got = {r.table: r.rows for r in steps.row_count(spark, root).collect()}
    con = duck(root)
    for table, rows in got.items():
        assert rows == con.execute(f"SELECT count(*) FROM '{root}/{table}.parquet'").fetchall()[0][0]
    assert set(got) == {name.removesuffix(".parquet") for name in os.listdir(root)}


def test_unwind_keeps_plans_without_changes(spark, root):
    from tardy.plans.documents import lookup_nested
    nested = lookup_nested(spark, root).collect()
    unwound = steps.unwind_changes(spark, root).collect()
    assert len(unwound) == sum(max(1, len(r.changes)) for r in nested)


def test_nested_project_names(spark, root):
    cols = steps.nested_project(spark, root).columns
    assert cols[:5] == ["tl_f", "tl_n", "tl_c", "dp_pt", "dp_ppth"]
    assert all(c.startswith("ar_") for c in cols[5:])
