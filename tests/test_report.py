import pytest
from pyspark.sql import functions as F

from tardy.operators import report as rep
from tardy.operators import stats
from tardy.plans import report as plans

from .conftest import assert_same_rows, data_root

CASES = [
    (plans.delay_report, plans.REPORT_FRAME_SQL),
    (plans.date_range_filter, plans.DATE_RANGE_DEFAULT_SQL),
    (plans.train_type_filter, plans.ALL_DELAYS_SQL),
    (plans.train_number_filter, plans.ALL_DELAYS_SQL),
    (plans.journey_class_filter, plans.ALL_DELAYS_SQL),
    (plans.detail_table, plans.DETAIL_TABLE_SQL),
    (plans.facet_values, plans.FACET_VALUES_SQL),
    (plans.earliest_departure, plans.EARLIEST_DEPARTURE_SQL),
    (plans.delay_histogram, plans.DELAY_HISTOGRAM_SQL),
    (plans.delay_by_hour, plans.DELAY_BY_HOUR_SQL),
    (plans.delay_by_weekday, plans.DELAY_BY_WEEKDAY_SQL),
    (plans.delay_by_month, plans.DELAY_BY_MONTH_SQL),
    (plans.delay_by_year, plans.DELAY_BY_YEAR_SQL),
    (plans.delay_outliers, plans.DELAY_OUTLIERS_BY_HOUR_SQL),
    (plans.delay_density, plans.DELAY_DENSITY_BY_HOUR_SQL),
    (plans.delay_heatmap, plans.DELAY_HEATMAP_SQL),
    (plans.delay_by_train_type, plans.DELAY_BY_TRAIN_TYPE_SQL),
    (plans.delay_by_journey_class, plans.DELAY_BY_JOURNEY_CLASS_SQL),
    (plans.worst_trains, plans.WORST_TRAINS_SQL),
    (plans.daily_delay_summary, plans.DAILY_DELAY_SUMMARY_SQL),
    (plans.on_time_share, plans.ON_TIME_SHARE_SQL),
    (plans.delay_code_summary, plans.DELAY_CODE_SUMMARY_SQL),
    (plans.monthly_punctuality_by_train_type, plans.MONTHLY_PUNCTUALITY_BY_TRAIN_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_report_jobs_match_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def _rows(spark, delays):
    df = spark.createDataFrame([(f"s{i}", "RE", None, "1", None, d) for i, d in enumerate(delays)],
                               "stop_id string, c string, f string, n string, pt timestamp_ntz, "
                               "delay double")
    return df.withColumn("pt", F.lit("2024-03-01 08:00:00").cast("timestamp_ntz"))


def test_histogram_bins(spark):
    rows = rep.enrich(_rows(spark, [-2.0, 0.0, 4.0, 5.0]))
    got = sorted(tuple(r) for r in stats.delay_histogram(rows, 5).collect())
    assert got == [(-5, 0, 1), (0, 5, 2), (5, 10, 1)]


def test_box_numbers(spark):
    rows = rep.enrich(_rows(spark, [0.0, 1.0, 2.0, 3.0, 5.0, 30.0]))
    r = stats.box_summary(rows, "weekday").collect()[0]
    assert (r.q1, r.median, r.q3) == (1.25, 2.5, 4.5)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (0, 5, 1)


def test_report_casts(spark):
    df = spark.createDataFrame(
        [("a", "4021", -2.7), ("b", "12a", None), ("c", "007", 3.9)],
        "stop_id string, n string, delay double").select(
        "stop_id", F.lit("S").alias("c"), F.lit("S").alias("f"), "n",
        F.lit("2024-03-01 23:59:00").cast("timestamp_ntz").alias("pt"), "delay")
    got = {r.stop_id: (r.n, r.delay) for r in rep.enrich(df).collect()}
    assert got == {"a": (4021, -2), "b": (None, 0), "c": (7, 3)}


def test_filters_edge_rules(spark):
    df = spark.createDataFrame(
        [("a", "S", "1", "2024-03-01 00:00:00"), ("b", None, "2", "2024-03-01 23:59:00"),
         ("c", "RE", "x", "2024-03-02 00:00:00"), ("d", "S", "01", None)],
        "stop_id string, c string, n string, pt string").withColumn("pt", F.col("pt").cast("timestamp_ntz"))
    def ids(d):
        return sorted(r.stop_id for r in d.collect())
    assert ids(rep.date_range_filter(df, "2024-03-01", "2024-03-01")) == ["a", "b"]
    assert ids(rep.train_type_filter(df, [])) == []
    assert ids(rep.train_type_filter(df, None)) == ["a", "b", "c", "d"]
    assert ids(rep.train_type_filter(df, ["S", None])) == ["a", "b", "d"]
    assert ids(rep.train_number_filter(df, [])) == ["a", "b", "c", "d"]
    assert ids(rep.train_number_filter(df, [1])) == ["a", "d"]


def test_one_persisted_frame_feeds_every_output(spark, root):
    from tardy.sources.tables import delays
    d = delays(spark, root)
    args = dict(start="2023-01-01", end="2024-06-30", types=["S", "RE", None], numbers=None)
    report = rep.DelayReport.build(d, **args)
    try:
        direct = rep.report_rows(d, args["start"], args["end"], args["types"], keep_text_number=True)
        assert sorted(report.frame().collect()) == sorted(direct.select(*rep.REPORT_COLUMNS).collect())
        assert sorted(report.histogram(5).collect()) == sorted(stats.delay_histogram(direct, 5).collect())
        assert sorted(report.distribution("month").collect()) == sorted(stats.box_summary(direct, "month").collect())
        assert sorted(report.outliers("year").collect()) == sorted(stats.delay_outliers(direct, "year").collect())
        assert report.density("weekday").count() == 7 * 50
        facets = {(r.facet, r.value) for r in report.facets().collect()}
        want = {(r.facet, r.value) for r in rep.facet_values(d, args["start"], args["end"], args["types"]).collect()}
        assert facets == want
        assert report.in_range.is_cached
    finally:
        report.release()


def test_delay_by_station_against_python(spark):
    import statistics
    import xml.etree.ElementTree as ET

    from .conftest import duck
    root = data_root("sf0.01")
    con = duck(root)
    station_of = {}
    for feed, status, body, eva in con.execute(
            "SELECT feed, status, body, station_eva FROM feed_responses").fetchall():
        if feed != "plan" or status != 200 or body is None:
            continue
        try:
            doc = ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            continue
        if doc.tag == "timetable":
            for s in doc.findall("s"):
                if s.get("id") is not None:
                    station_of[s.get("id")] = eva
    per = {}
    for stop_id, delay in con.execute(
            "SELECT stop_id, CAST(trunc(coalesce(delay, 0)) AS BIGINT) FROM delays WHERE pt IS NOT NULL").fetchall():
        if stop_id in station_of:
            per.setdefault(station_of[stop_id], []).append(delay)
    got = {r.eva: r for r in plans.delay_by_station(spark, root).collect()}
    assert set(got) == set(per)
    for eva, ds in per.items():
        r = got[eva]
        assert r.stops == len(ds) and r.max_delay == max(ds)
        assert abs(r.mean_delay - statistics.fmean(ds)) < 1e-9
        q = statistics.quantiles(ds, n=4, method="inclusive") if len(ds) > 1 else [ds[0]] * 3
        assert (round(r.q1, 6), round(r.median, 6), round(r.q3, 6)) == tuple(round(x, 6) for x in q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    from .conftest import duck
    root = data_root(scale)
    values = {}
    for month, d in duck(root).execute(
            "SELECT strftime(pt, '%Y-%m'), CAST(trunc(coalesce(delay, 0)) AS BIGINT) FROM delays "
            "WHERE pt IS NOT NULL").fetchall():
        values.setdefault(month, []).append(d)
    got = {r.month: r for r in plans.approx_delay_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for month, ds in values.items():
        r = got[month]
        assert r.stops == len(ds)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in ds
            below = sum(x < v for x in ds) / len(ds)
            at_or_below = sum(x <= v for x in ds) / len(ds)
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_export_writes_every_output(spark):
    import tempfile
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(prefix="report-")
    written = plans.export_report(spark, root, out, types=["S", "RE"])
    assert {"frame", "detail", "histogram", "facets", "distribution_weekday", "density_year"} <= set(written)
    frame = spark.read.parquet(written["frame"])
    assert frame.count() == spark.read.parquet(written["detail"]).count()
    assert {r.c for r in frame.select("c").distinct().collect()} <= {"S", "RE"}
    hist = spark.read.parquet(written["histogram"]).agg({"stops": "sum"}).collect()[0][0]
    assert hist == frame.count()
