"""Jobs of the delay report and the punctuality summaries over the delay history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import report as rep
from tardy.operators.feeds import stop_stations
from tardy.operators import stats
from tardy.plans.sql import whole_number_sql
from tardy.session import use_utc
from tardy.sources.tables import delays, read_table

# End date of the summaries that keep every planned departure, those after today included.
EVERY_DAY = dt.date(9999, 12, 30)
# Punctuality threshold of the monthly on-time share, in whole minutes late.
ON_TIME_THRESHOLD = 5


def _rows(spark: SparkSession, root: str, keep_text_number: bool = False, end: dt.date | None = None) -> DataFrame:
    use_utc(spark)
    return rep.report_rows(delays(spark, root), end=end, keep_text_number=keep_text_number)


def delay_report(spark: SparkSession, root: str) -> DataFrame:
    """The enriched, filtered report frame with default filters."""
    return _rows(spark, root).select(*rep.REPORT_COLUMNS)


def export_report(spark: SparkSession, root: str, out: str, start=None, end=None, types=None,
                  numbers=None, width: int = 1) -> dict[str, str]:
    """Write every report output for one set of filters, all fed from one persisted frame.

    Returns the folder of each output: the report frame, detail table,
    histogram, box plots and outliers per hour, weekday, month and year,
    densities per grouping, and the cascading filter choices.
    """
    use_utc(spark)
    report = rep.DelayReport.build(delays(spark, root), start, end, types, numbers)
    outputs = {"frame": report.frame(), "detail": report.detail(), "histogram": report.histogram(width),
               "facets": report.facets()}
    for by in rep.GROUPINGS:
        outputs[f"distribution_{by}"] = report.distribution(by)
        outputs[f"outliers_{by}"] = report.outliers(by)
        outputs[f"density_{by}"] = report.density(by)
    written = {}
    try:
        for name, frame in outputs.items():
            path = f"{out.rstrip('/')}/{name}"
            frame.write.mode("overwrite").parquet(path)
            written[name] = path
    finally:
        report.release()
    return written


def date_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delay rows planned from the earliest planned date up to today."""
    use_utc(spark)
    return rep.date_range_filter(delays(spark, root))


def train_type_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delay rows of the chosen train types (default: no choice, every row)."""
    use_utc(spark)
    return rep.train_type_filter(delays(spark, root))


def train_number_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delay rows of the chosen train numbers (default: none chosen, every row)."""
    use_utc(spark)
    return rep.train_number_filter(delays(spark, root))


def journey_class_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delay rows of the chosen journey classes (default: no choice, every row)."""
    use_utc(spark)
    return rep.journey_class_filter(delays(spark, root))


def detail_table(spark: SparkSession, root: str) -> DataFrame:
    """The report's nine display columns for every filtered departure."""
    return rep.detail_table(_rows(spark, root, end=EVERY_DAY))


def facet_values(spark: SparkSession, root: str) -> DataFrame:
    """Train types over all planned dates, then train numbers of every type."""
    use_utc(spark)
    return rep.facet_values(delays(spark, root))


def earliest_departure(spark: SparkSession, root: str) -> DataFrame:
    """The earliest planned departure in the history and its date."""
    use_utc(spark)
    return rep.earliest_departure(delays(spark, root))


def delay_histogram(spark: SparkSession, root: str, width: int = 1) -> DataFrame:
    """Departures per delay bin of ``width`` minutes."""
    return stats.delay_histogram(_rows(spark, root, end=EVERY_DAY), width)


def delay_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Delay distribution per planned hour."""
    return stats.distribution(_rows(spark, root, end=EVERY_DAY), "hour")


def delay_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Delay distribution and box-plot numbers per weekday."""
    return stats.box_summary(_rows(spark, root), "weekday")


def delay_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Delay distribution and box-plot numbers per month name, years pooled."""
    return stats.box_summary(_rows(spark, root), "month")


def delay_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Delay distribution and box-plot numbers per year."""
    return stats.box_summary(_rows(spark, root), "year")


def delay_outliers(spark: SparkSession, root: str, by: str = "hour") -> DataFrame:
    """Departures outside their group's box-plot fences."""
    return stats.delay_outliers(_rows(spark, root, keep_text_number=True), by)


def delay_density(spark: SparkSession, root: str, by: str = "hour") -> DataFrame:
    """Kernel density of the delay per group on a 50-point grid."""
    return stats.delay_density(_rows(spark, root, end=EVERY_DAY), by)


def delay_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay on a weekday by hour grid."""
    return stats.delay_heatmap(_rows(spark, root, end=EVERY_DAY))


def delay_by_train_type(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality per train category."""
    return stats.category_summary(_rows(spark, root, end=EVERY_DAY), "c")


def delay_by_journey_class(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality per journey class."""
    return stats.category_summary(_rows(spark, root, end=EVERY_DAY), "f")


def delay_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Punctuality per station, for the stops whose station is known from its plan responses.

    A stop's station is the one whose plan response listed it; stops never
    seen in a stored plan response are not attributed to any station.
    """
    use_utc(spark)
    located = stop_stations(read_table(spark, root, "feed_responses"))
    rows = _rows(spark, root).join(located, "stop_id").withColumnRenamed("station_eva", "eva")
    summary = stats.category_summary(rows, "eva")
    names = read_table(spark, root, "stations").select("eva", "name")
    return summary.join(names, "eva", "left").select(
        "eva", "name", "stops", "mean_delay", "q1", "median", "q3", "max_delay", "early")


def worst_trains(spark: SparkSession, root: str, k: int = 10, min_stops: int = 20) -> DataFrame:
    """Top train numbers by mean delay among those with enough departures."""
    use_utc(spark)
    return stats.worst_trains(stats.planned_rows(delays(spark, root)), k, min_stops)


def daily_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    """Departures and delays per planned date."""
    use_utc(spark)
    return stats.daily_summary(stats.planned_rows(delays(spark, root)))


def on_time_share(spark: SparkSession, root: str, threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Monthly share of departures at most ``threshold`` minutes late."""
    use_utc(spark)
    return stats.on_time_share(stats.planned_rows(delays(spark, root)), threshold)


def monthly_punctuality_by_train_type(spark: SparkSession, root: str,
                                      threshold: int = ON_TIME_THRESHOLD) -> DataFrame:
    """Monthly departures, mean delay and on-time share of every train type."""
    use_utc(spark)
    return stats.monthly_by_category(stats.planned_rows(delays(spark, root)), "c", threshold)


def delay_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Delay statistics per message code of the winning change."""
    use_utc(spark)
    return stats.code_summary(delays(spark, root))


def approx_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly delay quantiles."""
    use_utc(spark)
    return stats.approx_quantiles(stats.planned_rows(delays(spark, root)))


# Reference statements (DuckDB) ------------------------------------------------

REPORT_FRAME_SQL = f"""
SELECT stop_id, c, f, {whole_number_sql('n')} AS n, pt,
       CAST(minute(pt) AS SMALLINT) AS minute, CAST(hour(pt) AS SMALLINT) AS hour,
       CAST(day(pt) AS SMALLINT) AS day, dayname(pt) AS weekday, monthname(pt) AS month,
       strftime(pt, '%Y') AS year, CAST(trunc(coalesce(delay, 0)) AS BIGINT) AS delay
FROM delays WHERE pt IS NOT NULL AND CAST(pt AS DATE) <= current_date
"""

DATE_RANGE_DEFAULT_SQL = "SELECT * FROM delays WHERE pt IS NOT NULL AND CAST(pt AS DATE) <= current_date"
ALL_DELAYS_SQL = "SELECT * FROM delays"

DETAIL_TABLE_SQL = f"""
SELECT c, n, weekday, day, month, year, hour, minute, delay FROM ({REPORT_FRAME_SQL})
"""

FACET_VALUES_SQL = f"""
SELECT DISTINCT 'c' AS facet, c AS value FROM delays WHERE pt IS NOT NULL
UNION ALL
SELECT DISTINCT 'n' AS facet, CAST({whole_number_sql('n')} AS VARCHAR) AS value
FROM delays WHERE pt IS NOT NULL
"""

EARLIEST_DEPARTURE_SQL = "SELECT min(pt) AS min_pt, CAST(min(pt) AS DATE) AS min_date FROM delays"

DELAY_HISTOGRAM_SQL = f"""
SELECT CAST(floor(delay / 1) AS BIGINT) * 1 AS bin_start, (CAST(floor(delay / 1) AS BIGINT) + 1) * 1 AS bin_end,
       count(*) AS stops
FROM ({REPORT_FRAME_SQL}) GROUP BY 1, 2
"""

DELAY_BY_HOUR_SQL = f"""
SELECT hour, count(*) AS stops, min(delay) AS min_delay, max(delay) AS max_delay,
       avg(delay) AS mean_delay, quantile_cont(delay, 0.25) AS q1,
       quantile_cont(delay, 0.5) AS median, quantile_cont(delay, 0.75) AS q3
FROM ({REPORT_FRAME_SQL}) GROUP BY hour
"""


def box_summary_sql(by: str) -> str:
    """DuckDB statement of the box-plot summary per ``by``."""
    return f"""
WITH r AS ({REPORT_FRAME_SQL}),
s AS (
  SELECT {by} AS grp, count(*) AS stops, min(delay) AS min_delay, max(delay) AS max_delay,
         avg(delay) AS mean_delay, quantile_cont(delay, 0.25) AS q1,
         quantile_cont(delay, 0.5) AS median, quantile_cont(delay, 0.75) AS q3
  FROM r GROUP BY {by}
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM s)
SELECT f.grp AS {by}, f.stops, f.min_delay, f.max_delay, f.mean_delay, f.q1, f.median, f.q3,
       min(CASE WHEN r.delay BETWEEN f.lo AND f.hi THEN r.delay END) AS lower_whisker,
       max(CASE WHEN r.delay BETWEEN f.lo AND f.hi THEN r.delay END) AS upper_whisker,
       count(*) FILTER (WHERE r.delay < f.lo OR r.delay > f.hi) AS outliers
FROM f JOIN r ON r.{by} = f.grp
GROUP BY f.grp, f.stops, f.min_delay, f.max_delay, f.mean_delay, f.q1, f.median, f.q3
"""


DELAY_BY_WEEKDAY_SQL = box_summary_sql("weekday")
DELAY_BY_MONTH_SQL = box_summary_sql("month")
DELAY_BY_YEAR_SQL = box_summary_sql("year")

DELAY_OUTLIERS_BY_HOUR_SQL = f"""
WITH r AS ({REPORT_FRAME_SQL}),
f AS (SELECT hour, quantile_cont(delay, 0.25) AS q1, quantile_cont(delay, 0.75) AS q3 FROM r GROUP BY hour)
SELECT CAST(r.hour AS VARCHAR) AS grp, r.stop_id, r.c, d.n, r.pt, r.delay
FROM r JOIN f USING (hour) JOIN delays d USING (stop_id)
WHERE r.delay < f.q1 - 1.5 * (f.q3 - f.q1) OR r.delay > f.q3 + 1.5 * (f.q3 - f.q1)
"""

DELAY_DENSITY_BY_HOUR_SQL = f"""
WITH r AS ({REPORT_FRAME_SQL}),
s AS (
  SELECT hour, count(*) AS n, stddev_samp(delay) AS sd,
         quantile_cont(delay, 0.75) - quantile_cont(delay, 0.25) AS iqr,
         min(delay) AS lo, max(delay) AS hi
  FROM r GROUP BY hour
), p AS (
  SELECT hour, n, lo, hi,
         CASE WHEN 0.9 * least(sd, iqr / 1.34) * pow(n, -0.2) IS NULL
                OR 0.9 * least(sd, iqr / 1.34) * pow(n, -0.2) = 0 THEN 1.0
              ELSE 0.9 * least(sd, iqr / 1.34) * pow(n, -0.2) END AS h
  FROM s
), g AS (
  SELECT hour, n, h, CAST(i AS INTEGER) AS point, lo - 2 * h + i * (hi - lo + 4 * h) / 49 AS x
  FROM p, range(50) t(i)
)
SELECT CAST(g.hour AS VARCHAR) AS grp, g.point, g.x,
       sum(exp(-pow((g.x - r.delay) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN r USING (hour)
GROUP BY g.hour, g.point, g.x, g.n, g.h
"""

DELAY_HEATMAP_SQL = f"""
SELECT weekday, hour, count(*) AS stops, avg(delay) AS mean_delay,
       count(*) FILTER (WHERE delay > 0) AS late
FROM ({REPORT_FRAME_SQL}) GROUP BY weekday, hour
"""


def category_summary_sql(by: str) -> str:
    return f"""
SELECT {by}, count(*) AS stops, avg(delay) AS mean_delay, quantile_cont(delay, 0.25) AS q1,
       quantile_cont(delay, 0.5) AS median, quantile_cont(delay, 0.75) AS q3,
       max(delay) AS max_delay, count(*) FILTER (WHERE delay < 0) AS early
FROM ({REPORT_FRAME_SQL}) GROUP BY {by}
"""


DELAY_BY_TRAIN_TYPE_SQL = category_summary_sql("c")
DELAY_BY_JOURNEY_CLASS_SQL = category_summary_sql("f")

PLANNED_ROWS_SQL = f"""
SELECT stop_id, c, f, n, {whole_number_sql('n')} AS num, pt, CAST(trunc(coalesce(delay, 0)) AS BIGINT) AS d
FROM delays WHERE pt IS NOT NULL
"""

WORST_TRAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, n ASC) AS INTEGER) AS rank, *
FROM (
  SELECT num AS n, count(*) AS stops, avg(d) AS mean_delay, max(d) AS max_delay
  FROM ({PLANNED_ROWS_SQL}) WHERE num IS NOT NULL GROUP BY num HAVING count(*) >= 20
)
QUALIFY rank <= 10
"""

DAILY_DELAY_SUMMARY_SQL = f"""
SELECT CAST(pt AS DATE) AS day, count(*) AS stops, avg(d) AS mean_delay,
       quantile_cont(d, 0.5) AS median, max(d) AS max_delay,
       count(*) FILTER (WHERE d > 0) AS late, count(*) FILTER (WHERE d < 0) AS early
FROM ({PLANNED_ROWS_SQL}) GROUP BY 1
"""

ON_TIME_SHARE_SQL = f"""
SELECT strftime(pt, '%Y-%m') AS month, count(*) AS stops,
       count(*) FILTER (WHERE d <= {ON_TIME_THRESHOLD}) AS on_time,
       count(*) FILTER (WHERE d <= {ON_TIME_THRESHOLD}) / count(*) AS share
FROM ({PLANNED_ROWS_SQL}) GROUP BY 1
"""

MONTHLY_PUNCTUALITY_BY_TRAIN_TYPE_SQL = f"""
SELECT strftime(pt, '%Y-%m') AS month, c, count(*) AS stops, avg(d) AS mean_delay,
       count(*) FILTER (WHERE d <= {ON_TIME_THRESHOLD}) AS on_time,
       count(*) FILTER (WHERE d <= {ON_TIME_THRESHOLD}) / count(*) AS share
FROM ({PLANNED_ROWS_SQL}) GROUP BY 1, 2
"""

DELAY_CODE_SUMMARY_SQL = """
SELECT code, count(*) AS stops, count(delay) AS with_delay, avg(delay) AS mean_delay,
       max(delay) AS max_delay
FROM delays GROUP BY code
"""
