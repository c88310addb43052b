"""Jobs of the staging data-quality checks and ingestion monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import quality as q
from tardy.operators.forecast import forecast_accuracy as accuracy_of_forecasts
from tardy.plans.sql import LATEST_PLANS_SQL, parse_time_sql
from tardy.session import use_utc
from tardy.sources.tables import changes, timetable


def orphan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stops with staged changes but no staged plan."""
    use_utc(spark)
    return q.orphan_changes(timetable(spark, root), changes(spark, root))


def duplicate_plans(spark: SparkSession, root: str) -> DataFrame:
    """Stops staged more than once in the timetable."""
    use_utc(spark)
    return q.duplicate_plans(timetable(spark, root))


def malformed_times(spark: SparkSession, root: str) -> DataFrame:
    """Planned and changed time strings that are not valid times."""
    use_utc(spark)
    return q.malformed_times(timetable(spark, root), changes(spark, root))


def revision_churn(spark: SparkSession, root: str) -> DataFrame:
    """Revision counts and changed-time spread per stop."""
    use_utc(spark)
    return q.revision_churn(changes(spark, root))


def ingest_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rows staged per UTC hour in each staging table."""
    use_utc(spark)
    return q.ingest_volume_by_hour(timetable(spark, root), changes(spark, root))


def late_changes(spark: SparkSession, root: str, lag_hours: float = 24) -> DataFrame:
    """Changes staged more than a day after their planned departure."""
    use_utc(spark)
    return q.late_changes(timetable(spark, root), changes(spark, root), lag_hours)


def change_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How long before departure each deviation was first staged."""
    use_utc(spark)
    return q.change_lead_time(timetable(spark, root), changes(spark, root))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How far the departure announced two hours to zero minutes ahead differs from the final one."""
    use_utc(spark)
    return accuracy_of_forecasts(timetable(spark, root), changes(spark, root))


def newest_changes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most recently staged change rows."""
    use_utc(spark)
    return q.newest_changes(changes(spark, root), k)


def approx_distinct_stops_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct stops staged per day."""
    use_utc(spark)
    return q.approx_distinct_stops_per_day(changes(spark, root))


# Reference statements (DuckDB) ------------------------------------------------

ORPHAN_CHANGES_SQL = """
SELECT stop_id, count(*) AS revisions, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM changes WHERE stop_id IS NOT NULL
  AND stop_id NOT IN (SELECT stop_id FROM timetable WHERE stop_id IS NOT NULL)
GROUP BY stop_id
"""

DUPLICATE_PLANS_SQL = """
SELECT stop_id, count(*) AS plan_rows, count(DISTINCT pt) AS distinct_pt,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM timetable WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1
"""

MALFORMED_TIMES_SQL = f"""
SELECT 'timetable.pt' AS source, pt AS value, count(*) AS rows FROM timetable
WHERE pt IS NOT NULL AND {parse_time_sql('pt')} IS NULL GROUP BY pt
UNION ALL
SELECT 'changes.ct', ct, count(*) FROM changes
WHERE ct IS NOT NULL AND {parse_time_sql('ct')} IS NULL GROUP BY ct
"""

REVISION_CHURN_SQL = f"""
SELECT stop_id, count(*) AS rows,
       count(DISTINCT (coalesce(ct, chr(0)) || chr(1) || coalesce(code, chr(0)) || chr(1)
                       || CAST(ct IS NULL AS VARCHAR) || CAST(code IS NULL AS VARCHAR))) AS revisions,
       count(DISTINCT ct) AS distinct_ct,
       count(*) FILTER (WHERE ct IS NULL) AS null_ct_rows,
       CAST(date_diff('second', min({parse_time_sql('ct')}), max({parse_time_sql('ct')})) AS DOUBLE) / 60
           AS span_minutes
FROM changes WHERE stop_id IS NOT NULL GROUP BY stop_id
"""

INGEST_VOLUME_BY_HOUR_SQL = """
SELECT 'timetable' AS source, date_trunc('hour', ingested_at) AS hour, count(*) AS rows,
       count(DISTINCT stop_id) AS stops, count(*) FILTER (WHERE pt IS NULL) AS null_times
FROM timetable GROUP BY 2
UNION ALL
SELECT 'changes', date_trunc('hour', ingested_at), count(*), count(DISTINCT stop_id),
       count(*) FILTER (WHERE ct IS NULL)
FROM changes GROUP BY 2
"""

_PLAN_INSTANTS_SQL = f"""
  SELECT stop_id, {parse_time_sql('pt')} AS pt,
         timezone('Europe/Berlin', {parse_time_sql('pt')}) AS pt_instant
  FROM ({LATEST_PLANS_SQL}) WHERE {parse_time_sql('pt')} IS NOT NULL
"""

LATE_CHANGES_SQL = f"""
WITH p AS ({_PLAN_INSTANTS_SQL})
SELECT ch.stop_id, ch.ct, ch.code, ch.ingested_at,
       CAST(epoch_us(ch.ingested_at) - epoch_us(p.pt_instant) AS DOUBLE) / 3600000000 AS late_hours
FROM changes ch JOIN p USING (stop_id)
WHERE ch.ingested_at > p.pt_instant + INTERVAL 24 HOUR
"""

CHANGE_LEAD_TIME_SQL = f"""
WITH p AS ({_PLAN_INSTANTS_SQL})
SELECT p.stop_id, p.pt, min(ch.ingested_at) AS first_notice,
       CAST(epoch_us(p.pt_instant) - epoch_us(min(ch.ingested_at)) AS DOUBLE) / 60000000 AS lead_minutes
FROM changes ch JOIN p USING (stop_id)
WHERE {parse_time_sql('ch.ct')} IS NOT NULL AND {parse_time_sql('ch.ct')} <> p.pt
GROUP BY p.stop_id, p.pt, p.pt_instant
"""

FORECAST_ACCURACY_SQL = f"""
WITH p AS ({_PLAN_INSTANTS_SQL}),
h AS (SELECT CAST(unnest([120, 60, 30, 15, 0]) AS INTEGER) AS horizon),
ch AS (
  SELECT ch.stop_id, p.pt_instant, ch.ingested_at, ch.ct, ch.code,
         CAST(date_diff('second', p.pt, {parse_time_sql('ch.ct')}) AS DOUBLE) / 60 AS late
  FROM changes ch JOIN p USING (stop_id) WHERE {parse_time_sql('ch.ct')} IS NOT NULL
),
final AS (
  SELECT stop_id, late FROM ch
  QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ingested_at DESC, ct DESC, code DESC NULLS LAST) = 1
),
known AS (
  SELECT horizon, stop_id, late FROM ch, h WHERE epoch_us(ingested_at) <= epoch_us(pt_instant) - CAST(horizon AS BIGINT) * 60000000
  QUALIFY row_number() OVER (PARTITION BY horizon, stop_id ORDER BY ingested_at DESC, ct DESC, code DESC NULLS LAST) = 1
),
errors AS (
  SELECT h.horizon, k.late IS NOT NULL AS announced, abs(coalesce(k.late, 0) - f.late) AS error
  FROM final f CROSS JOIN h LEFT JOIN known k ON k.stop_id = f.stop_id AND k.horizon = h.horizon
)
SELECT horizon, count(*) AS stops, count(*) FILTER (WHERE announced) AS announced,
       avg(CAST(error = 0 AS INTEGER)) AS exact_share, avg(CAST(error <= 5 AS INTEGER)) AS within_5_share, median(error) AS median_error
FROM errors GROUP BY horizon
"""

NEWEST_CHANGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, stop_id ASC NULLS LAST,
       ct DESC NULLS LAST, code DESC NULLS LAST) AS INTEGER) AS rank, stop_id, ct, code, ingested_at
FROM changes QUALIFY rank <= 20
"""
