"""Jobs of the delay computation: latest change, delays, revision history, diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tardy.operators import delays as ops
from tardy.plans.sql import (COMPUTE_DELAYS_SQL, LATEST_CHANGE_SQL, LATEST_PLANS_SQL,
                             parse_time_sql)
from tardy.session import use_utc
from tardy.sources.tables import changes, delays, timetable


def compute_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay of every planned stop from the staged timetable and changes."""
    use_utc(spark)
    return ops.compute_delays(timetable(spark, root), changes(spark, root))


def latest_change(spark: SparkSession, root: str) -> DataFrame:
    """The latest staged revision with a changed time, per stop."""
    use_utc(spark)
    return ops.latest_change(changes(spark, root))


LATEST_CHANGE_BY_STOP_SQL = LATEST_CHANGE_SQL


def revision_history_join(spark: SparkSession, root: str) -> DataFrame:
    """Every plan with each distinct staged revision of its stop."""
    use_utc(spark)
    return ops.revision_history_join(timetable(spark, root), changes(spark, root))


REVISION_HISTORY_SQL = """
SELECT DISTINCT t.stop_id, t.c, t.f, t.n, t.pt, t.ingested_at AS plan_ingested_at,
       ch.ct, ch.code, ch.ingested_at AS change_ingested_at
FROM (SELECT DISTINCT * FROM timetable) t
LEFT JOIN (SELECT DISTINCT * FROM changes) ch ON t.stop_id = ch.stop_id
"""


def delay_diff(spark: SparkSession, root: str) -> DataFrame:
    """Stored delays that a refresh from the current staging data would change."""
    use_utc(spark)
    computed = ops.compute_delays(timetable(spark, root), changes(spark, root))
    return ops.delay_diff(computed, delays(spark, root))


DELAY_DIFF_SQL = f"""
WITH new AS ({COMPUTE_DELAYS_SQL})
SELECT d.stop_id, d.ct AS old_ct, n.ct AS new_ct, d.code AS old_code, n.code AS new_code,
       d.delay AS old_delay, n.delay AS new_delay
FROM delays d JOIN new n USING (stop_id)
WHERE d.ct IS DISTINCT FROM n.ct OR d.code IS DISTINCT FROM n.code OR d.delay IS DISTINCT FROM n.delay
"""


def stop_revision_timeline(spark: SparkSession, root: str,
                           stop_ids: Sequence[str] | None = None) -> DataFrame:
    """Every staged revision of chosen stops with the delay it announced.

    Without an explicit choice the stops are those of the delay history
    that also have staged changes, so the job covers the whole table.
    """
    use_utc(spark)
    tt, ch = timetable(spark, root), changes(spark, root)
    if stop_ids is None:
        return ops.stop_revision_timeline_all(tt, ch)
    return ops.stop_revision_timeline(tt, ch, stop_ids)


STOP_REVISION_TIMELINE_ALL_SQL = f"""
WITH plans AS ({LATEST_PLANS_SQL})
SELECT ch.stop_id,
       CAST(row_number() OVER (PARTITION BY ch.stop_id ORDER BY ch.ingested_at ASC NULLS FIRST,
            ch.ct ASC NULLS FIRST, ch.code ASC NULLS FIRST) AS INTEGER) AS seq,
       ch.ingested_at, {parse_time_sql('p.pt')} AS pt, {parse_time_sql('ch.ct')} AS ct, ch.code,
       CAST(date_diff('second', {parse_time_sql('p.pt')}, {parse_time_sql('ch.ct')}) AS DOUBLE) / 60
           AS announced_delay
FROM changes ch LEFT JOIN plans p USING (stop_id)
WHERE ch.stop_id IS NOT NULL
"""
