"""SQL fragments shared by the reference statements of the jobs (DuckDB dialect)."""


def parse_time_sql(col: str) -> str:
    """DuckDB expression: ten-digit ``yyMMddHHmm`` text -> timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{10}}') "
            f"THEN try_strptime('20' || {col}, '%Y%m%d%H%M') END)")


def whole_number_sql(col: str) -> str:
    """DuckDB expression: digits-only text -> BIGINT, else NULL."""
    return f"(CASE WHEN regexp_full_match({col}, '[0-9]+') THEN TRY_CAST({col} AS BIGINT) END)"


LATEST_PLANS_SQL = """
  SELECT stop_id, c, f, n, pt, ingested_at FROM timetable WHERE stop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY ingested_at DESC,
      pt DESC NULLS LAST, c DESC NULLS LAST, f DESC NULLS LAST, n DESC NULLS LAST) = 1
"""

LATEST_CHANGE_SQL = """
  SELECT stop_id, ct, code, ingested_at FROM changes WHERE ct IS NOT NULL AND stop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stop_id
      ORDER BY ingested_at DESC, ct DESC, code DESC NULLS LAST) = 1
"""

COMPUTE_DELAYS_SQL = f"""
WITH plans AS ({LATEST_PLANS_SQL}),
latest AS ({LATEST_CHANGE_SQL}),
joined AS (
  SELECT p.stop_id, p.c, p.f, p.n,
         {parse_time_sql('p.pt')} AS pt,
         CASE WHEN l.ct IS NULL THEN {parse_time_sql('p.pt')} ELSE {parse_time_sql('l.ct')} END AS ct,
         l.code, l.ingested_at
  FROM plans p LEFT JOIN latest l USING (stop_id)
)
SELECT stop_id, c, f, n, pt, ct, code, ingested_at,
       CAST(date_diff('second', pt, ct) AS DOUBLE) / 60 AS delay
FROM joined
"""

# Report rows: delays with a planned time; d is the delay with NULL as 0, truncated toward zero.
REPORT_ROWS_SQL = """
  SELECT *, CAST(trunc(coalesce(delay, 0)) AS BIGINT) AS d FROM delays WHERE pt IS NOT NULL
"""
