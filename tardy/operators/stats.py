"""Delay statistics behind the report's charts and the punctuality summaries.

Definitions
-----------
* ``d``: the stored delay with NULL as 0, truncated toward zero (whole minutes).
* Quartiles: linear interpolation at position ``p * (n - 1)`` of the sorted
  values (Hyndman and Fan type 7), Spark's exact ``percentile``.
* Fences: 1.5 IQR beyond the quartiles (Tukey); whiskers are the extreme
  values within the fences, outliers lie strictly outside.
* Density: Gaussian kernel with Silverman's bandwidth
  ``h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5)`` (1 when that is 0 or NULL),
  evaluated on an even grid from ``min - 2h`` to ``max + 2h``.

Delays are whole minutes, so the distribution of a group is first reduced
to counts per (group, d).  That table is tiny at any scale and every
summary, fence, whisker and density is computed from it; the full rows are
read once, with a map-side partial aggregation before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.times import year_month
from tardy.functions.values import whole_minutes, whole_number

QUARTILES = [0.25, 0.5, 0.75]


def delay_counts(rows: DataFrame, by: str) -> DataFrame:
    """(grp, d, cnt): how many report rows of each group have each delay."""
    return rows.groupBy(F.col(by).alias("grp"), F.col("delay").alias("d")).agg(
        F.count(F.lit(1)).alias("cnt"))


def _summary_from_counts(counts: DataFrame) -> DataFrame:
    """Per group: counts, extremes, mean, quartiles, moments and the (d, cnt) list.

    The list holds one entry per distinct delay of the group, so its length
    is bounded by the range of delay minutes, not by the number of rows;
    fences, whiskers and densities are evaluated on it without another
    pass over the rows.
    """
    q = F.percentile("d", F.array(*[F.lit(p) for p in QUARTILES]), F.col("cnt"))
    return counts.groupBy("grp").agg(
        F.sum("cnt").alias("stops"),
        F.min("d").alias("min_delay"),
        F.max("d").alias("max_delay"),
        (F.sum(F.col("d") * F.col("cnt")) / F.sum("cnt")).alias("mean_delay"),
        q.alias("_q"),
        F.sum(F.col("d").cast("double") * F.col("cnt")).alias("_s1"),
        F.sum(F.col("d").cast("double") * F.col("d") * F.col("cnt")).alias("_s2"),
        F.sum(F.when(F.col("d") < 0, F.col("cnt")).otherwise(0)).alias("early"),
        F.collect_list(F.struct("d", "cnt")).alias("_hist"),
    ).select(
        "grp", "stops", "min_delay", "max_delay", F.col("mean_delay").cast("double").alias("mean_delay"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "_s1", "_s2", "early", "_hist",
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
                 ).withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))


def _group_col(by: str) -> Column:
    return F.col("grp").cast("smallint") if by in ("hour",) else F.col("grp")


def distribution(rows: DataFrame, by: str) -> DataFrame:
    """Count, extremes, mean and quartiles of ``delay`` per value of ``by``."""
    s = _summary_from_counts(delay_counts(rows, by))
    return s.select(_group_col(by).alias(by), "stops", "min_delay", "max_delay", "mean_delay",
                    "q1", "median", "q3")


def box_summary(rows: DataFrame, by: str) -> DataFrame:
    """Distribution plus box-plot fences, whiskers and outlier counts per group."""
    s = _summary_from_counts(delay_counts(rows, by))
    lo, hi = F.col("_lo"), F.col("_hi")
    inside = F.filter("_hist", lambda x: (x["d"] >= lo) & (x["d"] <= hi))
    outside = F.filter("_hist", lambda x: (x["d"] < lo) | (x["d"] > hi))
    return s.select(
        _group_col(by).alias(by), "stops", "min_delay", "max_delay", "mean_delay", "q1", "median", "q3",
        F.array_min(F.transform(inside, lambda x: x["d"])).alias("lower_whisker"),
        F.array_max(F.transform(inside, lambda x: x["d"])).alias("upper_whisker"),
        F.aggregate(outside, F.lit(0).cast("bigint"), lambda acc, x: acc + x["cnt"]).alias("outliers"))


def category_summary(rows: DataFrame, by: str) -> DataFrame:
    """Punctuality per category (train type or journey class); NULL is its own group."""
    s = _summary_from_counts(delay_counts(rows, by))
    return s.select(F.col("grp").alias(by), "stops", "mean_delay", "q1", "median", "q3",
                    "max_delay", F.col("early").cast("bigint").alias("early"))


def delay_outliers(rows: DataFrame, by: str) -> DataFrame:
    """Report rows outside their group's box-plot fences, with their details.

    ``rows`` must carry ``n_text`` (see ``report_rows(keep_text_number=True)``).
    The fences hold one row per group, so they are broadcast to the rows.
    """
    fences = _summary_from_counts(delay_counts(rows, by)).select(
        F.col("grp").alias("_g"), "_lo", "_hi")
    joined = rows.join(F.broadcast(fences), rows[by].eqNullSafe(fences["_g"]))
    outside = (F.col("delay") < F.col("_lo")) | (F.col("delay") > F.col("_hi"))
    return joined.filter(outside).select(
        F.col(by).cast("string").alias("grp"), "stop_id", "c", F.col("n_text").alias("n"), "pt",
        "delay")


def delay_density(rows: DataFrame, by: str, points: int = 50) -> DataFrame:
    """Kernel density of ``delay`` per group on an even grid of ``points`` values.

    Each grid point sums the kernel over the group's (d, cnt) list, so the
    rows are read once and nothing is joined.
    """
    s = _summary_from_counts(delay_counts(rows, by))
    n = F.col("stops").cast("double")
    sd = F.when(n > 1, F.sqrt(F.greatest(
        (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1), F.lit(0.0))))
    iqr = F.col("q3") - F.col("q1")
    raw_h = F.lit(0.9) * F.when(sd.isNull(), F.lit(None)).otherwise(F.least(sd, iqr / 1.34)) * F.pow(n, -0.2)
    h = F.when(raw_h.isNull() | (raw_h == 0), F.lit(1.0)).otherwise(raw_h)
    params = s.select("grp", "_hist", n.alias("_n"), h.alias("_h"),
                      F.col("min_delay").cast("double").alias("_min"),
                      F.col("max_delay").cast("double").alias("_max"))
    grid = params.select("*", F.posexplode(F.array_repeat(F.lit(0), points)).alias("point", "_z")).withColumn(
        "x", F.col("_min") - 2 * F.col("_h") + F.col("point") * (F.col("_max") - F.col("_min") + 4 * F.col("_h"))
        / (points - 1))
    x, h_col = F.col("x"), F.col("_h")
    kernel_sum = F.aggregate(
        "_hist", F.lit(0.0),
        lambda acc, e: acc + e["cnt"] * F.exp(-((x - e["d"]) / h_col) * ((x - e["d"]) / h_col) / 2))
    return grid.select(
        F.col("grp").cast("string").alias("grp"), F.col("point").cast("int").alias("point"), "x",
        (kernel_sum / (F.col("_n") * h_col * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def delay_histogram(rows: DataFrame, width: int = 1) -> DataFrame:
    """Departures per half-open delay bin ``[k*w, (k+1)*w)``; empty bins are omitted."""
    w = int(width)
    k = F.floor(F.col("delay") / F.lit(w)).cast("bigint")
    return rows.groupBy(k.alias("_k")).agg(F.count(F.lit(1)).alias("stops")).select(
        (F.col("_k") * w).alias("bin_start"), ((F.col("_k") + 1) * w).alias("bin_end"), "stops")


def delay_heatmap(rows: DataFrame) -> DataFrame:
    """Mean delay on a weekday by hour grid."""
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("delay").alias("mean_delay"),
        F.count(F.when(F.col("delay") > 0, 1)).alias("late"))


def daily_summary(rows: DataFrame) -> DataFrame:
    """Departures and delays per planned calendar date."""
    counts = rows.groupBy(F.to_date("pt").alias("day"), F.col("delay").alias("d")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return counts.groupBy("day").agg(
        F.sum("cnt").alias("stops"),
        (F.sum(F.col("d") * F.col("cnt")) / F.sum("cnt")).cast("double").alias("mean_delay"),
        F.percentile("d", F.lit(0.5), F.col("cnt")).alias("median"),
        F.max("d").alias("max_delay"),
        F.sum(F.when(F.col("d") > 0, F.col("cnt")).otherwise(0)).cast("bigint").alias("late"),
        F.sum(F.when(F.col("d") < 0, F.col("cnt")).otherwise(0)).cast("bigint").alias("early"))


def planned_rows(delays: DataFrame) -> DataFrame:
    """Rows with a planned time, delay as whole minutes (NULL as 0)."""
    return delays.filter(F.col("pt").isNotNull()).withColumn("delay", whole_minutes("delay"))


def on_time_share(rows: DataFrame, threshold: int) -> DataFrame:
    """Monthly share of departures at most ``threshold`` minutes late (early counts as on time)."""
    return rows.groupBy(year_month("pt").alias("month")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(F.when(F.col("delay") <= int(threshold), 1)).alias("on_time"),
    ).withColumn("share", F.col("on_time") / F.col("stops"))


def monthly_by_category(rows: DataFrame, by: str, threshold: int) -> DataFrame:
    """Per planned month and category: departures, mean delay and the on-time share."""
    return rows.groupBy(year_month("pt").alias("month"), F.col(by)).agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg("delay").alias("mean_delay"),
        F.count(F.when(F.col("delay") <= int(threshold), 1)).alias("on_time"),
    ).withColumn("share", F.col("on_time") / F.col("stops"))


def worst_trains(rows: DataFrame, k: int = 10, min_stops: int = 20) -> DataFrame:
    """Top ``k`` train numbers by mean delay among those with at least ``min_stops`` rows."""
    per_number = (rows.select(whole_number("n").alias("n"), "delay")
                  .filter(F.col("n").isNotNull())
                  .groupBy("n").agg(F.count(F.lit(1)).alias("stops"),
                                    F.avg("delay").alias("mean_delay"),
                                    F.max("delay").alias("max_delay"))
                  .filter(F.col("stops") >= int(min_stops)))
    order = [F.col("mean_delay").desc(), F.col("n").asc()]
    top = per_number.orderBy(*order).limit(int(k))
    # At most k rows remain, so a single ordered window is cheap.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "n", "stops", "mean_delay", "max_delay")


def code_summary(delays: DataFrame) -> DataFrame:
    """Delay statistics per code of the winning change; NULL code is its own group."""
    return delays.groupBy("code").agg(
        F.count(F.lit(1)).alias("stops"),
        F.count("delay").alias("with_delay"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"))


def approx_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly median, 90th and 99th percentile of the delay, approximately.

    ``percentile_approx`` with ``accuracy`` A has a rank error of at most
    1/A (0.0001 by default) and returns values taken from the data; its
    state per group is bounded by the accuracy, not the row count.
    """
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(year_month("pt").alias("month")).agg(
        F.count(F.lit(1)).alias("stops"), q.alias("_q")).select(
        "month", "stops", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))
