"""How well the departure times announced ahead of a departure foretell the final one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.times import local_to_instant, minutes_between, parse_compact_time
from tardy.operators.delays import latest_plans

HORIZONS = (120, 60, 30, 15, 0)


def forecast_accuracy(timetable: DataFrame, changes: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per horizon: how often, and by how much, the delay known by then differs from the final one.

    A horizon is a number of minutes before the planned departure. All of them are answered in one pass
    over the changes: each stop keeps its latest change overall and the latest one staged
    by each horizon, reduced map-side. Errors are counted per value before the median is taken.
    """
    plans = latest_plans(timetable).select("stop_id", parse_compact_time("pt").alias("pt")).filter(F.col("pt").isNotNull())
    timed = changes.select("stop_id", "ingested_at", "ct", "code", parse_compact_time("ct").alias("at")).filter(F.col("at").isNotNull())
    change = F.struct("ingested_at", "ct", "code", "at")
    known = [F.max(F.when(F.col("ingested_at") <= F.timestamp_add("MINUTE", F.lit(-int(h)), local_to_instant("pt")), change))
             for h in dict.fromkeys(horizons)]
    stops = timed.join(plans, "stop_id").groupBy("stop_id", "pt").agg(
        F.max(change).alias("final"), F.array(*[F.struct(F.lit(int(h)).alias("horizon"), k.alias("known"))
                                                for h, k in zip(dict.fromkeys(horizons), known)]).alias("horizons"))
    late = lambda c: minutes_between(F.col("pt"), F.col(c)["at"])
    errors = stops.select("pt", "final", F.inline("horizons")).select(
        "horizon", F.col("known").isNotNull().alias("announced"), F.abs(F.coalesce(late("known"), F.lit(0.0)) - late("final")).alias("error"))
    counts = errors.groupBy("horizon", "error").agg(F.count("*").alias("n"), F.count_if("announced").alias("announced"))
    share = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)) / F.sum("n")
    return counts.groupBy("horizon").agg(
        F.sum("n").alias("stops"), F.sum("announced").alias("announced"), share(F.col("error") == 0).alias("exact_share"),
        share(F.col("error") <= 5).alias("within_5_share"), F.percentile("error", F.lit(0.5), F.col("n")).alias("median_error"))
