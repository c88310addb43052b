"""How likely a planned departure is to leave late, learned from past departures.

The model is a table of late shares for ever narrower groups of departures: the train type,
within it the hour, within that the journey class, and within that the train number. Each
share leans on that of the wider group, the more the fewer departures it has, so a train seen
once is judged by its type. A departure takes the share of the narrowest group that the past knows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.session import checkpoint_root

#: A departure is late beyond this many whole minutes.
LATE_AFTER = 5
#: The features of a group, widest first, and how many departures the wider group's share weighs in it.
LEVELS = {"c": 5, "hour": 30, "f": 100, "n": 100}
#: Departures with which a train type counts half in the share of types never seen before.
TYPE_WEIGHT = 50


def _features(departures: DataFrame) -> DataFrame:
    return departures.filter(F.col("pt").isNotNull()).withColumn("hour", F.hour("pt"))


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [left[name].eqNullSafe(right[f"of_{name}"]) for name in names])


def learn_late_risk(delays: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The model of the departures planned before ``cutoff``: ``level, c, hour, f, n, risk``.

    ``level`` is the number of features that name a group; the others are NULL. Level 0 is the
    share of an unknown train type: the mean over the types, with one punctual type added.
    Without any past departure the model is empty.
    """
    checkpoint_root(delays.sparkSession)
    names = list(LEVELS)
    past = (_features(delays).filter(F.col("pt") < F.lit(cutoff).cast("timestamp_ntz"))
            .groupBy(*names).agg(F.count("*").alias("stops"), F.count_if(F.col("delay") >= LATE_AFTER + 1).alias("late"))).checkpoint()

    types = past.groupBy("c").agg(F.sum("stops").alias("stops"), F.sum("late").alias("late"))
    weight = F.col("stops") / (F.col("stops") + TYPE_WEIGHT)
    wider = types.agg((F.sum(weight * F.col("late") / F.col("stops")) / (F.sum(weight) + 1)).alias("risk")).filter("risk is not null")
    unknown = wider.first()
    levels = [wider]
    for depth, prior in enumerate(LEVELS.values(), 1):
        groups = past.groupBy(*names[:depth]).agg(F.sum("stops").alias("stops"), F.sum("late").alias("late"))
        if depth == 1:
            groups = groups.withColumn("wider", F.lit(unknown and unknown["risk"]).cast("double"))
        else:
            above = wider.select(*[F.col(x).alias(f"of_{x}") for x in names[:depth - 1]], F.col("risk").alias("wider"))
            groups = groups.join(above, _same(groups, above, names[:depth - 1]))
        wider = groups.select(*names[:depth], ((F.col("late") + prior * F.col("wider")) / (F.col("stops") + prior)).alias("risk"))
        levels.append(wider)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  [level.withColumn("level", F.lit(depth)) for depth, level in enumerate(levels)]).select("level", *names, "risk")


def late_risk(departures: DataFrame, model: DataFrame) -> DataFrame:
    """``stop_id, pt, risk`` of every departure with a planned time; NULL risk if the model is empty."""
    names = list(LEVELS)
    scored, found = _features(departures).select("stop_id", "pt", *names), []
    for depth in range(len(names), 0, -1):
        level = model.filter(F.col("level") == depth).select(
            *[F.col(x).alias(f"of_{x}") for x in names[:depth]], F.col("risk").alias(f"risk_{depth}"))
        scored = scored.join(level, _same(scored, level, names[:depth]), "left").drop(*[f"of_{x}" for x in names[:depth]])
        found.append(F.col(f"risk_{depth}"))
    unknown = model.filter("level = 0").select("risk").first()
    return scored.select("stop_id", "pt", F.coalesce(*found, F.lit(unknown and unknown["risk"]).cast("double")).alias("risk"))
