"""Periods during which an announced departure stood, from changes that are repeated at every poll.

All steps join on a stop together with a number within it, so a stop with very many changes
is spread over the tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tardy.operators.ordering import sequence_within

PERIOD_SCHEMA = T.StructType([
    T.StructField("stop_id", T.StringType()), T.StructField("seq", T.IntegerType()), T.StructField("ct", T.StringType()),
    T.StructField("code", T.StringType()), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("polls", T.LongType()), T.StructField("last_poll", T.TimestampType()),
])


def announced_states(changes: DataFrame) -> DataFrame:
    """What was announced for a stop at each staging time; of several rows the greatest ct, then code, counts."""
    usable = changes.filter(F.col("stop_id").isNotNull() & F.col("ct").isNotNull())
    return usable.groupBy("stop_id", "ingested_at").agg(F.max(F.struct("ct", "code")).alias("state"))


def announcement_periods(changes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row of :data:`PERIOD_SCHEMA` for each run of equal announcements of a stop.

    ``stored`` has the periods found earlier. Only changes staged after a stop's last poll there are
    new; they go on with its last period or end it, so earlier changes may have expired. ``last_poll``
    is the stop's last staging time, on its last period.
    """
    states = announced_states(changes).withColumns({"more": F.lit(0).cast("long"), "shift": F.lit(0)})
    if stored is not None:
        last = stored.filter(F.col("last_poll").isNotNull())
        polled = last.select("stop_id", "last_poll")
        states = states.join(polled, "stop_id", "left").filter(F.col("last_poll").isNull() | (F.col("ingested_at") > F.col("last_poll")))
        known = last.select("stop_id", F.col("valid_from").alias("ingested_at"), F.struct("ct", "code").alias("state"),
                            (F.col("polls") - 1).alias("more"), (F.col("seq") - 1).alias("shift"), "last_poll")
        states = states.withColumn("last_poll", F.lit(None).cast("timestamp")).unionByName(known)
    else:
        states = states.withColumn("last_poll", F.lit(None).cast("timestamp"))
    numbered = sequence_within(states, ["stop_id"], [F.col("ingested_at").asc()], "n")
    before = numbered.select("stop_id", (F.col("n") + 1).alias("n"), F.col("state").alias("earlier"))
    starts = numbered.join(before, ["stop_id", "n"], "left").filter(~F.col("state").eqNullSafe(F.col("earlier"))).drop("earlier")
    periods = sequence_within(starts, ["stop_id"], [F.col("n").asc()])
    following = periods.select("stop_id", (F.col("seq") - 1).alias("seq"), F.col("ingested_at").alias("valid_to"), F.col("n").alias("next_n"))
    ends = numbered.groupBy("stop_id").agg(F.max("n").alias("states"), F.max("shift").alias("shifted"),
                                           F.max(F.greatest("ingested_at", "last_poll")).alias("newest"))
    found = periods.join(following, ["stop_id", "seq"], "left").join(ends, "stop_id").select(
        "stop_id", (F.col("seq") + F.col("shifted")).cast("int").alias("seq"), "state.ct", "state.code", F.col("ingested_at").alias("valid_from"),
        "valid_to", (F.coalesce("next_n", F.col("states") + 1) - F.col("n") + F.col("more")).cast("long").alias("polls"),
        F.when(F.col("valid_to").isNull(), F.col("newest")).alias("last_poll"))
    return found if stored is None else found.unionByName(stored.filter(F.col("last_poll").isNull()))
