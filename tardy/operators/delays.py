"""The delay computation and the joins around it.

Central rule: for each planned stop take the most recently staged change
that carries a departure time; the delay is the changed minus the planned
departure in minutes, or 0 when there is no such change.

"Latest per stop" is computed as a ``max`` over a struct whose fields are
the ranking keys followed by the payload.  That is a hash aggregate with a
map-side partial step, so a stop that receives a third of all rows is
reduced inside every map task before the shuffle; no window has to sort a
whole hot group in one task.  ``max`` of a struct orders NULL fields
first, which gives "greatest, NULLs last" for every ranking key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.times import minutes_between, parse_compact_time
from tardy.operators.ordering import sequence_within

DELAY_COLUMNS = ("stop_id", "c", "f", "n", "pt", "ct", "code", "ingested_at", "delay")


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              payload: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULLs last), whole.

    Ties on every ``order`` column are broken by the payload columns, so the
    result does not depend on input order.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    winner = F.max(F.struct(*[F.col(c) for c in fields])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in fields])


def latest_plans(timetable: DataFrame) -> DataFrame:
    """The plan staged last per stop; ties go to the greatest pt, then c, f, n.

    Plans without a stop id cannot be keyed and are dropped.
    """
    plans = timetable.filter(F.col("stop_id").isNotNull())
    return latest_by(plans, ["stop_id"], ["ingested_at", "pt", "c", "f", "n"])


def latest_change(changes: DataFrame) -> DataFrame:
    """The latest staged revision per stop among those with a changed time.

    Ranked by ingestion time, then ct, then code (greatest first, NULLs
    last).  The whole winning row is kept: a winner without a code gives a
    NULL code even if an older revision had one.  ``ct`` stays raw text.
    """
    usable = changes.filter(F.col("ct").isNotNull() & F.col("stop_id").isNotNull())
    return latest_by(usable.select("stop_id", "ct", "code", "ingested_at"),
                     ["stop_id"], ["ingested_at", "ct", "code"]).select("stop_id", "ct", "code", "ingested_at")


def delays_from(plans: DataFrame, latest: DataFrame) -> DataFrame:
    """Left-join one plan per stop to its winning change and derive the delay."""
    change = latest.select(
        "stop_id",
        F.col("ct").alias("_ct"),
        F.col("code"),
        F.col("ingested_at"),
        F.lit(True).alias("_won"),
    )
    joined = plans.select("stop_id", "c", "f", "n", "pt").join(change, "stop_id", "left")
    pt = parse_compact_time("pt")
    # No winner: the departure is as planned.  A winner with a malformed ct gives NULL.
    ct = F.when(F.col("_won").isNull(), pt).otherwise(parse_compact_time("_ct"))
    parsed = joined.select("stop_id", "c", "f", "n", pt.alias("pt"), ct.alias("ct"), "code", "ingested_at")
    return parsed.withColumn("delay", minutes_between("pt", "ct")).select(*DELAY_COLUMNS)


def compute_delays(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Delays of every planned stop from the staged plans and changes.

    One row per stop with a plan.  Both sides are reduced to one row per
    stop before the join, so the join is one-to-one and both inputs arrive
    partitioned by ``stop_id``.
    """
    return delays_from(latest_plans(timetable), latest_change(changes))


def revision_history_join(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct plan row with each distinct staged revision of its stop.

    A plan without a revision appears once with NULL change columns; changes
    without a plan do not appear.  Because both sides are distinct and every
    output row carries all columns of both sides, the pairs are already
    distinct.  The matched pairs come from an inner join (which adaptive
    execution can split when one stop is hot); plans without any revision
    come from an anti join against the distinct revised stop ids.
    """
    plans = timetable.select(
        "stop_id", "c", "f", "n", "pt", F.col("ingested_at").alias("plan_ingested_at")
    ).distinct()
    revisions = changes.select(
        "stop_id", "ct", "code", F.col("ingested_at").alias("change_ingested_at")
    ).filter(F.col("stop_id").isNotNull()).distinct()
    matched = plans.join(revisions, "stop_id", "inner")
    revised_ids = revisions.select("stop_id").distinct()
    unmatched = (plans.join(revised_ids, "stop_id", "left_anti")
                 .withColumn("ct", F.lit(None).cast("string"))
                 .withColumn("code", F.lit(None).cast("string"))
                 .withColumn("change_ingested_at", F.lit(None).cast("timestamp")))
    cols = ["stop_id", "c", "f", "n", "pt", "plan_ingested_at", "ct", "code", "change_ingested_at"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def delay_diff(computed: DataFrame, stored: DataFrame) -> DataFrame:
    """Stops whose stored delay a refresh would change, old and new side by side."""
    new = computed.select(
        "stop_id", F.col("ct").alias("new_ct"), F.col("code").alias("new_code"),
        F.col("delay").alias("new_delay"))
    old = stored.select(
        "stop_id", F.col("ct").alias("old_ct"), F.col("code").alias("old_code"),
        F.col("delay").alias("old_delay"))
    both = old.join(new, "stop_id", "inner")
    changed = (_differs(F.col("old_ct"), F.col("new_ct"))
               | _differs(F.col("old_code"), F.col("new_code"))
               | _differs(F.col("old_delay"), F.col("new_delay")))
    return both.filter(changed).select(
        "stop_id", "old_ct", "new_ct", "old_code", "new_code", "old_delay", "new_delay")


def _timeline(plans: DataFrame, revs: DataFrame) -> DataFrame:
    order = [F.col("ingested_at").asc_nulls_first(), F.col("ct").asc_nulls_first(),
             F.col("code").asc_nulls_first()]
    numbered = sequence_within(revs.select("stop_id", "ct", "code", "ingested_at"), ["stop_id"], order)
    out = numbered.join(plans.select("stop_id", "pt"), "stop_id", "left").select(
        "stop_id", "seq", "ingested_at", parse_compact_time("pt").alias("pt"),
        parse_compact_time("ct").alias("ct"), "code")
    return out.select("stop_id", "seq", "ingested_at", "pt", "ct", "code",
                      minutes_between("pt", "ct").alias("announced_delay"))


def stop_revision_timeline(timetable: DataFrame, changes: DataFrame,
                           stop_ids: Sequence[str]) -> DataFrame:
    """Every staged revision of the chosen stops, in order, with the delay it announced.

    The stop filter is applied to both scans first, so only the chosen
    stops are read past the Parquet row-group statistics.  Plans are chosen
    as for the delays.  ``seq`` numbers a stop's revisions from 1 by
    ingestion time, then ct, then code, NULLs first.
    """
    ids = list(stop_ids)
    plans = latest_plans(timetable.filter(F.col("stop_id").isin(ids)))
    return _timeline(plans, changes.filter(F.col("stop_id").isin(ids)))


def stop_revision_timeline_all(timetable: DataFrame, changes: DataFrame) -> DataFrame:
    """The revision timeline of every stop with staged changes."""
    return _timeline(latest_plans(timetable), changes.filter(F.col("stop_id").isNotNull()))
