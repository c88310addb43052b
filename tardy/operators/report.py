"""The delay report: enrichment, filters, facets and the detail table.

``report_rows`` computes the filtered, enriched frame once; every report
output (histogram, distributions, outliers, densities, detail table) is a
function of that frame, so a caller that wants several outputs persists it
once and reuses it (see :class:`DelayReport`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.times import month_name, weekday_name, year_text
from tardy.functions.values import whole_minutes, whole_number
from tardy.operators.stats import box_summary, delay_density, delay_histogram, delay_outliers

REPORT_COLUMNS = ("stop_id", "c", "f", "n", "pt", "minute", "hour", "day",
                  "weekday", "month", "year", "delay")
DETAIL_COLUMNS = ("c", "n", "weekday", "day", "month", "year", "hour", "minute", "delay")
GROUPINGS = ("hour", "weekday", "month", "year")


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def date_range_filter(delays: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose planned date lies in ``[start, end]``, both whole days included.

    ``start`` defaults to the earliest planned date (no lower bound is
    needed for that) and ``end`` to today.  Rows without a planned time lie
    in no range.  The bounds are literals on ``pt`` so they reach the scan.
    """
    pt = F.col("pt")
    cond = pt.isNotNull()
    if start is not None:
        cond &= pt >= _as_date(start).cast("timestamp_ntz")
    end_day = F.current_date() if end is None else _as_date(end)
    cond &= pt < F.date_add(end_day, 1).cast("timestamp_ntz")
    return delays.filter(cond)


def _choice_filter(df: DataFrame, column: str, chosen: Sequence[str | None] | None) -> DataFrame:
    if chosen is None:
        return df
    values = [v for v in chosen if v is not None]
    cond = F.col(column).isin(values) if values else F.lit(False)
    if len(values) != len(list(chosen)):
        cond = cond | F.col(column).isNull()
    return df.filter(cond)


def train_type_filter(delays: DataFrame, types: Sequence[str | None] | None = None) -> DataFrame:
    """Keep the chosen train types.  None keeps all; an empty list keeps nothing."""
    return _choice_filter(delays, "c", types)


def journey_class_filter(delays: DataFrame, classes: Sequence[str | None] | None = None) -> DataFrame:
    """Keep the chosen journey classes, with the same rules as the train type filter."""
    return _choice_filter(delays, "f", classes)


def train_number_filter(delays: DataFrame, numbers: Sequence[int] | None = None) -> DataFrame:
    """Keep the chosen train numbers; None or an empty list keeps everything.

    The number is the text ``n`` read as a whole number when it is digits
    only; other texts never match a chosen number.
    """
    if not numbers:
        return delays
    return delays.filter(whole_number("n").isin([int(x) for x in numbers]))


def enrich(delays: DataFrame, keep_text_number: bool = False) -> DataFrame:
    """Report casts and calendar parts of the planned departure (0 or NULL without one).

    ``keep_text_number`` adds ``n_text``, the train number as stored, for
    outputs that list individual departures.
    """
    pt = F.col("pt")
    extra = [F.col("n").alias("n_text")] if keep_text_number else []
    return delays.select(
        "stop_id", "c", "f", whole_number("n").alias("n"), *extra, "pt",
        F.coalesce(F.minute(pt), F.lit(0)).cast("smallint").alias("minute"),
        F.coalesce(F.hour(pt), F.lit(0)).cast("smallint").alias("hour"),
        F.coalesce(F.dayofmonth(pt), F.lit(0)).cast("smallint").alias("day"),
        weekday_name(pt).alias("weekday"),
        month_name(pt).alias("month"),
        year_text(pt).alias("year"),
        whole_minutes("delay").alias("delay"),
    )


def report_rows(delays: DataFrame, start=None, end=None,
                types: Sequence[str | None] | None = None,
                numbers: Sequence[int] | None = None,
                keep_text_number: bool = False) -> DataFrame:
    """The filtered, enriched report frame: one row per kept stop."""
    kept = date_range_filter(delays, start, end)
    kept = train_type_filter(kept, types)
    kept = train_number_filter(kept, numbers)
    return enrich(kept, keep_text_number)


COUNT_KEYS = ("date", "hour", "c", "f", "delay")


def report_counts(delays: DataFrame) -> DataFrame:
    """How many report rows have each date, hour, type, class and delay: all that the charts need."""
    pt = F.col("pt")
    rows = delays.filter(pt.isNotNull()).select(pt.cast("date").alias("date"), F.hour(pt).cast("smallint").alias("hour"), "c", "f",
                                                whole_minutes("delay").alias("delay"))
    return rows.groupBy(*COUNT_KEYS).agg(F.count("*").alias("stops"))


def adjusted_counts(counts: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts after some rows came and others went; combinations without rows are left out."""
    columns = [*COUNT_KEYS, "stops"]
    gone = removed.withColumn("stops", -F.col("stops"))
    every = counts.select(*columns).unionByName(added.select(*columns)).unionByName(gone.select(*columns))
    return every.groupBy(*COUNT_KEYS).agg(F.sum("stops").alias("stops")).filter("stops <> 0")


def detail_table(rows: DataFrame) -> DataFrame:
    """The nine display columns of every report row; nothing is deduplicated."""
    return rows.select(*DETAIL_COLUMNS)


def facet_values(delays: DataFrame, start=None, end=None,
                 types: Sequence[str | None] | None = None) -> DataFrame:
    """Cascading filter choices: types within the range, then numbers within the types.

    Unlike the report itself, the default range here covers every planned date.
    """
    pt = F.col("pt")
    cond = pt.isNotNull()
    if start is not None:
        cond &= pt >= _as_date(start).cast("timestamp_ntz")
    if end is not None:
        cond &= pt < F.date_add(_as_date(end), 1).cast("timestamp_ntz")
    in_range = delays.filter(cond).select("c", "n")
    type_values = in_range.select(F.lit("c").alias("facet"), F.col("c").alias("value")).distinct()
    numbers = train_type_filter(in_range, types).select(
        F.lit("n").alias("facet"), whole_number("n").cast("string").alias("value")).distinct()
    return type_values.unionByName(numbers)


def earliest_departure(delays: DataFrame) -> DataFrame:
    """The smallest planned departure and its date: the default start of the report."""
    return delays.agg(F.min("pt").alias("min_pt")).select(
        "min_pt", F.to_date("min_pt").alias("min_date"))


@dataclass
class DelayReport:
    """Every report output fed from one persisted frame.

    The rows in the date range are enriched once and persisted; the type
    and number filters are applied on top of that frame, and the
    histogram, distributions, outliers, densities, detail table and the
    cascading filter choices all read it.  Call :meth:`release` when done.
    """

    in_range: DataFrame
    types: Sequence[str | None] | None = None
    numbers: Sequence[int] | None = None

    @classmethod
    def build(cls, delays: DataFrame, start=None, end=None, types=None, numbers=None,
              storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> "DelayReport":
        in_range = enrich(date_range_filter(delays, start, end), keep_text_number=True)
        return cls(in_range.persist(storage), types, numbers)

    @property
    def rows(self) -> DataFrame:
        """The filtered report rows (with ``n_text``, the train number as stored)."""
        rows = train_type_filter(self.in_range, self.types)
        if self.numbers:
            rows = rows.filter(F.col("n").isin([int(x) for x in self.numbers]))
        return rows

    def frame(self) -> DataFrame:
        return self.rows.select(*REPORT_COLUMNS)

    def detail(self) -> DataFrame:
        return detail_table(self.rows)

    def histogram(self, width: int = 1) -> DataFrame:
        return delay_histogram(self.rows, width)

    def distribution(self, by: str) -> DataFrame:
        return box_summary(self.rows, by)

    def outliers(self, by: str) -> DataFrame:
        return delay_outliers(self.rows, by)

    def density(self, by: str, points: int = 50) -> DataFrame:
        return delay_density(self.rows, by, points)

    def facets(self) -> DataFrame:
        """Types within the range, then numbers within the chosen types."""
        types = self.in_range.select(F.lit("c").alias("facet"), F.col("c").alias("value")).distinct()
        numbers = train_type_filter(self.in_range, self.types).select(
            F.lit("n").alias("facet"), F.col("n").cast("string").alias("value")).distinct()
        return types.unionByName(numbers)

    def release(self) -> None:
        self.in_range.unpersist()
