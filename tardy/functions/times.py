"""Feed time handling.

Planned (``pt``) and changed (``ct``) departures arrive as wall-clock text
``yyMMddHHmm`` in the station's local time, with no zone.  They are parsed
to ``timestamp_ntz`` so that differences are plain wall-clock arithmetic
(01:55 to 03:05 across the spring clock change is 70 minutes).  Ingestion
times are instants (``timestamp``).  All functions are built-in Spark
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_ZONE = "Europe/Berlin"

# Full English names, as the report shows them.
WEEKDAY_FORMAT = "EEEE"
MONTH_FORMAT = "MMMM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_compact_time(text: Column | str) -> Column:
    """True when text is exactly ten digits forming a real yyMMddHHmm time (year 20yy)."""
    return parse_compact_time(text).isNotNull()


def parse_compact_time(text: Column | str) -> Column:
    """``yyMMddHHmm`` -> timestamp_ntz in 2000..2099; anything else gives NULL.

    Only exactly ten ASCII digits forming a real date and time are accepted,
    so ``2402300815`` (30 February), ``2403010860`` (minute 60), the empty
    string and eight-digit strings all give NULL instead of failing the job.
    """
    s = _col(text)

    def part(start: int) -> Column:
        return s.substr(start, 2).cast("int")

    return F.when(
        s.rlike(r"\A[0-9]{10}\z"),
        F.try_make_timestamp_ntz(F.lit(2000) + part(1), part(3), part(5), part(7), part(9), F.lit(0)),
    )


def format_compact_time(ts: Column | str) -> Column:
    """timestamp_ntz -> ``yyMMddHHmm`` text (the inverse of :func:`parse_compact_time`)."""
    return F.date_format(_col(ts), "yyMMddHHmm")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed minutes from ``start`` to ``end`` as double; NULL if either is NULL."""
    return (F.timestamp_diff("SECOND", _col(start), _col(end)) / F.lit(60.0)).cast("double")


def local_to_instant(wall: Column | str, zone: str = FEED_ZONE) -> Column:
    """Read a wall-clock timestamp_ntz as local time in ``zone`` and return the instant.

    In the repeated autumn hour the earlier instant is taken; a time in the
    skipped spring hour is moved one hour later.
    """
    return F.to_utc_timestamp(_col(wall).cast("timestamp"), zone)


def instant_to_local(instant: Column | str, zone: str = FEED_ZONE) -> Column:
    """The local wall-clock reading of an instant, as a timestamp rendered in UTC."""
    return F.from_utc_timestamp(_col(instant), zone)


def hour_bucket(instant: Column | str, hours: int | Column = 1, zone: str = FEED_ZONE) -> Column:
    """Integer ``yyMMddHH`` of the local hour of ``instant`` shifted by whole hours.

    The shift happens on the instant, then the result is converted, so a
    shift across a clock change lands on the right local hour.
    """
    shift = hours if isinstance(hours, Column) else F.lit(int(hours))
    shifted = F.timestamp_add("HOUR", shift, _col(instant))
    return F.date_format(instant_to_local(shifted, zone), "yyMMddHH").cast("int")


def weekday_name(ts: Column | str) -> Column:
    return F.date_format(_col(ts), WEEKDAY_FORMAT)


def month_name(ts: Column | str) -> Column:
    return F.date_format(_col(ts), MONTH_FORMAT)


def year_text(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy")


def year_month(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")
