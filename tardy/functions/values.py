"""Value casts used by the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """Digits-only text (leading zeros allowed) -> bigint; anything else gives NULL."""
    s = _col(text)
    return F.when(s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint"))


def whole_minutes(delay: Column | str) -> Column:
    """Stored delay -> integer minutes: NULL counts as 0, fractions truncate toward zero."""
    return F.coalesce(_col(delay), F.lit(0.0)).cast("bigint")
