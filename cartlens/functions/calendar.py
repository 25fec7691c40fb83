"""Calendar expressions on zone-less event times.

Everything is built from zone-free date fields (year, month, day of week),
never by formatting: formatting a zone-less time goes through the session
time zone, and plain field access is also cheaper per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(ts: Column | str) -> Column:
    """Month 1 to 12 as an int."""
    return F.month(_col(ts))


# English day names in Spark's dayofweek order (1 = Sunday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def day_name(day_of_week: Column) -> Column:
    """English day name of a dayofweek number (1 = Sunday)."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), day_of_week)


def weekday_name(ts: Column | str) -> Column:
    """Full English day name, such as 'Monday'; NULL for a NULL time."""
    ts = _col(ts)
    # The explicit guard matters: without it, a NULL time was seen to come
    # out as a day name in generated code.
    return F.when(ts.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek(ts)))


def two_digits(n: Column) -> Column:
    """A month or week number as two-digit text."""
    return F.lpad(n.cast("string"), 2, "0")


def year_text(ts: Column | str) -> Column:
    """Four-digit year as text."""
    return four_digits(F.year(_col(ts)))


def month_text(ts: Column | str) -> Column:
    """Two-digit month as text, '01' to '12'."""
    return two_digits(F.month(_col(ts)))


def monday_week_number(ts: Column | str) -> Column:
    """Week of the year with weeks starting on Monday, 0 to 53.

    Days before the year's first Monday are week 0, and a week that spans
    New Year is split between the two years. This is not the ISO week:
    week = floor((day_of_year + 6 - weekday) / 7), weekday 0 for Monday.
    """
    ts = _col(ts)
    return F.floor((F.dayofyear(ts) + F.lit(6) - F.weekday(ts)) / F.lit(7)).cast("int")


def monday_week_text(ts: Column | str) -> Column:
    """monday_week_number as two-digit text, '00' to '53'."""
    return two_digits(monday_week_number(ts))


def four_digits(n: Column) -> Column:
    """A year number as four-digit text."""
    return F.lpad(n.cast("string"), 4, "0")
