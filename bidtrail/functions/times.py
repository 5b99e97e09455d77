"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def start_of_day(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows predicate pushdown."""
    return F.expr(f"TIMESTAMP_LTZ '{day:%Y-%m-%d} 00:00:00Z'")


def in_time_range(timestamp_col: str, start: date | None, end: date | None) -> Column:
    """Check whether the timestamp is in ``[start, end)``. None leaves that side unbounded."""
    after_start = F.col(timestamp_col) >= start_of_day(start) if start else F.lit(True)
    return (
        after_start & (F.col(timestamp_col) < start_of_day(end)) if end else after_start
    )


def day_of(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def month_of(timestamp_col: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return F.date_format(day_of(timestamp_col), "yyyy-MM")


def months_apart(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from one ``yyyy-MM`` column to another."""
    return F.months_between(
        F.col(end_col).cast("date"), F.col(start_col).cast("date")
    ).cast("int")


def seconds_between(start_col: Column | str, end_col: Column | str) -> Column:
    """Return the elapsed time, rounded down to whole seconds."""
    return F.floor(
        (F.unix_micros(end_col) - F.unix_micros(start_col)) / _MICROS_PER_SECOND
    )


def abs_diff_seconds(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the absolute difference of two timestamps, each truncated to seconds: 0.000 and 1.999 differ by 1."""
    return F.abs(F.unix_seconds(left_col) - F.unix_seconds(right_col))
