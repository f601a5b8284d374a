"""Calendar arithmetic on dates.

Differences count period boundaries crossed, as calendar reports expect:
2024-01-31 to 2024-02-01 is one month.  Weeks for differences start on
Sunday; weekly periods for bars start on Monday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIFF_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second", "millisecond", "microsecond")
ADD_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")


def date_add(part: str, n: int | Column, value: Column, with_time: bool = False) -> Column:
    """Add n calendar units; month arithmetic clamps to the month's last day.

    Steps of a month or more keep a timestamp's time of day.  Weeks and days give
    a date unless ``with_time`` asks for a timestamp.  Shorter steps give a timestamp.
    """
    n = n if isinstance(n, Column) else F.lit(n)
    months = {"year": 12, "quarter": 3, "month": 1}
    if part in months:
        return value + F.make_ym_interval(F.lit(0), n * months[part])
    if part in ("week", "day"):
        n = n * 7 if part == "week" else n
        return F.timestamp_add("DAY", n, value) if with_time else F.date_add(value, n)
    if part in ("hour", "minute", "second"):
        return F.timestamp_add(part.upper(), n, value)
    raise ValueError(f"unsupported date part: {part}")


def sunday_on_or_before(value: Column) -> Column:
    return F.date_sub(value.cast("date"), F.dayofweek(value) - 1)


def monday_on_or_before(value: Column) -> Column:
    return F.date_sub(value.cast("date"), (F.dayofweek(value) + 5) % 7)


def _trunc_ts(part: str, value: Column) -> Column:
    return F.date_trunc(part, value.cast("timestamp_ntz")).cast("timestamp_ntz")


def date_diff(start: Column, end: Column, part: str) -> Column:
    """Boundaries of ``part`` crossed from start to end (end − start)."""
    if part == "year":
        return F.year(end) - F.year(start)
    if part == "quarter":
        return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)
    if part == "month":
        return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    if part == "week":
        return (F.datediff(sunday_on_or_before(end), sunday_on_or_before(start)) / 7).cast("int")
    if part == "day":
        return F.datediff(end.cast("date"), start.cast("date"))
    if part in DIFF_PARTS:
        return F.timestamp_diff(part.upper(), _trunc_ts(part, start), _trunc_ts(part, end))
    raise ValueError(f"unsupported date part: {part}")


def period_start(part: str, value: Column) -> Column:
    """First day of the week (Monday), month, quarter or year holding the date."""
    if part == "week":
        return monday_on_or_before(value)
    if part in ("month", "quarter", "year"):
        return F.trunc(value.cast("date"), part)
    if part == "day":
        return value.cast("date")
    raise ValueError(f"unsupported period: {part}")


def period_end(part: str, value: Column) -> Column:
    """Last day of the period: its start plus one period minus one day."""
    start = period_start(part, value)
    return F.date_sub(date_add(part, 1, start), 1)
