"""Row filters on trip tables.

Time bounds are ``timestamp_ntz`` literals, so comparisons involve no session
time zone and reach the Parquet scan as pushed filters.  A NULL operand never
satisfies a comparison.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wall_clock(value: dt.date | dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal; a date means its midnight."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
        if len(text) == 10:
            text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def time_range(ts: str, start: dt.date | str, end: dt.date | str) -> Column:
    """``start <= ts < end`` with date bounds taken at midnight."""
    return (F.col(ts) >= wall_clock(start)) & (F.col(ts) < wall_clock(end))


def filter_time_range(df: DataFrame, ts: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Keep rows whose ``ts`` lies in the half-open range [start, end)."""
    return df.where(time_range(ts, start, end))


def on_day(ts: str, day: dt.date | str) -> Column:
    """``ts`` falls on the calendar date ``day`` (as a range, so it is pushed down)."""
    d = as_date(day)
    return time_range(ts, d, d + dt.timedelta(days=1))


def filter_day(df: DataFrame, ts: str, day: dt.date | str) -> DataFrame:
    """Keep rows picked up on one calendar day."""
    return df.where(on_day(ts, day))


def in_month(ts: str, month: int) -> Column:
    """``ts`` falls in calendar month ``month`` of any year."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    return F.month(F.col(ts)) == F.lit(int(month))


def filter_month(df: DataFrame, ts: str, month: int) -> DataFrame:
    """Keep rows in one calendar month of every year present."""
    return df.where(in_month(ts, month))


_OPERATORS = {"<": operator.lt, "<=": operator.le, "=": operator.eq, "==": operator.eq,
              ">": operator.gt, ">=": operator.ge}


def comparisons(conditions: Iterable[tuple[str, str, object]]) -> Column:
    """AND of ``column op constant`` comparisons; a NULL operand never passes a filter."""
    out: Column | None = None
    for name, op, value in conditions:
        if op not in _OPERATORS:
            raise ValueError(f"unsupported comparison {op!r}")
        term = _OPERATORS[op](F.col(name), F.lit(value))
        out = term if out is None else (out & term)
    return F.lit(True) if out is None else out


def filter_compare(df: DataFrame, conditions: Iterable[tuple[str, str, object]]) -> DataFrame:
    """Keep rows meeting every comparison."""
    return df.where(comparisons(conditions))
