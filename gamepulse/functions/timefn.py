"""Time expressions: an explicit ``as_of`` instead of the clock."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gamepulse import DEFAULT_AS_OF

MICROS_PER_DAY = 86_400_000_000


def as_of_text(as_of=None) -> str:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(as_of, _dt.date):
        return as_of.strftime("%Y-%m-%d 00:00:00")
    return str(as_of)


def ts_lit(as_of=None) -> Column:
    """A TIMESTAMP_NTZ literal, comparable with the stored wall-clock times."""
    return F.expr(f"TIMESTAMP_NTZ '{as_of_text(as_of)}'")


def minus_days(ts: Column, days: int | float) -> Column:
    return ts - F.expr(f"INTERVAL {days} DAYS")


def plus_days(ts: Column, days: int | float) -> Column:
    return ts + F.expr(f"INTERVAL {days} DAYS")


def trailing(ts_col: Column, as_of=None, days: int = 7) -> Column:
    """``as_of - days < ts <= as_of``; the lower bound is strict."""
    a = ts_lit(as_of)
    return (ts_col > minus_days(a, days)) & (ts_col <= a)


def elapsed_micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (floor of elapsed / 24 h)."""
    return F.floor(elapsed_micros(start, end) / F.lit(MICROS_PER_DAY)).cast("bigint")
