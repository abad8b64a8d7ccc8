"""Helpers for wall-clock (timestamp_ntz) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def ntz(text: str) -> Column:
    """A timestamp_ntz literal, e.g. ``ntz("2024-01-01")``."""
    return F.lit(text).cast("timestamp_ntz")


def micros(col) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz column, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), F.col(col) if isinstance(col, str) else col)


def from_micros(col) -> Column:
    """Inverse of :func:`micros`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, ntz(EPOCH))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double."""
    return (micros(end) - micros(start)) / F.lit(1_000_000.0)


def month_start(date_col) -> Column:
    return F.trunc(date_col if not isinstance(date_col, str) else F.col(date_col), "month")


def week_monday(date_col) -> Column:
    c = date_col if not isinstance(date_col, str) else F.col(date_col)
    return F.date_trunc("week", c).cast("date")
