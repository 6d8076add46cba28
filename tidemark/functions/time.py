"""Time arithmetic on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minus_days(ts: Column, days: float) -> Column:
    """``ts`` minus a whole number of microseconds worth ``days`` days."""
    micros = int(round(days * 86_400_000_000))
    return ts - F.make_dt_interval(secs=F.lit(micros / 1_000_000).cast("decimal(18,6)"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond precision, as DOUBLE."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, with microsecond precision, as DOUBLE."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9
