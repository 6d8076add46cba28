"""Row predicates: the lookback window, tombstones and null-safe key matches."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, folded to a constant so scans can push it down."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def changed_since(columns: list[str] | tuple[str, ...], cutoff: Column | datetime) -> Column:
    """True when any audit column is at or after the cutoff.

    A null in one column does not exclude the row; all nulls do (a comparison
    with null is null, and ``filter`` drops null).  There is no upper bound:
    rows stamped after the run time stay in.
    """
    if isinstance(cutoff, datetime):
        cutoff = ts_literal(cutoff)
    tests = [F.col(c) >= cutoff for c in columns]
    return reduce(lambda a, b: a | b, tests)


def lookback_filter(df: DataFrame, columns, cutoff) -> DataFrame:
    """Keep the rows a lookback extract with this cutoff returns."""
    return df.filter(changed_since(columns, cutoff))


def live_rows(df: DataFrame, removed_col: str) -> DataFrame:
    """Keep records that carry no removal date (soft-deleted ones are dropped)."""
    if removed_col not in df.columns:
        return df
    return df.filter(F.col(removed_col).isNull())


def keys_match(left: DataFrame, right: DataFrame, keys, null_safe: bool = True) -> Column:
    """Equality of ``keys`` between two frames, null-safe by default.

    With ``null_safe=False`` a null on either side never matches, as plain
    SQL ``=`` compares.  Both forms plan as equi-joins (no nested loop).
    """
    if null_safe:
        parts = [left[k].eqNullSafe(right[k]) for k in keys]
    else:
        parts = [left[k] == right[k] for k in keys]
    return reduce(lambda a, b: a & b, parts)
