"""One page of an ordered listing, by offset and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order_by: list[Column], skip: int, top: int, position_col: str | None = "position") -> DataFrame:
    """Rows ``[skip, skip + top)`` in ``order_by`` order, numbered from 0 in ``position_col``.

    Planned as a top-(skip + top) sort: each partition keeps only its first
    skip + top rows and those are merged, so the work and memory are bounded
    by the page's end, not the listing's size.  Give ``order_by`` a
    tiebreak so the page is well defined.  Not for bulk scans.
    """
    head = df.orderBy(*order_by).limit(skip + top)
    if position_col is None:
        return head.offset(skip)
    numbered = head.withColumn(position_col, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("bigint"))
    return numbered.filter(F.col(position_col) >= skip)
