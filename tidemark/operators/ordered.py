"""Ordered scans within a key that still split when one key holds a large share.

A window partitioned by a key sorts each key's rows in one task, so a key
holding a third of all rows becomes one huge task.  These helpers range-
partition by (key, order) instead: a hot key's rows spread over several
segments in order, each segment is scanned locally, and the values that
cross a segment boundary (a running total, the neighbouring row) come from
a small per-(segment, key) summary.  Every step is a DataFrame shuffle,
aggregation or join; no group is ever gathered in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.normalize import col
from tidemark.session import new_run_folder

SEG = "__seg"


def _same(left: DataFrame, right: DataFrame, names) -> Column:
    return reduce(lambda a, b: a & b, [left[n].eqNullSafe(right[n]) for n in names])


def segments(df: DataFrame, keys, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned by (keys, order), each row tagged with its segment number.

    Segments are contiguous in (keys, order), so a key's rows in segment s
    come before its rows in segment s + 1.  The tagged rows are written once
    to the shared run folder: range boundaries come from a sample, so parts of
    a plan that each computed them could disagree.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[col(k).asc_nulls_first() for k in keys], *order)
    tagged = ranged.withColumn(SEG, F.spark_partition_id())
    path = new_run_folder(df.sparkSession, "segments")
    tagged.write.parquet(path)
    return df.sparkSession.read.schema(tagged.schema).parquet(path)


def running_sum(
    df: DataFrame, keys, order: list[Column], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to and including this one, in ``order``."""
    keys = list(keys)
    seg = segments(df, keys, order, partitions)
    local_w = Window.partitionBy(SEG, *[col(k) for k in keys]).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumn("__local", F.sum(value).over(local_w))
    totals = seg.groupBy(SEG, *[col(k) for k in keys]).agg(F.sum(value).alias("__total"))
    before_w = Window.partitionBy(*[col(k) for k in keys]).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(SEG, *keys, F.coalesce(F.sum("__total").over(before_w), F.lit(0)).alias("__offset"))
    joined = local.join(offsets, _same(local, offsets, [SEG, *keys]), "inner")
    return joined.select(
        *[local[c] for c in df.columns], (F.col("__offset") + F.col("__local")).alias(out)
    )


def with_neighbour(
    df: DataFrame,
    keys,
    order_col: str,
    values: list[str],
    direction: str,
    prefix: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the previous (``direction='previous'``) or next row's ``values`` within the key.

    Rows are ordered by ``order_col`` ascending, nulls first; the added
    columns are named ``prefix + value`` and are null for the key's first
    (or last) row.  ``order_col`` should be unique within a key.
    """
    keys = list(keys)
    order = [F.col(order_col).asc_nulls_first()]
    seg = segments(df, keys, order, partitions)
    w = Window.partitionBy(SEG, *[col(k) for k in keys]).orderBy(*order)
    shift = F.lag if direction == "previous" else F.lead
    local = seg.select(
        "*",
        *[shift(col(v)).over(w).alias(prefix + v) for v in values],
        shift(F.lit(1)).over(w).isNotNull().alias("__has"),
    )
    # The row just across each segment boundary: the key's last row of the
    # segment (for 'previous') or its first row (for 'next').
    pick = F.max_by if direction == "previous" else F.min_by
    # Nulls sort first: (is not null, value) orders rows the same way and is never null itself.
    edge_key = F.struct(F.col(order_col).isNotNull(), F.col(order_col))
    edges = seg.groupBy(SEG, *[col(k) for k in keys]).agg(pick(F.struct(*[col(v) for v in values]), edge_key).alias("__edge"))
    across_w = Window.partitionBy(*[col(k) for k in keys]).orderBy(SEG)
    across = edges.select(SEG, *keys, shift("__edge").over(across_w).alias("__across"))
    joined = local.join(across, _same(local, across, [SEG, *keys]), "inner")
    filled = [
        F.when(F.col("__has"), F.col(prefix + v)).otherwise(F.col("__across").getField(v)).alias(prefix + v)
        for v in values
    ]
    return joined.select(*[local[c] for c in df.columns], *filled)
