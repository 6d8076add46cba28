"""Relational tables over JDBC: parallel range reads with the lookback pushed down.

``read_table`` splits the read into ``partitions`` ranges of a numeric
column; Spark adds ``OR col IS NULL`` to the first range, so rows with a null
split value are read exactly once.  Rows are fetched ``fetch_size`` at a
time (50,000 by default).  With ``since``, the lookback
condition becomes a filter on the DataFrame, which Spark pushes into each
range's WHERE clause, so only changed rows leave the database.  Timestamps
are read without zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.predicates import lookback_filter

PAGE_SIZE = 50_000


def split_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """min and max of the split column, computed by the database (one row back)."""
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    lo, hi = spark.read.jdbc(url, f"({query}) bounds", properties=properties).first()
    return int(lo or 0), int(hi or 0)


def range_options(
    lo: int, hi: int, split_column: str, partitions: int, fetch_size: int = PAGE_SIZE, properties: dict | None = None
) -> dict:
    """Reader options for a parallel range read over [lo, hi] of ``split_column``.

    The upper bound is exclusive in Spark's range split, hence ``hi + 1``;
    rows outside the bounds (and null values) still land in the first or
    last range, so none is lost.
    """
    return {
        "partitionColumn": split_column,
        "lowerBound": str(lo),
        "upperBound": str(hi + 1),
        "numPartitions": str(max(1, partitions)),
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        **(properties or {}),
    }


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = "id",
    partitions: int = 8,
    since: datetime | None = None,
    audit=("inserted_at", "updated_at"),
    fetch_size: int = PAGE_SIZE,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``split_column``; with ``since``, only changed rows.

    Credentials belong in ``properties`` supplied at run time (user,
    password, driver), never in code.
    """
    base = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if split_column:
        lo, hi = split_bounds(spark, url, table, split_column, base)
        options = range_options(lo, hi, split_column, partitions, fetch_size, properties)
    else:
        options = base
    df = reader.options(**options).load()
    if since is not None:
        df = lookback_filter(df, list(audit), since)
    return df
