"""Tables landed as Parquet: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``folder``.

    Filters and projections applied to the result reach the Parquet scan
    (pushed filters, pruned read schema).
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
