"""Rendering values as text for text-typed sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def timestamp_text(col: Column | str, fmt: str = TIMESTAMP_TEXT_FORMAT) -> Column:
    """Fixed-format text of a timestamp; null stays null (never 'null' or 'NaT')."""
    return F.date_format(col, fmt)


def stringify_timestamps(df: DataFrame, fmt: str = TIMESTAMP_TEXT_FORMAT) -> DataFrame:
    """Render every timestamp column as fixed-format text, other columns untouched."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(timestamp_text(F.col(f"`{f.name}`"), fmt).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)
