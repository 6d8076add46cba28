"""Narrow reshaping of staged records: names, nesting, metadata and repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote one column name so dots in it are not nesting."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def upper_names(df: DataFrame) -> DataFrame:
    """Rename every column to upper case, keeping order and values.

    Raises when two names would collide, rather than merging them.
    """
    upper = [c.upper() for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, upper):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} collide when upper-cased as {new!r}"
            )
        seen[new] = original
    return df.toDF(*upper)


def drop_metadata(df: DataFrame, names=("odata.etag",)) -> DataFrame:
    """Drop transport fields such as ``odata.etag``; absent names are ignored.

    Names are matched exactly, dots included, and also case-insensitively so
    the step works before or after upper-casing.
    """
    wanted = {n.lower() for n in names}
    keep = [c for c in df.columns if c.lower() not in wanted]
    if len(keep) == len(df.columns):
        return df
    return df.select(*[col(c) for c in keep])


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested objects into ``parent<sep>child`` columns; arrays stay whole.

    One ``select`` of the struct leaves: no shuffle, no Python.  A null parent
    object gives null leaves.
    """
    out: list[Column] = []

    def walk(prefix_name: str, ref: Column, dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f"{prefix_name}{sep}{f.name}", ref.getField(f.name), f.dataType)
        else:
            out.append(ref.alias(prefix_name))

    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                walk(f"{f.name}{sep}{sub.name}", col(f.name).getField(sub.name), sub.dataType)
        else:
            out.append(col(f.name))
    return df.select(*out)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name; missing columns read null; repeats kept."""
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def dedupe(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns, nulls equal, arrays by element).

    Planned as an aggregate with a map-side partial step, so a row repeated
    many times is collapsed before the shuffle.
    """
    return df.dropDuplicates()


def _comparable(value: Column, dtype: T.DataType) -> Column:
    """``value`` with -0.0 as 0.0 at any depth, as grouping compares them."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return value + F.lit(0.0).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: _comparable(x, dtype.elementType))
    if isinstance(dtype, T.StructType):
        fields = [_comparable(value.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def row_fingerprint(df: DataFrame, columns=None) -> Column:
    """A 256-bit fingerprint of each row's values, equal for rows that grouping calls equal.

    It is the SHA-256 of the row's JSON form with nulls kept and timestamps to
    the microsecond.  Counting distinct rows by fingerprint moves 32 bytes per
    row through the shuffle instead of the whole row.
    """
    names = list(columns or df.columns)
    fields = F.struct(*[_comparable(col(c), df.schema[c].dataType).alias(c) for c in names])
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"ignoreNullFields": "false", "timestampFormat": exact, "timestampNTZFormat": exact}
    return F.sha2(F.to_json(fields, options), 256)
