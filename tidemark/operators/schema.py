"""Schema alignment and additive schema evolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.normalize import col


def _find(fields, name: str):
    for f in fields:
        if f.name == name:
            return f
    lowered = name.lower()
    for f in fields:
        if f.name.lower() == lowered:
            return f
    return None


def conform(value: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``value`` from ``source`` to ``target``, matching struct fields by name.

    Spark's own struct cast is positional; records inferred from JSON list
    fields alphabetically, so nested structs are rebuilt field by field.
    Scalar casts follow ANSI rules: a value that cannot take the type fails
    the job instead of turning into null.
    """
    if source == target:
        return value
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        parts = []
        for f in target.fields:
            s = _find(source.fields, f.name)
            if s is None:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                parts.append(conform(value.getField(s.name), s.dataType, f.dataType).alias(f.name))
        return F.when(value.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*parts))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        if source.elementType == target.elementType:
            return value
        return F.transform(value, lambda x: conform(x, source.elementType, target.elementType))
    if isinstance(source, T.NullType):
        return F.lit(None).cast(target)
    if isinstance(source, T.StringType) and isinstance(target, (T.StructType, T.ArrayType)):
        return F.from_json(value, target, {"mode": "FAILFAST"})  # a field that is null in every record is inferred as text
    return value.cast(target)


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: its columns, order and types, matched by name.

    Columns ``df`` lacks read null; columns ``schema`` lacks are left out.
    """
    out = []
    for f in schema.fields:
        s = _find(df.schema.fields, f.name)
        if s is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(conform(col(s.name), s.dataType, f.dataType).alias(f.name))
    return df.select(*out)


def missing_columns(target: T.StructType, source: T.StructType) -> list[T.StructField]:
    """Source fields the target lacks (by case-insensitive name), in source order."""
    have = {f.name.lower() for f in target.fields}
    return [f for f in source.fields if f.name.lower() not in have]


def evolved_schema(
    target: T.StructType, source: T.StructType, types: dict[str, T.DataType] | None = None
) -> T.StructType:
    """The target's schema plus the source columns it lacks, appended in source order.

    Existing columns keep their names, order and types; nothing is dropped.
    A new column takes the source's own type unless ``types`` (by upper-cased
    name, e.g. from catalog labels) gives another.
    """
    chosen = {k.upper(): v for k, v in (types or {}).items()}
    added = [
        T.StructField(f.name, chosen.get(f.name.upper(), f.dataType), True) for f in missing_columns(target, source)
    ]
    return T.StructType(list(target.fields) + added)


def evolve(target: DataFrame, source_schema: T.StructType, types: dict[str, T.DataType] | None = None) -> DataFrame:
    """``target`` with the source's missing columns added as typed nulls."""
    return align(target, evolved_schema(target.schema, source_schema, types))


def spark_type_name(dtype: T.DataType) -> str:
    """Lower-case Spark SQL type name, e.g. bigint, timestamp_ntz, array<string>."""
    return dtype.simpleString().lower()
