"""Target types for source columns, from the source database's column catalog.

A newly seen column is typed by seven ordered rules over the catalog's
``data_type``, ``udt_name`` and ``character_maximum_length``; the first rule
that holds gives the label.  Patterns are SQL LIKE patterns and match case-
sensitively ('_' is any one character).  The labels, in rule order:

    1. data_type = 'ARRAY'                                   -> ARRAY
    2. udt_name LIKE 'int%' or LIKE '_int%'                  -> INTEGER
    3. udt_name LIKE '%text', = 'varchar' or LIKE '%status%',
       with a declared length n                              -> VARCHAR (n)
    4. udt_name = 'bool'                                     -> BOOLEAN
    5. udt_name = 'timestamp'                                -> TIMESTAMP
    6. udt_name LIKE 'float%'                                -> FLOAT
    7. anything else                                         -> VARCHAR (10000)

The labels are warehouse DDL, not Spark types: ``spark_type_for_label`` and
``catalog_spark_type`` give the Spark type each one loads as.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATCH_ALL_LABEL = "VARCHAR (10000)"


def _rules(data_type: Column, udt: Column, length: Column):
    """(condition, label) pairs in rule order."""
    return [
        (data_type == F.lit("ARRAY"), F.lit("ARRAY")),
        (udt.like("int%") | udt.like("_int%"), F.lit("INTEGER")),
        (
            (udt.like("%text") | (udt == F.lit("varchar")) | udt.like("%status%"))
            & length.isNotNull(),
            F.concat(F.lit("VARCHAR ("), length.cast("string"), F.lit(")")),
        ),
        (udt == F.lit("bool"), F.lit("BOOLEAN")),
        (udt == F.lit("timestamp"), F.lit("TIMESTAMP")),
        (udt.like("float%"), F.lit("FLOAT")),
    ]


def _chain(pairs, otherwise: Column) -> Column:
    expr = None
    for cond, value in pairs:
        # A null comparison counts as "rule does not hold", as in SQL CASE.
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(otherwise)


def type_label(
    data_type: Column | str = "data_type",
    udt_name: Column | str = "udt_name",
    max_length: Column | str = "character_maximum_length",
) -> Column:
    """The target type label of a catalog row, by the seven ordered rules."""
    dt, udt, n = (F.col(c) if isinstance(c, str) else c for c in (data_type, udt_name, max_length))
    return _chain(_rules(dt, udt, n), F.lit(CATCH_ALL_LABEL))


def catalog_spark_type(
    data_type: Column | str = "data_type",
    udt_name: Column | str = "udt_name",
    max_length: Column | str = "character_maximum_length",
) -> Column:
    """Spark DDL type name for a catalog row, for creating a target table.

    ARRAY becomes ARRAY<BIGINT> for integer element types ('_int%') and
    ARRAY<STRING> otherwise; a declared text length is kept as VARCHAR(n); the
    catch-all becomes STRING.
    """
    dt, udt, n = (F.col(c) if isinstance(c, str) else c for c in (data_type, udt_name, max_length))
    rules = _rules(dt, udt, n)
    spark_types = [
        F.when(udt.like("_int%"), F.lit("ARRAY<BIGINT>")).otherwise(F.lit("ARRAY<STRING>")),
        F.lit("BIGINT"),
        F.concat(F.lit("VARCHAR("), n.cast("string"), F.lit(")")),
        F.lit("BOOLEAN"),
        F.lit("TIMESTAMP_NTZ"),
        F.lit("DOUBLE"),
    ]
    return _chain([(cond, t) for (cond, _), t in zip(rules, spark_types)], F.lit("STRING"))


def spark_type_for_label(label: str, source_type: T.DataType | None = None) -> T.DataType:
    """The Spark type a labelled column loads as.

    ARRAY keeps the source column's own element type, since the label names
    none; every VARCHAR label is a string (lengths are not enforced).
    """
    if label == "ARRAY":
        if isinstance(source_type, T.ArrayType):
            return source_type
        return T.ArrayType(T.StringType())
    if label == "INTEGER":
        return T.LongType()
    if label == "BOOLEAN":
        return T.BooleanType()
    if label == "TIMESTAMP":
        return T.TimestampNTZType()
    if label == "FLOAT":
        return T.DoubleType()
    if label.startswith("VARCHAR"):
        return T.StringType()
    raise ValueError(f"unknown type label {label!r}")
