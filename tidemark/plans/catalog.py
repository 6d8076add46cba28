"""Jobs over the source database's column catalog (``pg_columns``).

The catalog is metadata: its size follows the number of source columns, not
the data.  Labels are computed for all rows at once by one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.types import catalog_spark_type, spark_type_for_label, type_label
from tidemark.operators.normalize import col
from tidemark.sources.landed import read_landed


def labelled_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``label``, the target type by the seven ordered rules."""
    return catalog.withColumn("label", type_label())


def map_source_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog column with its target type label; names upper-cased."""
    catalog = labelled_catalog(read_landed(spark, folder, "pg_columns"))
    return catalog.select(
        "table_schema", "table_name", F.upper("column_name").alias("column_name"), "ordinal_position", "label"
    )


def target_schema_from_catalog(spark: SparkSession, folder: str, schema: str = "public") -> DataFrame:
    """The target table definition of every source table in ``schema``."""
    catalog = read_landed(spark, folder, "pg_columns").filter(F.col("table_schema") == schema)
    return catalog.select(
        "table_name",
        F.upper("column_name").alias("column_name"),
        F.col("ordinal_position").alias("position"),
        catalog_spark_type().alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )


def catalog_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Columns labelled differently in different schemas of the catalog."""
    catalog = labelled_catalog(read_landed(spark, folder, "pg_columns"))
    grouped = catalog.groupBy("table_name", F.upper("column_name").alias("column_name")).agg(
        F.array_sort(F.collect_set("table_schema")).alias("schemas"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return grouped.filter(F.size("labels") > 1)


def column_labels(catalog: DataFrame, schema: str, table: str) -> dict[str, str]:
    """Upper-cased column name to label for one table (one row per column)."""
    rows = (
        labelled_catalog(catalog)
        .filter((F.col("table_schema") == schema) & (F.col("table_name") == table))
        .select(F.upper("column_name").alias("c"), "label")
        .collect()
    )
    return {r["c"]: r["label"] for r in rows}


def retype(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Load ``df``'s values as the types their labels give; unlabelled columns stay.

    Dates become text yyyy-MM-dd; declared lengths are not enforced.
    """
    out = []
    for f in df.schema.fields:
        label = labels.get(f.name.upper())
        if label is None:
            out.append(col(f.name))
            continue
        target = spark_type_for_label(label, f.dataType)
        value = col(f.name)
        if isinstance(f.dataType, T.DateType) and isinstance(target, T.StringType):
            value = F.date_format(value, "yyyy-MM-dd")
        out.append(value.cast(target).alias(f.name))
    return df.select(*out)


def retype_columns(spark: SparkSession, folder: str, schema: str = "public", table: str = "pets") -> DataFrame:
    """The source table's values typed by its catalog labels, names upper-cased."""
    catalog = read_landed(spark, folder, "pg_columns")
    labels = column_labels(catalog, schema, table)
    source = read_landed(spark, folder, "pg_" + table)
    return retype(source.toDF(*[c.upper() for c in source.columns]), labels)


_LABEL_SQL = """
CASE
  WHEN data_type = 'ARRAY' THEN 'ARRAY'
  WHEN udt_name LIKE 'int%' OR udt_name LIKE '_int%' THEN 'INTEGER'
  WHEN (udt_name LIKE '%text' OR udt_name = 'varchar' OR udt_name LIKE '%status%')
       AND character_maximum_length IS NOT NULL
    THEN 'VARCHAR (' || character_maximum_length || ')'
  WHEN udt_name = 'bool' THEN 'BOOLEAN'
  WHEN udt_name = 'timestamp' THEN 'TIMESTAMP'
  WHEN udt_name LIKE 'float%' THEN 'FLOAT'
  ELSE 'VARCHAR (10000)'
END
"""

MAP_SOURCE_TYPES_SQL = f"""
SELECT table_schema, table_name, upper(column_name) AS column_name, ordinal_position, {_LABEL_SQL} AS label
FROM pg_columns
"""

TARGET_SCHEMA_FROM_CATALOG_SQL = """
SELECT table_name, upper(column_name) AS column_name, ordinal_position AS position,
  CASE
    WHEN data_type = 'ARRAY' THEN CASE WHEN udt_name LIKE '_int%' THEN 'ARRAY<BIGINT>' ELSE 'ARRAY<STRING>' END
    WHEN udt_name LIKE 'int%' OR udt_name LIKE '_int%' THEN 'BIGINT'
    WHEN (udt_name LIKE '%text' OR udt_name = 'varchar' OR udt_name LIKE '%status%')
         AND character_maximum_length IS NOT NULL
      THEN 'VARCHAR(' || character_maximum_length || ')'
    WHEN udt_name = 'bool' THEN 'BOOLEAN'
    WHEN udt_name = 'timestamp' THEN 'TIMESTAMP_NTZ'
    WHEN udt_name LIKE 'float%' THEN 'DOUBLE'
    ELSE 'STRING'
  END AS spark_type,
  is_nullable = 'YES' AS nullable
FROM pg_columns WHERE table_schema = 'public'
"""

CATALOG_TYPE_CONFLICTS_SQL = f"""
SELECT table_name, upper(column_name) AS column_name,
       list_sort(list(DISTINCT table_schema)) AS schemas, list_sort(list(DISTINCT label)) AS labels
FROM (SELECT *, {_LABEL_SQL} AS label FROM pg_columns) c
GROUP BY table_name, upper(column_name)
HAVING count(DISTINCT label) > 1
"""

RETYPE_COLUMNS_SQL = """
SELECT id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID,
       clinic_id AS CLINIC_ID, name AS NAME, species AS SPECIES, breed AS BREED,
       strftime(birth_date, '%Y-%m-%d') AS BIRTH_DATE, weight_kg AS WEIGHT_KG, status AS STATUS,
       microchip AS MICROCHIP, tags AS TAGS, notes AS NOTES, is_insured AS IS_INSURED
FROM pg_pets
"""
