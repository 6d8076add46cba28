"""Reports that compare or summarise target tables: high-water marks, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.predicates import ts_literal
from tidemark.functions.time import minus_days
from tidemark.operators.schema import spark_type_name
from tidemark.plans import schedule
from tidemark.sources.landed import read_landed

HIGH_WATER_SCHEMA = "table_name string, installation_id string, high_water timestamp_ntz, rows bigint"


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Newest change time each target holds, per table and tenant.

    Drives the next extract from what the target really holds instead of a
    fixed lookback, so a gap between runs cannot lose changes.
    """
    pets = read_landed(spark, folder, "wh_pets").agg(
        F.lit("pets").alias("table_name"),
        F.lit(None).cast("string").alias("installation_id"),
        F.greatest(F.max("INSERTED_AT"), F.max("UPDATED_AT")).alias("high_water"),
        F.count(F.lit(1)).alias("rows"),
    )
    claims = read_landed(spark, folder, "wh_promo_claims").agg(
        F.lit("promo_claims").alias("table_name"),
        F.lit(None).cast("string").alias("installation_id"),
        F.max("CLAIMED_AT").alias("high_water"),
        F.count(F.lit(1)).alias("rows"),
    )
    invoices = (
        read_landed(spark, folder, "wh_invoices")
        .filter(F.col("INSTALLATIONID").isNotNull())
        .groupBy(F.col("INSTALLATIONID").alias("installation_id"))
        .agg(
            F.greatest(F.max("APICREATEDATE"), F.max("APILASTCHANGEDATE")).alias("high_water"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(F.lit("invoices").alias("table_name"), "installation_id", "high_water", "rows")
    )
    return pets.unionByName(claims).unionByName(invoices)


def schema_drift(source: T.StructType, target: T.StructType) -> list[tuple[str, str | None, str | None]]:
    """Columns missing on one side or typed differently, matched by upper-cased name."""
    s = {f.name.upper(): spark_type_name(f.dataType) for f in source.fields}
    t = {f.name.upper(): spark_type_name(f.dataType) for f in target.fields}
    names = list(s) + [n for n in t if n not in s]
    return [(n, s.get(n), t.get(n)) for n in names if s.get(n) != t.get(n)]


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per synced table, the columns that differ between source and target."""
    pairs = [("pets", "pg_pets", "wh_pets"), ("promo_claims", "pg_promo_claims", "wh_promo_claims")]
    rows = []
    for table, source, target in pairs:
        s = read_landed(spark, folder, source).schema
        t = read_landed(spark, folder, target).schema
        rows.extend((table, *drift) for drift in schema_drift(s, t))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, source_type string, target_type string"
    )


HIGH_WATER_MARKS_SQL = """
SELECT 'pets' AS table_name, CAST(NULL AS VARCHAR) AS installation_id,
       greatest(max(INSERTED_AT), max(UPDATED_AT)) AS high_water, count(*)::BIGINT AS rows FROM wh_pets
UNION ALL
SELECT 'promo_claims', NULL, max(CLAIMED_AT), count(*) FROM wh_promo_claims
UNION ALL
SELECT 'invoices', INSTALLATIONID, greatest(max(APICREATEDATE), max(APILASTCHANGEDATE)), count(*)
FROM wh_invoices WHERE INSTALLATIONID IS NOT NULL GROUP BY INSTALLATIONID
"""

# Column types of each landed table, renamed to Spark's lower-case type names.
_COLUMN_TYPES_SQL = """
(SELECT table_name AS t, upper(column_name) AS c,
        CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
                       WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'INTEGER' THEN 'int'
                       WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'VARCHAR[]' THEN 'array<string>'
                       ELSE lower(data_type) END AS ty
 FROM information_schema.columns)
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH cols AS {_COLUMN_TYPES_SQL},
pairs AS (SELECT * FROM (VALUES ('pets', 'pg_pets', 'wh_pets'),
                                ('promo_claims', 'pg_promo_claims', 'wh_promo_claims')) p(table_name, src, tgt)),
s AS (SELECT p.table_name, c.c, c.ty FROM pairs p JOIN cols c ON c.t = p.src),
g AS (SELECT p.table_name, c.c, c.ty FROM pairs p JOIN cols c ON c.t = p.tgt)
SELECT coalesce(s.table_name, g.table_name) AS table_name, coalesce(s.c, g.c) AS column_name,
       s.ty AS source_type, g.ty AS target_type
FROM s FULL OUTER JOIN g ON s.table_name = g.table_name AND s.c = g.c
WHERE s.ty IS DISTINCT FROM g.ty
"""


def next_extract_cutoffs(
    spark: SparkSession, folder: str, next_run=None, days: float | None = None
) -> DataFrame:
    """Cutoff for the next extract of each table and tenant: the earlier of the
    newest change the target holds and the scheduled lookback cutoff.

    A fixed 2-day window loses changes whenever runs are more than 2 days
    apart; starting from the target's own high-water mark (when older) closes
    that gap.  An empty target (no high-water mark) gets a null cutoff: read
    everything.
    """
    next_run = next_run or schedule.NEXT_RUN
    days = schedule.LOOKBACK_DAYS if days is None else days
    scheduled = minus_days(ts_literal(next_run), days)
    marks = high_water_marks(spark, folder)
    cutoff = F.when(F.col("high_water").isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.least(F.col("high_water"), scheduled)
    )
    return marks.select(
        "table_name", "installation_id", "high_water", scheduled.alias("scheduled_cutoff"), cutoff.alias("cutoff")
    )


NEXT_EXTRACT_CUTOFFS_SQL = f"""
SELECT table_name, installation_id, high_water, TIMESTAMP '2024-01-29 12:00:00' AS scheduled_cutoff,
       CASE WHEN high_water IS NULL THEN NULL
            ELSE least(high_water, TIMESTAMP '2024-01-29 12:00:00') END AS cutoff
FROM ({HIGH_WATER_MARKS_SQL}) m
"""
