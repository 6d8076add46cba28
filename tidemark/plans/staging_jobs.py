"""Staging, quarantine and schema-evolution steps run on their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import ts_literal
from tidemark.operators.normalize import upper_names
from tidemark.operators.pages import quarantine
from tidemark.plans import schedule
from tidemark.plans.api import quarantined_pages, unwrapped_records
from tidemark.plans.jobs import PETS
from tidemark.plans.pets import null_key_rows, pets_extract
from tidemark.plans.pipelines import SyncContext
from tidemark.session import new_run_folder
from tidemark.sinks.staging import Staging
from tidemark.sources.landed import read_landed


def stage_append(spark: SparkSession, folder: str, clock=schedule.LATEST) -> DataFrame:
    """Stage one lookback extract by appending bounded files; return what staging holds."""
    staging = Staging(spark, new_run_folder(spark, "stage_append") + "/staging")
    staging.append(pets_extract(spark, folder, clock))
    return staging.read()


def stage_reset(
    spark: SparkSession, folder: str, previous=schedule.PREVIOUS_RUN
) -> DataFrame:
    """Stage the previous run's extract, reset staging, and return what it holds (nothing)."""
    batches = read_landed(spark, folder, "pet_batches")
    staging = Staging(spark, new_run_folder(spark, "stage_reset") + "/staging")
    staging.append(batches.filter(F.col("run_at") == ts_literal(previous)))
    staging.reset()
    return staging.read()


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Add the source's missing columns to the stored target; old rows read null in them."""
    ctx = SyncContext.fresh(spark, "evolve_schema")
    target = ctx.adopt(PETS, read_landed(spark, folder, "wh_pets"))
    target.add_columns(upper_names(read_landed(spark, folder, "pg_pets")).schema)
    return target.read()


def _write_quarantine(spark: SparkSession, label: str, rows: DataFrame) -> DataFrame:
    path = new_run_folder(spark, label) + "/quarantine"
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def quarantine_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Write target rows without an ID to a quarantine table and return them."""
    return _write_quarantine(spark, "null_key_rows", null_key_rows(spark, folder))


def quarantine_bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write 200 responses without a record array to a quarantine table and return them."""
    return _write_quarantine(spark, "quarantine_bad_pages", quarantined_pages(spark, folder))


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every 200 response; bodies without a record array go to a quarantine."""
    pages = read_landed(spark, folder, "api_pages")
    _write_quarantine(spark, "unwrap_envelope", quarantine(pages).select("page_id", "bad_reason"))
    return unwrapped_records(spark, folder)


# Reference SQL (DuckDB dialect) of what staging and the evolved target hold.
STAGE_APPEND_SQL = """
SELECT id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID, clinic_id AS CLINIC_ID,
       name AS NAME, species AS SPECIES, breed AS BREED, birth_date AS BIRTH_DATE, weight_kg AS WEIGHT_KG,
       status AS STATUS, microchip AS MICROCHIP, tags AS TAGS, notes AS NOTES, is_insured AS IS_INSURED
FROM pg_pets
WHERE inserted_at >= TIMESTAMP '2024-01-29 00:00:00' OR updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""

STAGE_RESET_SQL = "SELECT * FROM pet_batches WHERE false"

EVOLVE_SCHEMA_SQL = """
SELECT *, CAST(NULL AS DOUBLE) AS WEIGHT_KG, CAST(NULL AS VARCHAR[]) AS TAGS FROM wh_pets
"""
