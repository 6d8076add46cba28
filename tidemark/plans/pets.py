"""Reports and merge steps over the relational pets table and its copies.

Tables: ``pg_pets`` (the source now), ``wh_pets`` (the warehouse copy the
previous run left) and ``pet_batches`` (every extract the runs landed, with
the ``run_at`` of the run that landed it).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.predicates import changed_since, lookback_filter, ts_literal
from tidemark.functions.text import stringify_timestamps
from tidemark.functions.time import hours_between, minus_days, seconds_between
from tidemark.operators.latest import drop_superseded_literal, keep_latest, rank_versions
from tidemark.operators.merge import append_versions, delete_matching, replace_matching
from tidemark.operators.normalize import col, row_fingerprint, union_batches, upper_names
from tidemark.operators.schema import align, evolve
from tidemark.plans import schedule
from tidemark.sources.landed import read_landed

PET_AUDIT = ("inserted_at", "updated_at")
PET_KEYS = ("ID",)
PET_VERSION = "UPDATED_AT"


def pets_extract(spark: SparkSession, folder: str, clock=schedule.LATEST) -> DataFrame:
    """The lookback extract of the source, names upper-cased (filter pushed to the scan)."""
    source = read_landed(spark, folder, "pg_pets")
    return upper_names(lookback_filter(source, PET_AUDIT, clock.cutoff))


def _late(days: float):
    cutoff = minus_days(F.col("run_at"), days)
    return ~F.coalesce(changed_since(PET_AUDIT, cutoff), F.lit(False))


def lookback_filter_runs(spark: SparkSession, folder: str, days: float = schedule.LOOKBACK_DAYS) -> DataFrame:
    """Landed rows a correct lookback extract at their own run would return."""
    batches = read_landed(spark, folder, "pet_batches")
    cutoff = minus_days(F.col("run_at"), days)
    return batches.filter(changed_since(PET_AUDIT, cutoff))


def late_arrivals(spark: SparkSession, folder: str, days: float = schedule.LOOKBACK_DAYS) -> DataFrame:
    """Landed rows outside their own run's lookback, with how late they were in hours."""
    batches = read_landed(spark, folder, "pet_batches")
    newest = F.greatest("inserted_at", "updated_at")
    return batches.filter(_late(days)).select(
        "run_at", "id", "updated_at", hours_between(newest, F.col("run_at")).alias("lag_hours")
    )


def clock_skew_rows(spark: SparkSession, folder: str, run_at=schedule.LATEST_RUN) -> DataFrame:
    """Source rows stamped after the run time, and by how many seconds."""
    source = read_landed(spark, folder, "pg_pets")
    t = ts_literal(run_at)
    newest = F.greatest("inserted_at", "updated_at")
    return source.filter((F.col("inserted_at") > t) | (F.col("updated_at") > t)).select(
        "id", "inserted_at", "updated_at", seconds_between(t, newest).alias("ahead_seconds")
    )


def dedupe_staged_batch(spark: SparkSession, folder: str, run_at=schedule.LATEST_RUN) -> DataFrame:
    """One landed extract with exact repeated rows dropped."""
    batches = read_landed(spark, folder, "pet_batches")
    return batches.filter(F.col("run_at") == ts_literal(run_at)).dropDuplicates()


def _distinct_row_counts(batches: DataFrame, keep=("run_at", "id", "updated_at", "inserted_at")) -> DataFrame:
    """Distinct rows (by fingerprint) with how often each occurs, keeping ``keep`` columns.

    Only the fingerprint and the kept columns cross the shuffle, with a
    partial aggregate before it.
    """
    fp = row_fingerprint(batches)
    return batches.groupBy(fp.alias("__fp"), *[col(c) for c in keep]).agg(F.count(F.lit(1)).alias("__n"))


def in_batch_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge keys occurring more than once in one landed extract."""
    batches = read_landed(spark, folder, "pet_batches")
    distinct = _distinct_row_counts(batches)
    return (
        distinct.groupBy("run_at", "id", "updated_at")
        .agg(F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def batch_volume_by_run(spark: SparkSession, folder: str, days: float = schedule.LOOKBACK_DAYS) -> DataFrame:
    """Per landed extract: rows, distinct ids, exact repeats and late rows."""
    batches = read_landed(spark, folder, "pet_batches")
    distinct = _distinct_row_counts(batches)
    per_run = distinct.groupBy("run_at").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("ids"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.sum(F.when(_late(days), F.col("__n")).otherwise(0)).cast("bigint").alias("late_rows"),
    )
    return per_run


def null_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows without an ID, which no merge or clean-up can ever reach."""
    target = read_landed(spark, folder, "wh_pets")
    return target.filter(F.col("ID").isNull())


def version_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each ID's rows numbered newest first as RANK_IN_KEY."""
    target = read_landed(spark, folder, "wh_pets")
    ranked = rank_versions(target.select("ID", "UPDATED_AT", "STATUS"), PET_KEYS, PET_VERSION)
    return ranked


def keep_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One latest row per non-null ID; null-ID rows pass through."""
    return keep_latest(read_landed(spark, folder, "wh_pets"), PET_KEYS, PET_VERSION)


def keep_latest_drop_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The literal clean-up statement, under which a tie for newest deletes the ID."""
    return drop_superseded_literal(read_landed(spark, folder, "wh_pets"), PET_KEYS, PET_VERSION)


def delete_matching_rows(spark: SparkSession, folder: str, until=schedule.EARLY_RUNS_UNTIL) -> DataFrame:
    """Target rows left after deleting the (ID, UPDATED_AT) pairs of early extracts."""
    target = read_landed(spark, folder, "wh_pets")
    batches = read_landed(spark, folder, "pet_batches")
    doomed = batches.filter(F.col("run_at") <= ts_literal(until)).select(
        F.col("id").alias("ID"), F.col("updated_at").alias("UPDATED_AT")
    )
    return delete_matching(target, doomed, ["ID", "UPDATED_AT"])


def merge_new_versions(spark: SparkSession, folder: str, null_safe: bool = True) -> DataFrame:
    """Lookback rows whose (ID, UPDATED_AT) the target does not hold yet."""
    batch = pets_extract(spark, folder)
    target = read_landed(spark, folder, "wh_pets")
    return append_versions(target, batch, PET_KEYS, PET_VERSION, null_safe=null_safe)


def merge_new_versions_literal(spark: SparkSession, folder: str) -> DataFrame:
    """The same merge with plain equality: null versions are inserted every run."""
    return merge_new_versions(spark, folder, null_safe=False)


def merge_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A drifting batch merged in: matching versions are replaced by the incoming row."""
    target = read_landed(spark, folder, "wh_pets")
    batch = pets_extract(spark, folder)
    widened = evolve(target, batch.schema)
    shaped = align(batch, widened.schema)
    return replace_matching(widened, shaped, ["ID", "UPDATED_AT"])


def align_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """The lookback batch shaped to the target's columns and types by name."""
    target = read_landed(spark, folder, "wh_pets")
    return align(pets_extract(spark, folder), target.schema)


def uppercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The source with upper-case column names."""
    return upper_names(read_landed(spark, folder, "pg_pets"))


def pooled_pets(spark: SparkSession, folder: str) -> DataFrame:
    """All landed extracts and the warehouse copy in one table, matched by column name.

    Every row of both stays.  Columns that one side lacks are null on its
    rows; birth dates are text, as the warehouse copy has them.
    """
    landed = upper_names(read_landed(spark, folder, "pet_batches"))
    landed = landed.withColumn("BIRTH_DATE", F.date_format("BIRTH_DATE", "yyyy-MM-dd"))
    return union_batches([landed, read_landed(spark, folder, "wh_pets")])


def timestamps_to_strings(spark: SparkSession, folder: str) -> DataFrame:
    """The source's timestamps as fixed-format text, nulls kept null."""
    source = read_landed(spark, folder, "pg_pets").select("id", "inserted_at", "updated_at")
    return stringify_timestamps(source)


def missed_changes(spark: SparkSession, folder: str, clock=schedule.LATEST) -> DataFrame:
    """Current source versions the target lacks that the next lookback will not fetch."""
    source = upper_names(read_landed(spark, folder, "pg_pets"))
    target = read_landed(spark, folder, "wh_pets")
    outside = source.filter(
        ~F.coalesce(changed_since(["INSERTED_AT", "UPDATED_AT"], clock.cutoff), F.lit(False))
    )
    missed = append_versions(target, outside, PET_KEYS, PET_VERSION, null_safe=True)
    target_ids = target.select("ID").filter(F.col("ID").isNotNull()).dropDuplicates()
    flagged = missed.join(target_ids.withColumn("in_target", F.lit(True)), "ID", "left")
    return flagged.select(
        F.col("ID").alias("id"),
        F.col("INSERTED_AT").alias("inserted_at"),
        F.col("UPDATED_AT").alias("updated_at"),
        F.coalesce("in_target", F.lit(False)).alias("in_target"),
    )


def reconcile_target(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every ID on which the current-state target and the source disagree.

    Status, first that holds: missing_in_target, extra_in_target, duplicated,
    stale (target's UPDATED_AT older, null oldest), differs.
    """
    target = read_landed(spark, folder, "wh_pets").filter(F.col("ID").isNotNull())
    source = align(upper_names(read_landed(spark, folder, "pg_pets")), target.schema)
    shared = target.columns
    t_agg = target.groupBy("ID").agg(
        F.count(F.lit(1)).alias("t_rows"),
        F.max(F.struct(*[col(c) for c in shared])).alias("t"),
    )
    s = source.select("ID", F.struct(*[col(c) for c in shared]).alias("s"))
    joined = s.join(t_agg, "ID", "full_outer")
    same = reduce(
        lambda a, b: a & b,
        [F.col("s").getField(c).eqNullSafe(F.col("t").getField(c)) for c in shared],
    )
    t_upd = F.col("t").getField("UPDATED_AT")
    s_upd = F.col("s").getField("UPDATED_AT")
    stale = (t_upd < s_upd) | (t_upd.isNull() & s_upd.isNotNull())
    status = (
        F.when(F.col("t_rows").isNull(), F.lit("missing_in_target"))
        .when(F.col("s").isNull(), F.lit("extra_in_target"))
        .when(F.col("t_rows") > 1, F.lit("duplicated"))
        .when(stale, F.lit("stale"))
        .when(~same, F.lit("differs"))
    )
    return joined.select(F.col("ID").alias("id"), status.alias("status")).filter(F.col("status").isNotNull())


def _pending(target: DataFrame, source: DataFrame, table_name: str) -> DataFrame:
    counted = target.filter(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("target_rows"))
    ids = source.select(F.col("id").alias("ID"))
    gone = counted.join(ids, "ID", "left_anti")
    return gone.select(F.lit(table_name).alias("table_name"), F.col("ID").alias("id"), F.col("target_rows").cast("bigint"))


def source_deletes_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Target IDs that no longer exist at the source, per synced table."""
    pets = _pending(read_landed(spark, folder, "wh_pets"), read_landed(spark, folder, "pg_pets"), "pets")
    claims = _pending(
        read_landed(spark, folder, "wh_promo_claims"), read_landed(spark, folder, "pg_promo_claims"), "promo_claims"
    )
    return pets.unionByName(claims)


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the deterministic reports above return; tests compare the two.

LOOKBACK_FILTER_RUNS_SQL = """
SELECT * FROM pet_batches
WHERE inserted_at >= run_at - INTERVAL 2 DAY OR updated_at >= run_at - INTERVAL 2 DAY
"""

LATE_ARRIVALS_SQL = """
SELECT run_at, id, updated_at,
       (epoch_us(run_at) - epoch_us(greatest(inserted_at, updated_at))) / 3600e6 AS lag_hours
FROM pet_batches
WHERE NOT coalesce(inserted_at >= run_at - INTERVAL 2 DAY OR updated_at >= run_at - INTERVAL 2 DAY, false)
"""

CLOCK_SKEW_ROWS_SQL = """
SELECT id, inserted_at, updated_at,
       (epoch_us(greatest(inserted_at, updated_at)) - epoch_us(TIMESTAMP '2024-01-31 00:00:00')) / 1e6
         AS ahead_seconds
FROM pg_pets
WHERE inserted_at > TIMESTAMP '2024-01-31 00:00:00' OR updated_at > TIMESTAMP '2024-01-31 00:00:00'
"""

DEDUPE_STAGED_BATCH_SQL = """
SELECT DISTINCT * FROM pet_batches WHERE run_at = TIMESTAMP '2024-01-31 00:00:00'
"""

IN_BATCH_DUPLICATE_KEYS_SQL = """
SELECT run_at, id, updated_at, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM pet_batches GROUP BY ALL) d
GROUP BY run_at, id, updated_at
HAVING sum(n) > 1
"""

BATCH_VOLUME_BY_RUN_SQL = """
SELECT b.run_at, b.rows, b.ids, b.rows - d.distinct_rows AS repeated_rows, b.late_rows
FROM (SELECT run_at, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids,
             sum(CASE WHEN NOT coalesce(inserted_at >= run_at - INTERVAL 2 DAY
                                        OR updated_at >= run_at - INTERVAL 2 DAY, false)
                      THEN 1 ELSE 0 END)::BIGINT AS late_rows
      FROM pet_batches GROUP BY run_at) b
JOIN (SELECT run_at, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM pet_batches) x
      GROUP BY run_at) d USING (run_at)
"""

NULL_KEY_ROWS_SQL = "SELECT * FROM wh_pets WHERE ID IS NULL"

KEEP_LATEST_DROP_TIES_SQL = """
SELECT t.* FROM wh_pets t
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT ID, UPDATED_AT,
                        row_number() OVER (PARTITION BY ID ORDER BY UPDATED_AT DESC NULLS LAST) AS r
                 FROM wh_pets) x
  WHERE x.r <> 1 AND t.ID = x.ID AND t.UPDATED_AT = x.UPDATED_AT)
"""

DELETE_MATCHING_ROWS_SQL = """
SELECT t.* FROM wh_pets t
WHERE NOT EXISTS (SELECT 1 FROM pet_batches b
                  WHERE b.run_at <= TIMESTAMP '2024-01-15 12:00:00'
                    AND t.ID = b.id AND t.UPDATED_AT = b.updated_at)
"""

_PETS_BATCH_SQL = """
(SELECT id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID,
        clinic_id AS CLINIC_ID, name AS NAME, species AS SPECIES, breed AS BREED,
        birth_date AS BIRTH_DATE, weight_kg AS WEIGHT_KG, status AS STATUS, microchip AS MICROCHIP,
        tags AS TAGS, notes AS NOTES, is_insured AS IS_INSURED
 FROM pg_pets
 WHERE inserted_at >= TIMESTAMP '2024-01-29 00:00:00' OR updated_at >= TIMESTAMP '2024-01-29 00:00:00')
"""

MERGE_NEW_VERSIONS_SQL = f"""
SELECT b.* FROM {_PETS_BATCH_SQL} b
WHERE NOT EXISTS (SELECT 1 FROM wh_pets t
                  WHERE t.ID IS NOT DISTINCT FROM b.ID AND t.UPDATED_AT IS NOT DISTINCT FROM b.UPDATED_AT)
"""

MERGE_NEW_VERSIONS_LITERAL_SQL = f"""
SELECT b.* FROM {_PETS_BATCH_SQL} b
WHERE NOT EXISTS (SELECT 1 FROM wh_pets t WHERE t.ID = b.ID AND t.UPDATED_AT = b.UPDATED_AT)
"""

_PETS_TARGET_COLUMNS = (
    "ID, INSERTED_AT, UPDATED_AT, USER_ID, CLINIC_ID, NAME, SPECIES, BREED, BIRTH_DATE, STATUS, "
    "MICROCHIP, NOTES, IS_INSURED"
)

ALIGN_TO_TARGET_SQL = f"""
SELECT ID, INSERTED_AT, UPDATED_AT, USER_ID, CLINIC_ID, NAME, SPECIES, BREED,
       CAST(BIRTH_DATE AS VARCHAR) AS BIRTH_DATE, STATUS, MICROCHIP, NOTES, IS_INSURED
FROM {_PETS_BATCH_SQL} b
"""

MERGE_DRIFT_KEYS_SQL = f"""
SELECT {_PETS_TARGET_COLUMNS}, CAST(NULL AS DOUBLE) AS WEIGHT_KG, CAST(NULL AS VARCHAR[]) AS TAGS
FROM wh_pets t
WHERE NOT EXISTS (SELECT 1 FROM {_PETS_BATCH_SQL} b
                  WHERE t.ID IS NOT DISTINCT FROM b.ID AND t.UPDATED_AT IS NOT DISTINCT FROM b.UPDATED_AT)
UNION ALL
SELECT ID, INSERTED_AT, UPDATED_AT, USER_ID, CLINIC_ID, NAME, SPECIES, BREED,
       CAST(BIRTH_DATE AS VARCHAR), STATUS, MICROCHIP, NOTES, IS_INSURED, WEIGHT_KG, TAGS
FROM {_PETS_BATCH_SQL} b
"""

UPPERCASE_COLUMNS_SQL = """
SELECT id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID,
       clinic_id AS CLINIC_ID, name AS NAME, species AS SPECIES, breed AS BREED,
       birth_date AS BIRTH_DATE, weight_kg AS WEIGHT_KG, status AS STATUS, microchip AS MICROCHIP,
       tags AS TAGS, notes AS NOTES, is_insured AS IS_INSURED
FROM pg_pets
"""

POOLED_PETS_SQL = """
SELECT run_at AS RUN_AT, id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID,
       clinic_id AS CLINIC_ID, name AS NAME, species AS SPECIES, breed AS BREED,
       strftime(birth_date, '%Y-%m-%d') AS BIRTH_DATE, weight_kg AS WEIGHT_KG, status AS STATUS,
       microchip AS MICROCHIP, tags AS TAGS, notes AS NOTES, is_insured AS IS_INSURED
FROM pet_batches
UNION ALL BY NAME
SELECT * FROM wh_pets
"""

TIMESTAMPS_TO_STRINGS_SQL = """
SELECT id, strftime(inserted_at, '%Y-%m-%d %H:%M:%S.%f') AS inserted_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') AS updated_at
FROM pg_pets
"""

MISSED_CHANGES_SQL = """
SELECT s.id, s.inserted_at, s.updated_at,
       EXISTS (SELECT 1 FROM wh_pets t WHERE t.ID = s.id) AS in_target
FROM pg_pets s
WHERE NOT coalesce(s.inserted_at >= TIMESTAMP '2024-01-29 00:00:00'
                   OR s.updated_at >= TIMESTAMP '2024-01-29 00:00:00', false)
  AND NOT EXISTS (SELECT 1 FROM wh_pets t
                  WHERE t.ID IS NOT DISTINCT FROM s.id AND t.UPDATED_AT IS NOT DISTINCT FROM s.updated_at)
"""

RECONCILE_TARGET_SQL = """
WITH t AS (SELECT * FROM wh_pets WHERE ID IS NOT NULL),
s AS (SELECT id AS ID, inserted_at AS INSERTED_AT, updated_at AS UPDATED_AT, user_id AS USER_ID,
             clinic_id AS CLINIC_ID, name AS NAME, species AS SPECIES, breed AS BREED,
             CAST(birth_date AS VARCHAR) AS BIRTH_DATE, status AS STATUS, microchip AS MICROCHIP,
             notes AS NOTES, is_insured AS IS_INSURED FROM pg_pets),
tc AS (SELECT ID, count(*) AS n, any_value(t) AS r FROM t GROUP BY ID),
j AS (SELECT coalesce(s.ID, tc.ID) AS id, s, tc.n, tc.r FROM s FULL OUTER JOIN tc ON s.ID = tc.ID)
SELECT id, CASE
  WHEN n IS NULL THEN 'missing_in_target'
  WHEN s IS NULL THEN 'extra_in_target'
  WHEN n > 1 THEN 'duplicated'
  WHEN r.UPDATED_AT < s.UPDATED_AT OR (r.UPDATED_AT IS NULL AND s.UPDATED_AT IS NOT NULL) THEN 'stale'
  WHEN r IS DISTINCT FROM s THEN 'differs' END AS status
FROM j
WHERE status IS NOT NULL
"""

SOURCE_DELETES_PENDING_SQL = """
SELECT 'pets' AS table_name, ID AS id, count(*)::BIGINT AS target_rows FROM wh_pets
WHERE ID IS NOT NULL AND ID NOT IN (SELECT id FROM pg_pets WHERE id IS NOT NULL) GROUP BY ID
UNION ALL
SELECT 'promo_claims', ID, count(*)::BIGINT FROM wh_promo_claims
WHERE ID IS NOT NULL AND ID NOT IN (SELECT id FROM pg_promo_claims WHERE id IS NOT NULL) GROUP BY ID
"""


def change_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per landed run, approximate 50th, 90th and 99th percentiles of change age in hours.

    ``percentile_approx`` keeps a fixed-size mergeable summary per run, so a
    run of any size aggregates map-side; rank error is at most 1/accuracy.
    """
    batches = read_landed(spark, folder, "pet_batches")
    stamped = F.coalesce("updated_at", "inserted_at")
    lags = batches.filter(stamped.isNotNull()).select(
        "run_at", hours_between(stamped, F.col("run_at")).alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("run_at").agg(q.alias("q")).select(
        "run_at",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def full_scan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """The whole promotion-claims source, every row once, types unchanged.

    On landed Parquet the parallel split is by file ranges; against the live
    database :func:`tidemark.sources.jdbc.read_table` splits by id ranges.
    """
    return read_landed(spark, folder, "pg_promo_claims")


def incremental_scan_pets(spark: SparkSession, folder: str, clock=schedule.LATEST) -> DataFrame:
    """Source rows inserted or updated within the lookback; the OR reaches the scan."""
    return lookback_filter(read_landed(spark, folder, "pg_pets"), PET_AUDIT, clock.cutoff)


FULL_SCAN_CLAIMS_SQL = "SELECT * FROM pg_promo_claims"

INCREMENTAL_SCAN_PETS_SQL = """
SELECT * FROM pg_pets
WHERE inserted_at >= TIMESTAMP '2024-01-29 00:00:00' OR updated_at >= TIMESTAMP '2024-01-29 00:00:00'
"""

# Ties above are resolved deterministically (the greatest whole row wins, and
# ranks follow the remaining columns), so these state the exact result.
VERSION_RANK_SQL = """
SELECT ID, UPDATED_AT, STATUS,
       row_number() OVER (PARTITION BY ID ORDER BY UPDATED_AT DESC NULLS LAST, STATUS ASC NULLS FIRST)::BIGINT
         AS RANK_IN_KEY
FROM wh_pets
"""

KEEP_LATEST_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ID ORDER BY UPDATED_AT DESC NULLS LAST, INSERTED_AT DESC NULLS LAST, USER_ID DESC NULLS LAST,
      CLINIC_ID DESC NULLS LAST, NAME DESC NULLS LAST, SPECIES DESC NULLS LAST, BREED DESC NULLS LAST,
      BIRTH_DATE DESC NULLS LAST, STATUS DESC NULLS LAST, MICROCHIP DESC NULLS LAST, NOTES DESC NULLS LAST,
      IS_INSURED DESC NULLS LAST) AS rn
  FROM wh_pets WHERE ID IS NOT NULL) r
WHERE rn = 1
UNION ALL
SELECT * FROM wh_pets WHERE ID IS NULL
"""
