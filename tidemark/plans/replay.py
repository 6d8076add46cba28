"""Replaying landed extracts run by run into a current-state table, in one pass.

Applying run after run to a current-state table keeps, for every id, the
row with the latest ``updated_at`` seen so far.  So the state before run r
holds, for each id, exactly one row whose ``updated_at`` is the maximum over
the id's rows of earlier runs (null when all were null).  A run's row is
inserted when its (id, updated_at) differs from that, null-safely.  The whole
replay is therefore a few aggregations and a window over each id's runs -
no loop over runs and no growing lineage, whatever the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.landed import read_landed


def replay_report(batches: DataFrame, run_col: str = "run_at", key: str = "id", version: str = "updated_at") -> DataFrame:
    """Per run: rows landed, rows inserted, rows removed by keep-latest, state size after."""
    landed = batches.groupBy(run_col).agg(F.count(F.lit(1)).alias("batch_rows"))
    distinct = batches.dropDuplicates()
    per_version = distinct.groupBy(key, run_col, version).agg(F.count(F.lit(1)).alias("n"))
    per_run_key = per_version.groupBy(key, run_col).agg(F.max(version).alias("newest"))
    earlier = Window.partitionBy(key).orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    state = per_run_key.select(
        key,
        run_col,
        F.max("newest").over(earlier).alias("state_version"),
        (F.count(F.lit(1)).over(earlier) > 0).alias("seen"),
    )
    joined = per_version.join(state, [key, run_col])
    inserted = F.when(~F.col("seen") | ~F.col(version).eqNullSafe(F.col("state_version")), F.col("n")).otherwise(0)
    per_key = joined.groupBy(key, run_col).agg(
        F.sum(inserted).alias("inserted"), F.first("seen").alias("seen")
    )
    per_run = per_key.groupBy(run_col).agg(
        F.sum("inserted").cast("bigint").alias("inserted_rows"),
        F.count_if(~F.col("seen")).alias("new_keys"),
    )
    # One row per run: the running total is a window over a table the size of
    # the run calendar, not over data rows.
    calendar = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = per_run.withColumn("target_rows", F.sum("new_keys").over(calendar).cast("bigint"))
    previous = F.coalesce(F.lag("target_rows").over(Window.orderBy(run_col)), F.lit(0))
    report = totals.withColumn("removed_rows", (previous + F.col("inserted_rows") - F.col("target_rows")).cast("bigint"))
    return report.join(landed, run_col).select(
        run_col, F.col("batch_rows").cast("bigint"), "inserted_rows", "removed_rows", "target_rows"
    )


def replay_batches_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pets extracts replayed in run order into an empty current-state table."""
    return replay_report(read_landed(spark, folder, "pet_batches"))


# Reference SQL (DuckDB dialect) of the same replay: the state before a run holds,
# per id, the newest updated_at of earlier runs; rows differing from it are inserted.
REPLAY_BATCHES_IN_ORDER_SQL = """
WITH d AS (SELECT DISTINCT * FROM pet_batches),
v AS (SELECT id, run_at, updated_at, count(*) AS n FROM d GROUP BY ALL),
k AS (SELECT id, run_at, max(updated_at) AS newest FROM v GROUP BY ALL),
s AS (SELECT id, run_at,
             max(newest) OVER (PARTITION BY id ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS state_version,
             count(*) OVER (PARTITION BY id ORDER BY run_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0
               AS seen
      FROM k),
per_run AS (
  SELECT v.run_at,
         sum(CASE WHEN NOT s.seen OR v.updated_at IS DISTINCT FROM s.state_version THEN v.n ELSE 0 END) AS inserted,
         count(DISTINCT CASE WHEN NOT s.seen THEN v.id END) AS new_keys
  FROM v JOIN s USING (id, run_at) GROUP BY v.run_at),
totals AS (
  SELECT run_at, inserted, sum(new_keys) OVER (ORDER BY run_at) AS target_rows FROM per_run),
landed AS (SELECT run_at, count(*) AS batch_rows FROM pet_batches GROUP BY run_at)
SELECT t.run_at, l.batch_rows::BIGINT AS batch_rows, t.inserted::BIGINT AS inserted_rows,
       (coalesce(lag(t.target_rows) OVER (ORDER BY t.run_at), 0) + t.inserted - t.target_rows)::BIGINT
         AS removed_rows,
       t.target_rows::BIGINT AS target_rows
FROM totals t JOIN landed l USING (run_at)
"""
