"""What the landed API runs prove: periods fully covered, and invoices removed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import pages as P
from tidemark.functions.time import minus_days
from tidemark.operators.pages import page_records, record_columns
from tidemark.plans import schedule
from tidemark.plans.api import listing_completeness
from tidemark.sources.landed import read_landed


def api_change_coverage(spark: SparkSession, folder: str, days: float = schedule.LOOKBACK_DAYS) -> DataFrame:
    """Per tenant and entity, the periods whose changes the API runs have fully fetched.

    A complete listing covers the lookback before its run, a backfill all time
    before it.  Periods that overlap or touch are joined; changes between two
    periods may be lost and need a backfill.
    """
    listings = listing_completeness(read_landed(spark, folder, "api_pages")).where("complete")
    start = F.when(F.col("mode") != "all", minus_days(F.col("run_at"), days))
    periods = listings.select("entity", "installation_id", start.alias("start"), F.col("run_at").alias("end"))
    # One row per run and tenant: a window holds as many rows as there were runs.
    ordered = Window.partitionBy("entity", "installation_id").orderBy(F.asc_nulls_first("start"), "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reached, F.lit(False)).cast("int")
    numbered = periods.withColumn("opens", opens).withColumn("period", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("entity", "installation_id", "period").agg(
        F.when(F.count_if(F.col("start").isNull()) == 0, F.min("start")).alias("covered_from"),
        F.max("end").alias("covered_to"),
        F.count("*").alias("listings"),
    )
    return joined.drop("period")


def removed_invoices(pages: DataFrame, history: DataFrame) -> DataFrame:
    """``INSTALLATIONID``, ``ID`` and ``removed_at`` of the stored invoices that the API has removed.

    Either a page returned the invoice with a removal date, or the tenant's
    latest complete full listing came after its creation and neither that run
    nor a later one returned it (``removed_at`` is null then).
    """
    key = [F.col("installation_id").alias("INSTALLATIONID"), P.record_field("record", "Id").alias("ID")]
    date = P.record_field("record", "APIRemovedDate")
    returned = record_columns(page_records(pages)).select(*key, "run_at", "api_removed_date", date.isNotNull().alias("dated"))
    seen = returned.groupBy("INSTALLATIONID", "ID").agg(
        F.max("run_at").alias("last_seen"), F.max("api_removed_date").alias("removed_at"), F.max("dated").alias("dated")
    )
    full = listing_completeness(pages.where("mode = 'all'")).where("complete")
    listed = full.groupBy(F.col("installation_id").alias("INSTALLATIONID")).agg(F.max("run_at").alias("listed_at"))
    stored = history.groupBy("INSTALLATIONID", "ID").agg(F.min("APICREATEDATE").alias("created"))
    facts = stored.where("INSTALLATIONID is not null and ID is not null").join(seen, ["INSTALLATIONID", "ID"], "left").join(listed, "INSTALLATIONID", "left")
    return facts.where("dated or (created < listed_at and (last_seen is null or last_seen < listed_at))").select("INSTALLATIONID", "ID", "removed_at")


def apply_removals(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice history with ``IS_REMOVED``, and removal dates filled in where the API returned one."""
    history = read_landed(spark, folder, "wh_invoices")
    pages = read_landed(spark, folder, "api_pages").where("entity = 'Invoices'")
    removed = removed_invoices(pages, history).withColumn("IS_REMOVED", F.lit(True))
    marked = history.join(removed, ["INSTALLATIONID", "ID"], "left")
    dates = {"APIREMOVEDDATE": F.coalesce("removed_at", "APIREMOVEDDATE"), "IS_REMOVED": F.coalesce("IS_REMOVED", F.lit(False))}
    return marked.withColumns(dates).select(*history.columns, "IS_REMOVED")


_GOOD_LISTINGS = """
attempts AS (
  SELECT *, coalesce(status = 200 AND CASE WHEN json_valid(body)
      THEN json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY' END, false) AS good
  FROM api_pages),
requests AS (
  SELECT run_at, mode, entity, installation_id, skip, max(top) AS top, bool_or(good) AS ok,
         arg_max(CASE WHEN good THEN json_array_length(body, '$.value') END, attempt) FILTER (WHERE good) AS n
  FROM attempts GROUP BY ALL),
complete AS (
  SELECT run_at, mode, entity, installation_id FROM requests GROUP BY ALL
  HAVING bool_and(ok) AND arg_max(n, skip) < arg_max(top, skip))
"""

API_CHANGE_COVERAGE_SQL = f"""
WITH {_GOOD_LISTINGS},
periods AS (
  SELECT entity, installation_id, run_at AS t,
         CASE WHEN mode = 'all' THEN TIMESTAMP '0001-01-01' ELSE run_at - INTERVAL 2 DAY END AS f FROM complete),
starts AS (
  SELECT DISTINCT entity, installation_id, f FROM periods p
  WHERE NOT EXISTS (SELECT 1 FROM periods q WHERE q.entity = p.entity AND q.installation_id = p.installation_id
                    AND q.f < p.f AND q.t >= p.f)),
placed AS (
  SELECT p.entity, p.installation_id, p.t, max(s.f) AS f
  FROM periods p JOIN starts s ON s.entity = p.entity AND s.installation_id = p.installation_id AND s.f <= p.f
  GROUP BY p.entity, p.installation_id, p.t, p.f)
SELECT entity, installation_id, nullif(f, TIMESTAMP '0001-01-01') AS covered_from, max(t) AS covered_to, count(*) AS listings
FROM placed GROUP BY entity, installation_id, f
"""

APPLY_REMOVALS_SQL = f"""
WITH {_GOOD_LISTINGS},
returned AS (
  SELECT installation_id, run_at, unnest(json_extract(body, '$.value')::JSON[]) AS rec
  FROM attempts WHERE good AND entity = 'Invoices'),
records AS (
  SELECT installation_id, run_at, rec->>'Id' AS id, CAST(rec->>'APIRemovedDate' AS TIMESTAMP) AS removed FROM returned),
dated AS (SELECT installation_id, id, max(removed) AS removed FROM records WHERE removed IS NOT NULL GROUP BY ALL),
absent AS (
  SELECT DISTINCT w.INSTALLATIONID, w.ID
  FROM wh_invoices w JOIN complete c ON c.installation_id = w.INSTALLATIONID AND c.entity = 'Invoices' AND c.mode = 'all'
  WHERE w.APICREATEDATE < c.run_at
    AND NOT EXISTS (SELECT 1 FROM records r WHERE r.installation_id = w.INSTALLATIONID AND r.id = w.ID AND r.run_at >= c.run_at))
SELECT w.* REPLACE (coalesce(d.removed, w.APIREMOVEDDATE) AS APIREMOVEDDATE),
       d.id IS NOT NULL OR (a.ID IS NOT NULL) AS IS_REMOVED
FROM wh_invoices w
LEFT JOIN dated d ON d.installation_id = w.INSTALLATIONID AND d.id = w.ID
LEFT JOIN absent a ON a.INSTALLATIONID = w.INSTALLATIONID AND a.ID = w.ID
"""
