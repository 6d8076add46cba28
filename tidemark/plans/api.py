"""Reports and scans over landed API responses (``api_pages``, ``api_tenants``).

Every request the API jobs made is one row of ``api_pages``; a request that
was retried has one row per attempt.  Bodies are parsed JVM-side (see
:mod:`tidemark.functions.pages`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import pages as P
from tidemark.functions.predicates import changed_since, ts_literal
from tidemark.functions.time import minus_days, seconds_between
from tidemark.operators.normalize import drop_metadata
from tidemark.operators.pages import (
    LISTING_KEYS,
    annotate,
    live_records,
    page_records,
    quarantine,
    record_columns,
    resolve_requests,
)
from tidemark.operators.paging import page
from tidemark.operators.records import PAGE_TENANT, order_and_type, read_staged_records, stage_records
from tidemark.plans import schedule
from tidemark.plans.entities import ETAG_FIELD, LAYOUTS
from tidemark.session import new_run_folder
from tidemark.sinks.staging import Staging
from tidemark.sources.landed import read_landed

LARGE_TENANT = schedule.LARGE_TENANT


def _pages(spark, folder) -> DataFrame:
    return read_landed(spark, folder, "api_pages")


def _run_pages(spark, folder, mode: str, run_at: datetime | None = None, entity: str | None = None):
    pages = _pages(spark, folder).filter(F.col("mode") == mode)
    if run_at is not None:
        pages = pages.filter(F.col("run_at") == ts_literal(run_at))
    if entity is not None:
        pages = pages.filter(F.col("entity") == entity)
    return pages


def _tenants(spark, folder) -> DataFrame:
    tenants = read_landed(spark, folder, "api_tenants")
    return tenants.filter(F.col("InstallationId").isNotNull()).select(
        F.col("InstallationId").alias("installation_id")
    ).dropDuplicates()


def _tenant_entities(spark, folder, entities=schedule.API_ENTITIES) -> DataFrame:
    """Every listed tenant paired with every entity (an explode, not a join)."""
    return _tenants(spark, folder).select(
        "installation_id", F.explode(F.array(*[F.lit(e) for e in entities])).alias("entity")
    )


def list_tenants(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct tenant of the tenant list, how often it is listed, and if any entry is active."""
    tenants = read_landed(spark, folder, "api_tenants").filter(F.col("InstallationId").isNotNull())
    return tenants.groupBy(F.col("InstallationId").alias("installation_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.max(F.coalesce(F.col("IsActive"), F.lit(False))).alias("is_active"),
    )


def quarantined_pages(spark: SparkSession, folder: str) -> DataFrame:
    """200 responses without a record array, with the reason (not_json, no_value_array)."""
    return quarantine(_pages(spark, folder)).select(
        "page_id", "run_at", "entity", "installation_id", "skip", F.col("bad_reason").alias("reason")
    )


def unwrapped_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of each 200 response: page_id, position and the record's Id."""
    records = page_records(_pages(spark, folder), page_columns=("page_id",))
    return records.select(
        "page_id", F.col("position").cast("int"), P.record_field("record", "Id").alias("id")
    )


def rest_retry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested page resolved over its attempts into success or failure."""
    return resolve_requests(_pages(spark, folder))


def listing_completeness(pages: DataFrame) -> DataFrame:
    """Per tenant listing of a run: pages requested, pages good, records, and whether it is complete.

    A complete listing has every page and ends with one that is not full.
    """
    requests = resolve_requests(pages, F.max("top").alias("top"))
    last_good = F.max_by(F.struct(F.col("records"), F.col("top")), F.when(F.col("ok"), F.col("skip")))
    agg = requests.groupBy(*LISTING_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("ok")).alias("good_pages"),
        F.sum("records").cast("bigint").alias("records"),
        last_good.alias("__last"),
    )
    complete = (F.col("good_pages") == F.col("pages")) & F.coalesce(
        F.col("__last.records") < F.col("__last.top"), F.lit(False)
    )
    return agg.select(*LISTING_KEYS, "pages", "good_pages", "records", complete.alias("complete"))


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant listing of a run: pages requested, pages good, records, complete."""
    return listing_completeness(_pages(spark, folder))


def page_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tenant: failed attempts, pages recovered on retry, pages lost, bad 200 bodies."""
    a = annotate(_pages(spark, folder))
    per_request = a.groupBy(*LISTING_KEYS, "skip").agg(
        F.count_if(~F.col("good")).alias("failed"),
        F.max("good").alias("ok"),
        F.count_if((F.col("status") == 200) & ~F.col("good")).alias("bad_bodies"),
    )
    return per_request.groupBy("installation_id").agg(
        F.sum("failed").cast("bigint").alias("failed_attempts"),
        F.count_if((F.col("failed") > 0) & F.col("ok")).alias("recovered_pages"),
        F.count_if(~F.col("ok")).alias("lost_pages"),
        F.sum("bad_bodies").cast("bigint").alias("bad_bodies"),
    )


def sync_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per API run: requests, pages lost, records and bytes received, duration."""
    requests = resolve_requests(
        _pages(spark, folder),
        F.sum(F.octet_length("body")).alias("body_bytes"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return requests.groupBy("run_at", "mode").agg(
        F.sum("attempts").cast("bigint").alias("requests"),
        F.count_if(~F.col("ok")).alias("lost_pages"),
        F.sum("records").cast("bigint").alias("records"),
        F.coalesce(F.sum("body_bytes"), F.lit(0)).cast("bigint").alias("body_bytes"),
        seconds_between(F.col("run_at"), F.max("last_fetch")).alias("duration_seconds"),
    )


def tenant_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed tenant and entity: last clean run, newest record time, requests made."""
    pages = _pages(spark, folder)
    requests = resolve_requests(pages)
    runs = requests.groupBy("installation_id", "entity", "run_at", "mode").agg(F.min("ok").alias("clean"))
    clean = runs.groupBy("installation_id", "entity").agg(
        F.max(F.when(F.col("clean"), F.col("run_at"))).alias("last_clean_run")
    )
    recs = record_columns(page_records(pages))
    newest = recs.groupBy("installation_id", "entity").agg(
        F.greatest(F.max("api_last_change_date"), F.max("api_create_date")).alias("newest_record")
    )
    counts = pages.groupBy("installation_id", "entity").agg(F.count(F.lit(1)).alias("requests"))
    pairs = _tenant_entities(spark, folder)
    out = pairs.join(clean, ["installation_id", "entity"], "left").join(
        newest, ["installation_id", "entity"], "left"
    ).join(counts, ["installation_id", "entity"], "left")
    return out.select(
        "installation_id", "entity", "last_clean_run", "newest_record",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
    )


def tenant_fanout_scan(spark: SparkSession, folder: str, run_at=schedule.LATEST_RUN) -> DataFrame:
    """Per listed tenant and entity of the latest run: live records, pages and lost pages."""
    pages = _run_pages(spark, folder, "latest", run_at)
    requests = resolve_requests(pages)
    page_stats = requests.groupBy("installation_id", "entity").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(~F.col("ok")).alias("lost_pages")
    )
    recs = page_records(pages)
    rec_stats = live_records(recs).groupBy("installation_id", "entity").agg(F.count(F.lit(1)).alias("records"))
    pairs = _tenant_entities(spark, folder)
    out = pairs.join(rec_stats, ["installation_id", "entity"], "left").join(
        page_stats, ["installation_id", "entity"], "left"
    )
    return out.select(
        "installation_id", "entity",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "pages", "lost_pages")],
    )


def rest_full_scan(spark: SparkSession, folder: str, entity: str = "Invoices") -> DataFrame:
    """Live records of the backfill listing of one entity, for every tenant."""
    recs = record_columns(live_records(page_records(_run_pages(spark, folder, "all", entity=entity))))
    return recs.select("page_id", "installation_id", "id", "api_create_date", "api_last_change_date")


def rest_incremental_scan(spark: SparkSession, folder: str, run_at=schedule.LATEST_RUN) -> DataFrame:
    """Live records the latest incremental run fetched, every entity and tenant."""
    recs = record_columns(live_records(page_records(_run_pages(spark, folder, "latest", run_at))))
    return recs.select("entity", "installation_id", "id", "api_create_date", "api_last_change_date")


def soft_delete_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Live record appearances of every good page; removed records dropped."""
    recs = live_records(page_records(_pages(spark, folder)))
    return recs.select("page_id", "entity", "installation_id", P.record_field("record", "Id").alias("id"))


def lookback_filter_api(
    spark: SparkSession, folder: str, run_at=schedule.BACKFILL_RUN, days: float = schedule.LOOKBACK_DAYS
) -> DataFrame:
    """Backfill records created or changed in the lookback before that run."""
    recs = record_columns(page_records(_run_pages(spark, folder, "all", run_at, "Invoices")))
    cutoff = minus_days(ts_literal(run_at), days)
    kept = recs.filter(changed_since(["api_last_change_date", "api_create_date"], cutoff))
    return kept.select("installation_id", "id", "api_create_date", "api_last_change_date")


def ordered_page(
    spark: SparkSession, folder: str, tenant: str = LARGE_TENANT, skip: int = 1000, top: int = 1000
) -> DataFrame:
    """One page (offset ``skip``, size ``top``) of a tenant's backfill records in creation order.

    Planned as a bounded top-(skip + top) sort, merged across partitions;
    positions are numbered on that bounded result only.
    """
    pages = _run_pages(spark, folder, "all", entity="Invoices").filter(F.col("installation_id") == tenant)
    recs = record_columns(live_records(page_records(pages)))
    distinct = recs.groupBy("id").agg(F.min("api_create_date").alias("api_create_date"))
    order = [F.col("api_create_date").asc_nulls_last(), F.col("id").asc()]
    return page(distinct, order, skip, top).select("position", "id", "api_create_date")


def removed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records returned with a removal date: when removed, first and last run seen so."""
    recs = record_columns(page_records(_pages(spark, folder)))
    removed = recs.filter(F.col("api_removed_date").isNotNull() | P.record_field("record", "APIRemovedDate").isNotNull())
    return removed.groupBy("entity", "installation_id", "id").agg(
        F.max("api_removed_date").alias("removed_at"),
        F.min("run_at").alias("first_seen_run"),
        F.max("run_at").alias("last_seen_run"),
    )


# Estimates below this are recomputed exactly, so small counts are never off.
EXACT_BELOW = 128


def approx_distinct_records(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record Ids per entity and tenant, over all fetched pages.

    A HyperLogLog sketch per group (mergeable, fixed size) gives the estimate;
    groups whose estimate is small are recounted exactly.
    """
    recs = page_records(_pages(spark, folder)).select(
        "entity", "installation_id", P.record_field("record", "Id").alias("id")
    )
    approx = recs.groupBy("entity", "installation_id").agg(
        F.approx_count_distinct("id", rsd).alias("approx")
    )
    small = approx.filter(F.col("approx") < EXACT_BELOW).select("entity", "installation_id")
    exact = (
        recs.join(small, ["entity", "installation_id"], "left_semi")
        .groupBy("entity", "installation_id")
        .agg(F.count_distinct("id").alias("exact"))
    )
    joined = approx.join(exact, ["entity", "installation_id"], "left")
    return joined.select(
        "entity", "installation_id", F.coalesce("exact", "approx").cast("double").alias("approx_records")
    )


LIST_TENANTS_SQL = """
SELECT InstallationId AS installation_id, count(*)::BIGINT AS entries, bool_or(coalesce(IsActive, false)) AS is_active
FROM api_tenants WHERE InstallationId IS NOT NULL GROUP BY InstallationId
"""

_GOOD_SQL = """
(status = 200 AND CASE WHEN json_valid(body)
                       THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.value') = 'ARRAY', false)
                       ELSE false END)
"""

QUARANTINED_PAGES_SQL = f"""
SELECT page_id, run_at, entity, installation_id, skip,
       CASE WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' ELSE 'no_value_array' END AS reason
FROM api_pages WHERE status = 200 AND NOT coalesce({_GOOD_SQL}, false)
"""

REST_RETRY_SCAN_SQL = f"""
WITH a AS (SELECT *, coalesce({_GOOD_SQL}, false) AS good,
                  CASE WHEN coalesce({_GOOD_SQL}, false) THEN json_array_length(body, '$.value') END AS n
           FROM api_pages)
SELECT run_at, mode, entity, installation_id, skip, count(*)::INT AS attempts, bool_or(good) AS ok,
       coalesce(arg_max(n, attempt) FILTER (WHERE good), 0)::BIGINT AS records,
       arg_max(status, attempt) AS last_status
FROM a GROUP BY run_at, mode, entity, installation_id, skip
"""

PAGE_FAILURE_REPORT_SQL = f"""
WITH a AS (SELECT *, coalesce({_GOOD_SQL}, false) AS good FROM api_pages),
r AS (SELECT installation_id, count(*) FILTER (WHERE NOT good) AS failed, bool_or(good) AS ok,
             count(*) FILTER (WHERE status = 200 AND NOT good) AS bad
      FROM a GROUP BY run_at, mode, entity, installation_id, skip)
SELECT installation_id, sum(failed)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE failed > 0 AND ok)::BIGINT AS recovered_pages,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS lost_pages, sum(bad)::BIGINT AS bad_bodies
FROM r GROUP BY installation_id
"""

SYNC_RUN_REPORT_SQL = f"""
WITH a AS (SELECT *, coalesce({_GOOD_SQL}, false) AS good,
                  CASE WHEN coalesce({_GOOD_SQL}, false) THEN json_array_length(body, '$.value') END AS n
           FROM api_pages),
r AS (SELECT run_at, mode, bool_or(good) AS ok, coalesce(arg_max(n, attempt) FILTER (WHERE good), 0) AS n
      FROM a GROUP BY run_at, mode, entity, installation_id, skip),
rr AS (SELECT run_at, mode, count(*) FILTER (WHERE NOT ok)::BIGINT AS lost_pages, sum(n)::BIGINT AS records
       FROM r GROUP BY run_at, mode),
p AS (SELECT run_at, mode, count(*)::BIGINT AS requests, coalesce(sum(octet_length(encode(body))), 0)::BIGINT AS body_bytes,
             (epoch_us(max(fetched_at)) - epoch_us(run_at)) / 1e6 AS duration_seconds
      FROM api_pages GROUP BY run_at, mode)
SELECT p.run_at, p.mode, requests, lost_pages, records, body_bytes, duration_seconds
FROM p JOIN rr USING (run_at, mode)
"""

PAGE_COMPLETENESS_SQL = f"""
WITH a AS (SELECT *, coalesce({_GOOD_SQL}, false) AS good,
                  CASE WHEN coalesce({_GOOD_SQL}, false) THEN json_array_length(body, '$.value') END AS n
           FROM api_pages),
r AS (SELECT run_at, mode, entity, installation_id, skip, max(top) AS top, bool_or(good) AS ok,
             coalesce(arg_max(n, attempt) FILTER (WHERE good), 0) AS n
      FROM a GROUP BY run_at, mode, entity, installation_id, skip)
SELECT run_at, mode, entity, installation_id, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE ok)::BIGINT AS good_pages, sum(n)::BIGINT AS records,
       count(*) FILTER (WHERE ok) = count(*)
         AND coalesce(arg_max(n, skip) FILTER (WHERE ok) < arg_max(top, skip) FILTER (WHERE ok), false) AS complete
FROM r GROUP BY run_at, mode, entity, installation_id
"""

_RECORDS_SQL = f"""
(SELECT p.page_id, p.run_at, p.mode, p.entity, p.installation_id, p.skip,
        unnest(p.l) AS rec, generate_subscripts(p.l, 1) - 1 AS position
 FROM (SELECT *, json_extract(body, '$.value')::JSON[] AS l FROM api_pages WHERE coalesce({_GOOD_SQL}, false)) p)
"""

UNWRAPPED_RECORDS_SQL = f"""
SELECT page_id, position::INT AS position, rec->>'Id' AS id FROM {_RECORDS_SQL} r
"""

SOFT_DELETE_FILTER_SQL = f"""
SELECT page_id, entity, installation_id, rec->>'Id' AS id FROM {_RECORDS_SQL} r
WHERE rec->>'APIRemovedDate' IS NULL
"""

REST_FULL_SCAN_SQL = f"""
SELECT page_id, installation_id, rec->>'Id' AS id,
       CAST(rec->>'APICreateDate' AS TIMESTAMP) AS api_create_date,
       CAST(rec->>'APILastChangeDate' AS TIMESTAMP) AS api_last_change_date
FROM {_RECORDS_SQL} r
WHERE entity = 'Invoices' AND mode = 'all' AND rec->>'APIRemovedDate' IS NULL
"""

REST_INCREMENTAL_SCAN_SQL = f"""
SELECT entity, installation_id, rec->>'Id' AS id,
       CAST(rec->>'APICreateDate' AS TIMESTAMP) AS api_create_date,
       CAST(rec->>'APILastChangeDate' AS TIMESTAMP) AS api_last_change_date
FROM {_RECORDS_SQL} r
WHERE mode = 'latest' AND run_at = TIMESTAMP '2024-01-31 00:00:00' AND rec->>'APIRemovedDate' IS NULL
"""

LOOKBACK_FILTER_API_SQL = f"""
SELECT installation_id, rec->>'Id' AS id,
       CAST(rec->>'APICreateDate' AS TIMESTAMP) AS api_create_date,
       CAST(rec->>'APILastChangeDate' AS TIMESTAMP) AS api_last_change_date
FROM {_RECORDS_SQL} r
WHERE entity = 'Invoices' AND mode = 'all' AND run_at = TIMESTAMP '2024-01-20 03:00:00'
  AND (CAST(rec->>'APILastChangeDate' AS TIMESTAMP) >= TIMESTAMP '2024-01-18 03:00:00'
       OR CAST(rec->>'APICreateDate' AS TIMESTAMP) >= TIMESTAMP '2024-01-18 03:00:00')
"""

REMOVED_RECORDS_SQL = f"""
SELECT entity, installation_id, rec->>'Id' AS id, max(CAST(rec->>'APIRemovedDate' AS TIMESTAMP)) AS removed_at,
       min(run_at) AS first_seen_run, max(run_at) AS last_seen_run
FROM {_RECORDS_SQL} r WHERE rec->>'APIRemovedDate' IS NOT NULL
GROUP BY entity, installation_id, rec->>'Id'
"""

ORDERED_PAGE_SQL = f"""
SELECT position, id, api_create_date FROM (
  SELECT (row_number() OVER (ORDER BY api_create_date NULLS LAST, id) - 1)::BIGINT AS position, id, api_create_date
  FROM (SELECT rec->>'Id' AS id, min(CAST(rec->>'APICreateDate' AS TIMESTAMP)) AS api_create_date
        FROM {_RECORDS_SQL} r
        WHERE entity = 'Invoices' AND mode = 'all' AND installation_id = '{LARGE_TENANT}'
          AND rec->>'APIRemovedDate' IS NULL
        GROUP BY rec->>'Id') d) x
WHERE position BETWEEN 1000 AND 1999
"""

TENANT_FANOUT_SCAN_SQL = f"""
WITH t AS (SELECT DISTINCT InstallationId AS installation_id FROM api_tenants WHERE InstallationId IS NOT NULL),
pairs AS (SELECT installation_id, unnest(['Invoices', 'Patients', 'Codes']) AS entity FROM t),
run AS (SELECT * FROM api_pages WHERE mode = 'latest' AND run_at = TIMESTAMP '2024-01-31 00:00:00'),
req AS (SELECT installation_id, entity, skip, bool_or(coalesce({_GOOD_SQL}, false)) AS ok FROM run
        GROUP BY installation_id, entity, skip),
rec AS (SELECT installation_id, entity, count(*) AS records FROM {_RECORDS_SQL} r
        WHERE mode = 'latest' AND run_at = TIMESTAMP '2024-01-31 00:00:00' AND rec->>'APIRemovedDate' IS NULL
        GROUP BY installation_id, entity)
SELECT p.installation_id, p.entity, coalesce(rec.records, 0)::BIGINT AS records,
       (SELECT count(*) FROM req WHERE req.installation_id = p.installation_id AND req.entity = p.entity)::BIGINT AS pages,
       (SELECT count(*) FROM req WHERE req.installation_id = p.installation_id AND req.entity = p.entity
                                   AND NOT req.ok)::BIGINT AS lost_pages
FROM pairs p LEFT JOIN rec USING (installation_id, entity)
"""

TENANT_FRESHNESS_SQL = f"""
WITH t AS (SELECT DISTINCT InstallationId AS installation_id FROM api_tenants WHERE InstallationId IS NOT NULL),
pairs AS (SELECT installation_id, unnest(['Invoices', 'Patients', 'Codes']) AS entity FROM t),
req AS (SELECT installation_id, entity, run_at, mode, skip, bool_or(coalesce({_GOOD_SQL}, false)) AS ok
        FROM api_pages GROUP BY ALL),
runs AS (SELECT installation_id, entity, run_at, bool_and(ok) AS clean FROM req GROUP BY installation_id, entity, run_at, mode),
clean AS (SELECT installation_id, entity, max(run_at) FILTER (WHERE clean) AS last_clean_run FROM runs GROUP BY ALL),
newest AS (SELECT installation_id, entity,
                  greatest(max(CAST(rec->>'APILastChangeDate' AS TIMESTAMP)), max(CAST(rec->>'APICreateDate' AS TIMESTAMP)))
                    AS newest_record
           FROM {_RECORDS_SQL} r GROUP BY ALL),
cnt AS (SELECT installation_id, entity, count(*) AS requests FROM api_pages GROUP BY ALL)
SELECT p.installation_id, p.entity, clean.last_clean_run, newest.newest_record,
       coalesce(cnt.requests, 0)::BIGINT AS requests
FROM pairs p LEFT JOIN clean USING (installation_id, entity) LEFT JOIN newest USING (installation_id, entity)
LEFT JOIN cnt USING (installation_id, entity)
"""


def drop_metadata_columns(spark: SparkSession, folder: str, entity: str = "Codes") -> DataFrame:
    """Every field of an entity's records except the transport field ``odata.etag``.

    The staged records' common schema is gathered while they are written, so
    every field of every page becomes a column; documented fields come
    first in the API's order.  Dates stay text.
    """
    pages = _pages(spark, folder).filter(F.col("entity") == entity)
    staging = Staging(spark, new_run_folder(spark, "drop_metadata_columns") + "/staging")
    stage_records(staging, page_records(pages, page_columns=("page_id", "installation_id")))
    records = order_and_type(read_staged_records(spark, staging), LAYOUTS.get(entity))
    return drop_metadata(records.drop(PAGE_TENANT), [ETAG_FIELD])


def _json_kind_counts(batches):
    """How many records of a batch hold each flattened field with each kind; objects recurse, nulls are skipped."""
    import json
    from collections import Counter

    import pandas as pd

    def walk(prefix, obj, out):
        for key, value in obj.items():
            name = f"{prefix}.{key}" if prefix else key
            if value is None:
                continue
            if isinstance(value, dict):
                walk(name, value, out)
            elif isinstance(value, bool):
                out.append((name, "boolean"))
            elif isinstance(value, (int, float)):
                out.append((name, "number"))
            elif isinstance(value, str):
                out.append((name, "string"))
            elif isinstance(value, list):
                out.append((name, "array"))

    for pdf in batches:
        counts = Counter()
        for entity, run_at, text in zip(pdf["entity"], pdf["run_at"], pdf["record"]):
            record = json.loads(text) if text else None
            if isinstance(record, dict):
                pairs: list = []
                walk("", record, pairs)
                counts.update((entity, run_at, field, kind) for field, kind in pairs)
        found = pd.DataFrame(list(counts), columns=["entity", "run_at", "field", "kind"])
        yield found.astype({"run_at": "datetime64[us]"}).assign(n=list(counts.values()))


def infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, the flattened fields records carry, their JSON kinds, counts and first run.

    Pages are cut into records JVM-side, so Python workers hold a batch of
    records, never of whole pages.  Each batch is walked once and comes back
    as counts, which Spark adds up.
    """
    records = page_records(_pages(spark, folder), page_columns=("entity", "run_at"))
    texts = records.select("entity", "run_at", F.to_json("record").alias("record"))
    kinds = texts.mapInPandas(_json_kind_counts, "entity string, run_at timestamp_ntz, field string, kind string, n bigint")
    per_kind = kinds.groupBy("entity", "field", "kind").agg(F.sum("n").alias("n"), F.min("run_at").alias("first"))
    return per_kind.groupBy("entity", "field").agg(
        F.array_sort(F.collect_list("kind")).alias("kinds"),
        F.sum("n").cast("bigint").alias("records"),
        F.min("first").alias("first_seen"),
    )


DROP_METADATA_COLUMNS_SQL = f"""
SELECT rec->>'InstallationId' AS InstallationId, rec->>'Id' AS Id, rec->>'APICreateDate' AS APICreateDate,
       rec->>'APILastChangeDate' AS APILastChangeDate, rec->>'APIRemovedDate' AS APIRemovedDate,
       rec->>'Code' AS Code, rec->>'Description' AS Description, CAST(rec->>'Price' AS DOUBLE) AS Price,
       CAST(rec->>'Active' AS BOOLEAN) AS Active
FROM {_RECORDS_SQL} r WHERE entity = 'Codes'
"""

INFER_RECORD_SCHEMA_SQL = f"""
WITH recs AS (SELECT entity, run_at, rec FROM {_RECORDS_SQL} r),
paths AS (SELECT r.entity, r.run_at, j.fullkey, j.type FROM recs r, json_tree(r.rec) j),
leaves AS (SELECT entity, run_at, replace(substr(fullkey, 3), '"', '') AS field,
                  CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                            ELSE 'number' END AS kind
           FROM paths
           WHERE fullkey <> '$' AND type NOT IN ('OBJECT', 'NULL') AND fullkey NOT LIKE '%[%')
SELECT entity, field, list_sort(list(DISTINCT kind)) AS kinds, count(*)::BIGINT AS records, min(run_at) AS first_seen
FROM leaves GROUP BY entity, field
"""
