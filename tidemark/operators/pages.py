"""Operators over API page responses: good pages, records, retries, quarantine.

A landed page response is one row: (page_id, run_at, mode, entity,
installation_id, skip, top, attempt, status, fetched_at, body), the shape the
REST reader emits.  A request is identified by (run_at, mode, entity,
installation_id, skip) and may have several attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import pages as P

REQUEST_KEYS = ["run_at", "mode", "entity", "installation_id", "skip"]
LISTING_KEYS = ["run_at", "mode", "entity", "installation_id"]


def annotate(pages: DataFrame) -> DataFrame:
    """Add ``records`` (ARRAY<VARIANT>, null unless good), ``good`` and ``bad_reason``.

    Each 200 body is parsed once; other statuses are not parsed at all.
    ``bad_reason`` is not_json or no_value_array for a 200 page without a
    record array, and null otherwise.  Sets the session to read objects that
    repeat a member name.
    """
    pages.sparkSession.conf.set(P.REPEATED_NAMES, "true")
    ok = F.col("status") == 200
    parsed = pages.withColumn("__parsed", F.when(ok, P.parsed_body("body"))).withColumn("__large", F.when(ok, P.large_body("body")))
    small = F.try_variant_get(F.col("__parsed"), P.field_path(P.RECORD_ARRAY_FIELD), "array<variant>")
    # A single record beyond the limit fails here rather than going missing.
    arr = F.when(F.col("__large").isNull(), small).otherwise(F.transform(F.col("__large").getField(P.RECORD_ARRAY_FIELD), F.parse_json))
    annotated = parsed.withColumn("records", arr)
    return annotated.select(
        *[c for c in pages.columns],
        "records",
        F.coalesce(F.col("records").isNotNull(), F.lit(False)).alias("good"),
        F.when(~F.col("status").eqNullSafe(200), F.lit(None).cast("string"))
        .when(F.col("__parsed").isNull() & (F.col("__large").isNull() | F.col("__large.bad").isNotNull()), F.lit(P.NOT_JSON))
        .when(F.col("records").isNull(), F.lit(P.NO_VALUE_ARRAY))
        .alias("bad_reason"),
    )


def good_pages(pages: DataFrame) -> DataFrame:
    """Annotated pages that are good (status 200 with a record array)."""
    return annotate(pages).filter(F.col("good"))


def page_records(
    pages: DataFrame,
    page_columns=("page_id", "run_at", "mode", "entity", "installation_id"),
    strict: bool = False,
) -> DataFrame:
    """One row per record of a good page: the page columns, ``position`` and ``record``.

    An empty array yields no rows and is not an error; a malformed page yields
    none either (see :func:`quarantine`), unless ``strict``: then a 200
    response without a record array fails the job, naming the reason.
    """
    # An outer explode, filtered on its output: Catalyst cannot push that
    # filter below the projection, so each body is parsed exactly once (an
    # inner explode would add an inferred filter that parses it again).
    annotated = annotate(pages)
    if strict:
        failure = F.raise_error(F.concat(F.lit("API response without a record array: "), F.col("bad_reason")))
        annotated = annotated.withColumn(
            "records", F.when(F.col("bad_reason").isNotNull(), failure.cast("array<variant>")).otherwise(F.col("records"))
        )
    exploded = annotated.select(
        *[F.col(c) for c in page_columns],
        F.posexplode_outer("records").alias("position", "record"),
    )
    return exploded.filter(F.col("position").isNotNull())


def record_columns(records: DataFrame) -> DataFrame:
    """Common record members read out of ``record``: Id and the three API dates."""
    r = F.col("record")
    return records.select(
        "*",
        P.record_field(r, "Id").alias("id"),
        P.iso_timestamp(r, "APICreateDate").alias("api_create_date"),
        P.iso_timestamp(r, "APILastChangeDate").alias("api_last_change_date"),
        P.iso_timestamp(r, "APIRemovedDate").alias("api_removed_date"),
    )


def live_records(records: DataFrame) -> DataFrame:
    """Records whose APIRemovedDate is null or absent."""
    return records.filter(P.record_field("record", "APIRemovedDate").isNull())


def quarantine(pages: DataFrame) -> DataFrame:
    """Status-200 responses that carry no record array, with the reason.

    Selected through an outer explode filtered on its output, so each body is
    parsed once (see :func:`page_records`).
    """
    a = annotate(pages)
    flagged = a.select(
        *[F.col(c) for c in pages.columns],
        F.explode_outer(F.when(F.col("bad_reason").isNotNull(), F.array("bad_reason"))).alias("bad_reason"),
    )
    return flagged.filter(F.col("bad_reason").isNotNull())


def lost_pages(pages: DataFrame) -> DataFrame:
    """Requests that never got a 200 response: their last attempt, with its error or status as ``reason``.

    Bodies are not read.
    """
    error = [F.col("error")] if "error" in pages.columns else []
    reason = F.coalesce(*error, F.concat(F.lit("status "), F.col("status")), F.lit("no response"))
    last = F.max_by(F.struct("page_id", reason.alias("reason")), "attempt").alias("last")
    requests = pages.groupBy(*REQUEST_KEYS).agg(F.max(F.col("status").eqNullSafe(200)).alias("answered"), last)
    return requests.where("not answered").select("last.page_id", *REQUEST_KEYS, "last.reason")


def resolve_requests(pages: DataFrame, *more: Column) -> DataFrame:
    """Resolve each request over its retry attempts.

    One row per request: attempts, ok (some attempt good), records (array
    length of the good attempt with the highest attempt number, else 0),
    last_status (status of the highest attempt) and ``more`` aggregates over
    the request's attempts, taken in the same pass.  A request never holds more
    than the retry limit of attempts, so the group stays small.
    """
    a = annotate(pages)
    good_attempt = F.when(F.col("good"), F.col("attempt"))
    return a.groupBy(*REQUEST_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max("good").alias("ok"),
        F.coalesce(
            F.max_by(F.when(F.col("good"), F.size("records")), good_attempt), F.lit(0)
        ).cast("bigint").alias("records"),
        F.max_by("status", "attempt").alias("last_status"),
        *more,
    )
