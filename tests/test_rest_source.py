"""The REST data source: paging until a short page, retries, and error handling."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tidemark.operators.pages import page_records
from tidemark.sources.rest import odata_filter, page_length, read_api

HEALTHY = ["empty", "short", "exact", "flaky", "dropped"]


def _read(spark, tenants, on_error="fail", **kwargs):
    return read_api(
        spark,
        f"https://api-{uuid.uuid4().hex[:8]}.test.invalid/v2",
        "Invoices",
        tenants=tenants,
        page_size=2,
        on_error=on_error,
        transport="tests.fake_api:transport",
        sleep="tests.fake_api:no_sleep",
        **kwargs,
    )


def _summary(pages):
    # Fetch once: the made-up API counts requests, so every action must see the same responses.
    pages = pages.sparkSession.createDataFrame(pages.collect(), pages.schema)
    recs = page_records(pages.filter(F.col("error").isNull()), page_columns=("installation_id",))
    rows = {r["installation_id"]: r["n"] for r in recs.groupBy("installation_id").agg(F.count("*").alias("n")).collect()}
    requests = {
        r["installation_id"]: r["requests"]
        for r in pages.groupBy("installation_id").agg(F.count("*").alias("requests")).collect()
    }
    lost = pages.groupBy("installation_id", "skip").agg(F.min(F.col("error").isNotNull()).alias("lost")).filter("lost")
    errors = {r["installation_id"] for r in lost.collect()}
    return rows, requests, errors


def test_one_partition_per_tenant(spark):
    assert _read(spark, HEALTHY).rdd.getNumPartitions() == len(HEALTHY)


def test_healthy_and_recovering_tenants(spark):
    rows, requests, errors = _summary(_read(spark, HEALTHY))
    assert rows == {"short": 3, "exact": 4, "flaky": 3, "dropped": 3}
    assert requests == {"empty": 1, "short": 2, "exact": 3, "flaky": 4, "dropped": 3}
    assert errors == set()


def test_failing_tenant_raises_by_default(spark):
    with pytest.raises(Exception, match="failed 7 times"):
        _read(spark, ["down"]).collect()


def test_skip_mode_reports_error_rows(spark):
    rows, requests, errors = _summary(_read(spark, ["down", "partial", "short", "gap", "broken"], on_error="skip"))
    # After lost pages, however many, the listing goes on as long as the API answers any later page.
    assert rows == {"partial": 2, "short": 3, "gap": 2 + 3, "broken": 2 + 1}
    # An answer without a record array is final.
    assert requests == {"down": 7, "partial": 1 + 7, "short": 2, "gap": 1 + 5 * 7 + 2, "broken": 3}
    assert errors == {"down", "partial", "gap", "broken"}


def test_requested_pages_alone_are_read(spark):
    pages = _read(spark, None, requests='[["large", 2, 2], ["short", 0, 1], ["exact", 4, 3]]').select("installation_id", "skip").collect()
    assert sorted(map(tuple, pages)) == [("exact", 4), ("large", 2), ("large", 4), ("short", 0)]


def test_tenant_list_is_requested_with_the_login(monkeypatch):
    """The login is made up for the test."""
    from tidemark.sources import rest

    seen = {}
    monkeypatch.setenv("MADE_UP_USER", "u")
    monkeypatch.setenv("MADE_UP_PASSWORD", "p")
    monkeypatch.setattr(rest, "resolve_transport", lambda name: lambda url, headers, timeout: seen.update(headers) or (200, "[]"))
    assert rest.list_tenants({"tenants_url": "u", "user_env": "MADE_UP_USER", "password_env": "MADE_UP_PASSWORD"}) == []
    assert seen["Authorization"] == "Basic dTpw"


def test_filter_and_page_length():
    assert odata_filter("all", None) == "APIRemovedDate eq null"
    assert "APICreateDate ge datetime'2024-01-29T00:00:00.000000'" in odata_filter("latest", "2024-01-29T00:00:00.000000")
    assert page_length('{"value": []}') == 0
    assert page_length('{"error": 1}') is None
    assert page_length("<html>") is None


def test_large_tenant_split_by_creation_date(spark):
    whole = _read(spark, ["large", "short"])
    split = _read(spark, ["large", "short"], split_tenants=["large"],
                  created_boundaries=["2024-01-03T00:00:00.000", "2024-01-06T00:00:00.000"])
    assert split.rdd.getNumPartitions() == 4
    def ids(df):
        recs = page_records(df, page_columns=("installation_id",)).select(
            "installation_id", F.try_variant_get("record", '$["Id"]', "string").alias("id"))
        return sorted((r["installation_id"], r["id"]) for r in recs.collect())

    assert ids(split) == ids(whole) and len(ids(whole)) == 12


def test_records_do_not_depend_on_page_size(spark):
    def ids(size):
        pages = read_api(spark, f"https://api-{uuid.uuid4().hex[:8]}.test.invalid/v2", "Invoices",
                         tenants=["short", "exact", "large", "empty"], page_size=size,
                         transport="tests.fake_api:transport", sleep="tests.fake_api:no_sleep")
        recs = page_records(pages, page_columns=("installation_id",)).select(
            "installation_id", F.try_variant_get("record", '$["Id"]', "string").alias("id"))
        return sorted((r[0], r[1]) for r in recs.collect())

    assert ids(1) == ids(3) == ids(50)
