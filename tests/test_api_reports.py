"""API page reports and scans against their reference SQL, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tidemark.plans import api

CASES = [
    (api.list_tenants, api.LIST_TENANTS_SQL),
    (api.quarantined_pages, api.QUARANTINED_PAGES_SQL),
    (api.rest_retry_scan, api.REST_RETRY_SCAN_SQL),
    (api.page_failure_report, api.PAGE_FAILURE_REPORT_SQL),
    (api.sync_run_report, api.SYNC_RUN_REPORT_SQL),
    (api.page_completeness, api.PAGE_COMPLETENESS_SQL),
    (api.unwrapped_records, api.UNWRAPPED_RECORDS_SQL),
    (api.soft_delete_filter, api.SOFT_DELETE_FILTER_SQL),
    (api.rest_full_scan, api.REST_FULL_SCAN_SQL),
    (api.rest_incremental_scan, api.REST_INCREMENTAL_SCAN_SQL),
    (api.lookback_filter_api, api.LOOKBACK_FILTER_API_SQL),
    (api.removed_records, api.REMOVED_RECORDS_SQL),
    (api.ordered_page, api.ORDERED_PAGE_SQL),
    (api.tenant_fanout_scan, api.TENANT_FANOUT_SCAN_SQL),
    (api.tenant_freshness, api.TENANT_FRESHNESS_SQL),
    (api.infer_record_schema, api.INFER_RECORD_SCHEMA_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_matches_sql(fn(spark, folder), folder, sql)
