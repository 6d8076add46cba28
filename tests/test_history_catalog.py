"""Version-history, catalog and target reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tidemark.plans import catalog, history, targets

CASES = [
    (history.history_validity_ranges, history.HISTORY_VALIDITY_RANGES_SQL),
    (history.version_diffs, history.VERSION_DIFFS_SQL),
    (history.version_counts, history.VERSION_COUNTS_SQL),
    (catalog.map_source_types, catalog.MAP_SOURCE_TYPES_SQL),
    (catalog.target_schema_from_catalog, catalog.TARGET_SCHEMA_FROM_CATALOG_SQL),
    (catalog.catalog_type_conflicts, catalog.CATALOG_TYPE_CONFLICTS_SQL),
    (catalog.retype_columns, catalog.RETYPE_COLUMNS_SQL),
    (targets.high_water_marks, targets.HIGH_WATER_MARKS_SQL),
    (targets.schema_drift_report, targets.SCHEMA_DRIFT_REPORT_SQL),
    (targets.next_extract_cutoffs, targets.NEXT_EXTRACT_CUTOFFS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    assert_matches_sql(fn(spark, folder), folder, sql)


def test_schema_drift_report(spark, sf001):
    rows = {tuple(r) for r in targets.schema_drift_report(spark, sf001).collect()}
    assert ("pets", "WEIGHT_KG", "double", None) in rows
    assert ("pets", "TAGS", "array<string>", None) in rows
    assert ("pets", "BIRTH_DATE", "date", "string") in rows
    assert ("promo_claims", "CHANNEL", "string", None) in rows
    assert len(rows) == 4
