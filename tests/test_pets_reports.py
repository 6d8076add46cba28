"""Pets reports and merge steps against their reference SQL, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_matches_sql
from tidemark.plans import pets

CASES = [
    (pets.lookback_filter_runs, pets.LOOKBACK_FILTER_RUNS_SQL),
    (pets.late_arrivals, pets.LATE_ARRIVALS_SQL),
    (pets.clock_skew_rows, pets.CLOCK_SKEW_ROWS_SQL),
    (pets.dedupe_staged_batch, pets.DEDUPE_STAGED_BATCH_SQL),
    (pets.in_batch_duplicate_keys, pets.IN_BATCH_DUPLICATE_KEYS_SQL),
    (pets.batch_volume_by_run, pets.BATCH_VOLUME_BY_RUN_SQL),
    (pets.null_key_rows, pets.NULL_KEY_ROWS_SQL),
    (pets.keep_latest_drop_ties, pets.KEEP_LATEST_DROP_TIES_SQL),
    (pets.delete_matching_rows, pets.DELETE_MATCHING_ROWS_SQL),
    (pets.merge_new_versions, pets.MERGE_NEW_VERSIONS_SQL),
    (pets.merge_new_versions_literal, pets.MERGE_NEW_VERSIONS_LITERAL_SQL),
    (pets.merge_drift_keys, pets.MERGE_DRIFT_KEYS_SQL),
    (pets.align_to_target, pets.ALIGN_TO_TARGET_SQL),
    (pets.uppercase_columns, pets.UPPERCASE_COLUMNS_SQL),
    (pets.pooled_pets, pets.POOLED_PETS_SQL),
    (pets.timestamps_to_strings, pets.TIMESTAMPS_TO_STRINGS_SQL),
    (pets.missed_changes, pets.MISSED_CHANGES_SQL),
    (pets.reconcile_target, pets.RECONCILE_TARGET_SQL),
    (pets.source_deletes_pending, pets.SOURCE_DELETES_PENDING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, fn, sql):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_matches_sql(fn(spark, folder), folder, sql)
