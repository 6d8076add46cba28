"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from tidemark.operators.latest import keep_latest
from tidemark.operators.merge import append_versions
from tidemark.operators.pages import page_records
from tidemark.plans import pets
from tidemark.sources.landed import read_landed


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_lookback_reaches_the_scan(spark, sf001):
    plan = _plan(pets.pets_extract(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [Or(" in scan and "inserted_at" in scan and "updated_at" in scan


def test_small_batch_merge_broadcasts_and_prunes_the_target(spark, sf001):
    batch = pets.pets_extract(spark, sf001)
    target = read_landed(spark, sf001, "wh_pets")
    plan = _plan(append_versions(target, batch, ["ID"], "UPDATED_AT", batch_rows=1000))
    assert "LeftAnti, BuildRight" in plan and "LeftSemi, BuildRight" in plan
    target_scans = [line for line in plan.splitlines() if "wh_pets.parquet" in line]
    assert target_scans and all("ReadSchema: struct<ID:bigint,UPDATED_AT:timestamp_ntz>" in s for s in target_scans)


def test_keep_latest_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(keep_latest(read_landed(spark, sf001, "wh_pets"), ["ID"], "UPDATED_AT"))
    assert plan.index("Exchange hashpartitioning(ID") < plan.index("partial_max(")


def test_each_page_body_is_parsed_once(spark, sf001):
    plan = _plan(page_records(read_landed(spark, sf001, "api_pages")))
    assert plan.count("parseJson(concat([, body") == 1
