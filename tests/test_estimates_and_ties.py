"""Queries without a single fixed answer: estimates within their bounds, ties resolved validly."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tidemark.operators.pages import page_records
from tidemark.plans import api, history, pets
from tidemark.sources.landed import read_landed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    recs = page_records(read_landed(spark, folder, "api_pages")).select(
        "entity", "installation_id", F.try_variant_get("record", '$["Id"]', "string").alias("id")
    )
    exact = {(r[0], r[1]): r[2] for r in recs.groupBy("entity", "installation_id").agg(F.count_distinct("id")).collect()}
    got = {(r[0], r[1]): r[2] for r in api.approx_distinct_records(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_change_lag_quantiles_within_rank_error(spark, sf001):
    batches = read_landed(spark, sf001, "pet_batches").collect()
    lags: dict = {}
    for r in batches:
        stamp = r["updated_at"] or r["inserted_at"]
        if stamp is not None:
            lags.setdefault(r["run_at"], []).append((r["run_at"] - stamp).total_seconds() / 3600)
    for row in pets.change_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[row["run_at"]])
        n = len(values)
        for q, got in ((0.5, row["p50_hours"]), (0.9, row["p90_hours"]), (0.99, row["p99_hours"])):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo - 1e-9 <= got <= hi + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_compact_and_as_of_pick_latest_rows(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = [r.asDict() for r in read_landed(spark, folder, "wh_invoices").collect()]
    keyed = [r for r in rows if r["INSTALLATIONID"] is not None and r["ID"] is not None]
    groups: dict = {}
    for r in keyed:
        groups.setdefault((r["INSTALLATIONID"], r["ID"]), []).append(r)
    compact = [r.asDict() for r in history.compact_version_history(spark, folder).collect()]
    assert len(compact) == len(groups) == len({(r["INSTALLATIONID"], r["ID"]) for r in compact})
    for r in compact:
        versions = groups[(r["INSTALLATIONID"], r["ID"])]
        dated = [v["APILASTCHANGEDATE"] for v in versions if v["APILASTCHANGEDATE"] is not None]
        assert r["APILASTCHANGEDATE"] == (max(dated) if dated else None)
        assert r in versions
    instant = history.schedule.HISTORY_INSTANT
    as_of = {(r["INSTALLATIONID"], r["ID"]): r for r in history.history_as_of(spark, folder).collect()}
    for key, versions in groups.items():
        started = [v for v in versions if (v["APILASTCHANGEDATE"] or v["APICREATEDATE"]) is not None
                   and (v["APILASTCHANGEDATE"] or v["APICREATEDATE"]) <= instant]
        if not started:
            assert key not in as_of
            continue
        best = max(v["APILASTCHANGEDATE"] or v["APICREATEDATE"] for v in started)
        got = as_of[key]
        assert (got["APILASTCHANGEDATE"] or got["APICREATEDATE"]) == best


def _walk(prefix, obj, out):
    for key, value in obj.items():
        name = f"{prefix}.{key}" if prefix else key
        if value is None:
            continue
        if isinstance(value, dict):
            _walk(name, value, out)
        elif isinstance(value, bool):
            out.append((name, "boolean"))
        elif isinstance(value, (int, float)):
            out.append((name, "number"))
        elif isinstance(value, str):
            out.append((name, "string"))
        else:
            out.append((name, "array"))


def test_infer_record_schema_matches_python_walk(spark, data_root):
    folder = os.path.join(data_root, "odd")
    expected: dict = {}
    for r in read_landed(spark, folder, "api_pages").collect():
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("value"), list):
            continue
        for record in body["value"]:
            pairs: list = []
            _walk("", record, pairs)
            for field, kind in pairs:
                e = expected.setdefault((r["entity"], field), [set(), 0, r["run_at"]])
                e[0].add(kind)
                e[1] += 1
                e[2] = min(e[2], r["run_at"])
    got = {(r["entity"], r["field"]): [set(r["kinds"]), r["records"], r["first_seen"]]
           for r in api.infer_record_schema(spark, folder).collect()}
    assert got == expected


def test_infer_record_schema_hands_records_not_pages_to_python(spark, tmp_path):
    """The responses are made up for the test."""
    run = dt.datetime(2024, 1, 1)
    bodies = ['{"value": [{"a": 1, "b": {"c": "x"}}, null, "{\\"a\\": 1}", {"a": "1", "d": [null], "e": null}]}', '{"value": [{"a": 2.5}]}', '{"value": [{"a": 1}']
    pages = [(i, run + dt.timedelta(days=i), "latest", "Codes", "t", 0, 100, 1, 200, body) for i, body in enumerate(bodies)]
    schema = "page_id long, run_at timestamp_ntz, mode string, entity string, installation_id string, skip long, top int, attempt int, status int, body string"
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/api_pages.parquet")
    found = api.infer_record_schema(spark, str(tmp_path))
    assert sorted((r.field, r.kinds, r.records, r.first_seen) for r in found.collect()) == [
        ("a", ["number", "string"], 3, run), ("b.c", ["string"], 1, run), ("d", ["array"], 1, run)
    ]
    given = re.search(r"MapInPandas .*", found._jdf.queryExecution().optimizedPlan().toString())[0]
    assert "record#" in given and "body#" not in given


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_version_rank_numbers_newest_first(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = pets.version_rank(spark, folder).collect()
    source = read_landed(spark, folder, "wh_pets").count()
    assert len(rows) == source
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["ID"], []).append((r["RANK_IN_KEY"], r["UPDATED_AT"]))
    for ranked in groups.values():
        ranked.sort()
        assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
        stamps = [u for _, u in ranked]
        dated = [u for u in stamps if u is not None]
        assert dated == sorted(dated, reverse=True)
        assert stamps == dated + [None] * (len(stamps) - len(dated))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_deterministic_tie_picks_match_sql(spark, data_root, scale):
    from tests.compare import assert_matches_sql

    folder = os.path.join(data_root, scale)
    assert_matches_sql(pets.version_rank(spark, folder), folder, pets.VERSION_RANK_SQL)
    assert_matches_sql(pets.keep_latest_rows(spark, folder), folder, pets.KEEP_LATEST_ROWS_SQL)
    assert_matches_sql(history.history_as_of(spark, folder), folder, history.HISTORY_AS_OF_SQL)
    assert_matches_sql(history.compact_version_history(spark, folder), folder, history.COMPACT_VERSION_HISTORY_SQL)
