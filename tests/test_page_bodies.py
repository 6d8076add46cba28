"""Which response bodies count as JSON, and which hold records.  The bodies are made up for the test."""

from __future__ import annotations

import pytest

from tidemark.operators.pages import annotate


@pytest.mark.parametrize(
    ("body", "records", "reason"),
    [
        ('{"value": [{"a": 1}]}', 1, None),
        (' \n{"value": []}\n', 0, None),
        ('{"value": [], "value": [{"a": 1, "a": 2}]}', 1, None),
        ('{"value": 3}', None, "no_value_array"),
        ("[1]", None, "no_value_array"),
        ('{"value": [1', None, "not_json"),
        ('{"value": []} done', None, "not_json"),
        ('{"value": []}]', None, "not_json"),
        ('{"value": []}, {}', None, "not_json"),
        ('{"value": []} {"value": []}', None, "not_json"),
        ("", None, "not_json"),
        (None, None, "not_json"),
    ],
)
def test_bodies(spark, body, records, reason):
    row = annotate(spark.createDataFrame([(200, body)], "status int, body string")).selectExpr("size(records) n", "good", "bad_reason").first()
    assert (row["n"] if row["good"] else None, row["bad_reason"]) == (records, reason)
