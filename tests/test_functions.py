"""Column functions on hand-built rows: type labels, JSON pages, the lookback boundary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.predicates import changed_since
from tidemark.functions.types import catalog_spark_type, type_label
from tidemark.operators.normalize import flatten
from tidemark.operators.pages import page_records

# (data_type, udt_name, declared length, expected label)
TYPE_CASES = [
    ("ARRAY", "_int4", None, "ARRAY"),
    ("integer", "int4", None, "INTEGER"),
    ("bigint", "int8", None, "INTEGER"),
    ("interval", "interval", None, "INTEGER"),
    ("character varying", "varchar", 255, "VARCHAR (255)"),
    ("character varying", "varchar", None, "VARCHAR (10000)"),
    ("character", "bpchar", 2, "VARCHAR (10000)"),
    ("text", "text", None, "VARCHAR (10000)"),
    ("USER-DEFINED", "claim_status", None, "VARCHAR (10000)"),
    ("boolean", "bool", None, "BOOLEAN"),
    ("timestamp without time zone", "timestamp", None, "TIMESTAMP"),
    ("timestamp with time zone", "timestamptz", None, "VARCHAR (10000)"),
    ("double precision", "float8", None, "FLOAT"),
    ("numeric", "numeric", None, "VARCHAR (10000)"),
    ("date", "date", None, "VARCHAR (10000)"),
    ("jsonb", "jsonb", None, "VARCHAR (10000)"),
]


def test_type_labels_follow_the_ordered_rules(spark):
    df = spark.createDataFrame(
        [c[:3] for c in TYPE_CASES], "data_type string, udt_name string, character_maximum_length int"
    )
    out = df.select(type_label().alias("label"), catalog_spark_type().alias("t")).collect()
    assert [r["label"] for r in out] == [c[3] for c in TYPE_CASES]
    assert out[0]["t"] == "ARRAY<BIGINT>" and out[4]["t"] == "VARCHAR(255)" and out[10]["t"] == "TIMESTAMP_NTZ"


# Made-up response bodies for the test, including a non-JSON body and an error object.
PAGES = [
    '{"odata.metadata": "m", "value": [{"odata.etag": "e", "Id": "1", "Owner": {"Address": {"Zip": "111"}}, '
    '"Tags": [1, 2]}, {"odata.etag": "f", "Id": "2", "Tags": []}]}',
    '{"odata.metadata": "m", "value": [{"odata.etag": "g", "Id": "3", "Extra": true}]}',
    '{"odata.metadata": "m", "value": []}',
    "<html>",
    '{"error": 1}',
]


def test_lookback_boundary(spark):
    cutoff = dt.datetime(2024, 1, 29)
    old = dt.datetime(2023, 12, 1)
    cases = [
        (old, cutoff, True),
        (old, cutoff - dt.timedelta(microseconds=1), False),
        (dt.datetime(2024, 1, 30), None, True),
        (old, None, False),
        (None, None, False),
        (old, dt.datetime(2024, 2, 5), True),
    ]
    df = spark.createDataFrame([c[:2] for c in cases], "inserted_at timestamp_ntz, updated_at timestamp_ntz")
    kept = df.select(F.coalesce(changed_since(["inserted_at", "updated_at"], cutoff), F.lit(False))).collect()
    assert [r[0] for r in kept] == [c[2] for c in cases]


def test_strict_unwrap_raises_on_each_bad_body(spark):
    import pytest

    good = spark.createDataFrame([(0, "t", 200, PAGES[0]), (2, "t", 200, PAGES[2])],
                                 "page_id bigint, installation_id string, status int, body string")
    assert page_records(good, page_columns=("page_id",), strict=True).count() == 2
    for body in PAGES[3:]:
        pages = spark.createDataFrame([(9, "t", 200, body)], "page_id bigint, installation_id string, status int, body string")
        with pytest.raises(Exception, match="without a record array"):
            page_records(pages, page_columns=("page_id",), strict=True).collect()
