"""Operators on small hand-built rows, including the odd cases (nulls, ties, repeats)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.latest import drop_superseded_literal, keep_latest, rank_versions
from tidemark.operators.merge import append_versions, delete_matching, insert_missing, replace_matching
from tidemark.operators.normalize import drop_metadata, flatten, upper_names
from tidemark.operators.schema import align

ROWS = "ID bigint, UPDATED_AT bigint, P string"


def _p(df):
    return sorted(r["P"] for r in df.collect())


def test_merges_on_keys(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")], ROWS)
    batch = spark.createDataFrame([(1, 10, "x"), (2, 21, "y"), (3, None, "c"), (4, 40, "z"), (4, 40, "z")], ROWS)
    assert _p(insert_missing(target, batch, ["ID"])) == ["z", "z"]
    assert _p(append_versions(target, batch, ["ID"], "UPDATED_AT")) == ["y", "z", "z"]
    assert _p(append_versions(target, batch, ["ID"], "UPDATED_AT", null_safe=False)) == ["c", "y", "z", "z"]
    # The broadcast plan for small batches gives the same rows.
    assert _p(append_versions(target, batch, ["ID"], "UPDATED_AT", batch_rows=5)) == ["y", "z", "z"]
    assert _p(append_versions(target, batch, ["ID"], "UPDATED_AT", null_safe=False, batch_rows=5)) == [
        "c", "y", "z", "z"]


KEEP = [(1, 1, "a"), (1, 2, "b"), (2, 5, "c"), (2, 5, "d"), (3, None, "e"), (3, 7, "f"), (4, None, "g"),
        (4, None, "h"), (None, 1, "i"), (None, 2, "j"), (5, 1, "k"), (5, 1, "l"), (5, 3, "m")]


def test_keep_latest_one_per_key(spark):
    df = spark.createDataFrame(KEEP, ROWS)
    assert _p(keep_latest(df, ["ID"], "UPDATED_AT")) == ["b", "d", "f", "h", "i", "j", "m"]


def test_keep_latest_literal_drops_ties(spark):
    df = spark.createDataFrame(KEEP, ROWS)
    assert _p(drop_superseded_literal(df, ["ID"], "UPDATED_AT")) == ["b", "e", "f", "g", "h", "i", "j", "m"]


def test_rank_versions_numbers_every_group(spark):
    df = spark.createDataFrame(KEEP, ROWS)
    ranked = rank_versions(df, ["ID"], "UPDATED_AT").collect()
    groups: dict = {}
    for r in ranked:
        groups.setdefault(r["ID"], []).append(r["RANK_IN_KEY"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in groups.values())
    assert {r["P"] for r in ranked if r["RANK_IN_KEY"] == 1 and r["ID"] in (1, 3, 5)} == {"b", "f", "m"}


def test_replace_matching_with_new_column(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], ROWS).withColumn("COLOR", F.lit(None).cast("string"))
    batch = spark.createDataFrame([(1, 10, "a", "red"), (3, 30, "c", "blue")], ROWS + ", COLOR string")
    rows = sorted(tuple(r) for r in replace_matching(target, batch, ["ID", "UPDATED_AT"]).collect())
    assert rows == [(1, 10, "a", "red"), (2, 20, "b", None), (3, 30, "c", "blue")]


def test_delete_matching_ignores_nulls(spark):
    target = spark.createDataFrame([(1, 10, "a"), (1, None, "b"), (None, 10, "c"), (2, 20, "d")], ROWS)
    doomed = spark.createDataFrame([(1, 10, "x"), (1, None, "y"), (None, 10, "z"), (1, 10, "w")], ROWS)
    assert _p(delete_matching(target, doomed, ["ID", "UPDATED_AT"])) == ["b", "c", "d"]


def test_upper_names_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "id bigint, Id bigint")
    try:
        upper_names(df)
    except ValueError as err:
        assert "collide" in str(err)
    else:
        raise AssertionError("collision not detected")


def test_flatten_and_drop_metadata(spark):
    # Made-up records shaped like API pages.
    schema = "`odata.etag` string, Id string, Owner struct<Address: struct<Zip: string>>, Tags array<bigint>"
    df = spark.createDataFrame([("e", "1", (("111",),), [1, 2]), ("f", "2", None, [])], schema)
    out = upper_names(flatten(drop_metadata(df, ["odata.etag"]), "_"))
    assert out.columns == ["ID", "OWNER_ADDRESS_ZIP", "TAGS"]
    assert sorted(tuple(r) for r in out.collect()) == [("1", "111", [1, 2]), ("2", None, [])]


def test_align_matches_nested_fields_by_name(spark):
    source = spark.createDataFrame(
        [([("A", 1.5, 2)],)], "LINES array<struct<Code: string, Price: double, Qty: bigint>>"
    )
    target = T.StructType([
        T.StructField("LINES", T.ArrayType(T.StructType([
            T.StructField("Code", T.StringType()), T.StructField("Qty", T.LongType()),
            T.StructField("Price", T.DoubleType())]))),
        T.StructField("EXTRA", T.StringType()),
    ])
    row = align(source, target).first()
    assert row["LINES"][0]["Qty"] == 2 and row["LINES"][0]["Price"] == 1.5 and row["EXTRA"] is None


def test_ordered_scans_split_a_hot_key(spark):
    from tidemark.operators.ordered import running_sum, segments, with_neighbour

    # One key holds most rows; with 8 segments it must span several of them.
    rows = [(1, i, 1) for i in range(400)] + [(2, i, 2) for i in range(5)] + [(None, i, 1) for i in range(3)]
    df = spark.createDataFrame(rows, "k bigint, t bigint, v bigint")
    order = [F.col("t").asc_nulls_first()]
    assert segments(df, ["k"], order, 8).filter("k = 1").select("__seg").distinct().count() > 1
    sums = {(r["k"], r["t"]): r["s"] for r in running_sum(df, ["k"], order, "v", "s", 8).collect()}
    assert sums[(1, 399)] == 400 and sums[(1, 0)] == 1 and sums[(2, 4)] == 10 and sums[(None, 2)] == 3
    assert all(sums[(1, t)] == t + 1 for t in range(400))
    prev = {(r["k"], r["t"]): r["p_t"] for r in with_neighbour(df, ["k"], "t", ["t"], "previous", "p_", 8).collect()}
    nxt = {(r["k"], r["t"]): r["n_t"] for r in with_neighbour(df, ["k"], "t", ["t"], "next", "n_", 8).collect()}
    assert all(prev[(1, t)] == (t - 1 if t else None) for t in range(400))
    assert all(nxt[(1, t)] == (t + 1 if t < 399 else None) for t in range(400))
    assert prev[(None, 0)] is None and prev[(None, 2)] == 1 and nxt[(2, 4)] is None


def test_evolve_types_new_columns_by_labels(spark):
    from pyspark.sql import types as T

    from tidemark.functions.types import spark_type_for_label
    from tidemark.operators.schema import evolve

    target = spark.createDataFrame([(1, "a")], "ID bigint, NAME string")
    source = T.StructType([T.StructField("ID", T.LongType()), T.StructField("WEIGHT_KG", T.DecimalType(6, 2)),
                           T.StructField("BORN", T.DateType())])
    labels = {"WEIGHT_KG": "FLOAT", "BORN": "VARCHAR (10000)"}
    out = evolve(target, source, {k: spark_type_for_label(v) for k, v in labels.items()})
    assert out.schema.simpleString() == "struct<ID:bigint,NAME:string,WEIGHT_KG:double,BORN:string>"
    assert evolve(target, source).schema["WEIGHT_KG"].dataType == T.DecimalType(6, 2)


def test_fingerprint_is_equal_where_rows_are(spark):
    """Made-up rows that differ by a microsecond or only in the sign of zero."""
    from tidemark.operators.normalize import row_fingerprint

    rows = spark.sql("""
        SELECT * FROM VALUES
            (TIMESTAMP_NTZ '2024-01-01 00:00:00.000001', 0D, array(0D)), (TIMESTAMP_NTZ '2024-01-01 00:00:00.000002', 0D, array(0D)),
            (TIMESTAMP_NTZ '2024-01-01 00:00:00.000001', -0D, array(-0D)) AS t(at, n, list)""")
    assert rows.select(row_fingerprint(rows)).distinct().count() == rows.dropDuplicates().count() == 2


def test_ordered_scan_without_exchange_reuse(spark):
    from tidemark.operators.ordered import running_sum

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).selectExpr("id % 2 as k", "hash(id) as at", "1L as one")
        ranks = running_sum(rows, ["k"], [F.col("at"), F.col("one")], "one", "nth", partitions=7)
        assert ranks.groupBy("k").agg(F.countDistinct("nth").alias("n")).where("n < 99000").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_union_batches_keeps_repeats_and_fills_missing_columns(spark):
    from tidemark.operators.normalize import union_batches

    a, b = spark.sql("SELECT 1 AS id, 'x' AS name"), spark.sql("SELECT 1 AS id, 2.5D AS weight")
    got = sorted(map(tuple, union_batches([a, a, b]).collect()), key=repr)
    assert got == [(1, "x", None), (1, "x", None), (1, None, 2.5)] or sorted(got, key=repr) == sorted([(1, "x", None), (1, "x", None), (1, None, 2.5)], key=repr)


def test_bodies_beyond_one_variant_give_the_same_records(spark, sf0001, monkeypatch):
    from tidemark.functions import pages as page_functions
    from tidemark.operators.pages import page_records

    pages = spark.read.parquet(f"{sf0001}/api_pages.parquet")
    rows = lambda: sorted((r.page_id, r.position, r.record) for r in page_records(pages).selectExpr("page_id", "position", "to_json(record) as record").collect())
    whole = rows()
    monkeypatch.setattr(page_functions, "VARIANT_BYTES", 0)
    assert rows() == whole
