"""Property checks on generated rows: keep-latest, insert-only merges and replays."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.latest import keep_latest
from tidemark.operators.merge import append_versions, insert_missing

ROWS = "ID bigint, UPDATED_AT bigint, P string"
row = st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.integers(0, 3)),
    st.sampled_from(["a", "b", "c"]),
)
rows = st.lists(row, max_size=12)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(data=rows)
def test_keep_latest_leaves_one_newest_row_per_key(spark, data):
    out = keep_latest(spark.createDataFrame(data, ROWS), ["ID"], "UPDATED_AT").collect()
    keyed = [tuple(r) for r in out if r["ID"] is not None]
    assert len(keyed) == len({r[0] for r in keyed}) == len({r[0] for r in data if r[0] is not None})
    for r in keyed:
        dated = [x[1] for x in data if x[0] == r[0] and x[1] is not None]
        assert r[1] == (max(dated) if dated else None)
        assert r in data
    assert sorted((tuple(r) for r in out if r["ID"] is None), key=repr) == sorted(
        (r for r in data if r[0] is None), key=repr)


@SETTINGS
@given(target=rows, batch=rows)
def test_insert_only_merges_match_brute_force(spark, target, batch):
    t, b = spark.createDataFrame(target, ROWS), spark.createDataFrame(batch, ROWS)
    want = [r for r in batch if all(r[0] != x[0] for x in target)]
    assert _multiset(insert_missing(t, b, ["ID"])) == sorted(want, key=repr)
    want_v = [r for r in batch if all((r[0], r[1]) != (x[0], x[1]) for x in target)]
    assert _multiset(append_versions(t, b, ["ID"], "UPDATED_AT", batch_rows=len(batch))) == sorted(want_v, key=repr)


@SETTINGS
@given(data=rows)
def test_rank_versions_numbers_newest_first(spark, data):
    from tidemark.operators.latest import rank_versions

    out = rank_versions(spark.createDataFrame(data, ROWS), ["ID"], "UPDATED_AT").collect()
    assert len(out) == len(data)
    groups: dict = {}
    for r in out:
        groups.setdefault(r["ID"], []).append((r["RANK_IN_KEY"], r["UPDATED_AT"]))
    for ranked in groups.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1))
        stamps = [u for _, u in ranked]
        dated = [u for u in stamps if u is not None]
        assert stamps == sorted(dated, reverse=True) + [None] * (len(stamps) - len(dated))


@SETTINGS
@given(data=rows)
def test_literal_clean_up_matches_its_statement(spark, data):
    from tidemark.operators.latest import drop_superseded_literal

    out = drop_superseded_literal(spark.createDataFrame(data, ROWS), ["ID"], "UPDATED_AT")
    doomed = set()
    by_id: dict = {}
    for r in data:
        by_id.setdefault(r[0], []).append(r)
    for versions in by_id.values():
        ranked = sorted(versions, key=lambda r: (r[1] is None, -(r[1] or 0)))
        for r in ranked[1:]:
            if r[0] is not None and r[1] is not None:
                doomed.add((r[0], r[1]))
    want = [r for r in data if (r[0], r[1]) not in doomed]
    assert _multiset(out) == sorted(want, key=repr)


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30)), max_size=40, unique=True))
def test_neighbours_match_a_sorted_scan(spark, data):
    from tidemark.operators.ordered import with_neighbour

    df = spark.createDataFrame(data, "k bigint, t bigint")
    prev = {(r["k"], r["t"]): r["p_t"] for r in with_neighbour(df, ["k"], "t", ["t"], "previous", "p_", 4).collect()}
    for k in {x[0] for x in data}:
        ts = sorted(t for kk, t in data if kk == k)
        for i, t in enumerate(ts):
            assert prev[(k, t)] == (ts[i - 1] if i else None)
