"""Sync pipelines checked against their rules on the landed tables, and idempotency."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tidemark.plans import schedule
from tidemark.plans.replay import replay_report
from tidemark.sources.landed import read_landed
from tidemark.spec import CURRENT_STATE, TableSpec


def _t(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def _sorted(rows):
    return sorted(rows, key=repr)


SPEC = TableSpec("things", CURRENT_STATE, keys=("ID",), version="UPDATED_AT")
SCHEMA = "run_at timestamp_ntz, id bigint, updated_at timestamp_ntz, name string"


def _landed_runs():
    # Made-up extracts: overlapping runs, a replayed row, a late row, ties and nulls.
    def t(h):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)

    return [
        [(t(12), 1, t(1), "a"), (t(12), 2, t(2), "b"), (t(12), 3, None, "c")],
        [(t(24), 1, t(1), "a"), (t(24), 1, t(13), "a2"), (t(24), 4, t(20), "d"), (t(24), 4, t(20), "d")],
        [(t(36), 2, t(2), "b"), (t(36), 3, t(30), "c2"), (t(36), 5, t(5), "e")],
        [(t(48), 1, t(3), "late"), (t(48), 4, t(20), "d"), (t(48), 5, t(5), "e")],
    ]


def _expected():
    rows = [r for run in _landed_runs() for r in run]
    best: dict = {}
    for _, i, u, n in rows:
        cur = best.get(i)
        if cur is None or (u is not None and (cur[0] is None or u > cur[0])):
            best[i] = (u, n)
    return _sorted((i, u, n) for i, (u, n) in best.items())


def test_replay_report_matches_run_by_run_loop(spark, sf0001):
    batches = read_landed(spark, sf0001, "pet_batches")
    rows = [r.asDict() for r in batches.collect()]
    state: dict = {}
    expected = {}
    for run_at in sorted({r["run_at"] for r in rows}):
        run_rows = [r for r in rows if r["run_at"] == run_at]
        distinct = {tuple(_t(tuple(r.values()))): r for r in run_rows}.values()
        before = sum(len(v) for v in state.values())
        inserted = 0
        for r in distinct:
            current = state.get(r["id"], [])
            if not any(c["updated_at"] == r["updated_at"] for c in current):
                state.setdefault(r["id"], []).append(r)
                inserted += 1
        for key, versions in state.items():
            dated = [v for v in versions if v["updated_at"] is not None]
            state[key] = [max(dated, key=lambda v: v["updated_at"])] if dated else versions[:1]
        after = sum(len(v) for v in state.values())
        expected[run_at] = (len(run_rows), inserted, before + inserted - after, after)
    got = {r["run_at"]: tuple(r)[1:] for r in replay_report(batches).collect()}
    assert got == expected
