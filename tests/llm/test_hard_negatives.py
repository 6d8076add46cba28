"""Mined negatives equal a plain search over all pairs, on vectors that the test makes up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import NEGATIVE, POSITIVE

VECTORS = "vec_id long, embedding array<double>, label int, score int"


def search(rows, anchors):
    scored = {}
    for i, vector, label, _ in rows:
        if None not in (i, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            scored[i] = (label, [math.floor(256 * x) for x in vector])
    for a in filter(anchors, scored):
        label, own = scored[a]
        others = [(-sum(x * y for x, y in zip(own, v)), i, k) for i, (k, v) in scored.items() if i != a and len(v) == len(own)]
        for p, positive, _ in sorted(x for x in others if x[2] == label)[:5]:
            near = sorted(x for x in others if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p)[:5]
            yield from ((a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1))


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(300, 6)) + 0.8
    x[50:60] = x[40]  # ties
    made = [(i, v.tolist(), 0 if i % 3 else int(draw.integers(4)), 1) for i, v in enumerate(x)]
    odd = [None, [], [None] * 6, [math.nan] * 6, [math.inf] * 6, [0.0] * 6, [1.0, 2.0], [3.0, 1.0]]
    made += [(300 + k, v, k % 2, 1) for k, v in enumerate(odd)]
    return made + [(None, [1.0] * 6, 1, 1), (400, [1.0] * 6, None, 1)]


@pytest.mark.parametrize("at_once", [8192, 37])
def test_equals_a_search_over_all_pairs(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "VECTORS_AT_ONCE", at_once)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    table = spark.createDataFrame(rows, VECTORS)
    found = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 9 == 0).collect()]
    assert sorted(found) == sorted(search(rows, lambda i: i % 9 == 0)) and found
    assert hard_negatives.hard_negatives(table.union(table), F.col("vec_id") % 9 == 0).count() == len(found)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_large_components_keep_exact_scores(spark):
    """Scores beyond double precision stay exact; vectors whose scores could pass 64 bits take no part."""
    made = [(0, [2.0**22, 1.0], 0, 1), (1, [2.0**22, 1.0], 0, 1), (2, [2.0**22, 0.0], 1, 1), (3, [1e300, 0.0], 1, 1)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(made, VECTORS), F.col("vec_id") == 0).collect()
    assert [(r.positive_score, r.negative_id, r.negative_score) for r in found] == [(2**60 + 2**16, 2, 2**60)]


def test_windows_open_and_close_in_one_pass():
    pairs = [(1, 120, NEGATIVE, 7), (1, 100, POSITIVE, 2), (1, 100, NEGATIVE, 1), (1, 90, POSITIVE, 3), (1, 75, NEGATIVE, 4), (1, 71, NEGATIVE, 5), (2, 70, NEGATIVE, 5)]
    assert list(hard_negatives.windows(iter(pairs), 5, 5, 80)) == [(1, 2, 1, 1, 100, 100), (1, 3, 1, 4, 90, 75)]
    assert hard_negatives.least_score(101, 80) == 81
