"""Hard negatives: vectors of another label that lie almost as close to an anchor as its nearest of the same label.

Anchors meet all vectors in blocks, and a block passes on only those pairs
that can still count: an anchor's best positives, then the best negatives of
each positive's window.  The pairs are shuffled by anchor and sorted by
descending score, so that one pass over a task's stream opens a window at each
positive and gives its negatives as they come, holding a few open windows and
never an anchor's pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import staged
from tidemark.sources.landed import read_landed

POSITIVES = NEGATIVES = 5
# A negative's score in percent of its positive's, at least.
LEAST_PERCENT = 80
# Components are scaled by this and rounded down, so scores are exact integers.
SCALE = 256
# Anchors and vectors that are compared in one task; anchors whose scores are held at a time.
ANCHORS_AT_ONCE, VECTORS_AT_ONCE, SCORED_AT_ONCE = 4096, 8192, 256

POSITIVE, NEGATIVE = 0, 1
PAIR = "anchor_id long, score long, kind int, other_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(embedding: Column) -> Column:
    """Components times SCALE, rounded down, as long; null if any is null or not finite, or if scores could exceed 64 bits."""
    whole = F.transform(embedding.cast("array<double>"), lambda x: F.floor(x * SCALE))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**50))
    length = F.aggregate(embedding, F.lit(0.0), lambda total, x: total + (F.abs(x) * SCALE + 1) ** 2)
    return F.when(F.coalesce(finite, F.lit(False)) & (length < 2.0**63), whole)


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows."""
    largest = float(np.abs(anchors).max()) * float(np.abs(vectors).max()) * anchors.shape[1]
    if largest < 2**53:  # every partial sum is exact in double precision, which is much faster
        return (anchors.astype("f8") @ vectors.T.astype("f8")).astype("i8")
    return anchors @ vectors.T


def least_score(positive: int, percent: int) -> int:
    """The smallest integer score that reaches ``percent`` of ``positive``."""
    return -(-percent * positive // 100)


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores, ties by smaller id."""
    if len(scores) > n:
        near = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort([ids[near], -scores[near]])[:n]]


Choice = Callable[[pd.Series, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, int, int]]]


def compare(anchors: DataFrame, vectors: DataFrame, choose: Choice) -> DataFrame:
    """The pairs that ``choose`` takes from each anchor's scores in each block of vectors of its dimension.

    ``choose`` gets the anchor, a block's scores for it, their ids and whether
    they have its label.  Both sides are dealt into blocks of bounded size, and every block of
    anchors meets every block of vectors.
    """

    def blocks(rows: DataFrame, name: str, at_once: int) -> DataFrame:
        return rows.groupBy(F.size("components").alias("size")).agg(F.ceil(F.count("*") / at_once).alias(name))

    grid = staged(blocks(anchors, "a", ANCHORS_AT_ONCE).join(blocks(vectors, "v", VECTORS_AT_ONCE), "size"), "blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        spread = rows.join(F.broadcast(grid), F.size("components") == grid["size"])  # one row per dimension
        spread = spread.withColumn(own, F.pmod(F.xxhash64("vec_id"), own))
        spread = spread.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return spread.toDF(*spread.columns).groupBy("size", "a", "v")  # renamed, so that the two sides share no column

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        pairs = []
        if len(asked) and len(held):
            ids, labels, components = held["vec_id"].to_numpy(), held["label"].to_numpy(), np.stack(held["components"])
            for start in range(0, len(asked), SCORED_AT_ONCE):
                some = asked.iloc[start : start + SCORED_AT_ONCE]
                for anchor, scores in zip(some.itertuples(), products(np.stack(some["components"]), components), strict=True):
                    pairs += [(anchor.vec_id, *pair) for pair in choose(anchor, scores, ids, labels == anchor.label)]
        return pd.DataFrame(pairs, columns=["anchor_id", "score", "kind", "other_id"])

    return dealt(anchors, "a", "v").cogroup(dealt(vectors, "v", "a")).applyInPandas(search, PAIR)


def by_anchor(pairs: DataFrame) -> DataFrame:
    """Each anchor's pairs in one task, in the order of descending score; a positive comes before negatives of its score."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "kind", "other_id")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int]]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held.clear()
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def windows(pairs: Iterator[tuple[int, int, int, int]], positives: int, negatives: int, percent: int) -> Iterator[tuple]:
    """Negatives of each positive, from pairs sorted as ``by_anchor`` does.

    A positive opens a window that takes the next ``negatives`` rows of other
    labels and closes when it has them or when scores fall under its least.
    """
    anchor, opened, open_windows = None, 0, []
    for anchor_id, score, kind, other_id in pairs:
        if anchor_id != anchor:
            anchor, opened, open_windows = anchor_id, 0, []
        if kind == POSITIVE:
            if opened < positives:
                opened += 1
                open_windows.append([other_id, score, least_score(score, percent), 0])
            continue
        open_windows = [w for w in open_windows if w[2] <= score and w[3] < negatives]
        for window in open_windows:
            window[3] += 1
            yield anchor_id, window[0], window[3], other_id, window[1], score


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = LEAST_PERCENT
) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest of the same label, the nearest ``negatives`` of other labels
    that score at most as high as the positive and at least ``percent`` of it.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` marks
    the anchors.  Scores are inner products of the components scaled by SCALE
    and rounded down.  Rows without an id, label or vector, with a null or
    non-finite component, or too long for 64-bit scores take no part.  Vectors
    meet those of their own dimension only.  Of rows with one id, the smallest
    counts.  A positive with a negative score has no window.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled(F.col("embedding")).alias("components"))
    rows = rows.where("vec_id is not null and label is not null and size(components) > 0")
    rows = staged(rows.groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row")).select("vec_id", "row.*"), "scaled-vectors")
    anchors = rows.where(is_anchor)

    def best_positives(anchor, scores: np.ndarray, ids: np.ndarray, alike: np.ndarray) -> Iterator[tuple[int, int, int]]:
        own = np.flatnonzero(alike & (ids != anchor.vec_id))
        for i in own[first(scores[own], ids[own], positives)]:
            yield int(scores[i]), POSITIVE, int(ids[i])

    def windowed_negatives(anchor, scores: np.ndarray, ids: np.ndarray, alike: np.ndarray) -> Iterator[tuple[int, int, int]]:
        others, found = np.flatnonzero(~alike), set()
        for positive in set(anchor.positive_scores):
            inside = others[(scores[others] <= positive) & (scores[others] >= least_score(int(positive), percent))]
            found.update(inside[first(scores[inside], ids[inside], negatives)].tolist())
        for i in found:
            yield int(scores[i]), NEGATIVE, int(ids[i])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[tuple[int, int, int, int]]:
            anchor, seen = None, 0
            for pair in rows_of(batches):
                anchor, seen = pair[0], seen + 1 if pair[0] == anchor else 1
                if seen <= positives:
                    yield pair

        schema = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("kind", pa.int32()), ("other_id", pa.int64())])
        yield from in_batches(kept(), schema)

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        schema = pa.schema([(n, pa.int32() if n == "rank" else pa.int64()) for n in names])
        yield from in_batches(windows(rows_of(batches), positives, negatives, percent), schema)

    near = staged(by_anchor(compare(anchors, rows, best_positives)).mapInArrow(nearest, PAIR), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positive_scores"))  # ``positives`` each at most
    far = compare(anchors.join(scores, "vec_id"), rows, windowed_negatives)
    return by_anchor(near.unionByName(far)).mapInArrow(mine, MINED)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts as of the next label."""
    vectors = read_landed(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", shifted), F.col("vec_id") % 100 == 0)
