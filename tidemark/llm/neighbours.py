"""Nearest neighbours by inner product, found with cross-polytope hashing.

Vectors are split into bands of similar length.  Those of a band are scaled
to unit length in one more dimension, which turns largest inner products into
smallest angles; by bands, a few long vectors do not press the others towards
that dimension.  A hash rotates a vector at random
(sign flips and fast Hadamard transforms, three times) and names the signed
axis that it then lies closest to.  Several tables with own rotations put
every vector into one bucket each; a query looks into the buckets of its
closest few axes in every table of every band, and all vectors found are
ranked by their exact inner product.  Bands of few vectors are compared whole.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import staged
from tidemark.sources.landed import read_landed

NEIGHBOURS = 20
TABLES = 12
# Buckets that a query looks into in each table, of two per dimension.
PROBES = 12
# How many times as long as its shortest vector a band's longest may be.
BAND_RATIO = 1.25
# Bands of fewer vectors are not hashed.
SMALL_BAND = 1024
# Vectors and queries of a bucket that are compared in one go; larger buckets are split.
VECTORS_AT_ONCE, QUERIES_AT_ONCE = 8192, 1024

def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def closeness(unit: np.ndarray, table: int) -> np.ndarray:
    """How close each row lies to every signed axis after the table's rotation."""
    width = 1 << max(1, unit.shape[1] - 1).bit_length()
    turned = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * signs)
    return np.concatenate([turned, -turned], axis=1)


def usable(embedding: Column) -> Column:
    """Whether a vector has no null or non-finite component and is not zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


@dataclass
class Band:
    """Vectors of similar length; if they are ``even``, the further dimension would be empty and is left out."""

    number: int
    longest: float
    even: bool

    def keys(self, size: int, axes: list[np.ndarray]) -> np.ndarray:
        """Bucket keys from the closest axes in every table; no two bands or dimensions share a key."""
        return np.hstack([a + (((size * TABLES + t) << 38) + (self.number << 24)) for t, a in enumerate(axes)])


def closest_axes(unit: np.ndarray, probes: int) -> list[np.ndarray]:
    """For every table, the closest ``probes`` signed axes of each row."""
    return [np.argsort(-closeness(unit, t), axis=1, kind="stable")[:, :probes] for t in range(TABLES)]


def vector_keys(x: np.ndarray, band: Band | None) -> np.ndarray:
    """The buckets that hold each row of ``x``; rows outside the hashed bands lie in one named by their dimension."""
    size = x.shape[1]
    if band is None:
        return np.full((len(x), 1), size)
    length = np.sqrt((x**2).sum(axis=1, keepdims=True))
    unit = x / length if band.even else np.hstack([x / band.longest, np.sqrt(np.maximum(0, 1 - (length / band.longest) ** 2))])
    return band.keys(size, closest_axes(unit, 1))


def query_keys(x: np.ndarray, bands: list[Band]) -> np.ndarray:
    """The buckets that each row of ``x`` looks into, in all bands and among the vectors outside them."""
    size, keys = x.shape[1], [np.full((len(x), 1), x.shape[1])]
    unit = x / np.sqrt((x**2).sum(axis=1, keepdims=True))
    for even in {band.even for band in bands}:
        axes = closest_axes(unit if even else np.pad(unit, ((0, 0), (0, 1))), PROBES)
        keys += [band.keys(size, axes) for band in bands if band.even == even]
    return np.hstack(keys)


def hashed(vectors: DataFrame, keys: Callable[[np.ndarray, int | None], np.ndarray]) -> DataFrame:
    """Add ``buckets``: the ``keys`` of each vector, computed for all of one dimension and ``band`` at once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, "f8") for v in batch.column("embedding").to_pylist()]
            alike, found = defaultdict(list), [np.zeros(0, "i8")] * len(rows)
            for i, band in enumerate(batch.column("band").to_pylist()):
                alike[len(rows[i]), band].append(i)
            for (_, band), which in alike.items():
                for i, key in zip(which, keys(np.stack([rows[i] for i in which]), band), strict=True):
                    found[i] = key
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(found, pa.list_(pa.int64()))], ["vec_id", "embedding", "buckets"])

    return vectors.select("vec_id", "embedding", "band").mapInArrow(run, "vec_id long, embedding array<double>, buckets array<long>")


def best_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best vectors by exact inner product, ties to the smaller id, itself left out."""
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    margin = 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))
    q, v = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
    # Summed in the order of the components, so equal vectors get equal scores.
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):
        score += queries[q, d] * vectors[v, d]
    order = np.lexsort([ids[v], -score, q])
    q, v, score = q[order], v[order], score[order]
    nth = np.arange(len(q)) - np.searchsorted(q, q)
    top = nth < k
    return pd.DataFrame({"query_id": query_ids[q[top]], "vec_id": ids[v[top]], "score": score[top]})


def compare(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Rank the vectors that share a bucket with each query; both have ``vec_id``, ``embedding`` and ``buckets``.

    A bucket's vectors and queries are cut into parts of bounded size, and
    every part of one meets every part of the other.
    """

    def parted(side: DataFrame, name: str, at_once: int) -> tuple[DataFrame, DataFrame]:
        rows = side.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))
        sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / at_once).alias(name + "s"))
        return rows, sizes

    query_rows, query_parts = parted(queries, "q", QUERIES_AT_ONCE)
    vector_rows, vector_parts = parted(vectors, "v", VECTORS_AT_ONCE)
    parts = staged(query_parts.join(vector_parts, "bucket"), "bucket-parts")

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        spread = rows.join(parts, "bucket").withColumn(own, F.pmod(F.xxhash64("vec_id"), own + "s"))
        spread = spread.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))
        return spread.select((F.col("bucket") + 0).alias("bucket"), F.col("q").cast("long").alias("q"), F.col("v").cast("long").alias("v"), "vec_id", "embedding").groupBy("bucket", "q", "v")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_pairs(asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), held["vec_id"].to_numpy(), np.stack(held["embedding"]), k)

    found = placed(query_rows, "q", "v").cogroup(placed(vector_rows, "v", "q")).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows
    to search for, against all other ids.  Null and zero vectors, vectors
    with null or non-finite components and rows without an id take no part.
    Of rows with one id, the smallest vector counts.  A query that its buckets
    give fewer than ``k`` vectors is compared with all of them.
    """
    own = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    rows = own.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = staged(rows, "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    longest = rows.agg(F.max(length)).first()[0]
    if longest is None:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    rows = rows.withColumn("band", F.floor((F.log(F.lit(longest)) - F.log(length)) / math.log(BAND_RATIO)))
    large = rows.where("band is not null").groupBy("band").agg(F.count("*").alias("n"), F.min(length).alias("shortest"), F.max(length).alias("longest")).where(F.col("n") >= SMALL_BAND)
    bands = {r.band: Band(i, r.longest, r.shortest > r.longest * (1 - 1e-5)) for i, r in enumerate(large.orderBy("band").collect())}

    # Of equal vectors only those with the smallest ids can be among the nearest, one more than k as a query leaves itself out.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    held = staged(hashed(distinct, lambda x, band: vector_keys(x, bands.get(band))), "hashed-vectors")
    asked = staged(hashed(rows.where(is_query), lambda x, _: query_keys(x, list(bands.values()))), "hashed-queries")
    found = staged(compare(asked, held, k), "nearest")

    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staged(asked.join(full, "vec_id", "left_anti").withColumn("buckets", F.array(F.size("embedding").cast("long"))), "short-queries")
    if short.isEmpty():
        return found
    everywhere = compare(short, held.withColumn("buckets", F.array(F.size("embedding").cast("long"))), k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(everywhere)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth id of the ``embeddings`` table."""
    return nearest(read_landed(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
