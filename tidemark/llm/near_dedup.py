"""Near-duplicate groups of documents by the overlap of their five-word shingles.

Documents with the same shingle set form a class and go on as one.  Each
class gets a one-permutation MinHash signature: shingle hashes fall into
bins by their top bits, a bin keeps its smallest, and an empty bin borrows
from a non-empty one picked by hashing the bin's number (optimal
densification).  Bands of the signature name buckets.

Small buckets propose all their pairs, larger ones stars around the few
members that meet the most others, so candidates stay in proportion to the
classes.  Candidates are confirmed on full shingle sets.  As long as that
joins any groups, larger buckets whose members are still apart get further
stars around their next members.  Whoever is left apart then, such as texts
from one template just below the threshold, is searched exactly: two sets
that overlap enough share one of their least common shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import merge_components
from tidemark.llm.tables import documents, slices, staged
from tidemark.llm.words import HASHED_BYTES, mix, shingle_sets, values

# A pair at 85 percent shares no band with a probability of (1 - 0.85**6)**32 = 3e-7, one at 80 percent with 6e-5.
BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
SIMILAR_PERCENT = 85
# Buckets up to this size propose all their pairs.
SMALL_BUCKET = 6
# Stars that a larger bucket proposes at a time.
HUBS = 4
# Top bits of a shingle by which it is counted when the least common ones are sought.
CELL_BITS = 20

_BIN_STARTS = np.array([-(-(i << 64) // BINS) for i in range(BINS)], "u8")
_ROW_WEIGHTS = values(ROWS, 3) | np.uint64(1)
_BAND_SEEDS = values(BANDS, 4)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set, with empty bins filled by densification."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(first, append=len(shingles)) > 0
    found = np.where(filled, shingles[np.minimum(first, len(shingles) - 1)], np.uint64(0))
    if filled.sum() == 1:
        return np.full(BINS, found[filled][0])
    empty, attempt = np.flatnonzero(~filled), 0
    while len(empty):
        attempt += 1
        lender = (mix(empty.astype("u8") + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype("i8")
        lends = filled[lender]
        found[empty[lends]] = found[lender[lends]]
        empty = empty[~lends]
    return found


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band of a set's signature."""
    rows = (signature(shingles).reshape(BANDS, ROWS) * _ROW_WEIGHTS).sum(axis=1, dtype="u8")
    return mix(rows + _BAND_SEEDS).view("i8")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's shingle count, a digest of its shingle set, and its bucket keys (null without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            sets = list(shingle_sets(part.column("text")))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_digest", "buckets"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_digest binary, buckets array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """Each document's whole shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            sets = [s.view("i8") for s in shingle_sets(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets overlap in ``percent`` of their union at least."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def rare_shingles(members: DataFrame, percent: int) -> DataFrame:
    """The least common shingles of each member, with their ``place`` from the rarest on.

    ``members`` has ``id``, ``component`` and ``shingles``.  A shingle is the
    more common the more components have one in its cell; ties go by value,
    so all members are sorted alike.  Of a set of n, those shingles are left
    out without which no overlap of ``percent`` is possible elsewhere.
    """
    cells = members.select("component", F.explode(F.transform("shingles", lambda x: F.shiftrightunsigned(x, 64 - CELL_BITS))).alias("cell")).distinct()
    counted = cells.groupBy("cell").count().toPandas()
    spread = np.zeros(1 << CELL_BITS, "u4")
    spread[counted["cell"].to_numpy("i8")] = counted["count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, component, shingles in zip(batch.column("id").to_pylist(), batch.column("component").to_pylist(), batch.column("shingles"), strict=True):
                own = shingles.values.to_numpy().view("u8")
                n = len(own)
                rare = own[np.lexsort([own, spread[own >> np.uint64(64 - CELL_BITS)]])][: n + 1 + -percent * n // 100]
                same = [pa.array(np.full(len(rare), x, "i8")) for x in (i, component, n)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(len(rare))), pa.array(rare.view("i8"))], ["id", "component", "size", "place", "shingle"])

    return members.select("id", "component", "shingles").mapInArrow(run, "id long, component long, size long, place long, shingle long")


def pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of members in different components that can overlap in ``percent`` of their union.

    The first shingle that two such sets share, from the rarest on, is among
    the rare ones of both, and enough shingles follow it in both.
    """
    rare = staged(rare_shingles(members, percent), "rare-shingles")
    # In the smaller set of a pair the first shared shingle lies further ahead.
    ahead = (100 + percent) * (F.col("size") - F.col("place")) >= 2 * percent * F.col("size")
    mixed = rare.groupBy("shingle").agg((F.max(ahead) & (F.min("component") < F.max("component"))).alias("mixed")).where("mixed").select("shingle")
    rare = staged(rare.join(staged(mixed, "mixed-shingles"), "shingle"), "shared-shingles")
    a, b = rare.where(ahead).alias("a"), rare.alias("b")
    follow = F.least(F.expr("a.size - a.place"), F.expr("b.size - b.place"))
    fits = ((100 + percent) * follow >= percent * F.expr("a.size + b.size")) & F.expr("a.component <> b.component and (a.size, a.id) < (b.size, b.id)")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Null and empty texts and texts of white space
    have no shingles and link with nothing.  Rows that repeat a document get
    the same result each.  A row without an id takes its group's
    ``component_id`` but never gives it.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    marks = staged(fingerprints(docs), "shingles")
    classes = staged(
        marks.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("id"), F.any_value("buckets").alias("buckets")).where("id is not null"),
        "classes",
    )
    entries = classes.select("id", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(entries.join(sizes, "bucket"), "shared-buckets")
    met = shared.groupBy("id").agg(F.sum("size").alias("met"))
    labels = staged(met.select(F.col("id").alias("node"), F.col("id").alias("component")), "components")
    # A class is one document's text: the one whose id it bears.
    sets = staged(full_sets(docs.join(labels, docs.doc_id == labels.node, "left_semi").dropDuplicates(["doc_id"])), "sets")

    small = shared.where(F.col("size") <= SMALL_BUCKET).select("bucket", "id")
    pairs = small.toDF("bucket", "a").join(small.toDF("bucket", "b"), "bucket").where("a < b").select("a", "b")
    large = staged(shared.where(F.col("size") > SMALL_BUCKET).join(met, "id").select("bucket", "id", "met"), "large-buckets")
    while True:
        placed = staged(large.join(labels, large.id == labels.node).drop("node"), "placed")
        apart = placed.groupBy("bucket").agg((F.min("component") < F.max("component")).alias("apart")).where("apart").select("bucket")
        order = Window.partitionBy("bucket").orderBy(F.desc("met"), "id")
        hubs = placed.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= HUBS).join(apart, "bucket")
        hubs = staged(hubs.groupBy("bucket").agg(F.collect_list(F.struct("id", "component")).alias("hubs")), "hubs")
        # A member meets the same hubs in many of its buckets; each pair counts once.
        met_hubs = placed.join(hubs, "bucket").groupBy("id", "component").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
        others = F.filter("hubs", lambda hub: hub.component != F.col("component"))
        stars = met_hubs.select("id", F.explode(others.getField("id")).alias("hub")).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        links = staged(confirmed(pairs.unionByName(stars).distinct(), sets, percent), "links")
        if links.isEmpty():
            break
        labels = merge_components(labels, links)
        # Hubs have now met all others of their bucket; buckets in one piece are done.
        large = staged(large.join(hubs, "bucket").where(~F.array_contains(F.col("hubs.id"), F.col("id"))).select("bucket", "id", "met"), "large-buckets")
        pairs = pairs.limit(0)
    left = staged(placed.join(apart, "bucket").select("id", "component").distinct(), "left-apart")
    if not left.isEmpty():
        labels = merge_components(labels, staged(confirmed(pairs_apart(sets.join(left, "id"), percent), sets, percent), "links"))

    groups = classes.select("set_digest", "id").join(labels, classes.id == labels.node, "left").select("set_digest", F.coalesce("component", "id").alias("component"))
    return marks.join(groups, "set_digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(documents(spark, folder)).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
