"""Toxicity scores from the nearest labelled examples.

Terms that go with either label are chosen from a sample of labelled
documents.  The sample's TF-IDF vectors over these terms form an inverted
index cut into blocks of examples, with each term's largest weight per
block.  A document's nearest examples by cosine are found exactly: blocks are
visited from the highest possible score down until none can improve the
result.  The examples vote, nearer ones more, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import labelled_sample
from tidemark.llm.tables import documents, held_out, slices, staged
from tidemark.llm.words import ALPHANUMERIC, HASHED_BYTES, mix, word_hashes
from tidemark.sources.landed import read_landed

HELD_OUT = (5, 0)
MAX_TERMS = 4096
# Likelihood ratio (G) of a term with the label; chance alone reaches it once in 10**6 terms.
LEAST_ASSOCIATION = 24.0
NEIGHBOURS = 15
BLOCK = 256
# Weight of the base rate against that of one example with the same vector.
BASE_RATE_WEIGHT = 0.5
EVIDENCE = 3
REMEMBERED_VECTORS = 100_000


def sketch(words: np.ndarray) -> int:
    """The smallest hash of a text's word pairs: the same for copies, and mostly for near copies."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words
    return int(pairs.min().view("i8")) if len(pairs) else 0


def term_counts(words: np.ndarray, at: np.ndarray, terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, which of the sorted ``terms`` it has and how often."""
    if not len(terms):
        return [(np.zeros(0, "i8"), np.zeros(0, "i8"))] * (len(at) - 1)
    possible = np.zeros(1 << 16, bool)
    possible[(terms >> np.uint64(48)).astype("i8")] = True
    place = np.flatnonzero(possible[(words >> np.uint64(48)).astype("i8")])
    index = np.minimum(np.searchsorted(terms, words[place]), len(terms) - 1)
    same = terms[index] == words[place]
    place, index = place[same], index[same]
    cuts = np.searchsorted(place, at)
    return [np.unique(index[a:b], return_counts=True) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


@dataclass
class ExampleIndex:
    """Labelled examples as a block-max inverted index over TF-IDF vectors of length one."""

    terms: np.ndarray
    idf: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    examples: np.ndarray  # postings: the example of each entry, by term and then example
    weights: np.ndarray
    starts: np.ndarray  # by term and block: where its postings begin
    most: np.ndarray  # by term and block: the largest weight
    base_rate: float

    def vector(self, which: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[which]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, which: np.ndarray, weights: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, and their cosines; ties go to earlier blocks and rows."""
        bounds = weights @ self.most[which]
        found, scores = np.zeros(0, "i8"), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 1e-9 or len(found) == k and bounds[block] <= scores[-1] + 1e-9:
                break
            here = np.zeros(BLOCK)
            for term, weight in zip(which, weights, strict=True):
                a, b = self.starts[term, block], self.starts[term, block + 1]
                here[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(here > 0)
            found, scores = np.concatenate([found, hit + block * BLOCK]), np.concatenate([scores, here[hit]])
            best = np.argsort(-scores, kind="stable")[:k]
            found, scores = found[best], scores[best]
        return found, scores

    def score(self, which: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The share of toxic votes and the nearest examples' ids; without terms, the base rate alone."""
        if not len(which):
            return self.base_rate, []
        found, similar = self.nearest(which, self.vector(which, counts))
        votes = similar**2
        toxic = (votes * self.labels[found]).sum() + BASE_RATE_WEIGHT * self.base_rate
        return float(toxic / (votes.sum() + BASE_RATE_WEIGHT)), self.ids[found[:EVIDENCE]].tolist()


def fit(sample: DataFrame) -> ExampleIndex:
    """Choose terms and index the examples of ``sample`` (``doc_id``, ``text``, ``label``).

    Copies of a text count once when terms are chosen, as their shared words
    say nothing about the label.  The sample is bounded, and only its vectors
    over the chosen terms come to the driver.
    """

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            words, at = word_hashes(part.column("text"), ALPHANUMERIC)
            sets = [np.unique(words[a:b]).view("i8") for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            sketches = [sketch(words[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            columns = [part.column("doc_id"), part.column("label"), pa.array(sketches, pa.int64()), pa.array(sets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "sketch", "words"])

    schema = "doc_id long, label int, sketch long, words array<long>"
    marked = sample.select("doc_id", "label", "text").mapInArrow(distinct_words, schema)
    rows = staged(marked.groupBy("sketch").agg(F.min_by(F.struct("label", "words"), "doc_id").alias("row")).select("row.*"), "labelled-words")
    n, toxic = (float(x or 0) for x in rows.agg(F.count("*"), F.sum("label")).first())
    by_term = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("df"), F.sum("label").alias("df1"))
    surprise = lambda seen, rate: F.when(seen > 0, seen * F.log(seen / (F.col("df") * rate))).otherwise(0.0)
    association = 2 * (surprise(F.col("df1"), (toxic + 1e-9) / max(n, 1)) + surprise(F.col("df") - F.col("df1"), (n - toxic + 1e-9) / max(n, 1)))
    chosen = by_term.where(association >= LEAST_ASSOCIATION).orderBy(association.desc(), "word").limit(MAX_TERMS).toPandas()
    terms = chosen["word"].to_numpy("i8").view("u8")
    order = np.argsort(terms)
    terms, idf = terms[order], np.log(1 + n / chosen["df"].to_numpy("f8")[order])
    return _index(sample, terms, idf)


def _counted(sample: DataFrame, terms: np.ndarray) -> pd.DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            counts = term_counts(*word_hashes(part.column("text"), ALPHANUMERIC), terms)
            columns = [part.column("doc_id"), part.column("label"), *(pa.array([c[k] for c in counts], pa.list_(pa.int64())) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "which", "counts"])

    return sample.select("doc_id", "label", "text").mapInArrow(run, "doc_id long, label int, which array<long>, counts array<long>").toPandas()


def _index(sample: DataFrame, terms: np.ndarray, idf: np.ndarray) -> ExampleIndex:
    counted = _counted(sample, terms).sort_values("doc_id")
    used = counted[counted["which"].map(len) > 0]
    plain = counted[counted["which"].map(len) == 0]["label"]
    blocks = max(1, -(-len(used) // BLOCK))
    index = ExampleIndex(terms, idf, used["doc_id"].to_numpy(), used["label"].to_numpy(), *[np.zeros(0)] * 4, (plain.sum() + 0.5) / (len(plain) + 2))
    lengths = used["which"].map(len).to_numpy("i8")
    which = np.concatenate([*used["which"], np.zeros(0, "i8")]).astype("i8")
    weights = np.concatenate([*(index.vector(w, c) for w, c in zip(used["which"], used["counts"], strict=True)), np.zeros(0)])
    examples = np.repeat(np.arange(len(used)), lengths)
    order = np.lexsort([examples, which])
    index.examples, index.weights = examples[order], weights[order]
    cell = which[order] * blocks + index.examples // BLOCK
    edges = np.searchsorted(cell, np.arange(len(terms) * blocks + 1))
    index.starts = np.stack([edges[np.arange(len(terms)) * blocks + k] for k in range(blocks + 1)], axis=1) if len(terms) else np.zeros((0, blocks + 1), "i8")
    index.most = np.zeros(len(terms) * blocks)
    np.maximum.at(index.most, cell, index.weights)
    index.most = index.most.reshape(len(terms), blocks)
    return index


def score(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) of every row of ``docs``.

    Texts without any chosen term, null and empty ones included, get the
    toxic share of such examples.  Repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, list[int]]] = {}
        for part in slices(batches, "text", HASHED_BYTES):
            found = []
            for which, counts in term_counts(*word_hashes(part.column("text"), ALPHANUMERIC), index.terms):
                key = which.tobytes() + counts.tobytes()
                if key not in known:
                    if len(known) >= REMEMBERED_VECTORS:
                        known.clear()
                    known[key] = index.score(which, counts)
                found.append(known[key])
            scores, evidence = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, evidence array<long>")


def fitted(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """The index of examples from ``docs`` that are not held out for testing."""
    return fit(labelled_sample(docs, labels, "toxic", held_out(F.col("doc_id"), *HELD_OUT)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score with its evidence."""
    docs = documents(spark, folder)
    scored = score(docs, fitted(docs, read_landed(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )
