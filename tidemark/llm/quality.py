"""Document quality learnt from preferences.

Every labelled good document is preferred to every bad one.  A Bradley-Terry
model gives every document a strength, linear in simple measures of its
text, such that the chance of the preferred one winning is the logistic
function of the difference.  The strength quantile that splits the labelled
documents as their labels do becomes the threshold.

All pairs count, but none is formed: documents of one label and about the same
strength fare alike against the others, so sums over such groups are enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.labelled import known_labels
from tidemark.llm.tables import documents, held_out, slices, staged
from tidemark.llm.words import HASHED_BYTES, text_bytes, word_hashes
from tidemark.sources.landed import read_landed

HELD_OUT = (3, 1)
STEPS = 30
PENALTY = 1e-4
# Strengths are compared in steps of 1/4, from -32 to 32.
LEVELS = np.arange(-128, 129) / 4

_ASCII = np.array([chr(b) if b < 128 else "" for b in range(256)])
CLASSES = {
    "lower": np.char.islower(_ASCII),
    "upper": np.char.isupper(_ASCII),
    "digit": np.char.isdigit(_ASCII),
    "stop": np.isin(_ASCII, [".", "!", "?"]),
    "comma": np.isin(_ASCII, [",", ";", ":", "'", '"', "-", "(", ")"]),
    "symbol": np.isin(_ASCII, list("#$%&*+/<=>@[\\]^_`{|}~")),
    "line": _ASCII == "\n",
    "foreign": np.arange(256) >= 128,
}


def measures(texts: pa.Array) -> np.ndarray:
    """One row of text measures per text: character shares, word and sentence lengths, repetition, size."""
    data, at = text_bytes(texts)
    size = np.diff(at)
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[at])
    counts = {name: total(table[data]) for name, table in CLASSES.items()}
    doubled = np.zeros(len(data), bool)
    doubled[1:] = (data[1:] == data[:-1]) & ~(CLASSES["lower"] | CLASSES["foreign"])[data[1:]]
    words, begin = word_hashes(texts)
    n_words = np.diff(begin)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)])
    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = [np.sqrt(share(c, size)) for c in counts.values()]
    columns += [np.sqrt(share(total(doubled), size)), share(size, n_words).clip(0, 40), np.log1p(share(n_words, counts["stop"] + 1))]
    columns += [share(distinct, n_words), share(distinct, np.sqrt(n_words)).clip(0, 30), np.log1p(n_words), np.log1p(counts["symbol"]), (size == 0) * 1.0]
    return np.column_stack(columns).astype("f8")


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.strength(rows) - self.threshold, -30, 30)))


def summed(examples: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(measures, labels)`` over all batches of ``examples``, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                here = part(batch.column("measures").flatten().to_numpy().reshape(batch.num_rows, -1), batch.column("label").to_numpy())
                total = here if total is None else total + here
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype("f8").tobytes()], pa.binary())], ["total"])

    return examples.mapInArrow(run, "total binary").rdd.map(lambda row: np.frombuffer(row.total)).treeReduce(np.add)


def products(model: QualityModel) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """For :func:`summed`: by label and strength level, the products of all pairs of columns, of which the first is 1."""

    def part(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        columns = np.column_stack([np.ones(len(rows)), (rows - model.centre) / model.scale])
        level = np.rint((model.strength(rows).clip(LEVELS[0], LEVELS[-1]) - LEVELS[0]) * 4).astype("i8")
        cell = labels * len(LEVELS) + level
        order = np.argsort(cell, kind="stable")
        total = np.zeros((2 * len(LEVELS), columns.shape[1], columns.shape[1]))
        for group in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1):
            total[cell[group[0]]] = columns[group].T @ columns[group]
        return total.ravel()

    return part


def newton_step(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The change of ``weights`` that Newton's method makes on the mean logistic loss of all pairs of a good and a bad row."""
    bad, good = totals
    lose = 1 / (1 + np.exp(LEVELS[:, None] - LEVELS))  # by level of the good and of the bad row
    unsure = lose * (1 - lose)
    pairs = good[:, 0, 0].sum() * bad[:, 0, 0].sum()
    slope = (lose @ bad[:, 0, 0]) @ good[:, 0, 1:] - (good[:, 0, 0] @ lose) @ bad[:, 0, 1:]
    crossed = good[:, 0, 1:].T @ unsure @ bad[:, 0, 1:]
    curve = np.tensordot(unsure @ bad[:, 0, 0], good[:, 1:, 1:], 1) + np.tensordot(good[:, 0, 0] @ unsure, bad[:, 1:, 1:], 1) - crossed - crossed.T
    return np.linalg.solve(curve / pairs + PENALTY * np.eye(len(weights)), slope / pairs - PENALTY * weights)


def dividing_strength(examples: DataFrame, model: QualityModel, below: int) -> float:
    """The middle between the ``below`` lowest strengths of ``examples`` and the others."""
    low, high = -1e6, 1e6
    for _ in range(4):  # each pass over all rows narrows the range some thousand times
        edges = np.linspace(low, high, 4097)
        under = summed(examples, lambda rows, _, edges=edges: np.searchsorted(np.sort(model.strength(rows)), edges))
        low = edges[max(np.searchsorted(under, below) - 1, 0)]
        high = edges[min(np.searchsorted(under, below, "right"), len(edges) - 1)]
    return float(low + high) / 2


def fit(examples: DataFrame) -> QualityModel:
    """Learn strengths from all pairs of a good and a bad row of ``examples`` (``label``, ``measures``), then set the threshold.

    Without rows of both kinds every text scores 0.5, so none is turned down.
    """
    counts = dict(map(tuple, examples.groupBy("label").count().collect()))
    width = measures(pa.array([""])).shape[1]
    model = QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    if len(counts) < 2:
        return model
    sums = summed(examples, lambda rows, _: np.stack([rows.sum(axis=0), (rows**2).sum(axis=0)]).ravel()).reshape(2, width) / sum(counts.values())
    model.centre, model.scale = sums[0], np.sqrt((sums[1] - sums[0] ** 2).clip(0)) + 1e-6
    for _ in range(STEPS):
        totals = summed(examples, products(model)).reshape(2, len(LEVELS), width + 1, width + 1)
        step = newton_step(totals, model.weights)
        # Rounded, as sums differ in their last digits with the order of tasks.
        model.weights = np.round(model.weights + step, 6)
        if np.abs(step).max() < 0.01:
            break
    model.threshold = dividing_strength(examples, model, counts[0])
    return model


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the text measures of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            rows = measures(part.column("text"))
            values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype="i4"), rows.ravel())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "measures"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, measures array<double>")


def fitted(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learnt from all labelled ``docs`` that are not held out for testing."""
    excluded = held_out(F.col("doc_id"), *HELD_OUT)
    examples = measured(docs.where(~excluded)).join(known_labels(labels, "quality", excluded), "doc_id")
    return fit(staged(examples.select("label", "measures"), "quality-examples"))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, good from 0.5 on) of every row of ``docs``.

    A null text counts as empty; repeated rows are scored each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", HASHED_BYTES):
            scores = model.score(measures(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good enough."""
    docs = documents(spark, folder)
    scored = score(docs, fitted(docs, read_landed(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
