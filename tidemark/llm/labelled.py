"""Labelled documents for fitting classifiers: all labels, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that :func:`labelled_sample` returns, at most.
SAMPLE_ROWS = 20_000


def known_labels(labels: DataFrame, label: str, excluded: Column) -> DataFrame:
    """``doc_id`` and ``label`` of every labelled document outside ``excluded``.

    Labels that are null or not 0 or 1 are left out, and so are further rows
    of an id.
    """
    return labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~excluded).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, excluded: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``rows`` labelled documents outside ``excluded``.

    The sample is the same on every run: the labels whose ids hash lowest.
    The sampled labels are ``rows`` pairs of numbers, small enough to be
    broadcast.
    """
    chosen = known_labels(labels, label, excluded).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
