"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those
that it keeps, with the same columns; the last one returns the packed pieces.
A stage's result is written as Parquet and read again by the next, so a lost
executor costs part of one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, near_dedup, packing, quality, toxicity
from tidemark.llm.tables import documents, staged, tokenizer_json
from tidemark.sources.landed import read_landed

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Overlap of word shingles from which one of two documents is dropped.
NEAR_COPY_PERCENT = 80


def kept(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``; rows without an id stay."""
    wanted = ids.select(F.col("doc_id").alias("_wanted")).distinct()
    return docs.join(wanted, docs.doc_id == F.col("_wanted"), "left_semi").unionByName(docs.where("doc_id is null"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is under a half."""
    index = toxicity.fitted(docs, read_landed(spark, sf_dir, "labels"))
    return kept(docs, toxicity.score(docs, index).where("score < 0.5"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that reach the quality threshold."""
    model = quality.fitted(docs, read_landed(spark, sf_dir, "labels"))
    return kept(docs, quality.score(docs, model).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return kept(docs, exact_dedup.exact_duplicates(docs).where("doc_id = keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return kept(docs, near_dedup.near_duplicates(docs, NEAR_COPY_PERCENT).where("doc_id = component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, tokenizer_json(packing.TOKENIZER_FILE))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; return the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
