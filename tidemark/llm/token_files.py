"""Token ids of a corpus as ORC files that can be searched and read in parallel by document id.

Documents are range-partitioned and sorted by id, so each file and stripe
covers one span of ids.  Ids are integer lists (run-length encoded by ORC);
row indexes and a Bloom filter on ``doc_id`` let a reader skip stripes and
row groups that cannot hold a wanted document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.library_tokens import chunk_ids
from tidemark.llm.tables import documents, slices, staged, tokenizer_json
from tidemark.session import new_run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, keeps_space: bool) -> DataFrame:
    """``doc_id`` and ``token_ids`` (with ``end_id`` last) of every row, in the rows' order.

    A null or empty text has the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = chunk_ids(tokenizer, keeps_space).encode, np.array([end_id], "<u4").tobytes()
        for part in slices(batches, "text"):
            rows = [encode(t) + end for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype="i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, keeps_space: bool = False) -> None:
    """Tokenize ``docs`` and write them to ``path`` in ascending ``doc_id`` order (null ids first).

    Rows are put in order before they are tokenized, so the costly step runs
    once.  Repeated rows are written each.  An empty table gives files
    without rows.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokenize(ordered, tokenizer, end_id, keeps_space).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back; filters on ``doc_id`` prune stripes and row groups."""
    return spark.read.schema("doc_id long, token_ids array<int>").orc(path)


def locate(tokens: DataFrame) -> DataFrame:
    """Where each document's ids lie in the whole id sequence, with a checksum of its ids.

    ``start`` counts the ids of all documents before it.  It is a running sum
    within each file plus the file's own offset, so no task sees more than
    one file's documents.  Rows that share a ``doc_id`` follow each other by
    length, then checksum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("token_ids")
            ends, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends).astype("i8")), pa.array(sums, pa.int64())],
                ["file", "doc_id", "n_tokens", "ids_crc32"],
            )

    named = tokens.select(F.col("_metadata.file_name").alias("file"), "doc_id", "token_ids")
    rows = staged(named.mapInArrow(run, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token-counts")
    in_file = Window.partitionBy("file").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    running = rows.withColumn("before", F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
    # One row per file: the files are in id order, and so are their names.
    totals = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return running.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to ORC files and return, read from them, each document's place and checksum."""
    path = new_run_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_json(TOKENIZER_FILE))
    return locate(read_token_files(spark, path))
