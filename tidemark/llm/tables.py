"""Reading the corpus tables, staging intermediate tables, and walking Arrow batches in bounded slices."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_folder
from tidemark.sources.landed import read_landed

# Text handled at a time inside a task; a longer single text is handled whole.
SLICE_BYTES = 1 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "documents")


def landed(df: DataFrame, label: str) -> str:
    """Write ``df`` as Parquet to a new folder in the shared run folder and return that folder."""
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared run folder and return a reader of those files.

    The written table is computed once, is the same for every later reader,
    and outlives the executors that wrote it.
    """
    return df.sparkSession.read.schema(df.schema).parquet(landed(df, label))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the id, as decimal text, leaves ``part`` when divided by ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def tokenizer_json(file: str, folder: str | None = None) -> str:
    """The tokenizer file's text, from ``folder`` or the folder that TOKENIZER_DIR names.

    Tasks get the text itself, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows holding about ``limit`` bytes of ``text`` at most."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = size = 0
        for row, length in enumerate(lengths.tolist()):
            if size + length > limit and row > start:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if start < batch.num_rows:
            yield batch.slice(start)
