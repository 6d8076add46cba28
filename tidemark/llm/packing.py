"""Packing tokenized documents into fixed-length training sequences.

Each task packs its documents as they come, holding a fixed number of open
windows.  A piece goes to the open window that it fills best.  When it fits
none, the fullest window is topped up with the piece's head and emitted, so
emitted windows have no padding.  A task's last open windows are merged into
one, and those leftovers are merged across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.library_tokens import chunk_ids
from tidemark.llm.tables import documents, slices, staged, tokenizer_json

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
# Leftovers of this many tasks (under one sequence each) are merged together.
TASKS_PER_MERGE = 2048
# Sequence numbers a task or a merge may use.
ID_BLOCK = 1 << 32

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


@dataclass
class Piece:
    """A run of one document's ids (little-endian unsigned 32-bit integers)."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[: 4 * at])
        return head, Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[4 * at :])


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


class Packer:
    """Best-fit packing with at most ``open_windows`` windows held open."""

    def __init__(self, tokens: int, open_windows: int) -> None:
        self._tokens, self._most, self._open = tokens, open_windows, []

    def place(self, piece: Piece) -> Iterator[Window]:
        """Put a piece away; yield the windows that it completes."""
        while piece.length:
            if piece.length >= self._tokens:
                full = Window(self._tokens)
                head, piece = piece.cut(self._tokens)
                full.add(head)
                yield full
                continue
            fitting = [w for w in self._open if w.free >= piece.length]
            if fitting:
                window = min(fitting, key=lambda w: w.free)
            elif len(self._open) < self._most:
                window = Window(self._tokens)
                self._open.append(window)
            else:
                window = min(self._open, key=lambda w: w.free)
            head, piece = piece.cut(min(window.free, piece.length))
            window.add(head)
            if not window.free:
                self._open.remove(window)
                yield window

    def finish(self) -> Iterator[Window]:
        """Merge the open windows; all but the last one yielded are full."""
        left, self._open, self._most = sorted(self._open, key=lambda w: w.free), [], 1
        for window in left:
            for piece in window.pieces:
                yield from self.place(piece)
        yield from self._open
        self._open = []


def _rows(window: Window, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for p in window.pieces:
        yield p.doc_id, p.start, p.length, p.doc_tokens, p.ids, sequence_id, offset
        offset += p.length


def pack(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` and return the pieces of sequences of at most ``tokens`` ids.

    A piece holds ``length`` of its document's ``doc_tokens`` ids from
    ``start`` on, as little-endian unsigned 32-bit ``ids``, and lies at
    ``offset`` in ``sequence_id``.  Every id, the closing ``end_id``
    included, is in exactly one piece.  Null and empty texts consist of the
    end id.  Repeated rows are packed each.  Only the last sequence of each
    merge of leftovers can be short.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
        encode, end = chunk_ids(tokenizer, True).encode, np.array([end_id], "<u4").tobytes()
        packer, next_id, rows = Packer(tokens, open_windows), TaskContext.get().partitionId() * ID_BLOCK, []

        def batch() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
            rows.clear()
            return made

        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                for window in packer.place(Piece(doc_id, 0, len(ids) // 4, ids)):
                    rows += _rows(window, next_id)
                    next_id += 1
            if rows:
                yield batch()
        for window in packer.finish():
            rows += _rows(window, next_id if not window.free else -1 - TaskContext.get().partitionId())
            next_id += 1
        if rows:
            yield batch()

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        packer, done = Packer(tokens, 1), []
        for p in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            done += packer.place(Piece(None if pd.isna(p.doc_id) else int(p.doc_id), p.start, p.doc_tokens, p.ids))
        done += packer.finish()
        first = -(int(key[0]) + 1) * ID_BLOCK
        rows = [row for k, window in enumerate(done) for row in _rows(window, first + k)]
        frame = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])
        return frame.astype({"doc_id": "Int64"})

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    packed = staged(source.mapInArrow(run, PIECE), "packed")
    leftovers = packed.where("sequence_id < 0").groupBy(F.expr(f"(-1 - sequence_id) div {TASKS_PER_MERGE}")).applyInPandas(merge, PIECE)
    return packed.where("sequence_id >= 0").unionByName(leftovers)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents and return every piece with a checksum of its ids."""
    pieces = pack(documents(spark, folder), tokenizer_json(TOKENIZER_FILE))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
