"""Byte-pair encoding and decoding of whole texts.

A word starts as a doubly linked list of symbols.  A priority queue holds
the ranks of its possible merges; the best merge is applied, its neighbours'
new merges are queued, and entries whose symbols have changed meanwhile are
skipped when they come up.  Decoding joins vocabulary strings.

The tokenizer file gives vocabulary, merge ranks and special tokens.  It must
be of the lower-casing kind with word ends (``</w>``) that drops white space.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.library_tokens import DROPPING, WHITE_SPACE, byte_letters
from tidemark.llm.tables import documents, slices, tokenizer_json

TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+")
CACHED_CHUNKS = 300_000


def normalized(text: str) -> str:
    """Composed (NFC) and lower-cased character by character."""
    if text.isascii():
        return text.lower()
    return "".join(c.lower() for c in unicodedata.normalize("NFC", text))


class BytePairCodec(dict):
    """Maps white-space-free chunks to their token ids (packed 32-bit integers); encodes a missing one on first use."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._end: str = model["end_of_word_suffix"] or ""
        self._ranks = {tuple(m if isinstance(m, list) else m.split(" ")): r for r, m in enumerate(model["merges"])}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")" if self._special else "(?!)")
        self._letters = byte_letters()
        self._pieces: dict[str, bytes] = {}
        self._strings = [""] * (1 + max([*self._ids.values(), *self._special.values()]))
        for string, i in chain(self._ids.items(), self._special.items()):
            self._strings[i] = string

    def merge(self, piece: str) -> list[int]:
        """Ids of one piece of a word, given in byte letters."""
        symbols: list[str | None] = [*piece[:-1], piece[-1] + self._end]
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        ranks = self._ranks
        rank = ranks.get
        queue = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)) if (r := rank(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right < 0 or (symbols[left], symbols[right]) != pair:
                continue  # stale: one of the two symbols has been merged since
            symbols[left], symbols[right] = pair[0] + pair[1], None
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            for i in (before[left], left):
                if i >= 0 and after[i] >= 0:
                    new = (symbols[i], symbols[after[i]])
                    if (r := rank(new)) is not None:
                        heapq.heappush(queue, (r, i, new))
        return [self._ids[s] for s in symbols if s is not None and s in self._ids]

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) >= CACHED_CHUNKS:
                self._pieces.clear()
            ids = array("i", self.merge(piece.encode().decode("latin-1").translate(self._letters))).tobytes()
            self._pieces[piece] = ids
        return ids

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if chunk.isascii() and chunk.isalpha():
            ids = self._piece(chunk.lower())
        else:
            ids = b""
            for part in self._split_special.split(chunk):
                if part in self._special:
                    ids += array("i", [self._special[part]]).tobytes()
                else:
                    ids += b"".join(map(self._piece, PIECES.findall(normalized(part))))
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; a null text has none."""
        return np.frombuffer(b"".join(map(self.__getitem__, DROPPING.findall(text or ""))), "i4")

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of ``ids``, joined by a space as the file names no decoder."""
        return " ".join(map(self._strings.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(tokenizer_json: str) -> BytePairCodec:
    """This Python worker's codec; its cache stays warm from task to task."""
    return BytePairCodec(tokenizer_json)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs``.

    ``tokenizer`` is the tokenizer file's text.  A null or empty text has no
    ids.  Repeated rows are encoded each; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = codec(tokenizer).encode
        for part in slices(batches, "text"):
            rows = [to_ids(t) for t in part.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, rows)], dtype="i4")
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text that ``token_ids`` stand for (null ids: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_text = codec(tokenizer).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [to_text(i.values.to_numpy().tolist() if i.is_valid else []) for i in part.column("token_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded text."""
    tokenizer = tokenizer_json(TOKENIZER_FILE)
    rows = decode(encode(documents(spark, folder), tokenizer), tokenizer)
    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
