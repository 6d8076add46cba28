"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Both tokenizers' tokens cut a text's bytes.  Where both end a token, a group
closes; within a group, tokens of the two whose byte ranges overlap are
linked.  Over the whole corpus, the number of documents that link two ids
tells which id of one vocabulary answers to an id of the other.

Tokens of neither tokenizer go on from a word to a space, new line, full stop
or comma after it, so texts are aligned in chunks that end there, and each
distinct chunk once while it is remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.library_tokens import ONE_WORD, byte_letters
from tidemark.llm.tables import documents, slices, staged, tokenizer_json

FIRST_TOKENIZER, SECOND_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A single new line between words, a word of Latin letters, or anything up to the next space or new line after a word.
CHUNKS = re.compile(r"\n(?=\S)| ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[., \n]|$)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# Memory for the chunks that a Python worker remembers, and chunks looked up in one go.
REMEMBERED_BYTES, CHUNKS_AT_ONCE = 192 << 20, 1 << 15
# Id pairs whose counts every task holds; links of rarer pairs are looked up in a join.
HELD_PAIRS = 1 << 18

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"


def common_ends(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Places in both ascending lists that hold the same value.

    The shorter list drives the search: for each of its values, doubling steps
    through the longer one find a span, and a binary search the place in it.
    """
    if len(a) > len(b):
        return [(i, j) for j, i in common_ends(b, a)]
    found, at, size = [], 0, len(b)
    for i, end in enumerate(a):
        if at == size:
            break
        if b[at] < end:
            step, past = 1, at + 1
            while past < size and b[past] < end:
                step *= 2
                at, past = past, past + step
            at = bisect_left(b, end, at + 1, min(past, size)) if step > 1 else past
            if at == size:
                break
        if b[at] == end:
            found.append((i, at))
            at += 1
    return found


class Chunk(NamedTuple):
    """Token counts, groups as text, and each linked id pair of a chunk as a 64-bit ``a << 32 | b``."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


def align(a: Sequence[int], a_ends: Sequence[int], b: Sequence[int], b_ends: Sequence[int]) -> Chunk:
    """Group and link two token sequences over the same bytes; ``*_ends`` are the tokens' end offsets."""
    groups, links, i, j = [], [], 0, 0
    for last_i, last_j in common_ends(a_ends, b_ends):
        some_a, some_b = a[i : last_i + 1], b[j : last_j + 1]
        groups.append(",".join(map(str, some_a)) + "|" + ",".join(map(str, some_b)))
        if len(some_a) == 1 or len(some_b) == 1:
            links += [x << 32 | y for x in some_a for y in some_b]
        else:
            for k, x in enumerate(some_a, i):
                # A token overlaps those of the other side from its start's rank to its end's.
                first = bisect_right(b_ends, a_ends[k - 1] if k else 0, j, last_j + 1)
                past = bisect_left(b_ends, a_ends[k], first, last_j + 1) + 1
                links += [x << 32 | y for y in b[first:past]]
        i, j = last_i + 1, last_j + 1
    return Chunk(len(a), len(b), ";".join(groups), array("q", links).tobytes())


class Aligner:
    """Aligns texts by chunks; a remembered chunk is None if a tokenizer changes its bytes."""

    def __init__(self, tokenizer: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        from tokenizers import Tokenizer

        self._first = Tokenizer.from_str(tokenizer)
        self._first.no_truncation()
        self._first.no_padding()
        self._first.encode_special_tokens = True
        self._model, self._letters = self._first.model, byte_letters()
        letters = {ord(letter): byte for byte, letter in self._letters.items()}
        self._first_bytes = {i: token.translate(letters).encode("latin-1", "replace") for token, i in self._first.get_vocab().items()}

        # Chunks carry their own spaces, so the model is not to add one.
        plain = sentencepiece_model_pb2.ModelProto.FromString(model)
        plain.normalizer_spec.add_dummy_prefix = False
        self._second = SentencePieceProcessor(model_proto=plain.SerializeToString())
        names = [piece.piece for piece in plain.pieces]
        if any(re.search(r"[^\s▁][▁ \n]|[A-Za-zÀ-ÖØ-öø-ÿ][.,]", name) for name in names):
            raise ValueError("pieces of the second tokenizer go on after a word's end")
        self._second_bytes = [bytes([int(n[1:-1], 16)]) if self._second.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        # Chunks asked for of late, and those before them; the latter are forgotten when the former fill their share.
        self._recent: dict[str, Chunk | None] = {}
        self._older: dict[str, Chunk | None] = {}
        self._size = 0

    def _align(self, chunk: str) -> Chunk | None:
        if ONE_WORD.fullmatch(chunk):  # goes to the model as it is
            a = [token.id for token in self._model.tokenize(chunk.encode().decode("latin-1").translate(self._letters))]
        else:
            a = self._first.encode(chunk, add_special_tokens=False).ids
        b = self._second.encode(chunk)
        a_bytes, b_bytes = [self._first_bytes[i] for i in a], [self._second_bytes[i] for i in b]
        if b"".join(a_bytes) == chunk.encode() == b"".join(b_bytes):
            return align(a, [*accumulate(map(len, a_bytes))], b, [*accumulate(map(len, b_bytes))])
        return None

    def _look_up(self, chunks: set[str]) -> None:
        """Put the alignment of every chunk among the recent ones."""
        if self._size > REMEMBERED_BYTES // 2:
            self._older, self._recent, self._size = self._recent, {}, 0
        for chunk in chunks.difference(self._recent):
            found = self._recent[chunk] = self._older[chunk] if chunk in self._older else self._align(chunk)
            # With what Python needs for the objects.
            self._size += 300 + len(chunk) + (len(found.groups) + len(found.links) if found else 0)

    def __call__(self, text: str | None) -> Chunk:
        """The alignment of a space and ``text``; empty if the text is, or if a tokenizer changes its bytes."""
        parts, found = CHUNKS.finditer(" " + text) if text else iter(()), []
        while block := [m[0] for m in islice(parts, CHUNKS_AT_ONCE)]:
            self._look_up(set(block))
            aligned = [self._recent[c] for c in block]
            if None in aligned:
                return Chunk(0, 0, "", b"")
            found.append(joined(aligned))
        return found[0] if len(found) == 1 else joined(found)


def joined(chunks: list[Chunk]) -> Chunk:
    n_a, n_b, groups, links = zip(*chunks, strict=True) if chunks else ((), (), (), ())
    return Chunk(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: bytes) -> Aligner:
    """This Python worker's aligner; it stays warm from task to task."""
    return Aligner(tokenizer, model)


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Align both tokenizers' tokens of every whole text of ``docs``.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``; ``pairs``
    holds the distinct linked id pairs, as ``a << 32 | b``, and ``times`` how
    often each is linked.  Null and empty texts, and texts whose bytes a
    tokenizer changes, have no tokens.  Repeated rows are aligned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
        for part in slices(batches, "text", 1 << 20):
            found = [aligner(tokenizer, model)(text) for text in part.column("text").to_pylist()]
            pairs, times = zip(*(np.unique(np.frombuffer(c.links, "i8"), return_counts=True) for c in found), strict=True)
            ends = pa.array(np.cumsum([0, *map(len, pairs)], dtype="i4"))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values))) for values in (pairs, times)]
            numbers = [pa.array(column, pa.int64()) for column in zip(*((c.n_a, c.n_b, c.groups.count("|"), len(c.links) // 8) for c in found), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *numbers, pa.array([c.groups for c in found]), *lists], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For every id pair, the number of documents that link it (``n``) and whether none is linked in more with its first id (``best``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    counts = staged(aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))
    return counts.select("pair", "n", first).join(most, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_agreement(aligned: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Add to aligned texts ``count_sum``, the sum of all links' counts, and ``n_best``, the links that are their first id's best.

    A pair's count is the number of rows of ``aligned`` that link it.  Tasks
    hold the counts of the ``held_pairs`` most frequent pairs at most; what a
    text links beside them is summed up by a join.  ``aligned`` is read
    several times, so it should be a written table.
    """
    spark = aligned.sparkSession
    counts = staged(pair_counts(aligned), "pairs")
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    fitting = [r.power for r, total in zip(sizes, accumulate(r["count"] for r in sizes), strict=True) if total <= held_pairs]
    least = 2 ** min(fitting, default=62)
    held = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    table = spark.sparkContext.broadcast((held["pair"].to_numpy("i8"), held["n"].to_numpy("i8"), held["best"].to_numpy("i8")))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in batches:
            lists = batch.column("pairs")
            pairs, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = []
            for values in (best, n):
                total = np.zeros(len(lists), "i8")
                np.add.at(total, row[hit], values[at[hit]] * times[hit])
                sums.append(pa.array(total))
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~hit], minlength=len(lists)))).astype("i4"))
            rest = [pa.ListArray.from_arrays(ends, pa.array(values[~hit])) for values in (pairs, times)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *sums, *rest], [*kept, "n_best", "count_sum", "pairs", "times"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name in kept]
    found = aligned.mapInArrow(total, ", ".join([*fields, "n_best long, count_sum long, pairs array<long>, times array<long>"]))
    if len(fitting) == len(sizes):
        return found.drop("pairs", "times")
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "agreement")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    rare = counts.where(F.col("n") < least).join(links, F.col("pair") == F.col("pairs")).groupBy("row")
    sums = rare.agg(F.sum(F.col("best").cast("long") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more"))
    whole = found.drop("pairs", "times").join(sums, "row", "left").na.fill(0, ["more_best", "more"])
    return whole.withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more")}).drop("row", "more_best", "more")


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How two public tokenizers' tokens meet in every document, with a digest of the groups that they form."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SECOND_TOKENIZER), "rb") as f:
        aligned = align_tokens(documents(spark, folder), tokenizer_json(FIRST_TOKENIZER), f.read())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return with_agreement(staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-texts"))
