"""Log-probabilities of whole texts under a language model of the corpus.

The model is a weighted backoff automaton.  Every word and every word pair
seen in training is a state, reached by reading it.  From a state, an arc for
each word seen after it carries that n-gram's share of the state's count; a
failure arc leads from a pair to its last word, and from a word to the root.
Its weight follows from the counts: the less often a state was seen, the more
of its probability it passes on.  The root has an arc for every word, and
unseen words share what is taken off the seen ones.  In each state, the
probabilities of all words add up to 1.  A text starts in the state of the
text end.

Neither corpus nor model fits in one place, so they meet in parts.  Texts are
written as blocks of some million words, each with its own vocabulary.  A
block asks for the training counts of its distinct n-grams, sending along its
own; the counts are summed by key and returned.  A block then has
the part of the automaton that its texts can reach, and walks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, held_out, slices, staged
from tidemark.llm.words import HASHED_BYTES, mix, values, word_hashes

HELD_OUT = (5, 1)
BLOCK_WORDS = 2_000_000
# Keys of n-grams of one length that one task sums up.
KEYS_PER_TASK = 3_000_000
TEXT_END = values(1, 5)[0]
# Pairs and triples are known by so many bits of their hash: fewer than one in 1,000 clash among 10**13 of them.
GRAM_BITS = 56


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers; sorted ones are best given as differences."""
    raw = numbers.astype("<u8").view("u1").reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(blob: bytes) -> np.ndarray:
    n = int.from_bytes(blob[:8], "little")
    raw = pa.decompress(blob[8:], n * 8, codec="zstd", asbytes=True)
    return np.frombuffer(raw, "u1").reshape(8, n).T.copy().view("<u8").reshape(n)


def rising(keys: np.ndarray) -> np.ndarray:
    """Differences of sorted keys, to be undone by a running sum."""
    return np.diff(keys, prepend=np.uint64(0))


def blocks(docs: DataFrame, excluded: Column) -> DataFrame:
    """Texts as blocks of word numbers.

    A block has the sorted hashes of its distinct words (``vocabulary``), the
    ``words`` of all its texts as places in it, each text closed by the text
    end, and per text its id, its length and whether it is ``excluded`` from
    training.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, held, lengths, words, size = TaskContext.get().partitionId() << 32, [], [], [], [], 0

        def block() -> pa.RecordBatch:
            vocabulary, places = np.unique(np.concatenate(words), return_inverse=True)
            row = {"block": number, "ids": pa.concat_arrays(ids).to_pylist(), "excluded": pa.concat_arrays(held).to_pylist(), "lengths": np.concatenate(lengths), "vocabulary": pack(rising(vocabulary)), "words": pack(places)}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("excluded", pa.list_(pa.bool_())), ("lengths", pa.list_(pa.int64())), ("vocabulary", pa.binary()), ("words", pa.binary())])
        for part in slices(batches, "text", HASHED_BYTES):
            hashes, at = word_hashes(part.column("text"))
            ids.append(part.column("doc_id"))
            held.append(part.column("excluded"))
            lengths.append(np.diff(at) + 1)
            words.append(np.insert(hashes, at[1:], TEXT_END))
            size += len(words[-1])
            if size >= BLOCK_WORDS:
                yield block()
                number, size = number + 1, 0
                for held_back in (ids, held, lengths, words):
                    held_back.clear()
        if words:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), excluded.alias("excluded"))
    return rows.mapInArrow(run, "block long, ids array<long>, excluded array<boolean>, lengths array<long>, vocabulary binary, words binary")


class Block:
    """A block's words, pairs and triples, in the order in which their counts are asked for."""

    def __init__(self, vocabulary: bytes, words: bytes, lengths: np.ndarray, excluded: np.ndarray) -> None:
        self.vocabulary = np.cumsum(unpack(vocabulary), dtype="u8")
        self.words = unpack(words).astype("i8")
        self.starts = np.cumsum(lengths) - lengths
        self.training = np.repeat(~np.asarray(excluded, bool), lengths)
        self.before = np.roll(self.words, 1)
        self.before[self.starts] = np.searchsorted(self.vocabulary, TEXT_END)
        self.pair_keys, self.pair = self._longer(self.vocabulary, self.before)
        # A text's first word has one word before it, the text end; its triple is not used.
        self.pair_before = np.roll(self.pair, 1)
        self.triple_keys, self.triple = self._longer(self.pair_keys, self.pair_before)

    def _longer(self, keys: np.ndarray, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all contexts followed by their word, and which of them each place of the texts has."""
        grams, place = np.unique(context * len(self.vocabulary) + self.words, return_inverse=True)
        first, last = np.divmod(grams, len(self.vocabulary))
        longer = mix(keys[first] * np.uint64(3) + self.vocabulary[last]) >> np.uint64(64 - GRAM_BITS)
        order = np.argsort(longer)
        rank = np.empty(len(order), "i8")
        rank[order] = np.arange(len(order))
        return longer[order], rank[place]

    def requests(self, tasks: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words, pairs and triples, by the task that sums them: keys and own training counts."""
        grams = ((self.vocabulary, self.words, 64), (self.pair_keys, self.pair, GRAM_BITS), (self.triple_keys, self.triple, GRAM_BITS))
        counted = self.training.copy()
        for length, (keys, places, bits) in enumerate(grams, 1):
            if length == 3:
                counted[self.starts] = False
            counts = np.bincount(places[counted], minlength=len(keys))
            edges = np.searchsorted(keys, np.array([(t << bits) // tasks for t in range(1, tasks)], "u8"))
            for task, (k, c) in enumerate(zip(np.split(keys, edges), np.split(counts, edges), strict=True)):
                if len(k):
                    yield length, task, k, c


def ask(texts: DataFrame, tasks: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["vocabulary"], row["words"], np.array(row["lengths"]), np.array(row["excluded"]))
                rows = [{"length": n, "task": t, "block": row["block"], "keys": pack(rising(k)), "counts": pack(c)} for n, t, k, c in block.requests(tasks)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("length", pa.int32()), ("task", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    return texts.select("block", "lengths", "excluded", "vocabulary", "words").mapInArrow(run, "length int, task long, block long, keys binary, counts binary")


def answer(requests: DataFrame) -> DataFrame:
    """Sum the counts of each key over all blocks and give every block the sums that it asked for.

    A row without a block tells how many keys the task got, and how many of
    them occur in training, once, and twice.
    """

    def run(key: tuple, asked: pd.DataFrame) -> pd.DataFrame:
        asked = asked.sort_values("block")
        parts = [np.cumsum(unpack(k), dtype="u8") for k in asked["keys"]]
        known, place = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(place, np.concatenate([unpack(c) for c in asked["counts"]]), len(known)).astype("i8")
        back = np.split(sums[place], np.cumsum([len(p) for p in parts])[:-1])
        rows = [(*key, b, pack(c), None, None, None, None) for b, c in zip(asked["block"], back, strict=True)]
        rows.append((*key, None, None, len(known), int((sums > 0).sum()), int((sums == 1).sum()), int((sums == 2).sum())))
        frame = pd.DataFrame(rows, columns=["length", "task", "block", "counts", "keys", "seen", "once", "twice"])
        return frame.astype({c: "Int64" for c in ("block", "keys", "seen", "once", "twice")})

    schema = "length int, task long, block long, counts binary, keys long, seen long, once long, twice long"
    return requests.groupBy("length", "task").applyInPandas(run, schema)


def score_texts(docs: DataFrame, excluded: Column) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row of ``docs``.

    Tokens are the words, A-Z lower-cased, and the text end.  ``score`` is the
    log10 probability of the text under the model learnt from all rows that
    are not ``excluded``; ``base_score`` that of single tokens with a half
    added to each count.  A null or empty text consists of its end.  Repeated
    rows train and are scored each.  Without any training row all scores
    are 0.
    """
    texts = staged(blocks(docs, excluded), "text-blocks")
    trained = F.aggregate(F.arrays_zip("lengths", "excluded"), F.lit(0).cast("long"), lambda n, x: n + F.when(x.excluded, 0).otherwise(x.lengths))
    total, train = (int(x or 0) for x in texts.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)), F.sum(trained)).first())
    counts = staged(answer(ask(texts, 1 + total // KEYS_PER_TASK)), "word-counts")
    totals = {r.length: r for r in counts.groupBy("length").agg(*(F.sum(c).alias(c) for c in ("keys", "seen", "once", "twice"))).collect()}
    kinds, seen, once, twice = ((totals[1][c] for c in ("keys", "seen", "once", "twice")) if totals else (0, 0, 0, 0))
    discount = once / max(1, once + 2 * twice) or 0.5
    # Backoff passes on as much as so many more readings of a state would: the words that follow a state on average.
    followers = {n: totals[n]["seen"] / max(1, totals[n - 1]["seen"]) if totals else 0.0 for n in (2, 3)}

    def walk(text: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
        if text.empty:
            return pd.DataFrame(columns=columns)
        row = text.iloc[0]
        block = Block(row["vocabulary"], row["words"], row["lengths"], row["excluded"])
        counted = counted.sort_values("task")
        word, pair, triple = (np.concatenate([unpack(c) for c in counted.loc[counted["length"] == n, "counts"]]).astype("f8") for n in (1, 2, 3))
        base = np.log10((word + 0.5) / (train + 0.5 * (seen + 1)))
        # From the root: discounted shares, and the discounts in equal parts for all words that occur and one that never does.
        root = (np.maximum(word - discount, 0) + discount * seen / (kinds + 1)) / train if train else np.ones(len(word))
        step = root[block.words]
        if train:
            step = (pair[block.pair] + followers[2] * step) / (word[block.before] + followers[2])
            state = pair[block.pair_before] + followers[3]
            longer = (triple[block.triple] + followers[3] * step) / np.where(state > 0, state, 1)
            longer[block.starts] = step[block.starts]
            step = np.where(state > 0, longer, step)
        step = np.log10(step)
        per_text = lambda x: np.add.reduceat(x, block.starts)
        known = per_text((word > 0)[block.words].astype("i8"))
        ids = pd.array(row["ids"], "Int64") if not any(pd.isna(row["ids"])) else pd.array([None if pd.isna(i) else int(i) for i in row["ids"]], "Int64")
        return pd.DataFrame(dict(zip(columns, (ids, row["lengths"], known, train, per_text(base[block.words]), per_text(step)), strict=True)))

    sums = counts.where("block is not null").select("block", "length", "task", "counts")
    return texts.groupBy("block").cogroup(sums.groupBy("block")).applyInPandas(
        walk, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under the model of those that are not held out."""
    outside = held_out(F.col("doc_id"), *HELD_OUT)
    return score_texts(documents(spark, folder), outside).withColumn("held_out", outside)
