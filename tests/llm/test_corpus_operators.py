"""Corpus operators against plain brute-force versions, on small rows that the tests make up."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import bpe, exact_dedup, language_model, library_tokens, licenses, near_dedup, neighbours, packing, quality, token_files, toxicity
from tidemark.llm.tables import tokenizer_json

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, component_id string, score int"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, white space, copies, near copies, special tokens, a very long text, a repeated row."""
    base = words(60, 1)
    texts = [None, "", " \n\t ", "One", "one", "Mit License. The MIT license!", "a <|endoftext|> b", "x  y\x1c Z 'll 12", " ".join(words(30_000, 2))]
    texts += [" ".join(base), " ".join(base).upper()] + [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 1, 59, 30)]
    texts += [" ".join(words(20, 10 + k)) for k in range(25)]
    made = list(enumerate(texts))
    return made + [made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_library_and_decodes(docs, rows, empty):
    file = tokenizer_json(bpe.TOKENIZER_FILE)
    library = Tokenizer.from_str(file)
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, file), file).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.decode(bpe.encode(empty, file), file).count() == 0


def test_packing_covers_every_token_once(docs, rows, empty):
    file = tokenizer_json(packing.TOKENIZER_FILE)
    library = Tokenizer.from_str(file)
    pieces = packing.pack(docs, file, tokens=256, open_windows=4).collect()
    sequences, found = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0 and sum(parts[-1]) <= 256
    assert sum(sum(max(p)) < 256 for p in sequences.values()) == 1
    for i, text in dict(rows).items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        times = sum(j == i for j, _ in rows)
        assert sorted(x for _, part in found[i] for x in part) == sorted(ids * times)
        if times == 1:
            assert [x for _, part in sorted(found[i]) for x in part] == ids
    assert packing.pack(empty, file).count() == 0


@pytest.mark.parametrize("keeps_space", [True, False])
def test_words_with_signs_have_the_library_s_ids(keeps_space):
    file = tokenizer_json(packing.TOKENIZER_FILE if keeps_space else token_files.TOKENIZER_FILE)
    library, own = Tokenizer.from_str(file), library_tokens.ChunkIds(file, keeps_space)
    draw = random.Random(3)
    parts = ["a", "É", "ß", "I", " ", "  ", "\n", "'s", "'", ".", ",", "***", "!?", "<|endoftext|>", "|>", "=", "\u0338", "\u0301", "3", "_"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 10)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_remembered_chunks_take_bounded_memory():
    own = library_tokens.ChunkIds(tokenizer_json(packing.TOKENIZER_FILE), True)
    most = 0
    for start in range(0, 900_000, 50_000):
        own.encode(" ".join(map("{:x}".format, range(start, start + 50_000))))
        most = max(most, sys.getsizeof(own) + sum(sys.getsizeof(chunk) + sys.getsizeof(ids) for chunk, ids in own.items()))
    assert most < 100 << 20


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    file = tokenizer_json(token_files.TOKENIZER_FILE)
    library = Tokenizer.from_str(file)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), file)
    files = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    for r in files.collect():
        assert r.token_ids == library.encode(dict(rows)[r.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
    start = 0
    for r in token_files.locate(files).orderBy("doc_id", "start").collect():
        assert r.start == start
        start += r.n_tokens
    token_files.write_token_files(empty, str(tmp_path / "none"), file)
    assert token_files.locate(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.length(text).cast("string")], ids=["sha256", "clashing"])
def test_exact_duplicates(docs, rows, empty, digest):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(FOLD)].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs, digest).collect()}
    assert got == {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert exact_dedup.exact_duplicates(empty, digest).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows, empty):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    component[i] = min(component[i], component[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_bucket_is_joined_by_stars(spark):
    """Made-up family: 60 texts that each differ from one base text in their own word."""
    base = words(200, 3)
    texts = [" ".join(base[: 3 * k] + [f"own{k}"] + base[3 * k + 1 :]) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    assert {r.component_id for r in near_dedup.near_duplicates(docs).collect()} == {0}


def test_pairs_within_a_family_below_the_threshold(spark):
    """Made-up family: 600 texts of one template, 83 percent alike; the first fifty pairs share three more words, which makes 85.4 percent."""
    base = words(200, 6)
    own = [[f"own{k}x{i}" for i in range(20)] for k in range(600)]
    for k in range(0, 100, 2):
        own[k + 1][:3] = own[k][:3]
    docs = spark.createDataFrame([(k, " ".join(base + mine)) for k, mine in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {k: k - k % 2 if k < 100 else k for k in range(600)}


def test_pipeline_drops_near_copies_from_80_percent(spark):
    """Made-up texts: four changed words of 200 leave 176 of 216 shingles in common (81 percent), five leave 171 of 221 (77 percent)."""
    changed = lambda base, n: " ".join(f"own{k}" if k % 30 == 20 and k < 30 * n else w for k, w in enumerate(base))
    first, second = words(200, 4), words(200, 5)
    docs = spark.createDataFrame(list(enumerate([" ".join(first), changed(first, 4), " ".join(second), changed(second, 5)])), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3}


def test_license_scan():
    n, notices, tags = licenses.scan("The MIT license, or\nSPDX-License-Identifier: (MIT OR GPL-2.0-only WITH x-exception) AND Apache-2.0 */\nGeneral Public  License")
    assert [(x["label"], x["word"]) for x in notices] == [("mit", 1), ("gpl", n - 3)]
    assert tags[0]["labels"] == ["apache", "gpl", "mit"] and tags[0]["freedom"] == 0.9
    assert licenses.postfix("a OR b AND (c OR d)") == ["a", "b", "c", "d", "or", "and", "or"]
    assert licenses.evaluate("AND )(") == (set(), 0.0)
    assert licenses.scan(None) == (0, [], [])


def test_language_model(docs, rows, empty):
    """Scores equal a plain version that walks dictionaries of n-grams; in every state all words add up to 1."""
    outside = F.col("doc_id") % 5 == 1
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD)) + [""]) for i, t in rows]
    seen = {n: collections.Counter() for n in (1, 2, 3)}
    after = {n: collections.Counter() for n in (1, 2, 3)}
    for i, w in texts:
        for k in range(len(w)) if i % 5 != 1 else ():
            for n in (1, 2, 3) if k else (1, 2):
                gram = tuple(["", *w][k + 2 - n : k + 2])
                seen[n][gram] += 1
                after[n][gram[:-1]] += 1
    total, kinds = sum(seen[1].values()), len(seen[1])
    once, twice = (sum(c == k for c in seen[1].values()) for k in (1, 2))
    discount = once / (once + 2 * twice)
    every = {x for _, w in texts for x in w}

    def chance(state, word):
        if not state:
            return (max(seen[1][word,] - discount, 0) + discount * kinds / (len(every) + 1)) / total
        n = len(state) + 1
        weight = len(seen[n]) / len(seen[n - 1])
        return (seen[n][*state, word] + weight * chance(state[1:], word)) / (after[n][state] + weight)

    got = {r.doc_id: r for r in language_model.score_texts(docs, outside).collect()}
    for i, w in texts:
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum((x,) in seen[1] for x in w), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[1][x,] + 0.5) / (total + 0.5 * (kinds + 1))) for x in w))
        assert got[i].score == pytest.approx(sum(math.log10(chance(tuple(["", *w][max(0, k - 1) : k + 1]), x)) for k, x in enumerate(w)))
    for state in ((), ("",), ("", "one"), tuple(texts[9][1][3:5]), ("never", "seen")):
        assert sum(chance(state, x) for x in [*every, "neither"]) == pytest.approx(1)
    assert language_model.score_texts(empty, outside).count() == 0


def test_unseen_words_are_less_likely_than_rare_ones(spark):
    """Made-up texts: ten unseen words score below ten that occur once, and those below common ones."""
    common, rare = words(30, 40), [f"rare{k}" for k in range(200)]
    train = [(k, " ".join(random.Random(k).choices(common, k=40) + [rare[k]])) for k in range(200)]
    asked = [(1000, " ".join(f"new{k}" for k in range(10))), (1001, " ".join(rare[:20:2])), (1002, " ".join(common[:10]))]
    scored = language_model.score_texts(spark.createDataFrame(train + asked, "doc_id long, text string"), F.col("doc_id") >= 1000)
    unseen, seldom, often = (r.score for r in scored.where("doc_id >= 1000").orderBy("doc_id").collect())
    assert unseen < seldom < often


def test_nearest_vectors(spark):
    """Made-up vectors of unequal length, with ties, a zero vector, nulls and a non-finite component."""
    x = np.random.default_rng(1).normal(size=(400, 16))
    x[50] = x[7]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [0.0] * 16), (402, [None] * 16), (403, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    hits = 0
    for q in range(0, 400, 20):
        score = x @ x[q]
        score[q] = -np.inf
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert [r.score for r in mine] == pytest.approx([score[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(np.argsort(-score)[:5].tolist()))
    assert len(found) == 100 and hits >= 90
    few = spark.createDataFrame(data[:4], "vec_id long, embedding array<double>")
    assert neighbours.nearest(few, F.col("vec_id") == 0).count() == 3


@pytest.mark.parametrize("spread", [0.0, 0.7], ids=["one long vector", "spread lengths"])
def test_nearest_vectors_of_unequal_length(spark, spread):
    """Made-up vectors: one is ten times as long as the others, which have one length or widely spread ones."""
    draw = np.random.default_rng(2)
    x = draw.normal(size=(8000, 64))
    x *= np.exp(spread * draw.normal(size=(8000, 1))) / np.linalg.norm(x, axis=1, keepdims=True)
    x[3] *= 10 * np.linalg.norm(x, axis=1).max() / np.linalg.norm(x[3])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in range(0, 8000, 100):
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(found[q] & set(np.argsort(-score)[:20].tolist()))
    assert hits >= 0.9 * 80 * 20


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in ((toxicity.toxicity_scores, "toxic", 0.98), (quality.quality_scores, "quality", 0.99)):
        judged = scores(spark, folder).join(labels, "doc_id").where("held_out")
        assert judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_classifiers_without_examples(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.score for r in toxicity.score(docs, toxicity.fitted(docs, none)).collect()} == {0.25}
    assert {r.score for r in quality.score(docs, quality.fitted(docs, none)).collect()} == {0.5}


def test_quality_is_learnt_from_all_pairs(spark):
    """Made-up measures of two overlapping kinds of text."""
    draw = np.random.default_rng(5)
    labels = (np.arange(900) % 3 == 0).astype(int)
    rows = draw.normal(size=(900, len(quality.measures(pa.array([""]))[0]))) + labels[:, None] * np.linspace(0, 0.8, 16)
    examples = spark.createDataFrame([(int(label), row.tolist()) for label, row in zip(labels, rows, strict=True)], "label int, measures array<double>")
    model = quality.fit(examples.repartition(5))
    x, strengths = (rows - rows.mean(axis=0)) / rows.std(axis=0), model.strength(rows)
    lose = 1 / (1 + np.exp(strengths[labels == 1][:, None] - strengths[labels == 0]))
    slope = (lose.sum(axis=1) @ x[labels == 1] - lose.sum(axis=0) @ x[labels == 0]) / lose.size
    assert np.abs(slope - quality.PENALTY * model.weights).max() < 2e-3
    assert (strengths < model.threshold).sum() == 600
    low, high = np.sort(strengths)[599:601]
    assert model.threshold == pytest.approx((low + high) / 2, abs=1e-6)


def test_digest_is_of_the_folded_text(spark):
    made = spark.createDataFrame([(1, "ÀB")], "doc_id long, text string")
    assert exact_dedup.exact_duplicates(made).first().digest == hashlib.sha256("Àb".encode()).hexdigest()
