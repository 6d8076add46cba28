"""Aligned tokens equal a byte-by-byte comparison of both libraries' tokens."""

from __future__ import annotations

import collections
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.llm import alignment
from tidemark.llm.library_tokens import byte_letters
from tidemark.llm.tables import staged, tokenizer_json


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], alignment.SECOND_TOKENIZER), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of parts on which tokenizers differ, a null, an empty, a long and a repeated one."""
    parts = [" ", "  ", "\n", "\r\n", "\r", "\t", "a", "word", "The", ".", ",", "'s", "!", "é", "中文", "🙂", "1", "23", "<s>", "<|endoftext|>", "\xa0", "　", "_", "\x00", "²", ")", ";\r", "ſ", " ", "Mr"]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "a▁b", "word " * 50_000, texts[0]]
    return list(enumerate(texts))


def by_bytes(text, first, second):
    """Ids and groups found by comparing which token each byte belongs to."""
    letters = {letter: byte for byte, letter in byte_letters().items()}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    spans = [[bytes(letters[c] for c in first.id_to_token(i)) for i in a]]
    spans.append([bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b])
    if any(b"".join(s) != (" " + text).encode() for s in spans):
        return None
    own_a, own_b = ([k for k, token in enumerate(s) for _ in token] + [-1] for s in spans)
    groups, start = [], 0
    for at in range(len(own_a) - 1):
        if own_a[at] != own_a[at + 1] and own_b[at] != own_b[at + 1]:
            groups.append([a[own_a[start] : own_a[at] + 1], b[own_b[start] : own_b[at] + 1]])
            start = at + 1
    links = [(a[i], b[j]) for i, j in sorted(set(zip(own_a[:-1], own_b[:-1])))]
    return len(a), len(b), ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups), links


def test_equals_a_comparison_by_bytes(spark, rows, model):
    file = tokenizer_json(alignment.FIRST_TOKENIZER)
    first, second = Tokenizer.from_str(file), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    wanted = {i: by_bytes(text, first, second) if text else None for i, text in rows}
    assert wanted[602] is None and sum(w is None for w in wanted.values()) == 3
    counts = collections.Counter(pair for w in wanted.values() if w for pair in set(w[3]))
    most = collections.Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)

    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, pairs int").repartition(3)
    aligned = staged(alignment.align_tokens(docs, file, model), "test-aligned")
    for held in (alignment.HELD_PAIRS, 40, 0):
        got = {r.doc_id: r for r in alignment.with_agreement(aligned, held).collect()}
        assert len(got) == len(rows)
        for i, want in wanted.items():
            n_a, n_b, groups, links = want or (0, 0, "", [])
            assert (got[i].n_a, got[i].n_b, got[i].groups, got[i].n_links) == (n_a, n_b, groups, len(links))
            assert got[i].n_groups == (groups.count("|") if groups else 0)
            assert (got[i].n_best, got[i].count_sum) == (sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links))


def test_no_texts(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_agreement(staged(alignment.align_tokens(none, tokenizer_json(alignment.FIRST_TOKENIZER), model), "test-aligned")).count() == 0


def test_common_ends():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (sorted(draw.sample(range(1, 60), draw.randint(0, 40))) for _ in range(2))
        assert alignment.common_ends(a, b) == [(a.index(x), b.index(x)) for x in a if x in b]
