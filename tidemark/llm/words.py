"""64-bit hashes of the words and word shingles of whole texts, computed for many texts at once.

A word is a run of bytes other than space and tab to carriage return (or of
another given set); A-Z count as a-z.  A word's hash is a polynomial over a random value per byte,
taken from running sums, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
HASHED_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix((np.arange(1, n + 1, dtype="u8") + np.uint64(seed << 32)) * np.uint64(0x9E3779B97F4A7C15))


_FOLD = np.arange(256)
_FOLD[ord("A") : ord("Z") + 1] += 32
_BYTE = values(256, 1)[_FOLD]
# Bytes that belong to words: all but white space, or letters, digits and non-ASCII characters only.
UNSPACED = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2**64
_ORDER = values(SHINGLE_WORDS, 2) | np.uint64(1)
_powers = {"up": np.ones(1, "u8"), "down": np.ones(1, "u8")}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, HASHED_BYTES), base, "u8")
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more at the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
    first, n = int(offsets[0]), int(offsets[-1] - offsets[0])
    return np.frombuffer(texts.buffers()[2], "u1", n, first) if n else np.zeros(0, "u1"), offsets - first


def word_hashes(texts: pa.Array, in_word: np.ndarray = UNSPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts``, and where each text's words begin among them (one more at the end)."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        return np.zeros(0, "u8"), np.zeros(len(texts) + 1, "i8")
    inside = in_word[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = _power(n)
    terms = _BYTE[data] * up
    sums = np.cumsum(terms, dtype="u8")
    hashes = mix((sums[ends] - sums[starts] + terms[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of five words, as sorted hashes.

    A text of one to four words has its whole word sequence as one shingle;
    a text without words, or null, has none.
    """
    words, at = word_hashes(texts)
    runs = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(runs, "u8")
    for k, weight in enumerate(_ORDER):
        shingles += words[k : k + runs] * weight
    shingles = mix(shingles)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix(np.array([np.sum(words[a:b] * _ORDER[: b - a], dtype="u8") + np.uint64(b - a)]))
        else:
            yield shingles[:0]
