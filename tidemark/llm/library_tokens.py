"""Token ids from the ``tokenizers`` library, asking it once for each distinct word of a task.

The supported files split text at white space, so a text's ids are those of
its white-space-delimited chunks joined.  Chunks repeat a lot; their ids are
kept in a bounded cache as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

# White space as the tokenizer files' patterns define it (Unicode White_Space).
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
KEEPING = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
DROPPING = re.compile(f"[^{WHITE_SPACE}]+")
# One word of Latin letters, perhaps after one space: a single piece to both files' split patterns.
ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Such a word and the ASCII punctuation that ends its chunk; both patterns cut between them.
WORD_AND_SIGNS = re.compile(f"({ONE_WORD.pattern})([!-/:-@\\[-`{{-~]+)")
# Memory for the chunks that a Python worker remembers, with what Python needs for each.
REMEMBERED_BYTES, BYTES_PER_CHUNK = 96 << 20, 150


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


class ChunkIds(dict):
    """Ids of each chunk as bytes; a missing chunk is encoded on first use."""

    def __init__(self, tokenizer_json: str, keeps_space: bool) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._letters = byte_letters()
        self._keeps_space = keeps_space
        self._chunks = (KEEPING if keeps_space else DROPPING).findall
        self._size = 0

    def __missing__(self, chunk: str) -> bytes:
        if self._size >= REMEMBERED_BYTES:
            self.clear()
            self._size = 0
        if parts := WORD_AND_SIGNS.fullmatch(chunk):
            ids = self[parts[1]] + self[parts[2]]
        elif chunk[0] == "\n" and ONE_WORD.fullmatch(chunk, 1) and chunk[1] != " ":
            ids = self["\n"] + self[chunk[1:]]
        elif ONE_WORD.fullmatch(chunk):
            word = chunk if self._keeps_space else chunk.lower()
            if word != chunk:
                return self[word]
            pieces = self._model.tokenize(word.encode().decode("latin-1").translate(self._letters))
            ids = array("I", [p.id for p in pieces]).tobytes()
        else:
            ids = array("I", self._tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        self._size += BYTES_PER_CHUNK + len(chunk) + len(ids)
        self[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (null: empty) as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self._chunks(text or "")))


@lru_cache(maxsize=1)
def chunk_ids(tokenizer_json: str, keeps_space: bool) -> ChunkIds:
    """This Python worker's encoder; it stays warm from task to task."""
    return ChunkIds(tokenizer_json, keeps_space)
