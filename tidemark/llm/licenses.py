"""Licence notices and identifier tags in documents.

An Aho-Corasick automaton finds notice phrases and SPDX tags in one pass over
a text's words.  The licence expression after a tag is brought into postfix
order by a shunting-yard parser and evaluated: ``OR`` lets the reader choose
the freer side, ``AND`` binds to the stricter one, ``WITH`` attaches an
exception to a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import documents, slices

# Phrases whose places the report counts, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices that name a licence.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
# How freely a licence lets others reuse the text: 1 with notice only, 0 not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "bsl": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_BONUS = 0.1

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of an SPDX identifier: its family if known, else the identifier in lower case."""
    name = identifier.lower().rstrip("+")
    return next((f for f in sorted(FREEDOM, key=len, reverse=True) if name == f or name.startswith(f + "-")), name)


def postfix(expression: str) -> list[str]:
    """The symbols of a licence expression with each operator after its operands.

    Reading stops at the first symbol that cannot continue the expression,
    such as the end of the comment it stands in.  Unclosed brackets close at
    the end.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if operand_next and symbol == "(":
            waiting.append(symbol)
        elif operand_next and word not in _BINDING and symbol != ")":
            output.append(symbol)
            operand_next = False
        elif not operand_next and word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif not operand_next and symbol == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                output.append(operator)
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator that nothing followed
    return output + [w for w in reversed(waiting) if w != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licence labels of an expression and how freely it allows reuse (0 if it names none)."""
    stack: list[tuple[set[str], float]] = []
    for symbol in postfix(expression):
        if symbol in _BINDING:
            if len(stack) < 2:
                continue
            right, left = stack.pop(), stack.pop()
            if symbol == "with":
                stack.append((left[0], min(1.0, left[1] + EXCEPTION_BONUS)))
            else:
                stack.append((left[0] | right[0], (max if symbol == "or" else min)(left[1], right[1])))
        else:
            label = family(symbol)
            stack.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
    return stack[-1] if stack else (set(), 0.0)


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICE_PHRASES, **BASE_PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple[int, list[dict], list[dict]]:
    """A text's word count, its notices (phrase, label, first word) and its tags (expression, labels, freedom)."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode()
    notices, tagged, word, at = [], False, 0, 0
    for end, (phrase, label) in _automaton().iter(line):
        start = end - len(phrase) - 1
        # Phrases are found by where they end, so one may begin before the last one did.
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase == TAG:
            tagged = True
        else:
            notices.append({"phrase": phrase, "label": label, "word": word})
    tags = []
    for match in _TAG_LINE.finditer(text) if tagged else ():
        labels, freedom = evaluate(match[1])
        tags.append({"expression": match[1], "labels": sorted(labels), "freedom": freedom})
    return len(words), notices, tags


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``notices`` and ``tags`` of every row of ``docs``.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased; a notice's ``word`` counts from 0.  Null and empty texts have
    no words.  Repeated rows are scanned each.
    """
    notice = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
    tag = pa.list_(pa.struct([("expression", pa.string()), ("labels", pa.list_(pa.string())), ("freedom", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            n_words, notices, tags = zip(*map(scan, part.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(notices, notice), pa.array(tags, tag)], ["doc_id", "n_words", "notices", "tags"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, n_words long, notices array<struct<phrase string, label string, word long>>, "
        "tags array<struct<expression string, labels array<string>, freedom double>>",
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's licence labels, the places of the base phrases, and how freely it allows reuse.

    ``score`` is the freedom of the strictest licence that the document
    states, 0 if it states none.
    """
    base = F.filter("notices", lambda n: n.phrase.isin(*BASE_PHRASES))
    all_labels = F.concat(F.col("notices.label"), F.flatten("tags.labels"))
    freedoms = F.create_map(*(F.lit(x) for pair in FREEDOM.items() for x in pair))
    stated = F.concat(F.transform("notices.label", lambda x: freedoms[x]), F.col("tags.freedom"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return find_licenses(documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.getField("word")).alias("first_word"),
        F.array_max(base.getField("word")).alias("last_word"),
        joined(base.getField("label")).alias("base_labels"),
        joined(all_labels).alias("labels"),
        F.coalesce(F.array_min(stated), F.lit(0.0)).alias("score"),
    )
