"""License notices and license identifiers in documents.

One Aho-Corasick automaton finds every notice phrase, word by word, whatever
stands between the words.  Where a text carries a machine-readable license
tag, the expression behind it is read with a shunting-yard parser and
evaluated: ``or`` gives a choice, so the most open license counts; ``and``
binds to all, so the strictest counts; ``with`` adds an exception to one
license.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from reviewkit.sources.tables import read_table

#: Phrases that always count as places of a license.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases, which add labels only.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache": "apache",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}

TAG = "spdx license identifier"
TAG_EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\n\r]*)", re.IGNORECASE)
EXPRESSION_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*", re.IGNORECASE)

#: How freely a license lets a text be used, by the start of its identifier; the longest start counts.
OPENNESS = {
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.6, "epl": 0.6, "cc-by-sa": 0.5,
    "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
}
UNKNOWN_OPENNESS = 0.4
#: An exception lifts some of a license's conditions.
EXCEPTION_BONUS = 0.2

#: Digits, letters in lower case and all bytes of other characters stay; the rest separates words.
_WORD_BYTES = bytes(
    b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def openness(identifier: str) -> float:
    """Openness of one license identifier."""
    known = [start for start in OPENNESS if identifier.startswith(start)]
    return OPENNESS[max(known, key=len)] if known else UNKNOWN_OPENNESS


def postfix(expression: str) -> list[str]:
    """The identifiers and operators of a license expression in postfix order (shunting-yard).

    Operators bind in the order with, and, or.  Reading stops at the first
    token that cannot follow the one before, so trailing prose is ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in EXPRESSION_TOKEN.findall(expression.lower()):
        if token in _STRENGTH:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and _STRENGTH[waiting[-1]] >= _STRENGTH[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            if not operand_next:
                break
            out.append(token.rstrip(".-"))
            operand_next = False
    if operand_next:
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """License identifiers of an expression and its openness; None if it names no license."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token not in _STRENGTH:
            stack.append(({token}, openness(token)))
            continue
        (right, b), (left, a) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left, min(1.0, a + EXCEPTION_BONUS)))
        else:
            stack.append((left | right, max(a, b) if token == "or" else min(a, b)))
    return stack[-1] if stack else (set(), None)


@lru_cache(maxsize=1)
def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str) -> dict:
    """Places and labels of the licenses in one text."""
    words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    places, base, labels, tagged = [], set(), set(), False
    for end, phrase in phrase_automaton().iter(line):
        if phrase in BASE_PHRASES:
            places.append(line.count(" ", 0, end - len(phrase)) - 1)
            base.add(BASE_PHRASES[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(NOTICES[phrase])
    values = [openness(label) for label in base | labels]
    for expression in TAG_EXPRESSION.findall(text) if tagged else ():
        identifiers, value = evaluate(expression)
        labels |= identifiers
        values += [value] if value is not None else []
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": sorted(base), "labels": sorted(base | labels), "score": min(values, default=0.0),
    }


_FOUND = StructType(
    [StructField(c, LongType()) for c in ("n_words", "n_base", "first_word", "last_word")]
    + [StructField(c, ArrayType(StringType())) for c in ("base_labels", "labels")]
    + [StructField("score", DoubleType())]
)


@F.arrow_udf(_FOUND)
def _licenses(texts: pa.Array) -> pa.Array:
    kinds = {"n": pa.int64(), "f": pa.int64(), "s": pa.float64()}
    rows = [scan(t.as_py() or "") for t in texts]
    columns = [
        pa.array([r[c] for r in rows], pa.list_(pa.string()) if "labels" in c else kinds.get(c[0], pa.int64()))
        for c in _FOUND.names
    ]
    return pa.StructArray.from_arrays(columns, _FOUND.names)


def licenses(text: str | Column) -> Column:
    """Struct of word count, places, labels and openness of the licenses in each text.

    ``score`` is the openness of the strictest license found, from 0 to 1, and
    0 where none is found.  A NULL text counts as empty.
    """
    return _licenses(text)


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licenses stated in every stored document."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", licenses("text").alias("found"))
    lists = {c: F.array_join(f"found.{c}", ",").alias(c) for c in ("base_labels", "labels")}
    return found.select("doc_id", *[lists.get(c, F.col(f"found.{c}")) for c in _FOUND.names])
