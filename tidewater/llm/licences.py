"""Licence statements in whole texts: notice phrases and identifier tags found
by an Aho-Corasick automaton, licence expressions evaluated by a shunting-yard
parser."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import fold, utf8

#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notices, which only add a label.
NOTICES = {"bsd license": "bsd", "isc license": "isc", "mozilla public license": "mpl",
           "cc by 3 0": "cc-by", "cc by 4 0": "cc-by", "cc by sa": "cc-by-sa",
           "cc by nc": "cc-by-nc", "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0",
           "lesser general public license": "lgpl", "affero general public license": "agpl",
           "permission is hereby granted free of charge to any person obtaining a copy": "mit",
           "redistribution and use in source and binary forms": "bsd",
           "permission to use copy modify and or distribute this software for any purpose": "isc",
           "free and unencumbered software released into the public domain": "unlicense",
           "all rights reserved": "reserved"}
#: Licence texts often follow a copyright line that reserves all rights, which
#: they then grant; the line says nothing beside one of these.
_RESERVED = "all rights reserved"
_GRANTS = frozenset(phrase for phrase in NOTICES if phrase.startswith(("permission", "redistribution", "free and")))
#: The tag that precedes a licence expression.
TAG = "spdx license identifier"

#: How freely a text under a licence may be reused, 0 to 1.
REUSE = {"cc0": 1.0, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "unlicense": 1.0,
         "cc-by": 0.9, "mpl": 0.7,
         "cc-by-sa": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2,
         "cc-by-nc-nd": 0.1, "reserved": 0.0}
_UNKNOWN = 0.3
_EXCEPTION = 0.2

_TAG_LINE = re.compile(rb"spdx-license-identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """The label of a licence identifier: its family without version."""
    for name in sorted(REUSE, key=len, reverse=True):
        if identifier == name or identifier.startswith(f"{name}-"):
            return name
    return identifier


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Reuse grade and labels of a licence expression, or None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``.  With ``or`` the freer
    side may be chosen, with ``and`` both sides bind, and an exception after
    ``with`` frees its licence a little.  Comment ends after the expression are
    ignored.
    """
    output: list[str] = []
    operators: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token in _PRECEDENCE:
            if operand_next:
                return None
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return None
            operators.append(token)
        elif token == ")":
            while operators and operators[-1] != "(":
                output.append(operators.pop())
            if operand_next or not operators:
                return None
            operators.pop()
        elif operand_next:
            output.append(token)
            operand_next = False
        else:
            break  # ordinary text follows the expression
    if operand_next or "(" in operators:
        return None
    stack: list[tuple[float, set[str]]] = []
    for token in output + operators[::-1]:
        if token not in _PRECEDENCE:
            label = family(token)
            stack.append((REUSE.get(label, _UNKNOWN), {label}))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append((min(1.0, left[0] + _EXCEPTION), left[1]))
        else:
            choose = max if token == "or" else min
            stack.append((choose(left[0], right[0]), left[1] | right[1]))
    return stack[0]


def build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*PHRASES, *NOTICES, TAG]:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(raw: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Counts, labels and reuse grade of one text.

    The words are joined by single spaces, so a phrase is found whatever stands
    between its words, and a word's number is the number of spaces before it.
    """
    words = fold(raw).split()
    # Latin-1 maps each byte to one character; the phrases are ASCII.
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    n_base, first, last, seen, number = 0, None, None, 0, 0
    base: set[str] = set()
    labels: set[str] = set()
    grades: list[float] = []
    tagged = False
    found = list(automaton.iter(line))
    granted = any(phrase in _GRANTS for _, phrase in found)
    for end, phrase in found:
        if phrase == TAG:
            tagged = True
            continue
        if granted and phrase == _RESERVED:
            continue
        label = PHRASES.get(phrase) or NOTICES[phrase]
        labels.add(label)
        grades.append(REUSE[label])
        if phrase in PHRASES:
            number += line.count(" ", seen, end)
            seen = end
            start = number - len(phrase.split())
            n_base += 1
            base.add(label)
            first = start if first is None else min(first, start)
            last = start if last is None else max(last, start)
    if tagged:
        for found in _TAG_LINE.findall(raw):
            value = evaluate(found.decode("latin-1"))
            if value:
                grades.append(value[0])
                labels |= value[1]
    return {"n_words": len(words), "n_base": n_base, "first_word": first, "last_word": last,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
            "score": min(grades, default=0.0)}


_RESULT = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                     ("last_word", pa.int64()), ("base_labels", pa.string()),
                     ("labels", pa.string()), ("score", pa.float64())])
_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
           "labels string, score double")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base`` counts all places of the :data:`PHRASES`; ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts,
    NULL without any.  ``labels`` adds those of notices and of tagged
    expressions.  ``score`` is the reuse grade of the strictest statement, 0
    where there is none.  Missing texts count as empty; other columns are not
    read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            found = [scan(raw.as_py(), automaton) for raw in batch.column(1)]
            result = pa.RecordBatch.from_pylist(found, schema=_RESULT)
            yield pa.RecordBatch.from_arrays([batch.column(0), *result.columns],
                                             names=[id_col, *_RESULT.names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), utf8(text_col).alias("_raw")) \
               .mapInArrow(run, f"`{id_col}` {kind}, {_SCHEMA}")
