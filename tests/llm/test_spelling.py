"""Spelling variants against a plain version that compares all pairs of words.
All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidewater.llm import spelling


def plain_vocabulary(texts):
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts
                    for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words):
    rows = {}
    for w, n in words.items():
        close = sorted((-words[v], v) for v in words if near(w, v))
        form = close[0][1] if close and -close[0][0] >= 2 * n else None
        rows[w] = [form, n, len(close), words[form] if form else None]
    for w, row in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        row.append(root)
    return {(w, form, root, n, m, form_n) for w, (form, n, m, form_n, root) in rows.items()}


@pytest.fixture(scope="module")
def texts():
    """Words over few letters, so that most have near ones, with common
    misspellings in chains, ties, capitals and accents."""
    r = random.Random(4)
    stems = ["".join(r.choice("abé") for _ in range(r.randint(4, 8))) for _ in range(300)]
    stems += ["grande", "grandes", "grand", "x" * 2000, "x" * 1999 + "y", "x" * 2001]
    docs = []
    for i in range(200):
        picked = [stems[int(len(stems) * r.random() ** 3)] for _ in range(60)]
        docs.append((i, "".join(w.title() + r.choice([" ", ", ", "1", "\n", "中"]) for w in picked)))
    return docs + [(None, "Ünder Ünder Ünder ÀÉÎÕü ÀÉÎÕü ÀÉÎÕü"), (900, None), (901, ""), (902, "1 2 ?"),
                   (903, "word " * 300_000), docs[0]]


@pytest.mark.parametrize("block, page", [(4096, 16_384), (16, 64)])
def test_variants_match_all_pairs(spark, texts, monkeypatch, block, page):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "PAGE", page)
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, word string, n int")
    words = spelling.vocabulary(docs)
    want = plain_vocabulary([t for _, t in texts])
    assert dict(map(tuple, words.collect())) == want
    got = spelling.spelling_variants(words)
    assert set(map(tuple, got.collect())) == plain_variants(want)
    assert got.count() == len(want) and got.where("root <> form").count() > 0


def test_empty_vocabulary(spark):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling.spelling_variants(words).count() == 0
