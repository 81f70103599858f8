"""Fill-in-the-middle examples against a step-by-step version and an exact
round trip.  All texts are made up."""

from __future__ import annotations

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " \t\n", "word", "one two", "  lead and trail  ", "a b  c", "é中 \U0001f600 x́ y",
         "holds <P> here", "< P><S", "ends with <", "<<S", "x" * 300_000, "1 " * 50_000, "a\x1cb\x85c d"]


def step_by_step(key, text):
    text = text or ""
    units = [m[0] for m in UNIT.finditer(text)]
    assert "".join(units) == text
    h = [int(sha256(f"42:{key}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_examples_match_a_step_by_step_version_and_restore_the_text(spark):
    rows = [(100 * i + j, text, "x", "y") for j, text in enumerate(TEXTS)
            for i in range(4 if len(text or "") > 1000 else 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form string")
    got = fill_in_middle.examples(docs).withColumn("restored", fill_in_middle.restored("output", "form")).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows) and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == step_by_step(r["doc_id"], texts[r["doc_id"]])
        assert r["restored"] == (texts[r["doc_id"]] or "")


def test_invalid_bytes_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, None)], "doc_id long, text string")
    assert len({tuple(r) for r in fill_in_middle.examples(docs).collect()}) == 2
    assert fill_in_middle.examples(docs.limit(0)).count() == 0
    raw = b"one \xff\xfe two \xe4\xb8 three"
    bad = spark.range(60).select(F.col("id").alias("doc_id"), F.lit(raw).cast("string").alias("text"))
    got = fill_in_middle.examples(bad).select(
        "form", fill_in_middle.restored("output", "form").cast("binary").alias("restored")).collect()
    assert {bytes(r["restored"]) for r in got} == {raw} and len({r["form"] for r in got}) == 3


@pytest.mark.parametrize("settings, form", [(fill_in_middle.Settings(cut=0), "plain"),
                                            (fill_in_middle.Settings(100, 0), "psm"),
                                            (fill_in_middle.Settings(100, 100), "spm")])
def test_shares_of_the_forms(settings, form):
    assert {fill_in_middle.example(str(i), "some words here", settings).form for i in range(50)} == {form}
