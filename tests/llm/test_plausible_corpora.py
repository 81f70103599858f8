"""Text operators on corpora that differ from the usual one: other languages,
repetitive and empty texts, tiny sources.  All texts are made up."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tidewater.llm import decontaminate, language, mixing, quality


def speech(letters, seed):
    """A maker of texts with some frequent short words and many rare ones."""
    r = random.Random(seed)
    word = lambda low, high: "".join(r.choice(letters) for _ in range(r.randint(low, high)))
    short, long = [word(1, 3) for _ in range(40)], [word(3, 9) for _ in range(3000)]
    sentence = lambda: " ".join(r.choice(short if r.random() < 0.35 else long) for _ in range(r.randint(8, 14)))
    return lambda: ". ".join(sentence().capitalize() for _ in range(r.randint(4, 12))) + "."


@pytest.mark.parametrize("share", [0.05, 0.2])
def test_good_text_stays_in_every_language(spark, share):
    latin, cyrillic, accents = speech("etaoinshrdlu", 1), speech("оеаинтсрвлкмд", 2), speech("aeiozwyłąęśćnrk", 3)
    r, rows = random.Random(8), []
    for i in range(2500):
        kind = r.choices(["cyrillic", "accents", "latin"], [share, share, 1 - 2 * share])[0]
        text = {"cyrillic": cyrillic, "accents": accents, "latin": latin}[kind]()
        if i % 10 == 0:
            kind, text = "lines", "\n".join([latin()[:80]] * 12)
        elif i % 10 == 1:
            kind, text = "word", latin() + " " + " ".join(["buy"] * 40)
        elif i % 10 == 2:
            kind, text = "symbols", " ".join(r.choice("#$%|*") + r.choice(latin().split()).upper() for _ in range(60))
        rows.append((i, kind, text))
    docs = spark.createDataFrame(rows, "doc_id long, kind string, text string")
    kept = {r["kind"]: r["kept"] for r in quality.scored(docs).join(docs, "doc_id").groupBy("kind").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert min(kept[k] for k in ("latin", "cyrillic", "accents")) > 0.95
    assert max(kept[k] for k in ("lines", "word", "symbols")) < 0.05


def test_texts_without_letters_get_the_commonest_language(spark):
    english, german = speech("etaoinshrdlu", 1), speech("enisratdhulcgmobwfkzpvßjyäöü", 2)
    rows = [(i, english(), "en") for i in range(300)] + [(i, german(), "de") for i in range(300, 330)] \
        + [(i, None if i % 3 else "12 34 .", None) for i in range(330, 1230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("s"))
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    got = {r["doc_id"]: r["lang"] for r in language.languages_of_corpus(docs, pages).collect()}
    assert all(got[i] == (lang or "en") for i, _, lang in rows)


def test_grids_of_zeros_take_linear_time():
    index = decontaminate.WindowIndex([(1, b"0 " * 1000), (2, b"grid 0 0 0 3 0 0 7 0 0 0 0 0 1 0 0 0 2 0 0 0")],
                                      decontaminate.Settings())
    start = time.perf_counter()
    assert index.matches(b"0 " * 500_000) == {1}
    assert index.matches(b"0 1 2 " * 150_000) == set()
    assert time.perf_counter() - start < 10


def test_passages_match_plain_edit_distance():
    """Every window against every passage of short texts over few letters."""
    def best(window, text):
        cost = [0] * (len(text) + 1)
        for i, c in enumerate(window, 1):
            row = [i]
            for j, d in enumerate(text, 1):
                row.append(min(cost[j] + 1, row[-1] + 1, cost[j - 1] + (c != d)))
            cost = row
        return min(cost)

    r = random.Random(3)
    settings = decontaminate.Settings(words=13, window=40, step=8, shortest=24)
    found = 0
    for _ in range(150):
        item = bytes(r.choice(b"ab ") for _ in range(r.randint(26, 70)))
        copy = bytearray(decontaminate.plain(item))
        for _ in range(r.randint(0, 5)):
            copy[r.randrange(len(copy))] = r.choice(b"abc")
        text = decontaminate.plain(bytes(r.choice(b"xyz ") for _ in range(30)) + b" " + bytes(copy) + b" tail")
        line = decontaminate.plain(item)
        if len(line) < settings.shortest:
            continue
        want = any(best(line[a:b], text) <= int((b - a) * settings.edits)
                   for a, b in zip(*decontaminate.window_bounds(line, settings)))
        assert (decontaminate.WindowIndex([(7, item)], settings).matches(text) == {7}) == want
        found += want
    assert 20 < found < 140


def shares(rows, probability, place):
    kept = {}
    for row in rows:
        kept[row[place]] = kept.get(row[place], 0) + row[3] * probability[row[:3]]
    return {value: tokens / sum(kept.values()) for value, tokens in kept.items()}


def raked(spark, rows, settings):
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    return {tuple(x)[:3]: x["probability"] for x in mixing.rake(cells, settings).collect()}


def test_stated_shares_are_met(spark):
    r = random.Random(4)
    rows = [(s, lang, topic, r.randint(10 ** 5, 10 ** 6)) for s in ("web", "books", "code", "news")
            for lang in ("en", "de") for topic in range(3)]
    p = raked(spark, rows, mixing.Settings(shares={"source": {"web": 0.6, "books": 0.2}, "lang": {"de": 0.3}}))
    assert shares(rows, p, 0)["web"] == pytest.approx(0.6, abs=0.01)
    assert shares(rows, p, 0)["books"] == pytest.approx(0.2, abs=0.01)
    assert shares(rows, p, 1)["de"] == pytest.approx(0.3, abs=0.01)
    with pytest.raises(ValueError, match="no texts"):
        raked(spark, rows, mixing.Settings(shares={"source": {"radio": 0.1}}))
    with pytest.raises(ValueError, match="contradict"):
        raked(spark, [("a", "en", 0, 10), ("b", "de", 0, 10)],
              mixing.Settings(shares={"source": {"a": 0.9}, "lang": {"en": 0.1}}, rounds=30))


@pytest.mark.parametrize("tiny", [10 ** 7, 1000, 1])
def test_a_tiny_source_does_not_shrink_the_sample(spark, tiny):
    rows = [(s, lang, topic, n) for s, n in (("a", 10 ** 12), ("b", 10 ** 10), ("c", tiny))
            for lang in ("en", "de") for topic in range(3)]
    kept = lambda rows, p: sum(r[3] * p[r[:3]] for r in rows) / sum(r[3] for r in rows)
    alone = kept(rows[:12], raked(spark, rows[:12], mixing.Settings()))
    assert kept(rows, raked(spark, rows, mixing.Settings())) > 0.95 * alone
