"""Operators on texts against brute-force versions, exact round trips and
held-out labels.  All rows are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (boosted_trees, components, decontaminate, exact_dedup, jaccard_join, language,
                           licences, mixing, personal_data, quality, text, token_shards, warc)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, digest int"
WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su") for b in
         ("ban", "der", "fil", "gon", "hus", "jat", "kel", "mor", "nip", "pos")]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


ODD = [None, "", " \t\n", "a", "word", "é中\U0001f600", "x" * 300_000, "1 " * 50_000, "@" * 5000,
       "9" * 20_000, prose(1, 60_000)]


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty and very long texts, repeated rows, no id, and columns
    whose names the operators also use."""
    rows = [(i, t, None if i % 3 else "en", None if i % 2 else "s", "x", i) for i, t in enumerate(ODD)]
    rows += [rows[4], (None, "word", "en", "s", None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_duplicates_match_brute_force(spark, odd):
    texts = ["a  b", "a b", "a\tb ", "a b ", "a b", None, "", "A b", "a\n\x0bb"]
    docs = spark.createDataFrame([(9 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    norm = {9 - i: re.sub("[ \t-\r]+", " ", t or "") for i, t in enumerate(texts)}
    got = by_id(exact_dedup.exact_duplicates(docs))
    for i, t in norm.items():
        group = [j for j in norm if norm[j] == t]
        assert tuple(got[i]) == (i, min(group), len(group), i == min(group),
                                 hashlib.sha256(t.encode()).hexdigest())
    result = exact_dedup.exact_duplicates(odd)
    assert result.count() == odd.count()
    assert result.where("doc_id = 4").select("group_size").distinct().collect()[0][0] == 3
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_licence_scan(spark, odd):
    assert licences.evaluate("MIT OR GPL-3.0-only")[0] == 1.0
    assert licences.evaluate("MIT AND GPL-3.0-only")[0] == pytest.approx(0.4)
    assert licences.evaluate("GPL-2.0 WITH Classpath-exception-2.0 OR CC-BY-NC-4.0 AND MIT")[0] \
        == pytest.approx(0.6)
    assert licences.evaluate("(MIT OR ISC) AND (BSD-3-Clause)") == (1.0, {"mit", "isc", "bsd"})
    for broken in ("", "MIT OR", "(MIT", "MIT)", "OR MIT", "()"):
        assert licences.evaluate(broken) is None
    texts = ["The MIT-License, mit  license", "Apache\nLicense and GNU General Public License",
             "permit licenses", "SPDX-License-Identifier: MIT OR GPL-2.0 */", "Émit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(licences.scan_licences(docs))
    assert tuple(got[0])[1:7] == (5, 2, 1, 3, "mit", "mit")
    assert tuple(got[1])[1:7] == (7, 2, 0, 4, "apache,gpl", "apache,gpl")
    assert tuple(got[2])[1:] == (2, 0, None, None, "", "", 0.0)
    assert (got[3]["n_base"], got[3]["labels"], got[3]["score"]) == (0, "gpl,mit", 1.0)
    assert got[4]["n_base"] == 0
    assert licences.scan_licences(odd).count() == odd.count()


def plain_spans(text):
    """The strict formats as plain regular expressions."""
    rules = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    ok = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
          "card": lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.luhn(re.sub(r"\D", "", m)),
          "phone": lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15}
    return sorted((m.start(), personal_data.KINDS.index(k), m.end()) for k, rule in rules.items()
                  for m in re.finditer(rule, text) if ok[k](m[0]))


def test_strict_spans_match_plain_patterns():
    r = random.Random(5)
    pieces = ["a@b.c", "@", ".", "x.y@z-1.com", "1.2.3.4", "256.1.1.1", "4242 4242 4242 4242", "+1 (555) 555-0100",
              "+", "-", " ", "7", "12", "a", "é", "4242-4242-4242-4242", "..", "999", "%", "0"]
    for _ in range(3000):
        text = "".join(r.choice(pieces) for _ in range(r.randint(1, 12)))
        got = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in personal_data.strict_spans(text)]
        assert got == plain_spans(text), text


def test_personal_data(spark, odd):
    model = personal_data.fit_span_model()
    x, y = personal_data.labelled_examples(1500, seed=99)
    chosen = np.array([p >= model.thresholds[personal_data.KINDS[int(k)]] for p, k in
                       zip(model.trees.probability(x), x[:, :4].argmax(axis=1))])
    assert y[chosen].mean() > 0.97 and chosen[y == 1].mean() > 0.8
    text = "call (212) 555-0123 or write jo [at] mail [dot] com; order #212-555-0123, a@b.co"
    strict, spans = personal_data.find_spans(text, model)
    assert [text[s.start:s.end] for s in strict] == ["a@b.co"]
    assert personal_data.redact(text, spans) \
        == "call [phone] or write [email]; order #212-555-0123, [email]"
    got = personal_data.personal_data(odd, with_text=True)
    assert got.count() == odd.count()
    assert got.where("doc_id = 1").first()["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_other_readings_of_numbers_and_addresses():
    """The numbers are made up or reserved for examples."""
    model = personal_data.fit_span_model()
    redacted = lambda line: personal_data.redact(line, personal_data.find_spans(line, model)[1])
    for line, want in {
        "card 4111 1111 1111 1111 12/27 ok": "card [card] 12/27 ok",
        "pay by card 4111 1111 1111 1111 5500 0000 0000 0004.": "pay by card [card] [card].",
        "card 4111 1111 1111 1111 123 ok": "card [card] 123 ok",
        "from 2001:db8:: and ::1 today": "from [ip] and [ip] today",
        "Telefon 030 1234567, danke": "Telefon [phone], danke",
        "tél 06 12 34 56 78, merci": "tél [phone], merci",
        "móvil 612 345 678, gracias": "móvil [phone], gracias",
        "from host 2001:db8::1 today": "from host [ip] today",
        "on fe80::1ff:fe23:4567:890a today": "on [ip] today",
        "build abc::def today": "build abc::def today",
        "order 030 1234567, thanks": "order 030 1234567, thanks",
        "on 03.04.2024 12:30 at home": "on 03.04.2024 12:30 at home",
        "sold [at] noon.then left": "sold [at] noon.then left",
    }.items():
        assert redacted(line) == want
    _, y = personal_data.labelled_examples()
    kinds = personal_data.labelled_examples()[0][:, :4].argmax(axis=1)
    assert all(0.2 < y[kinds == k].mean() < 0.8 for k in range(4))


def test_benchmark_passages_are_found_and_others_left(spark, odd):
    items = [(i, prose(100 + i, 40)) for i in range(6)] + [(6, None), (7, "too short")]
    r = random.Random(3)
    edited = list(items[2][1])
    for at in range(20, len(edited), 40):
        edited[at] = r.choice("xyz")
    docs = [(0, prose(1, 500)), (1, prose(2, 300) + " " + items[0][1].upper() + "! " + prose(3, 300)),
            (2, items[1][1][30:190]), (3, prose(4, 50) + " " + "".join(edited)),
            (4, prose(5, 200_000) + " " + items[3][1] + " " + items[4][1]), (5, items[5][1][:40])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {0: [], 1: [0], 2: [1], 3: [2], 4: [3, 4], 5: []}
    assert {k: v["items"] for k, v in by_id(decontaminate.contaminated(df, bench)).items()} == want
    # The same with a benchmark that comes in several blocks.
    assert {k: v["items"] for k, v in by_id(decontaminate.contaminated(df, bench, block_bytes=300)).items()} == want
    assert sorted(by_id(decontaminate.without_benchmark(df, bench))) == [0, 5]
    assert decontaminate.contaminated(odd, bench).where("size(items) = 0").count() == odd.count()
    assert decontaminate.without_benchmark(odd, bench.limit(0)).count() == odd.count()


def test_benchmark_passages_in_capitals(spark):
    line = "déjà été où l'école élève très près, ñandú año señor überall für größere äpfel"
    docs = spark.createDataFrame([(1, line.upper().replace("SS", "ß")), (2, line), (3, "a")],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(7, line)], "item_id long, text string")
    assert [r["items"] for r in decontaminate.contaminated(docs, bench).sort("doc_id").collect()] == [[7], [7], []]


def test_any_thirteen_words_of_a_long_item_are_found():
    r = random.Random(12)
    vary = lambda n: " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(1, 11))) for _ in range(n))
    items = [(i, vary(120).encode()) for i in range(4)] + [(9, b"x" * 10 + b"".join(b"%d" % i for i in range(200)))]
    index = decontaminate.WindowIndex(items, decontaminate.Settings())
    for item, text in items[:4]:
        words = text.split()
        for start in range(len(words) - 20):
            run = b" ".join(words[start:start + 13 + start % 8])
            assert index.matches(vary(30).encode() + b" " + run + b" " + vary(30).encode()) == {item}
        assert index.matches(b" ".join(words[50:56])) == set()
    for start in range(0, 350, 7):  # one long word
        assert index.matches(items[4][1][start:start + 128]) == {9}


def test_components(spark):
    r = random.Random(8)
    pairs = [(r.randrange(300), r.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1060)]
    root = {}
    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = components.connected_components(spark.createDataFrame(pairs, "a long, b long"))
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert {r["node"]: r["root"] for r in got.collect()} == {x: find(x) for x in linked}


def test_similar_texts_match_brute_force(spark, odd):
    r = random.Random(4)
    docs = []
    for group in range(12):
        base = prose(group, 150).split()
        for _ in range(1 + group):
            words = list(base)
            for _ in range(r.randint(0, 4)):
                words[r.randrange(len(words))] = r.choice(WORDS)
            docs.append((len(docs), " ".join(words)))
    grams = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in docs)]
    links = {i: {j for j in range(len(docs)) if i != j and
                 len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j])} for i in range(len(docs))}

    def smallest(i):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        return min(seen)

    df = spark.createDataFrame(docs, "doc_id long, text string")
    want = {i: (smallest(i), len(links[i])) for i in links}
    # Blocks smaller than the groups give the same links.
    for settings in (jaccard_join.Settings(), jaccard_join.Settings(block=3)):
        got = by_id(jaccard_join.similar_texts(df, settings=settings))
        assert {i: (g["class_id"], g["n_links"]) for i, g in got.items()} == want
    result = jaccard_join.similar_texts(odd)
    assert result.count() == odd.count()
    assert result.where("doc_id = 4").first()["n_links"] == 2  # a repeated row and one without id
    assert jaccard_join.similar_texts(odd.limit(0)).count() == 0


def test_pruning_keeps_pairs_that_can_reach_the_threshold():
    assert jaccard_join.fewest_matches(20, 0.8, 1e-6) < 20 * 0.8 / 2
    assert jaccard_join.fewest_matches(200, 0.8, 1e-6) < 200 * 0.7
    assert jaccard_join.fewest_matches(200, 0.8, 0.5) >= 200 * 0.78


def test_quality_against_labels(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = quality.scored(docs).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    table = {(r["quality"], r["kept"]): r["count"] for r in got.groupBy("quality", "kept").count().collect()}
    good, bad = table.get((1, True), 0), table.get((0, False), 0)
    assert good / (good + table.get((1, False), 0)) > 0.99
    assert bad / (bad + table.get((0, True), 0)) > 0.95
    result = quality.scored(odd)
    assert result.count() == odd.count() and result.where("doc_id < 3 AND kept").count() == 0
    assert quality.good_texts(odd).columns == odd.columns
    assert quality.scored(odd.limit(0)).count() == 0


def crowded(spark, texts, empty=60_000):
    """The texts among far more rows without one and a row delivered many times."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    many = spark.range(empty).select(F.col("id") + len(texts), F.when(F.col("id") % 2 == 0, " \n"))
    return rows.unionAll(many).unionAll(spark.range(empty).select(F.lit(-1), F.lit("hot text")))


def test_missing_and_repeated_texts_do_not_crowd_a_sample(spark):
    texts = [prose(i, 5) for i in range(3000)]
    got = [r["raw"].decode() for r in text.sampled_texts(crowded(spark, texts), 500, "doc_id", "text").collect()]
    assert 400 < len(got) < 800 and set(got) <= {*texts, "hot text"} and len(set(got)) == len(got)
    few = text.sampled_texts(crowded(spark, texts[:50]), 500, "doc_id", "text")
    assert few.count() == 51


def test_quality_is_learnt_among_missing_texts(spark):
    r = random.Random(6)
    good = lambda: " ".join(r.choice(["the", "of", "and"]) + " " + r.choice(WORDS) for _ in range(30)) + "."
    bad = lambda: " ".join(r.choice("#$%|*") + r.choice(WORDS).upper() for _ in range(60))
    docs = crowded(spark, [bad() if i % 4 == 0 else good() for i in range(400)])
    model = quality.fit_quality_model(docs, sample=200)
    assert min(model.score(good().encode()) for _ in range(50)) > 0.5
    assert max(model.score(bad().encode()) for _ in range(50)) < 0.5


def test_common_words_come_from_all_texts(spark):
    long = "extraordinarily" * 3
    texts = [f"own{i}" + " often" * (i % 100 == 0) + " seldom" * (i % 100 == 1 and i > 1) + f" {long}" * (i % 50 == 2)
             for i in range(6000)]
    docs = crowded(spark, texts, 100)
    found, size = quality.different_texts(docs)
    assert size == 6001
    texts += ["hot text"]
    held = {w: sum(w in t.split() for t in texts) for w in ("often", "seldom", long, "hot")}
    assert quality.common_words(found, size) == {w.encode() for w, n in held.items() if n >= 0.01 * size} == {long.encode()}


def test_scorer_learns_from_all_texts_whatever_the_sample(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    raws = [(r["text"] or "").encode() for r in docs.select("text").limit(300).collect()]
    few, many = (quality.fit_quality_model(docs, sample=n) for n in (300, 600))
    assert max(abs(few.score(raw) - many.score(raw)) for raw in raws) < 0.02


def test_languages_against_labels(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, pages = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "pages"))
    got = language.languages_of_corpus(docs, pages, sample=300)
    right = got.alias("g").join(docs.alias("d"), "doc_id").select(
        F.avg((F.col("g.lang") == F.col("d.lang")).cast("int"))).first()[0]
    assert right > 0.98 and got.where("page_id IS NOT NULL").count() == pages.count()
    web = spark.createDataFrame([(1, None, None), (2, "no address", ""), (3, "https://a.de/x", "<html lang=fr>")],
                                "page_id long, url string, html string")
    assert language.languages_of_corpus(odd, web).count() == odd.count() + 3
    assert language.languages_of_corpus(odd.limit(0), web.limit(0)).count() == 0


def test_rare_languages_are_known(spark):
    rare = lambda i: prose(i, 20).replace("a", "ø").replace("o", "y")
    docs = spark.createDataFrame([(i, rare(i) if i % 600 == 0 else prose(i, 20), "no" if i % 600 == 0 else "en", "s")
                                  for i in range(6000)], "doc_id long, text string, lang string, source string")
    model = language.fit_text_model(docs, sample=50)
    assert model.languages == ["en", "no"]
    assert all(model.log_likelihoods(rare(-i).encode()).argmax() == 1 for i in range(1, 20))


def test_topics_are_found_among_missing_texts(spark):
    r = random.Random(9)
    subjects = [WORDS[i::4] for i in range(4)]
    docs = crowded(spark, [" ".join(r.choice(subjects[i % 4]) for _ in range(40)) for i in range(400)])
    centres = mixing.fit_topics(docs, topics=8, sample=200)
    assert (np.linalg.norm(centres, axis=1) > 0.99).all()
    nearest = [{int((centres @ mixing.word_profile(" ".join(r.choices(words, k=40)).encode())[0]).argmax())
                for _ in range(20)} for words in subjects]
    assert sum(map(len, nearest)) == len(set().union(*nearest))


def test_topics_are_the_means_of_all_their_texts(spark):
    r = random.Random(4)
    subjects = [WORDS[i::4] for i in range(4)]
    texts = [" ".join(r.choice(subjects[i % 4]) for _ in range(12)) for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    centres = mixing.fit_topics(docs, topics=4, sample=60)
    profiles = np.array([mixing.word_profile(t.encode())[0] for t in texts])
    nearest = (profiles @ centres.T).argmax(axis=1)
    for k, centre in enumerate(centres):
        total = profiles[nearest == k].sum(axis=0)
        assert np.abs(total / np.linalg.norm(total) - centre).max() < 5e-3


def test_mixture_meets_its_targets(spark, odd):
    r = random.Random(2)
    rows = [(s, lang, topic, r.randint(50, 150) * (30 if s == "big" else 1))
            for s in ("big", "b", "c", "d") for lang in ("en", "de") for topic in (0, 1, 2)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    settings = mixing.Settings(flatten=0.5, rounds=60, precision=1e-7, missing=0.0)
    p = {tuple(x)[:3]: x["probability"] for x in mixing.rake(cells, settings).collect()}
    assert max(p.values()) == pytest.approx(1) and min(p.values()) > 0
    kept = sum(t * p[s, lang, k] for s, lang, k, t in rows)
    flat = sum(t ** 0.5 for *_, t in rows)
    for place in range(3):
        for value in {x[place] for x in rows}:
            own = sum(x[3] * p[x[:3]] for x in rows if x[place] == value) / kept
            assert own == pytest.approx(sum(x[3] ** 0.5 for x in rows if x[place] == value) / flat, rel=1e-4)
    assert mixing.sampling(odd).count() == odd.count()
    assert mixing.sample_mixture(odd).columns == odd.columns
    assert mixing.sampling(odd.limit(0)).count() == 0


def test_small_sources_meet_their_targets_beside_a_hot_one(spark):
    r = random.Random(5)
    size = {"hot": 10 ** 9, "b": 10 ** 6, "c": 10 ** 6, **{f"small{i}": 10 ** (i % 5) for i in range(20)}}
    rows = [(s, lang, topic, r.randint(1, 9) * n) for s, n in size.items() for lang in ("en", "de", "fr")
            for topic in range(8) if r.random() < 0.6]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, tokens long")
    settings = mixing.Settings(missing=0.0)
    p = {tuple(x)[:3]: x["probability"] for x in mixing.rake(cells, settings).collect()}
    kept = sum(t * p[s, lang, k] for s, lang, k, t in rows)
    flat = sum(t ** settings.flatten for *_, t in rows)
    for place in range(3):
        for value in {x[place] for x in rows}:
            own = sum(x[3] * p[x[:3]] for x in rows if x[place] == value) / kept
            target = sum(x[3] ** settings.flatten for x in rows if x[place] == value) / flat
            assert own == pytest.approx(target, rel=settings.precision)


def test_slots_are_a_permutation():
    for count in (1, 2, 3, 64, 1000, 4097):
        places = token_shards.slots(np.arange(count), count, key=5)
        assert sorted(places.tolist()) == list(range(count))
    assert (token_shards.slots(np.arange(1000), 1000, 5) != token_shards.slots(np.arange(1000), 1000, 6)).any()


def test_token_shards_round_trip(spark, odd):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    source = f"{tempfile.mkdtemp(prefix='shards-')}/docs"
    odd.repartition(3).write.parquet(source)
    docs = spark.read.parquet(source)
    settings = token_shards.Settings(length=64, documents=5)
    folder = f"{source}-shards"
    got = token_shards.materialised(docs, folder, path, settings=settings).collect()
    assert sorted(r["slot"] for r in got) == list(range(docs.count()))
    encoding = tiktoken.Encoding("test", pat_str=token_shards.SPLIT_PATTERN,
                                 mergeable_ranks=token_shards.load_ranks(path), special_tokens={})
    files = {int(f[5:10]): f"{folder}/{f}" for f in os.listdir(folder) if f.startswith("part-")}
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for row in got:
        if row["doc_id"] is not None:
            ids = token_shards.read_records(files[row["shard"]], 0, 1 << 20, 64).ravel()
            own = ids[row["first_token"]:row["first_token"] + row["n_tokens"]]
            assert encoding.decode(own.tolist()) == texts[row["doc_id"]]
    assert token_shards.materialised(docs.limit(0), f"{source}-none", path).count() == 0


def test_slots_do_not_depend_on_how_files_are_cut(spark):
    source = f"{tempfile.mkdtemp(prefix='slots-')}/docs"
    spark.range(0, 5000, 1, 3).selectExpr("id doc_id", "repeat(uuid(), 5) text") \
         .write.option("parquet.block.size", 1 << 16).parquet(source)
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        docs = spark.read.parquet(source)
        placed = token_shards.with_slots(docs)[0]
        found.append((placed.rdd.getNumPartitions(), {r["doc_id"]: r["_slot"] for r in placed.collect()}))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0][0] < found[1][0]
    assert found[0][1] == found[1][1]
    assert sorted(found[0][1].values()) == list(range(5000))
    with pytest.raises(ValueError):
        token_shards.with_slots(docs.where("doc_id % 2 = 0"))


def test_archives_round_trip(spark):
    page = "<html>" + "éx" * 900
    rows = [(1, "http://a/b c", page), (2, None, page), (7, "http://a", page), (3, "u\r\nX: y", "short"),
            (4, "u", "short"), (5, "u", None), (6, "u", "y" * 200_000), (None, "u", "no id")]
    folder = f"{tempfile.mkdtemp(prefix='warc-')}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder,
                        "2024-03-01T00:00:00Z", records_per_file=3)
    got = {warc_key(r): r for r in warc.read_archives(spark, folder, payloads=True).collect()}
    assert len(got) == len(rows)
    for key, _, html in rows:
        raw, row = (html or "").encode(), got[key]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        revisit = key in (1, 2)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("<urn:page:7>" if revisit else None)
        assert revisit or bytes(row["payload"]) == raw


def warc_key(row):
    digits = row["record_id"][10:-1]
    return int(digits) if digits else None


def test_salvage_of_damaged_archives():
    """Archives deliberately damaged for the test."""
    members = [warc.make_record(i, "u", b"payload %d " % i * 50, None, "d") for i in range(5)]
    starts = np.cumsum([0, *map(len, members)]).tolist()
    whole = b"".join(members)
    ids = lambda data: [x[2]["headers"]["warc-record-id"][10:-1] for x in warc.salvage(data) if x[2]]
    gaps = lambda data: [x[:2] for x in warc.salvage(data) if x[2] is None]
    assert ids(whole) == list("01234") and gaps(whole) == []
    broken = bytearray(whole)
    broken[starts[2] + 60] ^= 0xFF
    assert ids(bytes(broken)) == list("0134") and gaps(bytes(broken)) == [(starts[2], starts[3])]
    assert ids(whole[:-60]) == list("0123") and gaps(whole[:-60]) == [(starts[4], len(whole) - 60)]
    # Only the last member's checksum is cut off: its record is complete and matches its digest.
    assert ids(whole[:-9]) == list("01234") and gaps(whole[:-9]) == [(starts[4], len(whole) - 9)]
    assert ids(b"junk" + whole) == list("01234") and gaps(b"junk" + whole) == [(0, 4)]
    plain = b"".join(map(gzip.decompress, members))
    damaged = plain.replace(b"payload 1 ", b"payload X ", 1)
    assert ids(plain) == list("01234") and ids(damaged) == list("0234") and len(gaps(damaged)) == 1
    assert list(warc.salvage(b"")) == []
    # Many records in one member, cut off or with a wrong byte near its end.
    noise = random.Random(4).randbytes
    plain = b"".join(gzip.decompress(warc.make_record(i, "u", noise(9000), None, "d")) for i in range(50))
    member = gzip.compress(plain)
    for bad in (member[:-9], member[:-20_000] + b"\xff" * 20_000):
        rescued = list(map(int, ids(bad)))
        assert rescued == list(range(len(rescued))) and len(rescued) >= 47
        assert gaps(bad)[0][0] == 0 and gaps(bad)[-1][1] == len(bad)
    assert ids(member[:-20_000] + whole)[-5:] == list("01234")


def test_long_texts_with_many_numbers_take_linear_time():
    model = personal_data.fit_span_model()
    text = "tel 030 1234567, " * 4000
    start = time.monotonic()
    strict, spans = personal_data.find_spans(text, model)
    assert not strict and time.monotonic() - start < 30
    assert all(a.end <= b.start for a, b in zip(spans, spans[1:]))


def test_texts_that_are_not_utf8_are_scanned(spark):
    """The address is made up for the test."""
    df = spark.sql("SELECT 1L AS doc_id, CAST(concat(X'FF', CAST(' a@example.org' AS BINARY)) AS STRING) AS text")
    row = personal_data.personal_data(df).first()
    assert (row["n_email"], row["spans"]) == (1, "email:2:15")


def test_licence_texts_are_known_by_their_wording():
    automaton = licences.build_automaton()
    label = lambda text: licences.scan(text.encode(), automaton)
    mit = label("Copyright 2020. All rights reserved. Permission is hereby granted, free of charge, to any person\n"
                "obtaining a copy of this software")
    assert (mit["labels"], mit["score"], mit["n_base"]) == ("mit", 1.0, 0)
    assert label("Redistribution and use in source and\n * binary forms, with or without")["labels"] == "bsd"
    assert label("All rights reserved.")["labels"] == "reserved"


def test_rows_delivered_twice_leave_one(spark):
    long, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (2, long + " end", "b"), (3, other, "c"), (3, long, "d"), (4, None, "e"),
            (4, None, "e"), (5, "", "f"), (None, other + " x y", "g"), (None, "lone words", "h"), (None, "lone words", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = sorted((r["doc_id"] or 0, r["id"]) for r in jaccard_join.one_per_class(docs).collect())
    assert got == [(0, "g"), (0, "h"), (1, "a"), (3, "c"), (3, "d"), (4, "e"), (5, "f")]


def test_texts_without_copies_are_not_shuffled(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (200, texts[7])], "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        got = [r["doc_id"] for r in jaccard_join.one_per_class(docs).collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(got) == list(range(200))
    assert [i for i in got if i != 7] == [i for i in range(200) if i != 7]  # a shuffle would deal them anew


def test_a_full_bitmap_of_ids_loses_no_row(spark):
    docs, ids = spark.range(1000).toDF("doc_id"), spark.range(0, 1000, 10).toDF("doc_id")
    for bits in (64, 1 << 25):
        some, others = (({r["doc_id"] for r in part.collect()}) for part in jaccard_join._split(docs, "doc_id", ids, bits))
        assert some | others == set(range(1000)) and not some & others and some >= set(range(0, 1000, 10))
    assert len(some) < 110


def test_boosted_trees_learn_an_interaction():
    r = np.random.default_rng(1)
    x = r.random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    p = boosted_trees.fit(x[:1500], y[:1500]).probability(x[1500:])
    assert ((p > 0.5) == y[1500:]).mean() > 0.95
    assert boosted_trees.threshold_for_precision(np.array([0.9, 0.5]), np.array([0.0, 0.0]), 0.9) > 1
