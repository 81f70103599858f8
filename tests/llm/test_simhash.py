"""Near copies by fingerprint against a plain version that compares all pairs.
All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidewater.llm import golay, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable, from all pairs."""
    root = {i: i for i in prints}
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def test_values_one_bit_apart_share_the_nearest_code_word():
    values = np.random.default_rng(3).integers(0, 1 << 23, 20_000).astype(np.uint32)
    numbers, _ = golay.word_numbers(values)
    for bit in range(23):
        others, used = golay.word_numbers(values ^ np.uint32(1 << bit))
        assert ((others == numbers[:, :1]) & (np.arange(6) < used[:, None])).any(axis=1).all()


def test_any_three_bits_leave_a_common_key():
    r = random.Random(1)
    for _ in range(500):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), r.randint(0, 3)):
            b ^= 1 << bit
        _, keys, _ = simhash.segment_keys(np.array([a], np.uint64))
        _, nearest, _ = simhash.segment_keys(np.array([b], np.uint64), nearest=True)
        assert set(nearest) & set(keys)


def test_near_copies_match_all_pairs(spark):
    r = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    base = [[r.choice(words) for _ in range(r.randint(150, 400))] for _ in range(12)]
    texts = [None, "", " \n", "one", "One  TWO", "one two", "É é", "x" * 300_000, "a b " * 400_000]
    for text in base:
        for _ in range(25):
            copy = list(text)
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice(words)
            texts.append(" ".join(copy))
    rows = [(1000 - i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, root int")
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    want = plain_components(prints)
    got = {r["doc_id"]: r for r in simhash.near_copies(docs).collect()}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert all(len(r["fingerprint"]) == 16 for r in got.values())
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert 12 <= len(set(want.values())) < len(want)


def test_many_fingerprints_under_one_key(spark, monkeypatch):
    """A chain and a dense cloud of fingerprints, dealt in small blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 8)
    r = random.Random(2)
    values = {0}
    for _ in range(400):
        value = r.choice(sorted(values)[:60])
        for bit in r.sample(range(64), r.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    want = plain_components({v: v for v in values})
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    links = simhash._links(spark.createDataFrame(signed, "print long")).collect()
    roots = {v: v for v in values}
    while True:
        before = dict(roots)
        for a, b in links:
            a, b = a % (1 << 64), b % (1 << 64)
            assert bin(a ^ b).count("1") <= 3 or want[a] == want[b]
            roots[a] = roots[b] = min(roots[a], roots[b])
        if roots == before:
            break
    assert roots == want


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "other words here")],
                                 "doc_id long, text string")
    got = simhash.near_copies(docs).groupBy("doc_id", "component_id").count().collect()
    assert sorted(map(tuple, got), key=str) == [(5, 5, 2), (None, 5, 1), (None, None, 1)]
    assert simhash.near_copies(docs.where(F.lit(False))).count() == 0
