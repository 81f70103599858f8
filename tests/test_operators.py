"""Operators checked against brute-force versions on small hand-made rows,
including ties, NULL keys and cycles."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidewater.operators.graph import shortest_distances
from tidewater.operators.history import apply_changes, scd2_history, snapshot_diff
from tidewater.operators.joins import asof_join
from tidewater.plans.orders import trailing_sums

UTC = dt.timezone.utc


def t(h, m=0, s=0):
    return dt.datetime(2024, 3, 1, h, m, s, tzinfo=UTC)


def test_scd2_collapses_noops_and_closes_on_delete(spark):
    # Change log of one key: tier values per (day, seq); a NULL tier and a
    # repeated value that must not open a version.
    rows = [(1, dt.datetime(2024, 1, d, tzinfo=UTC), seq, op, tier)
            for d, seq, op, tier in [(1, 1, "c", "A"), (2, 2, "u", "A"), (3, 3, "u", "B"),
                                     (3, 4, "u", "C"), (4, 5, "u", None), (5, 6, "u", "A"),
                                     (6, 7, "d", None), (7, 8, "c", "A")]]
    df = spark.createDataFrame(rows, "key long, ts timestamp, seq long, op string, tier string")
    got = scd2_history(df, "key", "seq", "ts", "op", ["tier"]).orderBy("version_no").collect()
    days = [(r.tier, r.valid_from.day, r.valid_to.day if r.valid_to else None) for r in got]
    assert days == [("A", 1, 3), ("B", 3, 3), ("C", 3, 4), (None, 4, 5), ("A", 5, 6), ("A", 7, None)]
    assert [r.version_no for r in got] == [1, 2, 3, 4, 5, 6]


def test_apply_then_diff_round_trip(spark):
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z")],
                                 "k long, v string, w string")
    changes = spark.createDataFrame(
        [(1, 10, "u", "a2"), (1, 11, "u", "a3"), (2, 12, "d", None), (4, 13, "c", "new"),
         (3, 14, "u", None)], "k long, seq long, op string, v string")
    merged = apply_changes(base, changes, "k", "seq", "op", ["v"])
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "a3", "x"), (3, None, "z"),
                                                          (4, "new", None)]
    diff = {r.k: (r.change_type, list(r.changed_columns))
            for r in snapshot_diff(base, merged, "k", ["v", "w"]).collect()}
    assert diff == {1: ("update", ["v"]), 2: ("delete", []), 4: ("insert", [])}


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(7)
    clicks = [(rng.choice([1, 2, None]), f"c{i:03d}", t(rng.randrange(0, 6), rng.randrange(60)))
              for i in range(120)]
    pays = [(rng.choice([1, 2, None]), f"p{i:03d}", t(rng.randrange(0, 6), rng.randrange(60)))
            for i in range(60)]
    pays.append((1, "p_tie", clicks[0][2]))  # a payment at the same instant as a click
    left = spark.createDataFrame(pays, "member_id long, pay_id string, pay_ts timestamp")
    right = spark.createDataFrame(clicks, "member_id long, log_id string, ts timestamp")
    got = {r.pay_id: r.click_log_id for r in
           asof_join(left, right, "member_id", "pay_ts", "ts", 3600, "log_id",
                     ["log_id"], prefix="click_").collect()}
    want = {}
    for m, pid, pts in pays:
        cands = [(ts, lid) for cm, lid, ts in clicks
                 if m is not None and cm == m and pts - dt.timedelta(hours=1) <= ts <= pts]
        want[pid] = max(cands)[1] if cands else None
    diff = {k: (got.get(k), want.get(k)) for k in set(got) | set(want) if got.get(k) != want.get(k)}
    assert not diff, diff


def test_shortest_distances_on_cycles(spark):
    # Lineage edges with a cycle through b and a self-loop on y.
    edges = spark.createDataFrame(
        [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "b"), ("x", "y"),
         ("y", "y"), ("a", "b")], "src string, dst string")
    roots = spark.createDataFrame([("a",), ("y",)], "root string")
    got = {(r.root, r.node): r.distance for r in shortest_distances(edges, roots).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 2, ("a", "e"): 3, ("y", "y"): 1}


def test_trailing_sums_with_ties_and_a_busy_key(spark):
    r = random.Random(4)
    rows = [(k, t(0) + dt.timedelta(hours=12 * r.randrange(20)), r.randrange(100)) for k in (1, 2, None) for _ in range(30)]
    got = trailing_sums(spark.createDataFrame(rows, "k long, at timestamp, v long"), "k", "at", "v", 2, "s")
    want = [(k, at, v, sum(w for j, b, w in rows if j == k and at - dt.timedelta(days=2) < b <= at)) for k, at, v in rows]
    assert sorted((str(g.k), g.at.timestamp(), g.v, g.s) for g in got.collect()) \
        == sorted((str(k), at.timestamp(), v, s) for k, at, v, s in want)
    busy = spark.range(200_000).select(F.lit(1).alias("k"), F.timestamp_seconds("id").alias("at"), F.lit(1).alias("v"))
    start = time.perf_counter()
    assert trailing_sums(busy, "k", "at", "v", 2, "s").agg(F.max("s")).first()[0] == 2 * 86_400
    assert time.perf_counter() - start < 30
