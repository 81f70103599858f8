"""Similarity join of whole texts on word n-grams, with Bayesian pruning.

Texts that agree in a band of MinHash values become candidates.  Candidate
pairs compare their MinHash values a few at a time and are dropped as soon as
the posterior probability of reaching the threshold is below a tolerance; the
remaining pairs are verified exactly on their n-gram sets.

Pairs are never written as rows.  Equal n-gram sets are joined as one text with
a weight, candidates are gathered into clusters, and large clusters are split
into blocks that are compared block by block, each task returning one row per
text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import session
from tidewater.llm.components import connected_components
from tidewater.llm.text import mix, shingles, utf8, word_hashes


@dataclass(frozen=True)
class Settings:
    """At the threshold 0.8, a pair shares none of 40 bands of 5 values with
    probability (1 - 0.8^5)^40, about one in ten million."""

    size: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 5
    tolerance: float = 1e-6
    step: int = 20
    block: int = 256


def minhashes(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of a set under each of ``count`` orders."""
    seeds = np.random.default_rng(20_240_301).integers(0, 1 << 32, (2, count, 1), np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 2048):
        ranks = (values[i:i + 2048] ^ seeds[0]) * (seeds[1] | np.uint32(1))
        np.minimum(least, ranks.min(axis=1), out=least)
    return least


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band; the band's number is part of it."""
    total = np.arange(len(signature) // rows, dtype=np.uint64)
    for column in signature.reshape(-1, rows).T:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + column)
    return total.view(np.int64)


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The smallest number of equal values among ``compared`` that keeps a pair.

    Under a uniform prior the similarity given m matches of n has a beta
    distribution, and its chance to reach t is P(Binomial(n + 1, t) <= m).
    """
    n, chance = compared + 1, 0.0
    for matches in range(compared + 1):
        chance += comb(n, matches) * threshold ** matches * (1 - threshold) ** (n - matches)
        if chance >= tolerance:
            return matches
    return compared


def linked_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                 settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Those of the pairs (``left[i]``, ``right[i]``) of ``sets`` that reach the
    threshold: first by size, then by pruning, then exactly."""
    sizes = np.array([len(s) for s in sets])
    small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
    fit = small >= settings.threshold * large
    left, right = left[fit], right[fit]
    signatures = np.array([minhashes(s, settings.bands * settings.rows) for s in sets])
    matches = np.zeros(len(left), np.int64)
    for start in range(0, signatures.shape[1], settings.step):
        part = signatures[:, start:start + settings.step]
        matches += (part[left] == part[right]).sum(axis=1)
        keep = matches >= fewest_matches(min(start + settings.step, signatures.shape[1]),
                                         settings.threshold, settings.tolerance)
        left, right, matches = left[keep], right[keep], matches[keep]
    if not len(left):
        return left, right
    used = np.unique(np.concatenate([left, right]))
    shared = _intersections([sets[i] for i in used])
    place = np.zeros(len(sets), np.int64)
    place[used] = np.arange(len(used))
    common = shared[place[left], place[right]]
    reached = common >= settings.threshold * (sizes[left] + sizes[right] - common) - 1e-9
    return left[reached], right[reached]


def _intersections(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many members each two of the sets share, from a matrix of sets by
    members that is multiplied by itself a few thousand members at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = count > 1
    number = np.cumsum(often) - 1
    held = often[member]
    owner, member = owner[held], number[member[held]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    total = np.zeros((len(sets), len(sets)))
    for start in range(0, int(often.sum()), columns):
        low, high = np.searchsorted(member, [start, start + columns])
        matrix = np.zeros((len(sets), columns), np.float32)
        matrix[owner[low:high], member[low:high] - start] = 1
        total += matrix @ matrix.T
    return total


def _smallest_connected(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node the smallest node that the pairs connect it with."""
    roots = nodes.copy()
    while True:
        before = roots.copy()
        least = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, least)
        np.minimum.at(roots, right, least)
        if (before == roots).all():
            return roots


def compare_block(rows: list[tuple[int, int, bytes, bool]], within: bool,
                  settings: Settings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, weights of their links, and smallest connected nodes of one block.

    Rows are (node, weight, text, first side).  All pairs are compared
    ``within`` a block, otherwise those across its two sides.
    """
    rows = list({r[0]: r for r in rows}.values())
    nodes = np.array([r[0] for r in rows], np.int64)
    weights = np.array([r[1] for r in rows], np.int64)
    sets = [shingles(word_hashes(r[2]), settings.size) for r in rows]
    if within:
        left, right = np.triu_indices(len(rows), 1)
    else:
        first = np.array([r[3] for r in rows])
        left, right = (x.ravel() for x in np.meshgrid(np.flatnonzero(first), np.flatnonzero(~first)))
    left, right = linked_pairs(sets, left, right, settings)
    links = np.bincount(left, weights[right], len(rows)) + np.bincount(right, weights[left], len(rows))
    return nodes, links.astype(np.int64), _smallest_connected(nodes, left, right)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, settings: Settings) -> DataFrame:
    """Digest of the n-gram set and band keys per row; NULL for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, keys = [], []
            for raw in batch.column(1):
                grams = shingles(word_hashes(raw.as_py()), settings.size)
                digests.append(blake2b(grams, digest_size=16).digest() if len(grams) else None)
                keys.append(band_keys(minhashes(grams, settings.bands * settings.rows), settings.rows)
                            if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "digest", "keys"])

    return docs.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("raw")) \
               .mapInArrow(run, "id long, digest binary, keys array<long>")


def _compared(members: DataFrame, settings: Settings) -> DataFrame:
    """``node, links, root`` per text and block from ``node, weight, raw,
    cluster, blocks``."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = (members.withColumn("own", own).withColumn("other", other)
                    .select("cluster", F.least("own", "other").alias("low"),
                            F.greatest("own", "other").alias("high"), "node", "weight", "raw", "own")
                    .repartition("cluster", "low", "high")
                    .sortWithinPartitions("cluster", "low", "high"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                yield row

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), block in groupby(rows(batches), key=lambda r: r[:3]):
            found = compare_block([(r[3], r[4], r[5], r[6] == low) for r in block], low == high, settings)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found],
                                             names=["node", "links", "root"])

    return dealt.mapInArrow(run, "node long, links long, root long")


def _split(rows: DataFrame, id_col: str, ids: DataFrame, bits: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """Those of ``rows`` whose id may be among ``ids`` (a column of the same name and
    type), and those whose id surely is not.

    Every task receives a bitmap of the hashed ids, so that only the texts of the first
    part need a shuffle.  The bitmap has a fixed largest size: the more ids, the more
    other rows land in the first part, which the caller joins with the ids themselves.
    """
    place = F.pmod(F.xxhash64(id_col), F.lit(bits))
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    held = ids.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bits")) \
              .groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    marked = rows.join(F.broadcast(held), word == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    return marked.where(found).drop("_word", "_bits"), marked.where(~found).drop("_word", "_bits")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  settings: Settings = Settings()) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, class_id, n_links``.

    Two texts are linked if the Jaccard similarity of their n-gram sets reaches
    the threshold.  ``class_id`` is the smallest id that links connect with the
    row, ``n_links`` the number of other rows linked with it directly.

    Texts with fewer words than an n-gram are one n-gram.  Texts without words
    (missing ones too) have no links and are a class of their own.  Rows that
    repeat an id and its text are copies of each other.  Rows without an id are
    counted as links; among themselves, only equal ones find each other, and
    their class is NULL.  Other columns are not read.

    Every intermediate table is written to the shared folder, so that a lost
    executor costs one stage.
    """
    spark = docs.sparkSession
    folder = session.run_folder(spark, "similar-texts")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    prints = written(_fingerprints(docs, id_col, text_col, settings), "prints")
    texts = written(prints.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("weight"),
        F.min_by("keys", "id").alias("keys")), "texts")

    keys = texts.where("node IS NOT NULL").select("node", F.explode("keys").alias("key"))
    leaders = written(keys.groupBy("key").agg(F.min("node").alias("leader"),
                                              F.max("node").alias("last"))
                          .where("leader < last").drop("last"), "leaders")
    clusters = connected_components(
        keys.join(leaders, "key").select(F.col("node").alias("a"), F.col("leader").alias("b")),
        f"{folder}/clusters")
    clusters = written(clusters.withColumnRenamed("root", "cluster"), "members")
    sizes = written(clusters.groupBy("cluster").count(), "sizes")
    members = (clusters.join(sizes, "cluster").join(texts.select("node", "weight"), "node")
                       .withColumn("blocks", F.ceil(F.col("count") / settings.block)))
    raws = docs.select(F.col(id_col).cast("long").alias("node"), utf8(text_col).alias("raw"))
    members = _split(raws, "node", clusters.select("node"))[0].join(members, "node")
    links = written(_compared(members, settings), "links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")),
                                   f"{folder}/classes")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = written(
        texts.join(classes, "node", "left").join(counts, "node", "left").select(
            "digest", F.coalesce("root", "node").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "found")
    return prints.join(found, "digest", "left").select(
        F.col("id").cast(docs.schema[id_col].dataType).alias(id_col),
        F.when(F.col("digest").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_per_class(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs``, all columns, without those that have a similar one
    with a smaller id in their class.

    Of rows that repeat an id and its text, such as rows delivered twice, one
    stays.  An id that was given to different texts keeps all of them if it is the
    smallest for one.  Rows without an id stay too, one of each text.
    """
    spark = docs.sparkSession
    folder = session.run_folder(spark, "one-per-class")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    classes = written(similar_texts(docs, id_col, text_col, settings)
                      .select(F.col(id_col).alias("id"), "class_id"), "classes")
    # Written first, so that Spark knows how few these usually are.
    repeated = written(classes.groupBy("id").count().where("count > 1").select("id"), "repeated")
    dropped = written(classes.groupBy("id").agg(F.bool_and(F.expr("id != class_id")).alias("gone"))
                             .where("gone").select("id"), "dropped")
    some, others = _split(docs, id_col, dropped.union(repeated).withColumnRenamed("id", id_col))
    kept = some.join(dropped, some[id_col] == dropped["id"], "left_anti")
    again = some[id_col].eqNullSafe(repeated["id"])
    return others.unionByName(kept.join(repeated, again, "left_anti")).unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates([id_col, text_col]))
