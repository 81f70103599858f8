"""Connected components of an edge table by randomised contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater import session


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per node of ``edges`` (``a long, b long``): ``node, root``, where
    the root is the smallest node connected with it.  Loops alone make no node.

    Each round every node joins the neighbour, or itself, that comes first in
    an order drawn anew for the round, and the edges are rewritten between
    those representatives.  A constant share of the nodes vanishes per round
    on any graph, chains and stars included.  Edges and representatives are
    written to the shared folder every round, so lineage stays short and no
    round is lost with an executor.
    """
    spark = edges.sparkSession
    folder = folder or session.run_folder(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = written(edges.select("a", "b").where("a <> b").distinct(), "edges-0")
    roots, number = None, 0
    while not edges.isEmpty():
        # Stars around a smallest node, the common case, collapse in the first round.
        order = F.xxhash64("b", F.lit(number)) if number else F.col("b")
        own = F.xxhash64("a", F.lit(number)) if number else F.col("a")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("a").agg(F.min(F.struct(order.alias("o"), F.col("b").alias("n")))
                                       .alias("f"))
        step = written(first.select(F.col("a").alias("node"), F.least(
            F.col("f"), F.struct(own.alias("o"), F.col("a").alias("n")))["n"].alias("root")),
            f"step-{number}")
        if roots is None:
            roots = step
        else:
            ahead = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(ahead, "root", "left") \
                         .select("node", F.coalesce("next", "root").alias("root"))
        number += 1
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(step.select(F.col("node").alias(end), F.col("root").alias(f"_{end}")), end)
        edges = written(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b"))
                            .where("a <> b").distinct(), f"edges-{number}")
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = written(roots, "roots")
    smallest = written(roots.groupBy("root").agg(F.min("node").alias("least")), "smallest")
    return roots.join(smallest, "root").select("node", F.least("least", "root").alias("root"))


def merge_links(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``roots``, the smallest known connected position of each position, after
    the links between ``left`` and ``right`` have been added."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, further := roots[roots]):
            roots = further
