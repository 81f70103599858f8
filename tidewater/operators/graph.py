"""Reachability over an edge table that may contain cycles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shortest_distances(edges: DataFrame, roots: DataFrame, src: str = "src", dst: str = "dst",
                       max_depth: int | None = None) -> DataFrame:
    """Breadth-first search from every root at once.

    ``roots`` has one column ``root``.  Returns ``root, node, distance`` for
    every node reachable by one or more edges, with the fewest edges.  A root
    appears as its own node only when it lies on a cycle.  Each level is one
    frontier join against the edges and an anti join against the pairs already
    found, so the loop ends on cyclic graphs after at most (longest shortest
    path + 1) levels.  Each level's new pairs are checkpointed once; the pairs
    found so far are the union of the levels.
    """
    e = edges.select(F.col(src).alias("_src"), F.col(dst).alias("_dst")).distinct().checkpoint()
    frontier = roots.select(F.col("root"), F.col("root").alias("node")).distinct()
    found = None
    depth = 0
    while True:
        depth += 1
        if max_depth is not None and depth > max_depth:
            break
        step = (frontier.join(e, frontier["node"] == e["_src"])
                        .select("root", F.col("_dst").alias("node")).distinct())
        if found is not None:
            step = step.join(found.select("root", "node"), ["root", "node"], "left_anti")
        step = step.withColumn("distance", F.lit(depth).cast(T.IntegerType())).checkpoint()
        if step.isEmpty():
            break
        found = step if found is None else found.unionByName(step)
        frontier = step.select("root", "node")
    if found is None:
        spark = edges.sparkSession
        schema = T.StructType([T.StructField("root", roots.schema["root"].dataType),
                               T.StructField("node", e.schema["_dst"].dataType),
                               T.StructField("distance", T.IntegerType())])
        return spark.createDataFrame([], schema)
    return found


def roots_from(edges: DataFrame, src: str, prefix: str | None = None,
               names: Sequence[str] | None = None) -> DataFrame:
    """Root set: explicit ``names``, or every ``src`` starting with ``prefix``."""
    if names is not None:
        spark = edges.sparkSession
        return spark.createDataFrame([(n,) for n in names], "root string")
    return edges.where(F.col(src).startswith(prefix)).select(F.col(src).alias("root")).distinct()
