"""Writing warehouse tables on plain Parquet folders.

Parquet has no transactions, so every writer here follows two rules: a reader
never sees a half-written table (write a new version, then switch a pointer),
and rerunning a job with the same input leaves the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_POINTER = "version string, distinct boolean"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", arranged: bool = False) -> None:
    """Write ``df`` as Parquet under ``path``, partitioned by ``partition_by``.

    The rows are first rebalanced by the partition columns: small partitions
    are written by one task each, and adaptive execution splits a large one
    over as many tasks as its size asks for.  Rows that are ``arranged``
    already keep their place and order.  Overwriting a partitioned folder replaces
    only the partitions that get rows, whatever the session's setting.
    """
    w = df
    if partition_by and not arranged:
        w = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = w.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def publish_version(df: DataFrame, table_root: str, partition_by: Sequence[str] = (),
                    arranged: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and then
    switch readers to it by rewriting the one-row ``_current`` pointer.

    Returns the version's folder.  Readers resolve the pointer with
    :func:`read_current`, so they see either the old or the new version whole.
    """
    spark = df.sparkSession
    version = f"{table_root.rstrip('/')}/v={uuid.uuid4().hex[:16]}"
    write_table(df, version, partition_by, arranged=arranged)
    point_to(spark, table_root, version)
    return version


def point_to(spark: SparkSession, table_root: str, version: str, distinct: bool = False) -> None:
    """Switch readers to ``version``; ``distinct`` notes that it holds no row twice."""
    spark.createDataFrame([(version, distinct)], _POINTER) \
         .coalesce(1).write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/_current")


def known_distinct(spark: SparkSession, table_root: str) -> bool:
    """Whether the current version was noted to hold no row twice."""
    return bool(spark.read.schema(_POINTER).parquet(f"{table_root.rstrip('/')}/_current").first()["distinct"])


def current_version(spark: SparkSession, table_root: str) -> str:
    row = spark.read.parquet(f"{table_root.rstrip('/')}/_current").first()
    return row["version"]


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The version of ``table_root`` its pointer names."""
    return spark.read.parquet(current_version(spark, table_root))
