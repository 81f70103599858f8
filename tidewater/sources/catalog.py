"""Catalog tables: named, partitioned (and optionally bucketed) tables, and
partition-exact reloads of them.

Reloads use the SQL a warehouse team writes: a dynamic partition overwrite
for the partitions that receive rows; those that receive none are overwritten with
nothing and dropped.  Rerunning a reload with the same input leaves the
same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def save_catalog_table(df: DataFrame, name: str, location: str,
                       partition_by: Sequence[str] = (), bucket_by: Sequence[str] = (),
                       buckets: int = 8, sort_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as the catalog table ``name`` at ``location`` (external, so
    the data lives in the shared warehouse folder), partitioned and bucketed as
    asked, and return the table read back by name.  Bucketing on a join key
    lets later joins and aggregations on it skip the shuffle."""
    w = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, *bucket_by)
        if sort_by:
            w = w.sortBy(*sort_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def create_partitioned_table(spark: SparkSession, name: str, like: DataFrame,
                             partition_col: str, location: str) -> None:
    """An empty external Parquet table with ``like``'s columns, partitioned by
    ``partition_col`` (kept last, as Spark stores partition columns)."""
    cols = [c for c in like.columns if c != partition_col] + [partition_col]
    like.select(*cols).limit(0).write.format("parquet").option("path", location) \
        .partitionBy(partition_col).mode("overwrite").saveAsTable(name)


def _literal(value) -> str:
    text = str(value).replace("'", "''")
    return f"'{text}'"


def overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str,
                         values: Sequence) -> DataFrame:
    """Replace exactly the partitions ``values`` of ``table`` with ``rows``.

    Rows outside ``values`` are not written; partitions outside ``values`` are
    untouched; a named partition with no new rows ends up empty.  All
    non-empty partitions are written by one dynamic-overwrite insert.
    """
    values = list(values)
    cols = [c for c in spark.table(table).columns]
    keep = rows.where(F.col(partition_col).isin(values)).select(*cols)
    present = {r[0] for r in keep.select(partition_col).distinct().collect()}
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        keep.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)
    missing = [v for v in values if v not in present]
    if missing:
        # Dropping a partition of an external table leaves its files, so it is
        # overwritten with no rows first.
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema
                            if f.name != partition_col)
        listed = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        old = [v for v in missing if f"{partition_col}={v}" in listed]
        for value in old:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_col}` = {_literal(value)}) "
                      f"SELECT {columns} WHERE false")
        if old:
            gone = ", ".join(f"PARTITION (`{partition_col}` = {_literal(v)})" for v in old)
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {gone}")
    return spark.table(table)
