"""Exact deduplication of texts by skew-safe combining, in DataFrame operations
only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that does not tell two texts apart.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def normalised(text: str | Column) -> Column:
    """The text with every run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                            WHITE_SPACE, " ")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 16) -> DataFrame:
    """One row per distinct text: ``digest, keep_id, group_size``.

    Three stages of the same aggregate, each grouping by digest *and* full
    content, so two texts count as equal only if they are: within each task
    (before any row moves), per salt (a hot text meets in ``salts`` tasks, one
    row from each input task), and over the salts' winners.
    """
    content = normalised(text_col)
    local = docs.select(F.col(id_col).alias("_id"), content.alias("_content"),
                        (F.spark_partition_id() % salts).alias("_salt")) \
                .withColumn("_digest", F.sha2(F.col("_content"), 256))
    salted = local.groupBy("_digest", "_content", "_salt") \
                  .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n"))
    return (salted.groupBy("_digest", "_content")
                  .agg(F.min("_id").alias("keep_id"), F.sum("_n").alias("group_size"))
                  .select(F.col("_digest").alias("digest"), "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, keep_id, group_size, kept,
    text_sha256``.

    Of equal texts the row with the smallest id stays.  Missing texts are equal
    to empty ones.  A row without an id is kept only if no equal text has an
    id; ``keep_id`` is then NULL.  Other columns are not read.

    Rows find their group by SHA-256.  The groups are partitioned by digest and
    content, so this join deals out both sides afresh, and adaptive execution
    can split the tasks of a hot digest.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("_row"),
                       F.sha2(normalised(text_col), 256).alias("text_sha256"))
    return rows.join(groups, rows["text_sha256"] == groups["digest"]).select(
        F.col("_row").alias(id_col), "keep_id", "group_size",
        F.col("_row").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
