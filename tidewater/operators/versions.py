"""Keeping one version of each key.

Both operators are a window ``row_number() = 1`` filter.  Spark rewrites that
shape into a partial ``WindowGroupLimit`` below the shuffle, so each map task
already keeps only its best row per key and the exchange carries one row per
key and task instead of every version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order``.

    ``order`` should be total within a key (end it with a unique column) when
    rows that tie may differ; rows that tie and are identical may be chosen
    either way without changing the result.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(w))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str,
                   *tie_break: Column) -> DataFrame:
    """The newest version of each key (greatest ``version_col``)."""
    return first_per_key(df, keys, [F.col(version_col).desc_nulls_last(), *tie_break])


def earliest_per_key(df: DataFrame, keys: Sequence[str], version_col: str,
                     *tie_break: Column) -> DataFrame:
    """The oldest copy of each key (least ``version_col``)."""
    return first_per_key(df, keys, [F.col(version_col).asc_nulls_last(), *tie_break])
