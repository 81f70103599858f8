"""Column profiles: counts, NULLs, distinct values and extremes per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def render(c: Column, dtype: T.DataType) -> Column:
    """A value as text: numbers in plain decimal, dates ``yyyy-MM-dd``,
    timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (UTC)."""
    if isinstance(dtype, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.regexp_replace(F.format_number(c, 10).cast("string"), ",", "")
    return c.cast("string")


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, n_rows, n_nulls, n_distinct,
    min_value, max_value``.  Distinct counts are exact (``count(DISTINCT)``);
    min and max use the column's own type order and are rendered as text."""
    cols = list(cols or df.columns)
    aggs = [F.count("*").alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"),
                 F.count_distinct(F.col(c)).alias(f"_d{i}"),
                 F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("n_rows"),
                        F.col(f"_n{i}").cast("bigint").alias("n_nulls"),
                        F.col(f"_d{i}").cast("bigint").alias("n_distinct"),
                        render(F.col(f"_lo{i}"), df.schema[c].dataType).alias("min_value"),
                        render(F.col(f"_hi{i}"), df.schema[c].dataType).alias("max_value"))
               for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*structs)))
