"""Joins Spark has no single operator for: as-of lookups within a tolerance and
band (range) joins against a small parameter table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              tolerance_seconds: int, right_tie: str, right_cols: Sequence[str],
              prefix: str = "right_") -> DataFrame:
    """For each left row, the latest right row of the same key with
    ``left_ts - tolerance <= right_ts <= left_ts``; among equal ``right_ts`` the
    greatest ``right_tie`` wins.  Left rows without a candidate get NULLs.

    No pairs are formed.  Time is cut into buckets one tolerance wide and each
    right row is copied into its own bucket and the next, so every candidate of
    a left row sits in the left row's ``(key, bucket)`` partition.  One window
    per partition then carries the last right row forward (ties put right rows
    before left rows, so "at or before" holds).  Partitioning by bucket as well
    as key splits a hot key's rows over many tasks.
    """
    tol_us = tolerance_seconds * 1_000_000
    bucket = lambda c: F.floor(F.unix_micros(F.col(c)) / F.lit(tol_us)).cast(T.LongType())
    payload = F.struct(F.col(right_ts).alias("_ts"),
                       *[F.col(c).alias(f"{prefix}{c}") for c in right_cols])
    # A NULL key matches nothing, so right rows without one are never candidates.
    r = (right.where(F.col(key).isNotNull()).select(F.col(key).alias("_k"), F.col(right_ts).alias("_t"),
                      F.lit(0).alias("_kind"), F.col(right_tie).cast("string").alias("_tie"),
                      payload.alias("_payload"), F.explode(F.array(
                          bucket(right_ts), bucket(right_ts) + 1)).alias("_b")))
    lcols = left.columns
    l_ = left.select(F.col(key).alias("_k"), F.col(left_ts).alias("_t"),
                     F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("_tie"),
                     F.lit(None).cast(payload_type(right, right_ts, right_cols, prefix))
                      .alias("_payload"),
                     bucket(left_ts).alias("_b"),
                     F.struct(*[F.col(c) for c in lcols]).alias("_left"))
    r = r.withColumn("_left", F.lit(None).cast(l_.schema["_left"].dataType))
    both = l_.unionByName(r)
    w = (Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_tie")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_match", F.last("_payload", ignorenulls=True).over(w)) \
                .where(F.col("_kind") == 1)
    lower = F.col(left_ts) - F.make_dt_interval(secs=F.lit(tolerance_seconds))
    ok = F.col("_match._ts") >= lower
    out = found.select("_left.*", F.when(ok, F.col("_match")).alias("_m"))
    return out.select(*lcols, *[F.col(f"_m.{prefix}{c}").alias(f"{prefix}{c}")
                                for c in right_cols])


def payload_type(right: DataFrame, right_ts: str, right_cols: Sequence[str],
                 prefix: str) -> T.StructType:
    fields = [T.StructField("_ts", right.schema[right_ts].dataType, True)]
    fields += [T.StructField(f"{prefix}{c}", right.schema[c].dataType, True) for c in right_cols]
    return T.StructType(fields)


def band_join(df: DataFrame, value: str, bands: Sequence[tuple[str, float | None, float | None]],
              label: str = "band") -> DataFrame:
    """Attach the label of the band with ``lower <= value < upper`` (``None``
    bounds are open).  Values in no band get NULL.

    The band table is a parameter list, so its size is known up front and it
    is broadcast: the join becomes a broadcast nested-loop join that never
    shuffles the fact side.
    """
    spark = df.sparkSession
    schema = T.StructType([T.StructField("_label", T.StringType()),
                           T.StructField("_lo", T.DecimalType(38, 6)),
                           T.StructField("_hi", T.DecimalType(38, 6))])
    rows = [(n, None if lo is None else _dec(lo), None if hi is None else _dec(hi))
            for n, lo, hi in bands]
    band_df = spark.createDataFrame(rows, schema)
    v = F.col(value)
    cond = ((F.col("_lo").isNull() | (F.col("_lo") <= v))
            & (F.col("_hi").isNull() | (v < F.col("_hi"))))
    out = df.join(F.broadcast(band_df), cond, "left")
    return out.drop("_lo", "_hi").withColumnRenamed("_label", label)


def _dec(x):
    from decimal import Decimal
    return Decimal(str(x))
