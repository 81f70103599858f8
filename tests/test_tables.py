"""Writing, compacting, loading and reading tables on small rows built here."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.orders import build_orders, merge_orders, read_current_orders
from tidewater.plans.trade import dws_trade_daily
from tidewater.sources.files import ingest_json_lines
from tidewater.sources.tables import read_table
from tidewater.sources.tables_io import  write_table

UTC = dt.timezone.utc


def _folder():
    return tempfile.mkdtemp(prefix="tables-")


def test_a_large_partition_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    prior = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        df = spark.range(200_000).select(F.xxhash64("id").alias("v"),
                                         F.when(F.col("id") < 199_990, "big").otherwise("small").alias("dt"))
        path = _folder()
        write_table(df, path, ["dt"])
    finally:
        spark.conf.set(size, prior)
    assert len(glob.glob(f"{path}/dt=big/*.parquet")) > 3
    assert len(glob.glob(f"{path}/dt=small/*.parquet")) == 1
    assert spark.read.parquet(path).count() == 200_000


def test_daily_order_merges_equal_one_run_and_spare_other_files(spark, sf_small):
    orders = read_table(spark, sf_small, "trade_orders")
    day, last = "2024-05-01", "2024-05-03"
    whole, table = _folder() + "/whole", _folder() + "/daily"
    build_orders(spark, whole, orders.where(F.col("extract_dt") <= last))
    build_orders(spark, table, orders.where(F.col("extract_dt") < day))
    files = lambda: set(glob.glob(f"{table}/bucket=*/*.parquet"))
    rows = lambda path: sorted(map(str, read_current_orders(spark, path).collect()))
    for dt_ in (day, "2024-05-02", last, "2024-05-02"):
        before, batch = files(), orders.where(F.col("extract_dt") == dt_).limit(3)
        merge_orders(spark, table, batch)
        assert len(before - files()) <= 3 and len(files() - before) <= 3
        merge_orders(spark, table, orders.where(F.col("extract_dt") == dt_))
    assert rows(table) == rows(whole)


def test_lines_of_wrong_type_stay_raw(spark):
    """Broken lines are made up for the test."""
    good = {"name": "a", "n": 5, "at": "2024-03-01T00:00:00.000001Z"}
    lines = [json.dumps(x) for x in (good, {"name": 5}, {"n": "5"}, [good, good], {}, {"name": None, "n": None})]
    lines += ['{"name": "cut', "7", ""]
    path = os.path.join(_folder(), "lines.json")
    with open(path, "w") as f:
        f.write("\n".join(lines))
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("at", T.TimestampType())])
    got = ingest_json_lines(spark, path, schema).collect()
    assert len(got) == 8
    assert sorted(r["corrupt_record"] for r in got if r["corrupt_record"]) == sorted(
        lines[i] for i in (1, 2, 3, 6, 7))
    assert [(r["name"], r["n"]) for r in got if r["name"]] == [("a", 5)]


def test_daily_summary_rerun_replaces_only_its_days(spark, sf_small):
    table = f"{_folder()}/trade_daily"
    first = sorted(map(str, dws_trade_daily(spark, sf_small, table).collect()))
    other = spark.read.parquet(table).limit(1).withColumn("dt", F.lit("1999-01-01").cast("date"))
    write_table(other, table, ["dt"])
    again = sorted(map(str, dws_trade_daily(spark, sf_small, table).collect()))
    assert len(again) == len(first) + 1 and set(first) < set(again)
