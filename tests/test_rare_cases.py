"""Rare inputs of single jobs: equal amounts, odd JSON, impossible dates, large log
files and reloads that empty a day.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from compare import duck
from tidewater.functions import cleaning
from tidewater.plans import events, operations, orders
from tidewater.sources.catalog import create_partitioned_table, overwrite_partitions, unique_name
from tidewater.sources.tables import TRADE_ORDERS


def test_equal_amounts_are_not_above_their_mean(spark):
    base, at = tempfile.mkdtemp(prefix="orders-"), dt.datetime(2024, 4, 1)
    def order(i, member, cents):
        values = {"order_id": i, "member_id": member, "pay_amount": f"{cents / 100:.2f}", "updated_at": at,
                  "order_status": "paid", "created_at": at}
        return [values.get(f.name) for f in TRADE_ORDERS.fields]
    rows = [order(i, 1, 1) for i in range(10)] + [order(20, 2, 100), order(21, 2, 101)]
    text = ", ".join(f"{f.name} {'string' if f.name == 'pay_amount' else f.dataType.simpleString()}"
                     for f in TRADE_ORDERS.fields)
    spark.createDataFrame(rows, text).withColumn("pay_amount", F.col("pay_amount").cast("decimal(18,2)")) \
         .write.parquet(f"{base}/trade_orders.parquet")
    assert [r["order_id"] for r in orders.orders_above_member_mean(spark, base).collect()] == [21]


def test_json_objects(spark):
    texts = {'{"a": 1, "b": "x"}': {"a": "1", "b": "x"}, '\n {"a":1}': {"a": "1"}, '{"a":1,"b":2,"a":3}': {"a": "3", "b": "2"},
             "{}": {}, '{"a":1': None, "[1]": None, "{'a':1}": None, "": None, "null": None, "text": None}
    df = spark.createDataFrame([(t,) for t in texts], "props string")
    got = {r["props"]: r["m"] for r in df.select("props", cleaning.json_map("props").alias("m")).collect()}
    assert got == texts


def test_log_files_read_in_pieces(spark):
    """Lines stay in order although several tasks read one file; a day that does
    not exist is none."""
    folder = tempfile.mkdtemp(prefix="logs-")
    lines = {"long": ["junk\r"] * 3000 + ["2024-03-05 00:00:00: Starting a"] + ["\tat x", ""] * 3000
             + ["2024-03-01 00:00:00: Starting b"] * 9, "odd": ["2024-02-30 10:00:00,123 ERROR [t] x: y", "SLF4J: z"]}
    for name, content in lines.items():
        os.makedirs(f"{folder}/service=s/file_name={name}")
        with open(f"{folder}/service=s/file_name={name}/part.txt", "w", newline="") as f:
            f.write("\n".join(content) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert operations.read_log_files(spark, folder).rdd.getNumPartitions() > 4
        got = {r["day"]: tuple(r)[2:] for r in operations.service_log_summary(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {dt.date(2024, 3, 5): (1, 9010, 10, 0, 0, 0, 6000), None: (1, 2, 0, 0, 1, 1, 0)}


def test_emptied_partitions_leave_no_rows_in_the_folder(spark):
    folder, table = tempfile.mkdtemp(prefix="days-") + "/t", unique_name("days")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, dt string")
    create_partitioned_table(spark, table, rows, "dt", folder)
    overwrite_partitions(spark, table, rows, "dt", ["a", "b", "c"])
    for _ in range(2):
        overwrite_partitions(spark, table, rows.where("n = 3").withColumn("n", F.lit(4)), "dt", ["b", "c", "z"])
        assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (4, "c")]
        assert spark.read.parquet(folder).count() == 2
    assert not glob.glob(f"{folder}/dt=b/*.parquet")


def test_duration_percentiles_are_within_one_per_cent(spark, sf_small):
    got = events.event_duration_percentiles(spark, sf_small).collect()
    con = duck(sf_small)
    rows = con.sql("""
      SELECT CAST(date_trunc('month', ts) AS DATE), platform, list_sort(list(dur)) FROM (
        SELECT platform, TRY_CAST(CASE WHEN json_valid(props) THEN props ->> '$.dur_ms' END AS BIGINT) AS dur,
               CASE WHEN event_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND event_time <= arrival_time
                     AND event_time < TIMESTAMPTZ '2024-06-01 00:00:00+00' THEN event_time ELSE arrival_time END AS ts
        FROM track_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY arrival_time) = 1)
      WHERE dur IS NOT NULL GROUP BY 1, 2""").fetchall()
    want = {(month, platform): values for month, platform, values in rows}
    assert len(got) == len(want) > 3
    for r in got:
        values = want[r["month"], r["platform"]]
        assert r["n"] == len(values)
        for p, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            assert first - 1 - 0.01 * r["n"] <= p * r["n"] <= last + 1 + 0.01 * r["n"]
