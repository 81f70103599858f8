"""Data quality and upkeep jobs: rule checks with quarantine, key and
reference checks, partition health, copy reconciliation, column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session
from tidewater.functions import cleaning as C
from tidewater.sources.tables import read_table
from tidewater.sources.maintenance import row_digest
from tidewater.sources.tables_io import write_table

GENDERS = ["M", "F", "U"]


def failed(test: Column) -> Column:
    """A rule passes only when its test is true; NULL fails."""
    return ~F.coalesce(test, F.lit(False))


def _rules(spark: SparkSession, base: str) -> list[tuple[str, str, DataFrame, dict[str, Column]]]:
    """(table, frame, {rule_id: failure flag}) for each checked table.  Each
    frame carries its rows with the flags of every rule on that table, so one
    scan per table evaluates all of its rules."""
    track = read_table(spark, base, "track_logs")
    copy_no = F.row_number().over(Window.partitionBy("log_id").orderBy(
        "arrival_time", F.col("event_time").asc_nulls_last(), "dt"))
    et = F.col("event_time")
    track_flags = {
        "track_dup_log_id": copy_no > 1,
        "track_event_time": failed((et >= C.ts_literal(C.EVENT_TIME_FROM))
                                   & (et < C.ts_literal(C.EVENT_TIME_UNTIL))),
    }
    orders = read_table(spark, base, "trade_orders")
    order_flags = {
        "order_total": failed(F.col("total_amount") >= 0),
        "order_status": failed(C.norm_status("order_status").isin(C.ORDER_STATUSES)),
    }
    lines = read_table(spark, base, "order_details")
    order_ids = orders.groupBy("order_id").agg(F.lit(True).alias("_order_exists"))
    lines = lines.join(order_ids, "order_id", "left")
    expected = (F.col("unit_price") * F.col("quantity").cast(T.DecimalType(10, 0))
                - F.col("discount_amount"))
    line_flags = {
        "line_amount": failed(F.col("line_amount") == expected),
        "line_order": F.col("_order_exists").isNull(),
    }
    members = read_table(spark, base, "member_profiles")
    member_flags = {
        "member_gender": failed(F.upper(F.trim(F.col("gender"))).isin(GENDERS)),
    }
    pays = read_table(spark, base, "pay_flows").where(F.col("pay_status") == "SUCCESS")
    pay_flags = {"pay_callback": F.col("callback_time").isNull()}
    return [("track_logs", "log_id", track, track_flags),
            ("trade_orders", "order_id", orders, order_flags),
            ("order_details", "detail_id", lines, line_flags),
            ("member_profiles", "member_id", members, member_flags),
            ("pay_flows", "pay_id", pays, pay_flags)]


def dq_daily_checks(spark: SparkSession, base: str) -> DataFrame:
    """Run every rule, write the failing rows (tagged with their rule, the
    whole row kept as JSON) to a quarantine table and the per-rule counts to
    a results table, and return the results.  The rules run once; failures are
    counted in the quarantine."""
    session.configure(spark)
    root = session.run_folder(spark, "dq_daily_checks")
    checked = None
    quarantine = None
    for table, key, frame, flags in _rules(spark, base):
        rules = F.explode(F.array(*map(F.lit, flags))).alias("rule_id")
        n = frame.agg(F.count("*").alias("n_checked")).select(rules, F.lit(table).alias("table_name"), "n_checked")
        checked = n if checked is None else checked.unionByName(n)
        src_cols = [c for c in frame.columns if not c.startswith("_")]
        flagged = frame.select(*src_cols, *[v.alias(f"_f_{k}") for k, v in flags.items()])
        bad = flagged.select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            F.to_json(F.struct(*src_cols)).alias("row_json"),
            F.explode(F.array_compact(F.array(*[F.when(F.col(f"_f_{k}"), F.lit(k))
                                                for k in flags]))).alias("rule_id"))
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    write_table(quarantine, f"{root}/quarantine", ["rule_id"])
    failures = spark.read.schema(quarantine.schema).parquet(f"{root}/quarantine") \
        .groupBy("rule_id").agg(F.count("*").alias("n_failed"))
    results = checked.join(failures, "rule_id", "left").select(
        "rule_id", "table_name", "n_checked", F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))
    write_table(results.coalesce(1), f"{root}/results")
    return spark.read.parquet(f"{root}/results")


def _orphans(check: str, fk: DataFrame, col: str, target: DataFrame, tcol: str) -> DataFrame:
    """Rows whose non-NULL ``col`` is absent from ``target[tcol]``.  The
    referencing side is reduced to one count per key value before the anti
    join, so a hot key costs one row, not its whole volume."""
    per_key = fk.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    keys = target.select(F.col(tcol).alias(col)).distinct()
    missing = per_key.join(keys, col, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_violations")) \
                  .select(F.lit(check).alias("check_id"), "n_violations")


def _duplicates(check: str, df: DataFrame, col: str) -> DataFrame:
    d = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n")) \
          .where(F.col("_n") > 1)
    return d.agg(F.count("*").cast("bigint").alias("n_violations")) \
            .select(F.lit(check).alias("check_id"), "n_violations")


def check_keys_references(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    t = lambda n: read_table(spark, base, n)
    orders, lines, pays = t("trade_orders"), t("order_details"), t("pay_flows")
    members, skus, track = t("member_profiles"), t("sku_catalog"), t("track_logs")
    versions = (orders.groupBy("order_id", "updated_at")
                      .agg(F.count_distinct(row_digest(orders.columns))
                           .alias("_k"))
                      .where(F.col("_k") > 1)
                      .agg(F.count("*").cast("bigint").alias("n_violations"))
                      .select(F.lit("dup_order_version").alias("check_id"), "n_violations"))
    parts = [
        _duplicates("dup_detail_id", lines, "detail_id"),
        _duplicates("dup_pay_id", pays, "pay_id"),
        versions,
        _orphans("orphan_line_order", lines, "order_id", orders, "order_id"),
        _orphans("orphan_pay_order", pays, "order_id", orders, "order_id"),
        _orphans("orphan_order_member", orders, "member_id", members, "member_id"),
        _orphans("orphan_track_member", track, "member_id", members, "member_id"),
        _orphans("orphan_line_sku", lines, "sku_id", skus, "sku_id"),
        _orphans("orphan_track_sku", track, "sku_id", skus, "sku_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_health(counts: DataFrame, dt: str = "dt", lookback: int = 7,
                     tolerance: float = 0.5) -> DataFrame:
    """Daily volume health over a gap-free calendar: missing days and days far
    from the trailing mean of the ``lookback`` preceding calendar days.

    ``counts`` has one row per landing day (``dt`` as a date, ``n_rows``); the
    window runs over the calendar, one row per day, never over the rows."""
    bounds = counts.agg(F.min(dt).alias("_lo"), F.max(dt).alias("_hi"))
    cal = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(dt))
    j = cal.join(counts, dt, "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0))
                                                 .cast("bigint"))
    w = Window.orderBy(dt).rowsBetween(-lookback, -1)
    mean = F.avg(F.col("n_rows").cast("double")).over(w)
    out = j.withColumn("trailing_mean", mean)
    return out.select(
        dt, "n_rows", "trailing_mean", (F.col("n_rows") == 0).alias("is_missing"),
        F.coalesce(F.abs(F.col("n_rows") - F.col("trailing_mean"))
                   > F.lit(tolerance) * F.col("trailing_mean"), F.lit(False)).alias("is_anomalous"))


def partition_health_track(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    t = read_table(spark, base, "track_logs")
    counts = t.groupBy(F.to_date("dt").alias("dt")).agg(F.count("*").alias("n_rows"))
    return partition_health(counts)


def reconcile_partitions(source: DataFrame, copy: DataFrame, partition_col: str) -> DataFrame:
    """Per partition: row counts of both sides and whether they hold the same
    multiset of rows (all columns, NULL equal to NULL, order ignored).

    Each side is reduced to a count per (partition, row digest) first, where
    the digest is SHA-256 of the row's JSON; the two count tables are then
    compared exactly with a full outer join."""
    cols = source.columns

    def counts(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(partition_col, row_digest(cols).alias("_row")).agg(F.count("*").alias(side))

    a, b = counts(source, "_a"), counts(copy.select(*cols), "_b")
    j = a.join(b, [a[partition_col].eqNullSafe(b[partition_col]), a["_row"] == b["_row"]],
               "full_outer")
    part = F.coalesce(a[partition_col], b[partition_col])
    na, nb = F.coalesce(F.col("_a"), F.lit(0)), F.coalesce(F.col("_b"), F.lit(0))
    return j.groupBy(part.alias(partition_col)).agg(
        F.sum(na).cast("bigint").alias("n_source"),
        F.sum(nb).cast("bigint").alias("n_copy"),
        F.bool_and(na == nb).alias("same_content"))
