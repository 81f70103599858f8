"""Orders: the current-order table and the reports built on it.

``trade_orders`` holds one row per order version (a new row at every status
change, rising ``updated_at``), with overlapping extracts repeating some rows.
The current order is the version with the greatest ``updated_at``; its status
is trimmed and lower-cased.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session
from tidewater.functions import cleaning as C
from tidewater.operators.aggregates import equal_width_histogram, value_ranks
from tidewater.operators.joins import band_join
from tidewater.operators.versions import latest_per_key
from tidewater.sources.tables import MONEY, MONEY_SUM, TRADE_ORDERS, read_table
from tidewater.sources.tables_io import write_table

ORDER_COLUMNS = [f.name for f in TRADE_ORDERS.fields if f.name not in ("remark", "extract_dt")]


def current_orders(orders: DataFrame, keep_all: bool = False) -> DataFrame:
    """The newest version of each order, status normalised.

    ``keep_all`` keeps ``remark`` and ``extract_dt``; otherwise the order
    columns only.
    """
    cur = latest_per_key(orders, ["order_id"], "updated_at",
                         F.col("extract_dt").desc_nulls_last())
    cur = cur.withColumn("order_status", C.norm_status("order_status"))
    return cur if keep_all else cur.select(*ORDER_COLUMNS)


def current_orders_of(spark: SparkSession, base: str) -> DataFrame:
    return current_orders(read_table(spark, base, "trade_orders"))


def upsert_orders(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold one extract batch into the current table.

    The table keeps, per order, its newest version and the set of version
    timestamps seen (so re-applying a batch changes nothing and the version
    count stays exact).
    """
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    b = batch.groupBy("order_id").agg(
        F.max_by(row, F.col("updated_at")).alias("_v"),
        F.collect_set("updated_at").alias("_seen"))
    if current is None:
        return b
    both = current.unionByName(b)
    return both.groupBy("order_id").agg(
        F.max_by(F.col("_v"), F.col("_v.updated_at")).alias("_v"),
        F.array_distinct(F.flatten(F.collect_list("_seen"))).alias("_seen"))


def build_orders(spark: SparkSession, table: str, history: DataFrame, buckets: int = 16) -> None:
    """Write the current-order table of all extracts in ``history`` to the folder
    ``table``, in ``buckets`` partitions by a hash of the order id."""
    rows = upsert_orders(None, history).withColumn("bucket", _bucket(buckets))
    write_table(rows, table, ["bucket"])


def merge_orders(spark: SparkSession, table: str, batch: DataFrame, buckets: int = 16) -> None:
    """Fold one extract batch into a table written by :func:`build_orders` with the
    same number of ``buckets``.

    Only partitions that the batch's orders fall in are read and replaced; the
    files of the others stay.  An interrupted merge can simply be repeated.
    """
    touched = [r[0] for r in batch.select(_bucket(buckets)).distinct().collect()]
    held = _order_versions(spark, table).where(F.col("bucket").isin(touched)).drop("bucket")
    rows = upsert_orders(held, batch).withColumn("bucket", _bucket(buckets))
    write_table(rows, table, ["bucket"])


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _order_versions(spark: SparkSession, table: str) -> DataFrame:
    like = upsert_orders(None, spark.createDataFrame([], TRADE_ORDERS)).withColumn("bucket", F.lit(0))
    return spark.read.schema(like.schema).parquet(table)


def dwd_order_current(spark: SparkSession, base: str, table: str | None = None,
                      daily: int = 7) -> DataFrame:
    """Build the current-order table in the new folder ``table`` from the order
    extracts: the history in one run, then each of the last ``daily`` extract days
    as a batch of its own, as a daily job does with :func:`merge_orders`.

    Version timestamps seen are kept per order, so merging a day again changes
    nothing.
    """
    session.configure(spark)
    orders = read_table(spark, base, "trade_orders")
    days = [r["extract_dt"] for r in orders.select("extract_dt").where("extract_dt IS NOT NULL")
            .distinct().orderBy(F.desc("extract_dt")).limit(daily).collect()]
    root = table or f"{session.run_folder(spark, 'dwd_order_current')}/table"
    recent = F.coalesce(F.col("extract_dt").isin(days), F.lit(False))
    build_orders(spark, root, orders.where(~recent))
    for day in reversed(days):
        merge_orders(spark, root, orders.where(F.col("extract_dt") == day))
    return read_current_orders(spark, root)


def read_current_orders(spark: SparkSession, table: str) -> DataFrame:
    """The orders of a table that :func:`merge_orders` maintains."""
    return _order_versions(spark, table).select(
        *[F.col(f"_v.{c}").alias(c) for c in ORDER_COLUMNS],
        F.size("_seen").cast("bigint").alias("n_versions")) \
        .withColumn("order_status", C.norm_status("order_status"))


def order_status_summary(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base)
    return cur.groupBy("order_status").agg(
        F.count("*").alias("n_orders"),
        F.count("paid_at").alias("n_paid"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_amount_sum"),
        F.avg(F.col("pay_amount").cast("double")).alias("avg_pay"))


def shop_distinct_buyers(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    o = read_table(spark, base, "trade_orders")
    st = C.norm_status("order_status")
    return o.groupBy("shop_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("member_id").alias("n_buyers"),
        F.array_sort(F.collect_set(st)).alias("statuses"))


def order_date_parts(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base)
    od = F.to_date("created_at")
    paid_local = F.date_format(F.from_utc_timestamp("paid_at", "+08:00"), "yyyy-MM-dd HH:mm:ss")
    return cur.select(
        "order_id", od.alias("order_date"), F.date_format("created_at", "yyyy-MM").alias("order_month"),
        F.weekofyear(od).cast("int").alias("iso_week"),
        ((F.dayofweek(od) + 5) % 7 + 1).cast("int").alias("iso_weekday"),
        F.last_day(od).alias("month_end"),
        F.datediff(F.to_date("paid_at"), od).cast("int").alias("days_to_pay"),
        paid_local.alias("paid_local"))


def rank_member_orders(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base).where(F.col("member_id").isNotNull())
    by_time = Window.partitionBy("member_id").orderBy("created_at", "order_id")
    by_pay = Window.partitionBy("member_id").orderBy(F.col("pay_amount").desc_nulls_last())
    by_pay_id = Window.partitionBy("member_id").orderBy(F.col("pay_amount").desc_nulls_last(),
                                                        "order_id")
    return cur.select(
        "order_id", "member_id",
        F.row_number().over(by_time).cast("int").alias("order_seq"),
        F.rank().over(by_pay).cast("int").alias("pay_rank"),
        F.dense_rank().over(by_pay).cast("int").alias("pay_dense_rank"),
        F.ntile(4).over(by_pay_id).cast("int").alias("pay_quartile"),
        F.percent_rank().over(by_pay).cast("double").alias("pay_pct_rank"))


def paid_orders(spark: SparkSession, base: str) -> DataFrame:
    """Current orders with a member, a payment time and an amount."""
    return current_orders_of(spark, base).where(
        F.col("member_id").isNotNull() & F.col("paid_at").isNotNull()
        & F.col("pay_amount").isNotNull())


def trailing_sums(rows: DataFrame, key: str, time: str, amount: str, days: int, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the key's rows of the last ``days`` days,
    those at the same time included and those exactly ``days`` days old not.

    Every amount enters a running sum at its time and leaves it ``days`` days later,
    so a key with many rows takes time in proportion to them; a sliding window would
    add up all its rows again for each row.
    """
    at, value = F.unix_micros(time), F.col(amount)
    moves = F.array(F.struct(at.alias("at"), value.alias("change"), F.lit(True).alias("enters")),
                    F.struct((at + F.lit(days * 86_400_000_000)).alias("at"), (-value).alias("change"),
                             F.lit(False).alias("enters")))
    so_far = Window.partitionBy(key).orderBy("_move.at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_move", F.explode(moves))
                .withColumn(out, F.sum("_move.change").over(so_far))
                .where("_move.enters").drop("_move"))


def member_running_spend(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    p = trailing_sums(paid_orders(spark, base).select("order_id", "member_id", "paid_at", "pay_amount"),
                      "member_id", "paid_at", "pay_amount", 30, "pay_30d")
    w = Window.partitionBy("member_id").orderBy("paid_at", "order_id")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = w.rowsBetween(-2, Window.currentRow)
    return p.select(
        "order_id", "member_id", "paid_at",
        F.sum("pay_amount").over(running).cast(MONEY_SUM).alias("running_pay"),
        F.avg(F.col("pay_amount").cast("double")).over(last3).alias("moving_avg_3"),
        F.col("pay_30d").cast(MONEY_SUM).alias("pay_30d"))


def repurchase_intervals(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    p = current_orders_of(spark, base).where(
        F.col("member_id").isNotNull() & F.col("paid_at").isNotNull())
    w = Window.partitionBy("member_id").orderBy("paid_at", "order_id")
    gap = (F.unix_micros("paid_at") - F.lag(F.unix_micros("paid_at")).over(w)) / F.lit(86_400e6)
    g = p.select("member_id", gap.alias("gap"))
    return (g.groupBy("member_id").agg(
                F.count("*").alias("n_orders"),
                F.avg("gap").alias("mean_gap_days"),
                F.min("gap").alias("min_gap_days"),
                F.max("gap").alias("max_gap_days"))
             .where(F.col("n_orders") >= 2))


def member_rfm_segments(spark: SparkSession, base: str, as_of: str = "2024-05-31") -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) and their segment code.

    Per-member aggregation first; the percent ranks are computed over that
    one-row-per-member table, ordered by a range partitioner rather than in
    a single task.
    """
    session.configure(spark)
    p = paid_orders(spark, base)
    per = p.groupBy("member_id").agg(
        F.datediff(C.date_literal(as_of), F.to_date(F.max("paid_at"))).cast("int")
         .alias("recency_days"),
        F.count("*").alias("frequency"),
        F.sum("pay_amount").cast(MONEY_SUM).alias("monetary"))
    scored = _percent_ranks(per, ["recency_days", "frequency", "monetary"])
    r = 5 - F.least(F.lit(4), F.floor(5 * F.col("_pr_recency_days")))
    f = 1 + F.least(F.lit(4), F.floor(5 * F.col("_pr_frequency")))
    m = 1 + F.least(F.lit(4), F.floor(5 * F.col("_pr_monetary")))
    out = scored.select("member_id", "recency_days", "frequency", "monetary",
                        r.cast("int").alias("r_score"), f.cast("int").alias("f_score"),
                        m.cast("int").alias("m_score"))
    return out.withColumn("rfm", (100 * F.col("r_score") + 10 * F.col("f_score")
                                  + F.col("m_score")).cast("int"))


def _percent_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(rank - 1) / (n - 1)`` of each column over the whole table (0 when
    n = 1), ties sharing the lowest rank; see :func:`value_ranks`."""
    out = df
    n = df.select(F.count("*")).scalar()
    for c in cols:
        out = out.join(value_ranks(df, c), c, "left")
        pr = F.when(n <= 1, F.lit(0.0)).otherwise(
            (F.col(f"_rank_{c}") - 1).cast("double") / (n - 1).cast("double"))
        out = out.withColumn(f"_pr_{c}", pr).drop(f"_rank_{c}")
    return out


def order_price_bands(spark: SparkSession, base: str,
                      bands=(("small", 0, 50), ("medium", 50, 200), ("large", 200, 1000),
                             ("huge", 1000, None))) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base).where(F.col("pay_amount").isNotNull())
    return band_join(cur.select("order_id", "pay_amount"), "pay_amount", list(bands))


def orders_above_member_mean(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders above their member's mean paid amount (a correlated scalar
    subquery, decorrelated by Catalyst into an aggregate and a join)."""
    session.configure(spark)
    cur = current_orders_of(spark, base).where(
        F.col("pay_amount").isNotNull() & F.col("member_id").isNotNull())
    sums = cur.groupBy("member_id").agg(F.sum("pay_amount").cast(MONEY_SUM).alias("total"), F.count("*").alias("n"))
    # Compared without dividing, so that equal amounts are never above their mean.
    return (cur.join(sums, "member_id")
               .where(F.col("pay_amount") * F.col("n") > F.col("total"))
               .select("order_id", "member_id", "pay_amount",
                       (F.col("total").cast("double") / F.col("n")).alias("member_mean")))


# Orders created on one business date, counted per status.  The date is bound
# as a named parameter, never formatted into the text.
ORDERS_FOR_DATE_SQL = """
SELECT order_status,
       COUNT(*) AS n_orders,
       CAST(SUM(pay_amount) AS DECIMAL(28, 2)) AS total_pay
FROM IDENTIFIER(:orders_view)
WHERE to_date(created_at) = :biz_date
GROUP BY order_status
"""


def run_sql_for_date(spark: SparkSession, base: str, biz_date: str = "2024-04-15") -> DataFrame:
    """A warehouse SQL report for one business date, with the date bound as a
    parameter value."""
    session.configure(spark)
    view = "current_orders_for_report"
    current_orders_of(spark, base).createOrReplaceTempView(view)
    return spark.sql(ORDERS_FOR_DATE_SQL,
                     args={"orders_view": view, "biz_date": _dt.date.fromisoformat(biz_date)})


def top_orders_page(spark: SparkSession, base: str, offset: int = 10, size: int = 20) -> DataFrame:
    """One page of the largest paid orders.  ``orderBy + limit`` plans as a
    top-k (each task keeps its best ``offset + size`` rows), and the offset
    is dropped after it."""
    session.configure(spark)
    cur = current_orders_of(spark, base).where(F.col("pay_amount").isNotNull())
    top = (cur.select("order_id", "member_id", "pay_amount")
              .orderBy(F.col("pay_amount").desc_nulls_last(), F.col("order_id").asc())
              .limit(offset + size))
    w = Window.orderBy(F.col("pay_amount").desc_nulls_last(), F.col("order_id").asc())
    return (top.withColumn("position", F.row_number().over(w).cast("int"))
               .where(F.col("position") > offset)
               .select("position", "order_id", "member_id", "pay_amount"))


def pay_amount_histogram(spark: SparkSession, base: str, lo: float = 0, hi: float = 2000,
                         bins: int = 20) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base).where(F.col("pay_amount").isNotNull())
    return equal_width_histogram(cur, "pay_amount", lo, hi, bins)


def order_instalments(spark: SparkSession, base: str) -> DataFrame:
    """Each paid order expanded into its instalment schedule by a Python table
    function (UDTF) applied laterally to the order rows."""
    session.configure(spark)
    from tidewater.functions.udfs import instalment_udtf
    cur = current_orders_of(spark, base).where(
        F.col("paid_at").isNotNull() & F.col("pay_amount").isNotNull())
    view = "paid_orders_for_instalments"
    cur.select("order_id", F.to_date("paid_at").alias("paid_date"), "pay_amount") \
       .createOrReplaceTempView(view)
    spark.udtf.register("instalment_plan", instalment_udtf())
    out = spark.sql(f"""
        SELECT o.order_id, s.instalment_no, s.due_date, s.amount
        FROM {view} o,
             LATERAL instalment_plan(o.pay_amount, o.paid_date) s""")
    return out.select("order_id", F.col("instalment_no").cast("int"), "due_date",
                      F.col("amount").cast(MONEY))


def monthly_member_spend(spark: SparkSession, base: str, through: str = "2024-05") -> DataFrame:
    """Monthly paid amount and closing balance per member, every month from the
    first paid month on, quiet months included."""
    session.configure(spark)
    p = paid_orders(spark, base)
    month = F.date_trunc("month", "paid_at").cast("date")
    monthly = p.groupBy("member_id", month.alias("m")).agg(F.sum("pay_amount").alias("pay"))
    first = monthly.groupBy("member_id").agg(F.min("m").alias("first_m"))
    end = C.date_literal(f"{through}-01")
    grid = first.select("member_id", F.explode(F.sequence(
        "first_m", F.greatest(end, F.col("first_m")), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    grid = grid.where(F.col("m") <= end)
    j = grid.join(monthly, ["member_id", "m"], "left")
    w = (Window.partitionBy("member_id").orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return j.select("member_id", F.date_format("m", "yyyy-MM").alias("month"),
                    F.coalesce("pay", F.lit(Decimal("0"))).cast(MONEY_SUM).alias("month_pay"),
                    F.coalesce(F.sum("pay").over(w), F.lit(Decimal("0"))).cast(MONEY_SUM)
                     .alias("closing_balance"))


def order_milestones(spark: SparkSession, base: str) -> DataFrame:
    """Accumulating snapshot: first time each order reached each status, with
    the lags between milestones, in one conditional aggregation."""
    session.configure(spark)
    o = read_table(spark, base, "trade_orders").withColumn("st", C.norm_status("order_status"))
    firsts = {s: F.min(F.when(F.col("st") == s, F.col("updated_at"))).alias(f"{s}_time")
              for s in ["paid", "shipped", "finished", "cancelled", "refunded"]}
    agg = o.groupBy("order_id").agg(
        F.min("created_at").alias("created_at"), *firsts.values(),
        F.max_by("st", F.struct("updated_at", "st")).alias("current_status"))
    hours = lambda a, b: (F.unix_micros(b) - F.unix_micros(a)) / F.lit(3_600e6)
    return agg.select(
        "order_id", "created_at", "paid_time", "shipped_time", "finished_time",
        "cancelled_time", "refunded_time",
        hours(F.col("created_at"), F.col("paid_time")).alias("hours_to_pay"),
        hours(F.col("paid_time"), F.col("shipped_time")).alias("hours_to_ship"),
        "current_status")


def order_cohort_retention(spark: SparkSession, base: str, through: str = "2024-05") -> DataFrame:
    """Monthly first-order cohorts and the share active n months later."""
    session.configure(spark)
    o = read_table(spark, base, "trade_orders").where(F.col("member_id").isNotNull())
    active = o.select("member_id", F.date_trunc("month", "created_at").cast("date").alias("m")) \
              .distinct()
    cohort = active.groupBy("member_id").agg(F.min("m").alias("cohort_m"))
    sizes = cohort.groupBy("cohort_m").agg(F.count("*").alias("cohort_size"))
    act = (active.join(cohort, "member_id")
                 .withColumn("period", F.months_between("m", "cohort_m").cast("int"))
                 .groupBy("cohort_m", "period").agg(F.count("*").alias("n_active")))
    end = C.date_literal(f"{through}-01")
    sizes = sizes.where(F.col("cohort_m") <= end)
    grid = sizes.select("cohort_m", "cohort_size", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.months_between(end, "cohort_m").cast("int"))))
        .alias("period"))
    j = grid.join(act, ["cohort_m", "period"], "left")
    return j.select(F.date_format("cohort_m", "yyyy-MM").alias("cohort"),
                    F.col("period").cast("int"), "cohort_size",
                    F.coalesce("n_active", F.lit(0)).cast("bigint").alias("n_active"),
                    (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).cast("double")
                     .alias("retention"))


def buyers_of_month(orders: DataFrame, month: str) -> DataFrame:
    start = C.ts_literal(f"{month}-01 00:00:00")
    y, m = map(int, month.split("-"))
    nxt = f"{y + (m == 12):04d}-{m % 12 + 1:02d}"
    end = C.ts_literal(f"{nxt}-01 00:00:00")
    return (orders.where((F.col("created_at") >= start) & (F.col("created_at") < end)
                         & F.col("member_id").isNotNull())
                  .select("member_id"))


def buyers_either_month(spark: SparkSession, base: str, a: str = "2024-03",
                        b: str = "2024-04") -> DataFrame:
    session.configure(spark)
    o = read_table(spark, base, "trade_orders")
    return buyers_of_month(o, a).union(buyers_of_month(o, b)).distinct()


def buyers_both_months(spark: SparkSession, base: str, a: str = "2024-03",
                       b: str = "2024-04") -> DataFrame:
    session.configure(spark)
    o = read_table(spark, base, "trade_orders")
    return buyers_of_month(o, a).intersect(buyers_of_month(o, b))


def buyers_lapsed_month(spark: SparkSession, base: str, a: str = "2024-03",
                        b: str = "2024-04") -> DataFrame:
    session.configure(spark)
    o = read_table(spark, base, "trade_orders")
    return buyers_of_month(o, a).subtract(buyers_of_month(o, b))
