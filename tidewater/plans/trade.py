"""Order lines, products, areas and payments: the wide line fact, the daily
trade summary and the reports over them.

Join strategy: lines and current orders are both large and meet in a
sort-merge join on ``order_id``; the product dimension is left to adaptive
execution (broadcast when its measured size is under the threshold, else a
shuffle join with skewed SKUs split); the area table is a fixed ~300-row code
list and is always broadcast.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session
from tidewater.functions import cleaning as C
from tidewater.functions.udfs import (median_from_counts_udaf, price_tier_udf,
                                      weighted_mean_udaf)
from tidewater.operators.aggregates import exact_percentiles
from tidewater.plans.orders import current_orders_of
from tidewater.sources.tables import MONEY, MONEY_SUM, read_table
from tidewater.sources.tables_io import write_table


def area_lookup(spark: SparkSession, base: str) -> DataFrame:
    """City code -> city name, province code and province name."""
    a = read_table(spark, base, "area_codes")
    p = a.select(F.col("area_code").alias("_pc"), F.col("area_name").alias("province_name"))
    return a.join(p, a["parent_code"] == p["_pc"], "left").select(
        "area_code", F.col("area_name").alias("city_name"),
        F.col("parent_code").alias("province_code"), "province_name")


def order_line_wide(spark: SparkSession, base: str) -> DataFrame:
    """Every order line widened with its current order, product and area;
    exactly one row per line (all joins are to unique keys)."""
    lines = read_table(spark, base, "order_details")
    cur = current_orders_of(spark, base).select(
        "order_id", "member_id", "order_status", F.col("created_at").alias("order_created_at"),
        "paid_at", "area_code", F.lit(True).alias("_found"))
    sku = read_table(spark, base, "sku_catalog").select(
        "sku_id", "spu_id", "brand",
        F.substring_index("category_path", "/", 1).alias("category1"))
    wide = (lines.join(cur, "order_id", "left")
                 .join(sku, "sku_id", "left")
                 .join(area_lookup(spark, base), "area_code", "left"))
    return wide.select(
        "detail_id", "order_id", "line_no",
        F.coalesce("_found", F.lit(False)).alias("order_found"),
        "member_id", "order_status", "order_created_at", "paid_at", "sku_id", "spu_id",
        "brand", "category1", "quantity", "unit_price", "discount_amount", "line_amount",
        "area_code", "city_name", "province_code", "province_name")


def dwd_order_line_wide(spark: SparkSession, base: str) -> DataFrame:
    """Write the wide line fact partitioned by order date and return it."""
    session.configure(spark)
    wide = order_line_wide(spark, base)
    out = session.run_folder(spark, "dwd_order_line_wide")
    write_table(wide.withColumn("order_date", F.to_date("order_created_at")), out, ["order_date"])
    return spark.read.parquet(out).select(*wide.columns)


def trade_daily(wide: DataFrame) -> DataFrame:
    """Daily trade summary per province and top-level category over paid,
    not-cancelled lines."""
    kept = wide.where(F.col("order_found") & F.col("paid_at").isNotNull()
                      & ~F.coalesce(F.col("order_status") == "cancelled", F.lit(False)))
    return kept.groupBy(F.to_date("paid_at").alias("dt"), "province_code", "category1").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count_distinct("member_id").alias("n_buyers"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("line_amount").cast(MONEY_SUM).alias("line_amount"))


DWS_COLUMNS = ["dt", "province_code", "category1", "n_orders", "n_buyers", "quantity",
               "line_amount"]


def dws_trade_daily(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Write the daily trade summary to the folder ``table`` (a new one by
    default), partitioned by ``dt``; a rerun replaces only the days it produces
    (dynamic partition overwrite)."""
    session.configure(spark)
    daily = trade_daily(order_line_wide(spark, base))
    out = table or session.run_folder(spark, "dws_trade_daily")
    write_table(daily, out, ["dt"])
    return spark.read.parquet(out).select(*DWS_COLUMNS)


def sku_daily_sales_rank(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    session.configure(spark)
    lines = read_table(spark, base, "order_details").where(F.col("sku_id").isNotNull())
    cur = current_orders_of(spark, base).where(F.col("paid_at").isNotNull()) \
        .select("order_id", "paid_at")
    daily = (lines.join(cur, "order_id")
                  .groupBy(F.to_date("paid_at").alias("dt"), "sku_id")
                  .agg(F.sum("quantity").cast("bigint").alias("qty"),
                       F.sum("line_amount").cast(MONEY_SUM).alias("amount")))
    totals = daily.groupBy("dt").agg(F.sum("amount").alias("day_total"))
    # A rank with a limit on it is cut before the shuffle: few products of a day meet in one task.
    w = Window.partitionBy("dt").orderBy(F.col("amount").desc())
    best = daily.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= top)
    return best.join(totals, "dt").select(
        "dt", "sku_id", "qty", "amount", F.col("sales_rank").cast("int").alias("sales_rank"),
        F.try_divide(F.col("amount").cast("double"), F.col("day_total").cast("double")).alias("day_share"))


def top_skus_per_category(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    session.configure(spark)
    lines = read_table(spark, base, "order_details")
    cur = current_orders_of(spark, base).where(F.col("paid_at").isNotNull()).select("order_id")
    sku = read_table(spark, base, "sku_catalog").select(
        "sku_id", F.substring_index("category_path", "/", 1).alias("category1"))
    qty = (lines.join(cur, "order_id").join(sku, "sku_id")
                .groupBy("category1", "sku_id").agg(F.sum("quantity").cast("bigint").alias("qty")))
    w = Window.partitionBy("category1").orderBy(F.col("qty").desc())
    return (qty.withColumn("qty_rank", F.rank().over(w).cast("int"))
               .where(F.col("qty_rank") <= k))


def member_weighted_price(spark: SparkSession, base: str) -> DataFrame:
    """User-supplied aggregates per member (weighted mean and median unit
    price).

    Lines are first combined to one row per (member, unit price) with summed
    quantity and line count, so each call of the Python aggregate sees the
    member's distinct prices rather than every line, however many lines the
    member has.
    """
    session.configure(spark)
    lines = read_table(spark, base, "order_details")
    cur = current_orders_of(spark, base).where(F.col("member_id").isNotNull()) \
        .select("order_id", "member_id")
    per_price = (lines.join(cur, "order_id")
                      .groupBy("member_id", "unit_price")
                      .agg(F.sum("quantity").cast("bigint").alias("qty"),
                           F.count("*").alias("n")))
    per_price = per_price.checkpoint()
    counts = per_price.groupBy("member_id").agg(F.sum("n").cast("bigint").alias("n_lines"))
    user = per_price.groupBy("member_id").agg(
        weighted_mean_udaf(F.col("unit_price"), F.col("qty")).alias("weighted_price"),
        median_from_counts_udaf(F.col("unit_price"), F.col("n")).alias("median_price"))
    return counts.join(user, "member_id")


def order_line_amounts(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    d = read_table(spark, base, "order_details")
    gross = (F.col("unit_price") * F.col("quantity").cast(T.DecimalType(10, 0))) \
        .cast(T.DecimalType(29, 2))
    return d.select(
        "detail_id", gross.alias("gross_amount"), F.col("line_amount").alias("net_amount"),
        F.when(gross != 0, F.col("discount_amount").cast("double") / gross.cast("double"))
         .alias("discount_rate"),
        (F.col("line_amount") == 0).alias("is_free"))


def order_line_math(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    d = read_table(spark, base, "order_details")
    per_item = F.when(F.col("quantity") != 0, F.round(
        F.col("line_amount") / F.col("quantity").cast(T.DecimalType(10, 0)), 2)).cast(MONEY)
    magnitude = F.when(F.col("line_amount") > 0,
                       F.floor(F.log10(F.col("line_amount").cast("double")))).cast("int")
    return d.select(
        "detail_id", per_item.alias("price_per_item"), magnitude.alias("magnitude"),
        F.ceil("unit_price").cast("bigint").alias("price_ceil"),
        F.pmod(F.col("sku_id"), F.lit(16)).cast("int").alias("sku_slot"))


def sku_name_clean(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    s = read_table(spark, base, "sku_catalog")
    collapsed = F.regexp_replace(F.regexp_replace(F.col("sku_name"), r"^\s+|\s+$", ""),
                                 r"\s+", " ")
    lowered = F.translate(collapsed, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    out = s.select("sku_id", lowered.alias("name_clean"), "brand")
    brand = F.regexp_replace(F.col("brand"), "^brand_", "")
    return out.select(
        "sku_id", "name_clean", F.char_length("name_clean").cast("int").alias("name_len"),
        F.substring_index("name_clean", " ", -1).alias("last_token"),
        F.substring("name_clean", 1, 20).alias("name_short"),
        F.lpad(brand, 5, "0").alias("brand_code"))


def sku_price_tier(spark: SparkSession, base: str) -> DataFrame:
    """Price tier per product through the user-supplied vectorised rule."""
    session.configure(spark)
    s = read_table(spark, base, "sku_catalog")
    return s.select("sku_id", "list_price",
                    price_tier_udf(F.col("list_price").cast("double")).alias("tier"),
                    (C.norm_status("sku_status") == "on_sale").alias("is_on_sale"))


def paid_current_with_province(spark: SparkSession, base: str) -> DataFrame:
    cur = current_orders_of(spark, base).where(F.col("paid_at").isNotNull())
    areas = area_lookup(spark, base).select("area_code", "province_code")
    return cur.join(areas, "area_code", "left")


def trade_rollup_area_month(spark: SparkSession, base: str) -> DataFrame:
    """Paid orders rolled up over province, city and month (grouping sets)."""
    from tidewater.operators.aggregates import rollup_levels
    session.configure(spark)
    p = paid_current_with_province(spark, base).withColumn("month", C.year_month("paid_at"))
    return rollup_levels(p, ["province_code", "area_code", "month"],
                         [F.count("*").alias("n_orders"),
                          F.sum("pay_amount").cast(MONEY_SUM).alias("pay_sum")])


def monthly_gmv_change(spark: SparkSession, base: str) -> DataFrame:
    """Monthly paid amount per province against the previous calendar month,
    by a self join on the shifted month (not the previous row)."""
    session.configure(spark)
    p = paid_current_with_province(spark, base)
    m = p.groupBy("province_code", F.date_trunc("month", "paid_at").cast("date").alias("m")) \
         .agg(F.sum("pay_amount").cast(MONEY_SUM).alias("gmv"))
    prev = m.select(F.col("province_code").alias("_pp"),
                    F.add_months("m", 1).alias("_pm"), F.col("gmv").alias("prev_gmv"))
    j = m.join(prev, (m["province_code"].eqNullSafe(prev["_pp"])) & (m["m"] == prev["_pm"]), "left")
    return j.select("province_code", F.date_format("m", "yyyy-MM").alias("month"), "gmv",
                    "prev_gmv",
                    F.when(F.col("prev_gmv") != 0,
                           (F.col("gmv") - F.col("prev_gmv")).cast("double")
                           / F.col("prev_gmv").cast("double"))
                     .alias("change_pct"))


def province_contribution(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Share and cumulative share of paid amount by province; the top ten shown,
    the rest folded into 'other'.  Provinces are few (one row each after the
    aggregate), so the ranking runs over that small table."""
    session.configure(spark)
    p = paid_current_with_province(spark, base)
    g = p.groupBy("province_code").agg(F.sum("pay_amount").cast(MONEY_SUM).alias("gmv"))
    names = read_table(spark, base, "area_codes").select(
        F.col("area_code").alias("province_code"), F.col("area_name").alias("province_name"))
    order = Window.orderBy(F.col("gmv").desc(), F.col("province_code").asc_nulls_last())
    ranked = g.withColumn("_r", F.row_number().over(order))
    shown = (ranked.where(F.col("_r") <= top)
                   .join(names, "province_code", "left")
                   .select(F.col("_r").alias("rank_no"), "province_code",
                           F.when(F.col("province_code").isNull(), F.lit("unknown"))
                            .otherwise(F.col("province_name")).alias("province_name"), "gmv"))
    rest = (ranked.where(F.col("_r") > top)
                  .agg(F.count("*").alias("_n"), F.sum("gmv").cast(MONEY_SUM).alias("gmv"))
                  .where(F.col("_n") > 0)
                  .select(F.lit(top + 1).alias("rank_no"),
                          F.lit(None).cast("int").alias("province_code"),
                          F.lit("other").alias("province_name"), "gmv"))
    allrows = shown.unionByName(rest)
    total = F.sum("gmv").over(Window.partitionBy())
    cum = F.sum("gmv").over(Window.orderBy("rank_no")
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return allrows.select(F.col("rank_no").cast("int"), "province_code", "province_name", "gmv",
                          (F.col("gmv").cast("double") / total.cast("double")).alias("share"),
                          (cum.cast("double") / total.cast("double")).alias("cum_share"))


def successful_flows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pay_flows").where(F.col("pay_status") == "SUCCESS")


def orders_with_payments(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base).select("order_id", F.col("pay_amount").alias("order_pay"))
    flows = successful_flows(spark, base).select(
        "order_id", "pay_id", F.col("pay_amount").alias("flow_amount"), "pay_channel")
    return cur.join(flows, "order_id", "left").select(
        "order_id", "pay_id", "order_pay", "flow_amount", "pay_channel")


def members_without_orders(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    m = read_table(spark, base, "member_profiles")
    o = read_table(spark, base, "trade_orders").where(F.col("member_id").isNotNull()) \
        .select("member_id")
    return m.join(o, "member_id", "left_anti").select(
        "member_id", "member_level", "register_channel", "register_time")


def pay_order_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose current paid amount and successful payments disagree."""
    session.configure(spark)
    cur = current_orders_of(spark, base).select(
        "order_id", F.col("pay_amount").alias("order_pay"), "paid_at", F.lit(True).alias("_o"))
    flows = successful_flows(spark, base).groupBy("order_id").agg(
        F.sum("pay_amount").cast(MONEY_SUM).alias("paid_sum"),
        F.count("*").alias("n_success"),
        F.min("created_at").alias("_first_flow"))
    j = cur.join(flows, "order_id", "full_outer")
    n = F.coalesce(F.col("n_success"), F.lit(0))
    issue = (F.when(n > 1, "multiple_success")
              .when(F.col("order_pay").isNull() & F.col("paid_sum").isNull(), F.lit(None))
              .when(F.col("paid_sum").isNull(), "missing_payment")
              .when(F.col("order_pay").isNull(), "missing_order")
              .when(F.col("order_pay") != F.col("paid_sum"), "amount_mismatch"))
    return j.select(
        "order_id", F.to_date(F.coalesce("paid_at", "_first_flow")).alias("dt"),
        "order_pay", "paid_sum", n.cast("bigint").alias("n_success"), issue.alias("issue")) \
        .where(F.col("issue").isNotNull())


def pay_amount_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Spread and exact percentiles per channel.  A channel's amounts are ranked
    in ranges, so no task holds all of them."""
    session.configure(spark)
    f = successful_flows(spark, base)
    amt = F.col("pay_amount").cast("double")
    spread = f.groupBy("pay_channel").agg(
        F.count("*").alias("n"), F.avg(amt).alias("mean"), F.stddev_samp(amt).alias("stddev"),
        F.min("pay_amount").alias("min_amount"), F.max("pay_amount").alias("max_amount"))
    points = exact_percentiles(f, ["pay_channel"], "pay_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}) \
        .withColumnRenamed("pay_channel", "_channel")
    return spread.join(points, F.col("pay_channel").eqNullSafe(F.col("_channel")), "left").drop("_channel")


def approx_pay_percentiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per channel and day from mergeable quantile
    summaries (relative rank error 1 / accuracy)."""
    session.configure(spark)
    f = successful_flows(spark, base)
    q = F.percentile_approx("pay_amount", [0.5, 0.9, 0.99], accuracy)
    g = f.groupBy(F.to_date("created_at").alias("day"), "pay_channel").agg(
        F.count("*").alias("n"), q.alias("_q"))
    return g.select("day", "pay_channel", "n", F.col("_q")[0].cast(MONEY).alias("p50"),
                    F.col("_q")[1].cast(MONEY).alias("p90"), F.col("_q")[2].cast(MONEY).alias("p99"))


def member_next_category(spark: SparkSession, base: str) -> DataFrame:
    """Main category of each member's orders and of the order after it.

    An order's category is the first level of the category path with the greatest
    line amount (ties: the first in code-point order)."""
    session.configure(spark)
    skus = read_table(spark, base, "sku_catalog").select(
        "sku_id", F.substring_index("category_path", "/", 1).alias("category"))
    amounts = read_table(spark, base, "order_details").join(skus, "sku_id") \
        .groupBy("order_id", "category").agg(F.sum("line_amount").alias("amount"))
    main = amounts.groupBy("order_id").agg(
        F.min(F.struct((-F.col("amount")).alias("order"), "category"))["category"].alias("category"))
    rows = current_orders_of(spark, base).where("member_id IS NOT NULL") \
        .select("member_id", "order_id", "created_at").join(main, "order_id", "left")
    after = F.lead(F.struct("order_id", "created_at", "category")).over(
        Window.partitionBy("member_id").orderBy("created_at", "order_id"))
    return rows.withColumn("after", after).select(
        "member_id", "order_id", "created_at", "category", F.col("after.order_id").alias("next_order_id"),
        F.col("after.created_at").alias("next_created_at"), F.col("after.category").alias("next_category"))
