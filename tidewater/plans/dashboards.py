"""Dashboard datasets that combine traffic, orders and product history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import session
from tidewater.functions import cleaning as C
from tidewater.plans.events import events_of
from tidewater.plans.orders import current_orders_of
from tidewater.sources.tables import MONEY, MONEY_SUM, read_table
from tidewater.sources.tables_io import write_table


def daily_active_retention(spark: SparkSession, base: str, last_day: str = "2024-05-31") -> DataFrame:
    """Members active per day, and how many of them are active again exactly
    one, seven and thirty days later; NULL while that day is not over.

    Every active day is also counted for the days it is a return to, so one
    grouping by member and day replaces a self join per distance.
    """
    session.configure(spark)
    last = F.lit(_dt.date.fromisoformat(last_day))
    after = (0, 1, 7, 30)
    days = (events_of(spark, base).where(F.col("member_id").isNotNull() & (F.col("event_date") <= last))
            .select("member_id", "event_date").distinct()
            .select("member_id", "event_date", F.explode(F.array(*map(F.lit, after))).alias("n"))
            .groupBy("member_id", F.date_sub("event_date", F.col("n")).alias("dt"))
            .agg(*[F.max((F.col("n") == n).cast("int")).alias(f"d{n}") for n in after])
            .where("d0 = 1"))
    per_day = days.groupBy("dt").agg(F.count("*").alias("n_active"),
                                     *[F.sum(f"d{n}").alias(f"d{n}") for n in after[1:]])
    over = {n: F.date_add("dt", n) <= last for n in after[1:]}
    return per_day.select(
        "dt", "n_active", *[F.when(over[n], F.col(f"d{n}")).alias(f"active_d{n}") for n in over],
        *[F.when(over[n], F.col(f"d{n}") / F.col("n_active")).alias(f"retention_d{n}") for n in over])


def late_arrival_profile(spark: SparkSession, base: str, allowed_seconds: int = 3600) -> DataFrame:
    """Per landing day, exact percentiles of the arrival lag in whole seconds
    and the share of events later than allowed.  Events without a usable client
    time count, but have no lag."""
    session.configure(spark)
    micros = F.when(F.col("event_time_valid"), F.unix_micros("arrival_time") - F.unix_micros("event_time"))
    lags = events_of(spark, base).select(C.utc_date("arrival_time").alias("dt"), micros.alias("micros"),
                                         F.floor(micros / 1_000_000).alias("lag"))
    at = lambda p: F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY lag)").cast("bigint")
    late = F.count_if(F.col("micros") > allowed_seconds * 1_000_000)
    return lags.groupBy("dt").agg(
        F.count("*").alias("n_events"), F.count("lag").alias("n_timed"), at(0.5).alias("lag_p50"),
        at(0.9).alias("lag_p90"), at(0.99).alias("lag_p99"), at(0.999).alias("lag_p999"),
        F.max("lag").alias("lag_max"), late.alias("n_late"),
        F.try_divide(late, F.count("lag")).alias("late_share"))


def sku_view_to_buy(spark: SparkSession, base: str) -> DataFrame:
    """Members who viewed a product's page on a day, and those of them who paid
    for it within 24 hours of a view."""
    session.configure(spark)
    views = (events_of(spark, base)
             .where((F.col("event_name") == "page_view") & F.col("member_id").isNotNull()
                    & F.col("sku_id").isNotNull())
             .select(F.col("event_date").alias("dt"), "sku_id", "member_id", "event_ts"))
    bought = (current_orders_of(spark, base).where(F.col("paid_at").isNotNull())
              .select("order_id", F.col("member_id").alias("_member"), "paid_at")
              .join(read_table(spark, base, "order_details")
                    .select("order_id", F.col("sku_id").alias("_sku")), "order_id"))
    led = ((F.col("member_id") == F.col("_member")) & (F.col("sku_id") == F.col("_sku"))
           & F.col("paid_at").between(F.col("event_ts"), F.col("event_ts") + F.expr("INTERVAL 24 HOURS")))
    buyers = views.join(bought, led, "left_semi")
    members = (views.withColumn("buyer", F.lit(0)).unionByName(buyers.withColumn("buyer", F.lit(1)))
               .groupBy("dt", "sku_id", "member_id").agg(F.max("buyer").alias("buyer")))
    return members.groupBy("dt", "sku_id").agg(
        F.count("*").alias("n_viewers"), F.sum("buyer").alias("n_buyers"), F.avg("buyer").alias("buy_rate"))


def sku_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products in the same paid order, with confidence both ways and
    lift.  Pairs are formed within an order only."""
    session.configure(spark)
    paid = current_orders_of(spark, base).where(F.col("paid_at").isNotNull()).select("order_id")
    items = (read_table(spark, base, "order_details").where(F.col("sku_id").isNotNull())
             .select("order_id", "sku_id").distinct().join(paid, "order_id", "left_semi"))
    baskets = items.groupBy("order_id").agg(F.sort_array(F.collect_set("sku_id")).alias("skus"))
    later = F.explode(F.expr("slice(skus, pos + 2, size(skus))"))
    pairs = (baskets.select("skus", F.posexplode("skus").alias("pos", "sku_a"))
             .select("sku_a", later.alias("sku_b")).groupBy("sku_a", "sku_b").agg(F.count("*").alias("n_both")))
    single = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*").alias("_all"))
    n_a, n_b = F.col("n_a"), F.col("n_b")
    return (pairs.join(single.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
                 .join(single.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("n_b")), "sku_b")
                 .crossJoin(total)  # one row
                 .select("sku_a", "sku_b", "n_both", "n_a", "n_b", (F.col("n_both") / n_a).alias("confidence_ab"),
                         (F.col("n_both") / n_b).alias("confidence_ba"),
                         (F.col("n_both").cast("double") * F.col("_all") / (n_a.cast("double") * n_b))
                         .alias("lift")))


def order_line_paid_split(spark: SparkSession, base: str) -> DataFrame:
    """What was paid for an order, split over its lines by line amount.

    Shares are whole cents cut toward zero, in exact integer arithmetic; what
    is left goes to the largest line, so they add up to the amount paid."""
    session.configure(spark)
    paid = current_orders_of(spark, base).where(F.col("pay_amount").isNotNull()) \
        .select("order_id", "paid_at", "pay_amount")
    lines = read_table(spark, base, "order_details").select("detail_id", "order_id", "sku_id", "line_amount")
    order = Window.partitionBy("order_id")
    cents = lambda c: (c * 100).cast("decimal(18,0)")
    weight = F.greatest(cents(F.col("line_amount")), F.lit(0).cast("decimal(18,0)"))
    split = (lines.join(paid, "order_id").withColumn("_weight", weight)
             .withColumn("_pay", cents(F.col("pay_amount")))
             .withColumn("_total", F.sum("_weight").over(order).cast("decimal(20,0)"))
             .withColumn("_share", F.expr("CASE WHEN _total > 0 THEN (_pay * _weight) div _total ELSE 0 END"))
             .withColumn("_rest", F.col("_pay") - F.sum("_share").over(order))
             .withColumn("_first", F.row_number().over(order.orderBy(F.col("line_amount").desc(), "detail_id"))))
    share = F.col("_share") + F.when(F.col("_first") == 1, F.col("_rest")).otherwise(F.lit(0))
    return split.select("detail_id", "order_id", "sku_id", "paid_at", "line_amount",
                        (share.cast("decimal(20,2)") / 100).cast(MONEY).alias("paid_share"))


def ads_daily_overview(spark: SparkSession, base: str) -> DataFrame:
    """One row per day of traffic, orders and payments, written by day.

    Events, orders and payments become rows of one shape, which are added up
    per day and member and then per day, so no two facts have to be joined."""
    session.configure(spark)
    zero = {"page_views": "bigint", "active": "int", "created": "bigint", "paid": "bigint",
            "amount": MONEY, "buyer": "int", "first": "int"}

    def facts(df: DataFrame, day: str, member: str | None, **values: F.Column) -> DataFrame:
        who = F.col(member) if member else F.lit(None)
        return df.where(F.col(day).isNotNull()).select(
            C.utc_date(day).alias("dt"), who.cast("bigint").alias("member_id"),
            *[values.get(n, F.lit(0)).cast(kind).alias(n) for n, kind in zero.items()])

    one, orders = F.lit(1), current_orders_of(spark, base)
    first = orders.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.min("paid_at").alias("paid_at"))
    rows = facts(events_of(spark, base), "event_ts", "member_id", active=one,
                 page_views=F.coalesce(F.col("event_name") == "page_view", F.lit(False)).cast("int"))
    rows = rows.unionByName(facts(orders, "created_at", None, created=one)) \
               .unionByName(facts(orders, "paid_at", "member_id", paid=one, buyer=one,
                                  amount=F.coalesce("pay_amount", F.lit(0)))) \
               .unionByName(facts(first, "paid_at", "member_id", first=one))
    sums = ["page_views", "created", "paid", "amount"]
    members = rows.groupBy("dt", "member_id").agg(*[F.sum(c).alias(c) for c in sums],
                                                  *[F.max(c).alias(c) for c in ("active", "buyer", "first")])
    known = F.col("member_id").isNotNull()
    count = lambda which: F.count_if(known & which).cast("bigint")
    active, buyer = F.col("active") == 1, F.col("buyer") == 1
    days = members.groupBy("dt").agg(
        F.sum("page_views").alias("page_views"), count(active).alias("active_members"),
        F.sum("created").alias("orders_created"), F.sum("paid").alias("orders_paid"),
        count(buyer).alias("buyers"), count(F.col("first") == 1).alias("first_buyers"),
        F.sum("amount").cast(MONEY_SUM).alias("paid_amount"), count(active & buyer).alias("_both"))
    out = session.run_folder(spark, "ads_daily_overview")
    days = days.withColumn("conversion", F.try_divide("_both", "active_members")).drop("_both")
    write_table(days, f"{out}/facts")
    days = spark.read.parquet(f"{out}/facts")
    every = days.agg(F.min("dt").alias("a"), F.max("dt").alias("b")).where("a IS NOT NULL") \
                .select(F.explode(F.sequence("a", "b")).alias("dt"))
    counted = [c for c in days.columns if c not in ("dt", "conversion")]
    write_table(every.join(days, "dt", "left").na.fill(0, counted), f"{out}/days", ["dt"])
    return spark.read.parquet(f"{out}/days").select(*days.columns)


def sku_versions(changes: DataFrame) -> DataFrame:
    """``sku_id, version_no, list_price, sku_status, valid_from, valid_to`` from
    the product change log, of which times may run backwards.

    At any time the change with the highest log position so far holds.  So a
    change is visible from its time until the earliest time of any later one;
    if that is not after its own, it never is.
    """
    c = changes.dropDuplicates(["binlog_offset"]).withColumn("sku_status", C.norm_status("sku_status"))
    log = Window.partitionBy("sku_id").orderBy("binlog_offset")
    later = F.min("change_time").over(log.rowsBetween(1, Window.unboundedFollowing))
    seen = c.withColumn("_later", later).where("_later IS NULL OR change_time < _later")
    state = F.when(F.col("op") != "d", F.struct("list_price", "sku_status"))
    changed = (seen.withColumn("_state", state)
               .withColumn("_number", F.row_number().over(log))
               .withColumn("_before", F.lag("_state").over(log))
               .where((F.col("_number") == 1) | ~F.col("_state").eqNullSafe(F.col("_before"))))
    ended = changed.withColumn("valid_to", F.lead("change_time").over(log)).where(F.col("_state").isNotNull())
    return ended.select("sku_id", F.row_number().over(log).alias("version_no"), "list_price", "sku_status",
                        F.col("change_time").alias("valid_from"), "valid_to", "binlog_offset") \
                .drop("binlog_offset")


def dim_sku_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the product history and return it."""
    session.configure(spark)
    out = session.run_folder(spark, "dim_sku_history")
    write_table(sku_versions(read_table(spark, base, "sku_changes")), out)
    return spark.read.parquet(out)


def order_line_list_price(spark: SparkSession, base: str) -> DataFrame:
    """Each order line with its product's list price and status at that time.
    A product's versions never overlap, so a line meets one at most."""
    session.configure(spark)
    versions = sku_versions(read_table(spark, base, "sku_changes")).withColumnRenamed("sku_id", "_sku")
    lines = read_table(spark, base, "order_details").select("detail_id", "order_id", "sku_id", "created_at",
                                                            "unit_price")
    held = ((F.col("sku_id") == F.col("_sku")) & (F.col("created_at") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    return lines.join(versions, held, "left").select(
        *lines.columns, F.col("_sku").isNotNull().alias("was_listed"), "list_price", "sku_status",
        (F.col("unit_price") - F.col("list_price")).alias("price_gap"))


def session_page_flow(spark: SparkSession, base: str, gap_minutes: int = 30) -> DataFrame:
    """Moves from page to page within a device's sessions, with entries (from
    NULL) and exits (to NULL), and each move's share of those from its page.

    Each view is compared with the one before it only.  Views are sorted per
    device and hour; one row per device and hour supplies the last view before it,
    so a very active device is not sorted in one piece.
    """
    session.configure(spark)
    view = F.struct("event_ts", "log_id", "page")
    views = (events_of(spark, base)
             .where((F.col("event_name") == "page_view") & F.col("device_id").isNotNull()
                    & F.col("page_url").isNotNull())
             .select("device_id", F.date_trunc("hour", "event_ts").alias("hour"), "event_ts", "log_id",
                     F.substring_index("page_url", "?", 1).alias("page")))
    in_hour = Window.partitionBy("device_id", "hour").orderBy("event_ts", "log_id")
    over_hours = Window.partitionBy("device_id").orderBy("hour")
    hours = (views.groupBy("device_id", "hour").agg(F.max(view).alias("last"))
            .select("device_id", "hour", "last", F.lag("last").over(over_hours).alias("hour_before"),
                    F.lead("hour").over(over_hours).isNull().alias("final")))
    before = F.coalesce("before", "hour_before")
    nothing = F.lit(None).cast("string")
    move = lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    page, left = F.col("page"), before["page"]
    stays = F.col("event_ts") <= before["event_ts"] + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    moves = (views.withColumn("before", F.lag(view).over(in_hour))
             .join(hours.drop("last", "final"), ["device_id", "hour"])
             .select(F.inline(F.when(before.isNull(), F.array(move(nothing, page)))
                              .when(stays, F.array(move(left, page)))
                              .otherwise(F.array(move(left, nothing), move(nothing, page))))))
    exits = hours.where("final").select(F.col("last.page").alias("from_page"), nothing.alias("to_page"))
    counts = moves.unionByName(exits).groupBy("from_page", "to_page").agg(F.count("*").alias("n_moves"))
    totals = counts.groupBy(F.col("from_page").alias("_page")).agg(F.sum("n_moves").alias("_all"))
    return (counts.join(totals, F.col("from_page").eqNullSafe(F.col("_page")))
                  .select("from_page", "to_page", "n_moves", (F.col("n_moves") / F.col("_all")).alias("share")))
