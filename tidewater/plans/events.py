"""Tracking events: the cleaned DWD event fact and the jobs built on it.

Raw tracking rows are normalised once, the same way everywhere:

* ``event_name`` trimmed and lower-cased, empty as NULL;
* ``event_ts`` the client time when it is present, inside the business window
  and not after arrival, else the arrival time;
* a redelivered ``log_id`` counts once, as its earliest-arriving copy.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session
from tidewater.functions import cleaning as C
from tidewater.operators.aggregates import (bitmap_sets, bitmap_union_count, hll_daily_sketches,
                                            hll_merge, pivot_counts)
from tidewater.operators.joins import asof_join
from tidewater.operators.versions import earliest_per_key
from tidewater.sources.tables import MONEY, read_table
from tidewater.sources.tables_io import write_table

# The event names the product tracks, in dashboard column order.
KNOWN_EVENTS = ["page_view", "click", "search", "add_cart", "order_submit",
                "pay_success", "login", "register", "share", "app_start"]


def normalize_events(track: DataFrame) -> DataFrame:
    """Every raw row (repeats kept) with ``event_name`` normalised and
    ``event_ts``, ``event_time_valid`` and ``event_date`` added."""
    return (track
            .withColumn("event_name", C.norm_name("event_name"))
            .withColumn("event_time_valid", C.event_time_valid())
            .withColumn("event_ts", C.event_ts())
            .withColumn("event_date", C.utc_date("event_ts")))


def first_copies(track: DataFrame) -> DataFrame:
    """One row per ``log_id``: the copy that arrived first.  Copies arriving at
    the same instant are identical; the remaining columns order them so the
    pick is stable anyway."""
    return earliest_per_key(track, ["log_id"], "arrival_time",
                            F.col("event_time").asc_nulls_last(), F.col("dt"),
                            *[F.col(c).asc_nulls_last() for c in ("props", "member_id", "sku_id")])


def clean_events(track: DataFrame) -> DataFrame:
    """Deduplicated, normalised events."""
    return normalize_events(first_copies(track))


def events_of(spark: SparkSession, base: str, dedup: bool = True) -> DataFrame:
    track = read_table(spark, base, "track_logs")
    return clean_events(track) if dedup else normalize_events(track)


def traffic_events(track: DataFrame) -> DataFrame:
    """Rows of the DWD event fact."""
    ev = clean_events(track)
    obj = C.json_map("props")
    late = (F.unix_micros("arrival_time") - F.unix_micros("event_ts")) > F.lit(3_600_000_000)
    return ev.select(
        "log_id", "event_ts", "event_date", "event_time_valid", "arrival_time", "member_id",
        "device_id", "event_name", "page_url", "sku_id", "event_value",
        C.json_field(obj, "dur_ms", "bigint").alias("dur_ms"),
        C.json_field(obj, "ab", "string").alias("ab"),
        C.json_field(obj, "net", "string").alias("net"),
        "platform", late.alias("is_late"))


def dwd_traffic_events(spark: SparkSession, base: str) -> DataFrame:
    """Build the DWD event fact, write it partitioned by event date and return
    the table as written."""
    session.configure(spark)
    out = session.run_folder(spark, "dwd_traffic_events")
    fact = traffic_events(read_table(spark, base, "track_logs"))
    write_table(fact, out, ["event_date"])
    back = spark.read.parquet(out)
    return back.select(*fact.columns)


def props_json_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of the JSON properties, with a validity flag."""
    session.configure(spark)
    ev = first_copies(read_table(spark, base, "track_logs"))
    obj = C.json_map("props")
    valid = F.when(F.col("props").isNull(), F.lit(None).cast("boolean")).otherwise(obj.isNotNull())
    return ev.select("log_id", valid.alias("is_valid_json"),
                     C.json_field(obj, "dur_ms", "bigint").alias("dur_ms"),
                     C.json_field(obj, "kw", "string").alias("kw"),
                     C.json_field(obj, "order_ref", "bigint").alias("order_ref"))


def props_key_map(spark: SparkSession, base: str) -> DataFrame:
    """JSON properties as a string map and two entries read from it."""
    session.configure(spark)
    ev = first_copies(read_table(spark, base, "track_logs"))
    return (ev.select("log_id", C.json_map("props").alias("props_map"))
              .select("log_id", "props_map",
                      F.when(F.col("props_map").isNotNull(), F.size("props_map"))
                       .cast("int").alias("n_keys"),
                      F.try_element_at("props_map", F.lit("net")).alias("net"),
                      F.try_element_at("props_map", F.lit("ab")).alias("ab")))


def url_query_params(spark: SparkSession, base: str) -> DataFrame:
    """One row per query parameter of each page URL (URLs without one keep a
    single row of NULLs)."""
    session.configure(spark)
    ev = first_copies(read_table(spark, base, "track_logs")).select("log_id", "page_url")
    qpos = F.instr(F.col("page_url"), "?")
    query = F.when(qpos > 0, F.substring(F.col("page_url"), qpos + 1, 1 << 30))
    parts = F.when(query.isNotNull(), F.split(query, "&", -1))
    exploded = ev.select("log_id", F.posexplode_outer(parts).alias("pos", "kv"))
    eq = F.instr(F.col("kv"), "=")
    return exploded.select(
        "log_id", F.col("pos").cast("int").alias("pos"),
        F.when(eq > 0, F.substring(F.col("kv"), 1, eq - 1)).otherwise(F.col("kv")).alias("param"),
        F.when(eq > 0, F.substring(F.col("kv"), eq + 1, 1 << 30)).alias("value"))


def filter_product_views(spark: SparkSession, base: str) -> DataFrame:
    """Mobile product-page events with a mid-range value from a 7.x app."""
    session.configure(spark)
    t = read_table(spark, base, "track_logs")
    pred = (F.col("platform").isin("ios", "android")
            & F.col("page_url").like("/sku/detail%")
            & F.col("app_version").rlike(r"^7\.[0-9]+\.")
            & F.col("member_id").isNotNull()
            & F.col("event_value").between(100, 500))
    return t.where(pred).select("log_id", "member_id", "platform", "app_version", "event_value")


def member_event_arrays(spark: SparkSession, base: str) -> DataFrame:
    """Per member: sorted distinct event names and flags derived from them."""
    session.configure(spark)
    ev = events_of(spark, base, dedup=False).where(F.col("member_id").isNotNull())
    per = ev.groupBy("member_id").agg(F.array_sort(F.collect_set("event_name")).alias("names"))
    return per.select(
        "member_id", "names", F.size("names").cast("int").alias("n_names"),
        F.array_contains("names", "pay_success").alias("has_pay"),
        F.filter("names", lambda x: F.char_length(x) > 5).alias("long_names"),
        F.transform("names", lambda x: F.upper(x)).alias("names_upper"))


def device_event_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Each device event with its neighbours and the gap since the previous one.

    A device can be very hot (a crawler), so the sequence is not sorted in
    one window per device.  Each hour of a device is sorted on its own; a
    summary of one row per device and hour, sorted per device, supplies what
    crosses an hour's boundary (the last event before, the first one after,
    the running event count and the device's first page).
    """
    session.configure(spark)
    ev = (events_of(spark, base).where(F.col("device_id").isNotNull())
          .select("log_id", "device_id", "event_ts", "event_name", "page_url",
                  F.date_trunc("hour", "event_ts").alias("_hour")))
    wd = Window.partitionBy("device_id", "_hour").orderBy("event_ts", "log_id")
    wd_all = wd.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = (ev.withColumn("_n_in_hour", F.row_number().over(wd))
               .withColumn("_prev_name", F.lag("event_name").over(wd))
               .withColumn("_prev_ts", F.lag("event_ts").over(wd))
               .withColumn("_next_name", F.lead("event_name").over(wd))
               .withColumn("_is_first", F.lag("log_id").over(wd).isNull())
               .withColumn("_is_last", F.lead("log_id").over(wd).isNull()))
    hours = (local.groupBy("device_id", "_hour").agg(
        F.count("*").alias("_cnt"),
        F.min_by(F.struct("event_name", "page_url"), F.struct("event_ts", "log_id")).alias("_first"),
        F.max_by(F.struct("event_name", "event_ts"), F.struct("event_ts", "log_id")).alias("_last")))
    wdev = Window.partitionBy("device_id").orderBy("_hour")
    hours = hours.select(
        "device_id", "_hour",
        (F.sum("_cnt").over(wdev) - F.col("_cnt")).alias("_before"),
        F.lag("_last").over(wdev).alias("_last_before"),
        F.lead("_first").over(wdev).alias("_first_after"),
        F.first("_first").over(wdev.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         .alias("_device_first"))
    j = local.join(hours, ["device_id", "_hour"])
    prev_name = F.when(F.col("_is_first"), F.col("_last_before.event_name")) \
                 .otherwise(F.col("_prev_name"))
    prev_ts = F.when(F.col("_is_first"), F.col("_last_before.event_ts")) \
               .otherwise(F.col("_prev_ts"))
    next_name = F.when(F.col("_is_last"), F.col("_first_after.event_name")) \
                 .otherwise(F.col("_next_name"))
    return j.select(
        "log_id", "device_id", "event_ts",
        (F.col("_before") + F.col("_n_in_hour")).cast("int").alias("event_no"),
        prev_name.alias("prev_event_name"), next_name.alias("next_event_name"),
        C.seconds_between(prev_ts, F.col("event_ts")).alias("gap_seconds"),
        F.col("_device_first.page_url").alias("first_page"))


def pay_last_click_before(spark: SparkSession, base: str) -> DataFrame:
    """Each payment-success event with the member's latest click at or before
    it, at most one hour earlier."""
    session.configure(spark)
    ev = events_of(spark, base).where(F.col("member_id").isNotNull())
    pays = ev.where(F.col("event_name") == "pay_success").select(
        F.col("log_id").alias("pay_log_id"), "member_id", F.col("event_ts").alias("pay_ts"))
    clicks = ev.where(F.col("event_name") == "click").select(
        "member_id", F.col("log_id").alias("log_id"), F.col("event_ts").alias("ts"),
        F.col("sku_id").alias("sku_id"))
    joined = asof_join(pays, clicks, "member_id", "pay_ts", "ts", 3600, "log_id",
                       ["log_id", "ts", "sku_id"], prefix="click_")
    return joined.select("pay_log_id", "member_id", "pay_ts", "click_log_id", "click_ts",
                         "click_sku_id")


def daily_event_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts with one column per known event name."""
    session.configure(spark)
    ev = events_of(spark, base)
    days = ev.select("event_date").distinct()
    wide = pivot_counts(ev, "event_date", "event_name", KNOWN_EVENTS)
    out = days.join(wide, "event_date", "left")
    return out.select("event_date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                      for n in KNOWN_EVENTS])


def hourly_event_series(spark: SparkSession, base: str,
                        start: str = "2024-03-01 00:00:00",
                        end: str = "2024-05-31 23:00:00") -> DataFrame:
    """Hourly counts per known event name on a complete hour grid (0 when
    none)."""
    session.configure(spark)
    ev = events_of(spark, base).where(F.col("event_name").isin(KNOWN_EVENTS))
    counts = ev.groupBy(F.date_trunc("hour", "event_ts").alias("hour"), "event_name") \
               .agg(F.count("*").alias("n_events"))
    grid = spark.range(1).select(
        F.explode(F.sequence(C.ts_literal(start), C.ts_literal(end),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"),
        F.array(*[F.lit(n) for n in KNOWN_EVENTS]).alias("_names"))
    grid = grid.select("hour", F.explode("_names").alias("event_name"))
    return (grid.join(counts, ["hour", "event_name"], "left")
                .select("hour", "event_name",
                        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events")))


def member_trailing_summary(spark: SparkSession, base: str, as_of: str = "2024-05-31") -> DataFrame:
    """1, 7, 30-day and to-date activity per member, as of a business date,
    in one pass of conditional aggregates."""
    session.configure(spark)
    d = C.date_literal(as_of)
    ev = (events_of(spark, base).where(F.col("member_id").isNotNull())
          .where(F.col("event_date") <= d))
    age = F.datediff(d, F.col("event_date"))
    return ev.groupBy("member_id").agg(
        F.count_if(age == 0).cast("bigint").alias("events_1d"),
        F.count_if(age <= 6).cast("bigint").alias("events_7d"),
        F.count_if(age <= 29).cast("bigint").alias("events_30d"),
        F.count("*").alias("events_td"),
        F.coalesce(F.sum(F.when(age <= 29, F.col("event_value"))), F.lit(0.0)).alias("value_30d"),
        F.max("event_ts").alias("last_seen"))


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Members reaching view, add-to-cart, submit and payment in strict order
    within 24 hours of their first view.

    Only events of a member's first 24 hours count.  They are few, and are
    written once, since each step needs the time of the one before."""
    session.configure(spark)
    steps = ["page_view", "add_cart", "order_submit", "pay_success"]
    ev = events_of(spark, base).where(F.col("member_id").isNotNull() & F.col("event_name").isin(steps)) \
        .select("member_id", "event_name", "event_ts")
    first = ev.where(F.col("event_name") == steps[0]).groupBy("member_id").agg(F.min("event_ts").alias("t"))
    stored = session.run_folder(spark, "funnel_events")
    ev.join(first, "member_id").where(
        F.col("event_ts").between(F.col("t"), F.col("t") + F.expr("INTERVAL 24 HOURS"))).write.parquet(stored)
    day = spark.read.parquet(stored)
    reached = day.groupBy("member_id").agg(F.min("t").alias("t"))
    reach = reached.select(F.lit(1).alias("s"))
    for number, name in enumerate(steps[1:], 2):
        reached = (day.where(F.col("event_name") == name).select("member_id", "event_ts").join(reached, "member_id")
                   .where(F.col("event_ts") > F.col("t")).groupBy("member_id").agg(F.min("event_ts").alias("t")))
        reach = reach.unionByName(reached.select(F.lit(number).alias("s")))
    counts = reach.groupBy("s").agg(F.count("*").alias("n"))
    names = spark.createDataFrame(list(enumerate(steps, 1)), "step_no int, step_name string")
    joined = names.join(F.broadcast(counts), names["step_no"] == counts["s"], "left") \
                  .select("step_no", "step_name", F.coalesce("n", F.lit(0)).cast("bigint")
                          .alias("n_members"))
    first = F.max(F.when(F.col("step_no") == 1, F.col("n_members"))).over(Window.partitionBy())
    return joined.select("step_no", "step_name", "n_members",
                         F.try_divide(F.col("n_members").cast("double"), first.cast("double"))
                          .alias("pct_of_first"))


def sketch_weekly_devices(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct devices per platform and week from stored daily
    HyperLogLog sketches, with the exact event count alongside."""
    session.configure(spark)
    ev = events_of(spark, base, dedup=False)
    daily = hll_daily_sketches(ev.where(F.col("device_id").isNotNull()),
                               ["event_date", "platform"], "device_id", lg_k)
    store = session.run_folder(spark, "device_sketches")
    write_table(daily, store, ["event_date"])
    daily = spark.read.parquet(store)
    weekly = hll_merge(daily.withColumn("week_start", F.date_trunc("week", "event_date")
                                        .cast("date")), ["week_start", "platform"])
    counts = (ev.groupBy(F.date_trunc("week", "event_date").cast("date").alias("week_start"),
                         F.col("platform").alias("_platform"))
                .agg(F.count("*").alias("exact_events"))
                .withColumnRenamed("week_start", "_week"))
    same = (F.col("week_start") == F.col("_week")) & F.col("platform").eqNullSafe(F.col("_platform"))
    return (weekly.join(counts, same)
                  .select("week_start", "platform",
                          F.col("estimate").cast("bigint").alias("approx_devices"),
                          "exact_events"))


def bitmap_weekly_members(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct active members per week from stored daily member bitmaps."""
    session.configure(spark)
    ev = events_of(spark, base, dedup=False)
    daily = bitmap_sets(ev, ["event_date"], "member_id")
    store = session.run_folder(spark, "member_bitmaps")
    write_table(daily, store, ["event_date"])
    daily = spark.read.parquet(store).withColumn(
        "week_start", F.date_trunc("week", "event_date").cast("date"))
    members = bitmap_union_count(daily, ["week_start"], "n_members")
    days = daily.groupBy("week_start").agg(
        F.count_distinct("event_date").cast("int").alias("n_days_active"))
    return members.join(days, "week_start").select("week_start", "n_members", "n_days_active")


def event_duration_percentiles(spark: SparkSession, base: str, k: int = 1024) -> DataFrame:
    """Monthly median, 90th and 99th percentile of event durations per platform,
    from a stored quantile sketch per day and platform.

    Months merge the stored sketches and never read events again.  With ``k`` =
    1024, the rank of a percentile is off by about 0.3% of the events.
    """
    session.configure(spark)
    ev = events_of(spark, base)
    duration = C.json_field(C.json_map("props"), "dur_ms", "bigint")
    daily = ev.withColumn("dur_ms", duration).where("dur_ms IS NOT NULL").groupBy("event_date", "platform").agg(
        F.kll_sketch_agg_bigint("dur_ms", k).alias("sketch"), F.count("*").alias("n"))
    store = session.run_folder(spark, "duration_sketches")
    write_table(daily, store, ["event_date"])
    months = spark.read.parquet(store).groupBy(F.trunc("event_date", "month").alias("month"), "platform").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", k).alias("sketch"))
    return months.select("month", "platform", "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(f"p{round(100 * p)}") for p in (0.5, 0.9, 0.99)])
