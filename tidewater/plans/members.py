"""Members: the type-1 member dimension, its type-2 history and the jobs that
read them.

The change log (``member_changes``) is ordered by ``binlog_offset`` only;
``change_time`` can run backwards and never decides order.  A redelivered
offset is the same change and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import session
from tidewater.operators.history import (apply_changes, point_in_time_join, scd2_history,
                                         snapshot_diff)
from tidewater.operators.versions import latest_per_key
from tidewater.plans.orders import current_orders_of
from tidewater.sources.tables import MEMBER_PROFILES, read_table
from tidewater.sources.tables_io import publish_version, read_current, write_table

CHANGED_COLUMNS = ["member_level", "area_code", "nickname"]
TRACKED = ["member_level", "area_code"]
PROFILE_COLUMNS = [f.name for f in MEMBER_PROFILES.fields]


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``binlog_offset`` (redeliveries are identical copies)."""
    return latest_per_key(changes, ["binlog_offset"], "change_time")


def latest_member_change(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    ch = read_table(spark, base, "member_changes")
    return latest_per_key(ch, ["member_id"], "binlog_offset").select(
        "member_id", "binlog_offset", "op", "change_time", "member_level", "area_code", "nickname")


def merge_member_dimension(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Current type-1 dimension: the snapshot with the last change of each
    member applied (creates, updates, deletes)."""
    return apply_changes(profiles, changes, "member_id", "binlog_offset", "op",
                         CHANGED_COLUMNS, seq_alias="last_offset")


def dim_member_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply the change log to the snapshot, write the new dimension version,
    then switch readers to it; returns what readers now see."""
    session.configure(spark)
    dim = merge_member_dimension(read_table(spark, base, "member_profiles"),
                                 read_table(spark, base, "member_changes"))
    root = session.run_folder(spark, "dim_member")
    publish_version(dim, root)
    return read_current(spark, root).select(*PROFILE_COLUMNS, "last_offset")


def member_history(changes: DataFrame) -> DataFrame:
    return scd2_history(distinct_changes(changes), "member_id", "binlog_offset", "change_time",
                        "op", TRACKED)


def rebuild_history(history: DataFrame | None, all_changes: DataFrame,
                    new_changes: DataFrame) -> DataFrame:
    """Rebuild the history of members touched by ``new_changes`` from their
    full change log and keep everyone else's rows.  A late change can turn an
    earlier no-op into a real change, so touched members are recomputed whole
    rather than patched."""
    touched = new_changes.select("member_id").distinct()
    rebuilt = member_history(all_changes.join(touched, "member_id", "left_semi"))
    if history is None:
        return rebuilt
    return history.join(touched, "member_id", "left_anti").unionByName(rebuilt)


def dim_member_history(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 member history, maintained incrementally: an initial build from
    the older half of the change log, then a rebuild of the members touched
    by the newer half, written as the dimension table."""
    session.configure(spark)
    changes = read_table(spark, base, "member_changes")
    split = changes.select(F.percentile_approx("binlog_offset", 0.5).alias("s")).first()["s"]
    root = session.run_folder(spark, "dim_member_history")
    if split is None:
        hist = member_history(changes)
    else:
        first = changes.where(F.col("binlog_offset") <= split)
        hist = member_history(first)
        write_table(hist, f"{root}/initial")
        hist = spark.read.parquet(f"{root}/initial")
        hist = rebuild_history(hist, changes, changes.where(F.col("binlog_offset") > split))
    write_table(hist, f"{root}/current")
    return spark.read.parquet(f"{root}/current").select(
        "member_id", "version_no", "member_level", "area_code", "valid_from", "valid_to",
        "is_current", "open_offset")


def member_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    old = read_table(spark, base, "member_profiles")
    new = merge_member_dimension(old, read_table(spark, base, "member_changes")).drop("last_offset")
    return snapshot_diff(old, new, "member_id", [c for c in PROFILE_COLUMNS if c != "member_id"])


def order_member_level_at_time(spark: SparkSession, base: str) -> DataFrame:
    session.configure(spark)
    cur = current_orders_of(spark, base).select("order_id", "member_id", "created_at")
    hist = member_history(read_table(spark, base, "member_changes")).select(
        "member_id", "version_no", "member_level", "valid_from", "valid_to")
    j = point_in_time_join(cur, hist, "member_id", "created_at", fact_id="order_id")
    return j.select("order_id", "member_id", "created_at", "version_no",
                    F.col("member_level").alias("level_at_order"))


def profile_member_columns(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs, exact distinct values, min and max of every column, in one
    aggregation pass; the one-row result is unpivoted to one row per column."""
    session.configure(spark)
    from tidewater.operators.profiling import profile_columns
    return profile_columns(read_table(spark, base, "member_profiles"))
