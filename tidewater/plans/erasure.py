"""Erasing the personal data of members whom the business database deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators.versions import latest_per_key
from tidewater.sources.tables import read_table
from tidewater.sources.tables_io import publish_version, read_current

#: Tables that lose a deleted member's rows.  The log of changes keeps the
#: deletions themselves, which hold no personal values.
REMOVED = ("member_profiles", "track_logs", "member_changes")
#: Tables that keep the rows without the member, so that amounts still add up.
MASKED = ("trade_orders", "pay_flows")
_PARTITIONS = {"track_logs": ["dt"]}


def _marked(table: DataFrame, deleted: DataFrame) -> DataFrame:
    """``table`` with ``_erase``: whether the row holds data of a deleted member."""
    marked = table.join(deleted.withColumn("_deleted", F.lit(True)), "member_id", "left")
    personal = F.col("op") != "d" if "op" in table.columns else F.lit(True)
    return marked.withColumn("_erase", F.col("_deleted").isNotNull() & personal).drop("_deleted")


def _counts(table: DataFrame, deleted: DataFrame) -> tuple[int, int]:
    """Rows, and rows to erase; reads only the columns that decide."""
    keys = table.select(*[c for c in ("member_id", "op") if c in table.columns])
    return tuple(_marked(keys, deleted).agg(F.count("*"), F.count_if("_erase")).first())


def erase_deleted_members(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write a new version of every table that holds member data, without that
    of deleted members, and return what changed per table.

    A member is deleted if their last change is a deletion.  The written tables
    are read again; a row that still belongs to a deleted member is an error.
    ``target`` is the folder of the versioned tables, by default a new one.
    """
    session.configure(spark)
    folder = session.run_folder(spark, "erase_deleted_members")
    target = target or f"{folder}/tables"
    latest_per_key(read_table(spark, base, "member_changes"), ["member_id"], "binlog_offset") \
        .where("op = 'd' AND member_id IS NOT NULL").select("member_id").write.parquet(f"{folder}/deleted")
    deleted = spark.read.parquet(f"{folder}/deleted")
    report = []
    for name in REMOVED + MASKED:
        table = read_table(spark, base, name)
        before, erased = _counts(table, deleted)
        marked = _marked(table, deleted)
        if name in MASKED:
            cleaned = marked.withColumn("member_id", F.when(~F.col("_erase"), F.col("member_id")))
        else:
            cleaned = marked.where("NOT _erase")
        publish_version(cleaned.select(table.columns), f"{target}/{name}", _PARTITIONS.get(name, ()))
        after, remaining = _counts(read_current(spark, f"{target}/{name}"), deleted)
        if remaining:
            raise RuntimeError(f"{remaining} rows of deleted members remain in {name}")
        report.append((name, before, erased * (name in REMOVED), erased * (name in MASKED), after))
    return spark.createDataFrame(
        report, "table_name string, n_before long, n_removed long, n_masked long, n_after long")
