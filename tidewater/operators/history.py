"""Dimension history: type-1 change apply, snapshot diff, type-2 versions and
point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.versions import latest_per_key


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def apply_changes(base: DataFrame, changes: DataFrame, key: str, seq: str, op: str,
                  changed_cols: Sequence[str], delete_value: str = "d",
                  seq_alias: str | None = None) -> DataFrame:
    """Type-1 merge of a change log into a snapshot: the last change of each key
    wins; a final delete removes the key; a final create or update sets
    ``changed_cols`` (NULLs included) and keeps the snapshot's other columns.

    The change log is reduced to one row per key before it meets the snapshot,
    so the join is key to key (no fan-out) and shuffles only the latest changes.
    """
    last = latest_per_key(changes, [key], seq)
    lc = last.select(
        F.col(key), F.col(op).alias("_op"), F.col(seq).alias("_seq"),
        *[F.col(c).alias(f"_new_{c}") for c in changed_cols])
    merged = base.join(lc, on=key, how="full_outer")
    out_cols = []
    for c in base.columns:
        if c == key:
            out_cols.append(F.col(key))
        elif c in changed_cols:
            out_cols.append(F.when(F.col("_op").isNotNull(), F.col(f"_new_{c}"))
                            .otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    res = merged.where(F.col("_op").isNull() | (F.col("_op") != F.lit(delete_value)))
    cols = out_cols + ([F.col("_seq").alias(seq_alias)] if seq_alias else [])
    return res.select(*cols)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str,
                  compare: Sequence[str]) -> DataFrame:
    """Insert, update and delete rows between two snapshots of one key.

    A full outer join on the key; columns are compared NULL-safely.  Returns
    ``key, change_type, changed_columns`` (sorted names; empty unless update).
    """
    o = old.select(F.col(key), F.lit(True).alias("_in_old"),
                   *[F.col(c).alias(f"_o_{c}") for c in compare])
    n = new.select(F.col(key), F.lit(True).alias("_in_new"),
                   *[F.col(c).alias(f"_n_{c}") for c in compare])
    j = o.join(n, on=key, how="full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(null_safe_differs(F.col(f"_o_{c}"), F.col(f"_n_{c}")), F.lit(c))
        for c in sorted(compare)]))
    change = (F.when(F.col("_in_old").isNull(), F.lit("insert"))
               .when(F.col("_in_new").isNull(), F.lit("delete"))
               .when(F.size(diffs) > 0, F.lit("update")))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (j.select(F.col(key), change.alias("change_type"),
                     F.when(change == F.lit("update"), diffs).otherwise(empty)
                      .alias("changed_columns"))
             .where(F.col("change_type").isNotNull()))


def scd2_history(changes: DataFrame, key: str, seq: str, ts: str, op: str,
                 tracked: Sequence[str], delete_value: str = "d") -> DataFrame:
    """Type-2 versions from a change log ordered by ``seq``.

    A create or update opens a version when no version is open or its tracked
    values differ (NULL equal to NULL) from the open one; otherwise it is a
    no-op.  A delete closes the open version.  Because the open version always
    carries the values of the previous create or update, one ``lag`` decides
    whether a row opens a version, and one ``lead`` over the opening and delete
    rows gives each version's end.  Returns ``key, version_no, *tracked,
    valid_from, valid_to, is_current, open_offset``.
    """
    w = Window.partitionBy(key).orderBy(seq)
    prev_op = F.lag(op).over(w)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    is_delete = F.col(op) == F.lit(delete_value)
    opens = ~is_delete & (prev_op.isNull() | (prev_op == F.lit(delete_value)) | ~same)
    marked = changes.withColumn("_opens", opens).withColumn("_del", is_delete)
    bounds = marked.where(F.col("_opens") | F.col("_del"))
    wb = Window.partitionBy(key).orderBy(seq)
    versions = (bounds
                .withColumn("valid_to", F.lead(ts).over(wb))
                .where(F.col("_opens"))
                .withColumn("version_no", F.row_number().over(wb).cast(T.IntegerType())))
    return versions.select(
        F.col(key), "version_no", *tracked,
        F.col(ts).alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col(seq).alias("open_offset"))


def point_in_time_join(fact: DataFrame, history: DataFrame, key: str, ts: str,
                       version_col: str = "version_no",
                       valid_from: str = "valid_from", valid_to: str = "valid_to",
                       fact_id: str | None = None) -> DataFrame:
    """Attach to each fact row the history version valid at ``fact[ts]``
    (``valid_from <= ts < valid_to``, an open ``valid_to`` unbounded); if several
    match, the highest ``version_col`` wins.  Fact rows without a match keep
    NULL history columns; the fact's row count is unchanged.

    An equi-join on the key with a range residual: each fact row meets only
    the versions of its own key.  ``fact_id`` must identify fact rows.
    """
    hist_cols = [c for c in history.columns if c != key]
    h = history.select(F.col(key).alias("_hk"), *[F.col(c).alias(f"_h_{c}") for c in hist_cols])
    cond = ((F.col(key) == F.col("_hk"))
            & (F.col(f"_h_{valid_from}") <= F.col(ts))
            & (F.col(f"_h_{valid_to}").isNull() | (F.col(ts) < F.col(f"_h_{valid_to}"))))
    joined = fact.join(h, cond, "left")
    best = latest_per_key(joined, [fact_id], f"_h_{version_col}")
    return best.select(*fact.columns, *[F.col(f"_h_{c}").alias(c) for c in hist_cols])
