"""Snapshot-based change data capture for sources that have no cursor and do not report deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import instant
from millrace.functions.values import column, to_comparable
from millrace.instants import Instant
from millrace.operators.changes import DELETED
from millrace.operators.ordered import OrderedRows
from millrace.operators.relations import join_summary


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that was inserted, updated or deleted between two snapshots.

    The result contains the keys, ``change_type``, ``changed_columns`` (sorted; empty except for
    updates) and each side's non-key columns in the ``old`` and ``new`` structs. Comparisons are
    exact and null-safe. A snapshot may contain duplicate keys as long as the rows are identical.
    """

    def nest_values(df: DataFrame, side: str) -> DataFrame:
        values = F.struct(*(column(name) for name in df.columns if name not in keys))
        return df.select(*keys, values.alias(side))

    # A single aggregation matches both sides and deduplicates; a full outer join would only match.
    paired_df = (
        nest_values(old_df, "old")
        .unionByName(nest_values(new_df, "new"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
    )
    before, after = F.col("old"), F.col("new")
    diff_exprs = []
    for name in sorted(compare_cols):
        operands = [
            to_comparable(side[name], new_df.schema[name].dataType)
            for side in (before, after)
        ]
        diff_exprs.append(F.when(~F.equal_null(*operands), name))
    is_matched = before.isNotNull() & after.isNotNull()
    changed_cols = F.when(is_matched, F.array_compact(F.array(*diff_exprs))).otherwise(
        F.array()
    )
    change_type = (
        F.when(is_matched, "update").when(before.isNull(), "insert").otherwise("delete")
    )
    diff_df = paired_df.withColumns(
        {
            "change_type": change_type,
            "changed_columns": changed_cols.cast("array<string>"),
        }
    )
    return diff_df.filter(~is_matched | (F.size("changed_columns") > 0))


def build_change_feed(
    snapshots: DataFrame,
    keys: Sequence[str],
    time_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Apply :func:`diff_snapshots` to each snapshot and its predecessor in a single shuffle."""
    snapshot_times = OrderedRows.of(
        snapshots.select(time_col).distinct(), [], [time_col]
    )
    next_times = snapshot_times.with_neighbours(
        after={"_next_at": F.col(time_col)}
    ).rows.dropna()
    previous_snapshots = (
        join_summary(snapshots, next_times, [time_col])
        .withColumn(time_col, F.col("_next_at"))
        .drop("_next_at")
    )
    return diff_snapshots(
        previous_snapshots, snapshots, [time_col, *keys], compare_cols
    )


def snapshot_upserts(
    target_df: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_time: Instant,
) -> DataFrame:
    """Return the upserts and deletes, with ``changed_at``, that sync a table to a snapshot."""
    changes = _diff_with_stored(target_df, snapshot, keys)
    return changes.select(
        *keys,
        "new.*",
        instant(snapshot_time).alias("changed_at"),
        F.col("new").isNull().alias(DELETED),
    )


def snapshot_versions(
    history: DataFrame | None,
    snapshot: DataFrame,
    keys: Sequence[str],
    snapshot_time: Instant,
) -> DataFrame:
    """Return the SCD type 2 versions that a snapshot inserts and the current ones it expires."""
    effective_ts = instant(snapshot_time)
    if history is None:
        current_versions = snapshot.limit(0).withColumn("valid_from", effective_ts)
    else:
        current_versions = history.filter("is_current")
    changes = _diff_with_stored(current_versions, snapshot, keys)
    value_cols = [name for name in snapshot.columns if name not in keys]

    is_expired = F.col("_closes")
    expiry_flags = F.array(
        F.when(F.isnotnull("old"), True), F.when(F.isnotnull("new"), False)
    )
    return changes.withColumn(
        "_closes", F.explode(F.array_compact(expiry_flags))
    ).select(
        *keys,
        F.when(is_expired, F.col("old.valid_from"))
        .otherwise(effective_ts)
        .alias("valid_from"),
        F.when(is_expired, effective_ts).alias("valid_to"),
        (~is_expired).alias("is_current"),
        *(
            F.when(is_expired, F.col("old")[name])
            .otherwise(F.col("new")[name])
            .alias(name)
            for name in value_cols
        ),
    )


def _diff_with_stored(
    target_df: DataFrame | None, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff on all non-key snapshot columns, treating those missing from the target as null."""
    old_df = snapshot.limit(0)
    if target_df is not None:
        old_df = target_df.unionByName(old_df, allowMissingColumns=True)
    return diff_snapshots(
        old_df, snapshot, keys, [c for c in snapshot.columns if c not in keys]
    )
