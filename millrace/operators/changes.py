"""Change data capture (CDC): latest records, delete handling and version history.

Every function here gives the same result regardless of input order or duplicate rows, and whether
it processes all changes at once or its own previous output plus the remaining changes. This lets a
store apply them incrementally, one batch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import column, comparable_row, struct_of
from millrace.operators.ordered import OrderedRows

DELETED = "_deleted"
_OPENS_VERSION = "_opens_version"
_VALIDITY_COLUMNS = (
    "valid_from",
    "valid_to",
    "is_current",
    "ended_by_delete",
    _OPENS_VERSION,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key (SCD type 1). Nulls sort lowest.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the
    shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, even with map or variant columns, which ``distinct`` does not support."""
    dedup_key = comparable_row(df, df.columns)
    return (
        df.withColumn("_content", dedup_key)
        .dropDuplicates(["_content"])
        .drop("_content")
    )


def union_upserts_and_deletes(upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Union both inputs into a change feed with a delete flag. Deletes only need key and sequence."""
    return upserts.withColumn(DELETED, F.lit(False)).unionByName(
        deletes.withColumn(DELETED, F.lit(True)), allowMissingColumns=True
    )


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Return the upserts in a change feed. The delete flag column is optional."""
    return (
        changes.filter(~F.col(DELETED)).drop(DELETED)
        if DELETED in changes.columns
        else changes
    )


def split_upserts_and_deletes(
    df: DataFrame, archived_col: str, archived_at_col: str, sequence_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into upserts and deletes, sequencing deletes by their archive time if set."""
    deletes = df.filter(archived_col).withColumn(
        sequence_col, F.coalesce(archived_at_col, sequence_col)
    )
    return df.filter(~F.col(archived_col)), deletes


def link_scd2_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    tiebreak_cols: Sequence[str],
    tracked_cols: Sequence[str] = (),
) -> DataFrame:
    """Link each change to the change that closes its version (SCD type 2).

    Changes are deduplicated by key and sequence: deletes take precedence, then the highest
    ``tiebreak_cols``. If ``tracked_cols`` is given, an upsert opens a version only when one of them
    differs from the previous change. Deletes and unchanged rows are retained because a
    late-arriving change can make them relevant; :func:`build_scd2_versions` filters them out.
    """
    changes = changes.drop(*_VALIDITY_COLUMNS)
    is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
    deduplicated_df = latest_per_key(
        changes, [*keys, sequence_col], [is_deleted, *tiebreak_cols]
    )
    ordered = OrderedRows.of(deduplicated_df, keys, [sequence_col])
    has_changed = F.lit(True)
    if tracked_cols:
        state = struct_of(
            deleted=is_deleted, tracked=comparable_row(changes, tracked_cols)
        )
        ordered = ordered.with_neighbours(before={"_previous": state})
        has_changed = ~state.eqNullSafe(F.col("_previous"))
    version_boundary = F.when(
        has_changed, struct_of(at=F.col(sequence_col), deleted=is_deleted)
    )
    validity_exprs = {
        "valid_from": F.col(sequence_col),
        "valid_to": F.col("_next.at"),
        "is_current": F.col("_next").isNull(),
        "ended_by_delete": F.coalesce("_next.deleted", F.lit(False)),
        _OPENS_VERSION: has_changed & ~is_deleted,
    }
    linked_df = ordered.with_neighbours(after={"_next": version_boundary}).rows
    return linked_df.withColumns(validity_exprs).drop("_previous", "_next")


def build_scd2_versions(linked_df: DataFrame) -> DataFrame:
    """Return one row per version from the output of :func:`link_scd2_changes`."""
    return linked_df.filter(_OPENS_VERSION).drop(_OPENS_VERSION, DELETED)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*(column(name) for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_winner")
    )
    return selected_df.select(*keys, "_winner.*")
