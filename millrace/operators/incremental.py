"""Incremental reads based on watermarks.

Conventions used throughout: a slice has an exclusive lower bound and an inclusive upper bound; a
run never reads past its own start time; a lookback extends the lower bound of a read but is never
persisted; and a watermark never decreases.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.cursors import cursor_sort_key, is_newer
from millrace.functions.times import subtract_duration, instant
from millrace.functions.values import comparable_row
from millrace.instants import Instant, from_micros, max_instant, to_micros, to_utc
from millrace.operators.ordered import OrderedRows, top_n_per_key
from millrace.operators.relations import join_children
from millrace.operators.screening import fail_where
from millrace.workspace import materialize

logger = logging.getLogger(__name__)

NO_LOOKBACK = timedelta(0)


class AncestorSlice(NamedTuple):
    """The result of :func:`slice_by_ancestor`."""

    leaves: DataFrame
    next_watermark: datetime
    ancestors_without_cursor: int


def slice_since(
    df: DataFrame,
    cursor: str,
    since: Instant | None = None,
    until: Instant | None = None,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Filter to ``since - lookback < cursor <= until``, with predicate pushdown to the scan."""
    return df.filter(in_slice(cursor, since and to_utc(since) - lookback, until))


def in_slice(cursor: str, since: Instant | None, until: Instant | None) -> Column:
    """Build the predicate ``since < cursor <= until``. Both bounds are optional."""
    condition = F.isnotnull(cursor)
    if since is not None:
        condition &= F.col(cursor) > instant(since)
    if until is not None:
        condition &= F.col(cursor) <= instant(until)
    return condition


def get_time_range(
    df: DataFrame, time_col: str
) -> tuple[datetime, datetime] | tuple[None, None]:
    """Return the minimum and maximum timestamps, or ``(None, None)`` if there are none."""
    min_ts, max_ts = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return (
        (None, None) if min_ts is None else (from_micros(min_ts), from_micros(max_ts))
    )


def advance_watermark(
    df: DataFrame,
    cursor: str,
    since: Instant | None = None,
    run_start: Instant | None = None,
) -> datetime | None:
    """Return the maximum cursor, capped at ``run_start`` and never earlier than ``since``."""
    _, latest = get_time_range(df, cursor)
    return max_instant(
        since, min(latest, to_utc(run_start)) if latest and run_start else latest
    )


def watermarks_per_key(df: DataFrame, keys: Sequence[str], cursor: str) -> DataFrame:
    """Return the maximum cursor for each key as ``watermark``."""
    return df.groupBy(*keys).agg(F.max(cursor).alias("watermark"))


def text_watermarks(df: DataFrame, keys: Sequence[str], cursor: str) -> DataFrame:
    """Return the maximum string cursor per key and family (time, number or text).

    Cursors are compared by parsed value and returned in their original form. Also counts the rows
    whose value equals the watermark, which an inclusive read would return again.
    """
    value_counts_df = (
        df.filter(F.isnotnull(cursor))
        .select(*keys, cursor, F.inline(F.array(cursor_sort_key(F.col(cursor)))))
        .groupBy(*keys, "family", "major", "minor")
        .agg(F.max(cursor).alias("watermark"), F.count("*").alias("rows_at_watermark"))
    )
    max_cursor = F.max(F.struct("major", "minor", "watermark", "rows_at_watermark"))
    return (
        value_counts_df.groupBy(*keys, "family")
        .agg(
            max_cursor.alias("greatest"), F.sum("rows_at_watermark").alias("row_count")
        )
        .select(
            *keys,
            "family",
            "greatest.watermark",
            "greatest.rows_at_watermark",
            "row_count",
        )
    )


def slice_per_key(
    df: DataFrame,
    watermarks_df: DataFrame,
    cursor: str,
    until: Instant | None = None,
    lookback: timedelta = NO_LOOKBACK,
    all_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add each key's ``watermark`` and filter by it. Keys without a watermark are read in full.

    The minimum watermark bounds the main scan. Older rows are read in a separate branch, and only
    if some key has no watermark. Finding those keys scans the key columns of the older rows, unless
    ``all_keys_df`` is provided. ``watermarks_df`` should be a stored table, so that Spark knows
    whether it can be broadcast.
    """
    keys = [name for name in watermarks_df.columns if name != "watermark"]
    watermark = F.col("watermark")
    df = slice_since(df, cursor, until=until)
    min_watermark, _ = get_time_range(watermarks_df, "watermark")
    if min_watermark is not None:
        older_df = slice_since(df, cursor, until=min_watermark - lookback)
        keys_df = (
            (older_df if all_keys_df is None else all_keys_df).select(keys).distinct()
        )
        key = F.struct(*keys)
        watermarked_df = watermarks_df.filter(watermark.isNotNull())
        new_keys_df = keys_df.select(key.alias("_key")).subtract(
            watermarked_df.select(key)
        )
        df = slice_since(df, cursor, min_watermark, lookback=lookback)
        if not new_keys_df.isEmpty():
            df = df.union(
                older_df.join(
                    materialize(new_keys_df), key == F.col("_key"), "left_semi"
                )
            )
    should_read = watermark.isNull() | (
        F.col(cursor) > subtract_duration(watermark, lookback)
    )
    return df.join(watermarks_df, keys, "left").filter(should_read)


def slice_by_text_cursor(
    df: DataFrame, watermarks_df: DataFrame, cursor: str
) -> DataFrame:
    """Return rows whose string cursor is newer than the ``watermark`` for their key and ``family``.

    ``watermarks_df`` holds the key, ``family`` and ``watermark`` columns of :func:`text_watermarks`,
    which are joined onto the result. Rows with no matching watermark are included.
    """
    keys = [name for name in watermarks_df.columns if name != "watermark"]
    raw_cursor = F.col(cursor)
    classified_df = df.filter(raw_cursor.isNotNull()).withColumn(
        "family", cursor_sort_key(raw_cursor)["family"]
    )
    return classified_df.join(watermarks_df, keys, "left").filter(
        is_newer(raw_cursor, F.col("watermark"))
    )


def slice_by_ancestor(
    ancestors_df: DataFrame,
    leaves_df: DataFrame,
    keys: Sequence[str],
    cursor: str,
    since: Instant,
    lookback: timedelta = NO_LOOKBACK,
) -> AncestorSlice:
    """Select all leaf rows of changed ancestors and add their ``ancestor_cursor``.

    Only ancestors that have leaves advance the watermark. Leaves of an ancestor with a null cursor
    can never be read this way, so those ancestors are counted and reported.
    """
    changed_df = slice_since(ancestors_df, cursor, since, lookback=lookback)
    joined_df = join_children(
        changed_df.select(*keys, F.col(cursor).alias("ancestor_cursor")),
        leaves_df,
        keys,
    )
    null_cursor_count = ancestors_df.filter(F.isnull(cursor)).count()
    if null_cursor_count:
        logger.warning(
            "%d ancestors have no %s; their leaves are not read",
            null_cursor_count,
            cursor,
        )
    next_watermark = advance_watermark(joined_df, "ancestor_cursor", since)
    return AncestorSlice(joined_df, next_watermark, null_cursor_count)


def with_effective_cursor(
    df: DataFrame,
    cursor: str,
    keys: Sequence[str],
    policy: str = "coalesce",
    floor_year: int = 2000,
) -> DataFrame:
    """Add ``effective_cursor``, handling null cursors according to ``policy``.

    ``coalesce`` assigns a timestamp in the first second of ``floor_year``, derived only from the
    row's key, so that the initial load includes the row and later loads do not. ``ignore`` drops
    these rows and ``error`` fails on them. The original cursor column is left unchanged.
    """
    if policy == "ignore":
        df = df.filter(F.isnotnull(cursor))
    elif policy == "error":
        df = fail_where(df, F.isnull(cursor), f"a row has no {cursor}")
    elif policy != "coalesce":
        raise ValueError(f"unknown null cursor policy {policy!r}")
    offset = F.pmod(F.xxhash64(*keys), F.lit(1_000_000))
    fallback_cursor = F.timestamp_micros(offset + to_micros(datetime(floor_year, 1, 1)))
    return df.withColumn("effective_cursor", F.coalesce(cursor, fallback_cursor))


def drop_unchanged_deliveries(
    incoming_df: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    cursor: str,
    last_delivered_df: DataFrame | None = None,
) -> DataFrame:
    """Drop consecutive duplicates per key, comparing every column except ``arrival_cols``.

    ``reason`` records why a row was kept: ``new``, ``changed`` or ``changed_same_cursor``. Full rows
    are compared rather than hashes, so no change can be missed. ``last_delivered_df`` holds the
    latest row for each key from previous runs.
    """
    content = comparable_row(
        incoming_df, [c for c in incoming_df.columns if c not in arrival_cols]
    )
    df = incoming_df.dropDuplicates([*keys, *arrival_cols]).withColumn(
        "_is_new", F.lit(True)
    )
    if last_delivered_df is not None:
        df = df.unionByName(last_delivered_df.withColumn("_is_new", F.lit(False)))
    previous = F.col("_previous")
    reason = (
        F.when(previous.isNull(), "new")
        .when(previous[cursor].eqNullSafe(F.col(cursor)), "changed_same_cursor")
        .otherwise("changed")
    )
    return (
        OrderedRows.of(df, keys, arrival_cols)
        .with_neighbours(before={"_previous": content})
        .rows.filter(F.col("_is_new") & ~content.eqNullSafe(previous))
        .select(*incoming_df.columns, reason.alias("reason"))
    )


def auto_lookback(
    runs_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    busy_seconds: Column,
    num_runs: int = 5,
    factor: float = 1.5,
    max_seconds: float = 3600.0,
) -> DataFrame:
    """Compute each source's next lookback from the durations of its latest ``num_runs`` runs.

    A row updated during a run can fall behind that run's watermark by at most the run's duration.
    ``busy_seconds`` is null for idle runs.
    """
    durations_df = runs_df.select(*keys, start_col, busy_seconds.alias("seconds"))
    latest_df = top_n_per_key(
        durations_df, keys, [F.isnull("seconds"), F.desc(start_col)], num_runs, "_place"
    )
    max_duration = F.coalesce(F.max("seconds"), F.lit(0.0))
    return latest_df.groupBy(*keys).agg(
        F.count("seconds").cast("int").alias("runs_used"),
        F.least(max_duration * factor, F.lit(max_seconds)).alias("lookback_seconds"),
    )
