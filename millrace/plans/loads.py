"""Incremental batch loads of landed pages and files: each delivery is applied exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import instant
from millrace.instants import EPOCH, MICROSECOND, from_micros, max_instant, to_utc
from millrace.operators.incremental import slice_since, get_time_range
from millrace.operators.relations import fetch_by_ids
from millrace.operators.screening import RAW_TEXT
from millrace.sinks.rules import MergeRule
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import PAGE_ARRIVAL_COLUMNS
from millrace.streaming.flows import BatchWriter

LOADED_TABLE = "loaded"

Parser = Callable[[DataFrame], DataFrame]


def load_incremental(
    store: Store,
    landing_df: DataFrame,
    write: BatchWriter,
    arrival: Sequence[str] = PAGE_ARRIVAL_COLUMNS,
) -> None:
    """Pass the deliveries that have not been loaded yet to ``write`` in a single transaction.

    ``arrival`` names the landing time and unique delivery ID columns. The IDs and the latest
    landing time (the ``cursor``) are committed atomically with the output of ``write``.
    """
    time_col, id_col = arrival
    new_df = landing_df
    if LOADED_TABLE in store.tables:
        new_df = _find_unloaded_deliveries(store, landing_df, time_col, id_col)
        if new_df.isEmpty():
            return
    with store.transaction() as transaction:
        write(new_df, transaction)
        transaction.append(LOADED_TABLE, new_df.select(id_col))
        stats = _compute_landing_stats(landing_df, time_col, id_col)
        cursor = max_instant(stats.newest, store.progress.get("cursor"))
        transaction.progress.update(
            cursor=cursor and cursor.isoformat(), checksum=stats.checksum
        )


def load_records(
    store: Store,
    pages: DataFrame,
    parse: Parser,
    table: str,
    rule: MergeRule | None = None,
    split_by: str | None = None,
    arrival: Sequence[str] = PAGE_ARRIVAL_COLUMNS,
) -> DataFrame:
    """Merge records from new pages into a table using ``rule``, or append if no rule is given.

    Malformed pages and rejected records are quarantined with a reason. Returns the table.
    """

    def write(new_pages: DataFrame, transaction: Transaction) -> None:
        records = transaction.cached(parse(new_pages))
        valid_df = transaction.set_aside(records, [*arrival, "position", RAW_TEXT])
        if rule:
            transaction.merge(table, valid_df, rule, split_by)
        else:
            transaction.append(table, valid_df, split_by)

    load_incremental(store, pages, write, arrival)
    return store.read(table)


def load_windows(
    store: Store,
    landing_df: DataFrame,
    arrival: Sequence[str],
    width: timedelta,
    windows_per_commit: int,
    write: Callable[[datetime, DataFrame, Transaction], None],
) -> None:
    """Run :func:`load_incremental` on batches of consecutive windows, one transaction per batch.

    The first argument to ``write`` is the window origin: one second before the earliest delivery in
    the first batch. Empty windows are skipped. Late arrivals for an already processed window are
    loaded with the next batch.
    """
    time_col, is_caught_up = arrival[0], False
    while not is_caught_up:
        pending_df = slice_since(landing_df, time_col, store.progress.get("cursor"))
        earliest, latest = get_time_range(pending_df, time_col)
        if earliest and "origin" not in store.progress:
            store.record(origin=(earliest - timedelta(seconds=1)).isoformat())
        origin = to_utc(store.progress.get("origin", EPOCH))
        cutoff = None
        if earliest:
            window_index = (earliest - origin - MICROSECOND) // width
            cutoff = min(origin + (window_index + windows_per_commit) * width, latest)
        eligible_df = slice_since(landing_df, time_col, until=cutoff)
        load_incremental(store, eligible_df, partial(write, origin), arrival)
        is_caught_up = cutoff == latest


def _find_unloaded_deliveries(
    store: Store, landing_df: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    """Return deliveries newer than the stored cursor, plus late arrivals at or before it.

    Late arrivals change the checksum of the IDs up to the cursor. Those IDs are joined to the loaded
    IDs only on a mismatch, so a typical run avoids shuffling history or reading old payloads.
    """
    if store.progress["cursor"] is None:
        return landing_df
    is_newer = F.col(time_col) > instant(store.progress["cursor"])
    newer_df = landing_df.filter(is_newer)
    older_df = landing_df.filter(~is_newer)
    if (
        _compute_landing_stats(older_df, time_col, id_col).checksum
        == store.progress["checksum"]
    ):
        return newer_df
    late_ids = older_df.select(id_col).subtract(store.read(LOADED_TABLE).distinct())
    return newer_df.unionByName(fetch_by_ids(older_df, late_ids))


class _LandingStats(NamedTuple):
    newest: datetime | None
    checksum: int


def _compute_landing_stats(
    landing_df: DataFrame, time_col: str, id_col: str
) -> _LandingStats:
    id_hash = F.xxhash64(id_col).cast("decimal(28,0)")
    latest_micros, checksum = landing_df.agg(
        F.unix_micros(F.max(time_col)), F.sum(id_hash)
    ).first()
    return _LandingStats(
        None if latest_micros is None else from_micros(latest_micros),
        int(checksum or 0),
    )
