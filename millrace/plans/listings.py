"""Apply a source's full snapshots sequentially, each in its own transaction."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import instant
from millrace.instants import EPOCH, Instant, from_micros, to_utc
from millrace.operators.incremental import advance_watermark, slice_since
from millrace.operators.snapshots import snapshot_upserts, snapshot_versions
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction

SnapshotWriter = Callable[[DataFrame, datetime, Transaction], None]

_SNAPSHOTS_PER_LOOKUP = 1000


def apply_snapshots(
    store: Store,
    snapshots: DataFrame,
    time_col: str,
    write: SnapshotWriter,
    newest_only: bool = False,
) -> None:
    """Apply snapshots newer than the last applied one, in chronological order.

    If the source has no snapshots yet, empty tables are still created.
    """
    last_applied_time = store.progress.get("listed_at")
    if newest_only:
        snapshot_times = filter(None, [advance_watermark(snapshots, time_col)])
    else:
        snapshot_times = _iter_snapshot_times(snapshots, time_col, last_applied_time)
    for snapshot_time in snapshot_times:
        snapshot = snapshots.filter(F.col(time_col) == instant(snapshot_time)).drop(
            time_col
        )
        apply_snapshot(store, snapshot, snapshot_time, write)
    if not store.tables:
        with store.transaction() as transaction:
            write(snapshots.drop(time_col).limit(0), EPOCH, transaction)


def apply_snapshot(
    store: Store, snapshot: DataFrame, snapshot_time: datetime, write: SnapshotWriter
) -> None:
    """Apply a snapshot unless it, or a newer one, has already been applied."""
    last_applied_time = store.progress.get("listed_at")
    if last_applied_time is None or to_utc(snapshot_time) > to_utc(last_applied_time):
        with store.transaction() as transaction:
            write(snapshot, snapshot_time, transaction)
            transaction.progress["listed_at"] = to_utc(snapshot_time).isoformat()


def make_scd1_writer(
    table: str, keys: Sequence[str], cluster_by: Sequence[str] = ()
) -> SnapshotWriter:
    """Return a writer that syncs a table to each snapshot (SCD type 1), merging only changes."""

    def write(
        snapshot: DataFrame, snapshot_time: datetime, transaction: Transaction
    ) -> None:
        target_df = transaction.store.read_if_present(table)
        changes = snapshot_upserts(target_df, snapshot, keys, snapshot_time)
        transaction.merge(
            table, changes, Upsert(keys, ["changed_at"]), cluster_by=cluster_by
        )

    return write


def make_scd2_writer(
    table: str, keys: Sequence[str], cluster_by: Sequence[str] = ()
) -> SnapshotWriter:
    """Return a writer that tracks every row version across snapshots (SCD type 2)."""
    version_upsert_rule = Upsert([*keys, "valid_from"], ["valid_to"])

    def write(
        snapshot: DataFrame, snapshot_time: datetime, transaction: Transaction
    ) -> None:
        history = transaction.store.read_if_present(table)
        versions = snapshot_versions(history, snapshot, keys, snapshot_time)
        transaction.merge(table, versions, version_upsert_rule, cluster_by=cluster_by)

    return write


def _iter_snapshot_times(
    snapshots: DataFrame, time_col: str, since: Instant | None
) -> Iterator[datetime]:
    times_df = slice_since(snapshots, time_col, since).select(
        F.unix_micros(time_col).alias("at")
    )
    batch = times_df.distinct().orderBy("at").take(_SNAPSHOTS_PER_LOOKUP)
    yield from (from_micros(row.at) for row in batch)
    if len(batch) == _SNAPSHOTS_PER_LOOKUP:
        yield from _iter_snapshot_times(snapshots, time_col, from_micros(batch[-1].at))
