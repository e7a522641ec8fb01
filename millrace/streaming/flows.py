"""Write streams to a store with exactly-once semantics.

Spark's checkpoint tracks the input offsets of each micro-batch, and the store tracks the last
committed batch ID. A committed batch that is replayed after a restart is therefore skipped, so a
flow can be stopped at any point without losing or duplicating rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import instant, period_index
from millrace.instants import DAY, Instant, from_micros, max_instant, to_utc
from millrace.operators.screening import RAW_TEXT, REJECT_REASON
from millrace.sinks.rules import MergeRule
from millrace.sinks.store import Store, Transaction

BatchWriter = Callable[[DataFrame, Transaction], None]

_MAX_RANGES_IN_FILTER = 100


def start_flow(
    stream_df: DataFrame, store: Store, write_batch: BatchWriter, **trigger
) -> StreamingQuery:
    """Start a streaming query with any Spark ``trigger``, using one transaction per micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress.get("batch_id", -1):
            with store.transaction() as transaction:
                write_batch(batch_df, transaction)
                transaction.progress["batch_id"] = batch_id

    checkpoint_path = f"{store.path}/_checkpoint"
    if "batch_id" in store.progress and not store.files.exists(checkpoint_path):
        raise RuntimeError(
            f"{checkpoint_path} is gone; new batches would be mistaken for replays"
        )
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).start()


def run_available_now(
    stream_df: DataFrame, store: Store, write_batch: BatchWriter
) -> None:
    """Process all available input, then stop. Tables are created even if the stream is empty."""
    start_flow(stream_df, store, write_batch, availableNow=True).awaitTermination()
    if not store.tables:
        with store.transaction() as transaction:
            write_batch(store.spark.createDataFrame([], stream_df.schema), transaction)


def run_available_now_as_of(
    build_stream: Callable[[datetime], DataFrame],
    run_start: Instant,
    store: Store,
    write_batch: BatchWriter,
) -> None:
    """Call :func:`run_available_now` for a source whose offsets derive from the run's start time.

    The start time is committed before the stream starts and never decreases, which keeps offsets
    monotonic. An interrupted run is completed first, using its original start time.
    """
    start_time = store.progress.get("run_start")
    if start_time != store.progress.get("finished_run"):
        run_available_now(build_stream(to_utc(start_time)), store, write_batch)
    start_time = max_instant(run_start, start_time).isoformat()
    store.record(run_start=start_time)
    run_available_now(build_stream(to_utc(start_time)), store, write_batch)
    store.record(finished_run=start_time)


def make_append_writer(table: str, cluster_by: Sequence[str] = ()) -> BatchWriter:
    """Return a batch writer that appends to ``table`` and quarantines any rejected rows."""

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.append(
            table,
            _quarantine_rejected_rows(batch_df, transaction),
            cluster_by=cluster_by,
        )

    return write_batch


def make_merge_writer(
    table: str,
    rule: MergeRule,
    split_by: str | None = None,
    cluster_by: Sequence[str] = (),
) -> BatchWriter:
    """Return a batch writer that merges using ``rule`` and quarantines any rejected rows."""

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        transaction.merge(
            table,
            _quarantine_rejected_rows(batch_df, transaction),
            rule,
            split_by,
            cluster_by,
        )

    return write_batch


def filter_to_batch_time_ranges(
    stored_df: DataFrame, batch_df: DataFrame, time_col: str
) -> DataFrame:
    """Return a superset of the stored rows whose timestamp, including null, occurs in the batch.

    The filter uses one literal range per day in the batch. This enables file skipping on column
    statistics, and a single late row does not force a scan of all the days in between. If there are
    too many ranges, those separated by the smallest gaps are merged.
    """
    micros = F.unix_micros(time_col)
    daily_bounds = (
        batch_df.groupBy(period_index(F.col(time_col), DAY))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    ranges = sorted((start, end) for day, start, end in daily_bounds if day is not None)
    in_range = F.isnull(time_col) if len(ranges) < len(daily_bounds) else F.lit(False)
    if ranges:
        gaps = [
            (prev_range[1], next_range[0])
            for prev_range, next_range in pairwise(ranges)
        ]
        largest_gaps = nlargest(
            _MAX_RANGES_IN_FILTER - 1, gaps, key=lambda gap: gap[1] - gap[0]
        )
        bounds = sorted([ranges[0][0], *chain(*largest_gaps), ranges[-1][1]])
        for start, end in zip(bounds[::2], bounds[1::2]):
            in_range |= F.col(time_col).between(
                instant(from_micros(start)), instant(from_micros(end))
            )
    return stored_df.filter(in_range)


def deduplicate_against_stored(
    batch_df: DataFrame, stored_df: DataFrame | None, key: str, time_col: str
) -> DataFrame:
    """Return one batch row for each key that is not yet stored, no matter how late it arrives.

    A duplicate must have the same ``time_col`` value as the original, because that column is used
    to prune the scan of stored rows.
    """
    deduped_df = batch_df.dropDuplicates([key])
    if stored_df is None:
        return deduped_df
    return deduped_df.join(
        filter_to_batch_time_ranges(stored_df, batch_df, time_col).select(key),
        key,
        "left_anti",
    )


def deduplicate_within_watermark(
    stream_df: DataFrame, keys: Sequence[str], time_col: str, lookback: timedelta
) -> DataFrame:
    """Deduplicate with bounded state, for a source that re-reads at most ``lookback``.

    Unlike :func:`deduplicate_against_stored`, this needs no stored table, but it also drops rows
    that arrive later than the lookback allows.
    """
    delay = f"{int(lookback.total_seconds())} seconds"
    return stream_df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(
        list(keys)
    )


def _quarantine_rejected_rows(
    batch_df: DataFrame, transaction: Transaction
) -> DataFrame:
    if REJECT_REASON not in batch_df.columns:
        return batch_df
    # The valid and rejected writes both read the batch. Caching only pays off if it needed parsing.
    return transaction.set_aside(
        transaction.cached(batch_df) if RAW_TEXT in batch_df.columns else batch_df
    )
