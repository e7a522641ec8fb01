"""Row-capped incremental reads that never split or skip rows with the same cursor value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import subtract_duration, ceil_period_index, period_start
from millrace.operators.ordered import CHUNK, IS_HOT, OrderedRows, top_n_per_key
from millrace.workspace import materialize


class TrimmedBatch(NamedTuple):
    """A batch's rows, the new ``watermark`` of each key that advanced, and keys that could not."""

    rows: DataFrame
    watermarks: DataFrame
    stuck: DataFrame


def limit_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    cap: int,
    id_col: str | None = None,
) -> DataFrame:
    """Return the first ``cap`` rows per key in cursor order, including ties with the last row.

    Adds ``next_watermark``, from which the next read neither skips nor repeats a row. Rows with the
    same ``id_col`` count once; only the batch is deduplicated, not the whole backlog.
    """
    ranked_df = _rank_first_cursors(df, keys, cursor_col, cap, id_col)
    boundaries = ranked_df.groupBy(*keys).agg(F.max(cursor_col).alias("next_watermark"))
    return _filter_to_boundaries(df, materialize(boundaries), keys, cursor_col, id_col)


def limit_to_complete_groups(
    df: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    cap: int,
    id_col: str | None = None,
) -> TrimmedBatch:
    """Take the first ``cap`` rows per key and drop the last cursor group, which may be incomplete.

    If there is only one group, it is returned in full provided it fits within the cap. Otherwise no
    read can make progress: the key returns no rows, gets no ``next_watermark`` and is listed in
    ``stuck``. Rows with the same ``id_col`` count once.
    """
    cursor_within_cap = F.when(F.col("_place") <= cap, F.col(cursor_col))
    groups = F.col("_groups")
    is_capped = F.col("_is_capped")
    next_watermark = F.when(F.size(groups) > 1, groups[1]).when(~is_capped, groups[0])
    boundaries = materialize(
        _rank_first_cursors(df, keys, cursor_col, cap + 1, id_col)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_set(cursor_within_cap), asc=False).alias("_groups"),
            (F.count("*") > cap).alias("_is_capped"),
        )
        .select(*keys, next_watermark.alias("next_watermark"))
    )
    batch = _filter_to_boundaries(df, boundaries, keys, cursor_col, id_col)
    is_stuck = F.isnull("next_watermark")
    watermarks = boundaries.where(~is_stuck).withColumnRenamed(
        "next_watermark", "watermark"
    )
    return TrimmedBatch(batch, watermarks, boundaries.where(is_stuck).select(*keys))


def compact_windows(
    df: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    window_size: timedelta,
    cap: int,
) -> DataFrame:
    """Pack each key's non-empty ``(start, end]`` windows into batches.

    A batch is closed once it has at least ``cap`` rows.
    """
    window_end = period_start(
        ceil_period_index(F.col(cursor_col), window_size), window_size
    )
    windows = (
        df.where(F.isnotnull(cursor_col))
        .groupBy(*keys, window_end.alias("cursor"))
        .agg(F.count("*").alias("size"))
    )
    return (
        _assign_batch_numbers(windows, keys, _GreedyPacker(cap, reread=False))
        .groupBy(*keys, "batch_no")
        .agg(
            subtract_duration(F.min("cursor"), window_size).alias("batch_start"),
            F.max("cursor").alias("batch_end"),
            F.count("*").alias("window_count"),
            F.sum("size").alias("row_count"),
        )
    )


def plan_capped_reads(
    df: DataFrame, keys: Sequence[str], window_start_col: str, cursor_col: str, cap: int
) -> DataFrame:
    """Plan the capped reads that page through each window of a source with an inclusive lower bound.

    After a full read, the next one resumes at the last cursor value and rereads that group. A read
    that cannot advance past its start fetches the rest of the window and is marked ``uncapped``.
    """
    window_keys = [*keys, window_start_col]
    groups = df.groupBy(*window_keys, F.col(cursor_col).alias("cursor")).agg(
        F.count("*").alias("size")
    )
    size = F.col("size")
    capacity = F.col("room")
    batch_no = F.col("batch_no")
    fills_read = size >= capacity
    is_reread = F.col("read_no") > batch_no
    reads = (
        _assign_batch_numbers(groups, window_keys, _GreedyPacker(cap, reread=True))
        .withColumn(
            "read_no",
            F.explode(F.sequence(batch_no, batch_no + fills_read.cast("int"))),
        )
        .groupBy(*window_keys, "read_no")
        .agg(
            F.max(F.when(is_reread, F.col("cursor"))).alias("resumed_at"),
            F.max("cursor").alias("last_cursor"),
            F.bool_or(fills_read & ~is_reread).alias("is_full"),
            F.sum(size).alias("rows_in_reach"),
            F.sum(F.when(is_reread, size - capacity).otherwise(size)).alias(
                "unread_rows"
            ),
        )
    )
    # If the first read hits the cap without passing the window start, the next read replaces it.
    window_start = F.col(window_start_col)
    is_full = F.col("is_full")
    is_replaced = is_full & (F.col("last_cursor") == window_start)
    is_replacement = F.col("resumed_at").eqNullSafe(window_start)
    return reads.where(
        ~is_replaced & (is_replacement | (F.col("unread_rows") > 0))
    ).select(
        *window_keys,
        (F.col("read_no") - is_replacement.cast("int")).alias("read_no"),
        F.coalesce("resumed_at", window_start).alias("start_at"),
        F.when(is_full, cap).otherwise(F.col("rows_in_reach")).alias("row_count"),
        "last_cursor",
        (~is_full & (F.col("rows_in_reach") > cap)).alias("uncapped"),
    )


def _rank_first_cursors(
    df: DataFrame, keys: Sequence[str], cursor_col: str, limit: int, id_col: str | None
) -> DataFrame:
    df = df.where(F.isnotnull(cursor_col))
    if id_col is None:
        return top_n_per_key(
            df.select(*keys, cursor_col), keys, [cursor_col], limit, "_place"
        )
    cursors = df.select(*keys, cursor_col, id_col)
    return top_n_per_key(
        cursors, keys, [cursor_col, id_col], limit, "_place", F.dense_rank
    ).distinct()


def _filter_to_boundaries(
    df: DataFrame,
    boundaries: DataFrame,
    keys: Sequence[str],
    cursor_col: str,
    id_col: str | None,
) -> DataFrame:
    batch = df.join(boundaries, list(keys)).where(
        F.col(cursor_col) <= F.col("next_watermark")
    )
    return batch.dropDuplicates([*keys, cursor_col, id_col]) if id_col else batch


@dataclass(frozen=True)
class _GreedyPacker:
    """Greedily adds groups to a batch until one of them exhausts its remaining capacity.

    With ``reread``, that group also starts the next batch. If it fills that batch too, the batch
    becomes uncapped.
    """

    cap: int
    reread: bool

    def room_after(self, sizes: np.ndarray) -> np.ndarray:
        """For each group, return the next batch's capacity if that group closes the current one."""
        if not self.reread:
            return np.full(len(sizes), self.cap)
        return np.where(sizes < self.cap, self.cap - sizes, 2**62)

    def walk(
        self, sizes: np.ndarray, batch_no: int, capacity: int
    ) -> dict[str, list[int]]:
        """Return each group's batch number and the capacity remaining before the group is added."""
        batch_numbers, capacities = [], []
        for size, next_capacity in zip(sizes.tolist(), self.room_after(sizes).tolist()):
            batch_numbers.append(batch_no)
            capacities.append(capacity)
            batch_no, capacity = (
                (batch_no, capacity - size)
                if size < capacity
                else (batch_no + 1, next_capacity)
            )
        return {"batch_no": batch_numbers, "room": capacities}

    def outcomes(self, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Return the closed batch count and final capacity for each starting capacity, 1 to cap."""
        group_ends = np.cumsum(sizes)
        next_capacities = self.room_after(sizes)
        batch_limits = np.arange(1, self.cap + 1)
        closed_counts = np.zeros(self.cap, np.int32)
        while (is_full := batch_limits <= group_ends[-1]).any():
            closing_idx = np.searchsorted(group_ends, batch_limits[is_full])
            batch_limits[is_full] = (
                group_ends[closing_idx] + next_capacities[closing_idx]
            )
            closed_counts += is_full
        return {"batch_no": closed_counts, "room": batch_limits - group_ends[-1]}

    def chain(
        self, closed_counts: np.ndarray, final_capacities: np.ndarray
    ) -> dict[str, list[int]]:
        """Derive each chunk's starting batch number and capacity from all chunk :meth:`outcomes`."""
        batch_numbers = []
        capacities = []
        batch_no = 1
        capacity = self.cap
        for closed_by_capacity, remaining_by_capacity in zip(
            closed_counts, final_capacities
        ):
            batch_numbers.append(batch_no)
            capacities.append(capacity)
            if capacity <= self.cap:
                batch_no = batch_no + closed_by_capacity[capacity - 1]
                capacity = remaining_by_capacity[capacity - 1]
        return {"batch_no": batch_numbers, "room": capacities}


_PACKING_STATES_SCHEMA = "struct<batch_no: array<int>, room: array<bigint>>"


def _assign_batch_numbers(
    groups: DataFrame, keys: Sequence[str], packer: _GreedyPacker
) -> DataFrame:
    """Add ``batch_no`` and ``room`` (remaining capacity) to groups with a ``cursor`` and ``size``.

    Packing is sequential, but a hot key's chunk depends on earlier chunks only for its starting
    state. Once :func:`_compute_chunk_start_states` provides that, chunks are packed in parallel.
    """

    @F.pandas_udf(_PACKING_STATES_SCHEMA)
    def pack_groups(
        sizes: pd.Series, batch_no: pd.Series, capacity: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(packer.walk, sizes, batch_no, capacity))

    ordered = OrderedRows.of(groups, keys, ["cursor"])
    sorted_groups = F.sort_array(F.collect_list(F.struct("cursor", "size"))).alias(
        "groups"
    )
    chunks = ordered.chunked.groupBy(*keys, CHUNK).agg(sorted_groups)
    batch_no, capacity = F.lit(1), F.lit(packer.cap)
    if ordered.has_hot_keys:
        hot_chunks = (
            ordered.chunked.where(IS_HOT).groupBy(*keys, CHUNK).agg(sorted_groups)
        )
        start_states = _compute_chunk_start_states(hot_chunks, keys, packer)
        chunks = chunks.withColumn("key", F.struct(*keys)).join(
            start_states, ["key", CHUNK], "left"
        )
        batch_no, capacity = F.coalesce("batch_no", batch_no), F.coalesce(
            "room", capacity
        )
    packed_df = chunks.withColumn(
        "states", pack_groups("groups.size", batch_no, capacity)
    )
    group_states = F.arrays_zip(
        "groups.cursor", "groups.size", "states.batch_no", "states.room"
    )
    return packed_df.select(*keys, F.inline(group_states))


def _compute_chunk_start_states(
    chunks: DataFrame, keys: Sequence[str], packer: _GreedyPacker
) -> DataFrame:
    """Compute each chunk's starting batch number and capacity by chaining the chunk outcomes."""

    @F.pandas_udf(_PACKING_STATES_SCHEMA)
    def compute_outcomes(sizes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(packer.outcomes, sizes))

    @F.pandas_udf(_PACKING_STATES_SCHEMA)
    def chain_outcomes(
        closed_counts: pd.Series, final_capacities: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(map(packer.chain, closed_counts, final_capacities))

    return (
        chunks.withColumns(
            {"key": F.struct(*keys), "outcomes": compute_outcomes("groups.size")}
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct(CHUNK, "outcomes.*"))).alias("chunks")
        )
        .withColumn("entry", chain_outcomes("chunks.batch_no", "chunks.room"))
        .select(
            "key",
            F.inline(F.arrays_zip(f"chunks.{CHUNK}", "entry.batch_no", "entry.room")),
        )
    )
