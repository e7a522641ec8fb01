"""Window functions that stay parallel under key skew.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. :class:`OrderedRows` first
samples the input, then range-partitions each hot key into chunks at the sampled boundaries. Each
chunk is a separate window partition and gets the state it needs from other chunks through a
carry-over row. Sampling affects only how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.values import column
from millrace.workspace import estimate_size_bytes

ROWS_PER_CHUNK_SETTING = "spark.millrace.rowsPerChunk"
_DEFAULT_ROWS_PER_CHUNK = 10_000

# Buckets are sampled in parallel. The overall cap of 65,536 boundaries limits how much is
# collected and broadcast regardless of input size; beyond that cap, chunks get larger.
_SAMPLE_BUCKETS = 256
_BOUNDARIES_PER_BUCKET = 256
# A key with fewer samples than this is probably small and is not split.
_MIN_BOUNDARIES_PER_KEY = 4
# Assumed row size, used to skip sampling for inputs no larger than one chunk.
_ROW_BYTES = 32
# Radix of the digit-by-digit search that assigns rows to chunks.
_SEARCH_RADIX = 16

CHUNK = "_chunk"
IS_HOT = "_is_hot"
_SIDE = "_side"


@dataclass(frozen=True)
class OrderedRows:
    """Rows in ascending ``order`` within each key, nulls first. The order must have no ties."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Detect hot keys with one narrow Spark job. With no keys, the ordering is global."""
        chunked_df = df.withColumns(
            {"_key_hash": F.xxhash64(F.lit(0), *keys), CHUNK: F.lit(0)}
        )
        configured_size = df.sparkSession.conf.get(ROWS_PER_CHUNK_SETTING, None)
        rows_per_chunk = int(configured_size or _DEFAULT_ROWS_PER_CHUNK)
        if estimate_size_bytes(df) > rows_per_chunk * _ROW_BYTES:
            boundaries = _sample_chunk_boundaries(
                chunked_df, order_by, rows_per_chunk
            ).toArrow()
            chunked_df = (
                _assign_chunks(boundaries, chunked_df, order_by)
                if boundaries.num_rows
                else chunked_df
            )
        return cls(
            chunked_df.drop("_key_hash"),
            keys,
            order_by,
            has_hot_keys=IS_HOT in chunked_df.columns,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(CHUNK, IS_HOT)

    def with_neighbours(
        self,
        before: Mapping[str, Column] | None = None,
        after: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add lag (``before``) and lead (``after``) columns within each key, ignoring nulls."""
        before, after = before or {}, after or {}

        def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
            offset_funcs = {
                **dict.fromkeys(before, "lag"),
                **dict.fromkeys(after, "lead"),
            }
            return {
                name: F.expr(f"{func}(`{name}`) IGNORE NULLS").over(window)
                for name, func in offset_funcs.items()
            }

        def sort_key_if_not_null(name: str) -> Column:
            return F.when(F.col(name).isNotNull(), F.struct(*self.order))

        df = self.chunked.withColumns({**before, **after, _SIDE: F.lit(0)})
        if self.has_hot_keys:
            edge_values_df = self._hot_chunks(df).agg(
                *(
                    F.max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in before
                ),
                *(
                    F.min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in after
                ),
            )
            carry_df = edge_values_df.withColumns(
                build_lag_lead_columns(self._across_chunks().orderBy(CHUNK))
            )
            padding_df = carry_df.withColumn(_SIDE, F.explode(F.lit([-1, 1])))
            df = df.unionByName(padding_df, allowMissingColumns=True)
        return self._without_carried(
            df.withColumns(build_lag_lead_columns(self._within_chunk()))
        )

    def with_running_total(
        self, output_col: str, weight: Column, total: str | None = None
    ) -> OrderedRows:
        """Add the inclusive running sum of ``weight`` and, optionally, a per-key ``total`` column."""
        sum_cols = [output_col, total] if total else [output_col]
        df = self.chunked.withColumns(
            {**dict.fromkeys(sum_cols, weight), _SIDE: F.lit(0)}
        )
        if self.has_hot_keys:
            chunk_sums_df = self._hot_chunks(df).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
            inclusive_sums = _window_sums(
                self._across_chunks().orderBy(CHUNK), output_col, total
            )
            chunk_offsets = {
                name: inclusive_sums[name] - F.col(name) for name in sum_cols
            }
            carry_df = chunk_sums_df.withColumns({**chunk_offsets, _SIDE: F.lit(-1)})
            df = df.unionByName(carry_df, allowMissingColumns=True)
        return self._without_carried(
            df.withColumns(_window_sums(self._within_chunk(), output_col, total))
        )

    def with_row_number(self, output_col: str, total: str | None = None) -> OrderedRows:
        """Add a 1-based row number within each key, as a long."""
        return self.with_running_total(output_col, F.lit(1), total)

    def _hot_chunks(self, df: DataFrame) -> GroupedData:
        return df.filter(IS_HOT).groupBy(*self.keys, IS_HOT, CHUNK)

    def _across_chunks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, IS_HOT)

    def _within_chunk(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, CHUNK).orderBy(_SIDE, *self.order)

    def _without_carried(self, df: DataFrame) -> OrderedRows:
        return replace(self, chunked=df.filter(F.col(_SIDE) == 0).drop(_SIDE))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
    rank_func: Callable[[], Column] = F.row_number,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Avoids shuffling all rows of a key to one task. Up to the window group limit threshold, Spark
    limits each input partition before the shuffle; for larger ``n`` this is done explicitly by
    salting keys with the partition ID. With ``dense_rank`` as ``rank_func``, tied rows share a rank.
    """
    conf = df.sparkSession.conf

    def filter_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = rank_func().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)

    if not keys:
        df = df.orderBy(*order_by).limit(n)
    elif n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = filter_top_n(df, *keys, F.spark_partition_id() % num_salts)
    return filter_top_n(df, *keys)


def _sample_chunk_boundaries(
    df: DataFrame, order_by: Sequence[str], rows_per_chunk: int
) -> DataFrame:
    """Sample and number each hot key's chunk boundaries. Keys with equal hashes safely share them."""
    sample_hash = F.xxhash64("_key_hash", *order_by)
    sample_df = df.filter(sample_hash % rows_per_chunk == 0).select(
        "_key_hash",
        F.struct(*order_by).alias("_cut"),
        sample_hash.alias("draw"),
        F.pmod(F.hash(sample_hash), F.lit(_SAMPLE_BUCKETS)).alias("urn"),
    )
    key_window = Window.partitionBy("_key_hash")
    window_cols = {
        "_cut_no": F.row_number().over(key_window.orderBy("_cut")),
        "cuts_of_key": F.count("*").over(key_window),
    }
    return (
        top_n_per_key(sample_df, ["urn"], ["draw"], _BOUNDARIES_PER_BUCKET, "place")
        .withColumns(window_cols)
        .filter(F.col("cuts_of_key") >= _MIN_BOUNDARIES_PER_KEY)
        .select("_key_hash", "_cut_no", "_cut")
    )


def _assign_chunks(
    boundaries: pa.Table, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Set each row's chunk to the number of its key's last boundary at or before the row.

    A radix search finds the number one digit at a time, joining only the boundaries needed for that
    digit. Joining the key's full boundary list would carry it on every row through every operator.
    """
    boundaries_df = df.sparkSession.createDataFrame(boundaries)
    boundary_no = F.col("_cut_no")
    sort_key = F.struct(*order_by)
    columns = list(map(column, df.columns))
    digit_cases = [
        F.when(F.get("_cuts", n - 1) <= sort_key, n)
        for n in range(_SEARCH_RADIX - 1, 0, -1)
    ]
    digit = F.coalesce(*digit_cases, F.lit(0))
    steps = [1]
    while steps[0] * _SEARCH_RADIX <= pc.max(boundaries["_cut_no"]).as_py():
        steps.insert(0, steps[0] * _SEARCH_RADIX)
    for step in steps:
        lower_digits = boundary_no % (step * _SEARCH_RADIX)
        lookup_df = (
            boundaries_df.filter((boundary_no % step == 0) & (lower_digits > 0))
            .groupBy("_key_hash", (boundary_no - lower_digits).alias(CHUNK))
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )
        chunk_cols = {
            CHUNK: F.col(CHUNK) + digit * step,
            IS_HOT: (F.col(CHUNK) > 0) | F.isnotnull("_cuts"),
        }
        joined_df = df.join(F.broadcast(lookup_df), ["_key_hash", CHUNK], "left")
        df = joined_df.withColumns(chunk_cols).select(*columns, IS_HOT)
    return df


def _window_sums(
    window: WindowSpec, running_col: str, total: str | None
) -> dict[str, Column]:
    frame_ends = {
        running_col: Window.currentRow,
        **({total: Window.unboundedFollowing} if total else {}),
    }
    return {
        name: F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, end))
        for name, end in frame_ends.items()
    }
