"""Shard rows along a Hilbert curve, so that a filter on any clustering column skips most files.

Each dimension is quantized by the exact ranks of its values, and the resulting cells are sorted
along the curve and split into contiguous ranges. Cells adjacent on the curve are close in every
dimension, so each range has a small bounding box. Only DataFrame functions are used; no Python runs
on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import unique_column_name
from millrace.workspace import materialize

_MAX_BITS = 12
_INDEX_BITS = 63


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_break: Sequence[str] = (),
    weight: str | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index`` and the zero-based ``shard`` and ``slot`` (position within the shard).

    Without ``weight``, shard row counts differ by at most one. With it, each shard's total weight
    is within one row's weight of an even split; weights that are null or below 1 count as 1.
    Dimensions may be of any orderable type and are quantized into ``2 ** bits`` buckets each.

    Nulls sort first in each dimension. Rows in the same cell are ordered by ``tie_break``. A cell
    or a set of duplicate rows may span tasks and shards, so frequent values do not cause skew.
    Existing columns with the three output names are replaced, and empty input returns no rows.
    """
    if (
        n_shards < 1
        or not 1 <= bits <= _MAX_BITS
        or not 1 <= len(dimensions) * bits <= _INDEX_BITS
    ):
        raise ValueError(
            f"need a shard, a dimension, and 1 to {_MAX_BITS} bits each, {_INDEX_BITS} in all"
        )
    index_col, row_id_col, prefix_col = (
        unique_column_name(df, name) for name in ("_index", "_serial", "_before")
    )
    materialized = materialize(
        df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    coordinates = [
        _quantile_bucket(materialized, dimension, bits) for dimension in dimensions
    ]
    indexed = materialized.withColumn(index_col, hilbert_index(coordinates, bits))

    row_weight = (
        F.greatest(F.col(weight).cast("long"), F.lit(1)) if weight else F.lit(1)
    )
    ranked, total_weight = _with_prefix_sums(
        indexed, [index_col, *tie_break, row_id_col], row_weight, prefix_col
    )
    shard = _bucket_index(F.col(prefix_col)["load"], n_shards, total_weight)
    position = F.col(prefix_col)["rows"]
    shard_starts = dict(ranked.groupBy(shard).agg(F.min(position)).collect())
    slot = position - _lookup_in_array(
        [shard_starts.get(shard_id, 0) for shard_id in range(n_shards)], shard
    )
    output_columns = {"curve_index": F.col(index_col), "shard": shard, "slot": slot}
    return ranked.withColumns(output_columns).drop(index_col, row_id_col, prefix_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` directory per shard, with a sorted range of slots in each file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each shard's ``n_rows`` and per-dimension ``min`` and ``max`` for shard pruning."""
    bounds = [
        F.struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of ``coordinates``, each ``bits`` bits wide (Skilling, 2004).

    Both passes fold over the bits, most significant first. Unrolling them into projections would
    make Spark's constraint inference take exponential time.
    """
    bit_positions = F.lit(
        [
            [level, axis]
            for level in range(bits)[::-1]
            for axis in range(len(coordinates))
        ]
    )

    def transform_axes(axes: Column, position: Column) -> Column:
        """Invert axis 0's lower bits if the bit is set; otherwise swap them with this axis's."""
        level, axis = position[0], position[1]
        lower_mask = F.call_function("shiftleft", F.lit(1), level) - 1
        is_set = F.getbit(axes[axis], level) == 1
        swap_mask = F.when(is_set, 0).otherwise(
            axes[0].bitwiseXOR(axes[axis]).bitwiseAND(lower_mask)
        )

        def get_xor_mask(i: Column) -> Column:
            return F.when(is_set & (i == 0), lower_mask).when(
                i.isin(0, axis), swap_mask
            )

        return F.transform(
            axes, lambda value, i: value.bitwiseXOR(get_xor_mask(i).otherwise(0))
        )

    def decode_gray_code(axes: Column) -> Column:
        """Decode the index from its Gray code, the interleaved bits of the transformed axes."""

        def append_bit(index: Column, position: Column) -> Column:
            return 2 * index + (index + F.getbit(axes[position[1]], position[0])) % 2

        return F.aggregate(bit_positions, F.lit(0).cast("long"), append_bit)

    return F.aggregate(
        bit_positions, F.array(*coordinates), transform_axes, decode_gray_code
    )


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return each row's quantile bucket, based on the midrank of its value in ``dimension``.

    The minimum value of each bucket is collected, and rows are then bucketed by binary search.
    """
    counts = df.groupBy(F.col(dimension).alias("value")).agg(F.count("*").alias("n"))
    ranked, total = _with_prefix_sums(counts, ["value"], F.col("n"), "before")
    bucket = _bucket_index(2 * F.col("before.load") + F.col("n"), 2**bits, 2 * total)
    lower_bounds = sorted(ranked.groupBy(bucket).agg(F.min("value")).collect())

    def build_binary_search(bounds: Sequence[tuple]) -> Column:
        if len(bounds) == 1:
            return F.lit(bounds[0][0])
        mid = len(bounds) // 2
        in_upper_half = F.col(dimension) >= F.lit(bounds[mid][1])
        return F.when(in_upper_half, build_binary_search(bounds[mid:])).otherwise(
            build_binary_search(bounds[:mid])
        )

    return build_binary_search(lower_bounds or [(0, None)])


def _with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a struct of exclusive prefix sums, along with the total weight.

    The struct holds the count (``rows``) and weight (``load``) of all preceding rows. ``order_by``
    must be a unique sort key. Rows are range-partitioned and materialized, and only per-partition
    totals are collected.
    """
    partition_col = unique_column_name(df, "_part")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(
            partition_col, F.spark_partition_id()
        )
    )
    partition_stats = partitioned.groupBy(partition_col).agg(
        F.count("*"), F.sum(weight)
    )
    totals = {row[0]: row[1:] for row in partition_stats.collect()}
    ordered_totals = [
        totals.get(partition_id, (0, 0))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    row_offsets, weight_offsets = (
        list(accumulate(column, initial=0)) for column in zip(*ordered_totals)
    )

    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = F.struct(
        (
            _lookup_in_array(row_offsets, F.col(partition_col))
            + F.row_number().over(window)
            - 1
        ).alias("rows"),
        (
            _lookup_in_array(weight_offsets, F.col(partition_col))
            + F.sum(weight).over(window)
            - weight
        ).alias("load"),
    )
    return partitioned.withColumn(output_col, prefix_sums), weight_offsets[-1]


def _bucket_index(value: Column, n_buckets: int, total: int) -> Column:
    """Map ``value`` to one of ``n_buckets`` equal ranges of ``total``, without rounding errors."""
    product = value.cast("decimal(20, 0)") * n_buckets
    return F.call_function("div", product, F.lit(max(total, 1))).cast("int")


def _lookup_in_array(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]``, embedding a list of any length in the query plan as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")[index]
