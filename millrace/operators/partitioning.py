"""Partition a read into time windows, or into slices of equal size or weight."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import ceil_period_index, instant, period_start
from millrace.instants import Instant, to_utc
from millrace.operators.ordered import OrderedRows


@dataclass(frozen=True)
class WindowPlan:
    """Tumbling windows ``(start, start + width]``, numbered from 1 and truncated at ``end``."""

    start: datetime
    end: datetime
    width: timedelta

    @classmethod
    def since(
        cls,
        watermark: Instant,
        end: Instant,
        width: timedelta,
        lookback: timedelta = timedelta(0),
    ) -> WindowPlan:
        if width <= timedelta(0):
            raise ValueError("a window must have a positive width")
        return cls(to_utc(watermark) - lookback, to_utc(end), width)

    def __len__(self) -> int:
        return max(-((self.start - self.end) // self.width), 0)

    def bounds(self) -> list[tuple[datetime, datetime]]:
        starts = (self.start + index * self.width for index in range(len(self)))
        return [(start, min(start + self.width, self.end)) for start in starts]

    def windows(self, spark: SparkSession) -> DataFrame:
        window_no = F.col("id")
        return spark.range(1, len(self) + 1, numPartitions=1).select(
            window_no.cast("int").alias("window_no"),
            period_start(window_no - 1, self.width, self.start).alias("window_start"),
            self.end_of(window_no).alias("window_end"),
        )

    def window_of(self, cursor: Column) -> Column:
        """Compute a cursor's window number arithmetically, or null if it is outside the plan."""
        in_range = (cursor > instant(self.start)) & (cursor <= instant(self.end))
        return F.when(
            in_range, ceil_period_index(cursor, self.width, self.start).cast("int")
        )

    def end_of(self, window_no: Column) -> Column:
        return F.least(
            period_start(window_no, self.width, self.start), instant(self.end)
        )


def window_coverage(
    df: DataFrame, plan: WindowPlan, cursor: str, key: str
) -> DataFrame:
    """Return the row count, key count and cursor range of each window, including empty windows.

    Rows outside the plan are assigned to window 0. The row counts sum to the table's row count,
    which shows that the plan neither skips nor duplicates rows.
    """
    window_no = F.coalesce(plan.window_of(F.col(cursor)), F.lit(0)).alias("window_no")
    stats_df = df.groupBy(window_no).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("key_count"),
        F.min(cursor).alias("min_cursor"),
        F.max(cursor).alias("max_cursor"),
    )
    spark = df.sparkSession
    catch_all_df = spark.range(1, numPartitions=1).select(F.lit(0).alias("window_no"))
    windows_df = plan.windows(spark).unionByName(catch_all_df, allowMissingColumns=True)
    return windows_df.join(stats_df, "window_no", "left").fillna(
        0, ["row_count", "key_count"]
    )


def balanced_slices(
    df: DataFrame, order_by: Sequence[str], num_slices: int
) -> DataFrame:
    """Add a 0-based ``slice_no``, like ``ntile`` but without a single-partition sort.

    Slices are contiguous and non-empty. The first ``row_count % num_slices`` get one extra row.
    """
    numbered_df = (
        OrderedRows.of(df, [], order_by).with_row_number("_place", total="_rows").rows
    )
    index = F.col("_place") - 1
    base_size = _div(F.col("_rows"), F.lit(num_slices))
    remainder = F.col("_rows") % num_slices
    slice_no = F.when(
        index < remainder * (base_size + 1), _div(index, base_size + 1)
    ).otherwise(_div(index - remainder, base_size))
    return numbered_df.withColumn("slice_no", slice_no.cast("int")).drop(
        "_place", "_rows"
    )


def assign_weighted_bins(
    df: DataFrame, order_by: Sequence[str], weight_col: str, num_bins: int
) -> DataFrame:
    """Add a 0-based ``bin_no`` by splitting the cumulative weight into equal ranges.

    Weights must be positive. No bin deviates from an equal share by more than the largest weight.
    """
    weight = F.col(weight_col).cast("decimal(24,0)")
    cumulative_df = (
        OrderedRows.of(df, [], order_by)
        .with_running_total("_end", weight, total="_length")
        .rows
    )
    bin_no = _div((F.col("_end") - weight) * num_bins, F.col("_length"))
    return cumulative_df.withColumn("bin_no", bin_no.cast("int")).drop(
        "_end", "_length"
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
