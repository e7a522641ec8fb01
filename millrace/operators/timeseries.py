"""Resampling, aggregation and lookups over points ``(tag, ts, value)``, unique by tag and time.

Operators that need adjacent points use :class:`~millrace.operators.ordered.OrderedRows`, which
spreads skewed tags across many tasks. No operator uses a range join. Periods are aligned to UTC
multiples of their width, with an inclusive start and an exclusive end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import (
    ceil_period_index,
    floor_timestamp,
    instant,
    micros_between,
    period_index,
    period_start,
)
from millrace.functions.values import alias_columns, struct_of
from millrace.instants import DAY, MICROSECOND, Instant, to_utc
from millrace.operators.ordered import CHUNK, OrderedRows
from millrace.workspace import materialize, estimate_shuffle_tasks

# Maximum length of a period index array generated when filling a gap between two points.
_PERIODS_PER_CHUNK = 10_000
# Size of a row holding a plot interval's four candidate points, relative to a single point row.
_CANDIDATES_WIDTH = 3


def get_latest_revisions(readings: DataFrame, revision: str) -> DataFrame:
    """Return the value of the latest ``revision`` per tag and timestamp, or null if it is invalid.

    A reading is valid if its value is finite and ``good`` is not false.
    """
    is_valid = (F.abs("value") < float("inf")) & F.coalesce("good", F.lit(True))
    value = F.max_by(F.when(is_valid, F.col("value")), revision).alias("value")
    return readings.filter(F.isnotnull("ts")).groupBy("tag", "ts").agg(value)


def interpolate(points: DataFrame, step: timedelta) -> DataFrame:
    """Linearly interpolate each tag onto a regular grid between its first and last points."""
    first = ceil_period_index(F.col("ts"), step)
    last = F.coalesce(
        ceil_period_index(F.col("next.ts"), step) - 1, period_index(F.col("ts"), step)
    )
    grid_ts = period_start(F.col("period"), step)
    return _explode_periods(_with_next(points), first, last).select(
        "tag",
        grid_ts.alias("ts"),
        _interpolate_linear(F.struct("ts", "value"), F.col("next"), grid_ts).alias(
            "value"
        ),
    )


def downsample_for_plot(
    points: DataFrame, start: Instant, end: Instant, intervals: int
) -> DataFrame:
    """Downsample to each interval's first, last, min and max points, taking the earliest on ties."""
    ts, value = F.col("ts"), F.col("value")
    range_micros = (to_utc(end) - to_utc(start)) // MICROSECOND
    overflow_safe_type = "long" if range_micros * intervals < 2**63 else "decimal(20,0)"
    elapsed = micros_between(instant(start), ts).cast(overflow_safe_type)
    interval_no = F.call_function("div", elapsed * intervals, F.lit(range_micros)).cast(
        "int"
    )
    point = F.struct(ts, value)
    # Recover the min and max points from their sort keys; min_by would shuffle both point and key.
    min_key = F.min(F.struct(value, ts))
    max_key = F.min(struct_of(negated=-value, ts=ts))
    selected_points = F.array(
        F.min(point),
        F.max(point),
        struct_of(ts=min_key["ts"], value=min_key["value"]),
        struct_of(ts=max_key["ts"], value=-max_key["negated"]),
    ).alias("chosen")
    keys = ["tag", "interval_no"]
    in_range_df = points.filter((ts >= instant(start)) & (ts < instant(end)))
    binned_df = in_range_df.select("tag", interval_no.alias("interval_no"), ts, value)
    is_sparse = _is_sparse_interval(binned_df, keys)
    sparse_df = (
        binned_df.filter(is_sparse)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(selected_points)
    )
    dense_df = binned_df.filter(~is_sparse).groupBy(*keys).agg(selected_points)
    return sparse_df.union(dense_df).select(*keys, F.inline(F.array_distinct("chosen")))


def event_statistics() -> dict[str, Column]:
    """Return aggregates of ``value`` that weight every point equally, keyed by summary type."""
    return {
        "Count": F.count("value").cast("double"),
        "Total": F.sum("value"),
        "Average": F.avg("value"),
        "Minimum": F.min("value"),
        "Maximum": F.max("value"),
        "Range": F.max("value") - F.min("value"),
        "StdDev": F.stddev_samp("value"),
    }


def aggregate_by_period(
    points: DataFrame, width: timedelta, summary_type: str = "Average"
) -> DataFrame:
    """Compute one statistic and the ``point_count`` per tag and period, ignoring null values."""
    statistic = _select_statistics(event_statistics(), [summary_type])[summary_type]
    grouped = points.groupBy(
        "tag", floor_timestamp(F.col("ts"), width).alias("period_start")
    )
    return grouped.agg(F.count("value").alias("point_count"), statistic.alias("value"))


def event_weighted_summary(
    points: DataFrame, width: timedelta, summary_types: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per tag, non-empty period and summary type; see :func:`event_statistics`."""
    statistics = _select_statistics(event_statistics(), summary_types)
    return (
        points.groupBy("tag", floor_timestamp(F.col("ts"), width).alias("period_start"))
        .agg(*alias_columns(statistics))
        .unpivot(["tag", "period_start"], list(statistics), "summary_type", "value")
    )


def time_weighted_summary(
    points: DataFrame, width: timedelta, summary_types: Sequence[str] | None = None
) -> DataFrame:
    """Compute time-weighted Average, Total (value times days), Minimum, Maximum, Range and Count.

    Each value is forward-filled to the tag's next point, across period boundaries. Nothing is
    filled after the last point, and ``covered_seconds`` reports how much of a period has a value.

    Points are first pre-aggregated into segments within each period. Only the last value of each
    segment is then paired with the tag's next point and forward-filled.
    """
    area = F.sum("area")
    covered_micros = F.sum("held")
    available = {
        "Average": area / covered_micros,
        "Total": area / (DAY // MICROSECOND),
        "Minimum": F.min("min_value"),
        "Maximum": F.max("max_value"),
        "Range": F.max("max_value") - F.min("min_value"),
        "Count": F.sum("value_count").cast("double"),
    }
    statistics = _select_statistics(available, summary_types)
    segments = materialize(_aggregate_segments(points, width))

    period = F.col("period")
    next_ts = F.col("next.ts")
    exploded_df = _explode_periods(
        _with_next(segments), period, ceil_period_index(next_ts, width) - 1
    )
    duration_micros = micros_between(
        F.greatest("last_ts", period_start(period, width)),
        F.least(next_ts, period_start(period + 1, width)),
    )
    forward_filled_df = exploded_df.select(
        "tag",
        "period",
        (F.col("value") * duration_micros).alias("area"),
        duration_micros.alias("held"),
        F.col("value").alias("min_value"),
        F.col("value").alias("max_value"),
        F.isnotnull("value").cast("long").alias("value_count"),
    )
    segment_totals = segments.filter(F.isnotnull("held")).select(
        forward_filled_df.columns
    )
    id_cols = ["tag", "period_start", "covered_seconds"]
    return (
        forward_filled_df.union(segment_totals)
        .groupBy("tag", period_start(period, width).alias("period_start"))
        .agg(
            (covered_micros / 1e6).alias("covered_seconds"), *alias_columns(statistics)
        )
        .unpivot(id_cols, list(statistics), "summary_type", "value")
    )


def lookup_as_of(probes: DataFrame, points: DataFrame, probe_id: str) -> DataFrame:
    """As-of join probes ``(probe_id, tag, ts)`` to points using a union and a sort.

    Adds ``previous_ts`` and ``previous_value`` from the last point at or before the probe, and
    ``interpolated_value``, which is null outside the tag's time range.
    """
    # Points have a null probe ID, so they sort before probes with the same timestamp.
    combined_df = probes.unionByName(points, allowMissingColumns=True)
    point = F.when(F.isnull(probe_id), F.struct("ts", "value"))
    return (
        OrderedRows.of(combined_df, ["tag"], ["ts", probe_id])
        .with_neighbours(before={"previous": point}, after={"next": point})
        .rows.filter(F.isnotnull(probe_id))
        .select(
            *probes.columns,
            F.col("previous.ts").alias("previous_ts"),
            F.col("previous.value").alias("previous_value"),
            _interpolate_linear(F.col("previous"), F.col("next"), F.col("ts")).alias(
                "interpolated_value"
            ),
        )
    )


def summarize_spans(spans: DataFrame, points: DataFrame, span_id: str) -> DataFrame:
    """Compute the count, min, max and mean of the points in each ``(span_id, tag, start, end)``.

    Spans may overlap, and a null end is unbounded. A range join would pair every span of a tag with
    all of its points. Instead, the span boundaries split each tag's timeline into numbered segments.
    Points are aggregated once per segment and then per aligned block of 1, 2, 4, ... segments, as in
    a segment tree. Each span combines the O(log n) blocks that cover it.
    """
    is_boundary = F.isnotnull(span_id)
    is_valid = F.isnotnull("start") & F.coalesce(
        F.col("start") < F.col("end"), F.lit(True)
    )
    end_micros = F.coalesce(F.unix_micros("end"), F.lit(2**63 - 1))
    boundaries = spans.filter(is_valid).select(
        "tag",
        span_id,
        F.explode(F.array(F.unix_micros("start"), end_micros)).alias("at"),
    )
    combined_df = boundaries.unionByName(
        points.select("tag", F.unix_micros("ts").alias("at"), "value"),
        allowMissingColumns=True,
    ).withColumn("is_point", ~is_boundary)
    # Each segment contains one boundary and the points from there up to the next boundary.
    segments = materialize(
        OrderedRows.of(combined_df, ["tag"], ["at", "is_point", span_id])
        .with_running_total("piece", is_boundary.cast("int"))
        .rows.filter(F.col("piece") > 0)
        .groupBy("tag", "piece")
        .agg(
            F.max(span_id).alias(span_id),
            *_summary_aggregates(F.count("value"), "value", "value", "value"),
        )
    )
    merge_aggs = _summary_aggregates(
        F.sum("point_count"), "total", "min_value", "max_value"
    )
    blocks = (
        segments.filter(F.col("point_count") > 0)
        .withColumn("level", F.explode(_bit_levels(F.col("piece"))))
        .groupBy(
            "tag", "level", _shift_right(F.col("piece"), F.col("level")).alias("block")
        )
        .agg(*merge_aggs)
    )
    span_blocks = (
        segments.groupBy(span_id, "tag")
        .agg(F.min("piece").alias("first"), F.max("piece").alias("stop"))
        .select(
            span_id, "tag", F.inline(_covering_blocks(F.col("first"), F.col("stop")))
        )
    )
    return (
        span_blocks.join(materialize(blocks), ["tag", "level", "block"])
        .groupBy(span_id, "tag")
        .agg(*merge_aggs)
        .withColumn("avg_value", F.col("total") / F.col("point_count"))
        .drop("total")
    )


def _is_sparse_interval(points: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for points that are cheaper to shuffle without map-side aggregation.

    Partial aggregation increases shuffle size when a task has only one or two points of a plot
    interval. A sample the size of one task's input estimates whether that is true of most tasks.
    Hot intervals, larger than half a task's input, are always pre-aggregated; there are at most two
    of them per task.
    """
    num_tasks = estimate_shuffle_tasks(points)
    interval_hash = F.xxhash64(*keys)
    sample_df = points.filter(F.xxhash64("tag", "ts") % num_tasks == 0)
    counts_df = sample_df.groupBy(interval_hash.alias("interval")).count()
    sample_size, avg_count, max_count = counts_df.agg(
        F.sum("count"), F.avg("count"), F.max("count")
    ).first()
    if not sample_size or avg_count >= _CANDIDATES_WIDTH:
        return F.lit(False)
    threshold = max(sample_size / (2 * num_tasks), _CANDIDATES_WIDTH)
    hot_intervals = (
        counts_df.filter(F.col("count") > threshold).collect()
        if max_count > threshold
        else []
    )
    return ~interval_hash.isin([row.interval for row in hot_intervals])


def _with_next(points: DataFrame) -> DataFrame:
    ordered = OrderedRows.of(points, ["tag"], ["ts"])
    return ordered.with_neighbours(after={"next": F.struct("ts", "value")}).rows


def _aggregate_segments(points: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate points into one segment per tag and ``period``, or per chunk for hot keys.

    A segment starts at ``ts`` and ends with the point ``(last_ts, value)``. Its aggregates cover the
    duration between the two, ``held``, which is null for a single point.
    """
    keys = ["tag", "period"]
    ts = F.col("ts")
    value = F.col("value")
    ordered = OrderedRows.of(
        points.withColumn("period", period_index(ts, width)), keys, ["ts"]
    )
    # Grouping by a constant chunk column would add a second sort.
    segment_keys = [*keys, CHUNK] if ordered.has_hot_keys else keys
    next_ts = F.lead(ts).over(Window.partitionBy(*segment_keys).orderBy(ts))
    held_value = F.when(F.isnotnull("held"), value)
    last_point = F.max(F.struct(ts, value))
    return (
        ordered.chunked.withColumn("held", micros_between(ts, next_ts))
        .groupBy(*segment_keys)
        .agg(
            F.min(ts).alias("ts"),
            last_point["ts"].alias("last_ts"),
            last_point["value"].alias("value"),
            F.sum(value * F.col("held")).alias("area"),
            F.sum("held").alias("held"),
            F.min(held_value).alias("min_value"),
            F.max(held_value).alias("max_value"),
            F.count(held_value).alias("value_count"),
        )
        .drop(CHUNK)
    )


def _explode_periods(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """Explode each row into one row per ``period`` from ``first`` to ``last``, inclusive.

    A single bad timestamp can create a gap of years. Large gaps are split into chunks and
    repartitioned so that they are filled in parallel. Small gaps are not shuffled.
    """
    spans = rows.withColumns({"_first": first, "_last": last})
    chunk_size = F.lit(_PERIODS_PER_CHUNK)
    num_periods = F.col("_last") - F.col("_first") + 1
    chunks = (
        spans.filter(num_periods > chunk_size)
        .withColumn("_first", F.explode(F.sequence("_first", "_last", chunk_size)))
        .withColumn("_last", F.least(F.col("_first") + chunk_size - 1, "_last"))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism, "tag", "_first")
    )
    short_spans = spans.filter(num_periods.between(1, chunk_size))
    return short_spans.union(chunks).withColumn(
        "period", F.explode(F.sequence("_first", "_last"))
    )


def _interpolate_linear(before: Column, after: Column, at: Column) -> Column:
    """Interpolate between two points, using the first point's value if ``at`` is its timestamp."""
    fraction = micros_between(before["ts"], at) / micros_between(
        before["ts"], after["ts"]
    )
    return F.when(before["ts"] == at, before["value"]).otherwise(
        before["value"] + (after["value"] - before["value"]) * fraction
    )


def _select_statistics(
    available: Mapping[str, Column], names: Sequence[str] | None
) -> dict[str, Column]:
    if unknown := sorted(set(names or ()) - set(available)):
        raise ValueError(
            f"unknown summary types {unknown}; choose from {list(available)}"
        )
    return {name: available[name] for name in names or available}


def _summary_aggregates(
    count: Column, total: str, min_col: str, max_col: str
) -> list[Column]:
    return [
        count.alias("point_count"),
        F.sum(total).alias("total"),
        F.min(min_col).alias("min_value"),
        F.max(max_col).alias("max_value"),
    ]


def _bit_levels(number: Column) -> Column:
    """Return the bit positions from 0 through the highest set bit of a positive number."""
    return F.sequence(F.lit(0), F.length(F.bin(number)) - 1)


def _shift_right(number: Column, level: Column) -> Column:
    return F.call_function("shiftright", number, level)


def _covering_blocks(first: Column, stop: Column) -> Column:
    """Return the aligned blocks, at most two per level, that cover segments ``[first, stop)``."""

    def get_level_blocks(level: Column) -> Column:
        low = _shift_right(first - 1, level) + 1
        high = _shift_right(stop, level)
        return F.array(
            F.when((low < high) & (low % 2 == 1), struct_of(level=level, block=low)),
            F.when(
                (low < high) & (high % 2 == 1), struct_of(level=level, block=high - 1)
            ),
        )

    return F.array_compact(
        F.flatten(F.transform(_bit_levels(stop - first), get_level_blocks))
    )
