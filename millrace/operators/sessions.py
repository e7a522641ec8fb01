"""Sessionization based on an inactivity gap.

Events in the same gap-sized time bucket always belong to the same session, so they are
pre-aggregated per bucket before sorting. Even the most active user produces at most one row per
bucket, which bounds the sort size by the time range rather than the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import (
    micros_between,
    period_index,
    seconds_between,
    utc_day,
)
from millrace.instants import MICROSECOND


def activity_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into one partial session per key and period for :func:`merge_spans`."""
    return (
        events.groupBy(*keys, period_index(F.col(time_col), gap).alias("_period"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            F.count("*").alias("event_count"),
        )
        .drop("_period")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = micros_between(previous_end, F.col("session_start"))
    return (
        spans.withColumn("_starts_session", idle_micros > gap // MICROSECOND)
        .withColumn("_session", F.count_if("_starts_session").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("_session")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session. Inactivity of exactly ``gap`` does not start a new session."""
    return merge_spans(activity_spans(events, keys, time_col, gap), keys, gap)


def daily_session_metrics(sessions: DataFrame, user_col: str) -> DataFrame:
    """Compute session and user counts, average length and sessions per user by UTC start date."""
    start = F.col("session_start")
    daily_df = sessions.groupBy(utc_day(start).alias("day")).agg(
        F.count("*").alias("session_count"),
        F.count_distinct(user_col).alias("user_count"),
        F.avg(seconds_between(start, F.col("session_end"))).alias("avg_length_seconds"),
    )
    return daily_df.withColumn(
        "sessions_per_user", F.try_divide("session_count", "user_count")
    )


def length_histogram(sessions: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count sessions per length bucket, including empty ones. ``bounds`` are ascending seconds."""
    labels = [f"{low}s-{high}s" for low, high in zip((0, *bounds), bounds)] + [
        f"{bounds[-1]}s+"
    ]
    length = seconds_between(F.col("session_start"), F.col("session_end"))
    bucket = F.coalesce(
        *(F.when(length < high, label) for high, label in zip(bounds, labels)),
        F.lit(labels[-1]),
    )
    all_buckets = sessions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(labels)).alias("bucket"), F.lit(0).alias("session_count")
    )
    return (
        all_buckets.union(sessions.select(bucket, F.lit(1)))
        .groupBy("bucket")
        .agg(F.sum("session_count").alias("session_count"))
    )
