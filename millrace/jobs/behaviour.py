"""User, session, cohort and traffic jobs built on the product analytics export."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import instant, utc_day
from millrace.instants import DAY, to_utc
from millrace.operators import audience
from millrace.operators.paging import Filter
from millrace.operators.reports import ReportModel
from millrace.operators.sessions import (
    activity_spans,
    daily_session_metrics,
    length_histogram,
    sessionize,
)
from millrace.sinks.rules import SessionRule
from millrace.sinks.store import Store, Transaction
from millrace.sources.landing import stream_table
from millrace.sources.tables import read_table
from millrace.streaming.flows import run_available_now, deduplicate_against_stored
from millrace.workspace import materialize

SESSION_GAP_SECONDS = 1800
SESSION_LENGTH_BOUNDS = (60, 300, 600, 1800, 3600, 86_400)
COHORTS = {
    "buyers": "bool_or(event_type = 'purchase')",
    "power_users": "count(*) >= 50",
    "multi_platform": "min(platform) < max(platform)",
    "dormant": "max(event_time) < TIMESTAMP '2025-03-24T00:00:00Z'",
}


def active_users_daily(
    spark: SparkSession, source_dir: str, segment: str = "country"
) -> DataFrame:
    """Count active and new users per day and segment."""
    events = _filter_attributed_events(
        read_table(spark, source_dir, "app_events")
    ).withColumn("segment", F.coalesce(F.col(segment).cast("string"), F.lit("(none)")))
    return audience.active_users(events, "person_id", "day", ["segment"])


def active_users_rolling_approx(
    spark: SparkSession, source_dir: str, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact daily event counts and approximate rolling DAU, WAU and MAU per app."""
    events = _filter_attributed_events(read_table(spark, source_dir, "app_events"))
    distinct_events = events.select("uuid", "app", "day", "person_id").distinct()
    return audience.rolling_active_users(
        distinct_events, ["app"], "person_id", "day", window_days
    )


def user_sessions_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    gap_seconds: float = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Maintain a sessions table in which arbitrarily late events can extend or merge sessions.

    Spark's ``session_window`` requires a watermark and would drop such events.
    """
    store = Store.of_job(spark, warehouse, "user_sessions_stream")
    gap = timedelta(seconds=gap_seconds)

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        processed_events = store.read_if_present("counted_events")
        events = materialize(
            deduplicate_against_stored(
                batch, processed_events, "uuid", "server_upload_time"
            )
        )
        transaction.append(
            "counted_events", events.select("uuid", "server_upload_time")
        )
        spans = activity_spans(events, ["person_id"], "event_time", gap)
        transaction.merge("sessions", spans, SessionRule(["person_id"], gap_seconds))

    columns = ["uuid", "person_id", "event_time", "server_upload_time"]
    event_stream = stream_table(spark, source_dir, "app_events", store.path, columns)
    run_available_now(
        _filter_attributed_events(event_stream).select(*columns), store, write_batch
    )
    return store.read("sessions")


def session_metrics_daily(
    spark: SparkSession, source_dir: str, gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute average session length and sessions per user for each day."""
    return daily_session_metrics(
        _compute_session_bounds(spark, source_dir, gap_seconds), "person_id"
    )


def session_length_histogram(
    spark: SparkSession,
    source_dir: str,
    gap_seconds: float = SESSION_GAP_SECONDS,
    bounds: Sequence[int] = SESSION_LENGTH_BOUNDS,
) -> DataFrame:
    """Count sessions per length bucket."""
    return length_histogram(
        _compute_session_bounds(spark, source_dir, gap_seconds), bounds
    )


def cohort_members(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cohorts: Mapping[str, Column | str] = COHORTS,
) -> DataFrame:
    """Rebuild cohort membership. Each cohort is an aggregate predicate over a user's events."""
    store = Store.of_job(spark, warehouse, "cohort_members")
    events = _filter_attributed_events(
        read_table(spark, source_dir, "app_events")
    ).dropDuplicates(["uuid"])
    with store.transaction() as transaction:
        transaction.replace(
            "members", audience.cohort_members(events, "person_id", cohorts)
        )
    return store.read("members")


def traffic_report(
    spark: SparkSession,
    source_dir: str,
    dimensions: Sequence[str] = ("day", "country"),
    metrics: Sequence[str] = ("event_count", "active_users", "total_revenue"),
    dimension_filters: Sequence[Filter] = (("platform", "ne", "tv"),),
    metric_filters: Sequence[Filter] = (("event_count", "gte", "5"),),
    first_day: str = "2025-03-01",
    last_day: str = "2025-03-31",
) -> DataFrame:
    """Aggregate the given metrics by app and dimensions, filtering before and after aggregation."""
    event_time = F.col("event_time")
    events = (
        read_table(spark, source_dir, "app_events")
        .filter(
            (event_time >= instant(first_day))
            & (event_time < instant(to_utc(last_day) + DAY))
        )
        .dropDuplicates(["uuid"])
        .withColumnRenamed("app", "property_id")
    )
    return _traffic_model().report(
        events, ["property_id"], dimensions, metrics, dimension_filters, metric_filters
    )


def _traffic_model() -> ReportModel:
    dimension_columns = (
        "country",
        "platform",
        "event_type",
        "dma",
        "library",
        "paying",
    )
    finite_revenue = F.when(F.abs("revenue") < float("inf"), F.col("revenue"))
    return ReportModel(
        dimensions={
            "day": utc_day(F.col("event_time")),
            **{
                name: F.coalesce(F.col(name).cast("string"), F.lit("(not set)"))
                for name in dimension_columns
            },
        },
        metrics={
            "event_count": F.count("*"),
            "active_users": F.count_distinct("person_id"),
            "signed_in_users": F.count_distinct("user_id"),
            "total_revenue": F.coalesce(F.sum(finite_revenue), F.lit(0.0)),
            "average_revenue": F.avg(finite_revenue),
        },
    )


def _filter_attributed_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ``person_id`` or ``event_time`` and add a UTC ``day`` column."""
    attributed_events = events.filter(
        F.isnotnull("person_id") & F.isnotnull("event_time")
    )
    return attributed_events.withColumn("day", utc_day(F.col("event_time")))


def _compute_session_bounds(
    spark: SparkSession, source_dir: str, gap_seconds: float
) -> DataFrame:
    """Compute session start and end times. Duplicates cannot affect them, so skip deduplication."""
    events = _filter_attributed_events(read_table(spark, source_dir, "app_events"))
    gap = timedelta(seconds=gap_seconds)
    return sessionize(events, ["person_id"], "event_time", gap).drop("event_count")
