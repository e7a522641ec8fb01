"""User activity metrics: daily active users, rolling active users and cohort membership."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# 2^14 registers per sketch: at most 16 KiB, and a standard error below one percent.
_SKETCH_BITS = 14


def active_users(
    events: DataFrame, user_col: str, date_col: str, segment_cols: Sequence[str]
) -> DataFrame:
    """Count distinct active users and new users per day and segment.

    A user is new on their first active day across all segments. Events are deduplicated first, so
    even the most active user contributes only one row per day and segment.
    """
    visits = events.select(user_col, date_col, *segment_cols).distinct()
    is_new = F.col(date_col) == F.min(date_col).over(Window.partitionBy(user_col))
    return (
        visits.withColumn("_is_new", is_new)
        .groupBy(date_col, *segment_cols)
        .agg(
            F.count("*").alias("active_users"), F.count_if("_is_new").alias("new_users")
        )
    )


def rolling_active_users(
    events: DataFrame,
    keys: Sequence[str],
    user_col: str,
    date_col: str,
    window_days: Sequence[int],
) -> DataFrame:
    """Compute daily ``event_count`` and approximate trailing n-day user counts (``users_<n>d``).

    Events are scanned once to build daily HyperLogLog sketches, which are merged for each window.
    """
    daily_df = events.groupBy(*keys, date_col).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(user_col, _SKETCH_BITS).alias("_sketch"),
    )
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    estimates = {
        f"users_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("_sketch").over(date_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_df.withColumns(estimates).drop("_sketch")


def cohort_members(
    events: DataFrame, user_col: str, rules: Mapping[str, Column | str]
) -> DataFrame:
    """Return one row per ``cohort_id`` and matching user.

    Each rule is a predicate on aggregates of a user's events, given as a Column or SQL expression.
    All rules are evaluated in a single aggregation.
    """
    cohort_exprs = [
        F.when(F.expr(rule) if isinstance(rule, str) else rule, cohort_id)
        for cohort_id, rule in rules.items()
    ]
    cohorts = events.groupBy(user_col).agg(F.array(*cohort_exprs).alias("_cohorts"))
    return cohorts.select(F.explode("_cohorts").alias("cohort_id"), user_col).dropna(
        subset="cohort_id"
    )
