import re
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.instants import DAY, MICROSECOND, MINUTE
from millrace.operators import timeseries
from millrace.operators.ordered import ROWS_PER_CHUNK_SETTING
from millrace.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    get_query_plan,
    collect_tuples,
    values,
)

POINT_SCHEMA = "tag string, ts timestamp, value double"
SECONDS = sorted([60, *Random(5).sample(range(61, 900), 120), 4000])
VALUES = Random(6).choices([-2.5, 0.0, 1.0, 7.25, 100.0], k=len(SECONDS))


@pytest.fixture(scope="module")
def points():
    """Return an irregularly sampled time series for one tag, with a long gap."""
    return create_df(
        POINT_SCHEMA,
        [("t", at(second), value) for second, value in zip(SECONDS, VALUES)],
    )


def interpolate_expected_value(second: float) -> float | None:
    in_range = SECONDS[0] <= second <= SECONDS[-1]
    return float(np.interp(second, SECONDS, VALUES)) if in_range else None


def test_invalid_latest_revision_sets_value_to_null():
    readings = [
        (0, 1, 5.0, None),
        (0, 2, 6.0, False),
        (1, 3, np.nan, True),
        (2, 4, 7.0, None),
    ]
    df = create_df(
        "tag string, ts timestamp, revision int, value double, good boolean",
        [("t", at(second), *rest) for second, *rest in readings],
    )
    latest_df = timeseries.get_latest_revisions(df, "revision")
    assert collect_tuples(latest_df, "ts", "value") == [
        (at(0), None),
        (at(1), None),
        (at(2), 7.0),
    ]


def test_interpolation_fills_gaps_and_does_not_extrapolate(chunking, points):
    grid = (
        {"tag": "t", "ts": at(s), "value": interpolate_expected_value(s)}
        for s in range(60, 4000, 60)
    )
    assert_same_rows(timeseries.interpolate(points, MINUTE), grid)


def test_interpolation_fills_every_period_of_long_gap():
    endpoints = create_df(
        POINT_SCHEMA, [("t", at(0), 0.0), ("t", at(25_000), 25_000.0)]
    )
    grid = collect_tuples(
        timeseries.interpolate(endpoints, timedelta(seconds=1)), "ts", "value"
    )
    assert [round(value) for _, value in grid] == list(range(25_001))


def test_time_weighted_totals_sum_to_step_function_integral(chunking, points):
    summary = timeseries.time_weighted_summary(points, MINUTE, ["Total"])
    totals, covered_seconds = zip(*collect_tuples(summary, "value", "covered_seconds"))
    assert sum(totals) * 86_400 == pytest.approx(np.diff(SECONDS) @ VALUES[:-1])
    assert sum(covered_seconds) == SECONDS[-1] - SECONDS[0]


def test_time_weighted_summary_counts_value_in_every_period_it_spans():
    df = create_df(
        POINT_SCHEMA, [("t", at(30), 1.0), ("t", at(90), 5.0), ("t", at(120), 99.0)]
    )
    summary = timeseries.time_weighted_summary(df, MINUTE, ["Count", "Range"])
    assert collect_tuples(summary, "period_start", "summary_type", "value") == [
        (at(0), "Count", 1),
        (at(0), "Range", 0),
        (at(60), "Count", 2),
        (at(60), "Range", 4),
    ]


def test_only_one_value_per_period_is_carried_across_boundaries(points, monkeypatch):
    row_counts = []
    original_with_next = timeseries._with_next

    def spy_with_next(df):
        row_counts.append(df.count())
        return original_with_next(df)

    monkeypatch.setattr(timeseries, "_with_next", spy_with_next)
    timeseries.time_weighted_summary(points, MINUTE)
    assert row_counts == [len({second // 60 for second in SECONDS})]


def test_segment_aggregation_shuffles_and_sorts_once(points):
    operators = re.findall(
        r"(?m)^\(\d+\) (\w+)",
        get_query_plan(timeseries._aggregate_segments(points, MINUTE)),
    )
    assert [
        operators.count(operator) for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 1]


def test_dense_period_is_aggregated_in_chunks(points, setting):
    setting(ROWS_PER_CHUNK_SETTING, 4)
    assert timeseries._aggregate_segments(points, DAY).count() > 10
    area = np.diff(SECONDS) @ VALUES[:-1]
    segment_values = VALUES[:-1]
    summary = timeseries.time_weighted_summary(points, DAY)
    assert dict(collect_tuples(summary, "summary_type", "value")) == {
        "Average": pytest.approx(area / (SECONDS[-1] - SECONDS[0])),
        "Total": pytest.approx(area / 86_400),
        "Minimum": min(segment_values),
        "Maximum": max(segment_values),
        "Range": max(segment_values) - min(segment_values),
        "Count": len(segment_values),
    }


def test_time_weighted_summary_handles_nulls_single_points_and_boundaries(chunking):
    rows = [
        (None, at(30), 2.0),
        (None, at(60), 4.0),
        (None, at(180), 9.0),
        ("lone", at(5), 1.0),
    ]
    rows += [
        ("t", None, 7.0),
        ("t", at(0), None),
        ("t", at(70), 3.0),
        ("t", at(80), 8.0),
    ]
    summary = timeseries.time_weighted_summary(
        create_df(POINT_SCHEMA, rows), MINUTE, ["Average", "Count"]
    )
    assert collect_tuples(summary) == [
        (None, at(0), 30, "Average", 2),
        (None, at(0), 30, "Count", 1),
        (None, at(60), 60, "Average", 4),
        (None, at(60), 60, "Count", 1),
        (None, at(120), 60, "Average", 4),
        (None, at(120), 60, "Count", 1),
        ("t", at(0), 60, "Average", None),
        ("t", at(0), 60, "Count", 0),
        ("t", at(60), 20, "Average", 1.5),
        ("t", at(60), 20, "Count", 1),
    ]
    assert timeseries.time_weighted_summary(
        create_df(POINT_SCHEMA, []), MINUTE
    ).isEmpty()


def test_time_weighted_summary_forward_fills_long_gap():
    df = create_df(
        POINT_SCHEMA,
        [("t", at(0.25), 1.0), ("t", at(0.5), 2.0), ("t", at(25_000), 3.0)],
    )
    summary = timeseries.time_weighted_summary(df, timedelta(seconds=1), ["Minimum"])
    assert collect_tuples(summary, "covered_seconds", "value") == [
        (0.75, 1),
        *[(1, 2)] * 24_999,
    ]


def test_unknown_summary_type_raises(points):
    with pytest.raises(ValueError, match="Median"):
        timeseries.event_weighted_summary(points, MINUTE, ["Median"])


def test_as_of_lookup_before_at_between_and_after_points(chunking, points):
    lookup_seconds = [0, *SECONDS[:3], SECONDS[2], *range(100, 1000, 37), 4000, 4001]
    lookup_rows = [
        (lookup_id, "t", at(second)) for lookup_id, second in enumerate(lookup_seconds)
    ]
    lookups_df = create_df("id int, tag string, ts timestamp", lookup_rows)

    def build_expected_row(lookup_id, second):
        prior_values = [
            value for time, value in zip(SECONDS, VALUES) if time <= second
        ] or [None]
        return {
            "id": lookup_id,
            "previous_value": prior_values[-1],
            "interpolated_value": interpolate_expected_value(second),
        }

    result_df = timeseries.lookup_as_of(lookups_df, points, "id").drop(
        "tag", "ts", "previous_ts"
    )
    assert_same_rows(
        result_df, (build_expected_row(*lookup) for lookup in enumerate(lookup_seconds))
    )


def test_overlapping_spans_are_summarized_independently(chunking, points):
    rng = Random(7)
    boundaries = [0, *SECONDS[::3], 5000]
    spans = [
        (n, rng.choice(boundaries), rng.choice([None, *boundaries])) for n in range(120)
    ]
    spans_df = create_df(
        "id int, tag string, start timestamp, end timestamp",
        [
            (n, "t", at(start), None if end is None else at(end))
            for n, start, end in spans
        ],
    )
    expected = []
    for span_id, start, end in spans:
        span_values = [
            v
            for s, v in zip(SECONDS, VALUES)
            if start <= s and (end is None or s < end)
        ]
        if span_values:
            mean = pytest.approx(np.mean(span_values))
            expected.append(
                (
                    span_id,
                    "t",
                    len(span_values),
                    min(span_values),
                    max(span_values),
                    mean,
                )
            )
    assert (
        collect_tuples(timeseries.summarize_spans(spans_df, points, "id")) == expected
    )


def test_downsampling_keeps_endpoints_and_earliest_extrema():
    readings = [3.0, 9.0, 9.0, 1.0, 1.0, 4.0, 0.0]
    df = create_df(
        POINT_SCHEMA,
        [("t", at(second), value) for second, value in enumerate(readings)],
    )
    downsampled_df = timeseries.downsample_for_plot(df, at(0), at(6), intervals=1)
    assert collect_tuples(downsampled_df, "ts") == [
        (at(second),) for second in (0, 1, 3, 5)
    ]


def test_downsampling_uses_one_aggregate_per_candidate(points):
    plan = get_query_plan(
        timeseries.downsample_for_plot(points, at(0), at(900), intervals=3)
    )
    assert re.findall(r"partial_(\w+)\(", plan) == ["min", "max", "min", "min"]


def test_downsampling_handles_nulls_duplicates_and_signed_zeros():
    signed_zero_rows = [
        (None, at(second), value)
        for second, value in enumerate([-1, -0.0, 0.0, -2, -1.5])
    ]
    edge_case_rows = [
        ("t", None, 9.0),
        ("t", at(0), 1.0),
        ("t", at(1), None),
        *[("t", at(2), 3.0)] * 2,
    ]
    actual = collect_tuples(
        timeseries.downsample_for_plot(
            create_df(POINT_SCHEMA, signed_zero_rows + edge_case_rows),
            at(0),
            at(6),
            intervals=1,
        )
    )
    assert [(tag, ts, repr(value)) for tag, _, ts, value in actual] == [
        (None, at(0), "-1.0"),
        (None, at(1), "-0.0"),
        (None, at(3), "-2.0"),
        (None, at(4), "-1.5"),
        ("t", at(0), "1.0"),
        ("t", at(1), "None"),
        ("t", at(2), "3.0"),
    ]
    assert timeseries.downsample_for_plot(
        create_df(POINT_SCHEMA, []), at(0), at(6), intervals=1
    ).isEmpty()


@pytest.mark.parametrize(
    ("burst", "shuffles"),
    [
        (0, ["REPARTITION_BY_COL"]),
        (600, ["REPARTITION_BY_COL", "ENSURE_REQUIREMENTS"]),
        (20_000, ["ENSURE_REQUIREMENTS"]),
    ],
)
def test_downsampling_aggregates_before_shuffle_only_where_it_reduces_rows(
    burst, shuffles
):
    sparse_rows = [
        (tag, at(second), second % 7 or None)
        for tag in (None, "t")
        for second in range(600)
    ]
    dense_rows = [("u", at(i / burst), float(i)) for i in range(burst)]
    edge_case_rows = [sparse_rows[0], ("t", None, 1.0), ("t", at(10**10), 1.0)]
    df = materialize(create_df(POINT_SCHEMA, sparse_rows + dense_rows + edge_case_rows))
    downsampled_df = timeseries.downsample_for_plot(df, at(0), at(600), intervals=300)
    assert (
        collect_tuples(downsampled_df, "tag", "ts", "value")
        == sparse_rows + dense_rows[:1] + dense_rows[-1:]
    )
    assert (
        re.findall(r"hashpartitioning\(.*\), (\w+)", get_query_plan(downsampled_df))
        == shuffles
    )


@pytest.mark.parametrize(
    ("seconds", "in_decimals"), [(9 * 10**6, False), (10**7, True)]
)
def test_interval_numbering_uses_decimals_only_if_longs_could_overflow(
    seconds, in_decimals
):
    timestamps = [
        at(0),
        at(seconds / 2) - MICROSECOND,
        at(seconds / 2),
        at(seconds) - MICROSECOND,
    ]
    df = materialize(
        create_df(POINT_SCHEMA, [("t", ts, 1.0) for ts in [*timestamps, at(10**10)]])
    )
    downsampled_df = timeseries.downsample_for_plot(
        df, at(0), at(seconds), intervals=10**6
    )
    assert values(downsampled_df, "interval_no") == [0, 499_999, 500_000, 999_999]
    assert ("decimal" in get_query_plan(downsampled_df)) == in_decimals


def test_interpolation_distributes_ten_year_gap_across_partitions():
    minutes = 3653 * 24 * 60
    endpoints = create_df(
        POINT_SCHEMA, [("t", at(0), 0.0), ("t", at(60 * minutes), 1.0)]
    )
    interpolated_df = timeseries.interpolate(endpoints, MINUTE)
    partition_sizes = values(
        interpolated_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == minutes + 1
    assert (
        max(partition_sizes)
        < 2 * minutes / endpoints.sparkSession.sparkContext.defaultParallelism
    )
