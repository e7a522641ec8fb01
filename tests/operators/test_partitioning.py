from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.instants import MINUTE
from millrace.operators import partitioning
from millrace.operators.partitioning import WindowPlan
from tests.helpers import at, create_df, collect_tuples


def test_window_plan_applies_lookback_and_truncates_last_window(spark):
    plan = WindowPlan.since(at(5), at(130), MINUTE, lookback=timedelta(seconds=5))
    assert plan.bounds() == [(at(0), at(60)), (at(60), at(120)), (at(120), at(130))]
    assert (
        collect_tuples(plan.windows(spark), "window_start", "window_end")
        == plan.bounds()
    )


@pytest.mark.parametrize("end", [0, -600])
def test_window_plan_is_empty_when_start_is_at_or_after_end(spark, end):
    assert WindowPlan.since(at(0), at(end), MINUTE).windows(spark).isEmpty()


def test_window_coverage_counts_each_row_in_one_window_or_as_out_of_range():
    cursors = [None, at(0), at(1e-6), at(60), at(60), at(130), at(131)]
    df = create_df("cursor timestamp", [(cursor,) for cursor in cursors])
    coverage_df = partitioning.window_coverage(
        df, WindowPlan.since(at(0), at(130), MINUTE), "cursor", key="cursor"
    )
    assert collect_tuples(coverage_df, "window_no", "row_count") == [
        (0, 3),
        (1, 3),
        (2, 0),
        (3, 1),
    ]


@pytest.mark.parametrize("count", [0, 3, 8, 103])
def test_balanced_slices_match_ntile(spark, chunking, count):
    df = spark.range(count)
    expected_df = df.withColumn("slice_no", F.ntile(4).over(Window.orderBy("id")) - 1)
    assert collect_tuples(
        partitioning.balanced_slices(df, ["id"], 4)
    ) == collect_tuples(expected_df)


def test_bin_load_deviates_from_mean_by_at_most_max_row_weight(chunking):
    weights = Random(3).choices([1, 1, 2, 5, 60], k=200)
    df = create_df("id int, weight bigint", enumerate(weights))
    loads = Counter()
    for _, weight, bin_no in collect_tuples(
        partitioning.assign_weighted_bins(df, ["id"], "weight", 8)
    ):
        loads[bin_no] += weight
    assert set(loads) == set(range(8))
    assert all(abs(load - sum(weights) / 8) <= 60 for load in loads.values())
