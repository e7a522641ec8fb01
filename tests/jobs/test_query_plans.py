"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest

from millrace.jobs.registry import parameters
from tests.expected import JOBS, SPECIFIED_JOBS
from tests.helpers import get_query_plan

READ_ONLY_JOBS = [
    job for job in SPECIFIED_JOBS if "warehouse" not in parameters(JOBS[job])
]


@pytest.fixture
def planned(spark, sample_dir, setting):
    """Return a function that gets a job's query plan with automatic broadcast joins disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda job: get_query_plan(JOBS[job](spark, str(sample_dir)))


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_plan_has_no_cartesian_product_broadcast_or_row_wise_python_udf(planned, job):
    assert not re.findall("CartesianProduct|Broadcast|BatchEvalPython", planned(job))


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        ("batch_cap_with_ties", "GreaterThan(updated_at"),
        ("filtered_sorted_page", "GreaterThanOrEqual(event_time"),
        ("keyset_pages", "LessThanOrEqual(server_upload_time"),
        ("point_type_catalog", "EqualTo(kind,point)"),
        ("sensor_plot", "LessThan(ts"),
        ("slice_by_ancestor", "GreaterThan(o_orderdate"),
        ("traffic_report", "LessThan(event_time"),
    ],
)
def test_predicates_are_pushed_down(planned, job, condition):
    assert condition in " ".join(re.findall("PushedFilters: .*", planned(job)))


@pytest.mark.parametrize(
    ("job", "wide_column"),
    [
        ("active_users_rolling_approx", "event_properties"),
        ("cursor_watermarks", "line_items"),
        ("messages_per_channel", "body"),
        ("order_line_items", "refunds"),
        ("traffic_report", "event_properties"),
    ],
)
def test_unused_columns_are_pruned(planned, job, wide_column):
    assert wide_column not in " ".join(re.findall("ReadSchema: .*", planned(job)))


def test_deduplication_and_top_n_reduce_rows_before_shuffle(planned):
    plan = planned("recent_messages")
    assert "partial_max_by" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)
