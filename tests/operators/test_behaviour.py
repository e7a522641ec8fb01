import pytest
from pyspark.sql import functions as F

from millrace.instants import MINUTE
from millrace.operators import audience, sessions
from millrace.operators.reports import ReportModel
from tests.helpers import at, create_df, collect_tuples


def sessionize_seconds(*seconds):
    events_df = create_df(
        "person int, time timestamp", [(1, at(second)) for second in seconds]
    )
    return sessions.sessionize(events_df, ["person"], "time", MINUTE)


def test_gap_equal_to_timeout_continues_session():
    assert collect_tuples(sessionize_seconds(0, 60, 120.000001, 121, 121)) == [
        (1, at(0), at(60), 2),
        (1, at(120.000001), at(121), 3),
    ]


def test_length_buckets_include_their_lower_bound_and_may_be_empty():
    histogram_df = sessions.length_histogram(
        sessionize_seconds(0, 60, 999), bounds=[10, 60]
    )
    assert dict(collect_tuples(histogram_df)) == {"0s-10s": 1, "10s-60s": 0, "60s+": 1}


def test_user_counts_as_new_in_every_segment_on_first_day():
    visits = [(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (2, 2, "c")]
    events_df = create_df("user int, day int, segment string", visits)
    counts_df = audience.active_users(events_df, "user", "day", ["segment"])
    assert collect_tuples(counts_df) == [(1, "a", 1, 1), (1, "b", 1, 1), (2, "c", 2, 1)]


def test_cohort_rules_accept_sql_or_columns_and_treat_null_as_false():
    events_df = create_df("user int, amount int", [(1, 5), (1, 6), (2, 20), (3, None)])
    rules = {"returning": "count(*) > 1", "spending": F.sum("amount") > 10}
    members_df = audience.cohort_members(events_df, "user", rules)
    assert collect_tuples(members_df) == [
        ("returning", 1),
        ("spending", 1),
        ("spending", 2),
    ]


class TestReport:
    def report(self, *request):
        df = create_df(
            "app int, place string, amount int", [(1, "a", 2), (1, "A", 3), (1, "b", 9)]
        )
        model = ReportModel(
            dimensions={"region": F.upper("place"), "is_large": F.col("amount") > 2},
            metrics={"rows": F.count("*"), "total": F.sum("amount")},
        )
        return collect_tuples(model.report(df, ["app"], *request))

    def test_filters_can_use_unselected_dimensions_and_metrics(self):
        assert self.report([], ["total"], [("is_large", "eq", "true")]) == [(1, 12)]
        assert self.report(["region"], ["total"], [], [("rows", "gt", "1")]) == [
            (1, "A", 5)
        ]

    @pytest.mark.parametrize(
        ("dimensions", "metrics"),
        [
            (["town"], ["rows"]),
            ([], ["mean"]),
            (["region"] * 10, ["rows"]),
            ([], ["rows"] * 11),
        ],
    )
    def test_rejects_unknown_names_and_oversized_requests(self, dimensions, metrics):
        with pytest.raises(ValueError):
            self.report(dimensions, metrics)
