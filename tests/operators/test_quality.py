import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators import quality
from tests.helpers import create_df, records, collect_tuples


def test_counts_key_violations():
    rows = [(1, "a"), (1, "a"), (2, None), (2, None), (3, ""), (None, "a"), (None, "a")]
    counts_df = quality.count_key_violations(
        create_df("id int, cursor string", rows), ["id"], "cursor"
    )
    assert records(counts_df) == [
        {
            "row_count": 7,
            "null_key_rows": 2,
            "null_cursor_rows": 2,
            "distinct_keys": 3,
            "repeated_keys": 2,
            "tied_keys": 1,
        }
    ]


def test_rejects_missing_cursor_column():
    with pytest.raises(ValueError, match="no column modified"):
        quality.count_key_violations(create_df("id int", []), ["id"], "modified")


def test_profile_columns_supports_map_columns():
    df = create_df(
        "unused int, constant string, tags map<string, int>",
        [(None, "", {"a": 1}), (None, None, {"a": 2})],
    )
    profile_df = quality.profile_columns(df)
    assert collect_tuples(
        profile_df, "column_name", "filled_count", "never_populated", "is_varying"
    ) == [
        ("constant", 1, False, False),
        ("tags", 2, False, True),
        ("unused", 0, True, False),
    ]


def test_schema_drift_traverses_arrays_and_allows_one_level_of_map_keys():
    documents = [
        '{"items":[{"sku":"\\":{"},[{"gift":null},{"gift":1}]],"flags":{"any":{"deep":1}}}',
        '{"items":{"gift":2},"Items":1}',
        '["no object"]',
    ]
    schema = StructType.fromDDL(
        "items array<struct<sku: string>>, flags map<string, string>"
    )
    df = create_df("seen int, body string", enumerate(documents))
    assert collect_tuples(quality.detect_schema_drift(df, "body", schema, "seen")) == [
        ("Items", 1, 1, 1),
        ("flags.any.deep", 1, 0, 0),
        ("items.gift", 2, 0, 1),
    ]


def test_json_schema_diff_detects_type_changes_and_treats_null_as_missing():
    rows = [
        (False, '{"a":1,"b":1,"c":1.50,"d":null}'),
        (True, '{"a":"1","b":null,"c":2,"d":[]}'),
    ]
    df = create_df("is_new boolean, body string", rows)
    diff_df = quality.diff_json_schemas(df, [], "body", F.col("is_new"))
    assert collect_tuples(diff_df, "field", "change") == [
        ("a", "retyped"),
        ("b", "removed"),
        ("d", "added"),
    ]


def test_ignored_filter_is_flagged_only_when_all_records_are_stale():
    rows = [(1, 5, [5, 4]), (2, 5, [4, 6]), (3, 5, [None]), (4, 5, None)]
    responses_df = create_df("id int, since int, cursors array<int>", rows)
    flagged_df = quality.flag_ignored_filter(responses_df, F.col("cursors"), "since")
    assert collect_tuples(flagged_df.filter("filter_ignored"), "id") == [(1,)]
    with pytest.raises(SparkRuntimeException, match="ignored the since filter"):
        quality.flag_ignored_filter(
            responses_df, F.col("cursors"), "since", strict=True
        ).count()


def test_detects_schema_drift_in_deeply_nested_document():
    df = create_df("body string, seen int", [('{"a":' * 995 + "1" + "}" * 995, 1)])
    drift_df = quality.detect_schema_drift(
        df, "body", StructType.fromDDL("a string"), "seen"
    )
    assert collect_tuples(drift_df, "path", "row_count") == [
        (".".join("a" * n), 1) for n in range(2, 996)
    ]
