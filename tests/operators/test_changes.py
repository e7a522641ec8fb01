from pyspark.sql import functions as F

from millrace.functions.values import row_hash
from millrace.operators import changes
from millrace.operators.snapshots import build_change_feed, diff_snapshots
from tests.helpers import create_df, collect_tuples, values


def test_latest_and_earliest_per_key_return_whole_row_including_nulls():
    df = create_df(
        "key int, at int, text string", [(1, None, "a"), (1, 2, None), (1, 1, "b")]
    )
    assert collect_tuples(changes.latest_per_key(df, ["key"], ["at"])) == [(1, 2, None)]
    assert collect_tuples(changes.earliest_per_key(df, ["key"], ["at"])) == [
        (1, None, "a")
    ]


def test_soft_delete_is_sequenced_by_deletion_time_when_present():
    rows = [(False, 9, 1), (True, 5, 2), (True, None, 3)]
    df = create_df("gone boolean, gone_at int, at int", rows)
    upserts_df, deletes_df = changes.split_upserts_and_deletes(
        df, "gone", "gone_at", "at"
    )
    assert (values(upserts_df, "at"), values(deletes_df, "at")) == ([1], [3, 5])


def test_scd2_delete_closes_version_and_unchanged_restore_opens_new_version(chunking):
    states = [(1, "new"), (2, "new"), (3, "won"), (4, "lost"), (6, "won"), (7, None)]
    upserts_df = create_df("at int, stage string", states).withColumn("key", F.lit(1))
    feed_df = changes.union_upserts_and_deletes(
        upserts_df, create_df("key int, at int", [(1, 0), (1, 4), (1, 5)])
    )
    history_df = changes.build_scd2_versions(
        changes.link_scd2_changes(feed_df, ["key"], "at", [], ["stage"])
    )
    assert collect_tuples(
        history_df, "valid_from", "valid_to", "ended_by_delete", "is_current", "stage"
    ) == [
        (1, 3, False, False, "new"),
        (3, 4, True, False, "won"),
        (6, 7, False, False, "won"),
        (7, None, False, True, None),
    ]


def test_deduplication_and_row_hash_ignore_map_key_order():
    maps = [{"a": "1", "b": None}, {"b": None, "a": "1"}, {"a": "1"}, {}, None, None]
    df = create_df("tags map<string, string>", [(tags,) for tags in maps])
    assert changes.deduplicate_rows(df).count() == 4
    assert df.select(row_hash(df)).distinct().count() == 4


def test_row_hash_distinguishes_columns_but_ignores_column_order():
    df = create_df("a string, b string", [("x", None), (None, "x"), ("x", "")])
    hashes = [
        collect_tuples(input_df.select(row_hash(input_df)))
        for input_df in (df, df.select("b", "a"))
    ]
    assert hashes[0] == hashes[1]
    assert len(set(hashes[0])) == 3


def test_diff_snapshots_uses_exact_null_safe_comparison():
    schema = "key int, name string, roles array<string>"
    old_df = create_df(
        schema, [(1, "a", ["x", "y"]), (2, None, None), (2, None, None), (3, "", [])]
    )
    new_df = create_df(schema, [(1, "A", ["y", "x"]), (2, None, None), (4, None, None)])
    diff_df = diff_snapshots(old_df, new_df, ["key"], ["roles", "name"])
    assert collect_tuples(diff_df, "key", "change_type", "changed_columns") == [
        (1, "update", ["name", "roles"]),
        (3, "delete", []),
        (4, "insert", []),
    ]


def test_change_feed_reinserts_key_that_reappears_unchanged():
    rows = [(day, "stays", 0) for day in (1, 2, 5)] + [
        (1, "returns", 0),
        (5, "returns", 0),
    ]
    feed_df = build_change_feed(
        create_df("day int, key string, size int", rows), ["key"], "day", ["size"]
    )
    assert collect_tuples(feed_df, "key", "day", "change_type") == [
        ("returns", 1, "insert"),
        ("returns", 2, "delete"),
        ("returns", 5, "insert"),
        ("stays", 1, "insert"),
    ]
