from pathlib import Path
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.operators.changes import DELETED
from millrace.operators.screening import reject_nulls
from millrace.sinks.rules import HistoryRule, SessionRule, Upsert
from millrace.sinks.store import REJECTS_TABLE, SMALL_PART_SETTING, Store
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    get_query_plan,
    collect_tuples,
    values,
)

UPSERT_LATEST = Upsert(["key"], ["version"])


def create_versions_df(*pairs):
    return create_df("key int, version int", pairs)


def merge(store, changes, rule=UPSERT_LATEST, **layout):
    with store.transaction() as transaction:
        transaction.merge("rows", changes, rule, **layout)


def reopen_store(store):
    return Store(store.spark, store.path)


def test_tables_and_progress_are_committed_atomically(store):
    with store.transaction() as transaction:
        transaction.append("log", create_versions_df((1, 1)))
        transaction.replace("current", create_versions_df((1, 1)))
        transaction.progress["cursor"] = 1
        assert reopen_store(store).tables == []
    assert (reopen_store(store).tables, reopen_store(store).progress) == (
        ["log", "current"],
        {"cursor": 1},
    )


def test_failed_write_rolls_back_transaction(store):
    merge(store, create_versions_df((1, 1)))
    with pytest.raises(SparkRuntimeException), store.transaction() as transaction:
        transaction.merge("rows", create_versions_df((1, 2)), UPSERT_LATEST)
        transaction.append(
            "log", create_versions_df((1, 2)).filter(F.raise_error("no space").isNull())
        )
        transaction.progress["cursor"] = 2
    for reader in (store, reopen_store(store)):
        assert (
            reader.tables,
            reader.progress,
            collect_tuples(reader.read("rows")),
        ) == (["rows"], {}, [(1, 1)])


def test_stale_writer_fails_on_commit_conflict(store):
    stale_store = reopen_store(store)
    merge(store, create_versions_df((1, 1)))
    with pytest.raises(FileExistsError):
        merge(stale_store, create_versions_df((2, 2)))
    assert collect_tuples(reopen_store(store).read("rows")) == [(1, 1)]


def test_reads_have_snapshot_isolation(store):
    merge(store, create_versions_df((1, 1)))
    snapshot_df = store.read("rows")
    merge(store, create_versions_df((1, 2)))
    assert (collect_tuples(snapshot_df), collect_tuples(store.read("rows"))) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_tombstone_is_hidden_and_blocks_older_upserts(store):
    merge(store, create_versions_df((1, 5), (2, 5)).withColumn(DELETED, F.lit(True)))
    merge(store, create_versions_df((1, 4), (2, 6)).withColumn(DELETED, F.lit(False)))
    assert collect_tuples(store.read("rows")) == [(2, 6)]


@pytest.mark.parametrize(
    "small_part_bytes", [2**30, 0], ids=["one part", "several parts"]
)
@pytest.mark.parametrize(
    "rule",
    [
        Upsert(["key"], ["session_start", DELETED, "id"]),
        HistoryRule(["key"], "session_start", ["id"], tracked=["event_count"]),
        SessionRule(["key"], gap_seconds=2),
    ],
    ids=lambda rule: type(rule).__name__,
)
def test_incremental_merge_matches_single_batch_merge(
    store, setting, rule, small_part_bytes
):
    setting(SMALL_PART_SETTING, small_part_bytes)
    rng = Random(2)
    starts = enumerate(rng.choices(range(40), k=600))
    rows = [
        (
            rng.randrange(60),
            row_id,
            at(s),
            at(s + 1),
            rng.randint(1, 2),
            row_id % 5 == 0,
        )
        for row_id, s in starts
    ]
    schema = f"""key int, id int, session_start timestamp, session_end timestamp,
        event_count bigint, {DELETED} boolean"""
    for batch in (rows[:560], rows[560:580], rows[580:]):
        merge(store, create_df(schema, batch), rule)
    assert (len(store.parts("rows")) > 1) == (small_part_bytes == 0)
    assert_same_rows(
        reopen_store(store).read("rows"),
        rule.visible(rule.combine(create_df(schema, rows))),
    )


def test_small_merges_do_not_rewrite_large_part_until_compaction(spark, store, setting):
    setting(SMALL_PART_SETTING, 10_000)
    merge(store, spark.range(50_000).selectExpr("int(id) AS key", "1 AS version"))
    (large_part,) = store.parts("rows")
    for version in (2, 3):
        merge(store, create_versions_df((7, version)))
    assert store.parts("rows")[:-1] == [large_part]

    store.compact("rows")
    assert len(store.parts("rows")) == 1
    assert collect_tuples(store.read("rows").groupBy("version").count()) == [
        (1, 49_999),
        (3, 1),
    ]
    assert len(store.obsolete_parts()) == 3
    assert Path(large_part).is_dir()


def test_small_appends_are_auto_compacted(store):
    for key in range(18):
        with store.transaction() as transaction:
            transaction.append("rows", create_versions_df((key, 1)))
    assert len(store.parts("rows")) == 2
    assert values(store.read("rows"), "key") == list(range(18))


def test_upsert_moves_key_between_split_tables(store):
    schema = "key int, version int, kind string"
    merge(
        store,
        create_df(schema, [(1, 1, "a"), (2, 1, "a"), (3, 1, None)]),
        split_by="kind",
    )
    merge(store, create_df(schema, [(1, 2, "b")]), split_by="kind")
    assert [values(store.read(name), "key") for name in ("rows/a", "rows/b")] == [
        [2],
        [1],
    ]
    assert values(store.read("rows"), "kind") == [None, "a", "b"]


def test_new_column_is_null_for_existing_rows(store):
    merge(store, create_versions_df((1, 1)))
    merge(store, create_versions_df((2, 1)).withColumn("note", F.lit("new")))
    assert collect_tuples(store.read("rows")) == [(1, 1, None), (2, 1, "new")]


def test_changing_column_type_or_merge_rule_raises(store):
    with store.transaction() as transaction:
        transaction.append("rows", create_versions_df((1, 1)))
    with pytest.raises(
        ValueError, match="stored as int"
    ), store.transaction() as transaction:
        transaction.append("rows", create_df("key string", [("1",)]))
    with pytest.raises(ValueError, match="other keys"):
        merge(store, create_versions_df((1, 1)))


def test_append_missing_uses_null_safe_key_matching(store):
    for batch_df in (
        create_versions_df((1, None), (2, 1)),
        create_versions_df((1, None), (2, 2)),
    ):
        with store.transaction() as transaction:
            transaction.append_missing("rows", batch_df, ["key", "version"])
    assert collect_tuples(store.read("rows")) == [(1, None), (2, 1), (2, 2)]


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
@pytest.mark.parametrize("rule", [UPSERT_LATEST, HistoryRule(["key"], "version", [])])
def test_unchanged_keys_are_neither_aggregated_nor_sorted(
    store, setting, rule, broadcast_bytes
):
    setting(SMALL_PART_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    merge(
        store, create_versions_df((None, 1), *((key, 1) for key in range(1000))), rule
    )
    merge(store, create_versions_df((None, 2), (7, 2)), rule)
    df = store.read("rows")
    assert collect_tuples(df.filter("version = 2"), "key") == [(None,), (7,)]
    assert df.count() == (1001 if rule is UPSERT_LATEST else 1003)

    # Extract the plan for the first branch of the union, down to the scan of the large part.
    passthrough_plan = (
        get_query_plan(df).partition("Union")[2].partition("Scan parquet")[0]
    )
    assert "HashJoin LeftAnti" in passthrough_plan
    assert not any(
        operator in passthrough_plan for operator in ("Sort", "Aggregate", "Window")
    )


def test_rejected_rows_are_quarantined_with_first_reason_and_counted(store):
    for batch_df in (
        create_versions_df((None, None), (1, 1)),
        create_versions_df(),
        create_versions_df((2, None)),
    ):
        with store.transaction() as transaction:
            valid_df = transaction.set_aside(reject_nulls(batch_df, ["key", "version"]))
            transaction.append("rows", valid_df)
    assert collect_tuples(store.read("rows")) == [(1, 1)]
    assert collect_tuples(store.read(REJECTS_TABLE)) == [
        (None, None, "no valid key"),
        (2, None, "no valid version"),
    ]
    assert store.progress["rejected"] == 2
