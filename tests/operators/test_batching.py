from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace.operators import batching
from tests.helpers import at, create_df, collect_tuples, values
from tests.models.tables import simulate_window_reads


def create_cursors_df(**cursors_by_source):
    return create_df(
        "source string, cursor int",
        [(k, c) for k, cursors in cursors_by_source.items() for c in cursors],
    )


def test_limit_with_ties_includes_ties_at_boundary():
    df = create_cursors_df(tied=[1, 2, 2, 2, 3, None], short=[5])
    assert collect_tuples(batching.limit_with_ties(df, ["source"], "cursor", 2)) == [
        ("short", 5, 5),
        ("tied", 1, 2),
        *[("tied", 2, 2)] * 3,
    ]


def test_capped_batches_cover_all_rows_exactly_once():
    cursors = [1, 1, 1, 1, 2, 3, 4, 4, 5]
    df = create_cursors_df(only=cursors)
    delivered = []
    while batch := collect_tuples(
        batching.limit_with_ties(df, ["source"], "cursor", 3)
    ):
        delivered += [cursor for _, cursor, _ in batch]
        df = df.filter(F.col("cursor") > batch[0][2])
    assert delivered == cursors


def test_limit_to_complete_groups_drops_last_group_unless_it_is_the_only_one():
    df = create_cursors_df(
        capped=[1, 2, 2, 2], short=[1, 2], lone=[7, 7, 7], stuck=[7, 7, 7, 8]
    )
    batch = batching.limit_to_complete_groups(df, ["source"], "cursor", 3)
    assert collect_tuples(batch.rows, "source", "cursor") == [
        ("capped", 1),
        *[("lone", 7)] * 3,
        ("short", 1),
    ]
    assert collect_tuples(batch.watermarks) == [
        ("capped", 1),
        ("lone", 7),
        ("short", 1),
    ]
    assert values(batch.stuck, "source") == ["stuck"]


@pytest.mark.parametrize("cap", [1, 5, 40])
def test_windows_are_packed_greedily(chunking, cap):
    random = Random(cap)
    sizes = [random.choice([0, 1, 1, 2, 3, 11]) for _ in range(150)]
    rows = [
        (None, at(second)) for second, size in enumerate(sizes) for _ in range(size)
    ]
    expected = [0]
    for size in filter(None, sizes):
        expected += [0] if expected[-1] >= cap else []
        expected[-1] += size
    batches_df = batching.compact_windows(
        create_df("app string, cursor timestamp", rows),
        ["app"],
        "cursor",
        timedelta(seconds=1),
        cap,
    )
    assert collect_tuples(batches_df, "batch_no", "row_count") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("cap", [1, 4, 30])
def test_planned_reads_match_sequential_reader(chunking, cap):
    random = Random(cap)
    windows = {
        "spread": [
            at(second) for second in range(1, 120) for _ in range(random.randint(1, 2))
        ],
        "tie at the start": [at(0)] * cap + [at(1)],
        "tie in the middle": [*map(at, range(80)), *[at(50)] * cap],
        "exactly full": [at(second) for second in range(1, cap + 1)],
        "full at the start": [at(0)] * cap,
    }
    rows = [
        (name, at(0), cursor) for name, cursors in windows.items() for cursor in cursors
    ]
    reads_df = batching.plan_capped_reads(
        create_df("name string, start timestamp, at timestamp", rows),
        ["name"],
        "start",
        "at",
        cap,
    )
    assert collect_tuples(reads_df.drop("start")) == [
        (name, read_no, *read)
        for name in sorted(windows)
        for read_no, read in enumerate(
            simulate_window_reads(windows[name], at(0), cap), 1
        )
    ]
