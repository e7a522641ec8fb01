from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators.ordered import (
    CHUNK,
    ROWS_PER_CHUNK_SETTING,
    OrderedRows,
    top_n_per_key,
)
from tests.helpers import assert_same_rows, create_df, collect_tuples


@pytest.fixture(scope="module")
def rows():
    """Return a DataFrame with a hot key, a null key, rare keys and long runs of nulls in `mark`."""
    random = Random(1)
    keys = ["hot"] * 12 + [None] * 4 + ["a", "b", ""]
    data = [
        (
            random.choice(keys),
            position or None,
            random.choice([None] * 9 + [position]),
            position % 7,
        )
        for position in random.sample(range(400), 400)
    ]
    return create_df("key string, place int, mark int, weight int", data)


@pytest.mark.parametrize("keys", [["key"], []])
def test_neighbours_match_native_window_functions(chunking, rows, keys):
    window = Window.partitionBy(*keys).orderBy("place")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_cols = {
        "last": F.last("mark", True).over(preceding),
        "next": F.first("mark", True).over(following),
    }
    result = OrderedRows.of(rows, keys, ["place"]).with_neighbours(
        before={"last": F.col("mark")}, after={"next": F.col("mark")}
    )
    assert_same_rows(result.rows, rows.withColumns(expected_cols))


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_native_window_functions(chunking, rows, keys):
    window = Window.partitionBy(*keys)
    weight_sum = F.sum("weight")
    expected_cols = {
        "so_far": weight_sum.over(window.orderBy("place")),
        "total": weight_sum.over(window),
    }
    ordered = OrderedRows.of(rows, keys, ["place"])
    result = ordered.with_running_total("so_far", F.col("weight"), total="total")
    assert_same_rows(result.rows, rows.withColumns(expected_cols))


def test_skewed_key_is_split_into_small_chunks(spark, setting):
    setting(ROWS_PER_CHUNK_SETTING, 500)
    skewed_df = spark.range(300_000).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id div 30)")
    )
    chunk_sizes_df = (
        OrderedRows.of(skewed_df, ["key"], ["id"]).chunked.groupBy("key", CHUNK).count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 5_000
    assert chunk_sizes_df.filter(f"key >= 0 AND {CHUNK} > 0").isEmpty()


@pytest.mark.parametrize("threshold", [1000, 1], ids=["limited by Spark", "salted"])
def test_top_n_per_key_matches_row_number_filter(setting, rows, threshold):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("place")))
    expected_df = rows.withColumn("rank", rank).filter("rank <= 3")
    assert collect_tuples(
        top_n_per_key(rows, ["key"], [F.desc("place")], 3, "rank")
    ) == collect_tuples(expected_df)


def test_chunk_count_is_bounded_regardless_of_sample_size(spark, setting):
    setting(ROWS_PER_CHUNK_SETTING, 1)
    ordered = OrderedRows.of(spark.range(100_000), [], ["id"])
    assert ordered.chunked.agg(F.max(CHUNK)).first()[0] == 65_536
    assert (
        ordered.with_row_number("place").rows.filter("place = id + 1").count()
        == 100_000
    )
