from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.jobs.sensors import clustered_table_write
from millrace.sinks.clustering import cluster_rows, parse_column_list
from millrace.sinks.store import Store
from tests.helpers import at, create_df, landed, records, values


@pytest.mark.parametrize("given", [["a", "b"], ("a", "b"), ' ["a", "b"]', "a, b,"])
def test_parse_column_list_accepts_multiple_formats(given):
    assert parse_column_list(given) == ["a", "b"]


def test_parse_column_list_handles_single_name_and_empty_input():
    assert (parse_column_list("a"), parse_column_list(""), parse_column_list(None)) == (
        ["a"],
        [],
        [],
    )


def test_clustered_write_overwrites_with_sorted_non_overlapping_files(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        clustered_table_write(
            spark, str(odd_dir), str(tmp_path), cluster_by="tag_webid,ts"
        )
    (part,) = Store.of_job(spark, str(tmp_path), "clustered_table_write").parts(
        "readings"
    )
    keys_per_file = sorted(
        [(row["tag_webid"], row["ts"] is not None, row["ts"] or 0) for row in rows]
        for rows in (
            records(pq.ParquetFile(path).read())
            for path in Path(part).glob("*.parquet")
        )
    )
    assert sum(map(len, keys_per_file)) == len(landed(odd_dir, "sensor_values"))
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(keys_per_file))
    assert sum(keys[0][0] == "p1" for keys in keys_per_file) > 1


def test_timestamp_columns_have_parquet_statistics_for_data_skipping(store):
    with store.transaction() as transaction:
        transaction.replace(
            "rows", create_df("time timestamp", [(at(5),)]), cluster_by=["time"]
        )
    (path,) = Path(*store.parts("rows")).glob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).statistics.max == at(5)


def test_cluster_rows_distributes_duplicates_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 4000, id) AS key"
    )
    partition_sizes = (
        cluster_rows(df, "key", files=9).groupBy(F.spark_partition_id()).count()
    )
    assert sum(values(partition_sizes, "count")) == 9000
    assert max(values(partition_sizes, "count")) < 1700
