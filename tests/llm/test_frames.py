from random import Random

from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.frames import bounded_sample, group_size_agg, salted_join, sift
from tests.helpers import create_df, collect_tuples, values


def test_salted_join_spreads_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.shuffle.partitions", 16)
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(30_000).withColumn("key", skewed_key)
    groups_df = df.groupBy("key").agg(F.min("id").alias("least"), group_size_agg())
    joined_df = salted_join(df, groups_df, ["key"], ["id"])
    assert collect_tuples(joined_df, "id", "least") == [
        (n, n if n % 3 else 0) for n in range(30_000)
    ]
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 4500
    )


def test_sift_splits_rows_without_false_negatives(spark):
    df = spark.range(50_000).withColumn("key", F.nullifzero("id"))
    candidates_df, unmatched_df = sift(df, df.filter("id % 10 = 0"), ["key"])
    candidate_ids = values(candidates_df, "id")
    assert set(range(0, 50_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 5050
    assert sorted(candidate_ids + values(unmatched_df, "id")) == list(range(50_000))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = values(bounded_sample(df, "id", 100), "id")
    assert len(set(sample)) == 100
    assert values(bounded_sample(df.repartition(5), "id", 100), "id") == sample
    assert bounded_sample(df, "id", 9000).count() == 5000


def test_connected_components_on_long_path_shuffled_path_and_star():
    shuffled = Random(1).sample(range(1000, 1060), 60)
    expected = [list(range(40)), shuffled, list(range(2000, 2200))]
    edges = [
        *zip(range(39), range(1, 40)),
        *zip(shuffled, shuffled[1:]),
        (7, 7),
        (5000, 5000),
    ]
    edges += [(2199, leaf) for leaf in range(2000, 2199)]
    components_df = connected_components(create_df("a long, b long", edges))
    members_df = components_df.groupBy("component").agg(
        F.array_sort(F.collect_list("node")).alias("nodes")
    )
    assert sorted(row["nodes"] for row in members_df.collect()) == [
        sorted(nodes) for nodes in expected
    ]
