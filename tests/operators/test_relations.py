import pytest
from pyspark.sql import functions as F

from millrace.operators import hierarchy, incremental, relations
from millrace.operators.relations import PathLevel
from millrace.workspace import materialize
from tests.helpers import create_df, get_query_plan, records, collect_tuples, values


@pytest.fixture(scope="module")
def path():
    sites = create_df("region string, id int", [("n", 1), ("s", 1), (None, 2)])
    rooms = create_df("id int, region string, site int", [(10, "n", 1), (11, None, 2)])
    desks = create_df(
        "id int, room int, room_id string", [(7, 10, "own"), (8, 11, ""), (9, 12, "")]
    )
    return [
        PathLevel("site", sites, keys=["region", "id"]),
        PathLevel("room", rooms, keys=["id"], parent_keys=["region", "site"]),
        PathLevel("desk", desks, parent_keys=["room"]),
    ]


def test_join_ancestors_adds_ancestor_keys_without_name_collisions(path):
    assert records(relations.join_ancestors(path)) == [
        {
            "site_region": "n",
            "site_id": 1,
            "_room_id": 10,
            "id": 7,
            "room": 10,
            "room_id": "own",
        }
    ]


def test_join_ancestors_can_exclude_ancestor_keys(path):
    leaf_columns = path[-1].rows.columns
    assert relations.join_ancestors(path, ["site_id"]).columns == [
        "site_region",
        "_room_id",
        *leaf_columns,
    ]
    assert relations.join_ancestors(path, "*").columns == leaf_columns
    assert relations.join_ancestors(path[-1:]).count() == 3


def test_fetch_by_ids_ignores_duplicate_ids():
    ids = create_df("id int", [(1,), (1,), (None,), (9,)])
    df = create_df("id int, body string", [(1, "a"), (2, "b"), (None, "c")])
    assert collect_tuples(relations.fetch_by_ids(df, ids)) == [(1, "a")]


@pytest.fixture
def hot_children(spark, setting):
    """Lower the AQE skew thresholds and return child rows, a third of which share one parent."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    # AQE splits skewed partitions by map task, so a small table must not coalesce into one file.
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "100k")
    return spark.range(0, 90_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS parent", "xxhash64(id) AS content"
    )


def test_joins_support_skew_join_optimization(spark, hot_children):
    parents = spark.range(90_000).toDF("parent")
    levels = [
        PathLevel(name, hot_children.alias(name), ["id"], ["parent"]) for name in "abcd"
    ]
    summary = hot_children.groupBy("parent").count()
    timestamped_df = hot_children.withColumn(
        "cursor", F.timestamp_seconds(F.col("id") + 1)
    )
    watermarks = materialize(
        parents.withColumn("watermark", F.timestamp_seconds("parent"))
    )
    for expected_skew_joins, joined_df in (
        (3, relations.join_ancestors(levels)),
        (1, relations.join_summary(hot_children, summary, ["parent"])),
        (1, relations.join_children(parents, hot_children, ["parent"])),
        (1, incremental.slice_per_key(timestamped_df, watermarks, "cursor")),
    ):
        assert joined_df.toArrow().num_rows == 90_000
        assert (
            get_query_plan(joined_df).partition("Initial Plan")[0].count("skew=true")
            == expected_skew_joins
        )


def test_hierarchy_traversal_supports_skew_join_optimization(hot_children, monkeypatch):
    plans = []

    def materialize_and_capture_plan(df):
        projected_df = df.select("*")
        materialized_df = materialize(df)
        projected_df.toArrow()
        plans.append(get_query_plan(projected_df))
        return materialized_df

    monkeypatch.setattr(hierarchy, "materialize", materialize_and_capture_plan)
    parent_expr = "CASE WHEN id = 0 THEN NULL WHEN parent = 0 THEN 0 ELSE id - id % 3 END AS parent"
    nodes = materialize(
        hot_children.selectExpr("id", parent_expr, "hex(content) AS name", "content")
    )
    assert hierarchy.walk_hierarchy(nodes, "id", "parent", "name").count() == 90_000
    assert "skew=true" in plans[0]
    plans.clear()
    assert (
        hierarchy.roll_up(nodes, "id", "parent", {"content": F.max}).count() == 90_000
    )
    assert "skew=true" in plans[1]


def test_watchlist_normalizes_keys_and_raises_when_empty():
    raw_df = create_df("key string", [(" 42\t",), ("0042",), ("SC1",), (" ",), (None,)])
    assert values(relations.watchlist(raw_df, "key", 4), "key") == ["0042", "SC1"]
    with pytest.raises(relations.EmptyWatchlistError):
        relations.watchlist(raw_df.filter("length(key) = 1"), "key", 4)


class TestHierarchy:
    DEPTH = 70

    @pytest.fixture
    def nodes(self):
        chain = [(str(n), str(n - 1) if n else None) for n in range(self.DEPTH + 1)]
        unreachable = [
            ("a", "b"),
            ("b", "c"),
            ("c", "a"),
            ("below", "a"),
            ("orphan", "gone"),
        ]
        return create_df("node string, parent string", chain + unreachable)

    def test_walks_deep_tree_and_excludes_cycles(self, nodes):
        hierarchy_df = hierarchy.walk_hierarchy(nodes, "node", "parent", name="node")
        assert collect_tuples(hierarchy_df, "depth", "root", "path") == [
            (depth, "0", "/".join(map(str, range(depth + 1))))
            for depth in range(self.DEPTH + 1)
        ]

    def test_roll_up_counts_each_descendant_once(self, nodes):
        sized_df = nodes.withColumn("size", F.lit(1))
        totals = dict(
            collect_tuples(
                hierarchy.roll_up(sized_df, "node", "parent", {"size": F.sum})
            )
        )
        assert totals == {str(n): self.DEPTH - n or None for n in range(self.DEPTH + 1)}
