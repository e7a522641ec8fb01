"""Jobs for a plant's asset hierarchy, measurement points and event frames."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import non_empty, null_to_empty_string, strip
from millrace.functions.values import to_string_map
from millrace.instants import Instant, to_utc
from millrace.operators.changes import latest_per_key
from millrace.operators.hierarchy import roll_up, walk_hierarchy
from millrace.operators.relations import filter_overlapping, explode_relationships
from millrace.operators.shaping import map_to_rows
from millrace.sinks.store import Store
from millrace.sources.tables import read_table


def asset_hierarchy_walk(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite ``hierarchy`` with each element's and point's parent, depth, root and full path."""
    store = Store.of_job(spark, warehouse, "asset_hierarchy_walk")
    elements = read_table(spark, source_dir, "plant_elements")
    nodes = elements.select("webid", "parent_webid", "kind", "name").fillna(
        {"name": ""}
    )
    hierarchy = walk_hierarchy(nodes, "webid", "parent_webid", "name").fillna(
        {"parent_webid": ""}
    )
    with store.transaction() as transaction:
        transaction.replace(
            "hierarchy", hierarchy.withColumnRenamed("root", "root_webid")
        )
    return store.read("hierarchy")


def asset_subtree_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up element, point and reading counts and the latest reading time below each element."""
    readings = (
        read_table(spark, source_dir, "sensor_values")
        .select("reading_id", F.col("tag_webid").alias("webid"), "ts")
        .distinct()
        .groupBy("webid")
        .agg(F.count("*").alias("reading_count"), F.max("ts").alias("last_ts"))
    )
    elements = read_table(spark, source_dir, "plant_elements")
    nodes = elements.join(readings, "webid", "left").withColumns(
        {
            f"{kind}_count": (F.col("kind") == kind).cast("bigint")
            for kind in ("element", "point")
        }
    )
    count_columns = ["element_count", "point_count", "reading_count"]
    measures = {**dict.fromkeys(count_columns, F.sum), "last_ts": F.max}
    totals = roll_up(nodes, "webid", "parent_webid", measures)
    element_totals = totals.join(
        elements.filter(F.col("kind") == "element"), "webid", "left_semi"
    )
    return element_totals.fillna(0, count_columns)


def event_frame_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    run_start: Instant = "2025-03-16T00:00:00Z",
    lookback_days: float = 30,
) -> DataFrame:
    """Append frames overlapping the window since the last run (the lookback on the first run).

    An open frame overlaps multiple runs. It is appended once while open and once after it ends,
    and only its latest version is returned.
    """
    store = Store.of_job(spark, warehouse, "event_frame_load")
    range_start = to_utc(
        store.progress.get("range_end")
        or to_utc(run_start) - timedelta(days=lookback_days)
    )
    range_end = max(range_start, to_utc(run_start))
    raw_frames = read_table(spark, source_dir, "event_frames")
    frames = (
        filter_overlapping(raw_frames, "start_time", "end_time", range_start, range_end)
        .drop("referenced_element_webids")
        .dropDuplicates(["webid"])
        .fillna({"name": "", "template_name": ""})
        .withColumn("attributes", to_string_map(F.col("attributes")))
    )
    with store.transaction() as transaction:
        transaction.append_missing("frames", frames, ["webid", "end_time"])
        transaction.progress["range_end"] = range_end.isoformat()
    return latest_per_key(store.read("frames"), ["webid"], ["end_time"])


def event_frame_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each event frame to its primary and referenced elements."""
    primary_col = "primary_element_webid"
    referenced_col = "referenced_element_webids"
    frames = read_table(spark, source_dir, "event_frames").select(
        F.col("webid").alias("frame_webid"),
        primary_col,
        referenced_col,
        "start_time",
        "end_time",
    )
    return explode_relationships(
        frames.distinct(), primary_col, referenced_col, "element_webid"
    ).select(
        "frame_webid", "element_webid", "relationship_type", "start_time", "end_time"
    )


def element_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the ``links`` map of each element and point into rows."""
    elements = read_table(spark, source_dir, "plant_elements")
    entity_links = elements.select(F.col("kind").alias("entity_type"), "webid", "links")
    return map_to_rows(entity_links, "links", "rel", "href")


def point_type_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count measurement points by type (the descriptor's first word) and engineering unit."""
    first_word = F.substring_index(non_empty(strip(F.col("descriptor"))), " ", 1)
    return (
        read_table(spark, source_dir, "plant_elements")
        .filter(F.col("kind") == "point")
        .groupBy(
            F.coalesce(first_word, F.lit("Unknown")).alias("point_type"),
            null_to_empty_string(strip(F.col("engineering_units"))).alias(
                "engineering_units"
            ),
        )
        .agg(F.count("*").alias("count_points"))
    )
