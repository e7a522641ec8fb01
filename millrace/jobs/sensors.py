"""Process historian jobs: sensor reading loads, current values, resampling and summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.filesystem import FileSystem
from millrace.functions.times import floor_timestamp, utc_day
from millrace.instants import DAY, MICROSECOND, Instant, resolve_time, to_utc
from millrace.operators import timeseries
from millrace.operators.batching import plan_capped_reads
from millrace.operators.changes import DELETED
from millrace.operators.incremental import slice_since
from millrace.operators.relations import join_children, fetch_by_ids
from millrace.operators.shaping import add_ingestion_metadata
from millrace.sinks.clustering import cluster_rows
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.landing import stream_table
from millrace.sources.tables import read_table, table_path
from millrace.streaming.flows import (
    run_available_now,
    filter_to_batch_time_ranges,
    make_merge_writer,
)
from millrace.workspace import materialize

# Default values for fields that a reading omits.
READING_DEFAULTS = {
    "good": True,
    "questionable": False,
    "substituted": False,
    "annotated": False,
    "units": "",
}
_FILE_BYTES = 128 * 2**20


def sensor_recorded_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    start: str = "*-2d",
    end: str = "*",
    run_start: Instant = "2025-03-16T00:00:00Z",
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Append the recorded readings in an inclusive time range, optionally filtered by tag.

    Each bound is ``*`` (the run start), an offset such as ``*-10m``, ``*-2h`` or ``*-7d``, or an
    ISO timestamp. Later runs resume after the stored range end instead of at ``start``.
    """
    store = Store.of_job(spark, warehouse, "sensor_recorded_load")
    since = to_utc(
        store.progress.get("range_end") or resolve_time(start, run_start) - MICROSECOND
    )
    until = max(since, resolve_time(end, run_start))
    in_range = slice_since(
        read_table(spark, source_dir, "sensor_values"), "ts", since, until
    )
    if tags is not None:
        in_range = in_range.filter(F.col("tag_webid").isin(*tags))
    filled = in_range.fillna(READING_DEFAULTS)
    readings = filled.select("tag_webid", "ts", "value", *READING_DEFAULTS)
    with store.transaction() as transaction:
        transaction.append(
            "recorded", add_ingestion_metadata(readings, "sensor_recorded_load")
        )
        transaction.progress["range_end"] = until.isoformat()
    return store.read("recorded").select(*readings.columns)


def sensor_latest_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert each tag's latest value, regardless of quality; older readings never overwrite it."""
    store = Store.of_job(spark, warehouse, "sensor_latest_stream")
    columns = ["tag_webid", "ts", "value", "state_name", "good", "reading_id"]
    readings = stream_table(spark, source_dir, "sensor_values", store.path, columns)
    timestamped = readings.filter(F.isnotnull("ts")).fillna(
        {"good": READING_DEFAULTS["good"]}
    )
    run_available_now(
        timestamped,
        store,
        make_merge_writer(
            "current_values", Upsert(["tag_webid"], ["ts", "reading_id"])
        ),
    )
    return store.read("current_values").drop("reading_id")


def sensor_calculated_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    summary_type: str = "Average",
    period_seconds: float = 60,
) -> DataFrame:
    """Maintain one aggregate per tag and period, updating it for late or corrected readings.

    A correction must retract the original reading, so the raw readings are stored too. Each
    micro-batch recomputes only the periods it affects.
    """
    store = Store.of_job(spark, warehouse, "sensor_calculated_stream")
    period = timedelta(seconds=period_seconds)
    period_keys = ["tag", "period_start"]

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        transaction.append("readings", batch)
        if "readings" in store.tables:
            in_range = filter_to_batch_time_ranges(
                store.read("readings"), batch, "period_start"
            )
            batch = batch.unionByName(fetch_by_ids(in_range, batch.select(period_keys)))
        latest = timeseries.get_latest_revisions(batch, "reading_id")
        aggregates = timeseries.aggregate_by_period(
            latest, period, summary_type
        ).withColumns(
            {"revision": F.lit(store.version), DELETED: F.col("point_count") == 0}
        )
        transaction.merge("periods", aggregates, Upsert(period_keys, ["revision"]))

    columns = ["tag_webid", "ts", "reading_id", "value", "good"]
    readings = (
        stream_table(spark, source_dir, "sensor_values", store.path, columns)
        .filter(F.isnotnull("ts"))
        .withColumnRenamed("tag_webid", "tag")
        .withColumn("period_start", floor_timestamp(F.col("ts"), period))
    )
    run_available_now(readings, store, write_batch)
    calculated = store.read("periods").select(*period_keys, "point_count", "value")
    return calculated.withColumnsRenamed(
        {"tag": "tag_webid", "period_start": "minute_start"}
    )


def sensor_interpolated(
    spark: SparkSession, source_dir: str, step_seconds: float = 60
) -> DataFrame:
    """Resample every tag onto a regular grid by linear interpolation."""
    grid = timeseries.interpolate(
        _read_points(spark, source_dir), timedelta(seconds=step_seconds)
    )
    return grid.withColumnRenamed("tag", "tag_webid")


def sensor_plot(
    spark: SparkSession,
    source_dir: str,
    start: Instant = "2025-03-14T00:00:00Z",
    end: Instant = "2025-03-16T00:00:00Z",
    intervals: int = 300,
) -> DataFrame:
    """Downsample each tag to at most four points per interval, preserving its peaks."""
    points = timeseries.downsample_for_plot(
        _read_points(spark, source_dir), start, end, intervals
    )
    return points.select(F.col("tag").alias("tag_webid"), "ts", "interval_no", "value")


def sensor_summary_event_weighted(
    spark: SparkSession,
    source_dir: str,
    summary_types: Sequence[str] | None = None,
    period_seconds: float = 3600,
) -> DataFrame:
    """Summarise each tag per period, weighting readings equally, with one row per statistic."""
    summary = timeseries.event_weighted_summary(
        _read_points(spark, source_dir),
        timedelta(seconds=period_seconds),
        summary_types,
    )
    return summary.withColumnsRenamed(
        {"tag": "tag_webid", "period_start": "hour_start"}
    )


def sensor_summary_time_weighted(
    spark: SparkSession,
    source_dir: str,
    summary_types: Sequence[str] | None = ("Average", "Total", "Minimum", "Maximum"),
    period_seconds: float = 3600,
) -> DataFrame:
    """Summarise each tag per period, weighting each value by its duration."""
    summary = timeseries.time_weighted_summary(
        _read_points(spark, source_dir),
        timedelta(seconds=period_seconds),
        summary_types,
    )
    renamed = summary.withColumnsRenamed(
        {"tag": "tag_webid", "period_start": "hour_start"}
    )
    return renamed.select(
        "tag_webid", "hour_start", "summary_type", "value", "covered_seconds"
    )


def sensor_value_at_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each tag's recorded and interpolated values as of each frame start on its element."""
    points, spans = _read_points_and_frames(spark, source_dir)
    query_times = spans.select("frame_webid", "tag", F.col("start").alias("ts"))
    values = timeseries.lookup_as_of(query_times, points, "frame_webid")
    return values.withColumnsRenamed({"tag": "tag_webid", "ts": "query_time"})


def event_frame_sensor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each tag over every event frame (batch, downtime or alarm) on its element."""
    points, spans = _read_points_and_frames(spark, source_dir)
    summary = timeseries.summarize_spans(spans, points, "frame_webid")
    return summary.withColumnRenamed("tag", "tag_webid")


def capped_window_drain(
    spark: SparkSession, source_dir: str, cap: int = 200
) -> DataFrame:
    """Plan capped reads covering each tag and arrival day without stalling on tied timestamps."""
    readings = read_table(spark, source_dir, "sensor_values")
    deduplicated = readings.select("reading_id", "tag_webid", "received_at").distinct()
    windowed = deduplicated.withColumn(
        "day", floor_timestamp(F.col("received_at"), DAY)
    )
    reads = plan_capped_reads(windowed, ["tag_webid"], "day", "received_at", cap)
    return reads.withColumn("day", utc_day(F.col("day")))


def clustered_table_write(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    cluster_by: Sequence[str] | str = ("tag_webid", "ts"),
) -> DataFrame:
    """Overwrite a clustered copy of the readings and return each tag's row count and time range."""
    store = Store.of_job(spark, warehouse, "clustered_table_write")
    source_path = table_path(source_dir, "sensor_values")
    num_files_by_size = math.ceil(
        FileSystem(spark, source_path).size(source_path) / _FILE_BYTES
    )
    num_files = max(num_files_by_size, spark.sparkContext.defaultParallelism, 2)
    with store.transaction() as transaction:
        readings = read_table(spark, source_dir, "sensor_values")
        transaction.replace("readings", cluster_rows(readings, cluster_by, num_files))
    return (
        store.read("readings")
        .groupBy("tag_webid")
        .agg(
            F.count("*").alias("row_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _read_points(
    spark: SparkSession, source_dir: str, tags: DataFrame | None = None
) -> DataFrame:
    readings = read_table(spark, source_dir, "sensor_values").withColumnRenamed(
        "tag_webid", "tag"
    )
    if tags is not None:
        readings = readings.join(tags, "tag", "left_semi")
    return timeseries.get_latest_revisions(readings, "reading_id").filter(
        F.isnotnull("value")
    )


def _read_points_and_frames(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the points of tags whose element has a started frame, and the frame-tag pairs."""
    frames = (
        read_table(spark, source_dir, "event_frames")
        .filter(F.isnotnull("start_time"))
        .select("webid", "primary_element_webid", "start_time", "end_time")
        .toDF("frame_webid", "element", "start", "end")
    )
    elements = read_table(spark, source_dir, "plant_elements")
    tags = elements.select(
        F.col("parent_webid").alias("element"), F.col("webid").alias("tag")
    )
    points = materialize(
        _read_points(spark, source_dir, tags.join(frames, "element", "left_semi"))
    )
    tags_with_points = tags.join(points.select("tag").distinct(), "tag")
    return points, materialize(
        join_children(frames.distinct(), tags_with_points, ["element"]).drop("element")
    )
