"""Jobs that load the product analytics export and plan reads by upload time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import floor_timestamp
from millrace.instants import Instant
from millrace.operators.batching import compact_windows
from millrace.operators.coercion import coerce_json
from millrace.operators.incremental import in_slice, slice_since, with_effective_cursor
from millrace.operators.paging import Filter, apply_filters, page_bounds, offset_page
from millrace.operators.partitioning import WindowPlan, window_coverage
from millrace.operators.screening import RAW_TEXT
from millrace.plans.loads import load_incremental
from millrace.sinks.store import Store, Transaction
from millrace.sources.files import (
    FILE_ARRIVAL_COLUMNS,
    extract_json_lines,
    read_landed_files,
    parse_json_lines,
)
from millrace.sources.landing import stream_table
from millrace.sources.tables import SCHEMAS, read_table
from millrace.streaming.flows import (
    make_append_writer,
    run_available_now,
    deduplicate_against_stored,
)

CURSOR = "server_upload_time"
PROPERTIES_SCHEMA = """
    screen string, price double, quantity bigint, tags array<string>,
    cart struct<id: bigint, items: array<struct<sku: string, qty: bigint>>>"""
PAGE_FILTERS = (
    ("platform", "in", ("web", "phone", "tablet")),
    ("country", "ne", "DE"),
    ("library", "eq", "collector/2"),
    ("event_time", "gte", "2025-03-02T00:00:00Z"),
    ("event_time", "lt", "2025-03-30T00:00:00Z"),
)
_CORE_COLUMNS = ("uuid", "event_type", "event_time", CURSOR, "person_id")


def app_events_append_stream(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the rows of all available files exactly once, without deduplicating, then stop."""
    store = Store.of_job(spark, warehouse, "app_events_append_stream")
    events = stream_table(
        spark, source_dir, "app_events", store.path, ["*"], files_per_batch
    )
    run_available_now(events, store, make_append_writer("events"))
    return store.read("events").select(*_CORE_COLUMNS, "app", "event_properties")


def app_events_dedup_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append events, dropping duplicates from overlapping export windows regardless of lateness."""
    store = Store.of_job(spark, warehouse, "app_events_dedup_stream")

    def write_batch(batch_df: DataFrame, transaction: Transaction) -> None:
        stored_df = store.read_if_present("events")
        transaction.append(
            "events", deduplicate_against_stored(batch_df, stored_df, "uuid", CURSOR)
        )

    run_available_now(
        stream_table(spark, source_dir, "app_events", store.path), store, write_batch
    )
    return store.read("events").select(*_CORE_COLUMNS)


def load_event_archives(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Incrementally append events from new export files in a folder.

    See :func:`millrace.sources.files.extract_json_lines` for the supported formats.
    """
    store = Store.of_job(spark, warehouse, "load_event_archives")

    def write_batch(files: DataFrame, transaction: Transaction) -> None:
        events = transaction.cached(
            parse_json_lines(extract_json_lines(files, "uuid"), SCHEMAS["app_events"])
        )
        transaction.append("events", transaction.set_aside(events, ["path", RAW_TEXT]))

    load_incremental(
        store, read_landed_files(spark, folder), write_batch, FILE_ARRIVAL_COLUMNS
    )
    return store.read("events").select(
        *_CORE_COLUMNS, "paying", "revenue", "event_properties"
    )


def event_properties_typed(
    spark: SparkSession,
    source_dir: str,
    schema: str = PROPERTIES_SCHEMA,
    strict: bool = False,
) -> DataFrame:
    """Coerce each event's free-form JSON to a nested schema and report nonconforming keys."""
    events = read_table(spark, source_dir, "app_events").select(
        "uuid", "event_properties"
    )
    target_schema = StructType.fromDDL(schema)
    return coerce_json(
        events.distinct(), target_schema, "event_properties", ["uuid"], strict
    )


def null_cursor_read(
    spark: SparkSession,
    source_dir: str,
    policy: str = "coalesce",
    watermark: Instant | None = None,
    run_start: Instant = "2025-03-31T00:00:00Z",
) -> DataFrame:
    """Read events incrementally, including those with a null upload time on the initial load."""
    events = read_table(spark, source_dir, "app_events").select("uuid", CURSOR)
    candidates = events.filter(
        F.isnull(CURSOR) | in_slice(CURSOR, watermark, run_start)
    )
    with_cursor_df = with_effective_cursor(
        candidates.distinct(), CURSOR, ["uuid"], policy
    )
    effective_second = floor_timestamp(F.col("effective_cursor"), timedelta(seconds=1))
    incremental_df = slice_since(
        with_cursor_df, "effective_cursor", watermark, run_start
    )
    return incremental_df.withColumn("effective_second", effective_second)


def keyset_pages(
    spark: SparkSession,
    source_dir: str,
    since: Instant = "2025-03-01T00:00:00Z",
    until: Instant = "2025-03-31T00:00:00Z",
    page_size: int = 1000,
) -> DataFrame:
    """Return the (cursor, uuid) page bounds for keyset pagination of a fixed upload time range."""
    events = slice_since(
        read_table(spark, source_dir, "app_events"), CURSOR, since, until
    )
    return page_bounds(
        events.select(CURSOR, "uuid").distinct(), CURSOR, "uuid", page_size
    ).select(
        "page_no",
        "row_count",
        F.col("first")[CURSOR].alias("first_cursor"),
        F.col("first.uuid").alias("first_uuid"),
        F.col("last")[CURSOR].alias("last_cursor"),
        F.col("last.uuid").alias("last_uuid"),
        "drained",
    )


def filtered_sorted_page(
    spark: SparkSession,
    source_dir: str,
    filters: Sequence[Filter] = PAGE_FILTERS,
    sort: Sequence[str] = (f"-{CURSOR}", "uuid"),
    page: int = 2,
    page_size: int = 100,
) -> DataFrame:
    """Filter and sort events, then return the requested page."""
    output_columns = ["uuid", "platform", "country", "event_time", CURSOR]
    required_columns = dict.fromkeys(
        [*output_columns, *(name.removeprefix("-") for name in sort)]
    )
    filtered_df = apply_filters(read_table(spark, source_dir, "app_events"), filters)
    events = filtered_df.select(*required_columns).distinct()
    return offset_page(events, sort, page, page_size).select(
        "position", *output_columns
    )


def window_plan(
    spark: SparkSession,
    source_dir: str,
    watermark: Instant = "2025-03-01T00:05:00Z",
    end: Instant = "2025-03-30T22:00:00Z",
    window_seconds: float = 86_400,
    lookback_seconds: float = 300,
) -> DataFrame:
    """Plan contiguous, non-overlapping read windows from a watermark and report their coverage."""
    plan = WindowPlan.since(
        watermark,
        end,
        timedelta(seconds=window_seconds),
        timedelta(seconds=lookback_seconds),
    )
    coverage = window_coverage(
        read_table(spark, source_dir, "app_events"), plan, CURSOR, "uuid"
    )
    return coverage.withColumnRenamed("key_count", "event_count")


def window_compaction(
    spark: SparkSession, source_dir: str, window_seconds: float = 3600, cap: int = 200
) -> DataFrame:
    """Compact each app's small read windows into batches with a target size of ``cap`` rows."""
    events = read_table(spark, source_dir, "app_events")
    return compact_windows(
        events, ["app"], CURSOR, timedelta(seconds=window_seconds), cap
    )
