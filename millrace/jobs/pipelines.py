"""Source-level ingestion: declarative pipelines and connector reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.instants import EPOCH, Instant, to_utc
from millrace.jobs.catalog import SOURCE_TABLES
from millrace.operators.changes import deduplicate_rows
from millrace.operators.partitioning import WindowPlan
from millrace.operators.shaping import align_to_schema
from millrace.plans.pipeline import ingest, summarize_destinations
from millrace.sinks.store import Store
from millrace.sources.catalog import Flow, TableInfo, get_table_entry
from millrace.sources.connector import register
from millrace.sources.landing import LandingSource
from millrace.sources.parquet_connector import ParquetConnector
from millrace.sources.tables import SCHEMAS, read_table, table_path
from millrace.streaming.flows import make_append_writer, run_available_now_as_of
from millrace.workspace import make_temp_path

WAREHOUSE_SPEC = {
    "connection_name": "landing",
    "objects": [
        {
            "table": {
                "source_table": "shop_orders",
                "destination_table": "orders",
                "table_configuration": {
                    "scd_type": "SCD_TYPE_1",
                    "sequence_by": "fetched_at",
                    "cluster_by": ["shop", "order_id"],
                },
            }
        },
        {"table": {"source_table": "crm_records", "destination_table": "crm"}},
        {"table": {"source_table": "member_snapshots", "destination_table": "members"}},
        {"table": {"source_table": "app_events", "destination_table": "app_log"}},
        {
            "table": {
                "source_table": "chat_messages",
                "destination_table": "chat_log",
                "table_configuration": {"scd_type": "APPEND_ONLY"},
            }
        },
    ],
}
FEEDS_SPEC = {
    "connection_name": "landing",
    "objects": [
        {
            "table": {
                "source_table": "ticket_comments",
                "destination_table": "comment_history",
                "table_configuration": {"scd_type": "SCD_TYPE_2"},
            }
        },
        {
            "table": {
                "source_table": "fhir_resources",
                "destination_catalog": "clinical",
                "destination_schema": "raw",
                "table_configuration": {"cluster_by": "resource_type, id"},
            }
        },
        {"table": {"source_table": "stock"}},
        {"table": {"source_table": "commits"}},
    ],
}


def ingest_from_spec(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    spec: Mapping = WAREHOUSE_SPEC,
) -> DataFrame:
    """Run a pipeline spec over the landing tables and return one summary row per destination.

    The spec's connection is ``landing``; :mod:`millrace.jobs.catalog` lists its tables.
    """
    connections = {"landing": LandingSource(spark, source_dir, SOURCE_TABLES)}
    warehouse_dir = warehouse or make_temp_path(spark, "ingest_from_spec")
    return summarize_destinations(ingest(spark, spec, connections, warehouse_dir))


def ingest_feeds_from_spec(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest tables parsed from API pages: one SCD Type 2, two upserted and one append-only."""
    return ingest_from_spec(spark, source_dir, warehouse, FEEDS_SPEC)


def connector_history_sync(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    run_start: Instant | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history of chat messages across polls from a connector's CDC feed.

    Runs end to end: the upsert and delete streams of the ``chat`` data source feed one history
    table, where a delete closes the current version. Reads only rows fetched before the run starts.
    """
    schema = StructType.fromDDL(SCHEMAS["chat_messages"])
    table_info = TableInfo(
        schema, ["message_id"], "fetched_at", Flow.CDC_WITH_DELETES, ["delivery_id"]
    )
    path = table_path(source_dir, "chat_messages")
    connector = ParquetConnector.discover(
        spark, path, table_info, "messages", deleted_column="removed"
    )
    table_spec = {
        "source_table": "messages",
        "destination_table": "connector_history_sync",
        "table_configuration": {"scd_type": "SCD_TYPE_2", "run_start": run_start},
    }
    spec = {"connection_name": "chat", "objects": [{"table": table_spec}]}
    warehouse_dir = warehouse or make_temp_path(spark, "connector_history_sync")
    (history,) = ingest(
        spark, spec, {"chat": register(spark, "chat", connector)}, warehouse_dir
    )
    return history.read().select(
        "message_id",
        "valid_from",
        "valid_to",
        "ended_by_delete",
        "delivery_id",
        "body.content",
    )


def source_batch_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose each CRM object type as a table of the ``crm`` data source and batch-read them all."""
    table_info = TableInfo(
        StructType.fromDDL(SCHEMAS["crm_records"]), ["record_id"], "updated_at"
    )
    path = table_path(source_dir, "crm_records")
    connector = ParquetConnector.discover(
        spark, path, table_info, table_column="object_type"
    )
    source = register(spark, "crm", connector)
    columns = ["delivery_id", "record_id", "updated_at", "archived"]
    tables = (
        source.read(name, {"columns": ",".join(columns)}).select(F.lit(name), *columns)
        for name in source.table_names()
    )
    empty_df = read_table(spark, source_dir, "crm_records").limit(0)
    return reduce(
        DataFrame.union,
        tables,
        empty_df.select(F.lit("").alias("table_name"), *columns),
    )


def selected_columns_read(
    spark: SparkSession,
    source_dir: str,
    table: str = "crm_records",
    select: Sequence[str] = (
        "object_type",
        "record_id",
        "updated_at",
        "archived",
        "properties",
    ),
) -> DataFrame:
    """Read selected columns into the table's full schema, filling omitted columns with nulls.

    This lets projected and full reads share a destination. Rows are deduplicated on the selected
    columns. Omitting a key or the cursor is an error, because the result could not be merged.
    """
    landing_tables = {
        name: entry for name, entry in SOURCE_TABLES.items() if entry.landed == name
    }
    table_entry = get_table_entry(landing_tables, table)
    df = read_table(spark, source_dir, table)
    required_columns = [
        name for name in (*table_entry.keys, table_entry.cursor) if name
    ]
    return align_to_schema(
        deduplicate_rows(df.select(*select)), df.schema, required_columns
    )


def source_stream_read(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    run_start: Instant = "2025-03-31T00:00:00Z",
    lag_seconds: float = 7200,
    first_window_end: Instant = "2025-03-02T00:00:00Z",
    window_seconds: float = 86_400,
    windows_per_commit: int = 14,
) -> DataFrame:
    """Stream the ``analytics`` data source into a table by upload time until it is caught up.

    The export takes ``lag_seconds`` to become complete, so newer data is not read. The upper bound
    advances ``windows_per_commit`` windows at a time, so an interruption loses at most one batch.
    """
    store = Store.of_job(spark, warehouse, "source_stream_read")
    cursor = "server_upload_time"
    table_info = TableInfo(
        StructType.fromDDL(SCHEMAS["app_events"]), ["uuid"], cursor, Flow.APPEND
    )
    path = table_path(source_dir, "app_events")
    source = register(
        spark, "analytics", ParquetConnector.discover(spark, path, table_info, "events")
    )

    def stream_events_as_of(as_of: datetime) -> DataFrame:
        options = {
            "run_start": as_of.isoformat(),
            "lag_seconds": str(lag_seconds),
            "first_window_end": to_utc(first_window_end).isoformat(),
            "window_seconds": str(window_seconds),
        }
        upper_bound = as_of - timedelta(seconds=lag_seconds)
        plan = WindowPlan.since(
            first_window_end, upper_bound, timedelta(seconds=window_seconds)
        )
        window_end = plan.end_of(F.coalesce(plan.window_of(F.col(cursor)), F.lit(0)))
        return source.stream("events", options).withColumn("window_end", window_end)

    commit_interval = timedelta(seconds=window_seconds * windows_per_commit)
    next_run_start = (
        to_utc(first_window_end)
        + timedelta(seconds=lag_seconds - window_seconds)
        + commit_interval
    )
    while next_run_start < to_utc(run_start):
        if next_run_start > to_utc(store.progress.get("run_start", EPOCH)):
            run_available_now_as_of(
                stream_events_as_of, next_run_start, store, make_append_writer("events")
            )
        next_run_start += commit_interval
    run_available_now_as_of(
        stream_events_as_of, run_start, store, make_append_writer("events")
    )
    return store.read("events").select("uuid", "event_type", cursor, "window_end")
