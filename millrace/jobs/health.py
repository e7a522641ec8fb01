"""Health checks for sources and loads: key violations, empty columns, schema drift, slow polls."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import instant, seconds_between
from millrace.instants import Instant
from millrace.jobs.events import CURSOR, PROPERTIES_SCHEMA
from millrace.operators import incremental, quality
from millrace.sources.tables import read_table

# Declared key columns and cursor column for each table.
DECLARED_KEYS = {
    "shop_orders": (["order_id"], "updated_at"),
    "crm_records": (["object_type", "record_id"], "updated_at"),
    "app_events": (["uuid"], "server_upload_time"),
    "sensor_values": (["tag_webid", "ts"], "received_at"),
}


def key_contract_check(
    spark: SparkSession,
    source_dir: str,
    declared: Mapping[str, tuple[Sequence[str], str]] = DECLARED_KEYS,
) -> DataFrame:
    """Count null or duplicate keys and null or tied cursors in source tables before a merge."""
    checks = [
        quality.count_key_violations(
            read_table(spark, source_dir, table), keys, cursor
        ).select(F.lit(table).alias("table_name"), "*")
        for table, (keys, cursor) in declared.items()
    ]
    return reduce(DataFrame.union, checks)


def column_profile(
    spark: SparkSession, source_dir: str, table: str = "app_events"
) -> DataFrame:
    """Profile a table to find unpopulated and constant columns."""
    return quality.profile_columns(read_table(spark, source_dir, table))


def schema_drift(
    spark: SparkSession,
    source_dir: str,
    schema: str = f"{PROPERTIES_SCHEMA}, flags map<string, string>",
) -> DataFrame:
    """Report event property paths missing from the declared schema and when each first appeared."""
    events = read_table(spark, source_dir, "app_events").select(
        "uuid", CURSOR, "event_properties"
    )
    declared_schema = StructType.fromDDL(schema)
    drift = quality.detect_schema_drift(
        events.distinct(), "event_properties", declared_schema, CURSOR
    )
    return drift.withColumnRenamed("row_count", "event_count")


def shape_diff(
    spark: SparkSession,
    source_dir: str,
    new_load_from: Instant = "2025-03-16T00:00:00Z",
) -> DataFrame:
    """Report event properties that were added, removed or changed type between two loads."""
    events = read_table(spark, source_dir, "app_events")
    valid_df = events.filter(F.isnotnull("event_type") & F.isnotnull(CURSOR))
    is_new = F.col(CURSOR) >= instant(new_load_from)
    return quality.diff_json_schemas(
        valid_df, ["event_type"], "event_properties", is_new
    )


def auto_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the next lookback window for each feed and account from recent poll durations."""
    duration = seconds_between(F.col("run_started_at"), F.max("fetched_at"))
    runs = (
        read_table(spark, source_dir, "api_pages")
        .groupBy("feed", "account", "run_started_at")
        .agg(
            duration.alias("duration"),
            F.bool_or(F.col("body") != "").alias("has_content"),
        )
    )
    poll_seconds = F.when(
        F.col("has_content") & (F.col("duration") > 0), F.col("duration")
    )
    return incremental.auto_lookback(
        runs, ["feed", "account"], "run_started_at", poll_seconds
    )
