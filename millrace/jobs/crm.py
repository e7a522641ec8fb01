"""Jobs that merge updates and archivals of multiple CRM object types into a single table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json, read_document
from millrace.functions.scalars import to_boolean
from millrace.functions.text import non_empty
from millrace.functions.times import instant
from millrace.functions.values import null_to_empty_array
from millrace.instants import Instant, to_utc
from millrace.operators.batching import limit_to_complete_groups, limit_with_ties
from millrace.operators.changes import (
    DELETED,
    split_upserts_and_deletes,
    union_upserts_and_deletes,
)
from millrace.operators.coercion import coerce_text
from millrace.operators.incremental import slice_per_key, slice_since
from millrace.operators.relations import build_junction_table
from millrace.operators.screening import reject_nulls
from millrace.operators.shaping import empty_to_null
from millrace.plans.syncs import RUN_LOG_TABLE, ScheduledSync
from millrace.sinks.rules import HistoryRule, MergeRule, Upsert
from millrace.sinks.store import Store
from millrace.sources.declared_types import TypeDeclaration, build_declared_schema
from millrace.sources.landing import stream_table
from millrace.sources.tables import read_table
from millrace.streaming.flows import run_available_now, make_merge_writer
from millrace.workspace import materialize

logger = logging.getLogger(__name__)

KEYS = ("object_type", "record_id")
OBJECT_TYPES = ("contacts", "companies", "deals", "tickets")
RECORD_UPSERT = Upsert(KEYS, order=["updated_at", DELETED, "delivery_id"])
PROPERTY_TYPES = {
    "amount": {"type": "decimal", "precision": 18, "scale": 2},
    "seats": "integer",
    "is_active": "bool",
    "close_date": "date",
    "last_contacted": "datetime",
}
_BATCH_COLUMNS = ("delivery_id", *KEYS, "updated_at")


def record_changes(records: DataFrame) -> DataFrame:
    """Combine upserts and deletes (archived records) into one change feed for a single writer."""
    upserts, deletes = split_upserts_and_deletes(
        records, "archived", "archived_at", "updated_at"
    )
    return union_upserts_and_deletes(upserts, deletes)


def crm_upsert_with_deletes(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain a table of active records from streams of upserts and deletes."""
    store = Store.of_job(spark, warehouse, "crm_upsert_with_deletes")
    return _apply_both_flows(source_dir, store, "records", RECORD_UPSERT).select(
        *KEYS,
        "delivery_id",
        "updated_at",
        _get_property("name"),
        _get_property("stage"),
    )


def crm_history_with_deletes(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history: a delete closes a version and a restore opens a new one."""
    store = Store.of_job(spark, warehouse, "crm_history_with_deletes")
    history_rule = HistoryRule(KEYS, "updated_at", tiebreak=["delivery_id"])
    scd_columns = ["valid_from", "valid_to", "is_current", "ended_by_delete"]
    return _apply_both_flows(source_dir, store, "record_history", history_rule).select(
        *KEYS, *scd_columns, "delivery_id", _get_property("stage")
    )


def crm_typed_properties(
    spark: SparkSession,
    source_dir: str,
    declared_types: Mapping[str, TypeDeclaration] = PROPERTY_TYPES,
    strict: bool = False,
) -> DataFrame:
    """Coerce each delivery's string properties to their declared types and report failures.

    Unrecognized strings coerce to true, so each boolean property also gets a ``<name>_or_false``
    column that defaults to false instead.
    """
    schema = build_declared_schema(declared_types)
    records = read_table(spark, source_dir, "crm_records").select(
        "delivery_id", "properties"
    )
    deliveries = empty_to_null(records.dropDuplicates(["delivery_id"]), ["properties"])
    properties = F.col("properties")
    typed_df = coerce_text(
        deliveries, schema, properties, ["delivery_id", "properties"], strict
    )
    columns: list[Column | str] = []
    for field in schema:
        columns.append(field.name)
        if field.dataType.typeName() == "boolean":
            value_or_false = to_boolean(properties[field.name], default=False)
            columns.append(value_or_false.alias(f"{field.name}_or_false"))
    return typed_df.select("delivery_id", *columns, "errors")


def crm_association_links(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    related_types: Sequence[str] = OBJECT_TYPES,
) -> DataFrame:
    """Rebuild the junction table between active records and their associated records.

    The ``association_ids`` table stores the same links as one ID array per record and related type.
    """
    store = Store.of_job(spark, warehouse, "crm_association_links")
    changes = record_changes(read_table(spark, source_dir, "crm_records"))
    valid_df = changes.filter(F.isnotnull("updated_at"))
    latest_df = RECORD_UPSERT.combine(
        valid_df.select(*KEYS, *RECORD_UPSERT.order, "associations")
    )
    associations = read_document(F.col("associations"), Json.members)
    ids_by_type = F.transform_values(
        associations, lambda _, value: _extract_related_ids(Json(value))
    )
    active_df = materialize(
        RECORD_UPSERT.visible(latest_df).select(*KEYS, ids_by_type.alias("ids"))
    )

    with store.transaction() as transaction:
        exploded_df = active_df.select(
            *KEYS, F.explode("ids").alias("related_type", "ids")
        )
        transaction.replace(
            "links",
            build_junction_table(exploded_df, "record_id", F.col("ids")).drop("ids"),
        )
        id_columns = [
            null_to_empty_array(F.col("ids")[name]).alias(name)
            for name in related_types
        ]
        transaction.replace("association_ids", active_df.select(*KEYS, *id_columns))
    return store.read("links")


def incremental_sync_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_run: Instant = "2025-03-08T00:00:00Z",
    runs: int = 6,
    every_days: float = 7,
    lookback_seconds: float = 300,
) -> DataFrame:
    """Run the scheduled syncs that are not logged yet, and return the run log.

    Each run reads only records fetched by its start time and syncs each object type separately.
    """
    store = Store.of_job(spark, warehouse, "incremental_sync_runs")
    records = read_table(spark, source_dir, "crm_records")
    object_types = materialize(records.select("object_type").distinct())
    upsert_rule = Upsert(KEYS, ["updated_at", "delivery_id"])
    sync = ScheduledSync(
        store,
        "object_type",
        "updated_at",
        upsert_rule,
        timedelta(seconds=lookback_seconds),
    )
    for run_index in range(runs):
        run_at = to_utc(first_run) + timedelta(days=every_days * run_index)
        available_df = records.filter(
            ~F.col("archived") & (F.col("fetched_at") <= instant(run_at))
        )
        sync.run(available_df, object_types, run_at)
    return store.read(RUN_LOG_TABLE).select(
        "object_type", "run_at", "since", "rows_read", "watermark", "target_rows"
    )


def batch_cap_with_ties(
    spark: SparkSession,
    source_dir: str,
    watermark: Instant = "2025-03-11T08:59:59Z",
    cap: int = 200,
) -> DataFrame:
    """Return the next batch per object type: up to ``cap`` rows, plus ties on the last cursor."""
    candidates = _candidates(read_table(spark, source_dir, "crm_records"), watermark)
    batch = limit_with_ties(
        candidates, ["object_type"], "updated_at", cap, "delivery_id"
    )
    return batch.select(*_BATCH_COLUMNS, "next_watermark")


def batch_cap_trimmed(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_watermark: Instant = "2025-03-12T00:00:00Z",
    cap: int = 200,
) -> DataFrame:
    """Load the next batch per object type, deferring its entire last cursor group to the next run.

    The batch is appended to ``batches`` in the same commit as the new watermarks. A type whose
    first group alone exceeds the cap cannot advance. It is logged as an error and recorded in the
    ``stuck`` table, and its watermark is unchanged. Other types are unaffected.
    """
    store = Store.of_job(spark, warehouse, "batch_cap_trimmed")
    candidates = _candidates(
        read_table(spark, source_dir, "crm_records"), first_watermark
    )
    if "watermarks" in store.tables:
        candidates = slice_per_key(candidates, store.read("watermarks"), "updated_at")
    batch = limit_to_complete_groups(
        candidates, ["object_type"], "updated_at", cap, "delivery_id"
    )
    batch_df = batch.rows.select(*_BATCH_COLUMNS, "next_watermark")
    run_id = store.version
    with store.transaction() as transaction:
        transaction.merge(
            "watermarks", batch.watermarks, Upsert(["object_type"], ["watermark"])
        )
        transaction.replace("stuck", batch.stuck)
        transaction.append("batches", batch_df.withColumn("run", F.lit(run_id)))
        if stuck_count := batch.stuck.count():
            logger.error(
                "%d object types have more than %d rows at one cursor", stuck_count, cap
            )
    return store.read("batches").filter(F.col("run") == run_id).drop("run")


def _apply_both_flows(
    source_dir: str, store: Store, table: str, rule: MergeRule
) -> DataFrame:
    changes = record_changes(
        stream_table(store.spark, source_dir, "crm_records", store.path)
    )
    run_available_now(
        reject_nulls(changes, ["updated_at"]), store, make_merge_writer(table, rule)
    )
    return store.read(table)


def _get_property(name: str) -> Column:
    return non_empty(F.col("properties")[name]).alias(name)


def _extract_related_ids(payload: Json) -> Column:
    """Extract distinct IDs from an array of objects or IDs, optionally nested under ``results``."""
    ids = (
        payload["results"]
        .or_else(payload)
        .each(lambda item: item["id"].or_else(item).text())
    )
    return F.array_except(ids, F.lit(["", None]))


def _candidates(records: DataFrame, watermark: Instant) -> DataFrame:
    return slice_since(records, "updated_at", watermark).select(*_BATCH_COLUMNS)
