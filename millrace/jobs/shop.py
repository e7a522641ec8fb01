"""Shop order jobs. Polled versions may be out of order, duplicated or inconsistently formatted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import to_decimal
from millrace.functions.times import canonical_time, instant, iso_timestamp
from millrace.instants import Instant, max_instant
from millrace.operators import partitioning
from millrace.operators.changes import DELETED, earliest_per_key
from millrace.operators.incremental import (
    drop_unchanged_deliveries,
    slice_by_text_cursor,
    slice_since,
    text_watermarks,
)
from millrace.operators.relations import fetch_by_ids
from millrace.operators.screening import filter_valid_rows, reject_nulls
from millrace.operators.shaping import explode_children, flatten_structs, nested_to_json
from millrace.plans.loads import load_incremental
from millrace.sinks.rules import HistoryRule, Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.landing import stream_table
from millrace.sources.tables import read_table
from millrace.streaming.flows import run_available_now, make_merge_writer
from millrace.workspace import materialize

ARRIVAL_ORDER = ("fetched_at", "delivery_id")
ORDER_UPSERT = Upsert(keys=["order_id"], order=["updated_at", "delivery_id"])
TRACKED_COLUMNS = ("financial_status", "fulfillment_status", "total_price")


def timed(deliveries: DataFrame) -> DataFrame:
    """Parse ``updated_at`` as a timestamp. Its UTC offset and precision vary between shops."""
    text = F.col("updated_at")
    return deliveries.withColumns(
        {"updated_at_text": text, "updated_at": iso_timestamp(text)}
    )


def sequence_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse ``updated_at`` with :func:`timed` and reject versions without a valid timestamp."""
    return reject_nulls(timed(deliveries), ["updated_at"])


def get_latest_orders(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return each order's latest version, pruning to the given columns to reduce shuffle size."""
    versions = filter_valid_rows(sequence_deliveries(deliveries))
    return ORDER_UPSERT.combine(
        versions.select("order_id", *ORDER_UPSERT.order, *columns)
    )


def orders_upsert_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Keep a table of current orders from the stream of their versions (SCD type 1)."""
    store = Store.of_job(spark, warehouse, "orders_upsert_stream")
    versions = sequence_deliveries(
        stream_table(spark, source_dir, "shop_orders", store.path)
    )
    run_available_now(versions, store, make_merge_writer("orders", ORDER_UPSERT))
    return store.read("orders").select(
        "order_id",
        "delivery_id",
        "shop",
        "updated_at",
        "financial_status",
        "fulfillment_status",
        to_decimal(F.col("total_price")).alias("total_price"),
        F.col("customer.id").alias("customer_id"),
        F.array_size("line_items").alias("line_count"),
    )


def orders_history_stream(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Track order status and price history (SCD type 2), inserting late versions by event time."""
    store = Store.of_job(spark, warehouse, "orders_history_stream")
    columns = ["order_id", "delivery_id", "updated_at", *TRACKED_COLUMNS]
    versions = sequence_deliveries(
        stream_table(spark, source_dir, "shop_orders", store.path, columns)
    )
    history_rule = HistoryRule(
        ["order_id"], "updated_at", tiebreak=["delivery_id"], tracked=TRACKED_COLUMNS
    )
    run_available_now(versions, store, make_merge_writer("order_history", history_rule))
    return store.read("order_history").select(
        "order_id", "valid_from", "valid_to", "is_current", *TRACKED_COLUMNS
    )


def order_line_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the line items of each order's latest version, so removed items are excluded."""
    deliveries = read_table(spark, source_dir, "shop_orders")
    parent_columns = ["shop", "currency", "customer_id"]
    orders = get_latest_orders(
        deliveries.withColumn("customer_id", F.col("customer.id")),
        *parent_columns,
        "line_items",
    )
    return explode_children(orders, "line_items", ["order_id", *parent_columns]).select(
        "order_id",
        "position",
        *parent_columns,
        F.col("child.id").alias("line_id"),
        "child.sku",
        "child.quantity",
        to_decimal(F.col("child.price")).alias("price"),
    )


def orders_flat_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten current orders for tools without nested types: structs to columns, arrays to JSON."""
    array_columns = ["line_items", "refunds", "fulfillments"]
    deliveries = read_table(spark, source_dir, "shop_orders")
    orders = get_latest_orders(
        deliveries, "shop", *TRACKED_COLUMNS, "currency", "customer", *array_columns
    )
    flattened = nested_to_json(flatten_structs(orders))
    return flattened.withColumnsRenamed(
        {name: f"{name}_json" for name in array_columns}
    )


def order_refund_append(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append refunds, deduplicating across order versions by keeping the earliest delivery.

    A stored refund is updated only by a late-arriving delivery that was fetched before it.
    """
    store = Store.of_job(spark, warehouse, "order_refund_append")
    keys = ["order_id", "refund_id"]

    def write_batch(deliveries: DataFrame, transaction: Transaction) -> None:
        exploded = (
            explode_children(
                deliveries, "refunds", ["order_id", "shop", *ARRIVAL_ORDER]
            )
            .withColumn("refund_id", F.col("child.id"))
            .filter(F.isnotnull("refund_id"))
        )
        refunds = earliest_per_key(exploded, keys, [*ARRIVAL_ORDER, "position"]).select(
            *keys,
            "shop",
            iso_timestamp(F.col("child.created_at")).alias("created_at"),
            "child.note",
            "child.restock",
            F.struct(-F.unix_micros("fetched_at"), -F.col("delivery_id")).alias(
                "earliness"
            ),
        )
        if (stored := store.read_if_present("refunds")) is not None:
            join_conditions = [refunds[key].eqNullSafe(stored[key]) for key in keys]
            join_conditions.append(stored["earliness"] >= refunds["earliness"])
            refunds = refunds.join(stored, join_conditions, "left_anti")
        transaction.merge("refunds", refunds, Upsert(keys, ["earliness"]))

    load_incremental(
        store, read_table(spark, source_dir, "shop_orders"), write_batch, ARRIVAL_ORDER
    )
    return store.read("refunds").drop("earliness")


def order_fulfillment_slice(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    first_watermark: Instant = "2025-03-16T00:00:00Z",
    run_start: Instant = "2025-03-31T00:00:00Z",
) -> DataFrame:
    """Merge changed fulfillments, considering only orders updated since the watermark.

    A fulfillment without a valid timestamp cannot be compared with the watermark, so it is treated
    as changed. The table stores one array per order. Unchanged stored fulfillments are matched by
    ID and moved to their current array position; those no longer on the order are removed.
    """
    store = Store.of_job(spark, warehouse, "order_fulfillment_slice")
    watermark = store.progress.get("watermark", first_watermark)
    since = instant(watermark)
    until = instant(run_start)
    updated_at = F.col("updated_at")

    # Filter before the shuffle: a pre-watermark version cannot be the latest of a changed order.
    recent = read_table(spark, source_dir, "shop_orders").filter(
        iso_timestamp(updated_at) >= since
    )
    changed_orders = get_latest_orders(recent, "shop", "fulfillments").filter(
        updated_at <= until
    )
    stored = store.read_if_present("fulfillments")
    if stored is not None:
        previous = stored.select("order_id", F.col("fulfillments").alias("earlier"))
        previous = fetch_by_ids(previous, recent.select("order_id"))
        changed_orders = changed_orders.join(previous, "order_id", "left")

    def merge_fulfillment(child: Column) -> Column:
        child_ts = iso_timestamp(child["updated_at"])
        is_changed = child_ts.isNull() | ((child_ts > since) & (child_ts <= until))
        updated = F.when(is_changed, child.withField("updated_at", child_ts))
        if stored is None:
            return updated
        return updated.otherwise(
            F.get(F.filter("earlier", lambda old: old["id"] == child["id"]), 0)
        )

    updates = changed_orders.withColumn(
        "fulfillments", F.transform("fulfillments", merge_fulfillment)
    )
    with store.transaction() as transaction:
        upsert_rule = Upsert(["order_id"], ["run"])
        transaction.merge(
            "fulfillments", updates.withColumn("run", F.lit(store.version)), upsert_rule
        )
        transaction.progress["watermark"] = max_instant(
            watermark, run_start
        ).isoformat()
    exploded = explode_children(
        store.read("fulfillments"), "fulfillments", ["order_id", "shop"]
    )
    return exploded.filter(F.isnotnull("child.id")).select(
        "order_id",
        "position",
        F.col("child.id").alias("fulfillment_id"),
        "shop",
        *(f"child.{name}" for name in ("updated_at", "status", "tracking_number")),
    )


def suppress_delivered(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Emit only the deliveries that change an order, even if its cursor did not advance.

    A late-arriving delivery changes the baseline for those fetched after it, so change detection
    is rerun on all deliveries of that order and the stored results are updated.
    """
    store = Store.of_job(spark, warehouse, "suppress_delivered")
    source = read_table(spark, source_dir, "shop_orders")
    delivery_keys = ["order_id", *ARRIVAL_ORDER]

    def detect_changes(
        deliveries: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        changed = drop_unchanged_deliveries(
            deliveries, ["order_id"], ARRIVAL_ORDER, "updated_at", previous
        )
        return changed.select(*delivery_keys, "reason", F.lit(False).alias(DELETED))

    def reconcile_changes(batch: DataFrame) -> DataFrame:
        previous = materialize(
            fetch_by_ids(store.read("last_delivered"), batch.select("order_id"))
        )
        earliest = batch.groupBy("order_id").agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
        )
        out_of_order = previous.join(earliest, "order_id").filter(
            F.col("first") <= F.struct(*ARRIVAL_ORDER)
        )
        if (late_ids := materialize(out_of_order.select("order_id"))).isEmpty():
            return detect_changes(batch, previous)
        in_order = (
            df.join(late_ids, "order_id", "left_anti") for df in (batch, previous)
        )
        retractions = fetch_by_ids(store.read("deliveries"), late_ids).select(
            *delivery_keys, "reason"
        )
        changes = detect_changes(*in_order).unionByName(
            detect_changes(fetch_by_ids(source, late_ids))
        )
        return changes.unionByName(retractions.withColumn(DELETED, F.lit(True)))

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        changes = (
            reconcile_changes(batch)
            if "deliveries" in store.tables
            else detect_changes(batch)
        )
        ranked = changes.withColumn(
            "rank", F.struct(F.lit(store.version), ~F.col(DELETED))
        )
        transaction.merge("deliveries", ranked, Upsert(delivery_keys, ["rank"]))
        transaction.merge("last_delivered", batch, Upsert(["order_id"], ARRIVAL_ORDER))

    load_incremental(store, source, write_batch, ARRIVAL_ORDER)
    return store.read("deliveries").select(
        "delivery_id", "order_id", "fetched_at", "reason"
    )


def cursor_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shop's latest cursor by parsed value, regardless of UTC offset or digit count."""
    deliveries = read_table(spark, source_dir, "shop_orders")
    cursors = deliveries.select("delivery_id", "shop", "updated_at").distinct()
    return text_watermarks(cursors, ["shop"], "updated_at")


def orders_past_text_cursor(
    spark: SparkSession, source_dir: str, synced_until: Instant = "2025-03-16T00:00:00Z"
) -> DataFrame:
    """Return the versions past their shop's watermark, for timestamp, numeric or text cursors.

    Watermarks are computed from all deliveries fetched up to ``synced_until``. Timestamp cursors
    are also returned as ``cursor_in_utc``, a canonical string that sorts chronologically.
    """
    deliveries = read_table(spark, source_dir, "shop_orders")
    synced = slice_since(deliveries, "fetched_at", until=synced_until)
    watermarks = text_watermarks(synced, ["shop"], "updated_at").select(
        "shop", "family", "watermark"
    )
    cursors = deliveries.select("delivery_id", "order_id", "shop", "updated_at")
    unsynced = slice_by_text_cursor(
        cursors, materialize(watermarks), "updated_at"
    ).distinct()
    return unsynced.withColumn("cursor_in_utc", canonical_time(F.col("updated_at")))


def balanced_slices(spark: SparkSession, source_dir: str, slices: int = 4) -> DataFrame:
    """Partition orders by last fetch time into equal-sized slices for parallel reads."""
    deliveries = read_table(spark, source_dir, "shop_orders")
    orders = deliveries.groupBy("order_id").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    return partitioning.balanced_slices(orders, ["last_fetched_at", "order_id"], slices)
