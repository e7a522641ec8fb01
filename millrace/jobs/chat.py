"""Ingest and report on chat messages and replies from a per-channel change feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.instants import Instant
from millrace.operators.incremental import (
    slice_per_key,
    slice_since,
    watermarks_per_key,
)
from millrace.operators.ordered import top_n_per_key
from millrace.operators.reports import row_counts
from millrace.operators.screening import filter_valid_rows, reject_nulls
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.landing import stream_table
from millrace.sources.tables import read_table
from millrace.streaming.flows import run_available_now, make_merge_writer
from millrace.workspace import materialize

MESSAGE_UPSERT = Upsert(
    ["message_id"], order=["last_modified_at", "removed", "delivery_id"]
)


def sequence_deliveries(deliveries: DataFrame) -> DataFrame:
    """Sequence tombstones by fetch time and reject other rows with a null cursor."""
    sequence = F.when(F.col("removed"), F.col("fetched_at")).otherwise(
        F.col("last_modified_at")
    )
    kind = F.when(F.isnull("reply_to_id"), "message").otherwise("reply")
    changes = deliveries.withColumns({"last_modified_at": sequence, "kind": kind})
    return reject_nulls(changes, ["last_modified_at"])


def get_active_posts(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return current, non-deleted messages and replies with ``kind`` and the given columns."""
    changes = filter_valid_rows(sequence_deliveries(deliveries))
    projected = changes.select("message_id", "kind", *MESSAGE_UPSERT.order, *columns)
    return MESSAGE_UPSERT.combine(projected).filter(~F.col("removed"))


def chat_message_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert posts into ``posts/message`` and ``posts/reply``, soft-deleting removed posts."""
    store = Store.of_job(spark, warehouse, "chat_message_sync")
    changes = sequence_deliveries(
        stream_table(spark, source_dir, "chat_messages", store.path)
    )
    run_available_now(
        changes, store, make_merge_writer("posts", MESSAGE_UPSERT, split_by="kind")
    )
    is_active = ~F.col("removed")
    return store.read("posts").select(
        "message_id",
        "reply_to_id",
        "team_id",
        "channel_id",
        "last_modified_at",
        F.col("removed").alias("deleted"),
        F.when(is_active, F.col("sender.id")).alias("sender_id"),
        F.when(is_active, F.col("body.content")).alias("content"),
    )


def slice_per_channel(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    synced_until: Instant = "2025-03-16T00:00:00Z",
    run_start: Instant = "2025-03-31T00:00:00Z",
    lookback_seconds: float = 300,
) -> DataFrame:
    """Read each channel incrementally from its stored watermark and advance it independently.

    The rows read are returned and appended to ``deliveries`` in the same commit as the new
    watermarks. A new store is seeded with watermarks as if a sync had run at ``synced_until``.
    """
    store = Store.of_job(spark, warehouse, "slice_per_channel")
    deliveries = read_table(spark, source_dir, "chat_messages")
    cursor = "last_modified_at"
    columns = ["delivery_id", "channel_id", "message_id", cursor, "old_watermark"]

    def advance_watermarks(batch: DataFrame, transaction: Transaction) -> None:
        new_watermarks = watermarks_per_key(batch, ["channel_id"], cursor)
        transaction.merge(
            "watermarks", new_watermarks, Upsert(["channel_id"], order=["watermark"])
        )

    if "watermarks" not in store.tables:
        with store.transaction() as transaction:
            initial_batch = slice_since(deliveries, "fetched_at", until=synced_until)
            advance_watermarks(
                slice_since(initial_batch, cursor, until=synced_until), transaction
            )
    lookback = timedelta(seconds=lookback_seconds)
    run_id = store.version
    batch = slice_per_key(
        deliveries, store.read("watermarks"), cursor, run_start, lookback
    )
    deduplicated = materialize(
        batch.withColumn("old_watermark", batch.watermark).select(columns).distinct()
    )
    with store.transaction() as transaction:
        transaction.append("deliveries", deduplicated.withColumn("run", F.lit(run_id)))
        advance_watermarks(deduplicated, transaction)
    return (
        store.read("deliveries")
        .filter(F.col("run") == run_id)
        .join(store.read("watermarks"), "channel_id")
        .select(*columns, F.col("watermark").alias("new_watermark"))
    )


def recent_messages(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Return the most recently modified messages and replies, ranked separately, with previews."""
    preview = F.substring("body.content", 1, 100).alias("content_preview")
    posts = get_active_posts(
        read_table(spark, source_dir, "chat_messages"), "channel_id", preview
    )
    latest_posts = top_n_per_key(
        posts, ["kind"], [F.desc("last_modified_at"), "message_id"], count, "place"
    )
    return latest_posts.select(
        "kind",
        "place",
        "message_id",
        "channel_id",
        "last_modified_at",
        "content_preview",
    )


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the current rows in each chat table."""
    channels = read_table(spark, source_dir, "chat_channels")
    snapshots = read_table(spark, source_dir, "member_snapshots")
    latest_snapshot = snapshots.filter(
        F.col("snapshot_at") == snapshots.select(F.max("snapshot_at")).scalar()
    )
    dimension_tables = {
        "channels": channels,
        "teams": channels.select("team_id").distinct(),
        "members": latest_snapshot.select("member_id").distinct(),
    }
    post_counts = get_active_posts(read_table(spark, source_dir, "chat_messages")).agg(
        F.count_if(F.col("kind") == "message").alias("messages"),
        F.count_if(F.col("kind") == "reply").alias("message_replies"),
    )
    return row_counts(dimension_tables).union(
        post_counts.unpivot([], None, "table_name", "row_count")
    )


def messages_per_channel(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """Return the top channels by active message count, grouped by team name and channel name."""
    channels = read_table(spark, source_dir, "chat_channels")
    channel_names = channels.select(
        "channel_id", F.col("display_name").alias("channel_name")
    )
    team_names = channels.groupBy("team_id").agg(F.max("team_name").alias("team_name"))
    deliveries = read_table(spark, source_dir, "chat_messages")
    activity = (
        get_active_posts(deliveries, "team_id", "channel_id", "created_at")
        .filter(F.col("kind") == "message")
        .groupBy("team_id", "channel_id")
        .agg(*_activity_aggregates(F.count("*"), "last_modified_at", "created_at"))
        .join(channel_names, "channel_id", "left")
        .join(team_names, "team_id", "left")
        .groupBy("team_name", "channel_name")
        .agg(
            *_activity_aggregates(
                F.sum("message_count"), "latest_message", "oldest_message"
            )
        )
    )
    order = [
        F.desc("message_count"),
        *map(F.asc_nulls_last, ["team_name", "channel_name"]),
    ]
    return top_n_per_key(activity, [], order, count, "place").select(
        "place", *activity.columns
    )


def threads_with_replies(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return the top threads by active reply count."""
    deliveries = read_table(spark, source_dir, "chat_messages")
    preview = F.substring("body.content", 1, 80).alias("message_content")
    messages = (
        get_active_posts(deliveries, "subject", preview, "created_at")
        .filter(F.col("kind") == "message")
        .select("message_id", "subject", "message_content", "created_at")
    )
    replies = (
        get_active_posts(deliveries, "reply_to_id")
        .groupBy(F.col("reply_to_id").alias("message_id"))
        .agg(
            F.count("*").alias("reply_count"),
            F.max("last_modified_at").alias("latest_reply"),
        )
    )
    threads = messages.join(replies, "message_id")
    order = [F.desc("reply_count"), F.desc("latest_reply"), "message_id"]
    return top_n_per_key(threads, [], order, count, "place").select(
        "place", *threads.columns
    )


def _activity_aggregates(
    count: Column, modified_at: str, created_at: str
) -> list[Column]:
    return [
        count.alias("message_count"),
        F.max(modified_at).alias("latest_message"),
        F.min(created_at).alias("oldest_message"),
    ]
