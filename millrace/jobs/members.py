"""Team memberships, which the source provides only as full snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import instant
from millrace.operators.snapshots import build_change_feed
from millrace.plans.listings import (
    SnapshotWriter,
    apply_snapshots,
    make_scd1_writer,
    make_scd2_writer,
)
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.tables import read_table

KEYS = ("member_id",)
VALUES = ("team_id", "user_id", "display_name", "email", "roles")


def members_snapshot_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Sync members to the latest snapshot (SCD Type 1), recording when each row last changed."""
    store = Store.of_job(spark, warehouse, "members_snapshot_sync")
    _apply_snapshots(source_dir, store, make_scd1_writer("members", KEYS))
    return store.read("members").select(*KEYS, *VALUES, "changed_at")


def members_snapshot_history(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 membership history; point-in-time queries reproduce each snapshot."""
    store = Store.of_job(spark, warehouse, "members_snapshot_history")
    _apply_snapshots(source_dir, store, make_scd2_writer("member_history", KEYS))
    validity_columns = ["valid_from", "valid_to", "is_current"]
    return store.read("member_history").select(*KEYS, *validity_columns, *VALUES)


def full_list_upsert(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert every snapshot without deleting, for a source whose snapshots may be incomplete."""
    store = Store.of_job(spark, warehouse, "full_list_upsert")

    def upsert_snapshot(
        snapshot: DataFrame, snapshot_at: datetime, transaction: Transaction
    ) -> None:
        updates = snapshot.withColumn("last_seen_at", instant(snapshot_at))
        transaction.merge("members", updates, Upsert(KEYS, ["last_seen_at"]))

    _apply_snapshots(source_dir, store, upsert_snapshot)
    return store.read("members").select(*KEYS, "last_seen_at", *VALUES)


def snapshot_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    snapshots = read_table(spark, source_dir, "member_snapshots")
    return build_change_feed(snapshots, KEYS, "snapshot_at", VALUES).drop("old", "new")


def _apply_snapshots(source_dir: str, store: Store, writer: SnapshotWriter) -> None:
    snapshots = read_table(store.spark, source_dir, "member_snapshots")
    apply_snapshots(store, snapshots, "snapshot_at", writer)
