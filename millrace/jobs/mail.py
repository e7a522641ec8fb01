"""Mailbox sync from a history log of changed messages and separately fetched message snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.times import epoch_millis
from millrace.functions.values import null_to_empty_array
from millrace.operators.relations import fetch_by_ids
from millrace.operators.screening import RAW_TEXT, REJECT_REASON
from millrace.plans.loads import load_incremental
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    explode_nested,
    read_feed,
    project_records,
    unwrap_records,
)

FEEDS = ("mail_history", "mail_messages")
KEYS = ("mailbox", "message_id")
_COLUMNS = (
    *KEYS,
    "deleted",
    "history_id",
    "thread_id",
    "label_ids",
    "snippet",
    "internal_date",
)

# Deletes are final. The earliest history ID ranks highest for deletes, the latest for snapshots.
FACT_UPSERT = Upsert([*KEYS, "fact"], ["rank"])
_MESSAGE_UPSERT = Upsert(KEYS, ["deleted", "rank"])
_THREAD_UPSERT = Upsert(["mailbox", "thread_id"], ["rank"])
_CURSOR_UPSERT = Upsert(["mailbox"], ["history_id"])


def mailbox_history_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest snapshot or tombstone of every message in a mailbox's history.

    Also maintains ``deleted_threads`` and ``positions``, each mailbox's history ID to resume from.
    """
    store = Store.of_job(spark, warehouse, "mailbox_history_sync")
    load_incremental(store, read_feed(spark, source_dir, *FEEDS), _apply_pages)
    return store.read("messages").select(*_COLUMNS)


def message_facts(pages: DataFrame) -> DataFrame:
    """Parse both feeds into rows whose ``fact`` is ``added``, ``deleted`` or ``copy``."""
    return _parse_facts_and_entries(pages).filter(
        F.isnotnull("message_id") | F.isnotnull(REJECT_REASON)
    )


def current_messages(facts: DataFrame) -> DataFrame:
    """Return tombstones for deleted messages and the latest snapshot of other added messages."""
    return _resolve_message_state(facts).select(*_COLUMNS)


def _parse_history_facts(pages: DataFrame) -> DataFrame:
    """Explode each history entry into a row per added or deleted message, plus one for itself."""
    entry = Json("record")

    def extract_message_refs(field_name: str, fact_type: str) -> Column:
        def build_message_ref(item: Json) -> Column:
            id_fields = {"message_id": "id", "thread_id": "threadId"}
            return (
                item["message"].texts(**id_fields).withField("fact", F.lit(fact_type))
            )

        return null_to_empty_array(entry[field_name].each(build_message_ref))

    message_refs = F.concat(
        extract_message_refs("messagesAdded", "added"),
        extract_message_refs("messagesDeleted", "deleted"),
    )
    columns = {
        "mailbox": F.col("resource"),
        "history_id": entry["id"].long(),
        "named": message_refs,
    }
    entries = project_records(unwrap_records(pages, "history"), columns)
    rows = explode_nested(entries, F.array_append("named", None), "mention_no", "named")
    return rows.select("*", "named.*").drop("named", "mention_no")


def _parse_snapshot_facts(pages: DataFrame) -> DataFrame:
    """Parse each message snapshot, with the history ID at which it was taken."""
    message = Json("record")
    columns = {
        "mailbox": F.col("resource"),
        "message_id": message["id"].text(),
        "fact": F.lit("copy"),
        "history_id": message["historyId"].long(),
        "thread_id": message["threadId"].text(),
        "label_ids": message["labelIds"].each(Json.text),
        "snippet": message["snippet"].text(),
        "internal_date": epoch_millis(message["internalDate"].long()),
    }
    return project_records(
        unwrap_records(pages, "messages"), columns, required=["message_id"]
    )


def _parse_facts_and_entries(pages: DataFrame) -> DataFrame:
    history_pages, snapshot_pages = (
        pages.filter(F.col("feed") == feed) for feed in FEEDS
    )
    rows = _parse_history_facts(history_pages).unionByName(
        _parse_snapshot_facts(snapshot_pages), allowMissingColumns=True
    )
    sign = F.when(F.col("fact") == "deleted", -1).otherwise(1)
    return rows.withColumn(
        "rank",
        F.struct((sign * F.col("history_id")).alias("id"), *RECORD_ARRIVAL_COLUMNS),
    )


def _resolve_message_state(facts: DataFrame) -> DataFrame:
    fact_type = F.col("fact")
    rows = facts.withColumn("deleted", F.col("fact") == "deleted")
    top_ranked_fact = F.max_by(
        F.struct(*_COLUMNS, "rank"), F.struct("deleted", fact_type == "copy", "rank")
    )
    is_resolved = F.bool_or("deleted") | (
        F.bool_or(fact_type == "added") & F.bool_or(fact_type == "copy")
    )
    messages = rows.groupBy(*KEYS).agg(
        top_ranked_fact.alias("message"), is_resolved.alias("is_known")
    )
    return messages.filter("is_known").select("message.*")


def _apply_pages(pages: DataFrame, transaction: Transaction) -> None:
    """Merge pages, storing facts because an entry and its snapshot may arrive in different runs."""
    rows = transaction.set_aside(
        transaction.cached(_parse_facts_and_entries(pages)),
        [*RECORD_ARRIVAL_COLUMNS, RAW_TEXT],
    )
    history_entries = rows.filter("fact IS DISTINCT FROM 'copy'")
    facts = rows.dropna(subset="message_id")
    deleted_threads = rows.filter("fact = 'deleted'").select(
        *_THREAD_UPSERT.keys, "history_id", "rank"
    )
    transaction.merge(
        "deleted_threads", deleted_threads.dropna(subset="thread_id"), _THREAD_UPSERT
    )
    transaction.merge(
        "positions", history_entries.select("mailbox", "history_id"), _CURSOR_UPSERT
    )
    transaction.merge("facts", facts, FACT_UPSERT)
    if (stored_facts := transaction.store.read_if_present("facts")) is not None:
        facts = facts.unionByName(fetch_by_ids(stored_facts, facts.select(*KEYS)))
    transaction.merge("messages", _resolve_message_state(facts), _MESSAGE_UPSERT)
