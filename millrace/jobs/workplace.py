"""Jobs for workplace tools: help-desk tickets, commits, work items and timesheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.text import split_once
from millrace.plans.loads import load_records
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store
from millrace.sources.pages import (
    RECORD_ARRIVAL_COLUMNS,
    explode_nested,
    read_feed,
    project_records,
    unwrap_records,
)

WORK_ITEMS_URL = "https://work.example"


def ticket_comment_sync(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest version of each comment found in the child events of ticket events."""
    store = Store.of_job(spark, warehouse, "ticket_comment_sync")
    upsert_rule = Upsert(["id"], ["updated_at", *RECORD_ARRIVAL_COLUMNS, "comment_no"])
    pages = read_feed(spark, source_dir, "ticket_events")
    comments = load_records(store, pages, ticket_comments, "comments", upsert_rule)
    return comments.drop(*RECORD_ARRIVAL_COLUMNS, "comment_no")


def ticket_comments(pages: DataFrame) -> DataFrame:
    """Extract comments, inheriting IDs and timestamps from the parent event.

    Any key present on the comment overrides the inherited value, even if it is null.
    """
    record = Json("record")
    inherited_keys = ("id", "ticket_id", "created_at", "updated_at")
    events = unwrap_records(pages, "ticket_events").withColumns(
        {f"event_{key}": record[key].variant() for key in inherited_keys}
    )
    comment_events = F.filter(
        record["child_events"].elements(),
        lambda child: Json(child)["event_type"].cast("string") == "Comment",
    )
    merged = {
        key: record[key].overriding(Json(f"event_{key}")) for key in inherited_keys
    }
    columns = {
        "id": merged["id"].long(),
        "ticket_id": merged["ticket_id"].long(),
        "created_at": merged["created_at"].timestamp(),
        "updated_at": merged["updated_at"].timestamp(),
        "body": record["body"].text(),
        "is_public": record["public"].boolean(),
    }
    comments = explode_nested(events, comment_events, "comment_no")
    return project_records(
        comments,
        columns,
        ["id", "updated_at"],
        keep=[*RECORD_ARRIVAL_COLUMNS, "comment_no"],
    )


def commit_history_load(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append flattened commits with their repository owner and name."""
    store = Store.of_job(spark, warehouse, "commit_history_load")
    pages = read_feed(spark, source_dir, "commits")
    return load_records(store, pages, flat_commits, "commits").drop("fetched_at")


def flat_commits(pages: DataFrame) -> DataFrame:
    """Flatten commits, parsing the repository from the page's ``owner/name`` resource."""
    record = Json("record")
    commit = record["commit"]
    owner, name = split_once(F.col("resource"), "/")
    columns = {
        "sha": record["sha"].text(),
        "repository_owner": owner,
        "repository_name": name,
        "message": commit["message"].text(),
        "author_name": commit["author"]["name"].text(),
        "author_email": commit["author"]["email"].text(),
        "author_date": commit["author"]["date"].timestamp(),
        "committer_date": commit["committer"]["date"].timestamp(),
        "author_login": record["author"]["login"].text(),
    }
    return project_records(unwrap_records(pages), columns)


def work_item_revision_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    base_url: str = WORK_ITEMS_URL,
) -> DataFrame:
    """Append work-item revisions, extracting the state and date from their schemaless fields."""
    store = Store.of_job(spark, warehouse, "work_item_revision_load")
    pages = read_feed(spark, source_dir, "work_revisions")
    revisions = load_records(
        store, pages, lambda batch: item_revisions(batch, base_url), "revisions"
    )
    return revisions.drop("fetched_at")


def item_revisions(pages: DataFrame, base_url: str = WORK_ITEMS_URL) -> DataFrame:
    """Parse work-item revisions and build their URLs, which the source does not provide."""
    revision = Json("record")
    fields = revision["fields"]
    item_id = revision["id"].long()
    rev = revision["rev"].long()
    url = F.format_string(
        "%s/%s/%s/workItems/%d/revisions/%d",
        F.lit(base_url),
        "account",
        "resource",
        item_id,
        rev,
    )
    columns = {
        "organization": F.col("account"),
        "board": F.col("resource"),
        "work_item_id": item_id,
        "rev": rev,
        "revised_date": fields["System.RevisedDate"].text(),
        "state": fields["System.State"].text(),
        "url": F.when(item_id.isNotNull() & rev.isNotNull(), url),
        "fields_json": fields.json(),
    }
    return project_records(unwrap_records(pages, "values"), columns)


def timesheet_load(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append one row per user, day and task from time-tracking pages."""
    store = Store.of_job(spark, warehouse, "timesheet_load")
    pages = read_feed(spark, source_dir, "timetrack")
    timesheets = load_records(store, pages, tracked_time, "timesheets")
    return timesheets.drop("fetched_at").withColumnRenamed("position", "entry_no")


def tracked_time(pages: DataFrame) -> DataFrame:
    """Explode each user's daily entry into task rows that inherit its user ID and date."""
    record = Json("record")
    daily_entries = unwrap_records(pages, "data").withColumns(
        {"user_id": record["userId"].long(), "work_date": record["date"].date()}
    )
    tasks = explode_nested(daily_entries, record["records"].elements(), "record_no")
    columns = {"task_id": record["taskId"].long(), "minutes": record["time"].long()}
    return project_records(
        tasks,
        columns,
        keep=[*RECORD_ARRIVAL_COLUMNS, "record_no", "user_id", "work_date"],
    )
