"""Video search jobs. Each polling run returns paginated results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.documents import Json
from millrace.functions.values import struct_of
from millrace.operators.changes import DELETED, drop_deletes
from millrace.operators.ordered import OrderedRows
from millrace.operators.relations import fetch_by_ids, join_summary
from millrace.plans.loads import load_incremental
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.pages import PAGE_ARRIVAL_COLUMNS, read_feed, parse_readable_pages
from millrace.workspace import materialize

# Deduplicate by query and page token, keeping the earliest page of the latest run.
SEARCH_PAGE_UPSERT = Upsert(["search_query", "page"], ["run_started_at", "earliness"])


def video_search_snapshot(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Replace the stored results of each search that was rerun.

    Only new pages are parsed, and only the results of the affected searches are renumbered.
    """
    store = Store.of_job(spark, warehouse, "video_search_snapshot")

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        pages = result_pages(batch)
        if "results" in store.tables:
            searches = batch.select(F.col("resource").alias("search_query"))
            pages = pages.union(
                fetch_by_ids(store.read("results"), searches).select(pages.columns)
            )
        with_offsets = _with_result_offsets(
            materialize(SEARCH_PAGE_UPSERT.combine(pages))
        )
        updates = with_offsets.withColumn("revision", F.lit(store.version))
        transaction.merge(
            "results", updates, Upsert(SEARCH_PAGE_UPSERT.keys, ["revision"])
        )

    load_incremental(store, read_feed(spark, source_dir, "video_search"), write_batch)
    return _explode_results(store.read("results"))


def result_pages(pages: DataFrame) -> DataFrame:
    """Parse the search results from each readable page."""
    document = Json("document")
    reverse_arrival_order = struct_of(
        time=-F.unix_micros("fetched_at"), page=-F.col("page_id")
    )
    return parse_readable_pages(pages, "items").select(
        F.col("resource").alias("search_query"),
        struct_of(token=document["pageToken"].text()).alias("page"),
        "run_started_at",
        *PAGE_ARRIVAL_COLUMNS,
        reverse_arrival_order.alias("earliness"),
        document["items"].each(_parse_search_result).alias("results"),
    )


def ranked_results(pages: DataFrame) -> DataFrame:
    """Return the results of each search's latest run, numbered across its deduplicated pages."""
    return _explode_results(drop_deletes(_with_result_offsets(pages)))


def _with_result_offsets(pages: DataFrame) -> DataFrame:
    """Add each page's result offset as ``before`` and mark pages from earlier runs as deleted."""
    last_runs = pages.groupBy("search_query").agg(
        F.max("run_started_at").alias("last_run")
    )
    is_stale = ~F.col("run_started_at").eqNullSafe(F.col("last_run"))
    flagged = join_summary(pages, last_runs, ["search_query"]).withColumn(
        DELETED, is_stale
    )
    result_count = F.when(F.col(DELETED), 0).otherwise(F.size("results"))
    ordered = OrderedRows.of(
        flagged.drop("last_run"), ["search_query"], PAGE_ARRIVAL_COLUMNS
    )
    totals = ordered.with_running_total("before", result_count).rows
    return totals.withColumn("before", F.col("before") - result_count)


def _explode_results(pages: DataFrame) -> DataFrame:
    results = pages.select("*", F.posexplode("results").alias("position", "result"))
    index = (F.col("before") + F.col("position")).cast("int")
    return results.select("search_query", index.alias("result_index"), "result.*")


def _parse_search_result(item: Json) -> Column:
    return struct_of(
        video_id=item["id"]["videoId"].text(),
        channel_id=item["id"]["channelId"].text(),
        title=item["snippet"]["title"].text(),
        published_at=item["snippet"]["publishedAt"].text(),
    )
