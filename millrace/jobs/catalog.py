"""Catalog of source tables available to pipeline specs, with their flow types, keys and cursors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs import (
    analytics_feeds,
    crm,
    fhir,
    imaging,
    mail,
    odata,
    registers,
    sheets,
    shop,
    surveys,
    videos,
    workplace,
)
from millrace.operators.hl7 import explode_segments, validate_files, split_messages
from millrace.operators.screening import rejected
from millrace.plans.loads import Parser
from millrace.sinks.rules import Upsert
from millrace.sources.catalog import Flow
from millrace.sources.hl7 import decode_files
from millrace.sources.landing import LandedTable
from millrace.sources.pages import RECORD_ARRIVAL_COLUMNS, PAGE_ARRIVAL_COLUMNS

_DELIVERY_TIEBREAK = ("delivery_id",)


def _build_feed_table(
    feed: str,
    parser: Parser,
    flow: Flow,
    keys: Sequence[str],
    cursor: str = "fetched_at",
    tiebreak: Sequence[str] = RECORD_ARRIVAL_COLUMNS,
) -> LandedTable:
    def parse_records(pages: DataFrame) -> DataFrame:
        return parser(pages.filter(F.col("feed") == feed))

    return LandedTable("api_pages", flow, keys, cursor, tiebreak, parse_records)


def _build_merged_table(
    feeds: Sequence[str],
    parser: Parser,
    rule: Upsert,
    output_transform: Parser | None = None,
) -> LandedTable:
    """Build a CDC table definition that reuses the corresponding job's upsert rule."""

    def parse_records(pages: DataFrame) -> DataFrame:
        return parser(pages.filter(F.col("feed").isin(*feeds)))

    cursor, *tiebreak = rule.order
    order = cursor, tiebreak or [cursor]
    return LandedTable(
        "api_pages", Flow.CDC, rule.keys, *order, parse_records, output_transform
    )


def _parse_stock_changes(pages: DataFrame) -> DataFrame:
    """Parse the delta feed, sequencing by arrival only, even for a delete and upsert on one page."""
    return odata.parse_stock_changes(pages).withColumn(
        "arrival", F.struct(*RECORD_ARRIVAL_COLUMNS)
    )


def _parse_hl7_segments(landed: DataFrame) -> DataFrame:
    files = decode_files(landed)
    segments = explode_segments(split_messages(files)).drop("patterns")
    rejected_files = rejected(validate_files(files)).drop("text")
    return segments.unionByName(rejected_files, allowMissingColumns=True)


SOURCE_TABLES = {
    "app_events": LandedTable(
        "app_events", Flow.APPEND, ["uuid"], "server_upload_time"
    ),
    "chat_channels": LandedTable("chat_channels", Flow.SNAPSHOT, ["channel_id"]),
    "chat_messages": LandedTable(
        "chat_messages",
        Flow.CDC,
        ["message_id"],
        "last_modified_at",
        _DELIVERY_TIEBREAK,
    ),
    "crm_records": LandedTable(
        "crm_records",
        Flow.CDC_WITH_DELETES,
        crm.KEYS,
        "updated_at",
        _DELIVERY_TIEBREAK,
        crm.record_changes,
    ),
    "event_frames": LandedTable("event_frames", Flow.APPEND, ["webid"], "start_time"),
    "fhir_resources": LandedTable(
        "fhir_bundles",
        Flow.CDC,
        ["resource_type", "id"],
        "last_updated",
        fhir.ARRIVAL_ORDER,
        fhir.any_resources,
    ),
    "hl7_segments": LandedTable(
        "hl7_files",
        Flow.APPEND,
        ["file_name", "message_no", "segment_no"],
        "create_time",
        shape=_parse_hl7_segments,
    ),
    "member_snapshots": LandedTable(
        "member_snapshots", Flow.SNAPSHOT, ["member_id"], "snapshot_at"
    ),
    "plant_elements": LandedTable("plant_elements", Flow.SNAPSHOT, ["webid"]),
    "sensor_values": LandedTable(
        "sensor_values", Flow.APPEND, ["tag_webid", "ts"], "received_at"
    ),
    "shop_orders": LandedTable(
        "shop_orders",
        Flow.CDC,
        ["order_id"],
        "updated_at",
        _DELIVERY_TIEBREAK,
        shop.timed,
    ),
    "catalog_attributes": _build_feed_table(
        "catalog_attributes",
        registers.catalog_attributes,
        Flow.CDC,
        ["id"],
        "last_modified",
    ),
    "commits": _build_feed_table(
        "commits", workplace.flat_commits, Flow.APPEND, ["sha"], "committer_date"
    ),
    "company_officers": _build_merged_table(
        ["company_officers", "company_watchlist"],
        registers.register_entries,
        Upsert(["feed", "resource"], PAGE_ARRIVAL_COLUMNS),
        registers.watched_officers,
    ),
    "dashboard_series": _build_merged_table(
        ["user_series"],
        analytics_feeds.series_points,
        analytics_feeds.CHART_POINT_UPSERT,
    ),
    "exported_events": _build_feed_table(
        "event_lines",
        analytics_feeds.exported_events,
        Flow.CDC,
        ["insert_id"],
        "event_time",
    ),
    "hr_jobs": _build_feed_table(
        "hr_jobs",
        odata.job_records,
        Flow.CDC,
        ["user_id", "start_date"],
        "last_modified",
    ),
    **{
        f"imaging_{level.name}": _build_merged_table(
            level.feeds, level.entries, imaging.ENTRY_UPSERT, level.current
        )
        for level in (imaging.INSTANCE_LEVEL, imaging.SERIES_LEVEL)
    },
    "imaging_studies": _build_feed_table(
        "dicom_studies", imaging.studies, Flow.CDC, ["study_instance_uid"]
    ),
    "installs": _build_feed_table(
        "install_csv",
        analytics_feeds.reported_installs,
        Flow.CDC,
        ["install_id", "event_time"],
    ),
    "mail_messages": _build_merged_table(
        mail.FEEDS, mail.message_facts, mail.FACT_UPSERT, mail.current_messages
    ),
    "sheet_cells": _build_merged_table(
        ["sheet_grid"], sheets.fetched_grids, sheets.GRID_UPSERT, sheets.sheet_cells
    ),
    "stock": _build_feed_table(
        "odata_delta",
        _parse_stock_changes,
        Flow.CDC_WITH_DELETES,
        odata.STOCK_KEYS,
        "arrival",
    ),
    "survey_questions": _build_merged_table(
        ["survey_details"],
        surveys.fetched_definitions,
        surveys.DEFINITION_UPSERT,
        surveys.listed_questions,
    ),
    "survey_responses": _build_feed_table(
        "survey_responses",
        surveys.exported_responses,
        Flow.APPEND,
        ["survey_id", "response_id"],
        "recorded_date",
    ),
    "ticket_comments": _build_feed_table(
        "ticket_events",
        workplace.ticket_comments,
        Flow.CDC,
        ["id"],
        "updated_at",
        [*RECORD_ARRIVAL_COLUMNS, "comment_no"],
    ),
    "timesheets": _build_feed_table(
        "timetrack",
        workplace.tracked_time,
        Flow.APPEND,
        ["user_id", "work_date", "task_id"],
    ),
    "video_results": _build_merged_table(
        ["video_search"],
        videos.result_pages,
        videos.SEARCH_PAGE_UPSERT,
        videos.ranked_results,
    ),
    "web_reports": _build_feed_table(
        "web_report",
        analytics_feeds.report_rows,
        Flow.CDC,
        ["property_id", *analytics_feeds.WEB_DIMENSIONS],
    ),
    "well_records": _build_feed_table(
        "well_records", registers.well_records, Flow.CDC, ["id"], "modify_time"
    ),
    "work_item_revisions": _build_feed_table(
        "work_revisions",
        workplace.item_revisions,
        Flow.APPEND,
        ["organization", "work_item_id", "rev"],
    ),
}
