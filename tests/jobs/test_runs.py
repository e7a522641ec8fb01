"""Tests for the auxiliary tables that jobs write and their incremental state across runs.

The names, messages and malformed pages in this module are synthetic test data.
"""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from millrace.filesystem import FileSystem
from millrace.operators.relations import EmptyWatchlistError
from millrace.operators.screening import RAW_TEXT, REJECT_REASON
from millrace.sinks.store import REJECTS_TABLE, SMALL_PART_SETTING, Store
from tests.expected import JOBS
from tests.helpers import at, land, get_query_plan, records, collect_tuples, values


class JobEnvironment:
    """A landing directory and warehouse that exposes the store of the most recently run job."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.pages = 0

    def land(self, table, *rows):
        land(self.folder, table, rows)

    def land_page(self, feed, body, resource="r"):
        self.pages += 1
        page = {
            "page_id": self.pages,
            "feed": feed,
            "account": "a",
            "resource": resource,
        }
        text = body if isinstance(body, str) else json.dumps(body)
        self.land("api_pages", page | {"fetched_at": at(self.pages), "body": text})

    def run(self, job, **settings):
        try:
            return JOBS[job](self.spark, str(self.folder), str(self.folder), **settings)
        finally:
            self.store = Store.of_job(self.spark, str(self.folder), job)


@pytest.fixture
def site(spark, tmp_path):
    return JobEnvironment(spark, tmp_path)


def test_sensor_load_resumes_after_stored_range_end(site):
    site.land(
        "sensor_values",
        *({"tag_webid": "t", "ts": at(s)} for s in (0, 60, 120, 180, 240)),
    )
    site.land("sensor_values", {"tag_webid": "other", "ts": at(100)})
    for second in (120, 90, 180):
        readings_df = site.run(
            "sensor_recorded_load", start="*-1m", run_start=at(second), tags=["t"]
        )
    assert values(readings_df, "ts") == [at(60), at(120), at(180)]
    assert "_ingested_at" in site.store.read("recorded").columns


def test_event_frame_is_appended_once_when_open_and_once_when_closed(site):
    site.land("event_frames", {"webid": "f", "start_time": at(0)})
    for run_start in (10, 20):
        assert site.run("event_frame_load", run_start=at(run_start)).count() == 1
    site.land("event_frames", {"webid": "f", "start_time": at(0), "end_time": at(25)})
    assert values(site.run("event_frame_load", run_start=at(30)), "end_time") == [
        at(25)
    ]
    assert values(site.store.read("frames"), "end_time") == [None, at(25)]


def test_stuck_object_type_is_reported_without_blocking_others(site, caplog):
    cursors = [("deals", 1), ("deals", 2), ("deals", 3), *[("tickets", 1)] * 3]
    site.land(
        "crm_records",
        *(
            {
                "delivery_id": delivery_id,
                "object_type": object_type,
                "updated_at": at(second),
            }
            for delivery_id, (object_type, second) in enumerate(cursors)
        ),
    )
    batches = (
        site.run("batch_cap_trimmed", first_watermark=at(0), cap=2) for _ in range(4)
    )
    assert [values(batch_df, "delivery_id") for batch_df in batches] == [
        [0],
        [1],
        [2],
        [],
    ]
    assert collect_tuples(site.store.read("watermarks")) == [("deals", at(3))]
    assert values(site.store.read("batches"), "delivery_id") == [0, 1, 2]
    assert collect_tuples(site.store.read("stuck")) == [("tickets",)]
    assert "more than 2 rows at one cursor" in caplog.text


def test_fulfillments_are_read_from_previous_run_start(site):
    def make_order(second, *update_seconds):
        status = f"v{second}"
        fulfillments = [
            {"id": s, "updated_at": at(s).isoformat(), "status": status}
            for s in update_seconds
        ]
        return {
            "order_id": 1,
            "updated_at": at(second).isoformat(),
            "fulfillments": fulfillments,
        }

    site.land("shop_orders", make_order(10, 5))
    site.run("order_fulfillment_slice", first_watermark=at(0), run_start=at(20))
    site.land("shop_orders", make_order(30, 5, 25))
    stored_df = site.run(
        "order_fulfillment_slice", first_watermark=at(0), run_start=at(40)
    )
    assert collect_tuples(stored_df, "fulfillment_id", "status") == [
        (5, "v10"),
        (25, "v30"),
    ]


def post(delivery_id, second, **columns):
    timestamps = {"last_modified_at": at(second), "fetched_at": at(second)}
    return {
        "delivery_id": delivery_id,
        "message_id": 1,
        "removed": False,
        **timestamps,
        **columns,
    }


def test_watermarks_are_tracked_per_channel(site):
    site.land(
        "chat_messages", post(1, 10, channel_id="quiet"), post(2, 50, channel_id="busy")
    )
    site.run("slice_per_channel", synced_until=at(0), run_start=at(60))
    site.land(
        "chat_messages", post(3, 20, channel_id="quiet"), post(4, 20, channel_id="busy")
    )
    messages_df = site.run("slice_per_channel", run_start=at(99), lookback_seconds=0)
    assert values(messages_df, "delivery_id") == [3]
    assert values(site.store.read("deliveries"), "delivery_id") == [1, 2, 3]
    assert collect_tuples(site.store.read("watermarks")) == [
        ("busy", at(50)),
        ("quiet", at(20)),
    ]


def test_delete_in_later_run_closes_connector_history_version(site):
    site.land("chat_messages", post(1, 10), post(2, 20), post(3, 30, removed=True))
    assert values(site.run("connector_history_sync", run_start=at(10)), "valid_to") == [
        None
    ]
    history_df = site.run("connector_history_sync", run_start=at(30))
    assert collect_tuples(history_df, "valid_to", "ended_by_delete") == [
        (at(20), False),
        (at(30), True),
    ]


def test_windowed_stream_resumes_from_previous_upper_bound(site):
    site.land("app_events", *({"server_upload_time": at(s)} for s in (-99, 60, 70, 95)))
    settings = {"lag_seconds": 10, "first_window_end": at(0), "window_seconds": 60}
    for run_start in (100, 100, 999):
        events_df = site.run("source_stream_read", run_start=at(run_start), **settings)
    assert values(events_df, "window_end") == [at(0), at(60), at(90), at(120)]


def test_malformed_pages_and_rejected_records_retain_raw_text(site):
    site.land_page("odata_delta", '{"value": [')
    site.land_page(
        "odata_delta", {"value": [{"Plant": "A", "ItemNo": 1}, {"Plant": "A"}]}
    )
    with pytest.raises(
        SparkRuntimeException, match="a change on page 2 has no valid item_no"
    ):
        site.run("odata_delta_sync", strict=True)
    assert site.store.tables == []

    assert values(site.run("odata_delta_sync"), "item_no") == [1]
    assert collect_tuples(
        site.store.read(REJECTS_TABLE), "page_id", REJECT_REASON, RAW_TEXT
    ) == [
        (1, "unreadable page", '{"value": ['),
        (2, "no valid item_no", '{"Plant":"A"}'),
    ]


def test_empty_watchlist_preserves_stored_officers(
    spark, site, tmp_path_factory, caplog
):
    site.land_page("company_watchlist", {"company_numbers": ["7"]})
    site.land_page(
        "company_officers", {"items": [{"name": "A. Nonymous"}]}, resource="00000007"
    )
    stored_rows = collect_tuples(site.run("company_officer_snapshot"))

    empty_env = JobEnvironment(spark, tmp_path_factory.mktemp("emptied"))
    empty_env.land_page("company_watchlist", {"company_numbers": [" "]})
    job = JOBS["company_officer_snapshot"]
    paths = (str(empty_env.folder), str(site.folder))
    assert collect_tuples(job(spark, *paths)) == stored_rows != []
    assert "watchlist is empty" in caplog.text
    with pytest.raises(EmptyWatchlistError):
        job(spark, *paths, strict=True)


def test_mailbox_sync_stores_cursor_and_one_tombstone_per_thread(site):
    deleted = [
        {"message": {"id": message_id, "threadId": "t"}} for message_id in ("m1", "m2")
    ]
    entries = [
        {"id": "9", "messagesDeleted": deleted},
        {"id": "10", "messagesDeleted": deleted},
    ]
    site.land_page("mail_history", {"history": entries}, resource="inbox")
    site.run("mailbox_history_sync")
    assert collect_tuples(
        site.store.read("deleted_threads"), "thread_id", "history_id"
    ) == [("t", 9)]
    assert collect_tuples(site.store.read("positions")) == [("inbox", 10)]


def test_each_record_gets_id_list_per_association_type(site):
    record = {
        "object_type": "deals",
        "record_id": 1,
        "updated_at": at(0),
        "archived": False,
    }
    site.land(
        "crm_records", record | {"associations": '{"contacts": [7, {"id": "7"}, 8]}'}
    )
    site.run("crm_association_links")
    assert collect_tuples(
        site.store.read("association_ids"), "contacts", "tickets"
    ) == [(["7", "8"], [])]


def test_sheet_is_overwritten_and_readable_in_wide_or_raw_format(spark, site):
    site.land_page("sheet_grid", {"values": [["old"], [1], [2]]})
    site.run("sheet_values_snapshot")
    site.land_page("sheet_grid", {"values": [["a b", "", "a-b"], [1, True]]})
    site.land_page("sheet_grid", "cut off")
    assert values(site.run("sheet_values_snapshot"), "column_name") == ["_col1", "a_b"]

    wide_df = JOBS["read_sheet"](spark, str(site.folder), "r")
    raw_df = JOBS["read_sheet"](spark, str(site.folder), "r", use_header=False)
    assert records(wide_df) == [{"row_index": 2, "_col1": "True", "a_b": ""}]
    assert collect_tuples(raw_df) == [(1, ["a b", "", "a-b"]), (2, ["1", "True"])]


@pytest.mark.parametrize(
    "job", ["crm_typed_properties", "event_properties_typed", "ignored_filter_check"]
)
def test_strict_mode_raises_on_invalid_sample_data(spark, sample_dir, job):
    with pytest.raises(SparkRuntimeException):
        JOBS[job](spark, str(sample_dir), strict=True).count()


def test_fulfillment_position_follows_latest_order_version(site):
    def make_order(second, *ids):
        fulfillments = [{"id": n, "updated_at": at(n).isoformat()} for n in ids]
        return {
            "order_id": 1,
            "updated_at": at(second).isoformat(),
            "fulfillments": fulfillments,
        }

    for second, ids in [(10, [10, 9]), (11, [11, 10])]:
        site.land("shop_orders", make_order(second, *ids))
        stored_df = site.run(
            "order_fulfillment_slice", first_watermark=at(0), run_start=at(second)
        )
    assert collect_tuples(stored_df, "position", "fulfillment_id") == [(0, 11), (1, 10)]


def test_late_arriving_poll_recomputes_change_detection_for_its_order(site):
    def make_poll(delivery_id, order_id, note):
        return {
            "delivery_id": delivery_id,
            "order_id": order_id,
            "note": note,
            "fetched_at": at(delivery_id),
        }

    site.land(
        "shop_orders",
        make_poll(1, 1, "A"),
        make_poll(3, 1, "A"),
        make_poll(5, 2, "A"),
        make_poll(6, 3, "A"),
    )
    assert values(site.run("suppress_delivered"), "delivery_id") == [1, 5, 6]
    site.land(
        "shop_orders", make_poll(2, 1, "B"), make_poll(4, 2, "A"), make_poll(7, 3, "A")
    )
    assert collect_tuples(site.run("suppress_delivered"), "delivery_id", "reason") == [
        (1, "new"),
        (2, "changed_same_cursor"),
        (3, "changed_same_cursor"),
        (4, "new"),
        (6, "new"),
    ]


def test_late_arriving_files_in_processed_window_are_ingested(site):
    def make_file(name, second):
        return {
            "file_name": name,
            "payload": "MSH|",
            "is_base64": False,
            "create_time": at(second),
        }

    site.land("hl7_files", make_file("a.hl7", 1), make_file("b.hl7", 9))
    site.run("hl7_landing_ingest")
    site.land("hl7_files", make_file("tied.hl7", 9), make_file("late.hl7", 5))
    names = ["a.hl7", "b.hl7", "late.hl7", "tied.hl7"]
    for _ in range(2):
        segments_df = site.run("hl7_landing_ingest")
        assert collect_tuples(segments_df, "file_name", "window_end") == [
            (n, at(86_400)) for n in names
        ]


def test_job_applies_and_restores_required_session_config(spark, site, setting):
    setting("spark.sql.variant.allowDuplicateKeys", False)
    setting("spark.sql.parquet.outputTimestampType", "INT96")
    site.land_page(
        "odata_delta", '{"value": [{"Plant": "A", "ItemNo": 1, "ItemNo": 2}]}'
    )
    assert values(site.run("odata_delta_sync"), "item_no") == [2]
    (file,) = Path(site.store.parts("stock")[0]).glob("*.parquet")
    assert "INT96" not in {
        column.physical_type for column in pq.read_metadata(file).schema
    }
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_new_sheet_does_not_rewrite_files_of_other_sheets(site, setting):
    setting(SMALL_PART_SETTING, 0)
    site.land_page("sheet_grid", {"values": [["a"], [1]]}, resource="old")
    site.run("sheet_values_snapshot")
    (first_part,) = site.store.parts("sheets")
    site.land_page("sheet_grid", {"values": [["a"], [2]]}, resource="new")
    cells_df = site.run("sheet_values_snapshot")
    assert collect_tuples(cells_df, "sheet_id", "value") == [("new", "2"), ("old", "1")]
    old_part, new_part = site.store.parts("sheets")
    assert old_part == first_part and values(
        site.spark.read.parquet(new_part), "sheet_id"
    ) == ["new"]


def test_new_search_run_replaces_all_previous_pages(site):
    def ingest_results(page_id, run_start, page_token, *video_ids):
        body = {
            "pageToken": page_token,
            "items": [{"id": {"videoId": video_id}} for video_id in video_ids],
        }
        page = {"page_id": page_id, "feed": "video_search", "resource": "q"}
        timestamps = {"run_started_at": at(run_start), "fetched_at": at(page_id)}
        site.land("api_pages", page | timestamps | {"body": json.dumps(body)})
        return collect_tuples(
            site.run("video_search_snapshot"), "result_index", "video_id"
        )

    assert ingest_results(2, 0, "next", "c") == [(0, "c")]
    assert ingest_results(1, 0, None, "a", "b") == [(0, "a"), (1, "b"), (2, "c")]
    assert ingest_results(3, 3, None, "d") == [(0, "d")]


def test_late_arriving_study_backfills_date_on_stored_series(site):
    def make_study_page(date):
        return [{"0020000D": {"Value": ["1"]}, "00080020": {"Value": [date]}}]

    site.land_page("dicom_series", [{"0020000E": {"Value": ["1.1"]}}], resource="1")
    assert values(site.run("dicom_series_sync"), "study_date") == [None]
    for date in ("20250302", "20250301"):
        site.land_page("dicom_studies", make_study_page(date))
        assert values(site.run("dicom_series_sync"), "study_date") == ["20250302"]


def test_failed_stream_resumes_after_last_committed_window_batch(site, monkeypatch):
    site.land(
        "app_events",
        *({"server_upload_time": at(second)} for second in (0, 60, 120, 150)),
    )
    window_settings = {
        "first_window_end": at(0),
        "window_seconds": 60,
        "windows_per_commit": 2,
    }
    original_publish_text = FileSystem.publish_text

    def fail_after_first_batch(fs, path, text):
        if path.endswith("4.json"):
            raise ConnectionError("storage went away")
        original_publish_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(FileSystem, "publish_text", fail_after_first_batch)
        site.run(
            "source_stream_read", run_start=at(150), lag_seconds=0, **window_settings
        )
    assert values(site.store.read("events"), "window_end") == [at(0), at(60)]
    events_df = site.run(
        "source_stream_read", run_start=at(150), lag_seconds=0, **window_settings
    )
    assert values(events_df, "window_end") == [at(0), at(60), at(120), at(150)]


def test_orders_are_read_after_numeric_string_and_timestamp_watermarks(site):
    synced_cursors = ["999", "m", "2025-03-01T01:00:00Z"]
    new_cursors = [
        "1000",
        "0999.0",
        "a",
        "n",
        "2025-03-01T06:00:00+05:30",
        "2025-03-01T00:30:00-01:00",
    ]
    for second, cursors in enumerate([synced_cursors, new_cursors]):
        rows = (
            {"shop": "s", "updated_at": cursor, "fetched_at": at(second)}
            for cursor in cursors
        )
        site.land("shop_orders", *rows)
    orders_df = JOBS["orders_past_text_cursor"](
        site.spark, str(site.folder), synced_until=at(0)
    )
    assert collect_tuples(orders_df, "updated_at", "cursor_in_utc") == [
        ("1000", None),
        ("2025-03-01T00:30:00-01:00", "2025-03-01T01:30:00.000000Z"),
        ("n", None),
    ]


def test_unselected_columns_are_null_filled_and_missing_key_raises(site):
    site.land("chat_channels", *({"channel_id": "c", "team_id": team} for team in "ab"))
    job = JOBS["selected_columns_read"]
    args = (site.spark, str(site.folder), "chat_channels")
    assert collect_tuples(job(*args, ["channel_id"])) == [("c", *[None] * 6)]
    with pytest.raises(ValueError, match="no column channel_id"):
        job(*args, ["team_id"])


def test_null_cursor_read_pushes_down_range_predicate(spark, sample_dir):
    events_df = JOBS["null_cursor_read"](spark, str(sample_dir), watermark=at(0))
    assert "GreaterThan(server_upload_time," in get_query_plan(events_df)
