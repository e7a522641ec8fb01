from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.sinks.store import Store
from millrace.sources.landing import ChangedExportError, stream_table
from millrace.streaming.flows import (
    make_append_writer,
    run_available_now,
    filter_to_batch_time_ranges,
    start_flow,
    deduplicate_within_watermark,
)
from tests.helpers import at, create_df, land, collect_tuples, values

COLUMNS = ["uuid", "server_upload_time"]


@pytest.fixture
def land_events(tmp_path):
    def write_event_file(*uuids, seconds=0):
        events = [{"uuid": uuid, "server_upload_time": at(seconds)} for uuid in uuids]
        land(tmp_path, "app_events", events)

    return write_event_file


@pytest.fixture
def events(spark, tmp_path, store):
    return lambda: stream_table(
        spark, str(tmp_path), "app_events", store.path, COLUMNS, 1
    )


def test_available_now_processes_each_file_exactly_once(store, land_events, events):
    land_events("a", "a")
    land_events("b")
    run_available_now(events(), store, make_append_writer("events"))
    assert store.progress["batch_id"] == 1
    land_events("c")
    for _ in range(2):
        run_available_now(events(), store, make_append_writer("events"))
    assert values(store.read("events"), "uuid") == ["a", "a", "b", "c"]


def test_failed_run_resumes_from_uncommitted_batch(spark, store, land_events, events):
    def fail_second_batch(batch_df, transaction):
        transaction.append("events", batch_df)
        if store.version == 1:
            raise ConnectionError("storage went away")

    for uuid in "abc":
        land_events(uuid)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        run_available_now(events(), store, fail_second_batch)
    assert store.read("events").count() == 1

    reopened_store = Store(spark, store.path)
    run_available_now(events(), reopened_store, make_append_writer("events"))
    assert values(reopened_store.read("events"), "uuid") == ["a", "b", "c"]


def test_replaying_committed_batch_is_idempotent(store, land_events, events):
    land_events("a")
    land_events("b")
    run_available_now(events(), store, make_append_writer("events"))
    # Simulate a crash between the store commit and Spark's checkpoint commit.
    commits_dir = Path(store.path, "_checkpoint", "commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()

    run_available_now(events(), store, make_append_writer("events"))
    assert (commits_dir / "1").exists()
    assert values(store.read("events"), "uuid") == ["a", "b"]


def test_missing_checkpoint_raises(store, land_events, events):
    land_events("a")
    store.record(batch_id=4)
    with pytest.raises(RuntimeError, match="_checkpoint is gone"):
        run_available_now(events(), store, make_append_writer("events"))


def test_processing_time_trigger_ingests_new_files(store, land_events, events):
    land_events("a")
    query = start_flow(
        events(), store, make_append_writer("events"), processingTime="0 seconds"
    )
    try:
        query.processAllAvailable()
        land_events("b")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read("events"), "uuid") == ["a", "b"]


def test_single_file_export_is_streamed_in_multiple_batches(spark, store, sample_dir):
    for _ in range(2):
        stream = stream_table(spark, str(sample_dir), "app_events", store.path, COLUMNS)
        run_available_now(stream, store, make_append_writer("events"))
    exported_uuids = pq.read_table(sample_dir / "app_events.parquet")[
        "uuid"
    ].to_pylist()
    assert values(store.read("events"), "uuid") == sorted(exported_uuids)
    assert store.progress["batch_id"] == 2


def test_duplicates_within_watermark_are_dropped_across_restarts(
    store, land_events, events
):
    for uuids, seconds in (("aab", 0), ("bc", 30)):
        land_events(*uuids, seconds=seconds)
        deduplicated_df = deduplicate_within_watermark(
            events(), ["uuid"], COLUMNS[1], timedelta(minutes=5)
        )
        run_available_now(deduplicated_df, store, make_append_writer("events"))
    assert values(store.read("events"), "uuid") == ["a", "b", "c"]


def test_stored_rows_are_filtered_to_days_in_batch():
    def create_days_df(*day_offsets):
        return create_df(
            "time timestamp", [(n and at(n * 86_400),) for n in day_offsets]
        )

    stored_df = create_days_df(None, *range(1, 300))
    assert collect_tuples(
        filter_to_batch_time_ranges(stored_df, create_days_df(2, 90), "time")
    ) == collect_tuples(create_days_df(2, 90))
    assert collect_tuples(
        filter_to_batch_time_ranges(stored_df, create_days_df(None), "time")
    ) == [(None,)]
    assert filter_to_batch_time_ranges(stored_df, create_days_df(), "time").isEmpty()
    assert filter_to_batch_time_ranges(stored_df, stored_df, "time").count() == 300
    assert (
        filter_to_batch_time_ranges(
            stored_df, create_days_df(*range(1, 120), *range(250, 280)), "time"
        ).count()
        == 149
    )


def test_export_modified_after_read_raises(spark, store, sample_dir, tmp_path):
    path = tmp_path / "app_events.parquet"
    exported_table = pq.read_table(sample_dir / path.name)
    pq.write_table(exported_table[:100], path)
    stream_table(spark, str(tmp_path), "app_events", store.path)
    pq.write_table(exported_table[:300], path)
    with pytest.raises(ChangedExportError):
        stream_table(spark, str(tmp_path), "app_events", store.path)
