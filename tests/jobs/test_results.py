"""Check jobs with exact expected results on sample, edge-case, empty and incremental input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from millrace.filesystem import FileSystem
from millrace.jobs.registry import parameters
from millrace.operators.ordered import ROWS_PER_CHUNK_SETTING
from millrace.sinks.store import SMALL_PART_SETTING
from millrace.sources.tables import SCHEMAS
from tests import odd_tables
from tests.expected import JOBS, SPECIFIED_JOBS, assert_matches_spec
from tests.helpers import create_arrow_table, land

# These jobs read a time window that advances on every run, so they are tested separately.
ADVANCING_JOBS = {
    "batch_cap_trimmed",
    "connector_history_sync",
    "event_frame_load",
    "incremental_sync_runs",
    "order_fulfillment_slice",
    "sensor_recorded_load",
    "slice_per_channel",
    "source_stream_read",
}
ACCUMULATING_JOBS = [
    job
    for job in SPECIFIED_JOBS
    if "warehouse" in parameters(JOBS[job]) and job not in ADVANCING_JOBS
]
ORDER_SENSITIVE_JOBS = [
    "balanced_slices",
    "capped_window_drain",
    "crm_history_with_deletes",
    "event_frame_sensor_summary",
    "keyset_pages",
    "orders_history_stream",
    "sensor_interpolated",
    "sensor_summary_time_weighted",
    "sensor_value_at_time",
    "snapshot_change_feed",
    "suppress_delivered",
    "survey_answer_rollups",
    "video_search_snapshot",
    "window_compaction",
]
# These jobs commit multiple times per run.
INCREMENTAL_JOBS = [
    *(
        job
        for job in SPECIFIED_JOBS
        if job.endswith(("_stream", "_with_deletes", "_from_spec"))
    ),
    "chat_message_sync",
    "full_list_upsert",
    "incremental_sync_runs",
    "members_snapshot_history",
    "members_snapshot_sync",
    "source_stream_read",
]
# Sort keys for tables where jobs may depend on row arrival order.
LANDING_ORDER = {
    "hl7_files": lambda row: row["create_time"],
    "member_snapshots": lambda row: row["snapshot_at"],
}


def run_checks_concurrently(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Check a test class's selected jobs in threads, since small jobs mostly wait on Spark."""
    class_tests = [item for item in request.session.items if item.cls is request.cls]
    selected_jobs = [item.callspec.params["job"] for item in class_tests]
    with ThreadPoolExecutor(6) as pool:
        yield {job: pool.submit(check, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


class SingleRunTestBase:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, source_dir):
        def check_job(job: str) -> None:
            assert_matches_spec(job, JOBS[job](spark, str(source_dir)), source_dir)

        yield from run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("job", SPECIFIED_JOBS)
    def test_result_matches_spec(self, checks, job):
        checks[job].result()


class TestOnSampleData(SingleRunTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def source_dir(cls, sample_dir):
        return sample_dir


class TestOnOddRows(SingleRunTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def source_dir(cls, odd_dir):
        return odd_dir


class TestWithHotKeysSplit(TestOnOddRows):
    """Exercise the large-table code paths of jobs that order rows within each key."""

    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def as_if_large(cls, spark):
        settings = {
            ROWS_PER_CHUNK_SETTING: "3",
            SMALL_PART_SETTING: "0",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
        for key in settings:
            spark.conf.unset(key)

    @pytest.mark.parametrize("job", ORDER_SENSITIVE_JOBS)
    def test_result_matches_spec(self, checks, job):
        checks[job].result()


class TestOnEmptyTables(SingleRunTestBase):
    @pytest.fixture(scope="class")
    @classmethod
    def source_dir(cls, spark, tmp_path_factory):
        landing_dir = tmp_path_factory.mktemp("empty")
        for table in SCHEMAS:
            land(landing_dir, table, [])
        return landing_dir


class TestInStages:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, tmp_path_factory):
        table_batches = {
            table: split_in_two(table, rows)
            for table, rows in odd_tables.build_tables()
        }
        root = tmp_path_factory.mktemp("stages")

        def check_job(job: str) -> None:
            source_dir = root / job
            for batch_index in (0, 1):
                for table, batches in table_batches.items():
                    land(source_dir, table, batches[batch_index])
                JOBS[job](spark, str(source_dir), str(root / "warehouse"))
            rerun_df = JOBS[job](spark, str(source_dir), str(root / "warehouse"))
            assert_matches_spec(job, rerun_df, source_dir)

        yield from run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("job", ACCUMULATING_JOBS)
    def test_resumes_from_previous_run(self, checks, job):
        checks[job].result()


class TestAfterCrashes:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, odd_dir, tmp_path_factory):
        warehouse = tmp_path_factory.mktemp("crashes")
        injected_crashes = set()
        original_publish_text = FileSystem.publish_text

        def crash_around_second_commit(fs: FileSystem, path: str, text: str) -> None:
            for phase in ("before", "after"):
                if (
                    path.endswith("/0000000002.json")
                    and (path, phase) not in injected_crashes
                ):
                    injected_crashes.add((path, phase))
                    raise ConnectionError(f"crashed {phase} a commit")
                if phase == "before":
                    original_publish_text(fs, path, text)

        def check_job(job: str) -> None:
            run_job = partial(JOBS[job], spark, str(odd_dir), str(warehouse / job))
            for phase in ("before", "after"):
                with pytest.raises(Exception, match=f"crashed {phase} a commit"):
                    run_job()
            assert_matches_spec(job, run_job(), odd_dir)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(FileSystem, "publish_text", crash_around_second_commit)
            yield from run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("job", INCREMENTAL_JOBS)
    def test_restarts_without_data_loss_or_duplicates(self, checks, job):
        checks[job].result()


def split_in_two(table: str, rows: list[dict]) -> list:
    if table in LANDING_ORDER:
        arrival_key = LANDING_ORDER[table]
        cutoff = sorted(map(arrival_key, rows))[len(rows) // 2]
        first_batch = [row for row in rows if arrival_key(row) < cutoff]
        batches = [first_batch, [row for row in rows if arrival_key(row) >= cutoff]]
    else:
        batches = [rows[::2], rows[1::2]]
    return [create_arrow_table(SCHEMAS[table], batch) for batch in batches]
