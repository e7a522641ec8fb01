import json

import pyarrow.parquet as pq
import pytest

from millrace import cli
from tests.helpers import land


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args) -> str:
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_jobs_are_listed_and_explained(run):
    assert "orders_upsert_stream            Keep a table of current orders" in run(
        "jobs"
    )
    assert "count=10" in run("explain", "recent_messages")


def test_job_accepts_settings_and_writes_output(run, sample_dir, tmp_path):
    output = tmp_path / "result"
    run(
        "run",
        "recent_messages",
        "--source",
        sample_dir,
        "--set",
        "count=2",
        "--output",
        output,
    )
    assert sorted(pq.read_table(output)["place"].to_pylist()) == [1, 1, 2, 2]


def test_unsupported_job_setting_is_rejected(run, sample_dir):
    with pytest.raises(SystemExit, match="takes no warehouse"):
        run("run", "recent_messages", "--source", sample_dir, "--warehouse", "unused")


def test_ingests_spec_then_compacts_and_reads_store(run, tmp_path):
    spec_path = tmp_path / "spec.json"
    store_path = tmp_path / "app_events"
    objects = [{"table": {"source_table": "app_events"}}]
    spec_path.write_text(json.dumps({"connection_name": "landing", "objects": objects}))
    for uuid in "ab":
        land(tmp_path, "app_events", [{"uuid": uuid}])
        summary = run(
            "ingest", spec_path, "--source", tmp_path, "--warehouse", tmp_path
        )
    assert "|app_events |append|2 " in summary

    run("compact", store_path)
    run("read", store_path, "--output", tmp_path / "copy")
    assert sorted(pq.read_table(tmp_path / "copy")["uuid"].to_pylist()) == ["a", "b"]
    status = json.loads(run("status", store_path))
    assert (len(status["tables"]["rows"]), len(status["obsolete"])) == (1, 2)
