"""Tests for file sources. The corrupt files in this module are synthetic."""

import gzip
import io
import os
import zipfile

import pytest

from millrace.jobs.events import load_event_archives
from millrace.operators.screening import REJECT_REASON, filter_valid_rows, rejected
from millrace.sinks.store import REJECTS_TABLE, Store
from millrace.sources.files import (
    extract_json_lines,
    read_json_lines,
    read_landed_files,
    read_csv_report,
    parse_json_lines,
)
from tests.helpers import at, records, collect_tuples, values

JSON_LINES = '{"uuid":"a"}\n\n  \r\n{"uuid":"é"}'.encode()


def make_zip_archive(*members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("export")
        for index, member in enumerate(members):
            archive.writestr(f"export/{index}", member)
    return buffer.getvalue()


EXPORTS = {
    "lines": JSON_LINES,
    "lines after a byte order mark": b"\xef\xbb\xbf" + JSON_LINES,
    "gzipped lines": gzip.compress(JSON_LINES),
    "list": b'[\n {"uuid": "a"},\n {"uuid": "\\u00e9"}\n]',
    "wrapped list": b'{"count": 2, "data": [{"uuid": "a"}, {"uuid": "\\u00e9"}]}',
    "records that hold a list, one per member": make_zip_archive(
        b'{"uuid":"a","data":[]}', b'{"events":[{"uuid":"b"}],"uuid":"\\u00e9"}'
    ),
    "a wrapped list per line": b'{"data":[{"uuid":"a"}]}\n{"data":[]}\n[{"uuid":"\\u00e9"}]',
    "archive": make_zip_archive(
        gzip.compress(b'{"uuid":"a"}'), b"", b'{"events":[{"uuid":"\\u00e9"}]}'
    ),
}


@pytest.mark.parametrize("layout", EXPORTS)
def test_extracts_records_from_every_export_layout(spark, tmp_path, layout):
    (tmp_path / "export").write_bytes(EXPORTS[layout])
    events = parse_json_lines(
        extract_json_lines(read_landed_files(spark, str(tmp_path)), "uuid"),
        "uuid string",
    )
    assert collect_tuples(events, "uuid", REJECT_REASON) == [("a", None), ("é", None)]


def test_malformed_lines_are_rejected_without_dropping_valid_lines(spark, tmp_path):
    (tmp_path / "export.json.gz").write_bytes(
        gzip.compress(b'{"id":1}\n{"id":\n{"id":"x"}\n\n')
    )
    events = parse_json_lines(read_json_lines(spark, str(tmp_path)), "id int")
    assert values(filter_valid_rows(events), "id") == [1]
    assert values(rejected(events), "raw_text") == ['{"id":', '{"id":"x"}']


def test_loads_each_archive_once_and_quarantines_corrupt_data(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = str(tmp_path / "warehouse")
    landing_dir.mkdir()
    (landing_dir / "1.zip").write_bytes(
        make_zip_archive(gzip.compress(JSON_LINES)[:12], gzip.compress(JSON_LINES))
    )
    load_event_archives(spark, str(landing_dir), warehouse)
    (landing_dir / "2.zip").write_bytes(make_zip_archive(JSON_LINES)[:40])
    (landing_dir / "3.json").write_bytes(b'{"uuid":"straggler"}')
    os.utime(landing_dir / "3.json", (0, 1))

    events = load_event_archives(spark, str(landing_dir), warehouse)
    assert values(events, "uuid") == ["a", "straggler", "é"]
    rejects = Store.of_job(spark, warehouse, "load_event_archives").read(REJECTS_TABLE)
    assert values(rejects, REJECT_REASON) == ["damaged archive"] * 2


def test_files_are_filtered_by_modification_time_glob_and_depth(spark, tmp_path):
    mtimes = {
        "old.txt": 10,
        "new.txt": 20,
        "new.tmp": 20,
        "sub/deep.txt": 15,
        "late.txt": 21,
    }
    for name, second in mtimes.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(name)
        os.utime(path, (0, at(second).timestamp()))

    def read_contents(recursive):
        files = read_landed_files(
            spark, str(tmp_path), "*.txt", recursive, since=at(10), until=at(20)
        )
        return values(files, "content")

    assert read_contents(recursive=True) == [b"new.txt", b"sub/deep.txt"]
    assert read_contents(recursive=False) == [b"new.txt"]


def test_read_csv_report_parses_rows_and_requires_matching_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffInstall ID,Note\n1,"say ""so"",\nC:\\"\n2,\n3,""\n'
    )
    assert records(read_csv_report(spark, str(tmp_path))) == [
        {"install_id": "1", "note": 'say "so",\nC:\\'},
        {"install_id": "2", "note": None},
        {"install_id": "3", "note": None},
    ]
    (tmp_path / "b.csv").write_text("Note,Install ID\nswapped,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_report(spark, str(tmp_path)).collect()
