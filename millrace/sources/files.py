"""Readers for landed files: text filtered by modification time, CSV reports and JSON archives."""

from __future__ import annotations

import gzip
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.delimited import csv_cells, csv_header, csv_records
from millrace.functions.values import struct_of
from millrace.instants import Instant
from millrace.operators.incremental import slice_since
from millrace.operators.screening import RAW_TEXT, REJECT_REASON, reject_where
from millrace.sources.pages import explode_records

FILE_ARRIVAL_COLUMNS = ("modified_at", "path")

# Keys that may hold the record array when an export is a single JSON object.
_RECORD_LIST_KEYS = ("events", "data", "records", "responses")
_RECORD_LIST_PATTERN = re.compile(
    rf'"(?:{"|".join(_RECORD_LIST_KEYS)})"\s*:\s*\['.encode()
)
_LINES_PER_BATCH = 10_000
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_landed_files(
    spark: SparkSession,
    directory: str,
    pattern: str = "*",
    recursive: bool = True,
    since: Instant | None = None,
    until: Instant | None = None,
) -> DataFrame:
    """Read ``path``, ``modified_at`` and ``content`` for files modified in ``(since, until]``.

    Files outside the range are never opened. Each file is read whole, so it must be below 2 GB.
    """
    binary_df = spark.read.format("binaryFile").load(
        directory,
        pathGlobFilter=pattern,
        recursiveFileLookup=recursive,
        ignoreMissingFiles=True,
    )
    files_df = binary_df.select(
        "path", F.col("modificationTime").alias("modified_at"), "content"
    )
    return slice_since(files_df, "modified_at", since, until)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(content.cast("string"))


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size with a common header as string columns. Empty cells are null.

    Column names are lowercased and spaces replaced with ``_``. A header mismatch fails the read.
    """
    report_df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', enforceSchema=False
    )
    return report_df.toDF(
        *(name.lower().replace(" ", "_") for name in report_df.columns)
    )


def parse_csv_reports(reports_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse each CSV ``body`` into one row per record, with ``column_names`` in a ``cells`` struct.

    Each body is parsed against its own header, so columns may be reordered or missing.
    """
    records = F.col("_csv")
    split_df = reports_df.withColumn("_csv", csv_records(F.col("body")))
    # Reverse the header so that a duplicate column name resolves to its last occurrence.
    with_header_df = split_df.withColumn(
        "_header", F.reverse(csv_header(F.get(records, 0)))
    )
    records_df = explode_records(
        with_header_df, F.slice(records, 2, F.greatest(F.size(records), F.lit(0)))
    )

    def get_cell(name: str) -> Column:
        position_from_end = F.nullifzero(F.array_position("_header", name)).cast("int")
        return F.get("_cells", F.size("_header") - position_from_end)

    return (
        records_df.withColumn("_cells", csv_cells(F.col("record")))
        .withColumn(
            "cells", struct_of(**{name: get_cell(name) for name in column_names})
        )
        .drop("_csv", "_header", "_cells")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of JSON Lines files of any size, for :func:`parse_json_lines`."""
    lines_df = spark.read.text(path).filter(F.col("value").rlike(r"\S"))
    return lines_df.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


def extract_json_lines(files_df: DataFrame, record_key: str) -> DataFrame:
    """Extract one JSON ``line`` per record from each file, for :func:`parse_json_lines`.

    Each file or zip member may be gzipped, and contains either one JSON value per line or a single
    multiline value. A value is a record, an array of records, or an object wrapping such an array;
    an object containing ``record_key`` is always a record. Lines are decompressed as a stream.
    A corrupt file or member yields any readable records followed by a rejected row.
    """
    schema = f"path string, line binary, {REJECT_REASON} string"
    lines_df = files_df.select("path", "content").mapInArrow(
        lambda batches: _unpack_files(batches, record_key), schema
    )
    return lines_df.withColumn("line", F.col("line").cast("string"))


def parse_json_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each JSON ``line`` with a DDL schema, rejecting lines that do not match it."""
    options = {"columnNameOfCorruptRecord": RAW_TEXT, "timeZone": "UTC"}
    parsed = F.from_json("line", f"{schema}, {RAW_TEXT} string", options)
    records_df = lines_df.select("*", F.inline(F.array(parsed))).drop("line")
    return reject_where(
        records_df, F.isnotnull(RAW_TEXT), "line does not fit the schema"
    )


def _unpack_files(
    batches: Iterator[pa.RecordBatch], record_key: str
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"path": pa.string(), "line": pa.binary(), REJECT_REASON: pa.string()}
    )
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            lines = _iter_file_records(io.BytesIO(content.as_py()), record_key)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                reject_reasons = [None if line else "damaged archive" for line in chunk]
                yield pa.record_batch(
                    [[path] * len(chunk), chunk, reject_reasons], schema=schema
                )


def _iter_file_records(stream: BinaryIO, record_key: str) -> Iterator[bytes | None]:
    """Yield a file's records, and ``None`` for each corrupt archive or member."""
    try:
        magic = stream.read(2)
        stream.seek(0)
        if magic == b"PK":
            archive = zipfile.ZipFile(stream)
            for member in archive.infolist():
                yield from _iter_file_records(archive.open(member), record_key)
        else:
            for value in _values(
                gzip.GzipFile(fileobj=stream) if magic == b"\x1f\x8b" else stream
            ):
                yield from _records(value, record_key)
    except (zipfile.BadZipFile, gzip.BadGzipFile, zlib.error, EOFError):
        yield None


def _values(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each non-blank line, or the joined lines if they form a single JSON value.

    Buffering stops at two adjacent values with no comma between them, since that cannot occur
    within a single JSON value.
    """
    lines = (
        line.removeprefix(_BYTE_ORDER_MARK).strip()
        for line in io.BufferedReader(stream)
    )
    lines, buffer = filter(None, lines), []
    for line in lines:
        buffer.append(line)
        if len(buffer) > 1 and buffer[-2][-1] in b"]}" and line[0] in b"[{":
            break
    else:
        if (
            len(buffer) > 1
            and _try_parse_json(document := b"\n".join(buffer)) is not None
        ):
            buffer = [document]
    yield from buffer
    yield from lines


def _records(value: bytes, record_key: str) -> Iterable[bytes]:
    if value.startswith(b"[") or _RECORD_LIST_PATTERN.search(value):
        document = _try_parse_json(value)
        if isinstance(document, dict) and record_key not in document:
            record_lists = (
                field
                for field in map(document.get, _RECORD_LIST_KEYS)
                if isinstance(field, list)
            )
            document = next(record_lists, None)
        if isinstance(document, list):
            return (json.dumps(record).encode() for record in document)
    return [value]


def _try_parse_json(text: bytes) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return None
