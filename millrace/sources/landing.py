"""Expose landed tables as file streams and as a source for the declarative pipeline."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.filesystem import FileSystem
from millrace.operators.changes import DELETED
from millrace.operators.screening import RAW_TEXT, REJECT_REASON
from millrace.sources.catalog import WORK_DIR, Flow, Options, TableInfo, get_table_entry
from millrace.sources.tables import DOCUMENT_TABLES, read_table, table_path
from millrace.workspace import spread

# Maximum input bytes per micro-batch, which bounds the work lost on failure.
BATCH_BYTES_SETTING = "spark.millrace.batchBytes"
_DEFAULT_BATCH_BYTES = 64 * 2**30

# Target number of micro-batches for a single-file export.
_BATCHES = 3
# Minimum number of rows that justifies a separate task.
_ROWS_PER_TASK = 25_000


class ChangedExportError(RuntimeError):
    """Raised when a single-file table was rewritten after a stream read it."""


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each Parquet file at ``path`` once, limiting micro-batches by bytes or file count."""
    if FileSystem(spark, path).is_file(path):
        # Spark can only stream a single file through a glob pattern.
        parent, _, name = path.rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, None) or _DEFAULT_BATCH_BYTES
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table: str,
    work_dir: str,
    columns: Sequence[str] = ("*",),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the selected ``columns`` of a landed table using its declared schema.

    A directory is streamed in place. A single-file bulk export would be one all-or-nothing batch,
    because a file is the smallest unit of a file stream. It is therefore split once into part files
    in ``work_dir``, which are streamed instead. The export must not change afterwards.
    """
    path = table_path(source_dir, table)
    df = read_table(spark, source_dir, table).select(*columns)
    if FileSystem(spark, path).is_file(path):
        _require_unchanged(spark, path, work_dir)
        path = _split_export(df, f"{work_dir}/pieces")
        num_files = FileSystem(spark, path).file_count(path)
        files_per_batch = files_per_batch or max(num_files // _BATCHES, 1)
    return stream_files(spark, path, df.schema, files_per_batch)


def _require_unchanged(spark: SparkSession, export_path: str, work_dir: str) -> None:
    """Record the export's version on first use, and raise if it has changed since.

    File streams never reread a file, so appended rows would be silently lost.
    """
    fs = FileSystem(spark, work_dir)
    version_path = f"{work_dir}/export_version"
    version = FileSystem(spark, export_path).version(export_path)
    if not fs.exists(version_path):
        fs.publish_text(version_path, version)
    elif fs.read_text(version_path) != version:
        raise ChangedExportError(
            f"{export_path} changed after it was read; land new files in a folder"
        )


def _split_export(export_df: DataFrame, output_dir: str) -> str:
    spark = export_df.sparkSession
    fs = FileSystem(spark, output_dir)
    if not fs.exists(output_dir):
        rows_per_batch = export_df.count() / _BATCHES
        num_tasks = min(
            max(rows_per_batch // _ROWS_PER_TASK, 1),
            spark.sparkContext.defaultParallelism,
        )
        staging_dir = f"{output_dir}-draft-{uuid.uuid4().hex}"
        export_df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(staging_dir)
        fs.publish(staging_dir, output_dir)
    return output_dir


@dataclass(frozen=True)
class LandedTable:
    """A source table backed by the raw table ``landed``, with an optional row transform ``shape``.

    ``shape`` may parse documents, flag rows as deleted and set reject reasons. See
    :class:`~millrace.sources.catalog.TableInfo` for the other attributes.
    """

    landed: str
    flow: Flow = Flow.CDC
    keys: Sequence[str] = ()
    cursor: str | None = None
    tiebreak: Sequence[str] = ()
    shape: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None

    def shaped(self, df: DataFrame) -> DataFrame:
        return self.shape(df) if self.shape else df


@dataclass(frozen=True)
class LandingSource:
    """A :class:`~millrace.sources.catalog.Source` for the tables in a landing directory.

    The table option ``max_files_per_batch`` limits the size of a micro-batch.
    """

    spark: SparkSession
    source_dir: str
    catalog: Mapping[str, LandedTable]

    def table_names(self) -> Collection[str]:
        return self.catalog.keys()

    def describe(self, table: str) -> TableInfo:
        entry = get_table_entry(self.catalog, table)
        schema = self.read(table, {}).drop(DELETED, REJECT_REASON, RAW_TEXT).schema
        sequencing_args = entry.cursor, entry.flow, entry.tiebreak
        return TableInfo(schema, entry.keys, *sequencing_args, present=entry.present)

    def read(self, table: str, options: Options) -> DataFrame:
        entry = get_table_entry(self.catalog, table)
        return entry.shaped(read_table(self.spark, self.source_dir, entry.landed))

    def stream(self, table: str, options: Options) -> DataFrame:
        entry = get_table_entry(self.catalog, table)
        files_per_batch = int(options.get("max_files_per_batch", 0))
        landed_df = read_table(self.spark, self.source_dir, entry.landed)
        path = table_path(self.source_dir, entry.landed)
        if WORK_DIR in options and FileSystem(self.spark, path).is_file(path):
            _require_unchanged(self.spark, path, options[WORK_DIR])
        stream_df = stream_files(self.spark, path, landed_df.schema, files_per_batch)
        return entry.shaped(
            spread(stream_df, landed_df)
            if entry.landed in DOCUMENT_TABLES
            else stream_df
        )
