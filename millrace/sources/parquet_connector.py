"""Connector for Parquet exports, optionally split into tables by a discriminator column."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import filesystem
from millrace.sources.catalog import TableInfo
from millrace.sources.connector import Connector, ReadRequest

_FORMAT = ds.ParquetFileFormat(coerce_int96_timestamp_unit="us")
_MAX_TABLES = 10_000


@dataclass(frozen=True)
class ParquetConnector(Connector):
    """Reads the Parquet file or directory at ``uri`` using ``pyarrow.dataset``.

    If ``deleted_column`` is given, rows where it is true are returned as deletes and rows where it
    is false as regular records. ``min_slices`` can be overridden with a read option.
    """

    uri: str
    catalog: Mapping[str, TableInfo]
    min_slices: int
    table_column: str | None = None
    deleted_column: str | None = None

    @classmethod
    def discover(
        cls,
        spark: SparkSession,
        path: str,
        table_info: TableInfo,
        table: str | None = None,
        table_column: str | None = None,
        deleted_column: str | None = None,
    ) -> ParquetConnector:
        """Create a connector with a single ``table``, or one table per ``table_column`` value."""
        table_names = [table]
        if table_column:
            export_df = spark.read.schema(table_info.schema).parquet(path)
            names_df = (
                export_df.select(table_column)
                .where(F.isnotnull(table_column))
                .distinct()
            )
            table_names = sorted(row[0] for row in names_df.take(_MAX_TABLES + 1))
            if len(table_names) > _MAX_TABLES:
                raise ValueError(
                    f"{table_column} has too many values to be naming tables"
                )
        uri = filesystem.FileSystem(spark, path).uri(path)
        min_slices = max(
            spark.sparkContext.defaultParallelism // max(len(table_names), 1), 2
        )
        return cls(
            uri,
            dict.fromkeys(table_names, table_info),
            min_slices,
            table_column,
            deleted_column,
        )

    def tables(self) -> Mapping[str, TableInfo]:
        return self.catalog

    def slices(self, request: ReadRequest) -> list[ds.Fragment]:
        """Return one slice per file.

        With fewer than ``min_slices`` files, return the row groups that may match the request.
        """
        dataset = ds.dataset(self.uri, self._schema(request), _FORMAT)
        files = list(dataset.get_fragments())
        if len(files) >= int(request.options.get("min_slices", self.min_slices)):
            return files
        predicate = self._condition(request)
        return [
            row_group
            for file in files
            for row_group in file.split_by_row_group(predicate, dataset.schema)
        ]

    def read(
        self, request: ReadRequest, fragment: ds.Fragment
    ) -> Iterator[pa.RecordBatch]:
        schema = self._schema(request)
        predicate = self._condition(request)
        return fragment.to_batches(
            schema, request.schema.names, predicate, use_threads=False
        )

    def _schema(self, request: ReadRequest) -> pa.Schema:
        return to_arrow_schema(self.catalog[request.table].schema)

    def _condition(self, request: ReadRequest) -> ds.Expression:
        predicate = ds.scalar(not request.deletes)
        if self.deleted_column:
            predicate = ds.field(self.deleted_column) == request.deletes
        if self.table_column:
            predicate &= ds.field(self.table_column) == request.table
        if request.windows:
            cursor = ds.field(self.catalog[request.table].cursor)
            lower_bound = request.windows[0][0]
            upper_bound = request.windows[-1][1]
            predicate &= cursor <= upper_bound
            if lower_bound is not None:
                predicate &= cursor > lower_bound
        return predicate
