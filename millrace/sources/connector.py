"""Connectors that expose external systems as named Spark data sources with parallel reads.

::

    source = register(spark, "crm", MyConnector(...))
    spark.read.format("crm").option("table", "deals").load()
    spark.read.format("crm").option("table", "_tables").load()      # list available tables
    spark.readStream.format("crm").option("table", "deals").load()

Options in addition to ``table``, all of which are also passed to the connector:

==================  =============================================================================
columns             comma-separated columns to read; defaults to all
deletes             ``true`` reads the table's deleted rows
since               exclusive lower cursor bound; if omitted, a batch read loads the full table
run_start           start time of the run; defaults to now
lag_seconds         seconds subtracted from the run start to get the upper cursor bound
first_window_end    end of the first window, to which subsequent windows are aligned
window_seconds      duration of subsequent windows; defaults to one day
==================  =============================================================================
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.instants import DAY, max_instant, now, to_utc
from millrace.operators.changes import union_upserts_and_deletes
from millrace.operators.coercion import ERRORS, coerce_json
from millrace.session import allow_duplicate_json_keys
from millrace.sources.catalog import Flow, Options, TableInfo, get_table_entry

CATALOG_TABLE = "_tables"
_CATALOG_SCHEMA = """
    table_name string, namespace array<string>, table_schema string, primary_keys array<string>,
    cursor_field string, ingestion_type string"""
_RECORDS_PER_BATCH = 10_000

# The cursor range of one read, ``start < cursor <= end``. The first window has no lower bound.
CursorWindow = tuple[datetime | None, datetime]


@dataclass(frozen=True)
class ReadRequest:
    """Parameters for a connector read. If ``windows`` is None, the full table is requested."""

    table: str
    schema: StructType
    options: Options
    deletes: bool = False
    windows: Sequence[CursorWindow] | None = None


class Connector(ABC):
    """Lists a system's tables and reads them in slices. Pickled and sent to the executors.

    A connector yields Arrow batches in the requested schema. If ``yields_json`` is set, it yields
    plain dicts instead, which Spark then coerces to the schema.
    """

    yields_json = False

    @abstractmethod
    def tables(self) -> Mapping[str, TableInfo]:
        """Return the available tables. Their schemas must not change between calls."""

    def slices(self, request: ReadRequest) -> Sequence[object]:
        """Split a request into disjoint slices, one per task. Defaults to the request's windows."""
        return request.windows or [None]

    @abstractmethod
    def read(
        self, request: ReadRequest, table_slice: object
    ) -> Iterable[pa.RecordBatch] | Iterable[dict]:
        """Read one slice. Must return the same rows if the task is retried."""


@dataclass(frozen=True)
class ConnectorSource:
    """Adapts a registered connector to the :class:`~millrace.sources.catalog.Source` protocol."""

    spark: SparkSession
    name: str
    connector: Connector

    def table_names(self) -> Collection[str]:
        return self.connector.tables().keys()

    def describe(self, table: str) -> TableInfo:
        return get_table_entry(self.connector.tables(), table)

    def read(self, table: str, options: Options) -> DataFrame:
        return self._load(self.spark.read, table, options)

    def stream(self, table: str, options: Options) -> DataFrame:
        upserts_df = self._load(self.spark.readStream, table, options)
        if self.describe(table).flow != Flow.CDC_WITH_DELETES:
            return upserts_df
        deletes_df = self._load(
            self.spark.readStream, table, {**options, "deletes": "true"}
        )
        return union_upserts_and_deletes(upserts_df, deletes_df)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str, options: Options
    ) -> DataFrame:
        request = _build_request(self.connector, {**options, "table": table})
        df = reader.format(self.name).options(**request.options).load()
        if not self.connector.yields_json:
            return df
        schema = request.schema.toNullable() if request.deletes else request.schema
        return coerce_json(df, schema, "record", strict=True).drop(ERRORS)


def register(spark: SparkSession, name: str, connector: Connector) -> ConnectorSource:
    """Register a connector as a named data source format for batch and streaming reads."""

    class NamedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType | str:
            if self.options.get("table") == CATALOG_TABLE:
                return _CATALOG_SCHEMA
            declared_schema = _build_request(connector, self.options).schema
            return "record string" if connector.yields_json else declared_schema

        def reader(self, schema: StructType) -> DataSourceReader:
            if self.options.get("table") == CATALOG_TABLE:
                return _CatalogReader(connector)
            return _BatchReader(connector, _build_request(connector, self.options))

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return CursorStreamReader(
                connector, _build_request(connector, self.options)
            )

    allow_duplicate_json_keys(spark)
    spark.dataSource.register(NamedSource)
    return ConnectorSource(spark, name, connector)


@dataclass(frozen=True)
class _WindowSchedule:
    """Cursor windows for one run. ``ceiling`` is fixed at startup, so streams stop advancing."""

    since: datetime | None
    ceiling: datetime
    first_window_end: datetime
    width: timedelta

    @classmethod
    def of(cls, options: Options) -> _WindowSchedule:
        lag = timedelta(seconds=float(options.get("lag_seconds", 0)))
        upper_bound = to_utc(options.get("run_start") or now()) - lag
        return cls(
            since=to_utc(options["since"]) if "since" in options else None,
            ceiling=upper_bound,
            first_window_end=to_utc(options.get("first_window_end") or upper_bound),
            width=timedelta(
                seconds=float(options.get("window_seconds", DAY.total_seconds()))
            ),
        )

    def windows(self, start: datetime | None, end: datetime) -> Iterator[CursorWindow]:
        while start is None or start < end:
            window_index = (
                0
                if start is None
                else (start - self.first_window_end) // self.width + 1
            )
            window_end = min(self.first_window_end + window_index * self.width, end)
            yield start, window_end
            start = window_end


class CursorStreamReader(DataSourceStreamReader):
    """Stream reader that uses cursors as offsets and splits the windows between them into tasks.

    All windows up to the run's upper bound are read in parallel in a single micro-batch, so the
    offset also advances past empty windows.
    """

    def __init__(self, connector: Connector, request: ReadRequest):
        self.connector, self.request = connector, request
        self.schedule = _WindowSchedule.of(request.options)

    def initialOffset(self) -> dict:
        return {"cursor": None}

    def latestOffset(self) -> dict:
        return {"cursor": self.schedule.ceiling.isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lower_bound = max_instant(start["cursor"], self.schedule.since)
        windows = list(self.schedule.windows(lower_bound, to_utc(end["cursor"])))
        return _plan_partitions(self.connector, replace(self.request, windows=windows))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _read_partition(self.connector, partition)


@dataclass
class _BatchReader(DataSourceReader):
    connector: Connector
    request: ReadRequest

    def partitions(self) -> list[InputPartition]:
        schedule = _WindowSchedule.of(self.request.options)
        windows = schedule.since and list(
            schedule.windows(schedule.since, schedule.ceiling)
        )
        return _plan_partitions(self.connector, replace(self.request, windows=windows))

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return _read_partition(self.connector, partition)


@dataclass
class _CatalogReader(DataSourceReader):
    connector: Connector

    def read(self, partition: InputPartition | None) -> Iterator[tuple]:
        for name, info in self.connector.tables().items():
            metadata = (info.schema.simpleString(), list(info.keys), info.cursor)
            yield name, list(info.namespace), *metadata, Flow(info.flow).value


def _build_request(connector: Connector, options: Options) -> ReadRequest:
    schema = get_table_entry(connector.tables(), options.get("table")).schema
    if "columns" in options:
        schema = StructType(
            [schema[name.strip()] for name in options["columns"].split(",")]
        )
    return ReadRequest(
        options["table"], schema, dict(options), options.get("deletes") == "true"
    )


def _plan_partitions(
    connector: Connector, request: ReadRequest
) -> list[InputPartition]:
    slices = () if request.windows == [] else connector.slices(request)
    return [InputPartition((request, table_slice)) for table_slice in slices]


def _read_partition(
    connector: Connector, partition: InputPartition | None
) -> Iterator[pa.RecordBatch]:
    if partition is None:
        return
    results = iter(connector.read(*partition.value))
    if connector.yields_json:
        while records := [
            json.dumps(record) for record in islice(results, _RECORDS_PER_BATCH)
        ]:
            yield pa.record_batch({"record": records})
    else:
        yield from results
