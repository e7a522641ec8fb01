"""The source interface and table metadata used by pipelines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Protocol, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Options = Mapping[str, str]
Entry = TypeVar("Entry")

# Option set by the pipeline to give a source a directory for persisting stream state.
WORK_DIR = "work_dir"


class Flow(str, Enum):
    """The ingestion mode of a source table."""

    CDC = "cdc"
    CDC_WITH_DELETES = "cdc_with_deletes"
    SNAPSHOT = "snapshot"
    APPEND = "append"


@dataclass(frozen=True)
class TableInfo:
    """Source table metadata. ``tiebreak`` orders rows with the same key and cursor.

    For a snapshot table, the optional cursor identifies each snapshot. If a table's rows depend on
    multiple source records, those records are merged and ``present`` derives the reader-facing
    view from them.
    """

    schema: StructType
    keys: Sequence[str] = ()
    cursor: str | None = None
    flow: Flow = Flow.CDC
    tiebreak: Sequence[str] = ()
    namespace: Sequence[str] = ()
    present: Callable[[DataFrame], DataFrame] | None = None


class UnknownTableError(ValueError):
    """Raised when a requested table is not in the source's catalog."""


class Source(Protocol):
    """Interface for sources read by :func:`millrace.plans.pipeline.ingest`."""

    def table_names(self) -> Collection[str]:
        """Return the names of the available tables."""

    def describe(self, table: str) -> TableInfo:
        """Return a table's schema and metadata, or raise :class:`UnknownTableError`."""

    def read(self, table: str, options: Options) -> DataFrame:
        """Read the full table as a batch DataFrame."""

    def stream(self, table: str, options: Options) -> DataFrame:
        """Stream a table's new and changed rows.

        Tables that support deletes set the ``_deleted`` column on every row. Delete records only
        require a key and cursor.
        """


def get_table_entry(tables: Mapping[str, Entry], name: str | None) -> Entry:
    """Return the entry for a table, or raise an error listing the available tables."""
    if name not in tables:
        raise UnknownTableError(
            f"unknown table {name!r}; the source has {sorted(tables)}"
        )
    return tables[name]
