"""Declarative pipeline spec, validated before any data is read or written.

::

    {"connection_name": "shop",
     "objects": [{"table": {"source_table": "orders",
                            "destination_catalog": "main", "destination_schema": "sales",
                            "destination_table": "order_history",
                            "table_configuration": {"scd_type": "SCD_TYPE_2",
                                                    "primary_keys": ["order_id"],
                                                    "sequence_by": "updated_at",
                                                    "cluster_by": "shop, order_id"}}}]}

``source_table`` is the only required table key. Additional ``table_configuration`` keys are passed
to the source as options.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from millrace.sinks.clustering import parse_column_list

_DESTINATION_KEYS = ("destination_catalog", "destination_schema", "destination_table")
_FOLDER_NAME = re.compile(r"[^\W_][\w.-]*")


class SpecError(ValueError):
    """Raised when a pipeline spec is invalid."""


class ScdType(Enum):
    """Write strategy: keep the latest version per key, keep full history, or append every row."""

    SCD_TYPE_1 = "SCD_TYPE_1"
    SCD_TYPE_2 = "SCD_TYPE_2"
    APPEND_ONLY = "APPEND_ONLY"


@dataclass(frozen=True)
class TableSpec:
    """Destination table config. Empty ``keys`` and ``sequence`` default to the source metadata."""

    source_table: str
    destination: str
    scd_type: ScdType
    keys: Sequence[str]
    sequence: str | None
    cluster_by: Sequence[str]
    options: Mapping[str, str]


@dataclass(frozen=True)
class PipelineSpec:
    """The tables to ingest from one named connection."""

    connection_name: str
    tables: Sequence[TableSpec]

    @classmethod
    def from_dict(cls, spec: Mapping) -> PipelineSpec:
        _check_keys(spec, "the spec", required=("connection_name", "objects"))
        if not isinstance(spec["objects"], list) or not spec["objects"]:
            raise SpecError("objects must be a non-empty list")
        tables = [_parse_table_spec(entry) for entry in spec["objects"]]
        destination, count = Counter(table.destination for table in tables).most_common(
            1
        )[0]
        if count > 1:
            raise SpecError(f"destination {destination} is named more than once")
        return cls(_require_name(spec, "connection_name"), tables)


def _parse_table_spec(entry: Mapping) -> TableSpec:
    _check_keys(entry, "an object", required=("table",))
    table = entry["table"]
    _check_keys(
        table, "a table", ("source_table",), (*_DESTINATION_KEYS, "table_configuration")
    )
    configuration = table.get("table_configuration") or {}
    if not isinstance(configuration, Mapping):
        raise SpecError("table_configuration must be a mapping")
    options = {
        str(key): (
            json.dumps(value) if isinstance(value, (dict, list, tuple)) else str(value)
        )
        for key, value in configuration.items()
        if value is not None
    }
    source_table = _require_name(table, "source_table")
    destination = _parse_destination(table)
    try:
        scd_type = ScdType(options.pop("scd_type", ScdType.SCD_TYPE_1.value).upper())
        keys = parse_column_list(options.pop("primary_keys", None))
        cluster_by = parse_column_list(options.pop("cluster_by", None))
    except ValueError as error:
        raise SpecError(f"invalid configuration of {source_table}: {error}") from error
    sequence_col = options.pop("sequence_by", None)
    return TableSpec(
        source_table, destination, scd_type, keys, sequence_col, cluster_by, options
    )


def _parse_destination(table: Mapping) -> str:
    """Return ``catalog.schema.table`` if catalog and schema are both set, else the table name."""
    catalog, schema, name = (
        None if table.get(key) is None else _require_name(table, key)
        for key in _DESTINATION_KEYS
    )
    name = name or table["source_table"]
    destination = f"{catalog}.{schema}.{name}" if catalog and schema else name
    if not _FOLDER_NAME.fullmatch(destination):
        raise SpecError(f"destination {destination!r} cannot name a folder")
    return destination


def _check_keys(
    value: object, label: str, required: Collection[str], optional: Collection[str] = ()
) -> None:
    if not isinstance(value, Mapping):
        raise SpecError(f"{label} must be a mapping")
    if missing := [key for key in required if key not in value]:
        raise SpecError(f"{label} lacks {', '.join(missing)}")
    if unknown := [str(key) for key in value if key not in (*required, *optional)]:
        raise SpecError(f"{label} has unknown keys: {', '.join(unknown)}")


def _require_name(config: Mapping, key: str) -> str:
    if not isinstance(config[key], str) or not config[key].strip():
        raise SpecError(f"{key} must be non-empty text")
    return config[key]
