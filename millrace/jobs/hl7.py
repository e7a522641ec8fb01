"""Jobs that parse HL7 v2 files into append-only segment tables and a lab results table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.hl7 import component, field, piece, parse_repetitions, unescape
from millrace.functions.scalars import plain_number, whole_number
from millrace.functions.text import non_empty
from millrace.functions.times import (
    ceil_period_index,
    hl7_timestamp,
    period_start,
    format_utc_timestamp,
)
from millrace.functions.values import alias_columns, struct_of
from millrace.operators import hl7
from millrace.operators.changes import earliest_per_key
from millrace.operators.reports import describe_tables
from millrace.plans.loads import load_incremental, load_windows
from millrace.sinks.store import Store, Transaction
from millrace.sources.hl7 import decode_files, read_folder_files
from millrace.sources.tables import read_table
from millrace.standards.hl7 import (
    GENERIC_LAYOUT,
    STANDARD_LAYOUTS,
    SegmentLayout,
    parse_segment_fields,
)
from millrace.workspace import materialize, spread

ARRIVAL_ORDER = ("create_time", "file_name")
GENERIC_TABLE = "generic"

_MESSAGE_KEYS = ("file_name", "message_no")
_PROVENANCE_COLUMNS = (
    "message_id",
    "message_timestamp",
    "hl7_version",
    "send_time",
    "create_time",
    "raw_segment",
)


def hl7_landing_ingest(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest all segments from ``.hl7`` files in the landing table, batched by time window."""
    files = _read_files(spark, source_dir).filter(F.col("file_name").endswith(".hl7"))
    return ingest_windows(files, Store.of_job(spark, warehouse, "hl7_landing_ingest"))


def hl7_folder_ingest(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    pattern: str = "*.hl7",
    recursive: bool = True,
) -> DataFrame:
    """Ingest all segments from matching files in a directory, batched by time window."""
    files = read_folder_files(spark, folder, pattern, recursive)
    return ingest_windows(files, Store.of_job(spark, warehouse, "hl7_folder_ingest"))


def ingest_windows(
    files: DataFrame,
    store: Store,
    window_seconds: float = 86_400,
    windows_per_commit: int = 32,
) -> DataFrame:
    """Append segments from new files to the ``segments/<type>`` tables, adding ``window_end``."""
    window_size = timedelta(seconds=window_seconds)

    def write_batch(
        origin: datetime, new_files: DataFrame, transaction: Transaction
    ) -> None:
        window_index = ceil_period_index(F.col("create_time"), window_size, origin)
        metadata_columns = {
            "window_end": period_start(window_index, window_size, origin),
            "table": _segment_table_name(),
        }
        segments = hl7.explode_segments(
            _parse_messages(new_files, transaction)
        ).withColumns(metadata_columns)
        transaction.append("segments", segments.drop("patterns"), split_by="table")

    load_windows(
        store, files, ARRIVAL_ORDER, window_size, windows_per_commit, write_batch
    )
    return store.read("segments").select(
        *_MESSAGE_KEYS,
        "segment_no",
        "segment_type",
        "message_id",
        "raw_segment",
        "window_end",
    )


def hl7_message_headers(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the header (MSH) of every message."""
    columns = {
        "message_id": F.col("message_id"),
        "hl7_version": F.col("hl7_version"),
        "field_separator": field(1),
        "encoding_characters": field(2),
        "sending_application": _text(field(3)),
        "sending_facility": _text(field(4)),
        "message_code": _text(field(9)),
        "trigger_event": _text(field(9), 2),
        "message_datetime": hl7_timestamp(field(7)),
        "create_time": F.col("create_time"),
    }
    store = Store.of_job(spark, warehouse, "hl7_message_headers")
    return _append_table(
        source_dir, store, "headers", _segment_selector("MSH"), columns
    )


def hl7_patient_table(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append patient identification (PID) segments, including all identifiers and names."""

    def parse_identifier(text: Column) -> Column:
        return struct_of(
            id=component(text),
            assigning_authority=piece(component(text, 4), "subcomponent"),
            type_code=component(text, 5),
        )

    parse_person_name = _component_parser(family_name=1, given_name=2, name_type_code=7)
    columns = {
        "occurrence": F.col("occurrence"),
        "message_id": F.col("message_id"),
        "patient_ids": parse_repetitions(field(3), parse_identifier),
        "patient_names": parse_repetitions(field(5), parse_person_name),
        "date_of_birth": format_utc_timestamp(hl7_timestamp(field(7))),
        "sex": _text(field(8)),
    }
    store = Store.of_job(spark, warehouse, "hl7_patient_table")
    return _append_table(
        source_dir, store, "patients", _segment_selector("PID"), columns
    )


def hl7_visit_table(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append patient visit (PV1) segments with location, doctors, and admit and discharge times."""
    columns = {
        "occurrence": F.col("occurrence"),
        "message_id": F.col("message_id"),
        "patient_class": _text(field(2)),
        "point_of_care": unescape(piece(component(field(3), 1), "subcomponent")),
        "room": unescape(piece(component(field(3), 2), "subcomponent")),
        "visit_number": _text(field(19)),
        "attending_doctors": parse_repetitions(
            field(7), _component_parser(id=1, family_name=2, given_name=3)
        ),
        "admit_datetime": hl7_timestamp(piece(field(44), "repetition")),
        "discharge_datetime": hl7_timestamp(piece(field(45), "repetition")),
    }
    store = Store.of_job(spark, warehouse, "hl7_visit_table")
    return _append_table(source_dir, store, "visits", _segment_selector("PV1"), columns)


def hl7_observation_table(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append observation (OBX) segments. Values remain raw strings because their type varies."""
    columns = {
        "occurrence": F.col("occurrence"),
        "message_id": F.col("message_id"),
        "set_id": F.coalesce(whole_number(field(1)), F.lit(1)),
        "value_type": field(2),
        "code": _text(field(3)),
        "code_text": _text(field(3), 2),
        "observation_value": parse_repetitions(field(5)),
        "units": _text(field(6)),
        "result_status": field(11),
        "observed_at": hl7_timestamp(field(14)),
    }
    store = Store.of_job(spark, warehouse, "hl7_observation_table")
    return _append_table(
        source_dir, store, "observations", _segment_selector("OBX"), columns
    )


def hl7_custom_segments(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Append the site-specific Z segments, which have no declared layout, as 25 string fields."""

    def extract_custom_segments(messages: DataFrame) -> DataFrame:
        segments = hl7.explode_segments(messages).filter(
            F.col("segment_type").startswith("Z")
        )
        return hl7.with_fields(segments, GENERIC_TABLE)

    positions = F.sequence(F.lit(1), F.lit(GENERIC_LAYOUT.field_count))
    columns = {
        **{name: F.col(name) for name in ("segment_no", "segment_type", "message_id")},
        "fields": F.transform(
            positions, lambda position: non_empty(F.get("fields", position))
        ),
    }
    store = Store.of_job(spark, warehouse, "hl7_custom_segments")
    return _append_table(
        source_dir, store, "custom_segments", extract_custom_segments, columns
    )


def hl7_all_segment_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    layouts: Mapping[str, SegmentLayout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Append to one typed table per segment type and return a summary of each table.

    Segment types not in ``layouts`` go to the ``generic`` table. Files are split once, and each
    table then reads only its own segments. See :mod:`millrace.standards.hl7` for the columns.
    """
    store = Store.of_job(spark, warehouse, "hl7_all_segment_tables")
    table_layouts = {name.lower(): layout for name, layout in layouts.items()} | {
        GENERIC_TABLE: GENERIC_LAYOUT
    }
    common_columns = [
        *_MESSAGE_KEYS,
        "segment_no",
        "segment_type",
        *_PROVENANCE_COLUMNS,
    ]
    parsed_fields = parse_segment_fields()

    def write_batch(files: DataFrame, transaction: Transaction) -> None:
        segments = hl7.explode_segments(_parse_messages(files, transaction))
        partitioned_df = materialize(
            segments.withColumn("table", _segment_table_name(layouts)), split_by="table"
        )
        for table, layout in table_layouts.items():
            table_df = hl7.with_fields(
                partitioned_df.filter(F.col("table") == table), table.upper()
            )
            typed_df = table_df.withColumn("parsed", parsed_fields).select(
                *common_columns, *layout.columns("parsed")
            )
            transaction.append(table, typed_df)

    load_incremental(store, _read_files(spark, source_dir), write_batch, ARRIVAL_ORDER)
    return describe_tables({table: store.read(table) for table in table_layouts})


def hl7_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ORU lab results with patient and order details, deduplicating resent messages."""
    messages = hl7.split_messages(spread(_read_files(spark, source_dir)))
    is_oru = _text(F.col("message_type")) == "ORU"
    oru_messages = messages.filter(F.isnotnull("message_id") & is_oru).select(
        "message_id", *ARRIVAL_ORDER, "message_no", "separators", "patterns", "lines"
    )
    deduped_df = earliest_per_key(
        oru_messages, ["message_id"], [*ARRIVAL_ORDER, "message_no"]
    )
    with_patient_df = deduped_df.withColumn(
        "identifiers", field(3, hl7.first_segment("PID"))
    ).withColumn("identifier", F.get(parse_repetitions(F.col("identifiers")), 0))
    timestamps = [hl7_timestamp(field(14)), hl7_timestamp(field(7, "parent_fields"))]
    columns = {
        "result_no": F.col("occurrence"),
        "patient_id": _text(F.col("identifier")),
        "order_number": _text(field(2, "parent_fields")),
        "service_code": _text(field(4, "parent_fields")),
        "code": _text(field(3)),
        "numeric_value": F.when(field(2) == "NM", plain_number(field(5))),
        "units": _text(field(6)),
        "observed_at": F.coalesce(*timestamps),
    }
    return hl7.extract_segments_with_parent(with_patient_df, "OBX", "OBR").select(
        "message_id", *alias_columns(columns)
    )


def _append_table(
    source_dir: str,
    store: Store,
    table: str,
    select_segments: Callable[[DataFrame], DataFrame],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Append the selected segments from new files, projecting ``columns`` plus provenance."""
    provenance_columns = [name for name in _PROVENANCE_COLUMNS if name not in columns]

    def write_batch(files: DataFrame, transaction: Transaction) -> None:
        segments = select_segments(_parse_messages(files, transaction))
        transaction.append(
            table,
            segments.select(
                *_MESSAGE_KEYS, *alias_columns(columns), *provenance_columns
            ),
        )

    load_incremental(
        store, _read_files(store.spark, source_dir), write_batch, ARRIVAL_ORDER
    )
    return store.read(table).select(*_MESSAGE_KEYS, *columns)


def _read_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_files(read_table(spark, source_dir, "hl7_files"))


def _parse_messages(files: DataFrame, transaction: Transaction) -> DataFrame:
    """Split files into messages. Files with no messages are quarantined and counted."""
    cached_files = transaction.cached(files)
    transaction.set_aside(hl7.validate_files(cached_files), ARRIVAL_ORDER)
    return hl7.split_messages(spread(cached_files))


def _segment_selector(segment_type: str) -> Callable[[DataFrame], DataFrame]:
    return lambda messages: hl7.extract_segments(messages, segment_type)


def _text(value: Column, position: int = 1) -> Column:
    return unescape(component(value, position))


def _component_parser(**positions: int) -> Callable[[Column], Column]:
    return lambda text: struct_of(
        **{name: component(text, n) for name, n in positions.items()}
    )


def _segment_table_name(
    layouts: Mapping[str, SegmentLayout] = STANDARD_LAYOUTS,
) -> Column:
    segment_type = F.col("segment_type")
    return F.when(segment_type.isin(*layouts), F.lower(segment_type)).otherwise(
        GENERIC_TABLE
    )
