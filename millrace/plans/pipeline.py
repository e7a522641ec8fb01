"""Declarative pipeline that routes each table in a spec to the appropriate ingestion flow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from millrace.functions.times import instant
from millrace.functions.values import row_hash
from millrace.instants import now, to_utc
from millrace.operators.changes import DELETED, drop_deletes
from millrace.operators.screening import reject_nulls
from millrace.plans.listings import apply_snapshot, apply_snapshots, make_scd2_writer
from millrace.plans.spec import PipelineSpec, ScdType, SpecError, TableSpec
from millrace.sinks.rules import HistoryRule, Upsert
from millrace.sinks.store import Store, Transaction
from millrace.sources.catalog import WORK_DIR, Flow, Source, TableInfo
from millrace.streaming.flows import (
    make_append_writer,
    run_available_now_as_of,
    make_merge_writer,
)

ROWS_TABLE = "rows"
_DIGEST = "_digest"
_PARALLEL_FLOWS = 8


@dataclass(frozen=True)
class Destination:
    """A table spec resolved against the source metadata, along with its target store."""

    spec: TableSpec
    info: TableInfo
    flow: Flow
    keys: Sequence[str]
    sequence: str | None
    store: Store

    def read(self) -> DataFrame:
        """Read the table as of the store's latest commit."""
        df = self.store.read(ROWS_TABLE).drop(_DIGEST)
        return self.info.present(df) if self.info.present else df


def ingest(
    spark: SparkSession,
    spec: Mapping,
    connections: Mapping[str, Source],
    warehouse: str,
) -> list[Destination]:
    """Sync every destination in a spec with its source, then stop.

    The entire spec is validated before the first write. Flows then run concurrently, each with its
    own store and checkpoint in ``warehouse``. A failed flow does not block the others.

    Each destination is registered as a temporary view. Names with dots need backticks in SQL.
    """
    pipeline = PipelineSpec.from_dict(spec)
    if pipeline.connection_name not in connections:
        raise SpecError(f"unknown connection {pipeline.connection_name!r}")
    source = connections[pipeline.connection_name]
    destinations = [
        _resolve_destination(
            table, source.describe(table.source_table), spark, warehouse
        )
        for table in pipeline.tables
    ]
    with ThreadPoolExecutor(_PARALLEL_FLOWS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_update_destination),
                destination,
                source,
            )
            for destination in destinations
        ]
    for future in futures:
        future.result()
    return destinations


def summarize_destinations(destinations: Sequence[Destination]) -> DataFrame:
    """Return each destination's flow and its stored live row count, key count and max sequence."""
    return reduce(DataFrame.unionByName, map(_summarize_destination, destinations))


def _resolve_destination(
    table: TableSpec, info: TableInfo, spark: SparkSession, warehouse: str
) -> Destination:
    flow = Flow.APPEND if table.scd_type is ScdType.APPEND_ONLY else Flow(info.flow)
    keys = table.keys or info.keys
    sequence = table.sequence or info.cursor
    if flow is not Flow.APPEND and not keys:
        raise SpecError(f"{table.source_table} needs primary_keys")
    if flow in (Flow.CDC, Flow.CDC_WITH_DELETES) and not sequence:
        raise SpecError(f"{table.source_table} needs sequence_by")
    if unknown := {*keys, sequence, *table.cluster_by} - {None, *info.schema.names}:
        raise SpecError(
            f"{table.source_table} has no column {', '.join(sorted(unknown))}"
        )
    uses_defaults = table.scd_type is ScdType.SCD_TYPE_1 and not (
        table.keys or table.sequence
    )
    if info.present and not uses_defaults:
        raise SpecError(
            f"{table.source_table} is derived; its keys, sequence and type are fixed"
        )
    store = Store(spark, f"{warehouse}/{table.destination}")
    return Destination(table, info, flow, keys, sequence, store)


def _update_destination(destination: Destination, source: Source) -> None:
    _RUNNERS[destination.flow](destination, source)
    destination.read().createOrReplaceTempView(f"`{destination.spec.destination}`")


def _run_cdc(destination: Destination, source: Source) -> None:
    """Apply upserts and deletes in one streaming query so that the table has a single writer."""
    table = destination.spec
    keys = destination.keys
    sequence = destination.sequence
    has_deletes = destination.flow is Flow.CDC_WITH_DELETES
    # Default to the row hash as the tiebreaker so that results do not depend on arrival order.
    tiebreak_cols = destination.info.tiebreak or [_DIGEST]

    def read_changes(run_start: datetime) -> DataFrame:
        changes = _stream(source, destination, run_start)
        if _DIGEST in tiebreak_cols:
            changes = changes.withColumn(_DIGEST, row_hash(changes))
        return reject_nulls(changes, [*keys, sequence])

    if table.scd_type is ScdType.SCD_TYPE_2:
        rule = HistoryRule(keys, sequence, tiebreak_cols)
    else:
        rule = Upsert(
            keys, [sequence, *([DELETED] if has_deletes else []), *tiebreak_cols]
        )
    write = make_merge_writer(ROWS_TABLE, rule, cluster_by=table.cluster_by)
    run_available_now_as_of(
        read_changes, _get_run_start(table), destination.store, write
    )


def _run_snapshot(destination: Destination, source: Source) -> None:
    """Apply every snapshot in order for SCD type 2; otherwise overwrite with the latest one."""
    table = destination.spec
    keys = destination.keys
    time_col = destination.info.cursor
    is_scd2 = table.scd_type is ScdType.SCD_TYPE_2

    def write(
        snapshot: DataFrame, snapshot_time: datetime, transaction: Transaction
    ) -> None:
        valid_df = transaction.set_aside(reject_nulls(snapshot, keys))
        if is_scd2:
            make_scd2_writer(ROWS_TABLE, keys, table.cluster_by)(
                valid_df, snapshot_time, transaction
            )
        else:
            output_df = (
                valid_df.withColumn(time_col, instant(snapshot_time))
                if time_col
                else valid_df
            )
            transaction.replace(
                ROWS_TABLE, output_df.dropDuplicates(list(keys)), table.cluster_by
            )

    source_df = source.read(table.source_table, table.options)
    if time_col:
        apply_snapshots(
            destination.store, source_df, time_col, write, newest_only=not is_scd2
        )
    else:
        apply_snapshot(destination.store, source_df, _get_run_start(table), write)


def _run_append(destination: Destination, source: Source) -> None:
    """Append new rows. Deletes are dropped when a CDC table is configured as append-only."""
    table = destination.spec

    def read_rows(run_start: datetime) -> DataFrame:
        return drop_deletes(_stream(source, destination, run_start))

    run_available_now_as_of(
        read_rows,
        _get_run_start(table),
        destination.store,
        make_append_writer(ROWS_TABLE, table.cluster_by),
    )


def _stream(source: Source, destination: Destination, run_start: datetime) -> DataFrame:
    run_options = {"run_start": run_start.isoformat(), WORK_DIR: destination.store.path}
    return source.stream(
        destination.spec.source_table, {**destination.spec.options, **run_options}
    )


def _get_run_start(table: TableSpec) -> datetime:
    return to_utc(table.options.get("run_start") or now())


_RUNNERS = {
    Flow.CDC: _run_cdc,
    Flow.CDC_WITH_DELETES: _run_cdc,
    Flow.SNAPSHOT: _run_snapshot,
    Flow.APPEND: _run_append,
}


def _summarize_destination(destination: Destination) -> DataFrame:
    df = destination.store.read(ROWS_TABLE)
    keys = destination.keys
    sequence = destination.sequence
    key_count = F.count_distinct(*keys) if keys else F.lit(None)
    is_timestamp = (
        sequence in df.columns and df.schema[sequence].dataType == TimestampType()
    )
    max_sequence = F.max(sequence) if is_timestamp else F.lit(None)
    return df.select(
        F.lit(destination.spec.destination).alias("destination"),
        F.lit(destination.flow.value).alias("flow"),
        F.count("*").alias("row_count"),
        key_count.cast("bigint").alias("key_count"),
        max_sequence.cast("timestamp").alias("max_sequence"),
    )
