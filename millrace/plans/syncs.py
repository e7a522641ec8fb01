"""Scheduled incremental syncs that store their watermarks in a run log."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import subtract_duration, instant
from millrace.instants import Instant, to_utc
from millrace.operators.incremental import slice_per_key
from millrace.sinks.rules import Upsert
from millrace.sinks.store import Store
from millrace.workspace import materialize

RUN_LOG_TABLE = "run_log"
TARGET_TABLE = "records"


@dataclass(frozen=True)
class ScheduledSync:
    """Upserts multiple source tables, tracking one watermark per value of the ``source`` column."""

    store: Store
    source: str
    cursor: str
    rule: Upsert
    lookback: timedelta

    def run(self, rows: DataFrame, sources_df: DataFrame, run_at: Instant) -> None:
        """Merge changes up to ``run_at`` and log one row per source in ``sources_df``.

        The run log, which holds the watermarks, is committed after the merge. If a run fails
        between the two commits, the retry reprocesses the slice idempotently. Runs that are
        already logged are skipped.
        """
        last_run_at = self.store.progress.get("run_at")
        if last_run_at and to_utc(run_at) <= to_utc(last_run_at):
            return
        start_time = time.monotonic()
        watermarks_df = self._watermarks(sources_df, last_run_at)
        changes_df = slice_per_key(
            rows, watermarks_df, self.cursor, run_at, self.lookback, sources_df
        )
        changes_df = materialize(changes_df)
        with self.store.transaction() as transaction:
            transaction.merge(TARGET_TABLE, changes_df.drop("watermark"), self.rule)
        log_df = self._log_entries(sources_df, watermarks_df, changes_df).withColumns(
            {
                "run_at": instant(run_at),
                "duration_seconds": F.lit(time.monotonic() - start_time),
            }
        )
        with self.store.transaction() as transaction:
            transaction.append(RUN_LOG_TABLE, log_df)
            transaction.progress["run_at"] = to_utc(run_at).isoformat()

    def _watermarks(self, sources_df: DataFrame, last_run_at: str | None) -> DataFrame:
        if last_run_at is None:
            return sources_df.limit(0).withColumn(
                "watermark", F.lit(None).cast("timestamp")
            )
        last_run_df = self.store.read(RUN_LOG_TABLE).filter(
            F.col("run_at") == instant(last_run_at)
        )
        return last_run_df.select(self.source, "watermark")

    def _log_entries(
        self, sources_df: DataFrame, watermarks_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        combined_df = sources_df
        for input_df in (
            watermarks_df.withColumnRenamed("watermark", "since"),
            changes_df.select(self.source, F.col(self.cursor).alias("cursor_read")),
            self.store.read(TARGET_TABLE).select(
                self.source, F.lit(True).alias("is_stored")
            ),
        ):
            combined_df = combined_df.unionByName(input_df, allowMissingColumns=True)
        return combined_df.groupBy(self.source).agg(
            F.max("since").alias("since"),
            subtract_duration(F.max("since"), self.lookback).alias("read_after"),
            F.count("cursor_read").alias("rows_read"),
            F.max(F.greatest("since", "cursor_read")).alias("watermark"),
            F.count("is_stored").alias("target_rows"),
        )
