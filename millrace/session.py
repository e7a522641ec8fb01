"""SparkSession setup and recommended settings for ingestion jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site per expression triples the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_writes_by_session: Counter[str] = Counter()
_original_timestamp_types: dict[str, str] = {}
_writes_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("millrace")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default Spark treats them as malformed.

    Every source calls this so that results do not depend on how the session was created.
    """
    spark.conf.set(_DUPLICATE_KEYS_SETTING, "true")


@contextmanager
def prunable_timestamps(spark: SparkSession) -> Iterator[None]:
    """Write Parquet timestamps with statistics; Spark's default, INT96, prevents file skipping.

    Spark has no per-write option for this, so the session config is overridden and then restored
    when the last concurrent write finishes.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _writes_lock:
        _original_timestamp_types.setdefault(
            session_id, spark.conf.get(_TIMESTAMP_TYPE_SETTING)
        )
        spark.conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
        _writes_by_session[session_id] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _writes_by_session[session_id] -= 1
            if not _writes_by_session[session_id]:
                del _writes_by_session[session_id]
                spark.conf.set(
                    _TIMESTAMP_TYPE_SETTING, _original_timestamp_types.pop(session_id)
                )
