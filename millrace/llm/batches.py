"""Helpers for text UDFs: size-bounded Arrow batches and per-worker caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.llm.arrays import counts_to_offsets, run_start_mask

Source = TypeVar("Source")
Built = TypeVar("Built")

# Small enough for a batch's per-word arrays to fit in the CPU cache.
BATCH_BYTES = 2**19
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which is costly at the 64 MiB default.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, "2m")


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``batch_bytes``, exceeding that size by at most one text.

    Memory freed by Arrow and NumPy is released to the OS after the last slice. Workers are reused
    across tasks and would otherwise retain the peak memory of earlier stages.
    """
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(run_start_mask(offsets // batch_bytes)).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*batch_starts, len(texts)])
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_to_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    text: Column | str,
    *extra_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of sanitised text and any extra columns."""
    limit_arrow_batches(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_slices(*columns: pa.Array) -> pa.Array:
        slices = batch_slices(columns[0])
        results = (func(*(column[rows] for column in columns)) for rows in slices)
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return F.arrow_udf(map_slices, data_type).asNondeterministic()(
        sanitize_text(text), *extra_cols
    )


def cache_per_worker(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that lazily computes and caches ``build(source)``.

    Python workers retain broadcast values between tasks, so each builds the result only once.
    ``source`` must be bounded in size and contain only built-in, NumPy or Arrow values.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(state["source"])
        return state["built"]

    return get_or_build
