"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_start_mask(values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
    """Mark the start of each run of equal values. Runs do not cross row boundaries."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    if offsets is not None:
        is_start[offsets] = True
    return is_start[:-1]


def row_distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, the new row offsets, and the value counts."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    starts = np.flatnonzero(run_start_mask(values, offsets))
    return (
        values[starts],
        np.searchsorted(starts, offsets),
        np.diff(starts, append=len(values)),
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    steps = _doubling_steps(width)
    for step, factor in zip(steps, mix64(np.arange(1, len(steps) + 1)) | np.uint64(1)):
        hashes = hashes[:-step] * factor + hashes[step:]
    return mix64(hashes)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), _to_arrow(values))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(
        [_to_arrow(field) for field in fields.values()], list(fields)
    )


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of numeric Arrow lists, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _to_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    """Convert to Arrow, reinterpreting uint64 as int64 because Spark has no unsigned types."""
    if isinstance(values, pa.Array):
        return values
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``width``, each at most doubling it."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
