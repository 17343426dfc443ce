"""Helpers for ragged arrays, stored as flat values and row sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def positions_in_rows(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each flat value within its row."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def row_sizes(lists: pa.ListArray) -> np.ndarray:
    return np.diff(lists.offsets.to_numpy()).astype(np.int64)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with total size at most `limit`. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)
