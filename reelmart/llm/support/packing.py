"""Pack long integer sequences into compressed binary blobs.

Shuffling a Spark row costs about 20 bytes and a microsecond, so one row per word is too expensive
for a full corpus. Packed into a blob, a frequency-ranked word ID takes under two bytes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from reelmart.llm.support.arrays import sizes_to_offsets


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte array at `offsets` and compress each slice into a blob."""
    compress = zstandard.ZstdCompressor(level=1).compress
    view = memoryview(data)
    return pa.array(
        [compress(view[start:stop]) for start, stop in pairwise(offsets.tolist())],
        pa.binary(),
    )


def unpack_bytes(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress the blobs and concatenate them into one byte array."""
    decompress = zstandard.ZstdDecompressor().decompress
    return np.frombuffer(b"".join(map(decompress, blobs.to_pylist())), np.uint8)


def pack_varints(values: np.ndarray, offsets: np.ndarray | list[int]) -> pa.Array:
    """Encode non-negative integers as LEB128 varints, split at `offsets` into compressed blobs."""
    sizes = np.ones(len(values), np.uint8)
    continuation_indices = [np.flatnonzero(values > 127)]
    while len(continuation_indices[-1]):
        sizes[continuation_indices[-1]] += 1
        continuation_indices.append(
            continuation_indices[-1][
                np.flatnonzero(
                    values[continuation_indices[-1]] >> 7 * len(continuation_indices)
                    > 127
                )
            ]
        )

    byte_offsets = sizes_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    for byte_pos, indices in enumerate([slice(len(values)), *continuation_indices]):
        data[byte_offsets[indices] + byte_pos] = (
            values[indices] >> 7 * byte_pos
        ).astype(np.uint8) | 128
    data[byte_offsets[1:] - 1] &= 127
    return pack_bytes(data, byte_offsets[offsets])


def unpack_varints(blobs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode compressed varint blobs into one concatenated integer array."""
    data = unpack_bytes(blobs)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    sizes = np.diff(ends, prepend=-1)
    pending, byte_pos = np.flatnonzero(sizes > 1), 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[ends[pending] - byte_pos] & 127
        byte_pos += 1
        pending = pending[np.flatnonzero(sizes[pending] > byte_pos)]
    return values
