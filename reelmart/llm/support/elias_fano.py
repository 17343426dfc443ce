"""Elias-Fano encoding of a sorted sequence, searchable without decoding.

The low bits of each value are stored verbatim and the high bits in unary: the value at index i sets bit
`high part + i + 1`. This takes about 2 + log2(max value / length) bits per value.
"""

import numpy as np

from reelmart.llm.support.arrays import sizes_to_offsets

_HEADER_WORDS = 3
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_BYTE_MSB_MASK = np.uint64(0x8080808080808080)

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = np.argsort(1 - _BYTE_TO_BITS, axis=1, kind="stable").ravel()


def encode(values: np.ndarray) -> np.ndarray:
    """Encode ascending non-negative integers as 64-bit words. Duplicates are allowed."""
    values = np.ascontiguousarray(values, "<i8")
    size = len(values)
    max_value = int(values.max(initial=0))
    width = min(56, max(0, (max_value // max(1, size)).bit_length() - 1))
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    high = np.zeros(size + (max_value >> width) + 2, np.uint8)
    high[(values >> width) + np.arange(1, size + 1)] = 1
    return np.concatenate(
        [
            np.array([size, width, max_value], np.uint64),
            _pack_bits(low.ravel()),
            _pack_bits(high),
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view("<u8")


class EliasFanoSequence:
    """A view over the output of `encode`, which may be memory-mapped. All lookups are vectorised."""

    def __init__(self, words: np.ndarray) -> None:
        self._size, self._width, self._largest = map(int, words[:_HEADER_WORDS])
        body = words[_HEADER_WORDS:]
        self._from_each_byte = np.ndarray(8 * len(body) - 7, "<i8", body, strides=(1,))
        self._high = body[(self._size * self._width + 63) // 64 :]
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._high) + 1) - self._ones_before

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(
            indices, ones=True
        ) - indices - 1 << self._width | self._low(indices)

    def successor(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, return the index of the first value >= the key and whether it is an exact match."""
        high = np.minimum(keys, self._largest) >> self._width
        low = keys - (high << self._width)
        start, end = (
            self._select(zero_rank, ones=False) - zero_rank
            for zero_rank in (high, high + 1)
        )
        stop = end.copy()
        active = np.flatnonzero(start < stop)
        while len(active):
            lower, upper = start[active], stop[active]
            middle = lower + upper >> 1
            too_small = self._low(middle) < low[active]
            start[active] = lower = np.where(too_small, middle + 1, lower)
            stop[active] = upper = np.where(too_small, upper, middle)
            active = active[np.flatnonzero(lower < upper)]
        return start, (start < end) & (self._low(start) == low)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        return (
            self._from_each_byte[bit_offset >> 3] >> (bit_offset & 7)
            & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the one (or zero) of each rank in the high bits (broadword select; Vigna, 2008)."""
        prefix_counts = self._ones_before if ones else self._zeros_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._high[word_idx] if ones else ~self._high[word_idx]
        rank = (ranks - prefix_counts[word_idx]).astype(np.uint64)
        byte_sums = (
            np.bitwise_count(bits.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
        )
        shift = (
            np.bitwise_count(
                (rank * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - byte_sums & _BYTE_MSB_MASK
            )
            << 3
        )
        rank -= byte_sums << 8 >> shift & 255
        return (
            64 * word_idx
            + shift
            + _SELECT_IN_BYTE[((bits >> shift & 255) << 3 | rank).view(np.int64)]
        )
