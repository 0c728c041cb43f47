"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

For n values below u, the log2(u / n) low bits of each value are stored verbatim. The high bits are
stored as unary-coded gaps, which takes at most two more bits per value.
"""

from functools import cached_property

import numpy as np

from marketlens.llm.arrays import sliding_uint64_view

_HEADER_BYTES = 16
# Ensures that a value's low bits always fit within a single eight-byte read.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode sorted, non-negative integers in Elias-Fano format."""
    count = len(values)
    max_value = int(values.max(initial=0))
    low_bits = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    value_bytes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8)
    lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
    highs = np.zeros(count + (max_value >> low_bits) + 1, np.uint8)
    highs[(values >> low_bits) + np.arange(count)] = 1
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (lows, highs))
    return np.array([count, low_bits], "<i8").tobytes() + b"".join(packed) + bytes(8)


class EliasFano:
    """A view of an encoded sequence, optionally backed by a memory-mapped file.

    The sequence is never fully decoded. The first lookup caches the positions of the set and
    clear high bits, so later lookups take constant time.
    """

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        self._count, self._low_bits = data[:_HEADER_BYTES].view("<i8").tolist()
        self._lows = sliding_uint64_view(data[_HEADER_BYTES:]).view("<i8")
        self._highs = data[_HEADER_BYTES + -(-self._count * self._low_bits // 8) :]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._set_bits[indices] - indices) << self._low_bits | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        buckets = np.minimum(values >> self._low_bits, len(self._bucket_starts) - 2)
        index = self._bucket_starts[buckets]
        end = self._bucket_starts[buckets + 1]
        is_equal = np.zeros(len(values), bool)
        pending = np.flatnonzero(index < end)
        start = index[pending]
        end = end[pending]
        target = values[pending] & (1 << self._low_bits) - 1
        while len(pending):
            middle = (start + end) >> 1
            low = self._low(middle)
            is_equal[pending[low == target]] = True
            is_below = low < target
            start = np.where(is_below, middle + 1, start)
            end = np.where(is_below, end, middle)
            index[pending] = start
            remaining = np.flatnonzero(start < end)
            pending = pending[remaining]
            start = start[remaining]
            end = end[remaining]
            target = target[remaining]
        return index, is_equal

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._low_bits
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._low_bits) - 1
        )

    @cached_property
    def _set_bits(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._highs, bitorder="little").view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        clear_bits = np.flatnonzero(
            np.unpackbits(~self._highs, bitorder="little").view(bool)
        )
        return np.concatenate([[0], clear_bits - np.arange(len(clear_bits))])
