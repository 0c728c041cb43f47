"""NumPy and Arrow helpers shared by the Spark tasks of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range ids and element indices."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - counts_to_offsets(counts)[:-1])[range_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs along the first axis. Empty runs sum to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


class ValueGroups:
    """Array elements grouped by value, with group ids assigned in sorted order."""

    def __init__(self, values: np.ndarray):
        self.order = np.argsort(values)
        self.starts = run_starts(values[self.order])
        self.sizes = np.diff(self.starts, append=len(values))

    def __len__(self) -> int:
        return len(self.starts)

    def examples(self) -> np.ndarray:
        """Return the index of one representative element per group."""
        return self.order[self.starts]

    def numbers(self) -> np.ndarray:
        """Return the group id of each element."""
        group_ids = np.empty(len(self.order), np.int64)
        group_ids[self.order] = np.repeat(np.arange(len(self)), self.sizes)
        return group_ids

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate ``values`` by group. They must be aligned with the grouped array."""
        return operation.reduceat(values[self.order], self.starts)

    def members(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the members of the given groups as (position in ``groups``, element index) arrays."""
        group_positions, sorted_indices = expand_ranges(
            self.starts[groups], self.sizes[groups]
        )
        return group_positions, self.order[sorted_indices]


def row_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row as an integer key that preserves sort order. Values must be non-negative."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = ValueGroups(keys).numbers()
        keys = keys * radix + column
    return keys


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    groups = ValueGroups(values)
    return (groups.sizes > 1)[groups.numbers()]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose weight, excluding the last element, is at most ``limit``."""
    starts = run_starts(counts_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a non-null column, since Spark sizes them by row count."""
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 at every byte offset except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to unsigned 64-bit integers."""
    hashes = values * _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as varints (seven data bits per byte) and return the bytes and offsets."""
    remaining = np.ascontiguousarray(values, np.int64).view(np.uint64)
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    offsets = counts_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        pending = np.flatnonzero(has_more)
        remaining = remaining[pending] >> np.uint64(7)
        positions = positions[pending] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode varint bytes into integers. Inverse of :func:`to_varints`."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        still_pending = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return values
