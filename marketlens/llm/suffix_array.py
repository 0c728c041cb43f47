"""Maximal repeat detection in short byte strings using an enhanced suffix array.

Longest common prefix (LCP) intervals correspond to the internal nodes of the suffix tree and can be
traversed bottom-up in one pass with a stack (Abouelhoda, Kurtz and Ohlebusch, 2004). Each interval
is a right-maximal repeat. It is maximal if it is also left-diverse, meaning that its occurrences
are not all preceded by the same byte.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketlens.llm.arrays import (
    sliding_uint64_view,
    expand_ranges,
    is_repeated,
    hash_uint64,
)

# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
DIVERSE = -1


class RepeatGroups(NamedTuple):
    """Groups of equal substrings, with each group's occurrences stored contiguously."""

    length: np.ndarray
    n_occurrences: np.ndarray
    string: np.ndarray
    offset: np.ndarray


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return a matrix with one zero-padded substring per row."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.tri(width + 1, width, -1, np.uint8)[sizes]
    return rows


def sort_keys(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build lexicographic sort keys, appending the size to distinguish zero bytes from padding."""
    key_bytes = np.hstack([rows, sizes.astype(">u2").view(np.uint8).reshape(-1, 2)])
    return key_bytes.view(f"S{key_bytes.shape[1]}").ravel()


def hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes at each start offset."""
    words = sliding_uint64_view(np.pad(data, (0, 8))) & np.uint64(
        256 ** min(length, 8) - 1
    )
    hashes = np.uint64(length)
    for offset in (*range(0, length - 8, 8), max(length - 8, 0)):
        hashes = hash_uint64(hashes ^ words[offset:][starts])
    return hashes


def maximal_repeats(
    rows: np.ndarray, sizes: np.ndarray, has_duplicates: np.ndarray, min_length: int
) -> RepeatGroups:
    """Find all maximal repeats of at least ``min_length`` bytes and all their occurrences.

    ``rows`` holds distinct padded strings; ``has_duplicates`` flags those that occurred more than
    once before deduplication.
    """
    data, width = rows.ravel(), rows.shape[1]
    string_idx, offset = expand_ranges(
        np.zeros(len(sizes), np.int64), sizes - min_length + 1
    )
    # A suffix can only be in a qualifying LCP interval if another shares its first min_length bytes.
    is_candidate = is_repeated(
        hash_substrings(data, string_idx * width + offset, min_length)
    )
    is_candidate |= (offset == 0) & has_duplicates[string_idx]
    string_idx = string_idx[is_candidate]
    offset = offset[is_candidate]

    lengths = sizes[string_idx] - offset
    suffixes = extract_substrings(data, string_idx * width + offset, lengths, width)
    order = np.argsort(sort_keys(suffixes, lengths), kind="stable")
    string_idx = string_idx[order]
    offset = offset[order]
    lengths = lengths[order]
    lcp = _compute_lcp_array(suffixes[order], lengths)
    lcp[lcp < min_length] = 0
    preceding_bytes = np.where(
        offset > 0, rows[string_idx, offset - 1].astype(np.int16), DIVERSE
    )

    max_lcp = np.maximum(lcp[:-1], lcp[1:])
    # A duplicated string forms its own interval unless it is a prefix of another suffix.
    leaves = np.flatnonzero(
        (offset == 0) & has_duplicates[string_idx] & (lengths > max_lcp)
    )
    intervals = np.vstack(
        [
            left_diverse_intervals(lcp, preceding_bytes),
            np.column_stack([lengths[leaves], leaves, np.ones_like(leaves)]),
        ]
    )
    length, start, count = intervals.T
    _, suffix_idx = expand_ranges(start, count)
    return RepeatGroups(length, count, string_idx[suffix_idx], offset[suffix_idx])


def left_diverse_intervals(lcp: np.ndarray, preceding_bytes: np.ndarray) -> np.ndarray:
    """Return left-diverse LCP intervals as (depth, first suffix, suffix count) rows in post-order.

    ``lcp[i]`` is the common prefix length of suffixes i and i - 1, and is 0 at both ends.
    """
    intervals = []
    stack = [[0, 0, DIVERSE]]
    suffix_idx = np.flatnonzero(lcp[:-1] | lcp[1:])
    depths = lcp[suffix_idx + 1].tolist()
    left_bytes = preceding_bytes[suffix_idx].tolist()
    for i, depth, left_byte in zip(suffix_idx.tolist(), depths, left_bytes):
        start = i
        while depth < stack[-1][0]:
            popped_depth, start, popped_left_byte = stack.pop()
            if popped_left_byte != left_byte:
                left_byte = DIVERSE
            if left_byte == DIVERSE:
                intervals.append((popped_depth, start, i + 1 - start))
        if depth > stack[-1][0]:
            stack.append([depth, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = DIVERSE
    return np.array(intervals, np.int64).reshape(-1, 3)


def _compute_lcp_array(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    mismatches = suffixes[1:] != suffixes[:-1]
    match_lengths = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
    )
    lcp = np.zeros(len(lengths) + 1, np.int64)
    lcp[1:-1] = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return lcp
