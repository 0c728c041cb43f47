"""Exact substring deduplication with a sharded, enhanced suffix array.

Every window of ``min_length`` bytes has an anchor (its minimizer): the smallest hash of its
half-length substrings. Consecutive windows with the same anchor form a segment. Identical windows
have identical anchors, so suffixes can be sharded by anchor and each shard's suffix array finds all
repeats among its windows:

1. Each block of documents sends its distinct anchors to their shards, which report the shared ones.
2. Each block sends its distinct segments around repeated anchors; no other text can be a repeat.
3. Each shard finds its maximal repeats and sends their occurrences back to the blocks.
4. Each block expands these occurrences to all its local duplicates of the segments.

Even a passage found in a third of all documents is therefore sent to its shard only once per block.
Hashes are used only for routing; repeats are found by comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm import parcels
from marketlens.llm.arrays import (
    ValueGroups,
    to_binary_array,
    slice_by_weight,
    expand_ranges,
    flatten_bytes,
    is_repeated,
    counts_to_offsets,
    run_starts,
    hash_uint64,
    sum_runs,
)
from marketlens.llm.expressions import SPANS_SCHEMA
from marketlens.llm.suffix_array import (
    hash_substrings,
    maximal_repeats,
    sort_keys,
    extract_substrings,
)

_CACHED_BYTES = 1 << 15
_OCCURRENCES_PER_BATCH = 1 << 19
_MAX_DOC_ID = np.iinfo(np.int64).max
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("segment", "u4"),
        ("offset", "u2"),
        ("length", "u2"),
        ("group", "u4"),
        ("first_id", "i8"),
    ]
)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 50, block_bytes: int = parcels.BLOCK_BYTES
) -> DataFrame:
    """Return ``group_id``, ``doc_id``, ``start`` and ``length`` for each maximal repeat occurrence.

    A repeat is maximal only within its segments, which are at most about 1.5 times ``min_length``
    long, so a long passage appears as a chain of overlapping groups. This keeps the output linear
    in the corpus size, which unbounded repeats would not be with many near-duplicates. Positions
    are UTF-8 byte offsets. Edge cases are handled as in :func:`remove_repeats`.
    """
    schema = "group_id long, doc_id long, start long, length long"
    return _map_occurrences(docs, min_length, block_bytes, _list_occurrences, schema)


def remove_repeats(
    docs: DataFrame, min_length: int = 50, block_bytes: int = parcels.BLOCK_BYTES
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the merged ``removed`` spans as
    UTF-8 byte offsets, and the remaining ``kept`` bytes. A removal may split a multi-byte
    character. Repeats are detected in the original input and never cross document boundaries.

    Null text is treated as empty, and a text longer than a block is still searched in full. Rows
    with the same id are not deduplicated against each other, and a null id is treated as the
    largest. Other columns are ignored.
    """
    schema = f"doc_id long, n_bytes long, removed {SPANS_SCHEMA}, kept binary"
    return _map_occurrences(
        docs, min_length, block_bytes, _remove_later_occurrences, schema
    )


class _SegmentLayout(NamedTuple):
    min_length: int
    n_shards: int

    @property
    def anchor_bytes(self) -> int:
        return max(1, (self.min_length - 1) // 2)

    @property
    def anchors_per_window(self) -> int:
        return self.min_length - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.min_length + self.anchors_per_window - 1

    @property
    def segment_type(self) -> np.dtype:
        fields = [
            ("size", "u2"),
            ("has_copies", "?"),
            ("segment", "u4"),
            ("first_id", "i8"),
        ]
        return np.dtype([("bytes", "u1", (self.width,)), *fields])


class _Occurrences(NamedTuple):
    group_id: np.ndarray
    first_id: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray


class _TextBlock:
    """A block's texts, concatenated into one buffer and split into segments."""

    def __init__(self, table: pa.Table, layout: _SegmentLayout):
        self.layout = layout
        self.number = parcels.get_receiver_id(table)
        self.table = parcels.sort_block(table)
        self.ids = self.table["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self.data, self.offsets = flatten_bytes(self.table["text"])

        changes, hashes = self._anchor_changes()
        starts = np.sort(np.concatenate([changes, self.offsets[:-1]]), kind="stable")
        rows = np.searchsorted(self.offsets[:-1], starts, "right") - 1
        last_window = self.offsets[rows + 1] - layout.min_length
        n_windows = (
            np.minimum(np.append(starts[1:], len(self.data)), last_window + 1) - starts
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs into chunks.
        step = layout.anchors_per_window
        run_idx, chunk_idx = expand_ranges(
            np.zeros_like(starts), -(-n_windows.clip(0) // step)
        )
        self.rows = rows[run_idx]
        self.starts = starts[run_idx] + chunk_idx * step
        self.sizes = (
            np.minimum(n_windows[run_idx] - chunk_idx * step, step)
            + layout.min_length
            - 1
        )
        hashes = hash_uint64(hashes[np.searchsorted(changes, self.starts, "right") - 1])
        self.shards = (hashes >> np.uint64(32)).astype(np.int64) % layout.n_shards
        self.anchors = self.shards << 32 | hashes.astype(np.uint32)

    def equal_segments(self, indices: np.ndarray) -> tuple[np.ndarray, ValueGroups]:
        """Return the bytes of the segments at ``indices`` and their duplicate groups."""
        content = extract_substrings(
            self.data, self.starts[indices], self.sizes[indices], self.layout.width
        )
        return content, ValueGroups(sort_keys(content, self.sizes[indices]))

    def occurrences(self, found: pa.Table) -> Iterator[_Occurrences]:
        """Expand the shards' occurrences to all duplicate segments, in batches of bounded size."""
        records, shards = parcels.unpack_records(found, _OCCURRENCE_DTYPE)
        is_candidate = is_repeated(self.anchors)
        is_candidate[records["segment"]] = True
        candidates = np.flatnonzero(is_candidate)
        _, duplicates = self.equal_segments(candidates)
        duplicate_group_ids = duplicates.numbers()[
            np.searchsorted(candidates, records["segment"])
        ]
        for batch in slice_by_weight(
            duplicates.sizes[duplicate_group_ids], _OCCURRENCES_PER_BATCH
        ):
            record_idx, candidate_idx = duplicates.members(duplicate_group_ids[batch])
            batch_records = records[batch][record_idx]
            segment_idx = candidates[candidate_idx]
            yield _Occurrences(
                shards[batch][record_idx].astype(np.int64) << 32
                | batch_records["group"],
                batch_records["first_id"],
                self.rows[segment_idx],
                self.starts[segment_idx] + batch_records["offset"],
                batch_records["length"].astype(np.int64),
            )

    def _anchor_changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes and the new anchor at each."""
        min_length = self.layout.min_length
        anchors_per_window = self.layout.anchors_per_window
        positions = [np.zeros(0, np.int64)]
        hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(self.data) - min_length + 1, _CACHED_BYTES):
            chunk = self.data[start : start + _CACHED_BYTES + min_length - 1]
            n_hashes = len(chunk) - self.layout.anchor_bytes + 1
            min_hashes = hash_substrings(
                chunk, slice(n_hashes), self.layout.anchor_bytes
            )
            n_covered = 1
            while n_covered < anchors_per_window:
                step = min(n_covered, anchors_per_window - n_covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                n_covered = n_covered + step
            changes = run_starts(min_hashes)
            positions.append(changes + start)
            hashes.append(min_hashes[changes])
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes)
        changes = run_starts(hashes)
        return positions[changes], hashes[changes]


def _map_occurrences(
    docs: DataFrame,
    min_length: int,
    block_bytes: int,
    build_output: Callable[[_TextBlock, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    if not 1 <= min_length <= 1000:
        raise ValueError("min_length must lie between 1 and 1000")
    n_blocks = parcels.count_blocks(docs, block_bytes)
    layout = _SegmentLayout(min_length, n_blocks)
    shuffle = partial(parcels.by_receiver, n_receivers=n_blocks)

    def apply_to_blocks(
        func: Callable, replies: DataFrame, output_schema: str
    ) -> DataFrame:
        cogrouped = parcels.group_into_blocks(docs, n_blocks).cogroup(shuffle(replies))
        return cogrouped.applyInArrow(
            lambda texts, messages: func(_TextBlock(texts, layout), messages),
            output_schema,
        )

    anchors = parcels.group_into_blocks(docs, n_blocks).applyInArrow(
        lambda texts: _send_anchors(_TextBlock(texts, layout)), parcels.MESSAGE_SCHEMA
    )
    shared_anchors = shuffle(anchors).applyInArrow(
        _report_shared_anchors, parcels.MESSAGE_SCHEMA
    )
    segments = apply_to_blocks(_send_segments, shared_anchors, parcels.MESSAGE_SCHEMA)
    occurrences = shuffle(segments).applyInArrow(
        lambda messages: _find_repeats(messages, layout), parcels.MESSAGE_SCHEMA
    )
    return apply_to_blocks(build_output, occurrences, schema)


def _send_anchors(block: _TextBlock) -> pa.Table:
    anchors = np.sort(block.anchors)
    anchors = anchors[run_starts(anchors)]
    return parcels.pack_records(anchors >> 32, anchors.astype(np.uint32), block.number)


def _report_shared_anchors(received: pa.Table) -> pa.Table:
    anchors, block_ids = parcels.unpack_records(received, np.uint32)
    is_shared = is_repeated(anchors)
    return parcels.pack_records(
        block_ids[is_shared], anchors[is_shared], parcels.get_receiver_id(received)
    )


def _send_segments(block: _TextBlock, reported: pa.Table) -> pa.Table:
    shared_anchors, shards = parcels.unpack_records(reported, np.uint32)
    all_anchors = np.concatenate(
        [block.anchors, shards.astype(np.int64) << 32 | shared_anchors]
    )
    candidates = np.flatnonzero(is_repeated(all_anchors)[: len(block.anchors)])
    content, duplicates = block.equal_segments(candidates)
    segment_idx = duplicates.reduce(np.minimum, candidates)
    records = np.empty(len(duplicates), block.layout.segment_type)
    records["bytes"] = content[duplicates.examples()]
    records["size"] = block.sizes[segment_idx]
    records["has_copies"] = duplicates.sizes > 1
    records["segment"] = segment_idx
    records["first_id"] = block.ids[block.rows[segment_idx]]
    return parcels.pack_records(block.shards[segment_idx], records, block.number)


def _find_repeats(received: pa.Table, layout: _SegmentLayout) -> pa.Table:
    segments, block_ids = parcels.unpack_records(received, layout.segment_type)
    duplicates = ValueGroups(sort_keys(segments["bytes"], segments["size"]))
    distinct = segments[duplicates.examples()]
    has_duplicates = distinct["has_copies"] | (duplicates.sizes > 1)
    repeats = maximal_repeats(
        distinct["bytes"],
        distinct["size"].astype(np.int64),
        has_duplicates,
        layout.min_length,
    )
    first_ids = duplicates.reduce(np.minimum, segments["first_id"])[repeats.string]
    first_ids = np.minimum.reduceat(
        first_ids, counts_to_offsets(repeats.n_occurrences)[:-1]
    )

    occurrence_idx, segment_idx = duplicates.members(repeats.string)
    group_ids = np.repeat(np.arange(len(repeats.length)), repeats.n_occurrences)[
        occurrence_idx
    ]
    records = np.empty(len(segment_idx), _OCCURRENCE_DTYPE)
    records["segment"] = segments["segment"][segment_idx]
    records["offset"] = repeats.offset[occurrence_idx]
    records["length"] = repeats.length[group_ids]
    records["group"] = group_ids
    records["first_id"] = first_ids[group_ids]
    return parcels.pack_records(
        block_ids[segment_idx], records, parcels.get_receiver_id(received)
    )


def _list_occurrences(block: _TextBlock, found: pa.Table) -> pa.Table:
    empty_batch = np.zeros((len(_Occurrences._fields), 0), np.int64)
    occurrences = _Occurrences(*np.hstack([empty_batch, *block.occurrences(found)]))
    return pa.table(
        {
            "group_id": occurrences.group_id,
            "doc_id": block.table["doc_id"].take(occurrences.row),
            "start": occurrences.start - block.offsets[occurrences.row],
            "length": occurrences.length,
        }
    )


def _remove_later_occurrences(block: _TextBlock, found: pa.Table) -> pa.Table:
    max_lengths = np.zeros(len(block.data), np.uint16)
    for batch in block.occurrences(found):
        is_later = block.ids[batch.row] > batch.first_id
        np.maximum.at(
            max_lengths, batch.start[is_later], batch.length[is_later].astype(np.uint16)
        )

    starts = np.flatnonzero(max_lengths)
    max_ends = np.maximum.accumulate(starts + max_lengths[starts])
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    rows = rows[is_span_start]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    ]
    n_spans = np.bincount(rows, minlength=len(block.ids))
    n_removed = sum_runs(ends - starts, n_spans)
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.table["doc_id"],
            "n_bytes": np.diff(block.offsets),
            "removed": pa.ListArray.from_arrays(
                counts_to_offsets(n_spans).astype(np.int32), spans
            ),
            "kept": to_binary_array(
                kept_bytes, block.offsets - counts_to_offsets(n_removed)
            ),
        }
    )
