import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import queries
from marketlens.llm.repeats import remove_repeats, find_repeat_groups
from marketlens.llm.suffix_array import maximal_repeats
from tests.llm.corpus import documents, generate_text, sort_rows


def brute_force_remove_repeats(rows, length):
    """Yield (doc_id, byte count, removed spans, kept bytes) by indexing every sliding window."""
    rank = {doc_id: float("inf") if doc_id is None else doc_id for doc_id, _ in rows}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen_rank = {}
    for doc_id, data in sorted(texts, key=lambda row: rank[row[0]]):
        for start in range(len(data) - length + 1):
            first_seen_rank.setdefault(data[start : start + length], rank[doc_id])
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_rank[data[start : start + length]] < rank[doc_id]:
                removal_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def run_repeat_removal(spark, rows, length, block_bytes):
    result = remove_repeats(documents(spark, rows), length, block_bytes).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab\0", min_size=3, max_size=9), st.booleans(), max_size=6)
)
def test_interval_scan_finds_exactly_the_maximal_repeats(has_duplicates):
    strings = [text.encode() for text in has_duplicates]
    substring_occurrences = defaultdict(list)
    for string_id, (data, is_duplicated) in enumerate(
        zip(strings, has_duplicates.values())
    ):
        for copy_id in range(1 + is_duplicated):
            for start in range(len(data)):
                for end in range(start + 3, len(data) + 1):
                    sentinel = (string_id, copy_id)
                    context = data[start - 1] if start else sentinel, data[
                        end : end + 1
                    ] or sentinel
                    substring_occurrences[data[start:end]].append(
                        ((string_id, start), *context)
                    )
    expected = []
    for substring, occurrences in substring_occurrences.items():
        positions, left_contexts, right_contexts = map(set, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append((len(substring), sorted(positions)))

    padded = np.array(
        [list(data.ljust(9, b"\0")) for data in strings], np.uint8
    ).reshape(-1, 9)
    sizes = np.array(list(map(len, strings)), np.int64)
    repeats = maximal_repeats(
        padded, sizes, np.array(list(has_duplicates.values()), bool), 3
    )
    occurrences = iter(zip(repeats.string.tolist(), repeats.offset.tolist()))
    groups = [
        (length, sorted(next(occurrences) for _ in range(count)))
        for length, count in zip(repeats.length, repeats.n_occurrences)
    ]
    assert sorted(groups) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 20])
def test_removal_matches_brute_force_on_edge_cases(spark, block_bytes):
    passage = generate_text(0, 60)
    other_passage = generate_text(1, 30)
    rows = [
        (i, f"{generate_text(i, i % 9)} {passage[i % 5 :]} {generate_text(-i, 4)}")
        for i in range(20, 50)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, passage),
        (-7, "z" * 49),
    ]
    rows += [
        (5, other_passage + other_passage),
        (5, other_passage + other_passage),
        (6, other_passage[:70]),
        (7, "z" * 300),
        (8, "az" + "z" * 50),
    ]
    rows += [
        (9, "\0" * 80),
        (10, "\0" * 60 + "é"),
        (11, passage[:30]),
        (12, passage[30:60]),
    ]
    rows += [
        (60, generate_text(2, 12_000) + passage),
        (61, generate_text(2, 12_000)[1000:]),
    ]
    assert sort_rows(run_repeat_removal(spark, rows, 50, block_bytes)) == sort_rows(
        brute_force_remove_repeats(rows, 50)
    )


@pytest.mark.parametrize("length", [1, 7, 12])
def test_removal_matches_brute_force_on_dense_overlapping_repeats(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randint(0, 70)))) for i in range(60)]
    assert sort_rows(run_repeat_removal(spark, rows, length, 700)) == sort_rows(
        brute_force_remove_repeats(rows, length)
    )


def test_repeat_group_includes_non_adjacent_occurrences(spark):
    passage = "the very same fifty bytes stand in all these texts"
    rows = [(i, "<" * i + chr(65 + i) + passage + chr(97 + i)) for i in range(9)]
    rows += [(9, rows[3][1]), (10, generate_text(0, 40))]
    occurrences = find_repeat_groups(documents(spark, rows), block_bytes=300).collect()
    groups = defaultdict(set)
    for row in occurrences:
        groups[row.group_id].add((row.doc_id, row.start, row.length))
    assert {(i, i + 1, 50) for i in range(9)} | {(9, 4, 50)} in groups.values()
    for members in groups.values():
        assert len(members) > 1
        assert (
            len({rows[i][1][start : start + length] for i, start, length in members})
            == 1
        )


def test_empty_corpus_has_no_repeats(spark):
    assert run_repeat_removal(spark, [], 50, 1000) == []


def test_report_matches_brute_force(spark, data_dir):
    rows = queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert sort_rows(queries.repeated_bytes(spark, data_dir).collect()) == sort_rows(
        expected
    )
