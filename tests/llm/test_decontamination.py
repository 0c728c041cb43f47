import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from marketlens.llm import queries, queries_sql
from marketlens.llm.decontamination import drop_contaminated, find_contamination, winnow
from marketlens.llm.expressions import let
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    uses_python_workers,
    table,
    sort_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text in rows:
        words, matched_ids = tokenize_words(text), set()
        match_mask = bytearray(len(words))
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    match_mask[start : start + size] = b"x" * size
                    matched_ids |= item_ids
        spans = [match.span() for match in re.finditer(b"x+", match_mask)]
        yield doc_id, len(words), spans, sorted(matched_ids - {None})


def assert_matches_brute_force(spark, rows, items, window, **options):
    docs = documents(spark, rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    actual = find_contamination(docs, benchmark, window, **options).collect()
    actual = [
        (r.doc_id, r.n_words, list(map(tuple, r.spans)), r["items"]) for r in actual
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_contamination(rows, items, window)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_finds_all_shared_ngrams_with_tied_hashes(spark, max_broadcast_bytes):
    rng = random.Random(max_broadcast_bytes)
    items = [
        (i, " ".join(rng.choices("abc", k=size)))
        for i, size in enumerate((4, 5, 7, 20, 30))
    ]
    items += [(7, "d"), (8, "c c"), (9, "a " * 12)]
    rows = [
        (i, " ".join(rng.choices("aaaabbbccd", k=rng.randint(0, 60))))
        for i in range(150)
    ]
    assert_matches_brute_force(
        spark, rows, items, 6, gram=3, max_broadcast_bytes=max_broadcast_bytes
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    item_words = generate_text(1, 25).split()
    items = [(1, " ".join(item_words))] * 2 + [
        (2, " ".join(item_words[:12])),
        (None, "Ünë seule"),
        (3, None),
    ]
    rows = [(i, " ".join(item_words[i : i + 10])) for i in range(16)] + [
        (20, " ".join(item_words[:9]))
    ]
    rows += [(21, None), (22, "?!"), (None, "Ünë, SEULE."), (23, "ünë seule")]
    rows += [(23, "-".join(item_words))] + [
        (24, f"{generate_text(2, 20_000)} {' '.join(item_words)}")
    ] * 2
    assert_matches_brute_force(spark, rows, items, 10)


def test_winnowing_density_is_about_two_sevenths(spark):
    docs = documents(spark, [(0, generate_text(0, 7000))])
    (n_fingerprints,) = docs.select(
        F.size(let(split("text", " "), lambda words: winnow(words, 5, 10)))
    ).first()
    assert 1800 < n_fingerprints < 2200


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [(1, generate_text(5, 30)), (None, None)]
    docs = documents(
        spark, [*clean_rows, (1, generate_text(1, 30)), (None, generate_text(1, 10))]
    )
    benchmark = table(spark, [(0, generate_text(1, 12))], BENCHMARK_SCHEMA)
    decontaminated = drop_contaminated(docs, benchmark)
    assert sort_rows(decontaminated.collect()) == sort_rows(
        documents(spark, clean_rows).collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(queries_sql.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    report = queries.benchmark_overlap(spark, data_dir)
    assert not uses_python_workers(report)
    assert_same_rows(report.toArrow(), expected)
