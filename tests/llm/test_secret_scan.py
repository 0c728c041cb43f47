import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from marketlens.llm import queries
from marketlens.llm.secret_scan import max_window_entropy, redact_secrets, scan_secrets
from tests.llm.corpus import documents, generate_text, uses_python_workers, sort_rows

# All keys, passwords and digests in this file are synthetic test data.
RANDOM_KEY = "q8Zr3LmX0vT7bNc2KdY5hWs9PfA1uGe6"
HEX_KEY = "9f3c07be51d2a86e4b70c9d1f25a38e6"
ACCESS_KEY = "AKIA" + "Q" * 16


def find_expected_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]),
    ]
    spans = [
        (kind, *match.span()) for kind, matches in matches_by_kind for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def run_secret_scan(spark, texts, **scan_options):
    findings = dict(
        scan_secrets(documents(spark, list(enumerate(texts))), **scan_options).collect()
    )
    return [list(map(tuple, findings[i])) for i in range(len(texts))]


def test_pattern_matches_use_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "paſſwd",
        "=",
        ":",
        " ",
        "'",
        "abc",
        "😀é",
        "\n",
        "AKIA",
        "12345",
    ]
    fragments += [HEX_KEY, HEX_KEY[:23], ACCESS_KEY, "secret=", "PASSWORD: "]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(60)]
    texts += [None, "", HEX_KEY, "token=token :abcdefgh", "é secret=abcdef " * 5000]
    for text, spans in zip(texts, run_secret_scan(spark, texts, classes=())):
        assert spans == find_expected_spans(text or "")


def test_incremental_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabcdeF0+", k=size)) for size in range(7, 40)] + [
        "a" * 20
    ]
    result = documents(spark, list(enumerate(texts))).select(
        "text", max_window_entropy(col("text"), 8)
    )
    for text, max_entropy in result.collect():
        expected = max(
            (entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None
        )
        assert max_entropy == pytest.approx(expected, abs=1e-9)


def test_scan_finds_keys_in_low_entropy_runs_and_skips_allow_list(spark):
    allowed = [
        "3f9c07be-51d2-4a86-b70c-9d1f25a38e64",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "docs/quick-brown_fox/jumps/2024/Lazy",
        f"EXAMPLE{RANDOM_KEY}",
        generate_text(0, 300),
    ]
    findings = run_secret_scan(
        spark, [f"é {RANDOM_KEY}.", "a" * 500 + RANDOM_KEY, HEX_KEY.upper(), *allowed]
    )
    assert findings[:3] == [
        [("entropy_base64", 2, 34)],
        [("hex", 0, 500), ("entropy_base64", 0, 532)],
        [("entropy_hex", 0, 32)],
    ]
    assert findings[3:] == [[]] * len(allowed)
    assert all(run_secret_scan(spark, allowed[1:4], allow_list=()))
    assert run_secret_scan(spark, [HEX_KEY], allow_list=[HEX_KEY]) == [[("hex", 0, 32)]]


@pytest.mark.parametrize("digits", [string.digits, "234567"])
def test_base36_and_base32_keys_are_redacted(spark, digits):
    rng = random.Random(2)
    # These keys are synthetic test data.
    alphabets = [string.ascii_lowercase + digits, string.ascii_uppercase + digits]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in [24, 32] * 100
    ]
    words = [
        "antidisestablishmentarianism",
        "internationalization2024",
        "DONAUDAMPFSCHIFFFAHRTSWEG",
    ]
    docs = documents(
        spark, list(enumerate(f"use {token} here" for token in keys + words))
    )
    text_counts = Counter(row.text for row in redact_secrets(docs).collect())
    assert text_counts["use [REDACTED] here"] >= 0.97 * len(keys)
    assert all(f"use {word} here" in text_counts for word in words)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    text = f"😀 token = '{HEX_KEY}' and {ACCESS_KEY}"
    masked = "😀 [REDACTED]' and [REDACTED]"
    clean_rows = [(2, None), (3, ""), (4, "plain")]
    docs = documents(spark, [(1, text), (1, text), (None, RANDOM_KEY), *clean_rows])
    expected = documents(
        spark, [(1, masked), (1, masked), (None, "[REDACTED]"), *clean_rows]
    )
    redacted = redact_secrets(docs.repartition(2), length_column="n_chars")
    assert redacted.dtypes == docs.dtypes
    assert sort_rows(redacted.collect()) == sort_rows(expected.collect())
    assert redact_secrets(documents(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, data_dir):
    texts = dict(
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.secret_findings(spark, data_dir)
    assert not uses_python_workers(report)
    for row in report.collect():
        spans = find_expected_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not texts
