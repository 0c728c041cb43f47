"""Secret scanning using known regex patterns and sliding-window entropy.

The scan is a single column expression over each row's text, so it needs no shuffle or Python UDF.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from marketlens.llm.expressions import (
    indices,
    let,
    merge_spans,
    cumulative_scan,
    span,
    text_or_empty,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    The full match is reported if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of these ASCII characters if any window reaches ``min_bits``.

    Runs made up entirely of a ``narrower`` alphabet are skipped and left to that alphabet's rule.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    narrower: tuple[str, ...] = ()


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# 24 random characters average 4.2 bits each in base 64, 4.0 in base 36 (digits and single-case
# letters), 3.9 in base 32 and 3.5 in hexadecimal, so each alphabet needs its own threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.1),
    CharacterClass(
        "entropy_base36", "a-z0-9", 24, min_bits=3.6, narrower=("0-9a-f", "a-z2-7")
    ),
    CharacterClass(
        "entropy_base36", "A-Z0-9", 24, min_bits=3.6, narrower=("0-9A-F", "A-Z2-7")
    ),
    CharacterClass("entropy_base32", "a-z2-7", 24, min_bits=3.5, narrower=("0-9a-f",)),
    CharacterClass("entropy_base32", "A-Z2-7", 24, min_bits=3.5, narrower=("0-9A-F",)),
)
# Common high-entropy false positives: UUIDs, placeholders, alphabets, plain numbers,
# integrity digests, and identifiers or paths made of words and numbers.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
    r"^[0-9]+$",
    r"^sha(1|256|384|512)-",
    r"^(?:[A-Z]?[a-z]{2,}+)++$",
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?:[/_-]++|$))++$",
)

_FINDINGS_SCHEMA = "array<struct<start:long,order:int,end:long,kind:string>>"
_ASCII_CODES = 128


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any window of an ASCII string.

    A window's entropy is log2(w) - sum(c * log2(c)) / w over its character counts c. Sliding the
    window changes two counts, so only two terms of the sum need updating. Returns null if the
    string is shorter than the window.
    """

    def entropy_term(count: Column) -> Column:
        return when(count > 1, count * log2(count)).otherwise(0.0)

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def scan_windows(codes: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            entering = get(codes, i)
            leaving = coalesce(get(codes, i - window), lit(-1))
            n_in = get(acc["counts"], entering)
            n_out = get(acc["counts"], leaving)
            delta = (
                entropy_term(n_in + 1)
                - entropy_term(n_in)
                + entropy_term(n_out - 1)
                - entropy_term(n_out)
            )
            total = acc["total"] + when(entering == leaving, 0.0).otherwise(delta)
            counts = transform(
                acc["counts"],
                lambda n, code: n
                + (code == entering).cast("int")
                - (code == leaving).cast("int"),
            )
            return make_state(
                counts, total, when(i >= window - 1, least(acc["lowest"], total))
            )

        zeros = array_repeat(lit(0), _ASCII_CODES)
        initial_state = make_state(zeros, lit(0.0), lit(None).cast("double"))
        return aggregate(indices(size(codes)), initial_state, slide_window)["lowest"]

    min_total = let(
        transform(split(candidate, ""), lambda char: F.ascii(char)), scan_windows
    )
    return math.log2(window) - min_total / window


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in ``text`` as (kind, start, end), sorted by start and then by rule order.

    Positions are zero-based code point offsets with an exclusive end. Findings of different kinds
    may overlap. ``allow_list`` holds regular expressions that suppress entropy findings; matches
    of known patterns are always reported.
    """

    def make_length_filter(rule: SecretPattern) -> Callable[[Column], Column]:
        return lambda match: (
            F.length(regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length
        )

    def make_entropy_filter(rule: CharacterClass) -> Callable[[Column], Column]:
        skip_patterns = [
            *allow_list,
            *(f"^[{characters}]++$" for characters in rule.narrower),
        ]
        skip_regex = "|".join(f"(?:{pattern})" for pattern in skip_patterns) or "(?!)"
        return lambda match: ~match.rlike(skip_regex) & (
            max_window_entropy(match, rule.window) >= rule.min_bits
        )

    detectors = [
        (rule.kind, rule.pattern, make_length_filter(rule)) for rule in patterns
    ] + [
        (rule.kind, f"[{rule.characters}]{{{rule.window},}}", make_entropy_filter(rule))
        for rule in classes
    ]
    findings = concat(
        *(
            _find_matches(text, order, *detector)
            for order, detector in enumerate(detectors)
        )
    )
    return transform(
        sort_array(findings),
        lambda finding: struct(
            *(finding[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(docs: DataFrame, **rules) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` for each row, passing ``rules`` to :func:`secret_spans`.

    Rows are scanned independently, so null and duplicate ids have no effect. Null or empty text
    yields no secrets, long text is scanned in full, and other columns are ignored.
    """
    return docs.select(
        "doc_id", secret_spans(text_or_empty(), **rules).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", length_column: str | None = None, **rules
) -> DataFrame:
    """Replace each merged span of secrets in ``text`` with ``mask``, keeping all rows and columns.

    If set, ``length_column`` is updated to the new character count. Rows without secrets,
    including those with null text, are left unchanged.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        def apply_mask(characters: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                sliced_chars = transform(
                    indices(end - start),
                    lambda i: get(characters, (start + i).cast("int")),
                )
                return array_join(sliced_chars, "")

            gap_starts = array_prepend(spans["end"], lit(0).cast("long"))
            gap_ends = array_append(spans["start"], size(characters).cast("long"))
            return array_join(zip_with(gap_starts, gap_ends, slice_text), mask)

        return when(size(spans) > 0, let(split(text, ""), apply_mask))

    findings = secret_spans(text_or_empty(), **rules)
    spans = merge_spans(
        transform(findings, lambda finding: span(finding["start"], finding["end"]))
    )
    row = col("row").withField("text", coalesce("redacted", "row.text"))
    if length_column:
        length = coalesce(F.length("redacted"), col("row")[length_column])
        row = row.withField(length_column, length)
    return (
        docs.select(struct("*").alias("row"), let(spans, redact).alias("redacted"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_matches(
    text: Column,
    order: int,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return a finding for each match of ``pattern`` that satisfies ``predicate``.

    Offsets are the cumulative sum of the lengths of the matches and the gaps between them.
    """

    def locate_matches(matches: Column) -> Column:
        def to_finding(match: Column, end: Column) -> Column:
            fields = struct(end - F.length(match), lit(order), end, lit(kind))
            return when(match.isNotNull() & predicate(match), fields)

        lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        findings = array_compact(
            zip_with(matches, cumulative_scan(lengths), to_finding)
        ).cast(_FINDINGS_SCHEMA)
        return when(size(matches) > 0, findings).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
