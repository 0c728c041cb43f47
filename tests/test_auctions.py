"""Validation and append-only storage of the auction feeds. The malformed bodies are synthetic."""

import json
from datetime import datetime

import pytest

from marketlens.functions.bonds import implied_yield, term_years
from marketlens.jobs.auctions import (
    ingest_auctions,
    resume_load,
    snapshot_table,
    upsert_securities,
)
from marketlens.operators.auctions import fields, history, records
from marketlens.operators.auctions.feed import FEEDS
from marketlens.schemas import RESPONSES_SCHEMA
from tests.build import (
    make_run_responses,
    make_fetch_time,
    make_df,
    make_large_auction_records,
    record,
    collect_sorted_rows,
)

# Arrays with trailing content that could parse as part of any JSON wrapped around the body.
TRAILING_CONTENT_BODIES = (
    '[],"x":1',
    '[],"complete":true}<html>',
    '[{"term":"bad","cusip":"x"}],"records":[]',
    '[],[{"term":"x"}]]',
    "[],[]",
)
VALIDATION_CASES = [
    (None, [record(term=term) for term in ("13-Week\n", "a\r-Day", "2-Year\n3-Month")]),
    *(("bad_term", [record(term=term)]) for term in ("\n13-Week", "13\n-Week")),
    *(
        ("bad_body", body)
        for body in (*TRAILING_CONTENT_BODIES, '""', '[""]', "[{},1]", "[{},[]]")
    ),
    (
        None,
        [record(term=term) for term in ("4-Week", "42-Day", "9-Year 10-Month", None)],
    ),
    (None, [record(cusip="test00aa1"), record(cusip=None), {}]),
    (None, " [ ]\n"),
    *(("bad_term", [record(term=term)]) for term in ("6-Month", "-Week", "4-week", "")),
    *(
        ("bad_cusip", [record(), record(cusip=cusip)])
        for cusip in (
            "TEST00AA",
            "TEST00AA12",
            "TEST-0AA1",
            "TEST00AA1\n",
            "TEST00AA７",
            "",
        )
    ),
    *(
        ("bad_body", body)
        for body in (
            None,
            "",
            "<html>",
            "{}",
            "null",
            "[1]",
            "[null]",
            "[[]]",
            "[{}",
            "[{}] x",
        )
    ),
    *(
        ("bad_body", body)
        for body in ("[{'term':'2-Year'}]", '[{"x":NaN}]', "[{}]}", "[][]")
    ),
    ("bad_term, bad_cusip", [record(term="soon", cusip="?")]),
]


def audit(spark, responses, columns=(), carry=()):
    validated_df = records.validate_responses(
        make_df(spark, RESPONSES_SCHEMA, responses), columns
    )
    return records.audit_runs(validated_df, carry)


def read_snapshot_rows(spark, output_dir, feed, *columns):
    return collect_sorted_rows(snapshot_table(spark, output_dir, feed).read(), *columns)


def get_parquet_size(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize("feed", ["auctioned", "upcoming"])
def test_validation_error_in_either_feed_rejects_run(spark, feed):
    responses = [
        response
        for index, (_, content) in enumerate(VALIDATION_CASES)
        for response in make_run_responses(1, issuer=f"{index:02}", **{feed: content})
    ]
    results = [
        row[1:]
        for row in collect_sorted_rows(
            audit(spark, responses), "issuer", "accepted", "reason"
        )
    ]
    assert results == [(reason is None, reason) for reason, _ in VALIDATION_CASES]


def test_audit_checks_status_and_ignores_duplicate_responses(spark):
    responses = (
        make_run_responses(1) * 3
        + make_run_responses(2)[:9] * 2
        + make_run_responses(3, status=None)
    )
    responses += make_run_responses(4, "<html>", status=500)
    assert [
        row[1:]
        for row in collect_sorted_rows(audit(spark, responses), "fetched_at", "reason")
    ] == [
        (None,),
        ("incomplete",),
        ("bad_status",),
        ("bad_status",),
    ]


def test_malformed_numbers_and_timestamps_parse_as_null(spark):
    auctions = [
        record(highYield=4.5, offeringAmount=7.5e10, issueDate="2024-03-10T02:30:00"),
        record(
            highYield="-0.25",
            offeringAmount=9007199254740993,
            issueDate="2023-02-30T00:00:00",
        ),
        record(highYield="NaN", offeringAmount="1.5", issueDate="2024"),
        record(highYield="4,125", offeringAmount="9" * 20, issueDate="TBD"),
    ]
    parsed_df = records.parse_auction_json(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, auctions))
    )
    assert collect_sorted_rows(
        parsed_df, "position", "high_yield", "offering_amount", "issue_date"
    ) == [
        (1, 4.5, 75_000_000_000, datetime(2024, 3, 10, 2, 30)),
        (2, -0.25, 9007199254740993, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_ingest_appends_only_new_versions(spark, tmp_path):
    auctions = [
        record(),
        record(),
        record(cusip=None, type=None, extra="only in the blob 📌"),
    ]
    first_run = make_run_responses(1, auctions)
    second_run = make_run_responses(2, auctions[:1])
    invalid_run = make_run_responses(3, auctions, "")
    ingest_auctions(make_df(spark, RESPONSES_SCHEMA, first_run), tmp_path)
    report_df = ingest_auctions(
        make_df(spark, RESPONSES_SCHEMA, first_run + second_run + invalid_run), tmp_path
    )

    assert read_snapshot_rows(
        spark, tmp_path, "auctioned", "version", "position", "blob"
    ) == [
        *(
            (make_fetch_time(1), position, json.dumps(auctions))
            for position in (1, 2, 3)
        ),
        (make_fetch_time(2), 1, json.dumps(auctions[:1])),
    ]
    assert read_snapshot_rows(spark, tmp_path, "upcoming") == []
    rejected_df = report_df.filter("NOT accepted")
    assert collect_sorted_rows(rejected_df, "fetched_at", "reason") == [
        (make_fetch_time(3), "bad_body")
    ]


def test_every_row_stores_full_body_without_inflating_storage(spark, tmp_path):
    body = json.dumps(make_large_auction_records(30))
    ingest_auctions(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, body) * 2),
        tmp_path,
        feeds=("auctioned",),
    )
    assert read_snapshot_rows(spark, tmp_path, "auctioned", "blob") == [(body,)] * 30
    assert get_parquet_size(tmp_path / "auctioned") < len(body)


def test_both_tables_are_smaller_than_raw_responses(spark, tmp_path):
    bodies = {
        feed: json.dumps(make_large_auction_records(30, seed))
        for seed, feed in enumerate(FEEDS)
    }
    report_df = ingest_auctions(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, **bodies)), tmp_path
    )
    assert collect_sorted_rows(report_df, "accepted", "n_records") == [(True, 60)]
    for feed, body in bodies.items():
        assert read_snapshot_rows(spark, tmp_path, feed, "position") == [
            (n,) for n in range(1, 31)
        ]
        assert get_parquet_size(tmp_path / feed) < len(body)


def test_ingest_stages_compressed_body_without_parsed_fields(
    spark, tmp_path, monkeypatch
):
    staging_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "marketlens.sources.workspace.shared_folder", lambda _: str(staging_dir)
    )
    auctions = [
        record(reopening=auction["notice"])
        for auction in make_large_auction_records(10)
    ]
    ingest_auctions(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, auctions)), tmp_path
    )

    body = json.dumps(auctions)
    assert read_snapshot_rows(
        spark, tmp_path, "auctioned", "position", "reopening", "blob"
    ) == [
        (position, auction["reopening"], body)
        for position, auction in enumerate(auctions, 1)
    ]
    assert 0 < get_parquet_size(staging_dir) < 1.5 * len(body)


def test_record_blob_mode_stores_per_record_json(spark, tmp_path):
    auctions = [record(), {"nested": {"a": [1, None]}, "text": 'a "b" \\ 📌'}]
    for _ in range(2):
        responses_df = make_df(
            spark, RESPONSES_SCHEMA, make_run_responses(1, upcoming=auctions)
        )
        ingest_auctions(responses_df, tmp_path, feeds=("upcoming",), blob="record")
    blobs = read_snapshot_rows(spark, tmp_path, "upcoming", "position", "blob")
    assert [json.loads(blob) for _, blob in blobs] == auctions


def test_resume_load_completes_partial_load_idempotently(spark, tmp_path):
    responses_df = make_df(
        spark,
        RESPONSES_SCHEMA,
        make_run_responses(1, [record()], [record(cusip=None)] * 2),
    )
    ingest_auctions(responses_df, tmp_path, feeds=("auctioned",))
    columns = ("target", "n_before", "n_added", "n_after")
    resume_counts = collect_sorted_rows(resume_load(responses_df, tmp_path), *columns)
    rerun_counts = collect_sorted_rows(resume_load(responses_df, tmp_path), *columns)
    assert resume_counts == [("auctioned", 1, 0, 1), ("upcoming", 0, 2, 2)]
    assert rerun_counts == [("auctioned", 1, 0, 1), ("upcoming", 2, 0, 2)]


def test_resume_load_of_large_response_does_not_inflate_storage(spark, tmp_path):
    auctions = make_large_auction_records(30)
    ingest_auctions(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, auctions[:2])), tmp_path
    )
    responses = make_run_responses(1, auctions) + make_run_responses(2, auctions[:3])
    counts_df = resume_load(make_df(spark, RESPONSES_SCHEMA, responses), tmp_path)
    assert collect_sorted_rows(counts_df, "version", "n_before", "n_added") == [
        (make_fetch_time(1), 2, 28),
        (make_fetch_time(2), 0, 3),
    ]
    assert get_parquet_size(tmp_path / "auctioned") < sum(
        len(response[-1]) for response in responses
    )


def test_late_arriving_run_does_not_overwrite_newer_security(spark, tmp_path):
    older_run = make_run_responses(1, [record()])
    newer_run = make_run_responses(2, [record(highYield="")])
    for run in (newer_run, older_run, newer_run):
        securities_df = upsert_securities(
            make_df(spark, RESPONSES_SCHEMA, run), tmp_path
        )
    expected = [(make_fetch_time(2), make_fetch_time(1), None)]
    assert (
        collect_sorted_rows(securities_df, "version", "first_version", "high_yield")
        == expected
    )


def test_security_type_batches_are_unioned_with_single_version(spark):
    responses_df = make_df(spark, RESPONSES_SCHEMA, make_run_responses(1))
    batches = [
        responses_df.filter(responses_df.request_type == security_type)
        for security_type in ("Bill", "Bill", "FRN")
    ]
    versioned_df = records.with_version(
        records.union_security_types(batches), make_fetch_time(9)
    )
    assert collect_sorted_rows(versioned_df, "version") == [(make_fetch_time(9),)] * 6


def test_auction_scope_date_range_is_inclusive(spark):
    auctions = [
        record(auctionDate=f"2023-10-{day}T12:00:00") for day in (19, 20, 25, 26)
    ]
    auctions += [record(type="CMB"), record(type=None), record(auctionDate="")]
    accepted_df = records.get_accepted_records(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, auctions, auctions[3:]))
    )
    filtered_df = records.filter_auction_scope(
        accepted_df, as_of=datetime(2023, 10, 25), days=5
    )
    assert collect_sorted_rows(filtered_df, "feed", "age_days") == [
        ("auctioned", 0),
        ("auctioned", 5),
        ("upcoming", -1),
        ("upcoming", None),
    ]


def test_change_history_and_as_of_view_track_revisions(spark):
    yields = {1: "5.0", 2: None, 3: "5.0", 4: "", 5: "5.0"}
    responses = [
        response
        for day, value in yields.items()
        for response in make_run_responses(
            day, [] if value is None else [record(highYield=value)]
        )
    ]
    results_df = records.get_accepted_records(
        make_df(spark, RESPONSES_SCHEMA, responses), feeds=["auctioned"]
    )
    assert collect_sorted_rows(
        history.build_change_history(results_df), "valid_from", "valid_to", "n_versions"
    ) == [
        (make_fetch_time(1), make_fetch_time(4), 2),
        (make_fetch_time(4), make_fetch_time(5), 1),
        (make_fetch_time(5), None, 1),
    ]
    as_of_df = history.get_results_as_of(results_df, make_fetch_time(4))
    assert collect_sorted_rows(as_of_df, "high_yield", "high_yield_now", "revised") == [
        (None, 5.0, True)
    ]


def test_calendar_changes_are_detected_across_empty_and_rejected_runs(
    either_way, spark
):
    upcoming_by_day = {
        1: [],
        2: [record()],
        3: "<html>",
        4: [record(offeringAmount="")],
        5: [],
        6: [],
    }
    responses = [
        row
        for day, content in upcoming_by_day.items()
        for row in make_run_responses(day, upcoming=content)
    ]
    runs_df = audit(spark, responses, history.CALENDAR_COLUMNS, ["records"])
    assert collect_sorted_rows(
        history.detect_calendar_changes(runs_df), "version", "prev_version", "change"
    ) == [
        (make_fetch_time(2), make_fetch_time(1), "added"),
        (make_fetch_time(4), make_fetch_time(2), "changed"),
        (make_fetch_time(5), make_fetch_time(4), "removed"),
    ]


def test_missing_or_malformed_optional_fields_parse_as_null(spark):
    auctions = [
        {
            "bidToCoverRatio": 2.5,
            "allotment": {"dealers": "41"},
            "notice": 'a "b"\n\\ 📌',
        },
        {
            "bidToCoverRatio": "",
            "allotment": '{"dealers": 1}',
            "notice": "",
            "other": None,
        },
        {"bidToCoverRatio": "high", "allotment": [{"dealers": 1}], "notice": None},
        {},
    ]
    records_df = records.get_accepted_records(
        make_df(spark, RESPONSES_SCHEMA, make_run_responses(1, auctions)), blob="record"
    )
    columns = ("position", "n_fields", "bid_to_cover", "dealer_percent", "notice")
    assert collect_sorted_rows(fields.with_extra_fields(records_df), *columns) == [
        (1, 3, 2.5, 41, auctions[0]["notice"]),
        (2, 4, None, None, ""),
        (3, 3, None, None, None),
        (4, 0, None, None, None),
    ]


def test_schema_drift_distinguishes_all_json_types(spark):
    values = ["", "1", "null", -1, 2.5, True, False, None, {"b": 1}, []]
    auctions = [{"a.b": value} for value in values] + [{"A.B": 1}]
    runs_df = audit(spark, make_run_responses(1, auctions), carry=["body"])
    drift_df = fields.detect_schema_drift(records.get_accepted_responses(runs_df))
    assert collect_sorted_rows(
        drift_df, "field", "json_kind", "n_records", "n_blank"
    ) == [
        ("A.B", "number", 1, 0),
        ("a.b", "array", 1, 0),
        ("a.b", "boolean", 2, 0),
        ("a.b", "null", 1, 0),
        ("a.b", "number", 2, 0),
        ("a.b", "object", 1, 0),
        ("a.b", "string", 3, 1),
    ]


def test_converts_terms_to_years(spark):
    years_by_term = {
        "1-Year 6-Month": 1.5,
        "2-Year ": None,
        "2-Years": None,
        "73-Day": 0.2,
    }
    terms_df = make_df(spark, "term STRING", [(term,) for term in years_by_term])
    assert (
        dict(collect_sorted_rows(terms_df.withColumn("years", term_years("term"))))
        == years_by_term
    )


def test_implied_yield_recovers_discount_rate_from_price(spark):
    bonds = []
    for rate in (-150.0, -0.5, 0.0, 1e-7, 4.25, 900.0):
        for coupon in (0.0, 3.5):
            for years in (1, 30, 100):
                discount_factors = [
                    (1 + rate / 200) ** -k for k in range(1, 2 * years + 1)
                ]
                price = coupon / 2 * sum(discount_factors) + 100 * discount_factors[-1]
                bonds.append((rate, price, coupon, years))
    bonds_df = make_df(
        spark, "rate DOUBLE, price DOUBLE, coupon DOUBLE, years INT", bonds
    )
    results = collect_sorted_rows(
        bonds_df.select("rate", implied_yield("price", "coupon", "years").alias("y"))
    )
    assert [actual for _, actual in results] == pytest.approx(
        [rate for rate, _ in results], abs=1e-8
    )
