"""Test bars, trade direction and liquidity flow against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from marketlens.functions.temporal import bucket_end
from marketlens.jobs.ticks import merge_trades_into_bars
from marketlens.operators.ticks import (
    bars,
    direction,
    execution,
    flow,
    quality,
    returns,
    volume,
)
from marketlens.operators.ticks.quotes import compute_time_weighted_quotes
from marketlens.plans import ticks
from marketlens.schemas import QUOTES_SCHEMA, TRADES_SCHEMA
from marketlens.sources.store import Table
from tests.build import NAN, make_timestamp, make_df, collect_sorted_rows, save

NULL_OHLC = (None,) * 4
EMPTY_TRADE_STATISTICS = (*NULL_OHLC, 0, None, None, 0)


@pytest.fixture
def trades(spark):
    return make_df(
        spark,
        TRADES_SCHEMA,
        [
            (1, "X", make_timestamp("09:30:00"), 10.25, 5),
            (2, "X", make_timestamp("09:30:30"), 10.25, 10),
            (3, "X", make_timestamp("09:31:00"), 10.50, 20),
            (4, "X", make_timestamp("09:34:59.999"), 11.00, 15),
            (5, "X", make_timestamp("09:35:00"), 10.00, 30),
            (6, "X", make_timestamp("09:50:00"), 10.75, 0),
        ],
    )


@pytest.fixture
def quotes(spark):
    return make_df(
        spark,
        QUOTES_SCHEMA,
        [
            (1, "X", make_timestamp("09:30:01"), 10.00, 100, 10.50, 200),
            (2, "X", make_timestamp("09:31:00"), 10.50, 50, 11.00, 60),
            (3, "X", make_timestamp("09:34:00"), 10.50, 70, None, None),
            (4, "X", make_timestamp("09:46:00"), 10.25, 10, 10.75, 20),
        ],
    )


def test_bars_fill_gaps_within_each_feed_time_range(trades, quotes):
    assert collect_sorted_rows(bars.bars(trades, quotes).drop("symbol")) == [
        (
            make_timestamp("09:35"),
            10.25,
            11.0,
            10.25,
            11.0,
            50,
            10.575,
            10.5,
            4,
            10.5,
            70,
            11.0,
            60,
            3,
        ),
        (
            make_timestamp("09:40"),
            10.0,
            10.0,
            10.0,
            10.0,
            30,
            10.0,
            10.0,
            1,
            *NULL_OHLC,
            0,
        ),
        (make_timestamp("09:45"), *EMPTY_TRADE_STATISTICS, *NULL_OHLC, 0),
        (make_timestamp("09:50"), *EMPTY_TRADE_STATISTICS, 10.25, 10, 10.75, 20, 1),
        (
            make_timestamp("09:55"),
            10.75,
            10.75,
            10.75,
            10.75,
            0,
            None,
            10.75,
            1,
            *NULL_OHLC,
            None,
        ),
    ]


def test_sparse_bars_with_custom_width(trades, quotes):
    result = bars.bars(trades, quotes, timedelta(minutes=2), dense=False)
    assert collect_sorted_rows(result, "bucket_end", "volume", "n_quo") == [
        (make_timestamp("09:32"), 35, 2),
        (make_timestamp("09:36"), 45, 1),
        (make_timestamp("09:48"), None, 1),
        (make_timestamp("09:52"), 0, None),
    ]


def test_overnight_gaps_are_not_filled(spark, quotes):
    saturday = date(2024, 3, 9)
    monday = date(2024, 3, 11)
    rows = [
        (1, "X", make_timestamp("23:59"), 1.0, 1),
        (2, "X", make_timestamp("09:30", monday), 1.0, 1),
    ]
    result = bars.bars(make_df(spark, TRADES_SCHEMA, rows), quotes.limit(0))
    assert collect_sorted_rows(result, "bucket_end") == [
        (make_timestamp("00:00", saturday),),
        (make_timestamp("09:35", monday),),
    ]


@pytest.mark.parametrize(("price", "size"), [(NAN, 5), (None, 5), (2.0, None)])
def test_vwap_is_null_when_any_price_or_size_is_missing(spark, price, size):
    rows = [
        (1, "X", make_timestamp("09:30"), price, size),
        (2, "X", make_timestamp("09:31"), 2.0, 5),
    ]
    result = bars.trade_bars(make_df(spark, TRADES_SCHEMA, rows))
    assert collect_sorted_rows(result, "open", "twap", "vwap") == [(2.0, 2.0, None)]


@pytest.mark.parametrize("width", [timedelta(microseconds=2), timedelta(days=1)])
def test_seq_breaks_timestamp_ties_across_full_int64_range(spark, width):
    seqs = [-(2**63), -(2**34) - 1, -1, 0, 2**26, 2**34 - 1, 2**34, 2**63 - 1]
    rows = [
        (seq, f"S{pair_index}", make_timestamp("23:59:59.999999"), float(position), 1)
        for pair_index, seq_pair in enumerate(zip(seqs, seqs[1:]))
        for position, seq in enumerate(seq_pair)
    ]
    result = bars.compute_ohlc(make_df(spark, TRADES_SCHEMA, reversed(rows)), width)
    assert collect_sorted_rows(result, "open", "close") == [(0, 1)] * 7


def test_bucket_width_must_divide_day_evenly(spark):
    with pytest.raises(ValueError, match="divide a day"):
        bucket_end("time", timedelta(minutes=7))


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "unknown buy sell buy unknown unknown"),
        ({"tie": "trade_first"}, "unknown buy buy buy unknown unknown"),
        ({"carry_quotes": True}, "unknown buy sell buy sell buy"),
    ],
)
def test_classifies_trade_direction(either_way, trades, quotes, options, expected):
    classified_df = direction.with_trade_direction(
        direction.with_prevailing_quote(trades, quotes, **options)
    )
    assert [
        side for _, side in collect_sorted_rows(classified_df, "seq", "direction")
    ] == expected.split()


def test_liquidity_flow(either_way, trades, quotes):
    assert collect_sorted_rows(flow.liquidity_flow(trades, quotes).drop("symbol")) == [
        (make_timestamp("09:35"), 10.00, 100, 0, 0, 0),
        (make_timestamp("09:35"), 10.25, 0, 0, 10, 0),
        (make_timestamp("09:35"), 10.50, 120, 200, 0, 20),
        (make_timestamp("09:35"), 11.00, 0, 60, 15, 0),
        (make_timestamp("09:50"), 10.25, 10, 0, 0, 0),
        (make_timestamp("09:50"), 10.75, 0, 20, 0, 0),
    ]


def test_merging_added_and_taken_liquidity_matches_liquidity_flow(trades, quotes):
    classified_df = direction.with_trade_direction(
        direction.with_prevailing_quote(trades, quotes)
    )
    merged_df = flow.merge_price_ladders(
        flow.compute_liquidity_added(quotes),
        flow.compute_liquidity_taken(classified_df),
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        flow.liquidity_flow(trades, quotes)
    )


def test_quotes_are_forward_filled_across_empty_buckets(quotes):
    first_mid = round((59 * 10.25 + 240 * 10.75) / 299, 9)
    assert collect_sorted_rows(
        compute_time_weighted_quotes(quotes), "bucket_end", "covered_micros", "mean_mid"
    ) == [
        (make_timestamp("09:35"), 299_000_000, first_mid),
        (make_timestamp("09:40"), 300_000_000, 10.75),
        (make_timestamp("09:45"), 300_000_000, 10.75),
        (make_timestamp("09:50"), 300_000_000, 10.55),
    ]


def test_one_second_quote_lookback_has_inclusive_bounds(spark):
    quote_rows = [
        (1, "X", make_timestamp("09:30:00"), 5.0, 1, 20.0, 1),
        (2, "X", make_timestamp("09:30:01.5"), 10.0, 1, 11.0, 1),
        (3, "X", make_timestamp("09:30:04"), 10.0, 1, 15.0, 1),
    ]
    trade_times = ("09:30:02.5", "09:30:02.500001", "09:30:03.999999", "09:30:04")
    trade_rows = [
        (seq, "X", make_timestamp(time_str), 15.0, 1)
        for seq, time_str in enumerate(trade_times)
    ]
    input_dfs = make_df(spark, TRADES_SCHEMA, trade_rows), make_df(
        spark, QUOTES_SCHEMA, quote_rows
    )
    result = execution.find_trades_outside_quotes(*input_dfs)
    assert collect_sorted_rows(result, "seq", "highest_ask", "breach") == [
        (1, 11, "above"),
        (2, 11, "above"),
    ]


def test_value_area_does_not_skip_low_volume_price_level(spark):
    volume_by_price = {1.0: 30, 2.0: 1, 3.0: 40, 4.0: 10, 5.0: 10, 6.0: 9}
    rows = [
        (seq, "X", make_timestamp("10:00"), *level)
        for seq, level in enumerate(volume_by_price.items())
    ]
    result = volume.compute_value_area(make_df(spark, TRADES_SCHEMA, rows))
    assert collect_sorted_rows(
        result, "peak_price", "area_low", "area_high", "area_volume"
    ) == [(3, 2, 6, 70)]


def test_bad_print_window_spans_block_boundaries(either_way, spark):
    outlier_seqs = (0, 4095, 4096, 4105, 8199)
    rows = [
        (
            seq,
            "X",
            make_timestamp("10:00") + timedelta(seconds=seq),
            20.0 if seq in outlier_seqs else 10.0,
            1,
        )
        for seq in range(8200)
    ]
    result = quality.bad_prints(make_df(spark, TRADES_SCHEMA, rows))
    assert collect_sorted_rows(result, "seq", "n_neighbours") == list(
        zip(outlier_seqs, (10, 20, 20, 20, 10))
    )


def test_every_distinct_trade_is_stored_as_clean_or_quarantined(spark, tmp_path):
    rows = [
        (seq, "X", make_timestamp("10:00"), 99.0 if seq == 3 else 10.0, 1)
        for seq in range(6)
    ]
    save(tmp_path, "trades", [*rows, *rows, (6, "X", None, NAN, None)])
    assert collect_sorted_rows(ticks.bad_prints(spark, tmp_path, tmp_path), "seq") == [
        (3,)
    ]
    clean_df = Table(spark, tmp_path / "clean_trades").read()
    assert collect_sorted_rows(clean_df, "seq") == [(0,), (1,), (2,), (4,), (5,), (6,)]


def test_ewma_matches_recurrence_across_multiple_blocks(spark):
    decay = 0.01
    log_returns = [math.sin(index * index) for index in range(260)]
    rows = [
        ("X", make_timestamp("00:00") + timedelta(hours=i), log_return)
        for i, log_return in enumerate(log_returns)
    ]
    returns_df = make_df(
        spark, "symbol STRING, bucket_end TIMESTAMP_NTZ, log_return DOUBLE", rows
    )
    variance, expected = log_returns[0] ** 2, []
    for log_return in log_returns:
        variance = decay * variance + (1 - decay) * log_return**2
        expected.append(math.sqrt(variance))
    result = collect_sorted_rows(
        returns.compute_ewma_volatility(returns_df, decay), "bucket_end", "ewma_vol"
    )
    assert [value for _, value in result] == pytest.approx(expected, abs=1e-9)


def test_tick_bars_rerun_is_idempotent(spark, data_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        ticks.tick_bars(spark, data_dir, tmp_path), "symbol", "bucket_end"
    )
    assert (
        collect_sorted_rows(
            ticks.tick_bars(spark, data_dir, tmp_path), "symbol", "bucket_end"
        )
        == first_run_rows
    )


def test_late_trade_updates_stored_bar_exactly_once(spark, trades, tmp_path):
    columns = ("bucket_end", "open", "close", "volume", "last_seq")
    before = collect_sorted_rows(
        merge_trades_into_bars(trades.filter("seq > 1"), tmp_path, batch=0), *columns
    )
    late_trades_df = make_df(
        spark, TRADES_SCHEMA, [(7, "X", make_timestamp("09:30:00"), 9.0, 5)] * 2
    )
    for _ in range(2):
        after = collect_sorted_rows(
            merge_trades_into_bars(late_trades_df, tmp_path, batch=1), *columns
        )
        assert after == [(make_timestamp("09:35"), 9.0, 11.0, 55, 7), *before[1:]]
