"""Tests for continuous futures series using hand-calculated examples."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from marketlens.jobs.futures import build_product_series, refresh_series, upsert_prices
from marketlens.operators.futures import adjustment, by_activity, by_expiry, series
from marketlens.operators.futures.panel import contract_panel, latest_prices
from marketlens.schemas import CONTRACTS_SCHEMA, DAILY_PRICES_SCHEMA
from marketlens.sources.store import Table
from tests import markets
from tests.build import NAN, make_df, collect_sorted_rows

EXPIRIES = {
    "X2312": date(2023, 12, 15),
    "X2401": date(2024, 1, 19),
    "X2402": date(2024, 2, 16),
    "X2403": date(2024, 3, 15),
}
CLOSE_AND_OPEN_INTEREST = {
    date(2023, 6, 1): {"X2312": (90, 10)},
    date(2023, 12, 13): {"X2312": (100, 500), "X2401": (104, 300), "X2402": (108, 100)},
    date(2023, 12, 14): {"X2312": (100, 450), "X2401": (105, 400)},
    date(2023, 12, 15): {"X2312": (102, 200), "X2401": (106, 600), "X2402": (110, 150)},
    date(2023, 12, 18): {"X2401": (107, 700), "X2402": (111, 160), "X2403": (115, 170)},
    date(2023, 12, 19): {"X2401": (108, 700), "X2402": (112, 200), "X2403": (116, 180)},
}
LABELLED_SERIES_SCHEMA = (
    "fut_code STRING, series STRING, trade_date DATE, ts_code STRING, close DOUBLE"
)


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def contracts(spark):
    return make_df(
        spark,
        CONTRACTS_SCHEMA,
        [(code, "X", None, expiry) for code, expiry in EXPIRIES.items()],
    )


@pytest.fixture
def prices(spark):
    rows = [
        (code, trade_date, *values)
        for trade_date, values_by_contract in CLOSE_AND_OPEN_INTEREST.items()
        for code, values in values_by_contract.items()
    ]
    return make_df(
        spark, DAILY_PRICES_SCHEMA, [(seq, *row) for seq, row in enumerate(rows)]
    )


@pytest.fixture
def panel(contracts, prices):
    return contract_panel(contracts, prices)


def test_nearest_expiry_series(panel):
    series_df = series.nearest_expiry_series(panel)
    result = collect_sorted_rows(series_df, "series", "trade_date", "is_roll", "px_adj")
    assert [label for label, *_ in result] == ["c1"] * 5 + ["c2"] * 5 + ["c3"] * 5
    assert [is_roll for *_, is_roll, _ in result] == [
        True,
        False,
        False,
        True,
        False,
    ] * 3
    c1 = [102, 102, 104.04, 107, 108]
    c2 = [104.990476, 106, 107.009524, 111, 112]
    c3 = [110, 110, 112.037037, 115, 116]
    assert [px_adj for *_, px_adj in result] == pytest.approx(c1 + c2 + c3, abs=1e-6)


def test_roll_gap_adjustment_removes_price_jump(panel):
    series_df = series.nearest_expiry_series(panel, n=1, z=None, method="roll_gap")
    scaled_prices = [price * 107 / 102 for price in (90, 100, 100)]
    adjusted_prices = [
        px_adj for _, px_adj in collect_sorted_rows(series_df, "trade_date", "px_adj")
    ]
    assert adjusted_prices == pytest.approx([*scaled_prices, 107, 107, 108])


@pytest.mark.parametrize(
    ("floor", "friday", "monday"),
    [
        ("same_day", ("X2401", "X2402", None), ("X2401", "X2403", None)),
        ("row_order", ("X2401", "X2312", "X2402"), ("X2401", "X2403", "X2402")),
    ],
)
def test_ranking_by_open_interest(panel, floor, friday, monday):
    ranked_df = by_activity.rank_by_open_interest(panel, floor=floor)
    pivoted_df = series.pivot_series(ranked_df, {"code": "ts_code"}, ["v1", "v2", "v3"])
    assert [row[2:] for row in collect_sorted_rows(pivoted_df)] == [
        ("X2312", None, None),
        ("X2312", "X2401", "X2402"),
        ("X2312", "X2401", None),
        friday,
        monday,
        ("X2401", "X2402", "X2403"),
    ]


def test_series_count_is_configurable(panel):
    labels_df = series.continuous_series(panel, n=2).select("series").distinct()
    assert [
        label for (label,) in collect_sorted_rows(labels_df)
    ] == series.build_series_labels(2)


@pytest.mark.parametrize(
    ("gaps", "kept"),
    [
        ([7, 7, 7, 20], [7, 7, 7, 20]),
        ([2_900_007] * 3 + [2_900_020], [2_900_007] * 3 + [2_900_020]),
        ([30, 30, 30, 30, 1], [30, 30, 30, 30]),
        ([5, 5, 5], []),
        ([5], []),
    ],
)
def test_outlier_threshold_is_inclusive_and_two_sided(spark, gaps, kept):
    rows = [("X", day(offset), gap) for offset, gap in enumerate(gaps)]
    front_month_df = make_df(
        spark, "fut_code STRING, trade_date DATE, gap_days INT", rows
    )
    assert [
        gap
        for (gap,) in collect_sorted_rows(
            by_expiry.drop_gap_outliers(front_month_df), "gap_days"
        )
    ] == kept


def test_back_adjust_treats_leading_nulls_as_rolls_and_skips_zero_divisor(spark):
    c2_by_day = {2: ("B", 0.0), 3: ("B", 5.0), 4: ("C", None)}
    rows = [("X", "c1", day(offset), "A", 1.0) for offset in range(6)]
    rows += [
        ("X", "c2", day(offset), *code_and_close)
        for offset, code_and_close in c2_by_day.items()
    ]
    filled_df = adjustment.forward_fill(
        make_df(spark, LABELLED_SERIES_SCHEMA, rows), ["c1", "c2", "c3"]
    )
    adjusted_df = adjustment.back_adjust(filled_df)
    assert [
        row[3:] for row in collect_sorted_rows(adjusted_df.filter("series <> 'c1'"))
    ] == [
        (None, None, True, 1, None),
        (None, None, True, 1, None),
        ("B", 0, True, 1, 0),
        ("B", 5, False, 1, 5),
        ("C", 5, True, 1, 5),
        ("C", 5, False, 1, 5),
    ]


def test_unknown_product_warns_and_returns_no_rows(contracts, prices, caplog):
    assert build_product_series(contracts, prices, "x", "most_active").isEmpty()
    assert "'x' has no priced contracts" in caplog.text


def test_price_upsert_is_order_independent_and_idempotent(spark, tmp_path):
    older_batch = [(1, "A", day(0), 10.0, 1.0), (2, "A", day(200), 20.0, 2.0)]
    newer_batch = [(3, "A", day(0), NAN, None)]
    for batch in (newer_batch, older_batch, older_batch, newer_batch):
        table = upsert_prices(make_df(spark, DAILY_PRICES_SCHEMA, batch), tmp_path)
    assert collect_sorted_rows(table.read()) == [
        ("A", day(0), None, None, 3, 1),
        ("A", day(200), 20, 2, 2, 2),
    ]


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    contracts_df = make_df(spark, CONTRACTS_SCHEMA, markets.contracts())
    prices_df = make_df(spark, DAILY_PRICES_SCHEMA, markets.daily_prices())
    is_new = col("ts_code").isin("C05", "C06", "C07")

    def rebuild_series(df):
        return series.nearest_expiry_series(
            contract_panel(contracts_df, latest_prices(df))
        )

    table = Table(spark, tmp_path)
    table.overwrite(rebuild_series(prices_df.filter(~is_new)))
    expected = collect_sorted_rows(rebuild_series(prices_df))
    assert collect_sorted_rows(table.read()) != expected
    for _ in range(2):
        refreshed_df = refresh_series(
            table, contracts_df, prices_df, prices_df.filter(is_new)
        )
        assert collect_sorted_rows(refreshed_df) == expected
