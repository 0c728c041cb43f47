"""Test queries on small synthetic datasets against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial

import pytest

from marketlens.plans import auctions, futures, ticks
from tests.build import (
    make_timestamp,
    make_run_responses,
    make_fetch_time,
    record,
    collect_sorted_rows,
    save,
)

# The mid price is 10 from 09:30, still 10 at 09:32, and 11 from 09:36.
QUOTES = [
    (1, "X", make_timestamp("09:30"), 9.0, 100, 11.0, 200),
    (2, "X", make_timestamp("09:32"), 9.0, 150, 11.0, 120),
    (3, "X", make_timestamp("09:36"), 10.0, 30, 12.0, 40),
]
TRADES = [
    (1, "X", make_timestamp("09:31"), 11.0, 3000),
    (2, "X", make_timestamp("09:33"), 9.5, 9000),
    (3, "X", make_timestamp("09:46"), 12.0, 3000),
    (3, "X", make_timestamp("09:46"), 12.0, 3000),
    (4, "X", make_timestamp("09:45:59"), None, -5),
    (5, "X", None, 10.0, 1),
]
# On 1 January these contracts have 10, 40 and 90 days to expiry.
CONTRACTS = [
    ("A", "P", None, date(2024, 1, 11)),
    ("B", "P", None, date(2024, 2, 10)),
    ("C", "P", None, date(2024, 3, 31)),
]
DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4)]
# (close, open interest) by day. The contracts with the highest open interest are A, B, A and B.
PRICES = [
    {"A": (100.0, 9.0), "B": (106.0, 5.0), "C": (106.0, 1.0)},
    {"A": (110.0, 4.0), "B": (120.0, 5.0)},
    {"A": (95.0, 6.0), "B": (90.0, 5.0)},
    {"B": (99.0, 5.0)},
]
make_sold_record = partial(
    record, offeringAmount="100", highYield="4", interestRate="6", term="1-Year"
)
REISSUED_RECORD = make_sold_record(
    issueDate="2023-11-30T00:00:00", offeringAmount="300", highYield="5", term="13-Week"
)
HELD = "TEST00AA1"
PENDING = "TEST00BB2"
VANISHED = "TEST00CC3"
DISPUTED = "TEST00DD4"
RESPONSES = [
    *make_run_responses(
        1,
        upcoming=[
            make_sold_record(offeringAmount="90"),
            make_sold_record(cusip=VANISHED),
        ],
    ),
    *make_run_responses(
        2,
        [
            make_sold_record(),
            REISSUED_RECORD,
            make_sold_record(cusip=DISPUTED),
            make_sold_record(cusip=DISPUTED, offeringAmount=""),
        ],
        [make_sold_record(cusip=PENDING)] * 2,
    ),
]
OCTOBER = datetime(2023, 10, 31)
NOVEMBER = datetime(2023, 11, 30)

# Example name -> (query, columns to compare, expected rows in sorted order).
EXAMPLES = {
    "execution costs": (
        ticks.execution_costs,
        "n_trd volume effective_bps realized_bps impact_bps",
        # Weights 1/5, 3/5 and 1/5: a buy and a sell at mid 10, which moves to 11, and a buy at 11.
        [(3, 15_000, 400 + 600 + 4000 / 11, 0 + 1800 + 4000 / 11, 400 - 1200 + 0)],
    ),
    "imbalance": (
        ticks.trade_imbalance,
        "bucket_end buy_volume sell_volume unknown_volume imbalance cum_net_volume",
        [
            (make_timestamp("09:35"), 3000, 9000, 0, -0.5, -6000),
            (make_timestamp("09:50"), 0, 0, 5995, None, -6000),
        ],
    ),
    "size changes": (
        ticks.quote_size_changes,
        "bucket_end bid_added bid_removed ask_added ask_removed imbalance",
        [
            (make_timestamp("09:35"), 50, 0, 0, 80, 130),
            (make_timestamp("09:40"), 30, 0, 0, 120, 150),
        ],
    ),
    "volume bars": (
        ticks.volume_bars,
        "bar_no open close volume vwap n_trd",
        [(1, 11, 9.5, 12_000, 9.875, 2), (3, 12, 12, 3000, 12, 1)],
    ),
    "widths": (
        ticks.bars_multi_width,
        "width_minutes volume n_trd vwap",
        [
            *[(1, -5, 0, None), (1, 3000, 1, 11), (1, 6000, 2, 12), (1, 9000, 1, 9.5)],
            *[(15, 5995, 2, None), (15, 12_000, 2, 9.875)],
            *[(60, 17_995, 4, None), (1440, 17_995, 4, None)],
        ],
    ),
    "feed quality": (
        ticks.tick_feed_quality,
        "feed n_rows n_repeats n_untimed n_incomplete n_not_positive n_late max_late_micros",
        [("quotes", 3, 0, 0, 0, 0, 0, 0), ("trades", 6, 1, 1, 1, 1, 1, 1_000_000)],
    ),
    "daily summary": (
        ticks.daily_symbol_summary,
        "open high low close volume turnover vwap prev_close",
        [(11, 12, 9.5, 12, 15_000, 154_500, 10.3, None)],
    ),
    "volatility": (
        ticks.realized_volatility,
        "n_returns realized_vol downside_vol",
        [(1, math.log(1.1), 0)],
    ),
    "never rolling back": (
        futures.forward_only_active_series,
        "trade_date ts_code px is_roll",
        list(zip(DAYS, "ABBB", (100, 120, 90, 99), (True, True, False, False))),
    ),
    "difference adjustment": (
        futures.difference_adjusted_series,
        "trade_date gap shift px_adj",
        list(zip(DAYS, (0, 10, 5, 4), (19, 9, 4, 0), (119, 129, 99, 99))),
    ),
    "spreads": (
        futures.calendar_spreads,
        "trade_date leg days_between spread carry shape",
        [
            (DAYS[0], 1, 30, 6, math.log(1.06) * 365 / 30, "contango"),
            (DAYS[0], 2, 50, 0, 0, "flat"),
            (DAYS[1], 1, 30, 10, math.log(12 / 11) * 365 / 30, "contango"),
            (DAYS[2], 1, 30, -5, math.log(18 / 19) * 365 / 30, "backwardation"),
        ],
    ),
    "constant maturity": (
        futures.constant_maturity_prices,
        "trade_date tenor_days near_code far_code px",
        [
            (DAYS[0], 30, "A", "B", 104),
            (DAYS[0], 90, "C", "C", 106),
            (DAYS[1], 30, "A", "B", 117),
            (DAYS[2], 30, "A", "B", 95 - 5 * 22 / 30),
        ],
    ),
    "risk": (
        futures.active_series_risk,
        "trade_date ts_code day_return growth drawdown vol_20",
        [
            (DAYS[1], "A", 0.1, 1.1, 0, None),
            (DAYS[2], "B", -0.25, 0.825, 0.25, 0.35 / math.sqrt(2)),
            (DAYS[3], "A", None, 0.825, 0.25, 0.35 / math.sqrt(2)),
        ],
    ),
    "trend following": (
        partial(futures.futures_trend_backtest, lookbacks=(1, 2)),
        "lookback trade_date n_long n_short portfolio_return cum_return drawdown",
        [
            (1, DAYS[2], 1, 0, -0.25, -0.25, 0.25),
            (1, DAYS[3], 0, 1, 0, -0.25, 0.25),
            (2, DAYS[3], 0, 1, 0, 0, 0),
        ],
    ),
    "roll timing": (
        futures.roll_timing,
        "ts_code n_front n_leader n_both n_spells last_lead days_left",
        [("A", 3, 2, 2, 2, DAYS[2], 8), ("B", 1, 2, 1, 2, DAYS[3], 37)],
    ),
    "announcements": (
        auctions.announced_vs_auctioned,
        "cusip issue_date status first_announced announced_amount final_amount",
        [
            (HELD, OCTOBER, "held", make_fetch_time(1), 90, 100),
            (HELD, NOVEMBER, "unannounced", None, None, 300),
            (PENDING, OCTOBER, "pending", make_fetch_time(2), 100, None),
            (VANISHED, OCTOBER, "vanished", make_fetch_time(1), 100, None),
            (DISPUTED, OCTOBER, "unannounced", None, None, None),
        ],
    ),
    "key violations": (
        auctions.auction_key_violations,
        "cusip n_rows n_issue_dates cause",
        [
            (HELD, 2, 2, "reopening"),
            (PENDING, 2, 1, "repeat"),
            (DISPUTED, 2, 1, "conflict"),
        ],
    ),
    "issuance": (
        auctions.issuance_rollup,
        "level n_auctions total_amount mean_yield",
        [
            *((level, 3, 400, 4.75) for level in range(3)),
            (3, 1, 300, 5),
            (3, 2, 100, 4),
        ],
    ),
    "reopenings": (
        auctions.reopening_history,
        "sale_no cum_amount yield_change",
        [(1, 100, None), (2, 400, 1)],
    ),
    "debt service": (
        auctions.debt_service_schedule,
        "pay_month principal interest remaining_principal",
        [
            (date(2024, 2, 1), 300, 9, 100),
            (date(2024, 4, 1), 0, 3, 100),
            (date(2024, 10, 1), 100, 3, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("examples")
    prices = [
        (code, day, *row)
        for day, rows in zip(DAYS, PRICES)
        for code, row in rows.items()
    ]
    save(input_dir, "daily_prices", [(seq, *row) for seq, row in enumerate(prices)])
    tables = {
        "quotes": QUOTES,
        "trades": TRADES,
        "contracts": CONTRACTS,
        "responses": RESPONSES,
    }
    for name, rows in tables.items():
        save(input_dir, name, rows)

    def run_query(query, columns, _):
        return collect_sorted_rows(query(spark, str(input_dir)), *columns.split())

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, *example) for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXAMPLES[name][2]
    ]
    assert results[name].result() == expected
