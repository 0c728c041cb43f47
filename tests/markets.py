"""Generators for a small synthetic market dataset dominated by edge cases.

Ticks cluster on a few timestamps and prices, around midnight and the daylight saving time gap.
Contracts share expiries and open interest, and auctions share CUSIPs and dates. Missing values
and duplicates occur throughout.
"""

import itertools
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from marketlens.operators.auctions.feed import FEEDS, SECURITY_TYPES
from tests.build import NAN, save

_SYMBOLS = ["HOT"] * 6 + ["hot", "B.B", "Ç"]
_MOMENTS = (
    datetime(2024, 3, 9, 9, 30),
    datetime(2024, 3, 9, 23, 40),
    datetime(2024, 3, 10, 0, 0),
    datetime(2024, 3, 10, 2, 0),
    datetime(2024, 3, 10, 2, 30),
)
_OFFSETS = (
    -1,
    -0.000001,
    0,
    0,
    0.25,
    1,
    1.000001,
    2,
    10,
    20,
    30.5,
    300,
    600,
    900,
    1200,
    1500,
)

_RECORD_VALUES = {
    "type": ["Bill", "Note", "Note", "Bond", "TIPS", "CMB", None],
    "term": [
        "4-Week",
        "0-Day",
        "2-Year",
        "2-Year",
        "101-Year",
        "9-Year 10-Month",
        "x-Days",
        None,
    ],
    "reopening": ["Yes", "No"],
    "cusip": [
        "TEST00AA1",
        "test00aa1",
        *(f"TEST00AB{digit}" for digit in range(6)),
        None,
    ],
    "auctionDate": [
        "2022-03-14T00:00:00",
        "2024-03-01T00:00:00",
        "2024-03-10T02:30:00",
        "TBD",
    ],
    "issueDate": [
        "2024-02-29T00:00:00",
        "2024-03-01T00:00:00",
        "2024-03-12T00:00:00",
        "",
    ],
    "offeringAmount": ["1000", 1000, 3000, 0, -5, "", None],
    "highYield": ["4.5", 4.5, "-0.25", "", "pending"],
    "interestRate": ["0", 3.875, -1, ""],
    "highPrice": ["99.5", 101, 0, None],
}


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.03:
        return None
    return rng.choice(_MOMENTS) + timedelta(seconds=rng.choice(_OFFSETS))


def _price(rng: random.Random, base_price: float) -> float | None:
    if rng.random() < 0.15:
        return rng.choice([None, NAN, 0.0, -1.0, 50.0])
    return base_price + rng.randrange(6) / 8


def _size(rng: random.Random) -> int | None:
    return rng.choice([None, 0, -100, 100, 100, 100, 200, 300, 2500, 12000])


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def trades(seed: int = 0) -> list[tuple]:
    rng = random.Random(f"trades {seed}")
    symbols = [*_SYMBOLS, "NO QUOTES"]
    rows = [(0, "HOT", _MOMENTS[0], 10.25, 100)] + [
        (
            seq,
            rng.choice(symbols),
            _random_timestamp(rng),
            _price(rng, 10.25),
            _size(rng),
        )
        for seq in range(1, 500)
    ]
    return _add_duplicates(rng, rows)


def quotes(seed: int = 0) -> list[tuple]:
    rng = random.Random(f"quotes {seed}")
    symbols = [*_SYMBOLS, "NO TRADES"]
    rows = [(0, "HOT", _MOMENTS[0], 10.0, 100, 10.5, 200)]
    for seq in range(1, 700):
        bid = (_price(rng, 10.0), _size(rng))
        ask = (_price(rng, 10.375), _size(rng))
        rows.append((seq, rng.choice(symbols), _random_timestamp(rng), *bid, *ask))
    return _add_duplicates(rng, rows)


def contracts(seed: int = 0) -> list[tuple]:
    rng = random.Random(f"contracts {seed}")
    expiries = [date(2023, 12, 15), date(2025, 1, 17), None] + [
        date(2024, month, 19) for month in (1, 1, 2, 3, 6)
    ]
    rows = [
        (
            f"C{number:02}",
            rng.choice(["IF", "IF", "P", "P", "p", "IFX", None]),
            rng.choice([date(2023, 1, 1), date(2023, 12, 10), None]),
            rng.choice(expiries),
        )
        for number in range(40)
    ]
    return _add_duplicates(rng, rows)


def daily_prices(seed: int = 0) -> list[tuple]:
    rng = random.Random(f"prices {seed}")
    return [
        (
            seq,
            f"C{rng.randrange(2, 42):02}",
            date(2023, 12, 1) + timedelta(days=rng.randrange(45)),
            _price(rng, 10.0),
            rng.choice([None, NAN, 0.0, -0.0, 5.0, 5.0, 7.0, 9.0]),
        )
        for seq in range(1500)
    ]


def _random_response_body(rng: random.Random, record_limit: int) -> str:
    records = [
        {
            field: rng.choice(values)
            for field, values in _RECORD_VALUES.items()
            if rng.random() < 0.95
        }
        for _ in range(rng.randrange(record_limit))
    ]
    records += records[: rng.random() < 0.2]
    malformed_bodies = [
        "<html>",
        json.dumps([{"term": "6-Month", "cusip": ""}, *records]),
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.02 else json.dumps(records)


def responses(seed: int = 0) -> list[tuple]:
    rng, rows = random.Random(f"responses {seed}"), []
    for issuer in ("OFFICE", "office", "BÜRO"):
        for hours in rng.sample(range(0, 16 * 24, 12), 9):
            run_key = (issuer, datetime(2024, 3, 1) + timedelta(hours=hours))
            record_limit = rng.choice([1, 2, 5])
            for request in itertools.product(FEEDS, SECURITY_TYPES):
                status = rng.choices([200, 500, None], [200, 1, 1])[0]
                rows.append(
                    (
                        len(rows),
                        *run_key,
                        *request,
                        status,
                        _random_response_body(rng, record_limit),
                    )
                )
    return _add_duplicates(rng, rows[:-1])


def write_market_data(data_dir: Path, seed: int = 0) -> str:
    """Write the tick, futures and auction tables to a data directory."""
    for generate_rows in (trades, quotes, contracts, daily_prices, responses):
        save(data_dir, generate_rows.__name__, generate_rows(seed))
    save(
        data_dir,
        "trade_sides",
        [(seq, ("buy", "sell")[seq % 2]) for seq in range(0, 600, 3)],
    )
    return str(data_dir)
