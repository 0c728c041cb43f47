"""Explicit schemas for the input tables. The library never uses schema inference."""

TRADES_SCHEMA = (
    "seq BIGINT, symbol STRING, time TIMESTAMP_NTZ, price DOUBLE, volume BIGINT"
)
QUOTES_SCHEMA = (
    "seq BIGINT, symbol STRING, time TIMESTAMP_NTZ, "
    "bid_price DOUBLE, bid_size BIGINT, ask_price DOUBLE, ask_size BIGINT"
)
TRADE_SIDES_SCHEMA = "seq BIGINT, side STRING"
TICK_FILES_SCHEMA = (
    "file_id BIGINT, symbol STRING, session_date DATE, kind STRING, content STRING"
)

CONTRACTS_SCHEMA = "ts_code STRING, fut_code STRING, list_date DATE, delist_date DATE"
DAILY_PRICES_SCHEMA = (
    "seq BIGINT, ts_code STRING, trade_date DATE, close DOUBLE, oi DOUBLE"
)
FUTURES_FILES_SCHEMA = "file_id BIGINT, kind STRING, content STRING"

RESPONSES_SCHEMA = (
    "response_id BIGINT, issuer STRING, fetched_at TIMESTAMP_NTZ, feed STRING, "
    "request_type STRING, status_code INT, body STRING"
)

TABLE_SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "trade_sides": TRADE_SIDES_SCHEMA,
    "tick_files": TICK_FILES_SCHEMA,
    "contracts": CONTRACTS_SCHEMA,
    "daily_prices": DAILY_PRICES_SCHEMA,
    "futures_files": FUTURES_FILES_SCHEMA,
    "responses": RESPONSES_SCHEMA,
}
