"""DuckDB SQL for the individual steps of the three main pipelines."""

from marketlens.plans import files_sql
from marketlens.plans.auctions_sql import AUCTION_INVALID_VALUES, RECORDS_CTES
from marketlens.plans.futures_sql import (
    OPEN_INTEREST_CHAIN,
    PANEL_CTES,
    ROLL_GAP_RATIO,
    build_adjusted_series_sql,
)
from marketlens.plans.incremental_sql import STREAM_TICK_BARS
from marketlens.plans.ticks_sql import (
    SPARSE_BARS,
    TICK_CTES,
    TRADE_QUOTE_TAPE,
    TRADE_STATISTICS,
    build_dense_bars_sql,
)

_TRADE_COLUMNS = "seq, symbol, time, price, volume"
_SERIES_KEY = "fut_code, series, trade_date"


def _select_bar_columns(count_column: str, columns: str) -> str:
    return f"""
WITH {TICK_CTES} SELECT symbol, bucket_end, {columns} FROM ({SPARSE_BARS}) WHERE {count_column} IS NOT NULL"""


def _select_series_columns(columns: str) -> str:
    return f"WITH {PANEL_CTES} FROM {build_adjusted_series_sql('active_picks', columns=f'{_SERIES_KEY}, {columns}')}"


TIME_BUCKET = f"WITH {TICK_CTES} SELECT {_TRADE_COLUMNS}, bucket_end FROM timed_trades"
OHLC = _select_bar_columns("n_trd", "open, high, low, close")
BAR_VOLUME = _select_bar_columns("n_trd", "volume")
VWAP = _select_bar_columns("n_trd", "vwap")
TWAP = _select_bar_columns("n_trd", "twap")
TRADE_COUNT = _select_bar_columns("n_trd", "n_trd")
LAST_QUOTE = _select_bar_columns("n_quo", "bid_price, bid_size, ask_price, ask_size")
QUOTE_COUNT = _select_bar_columns("n_quo", "n_quo")
JOIN_BARS = f"WITH {TICK_CTES} {SPARSE_BARS}"
FILL_EMPTY_BUCKETS = (
    f"WITH {TICK_CTES} {build_dense_bars_sql('timed_trades', TRADE_STATISTICS)}"
)
FILL_DEFAULTS = STREAM_TICK_BARS
BUILD_TAPE = f"SELECT * EXCLUDE (position) FROM ({TRADE_QUOTE_TAPE})"

MID_PRICE = """
SELECT seq, symbol, time,
       if(isnan(bid_price + ask_price), NULL, (bid_price + ask_price) / 2) AS mid_price
FROM quotes"""

PREVAILING_QUOTE = f"""
WITH {TICK_CTES}
SELECT DISTINCT seq, symbol, t.time, t.price, volume, session_date,
       b.price AS last_bid_price, a.price AS last_ask_price
FROM timed_trades t
ASOF LEFT JOIN bids b USING (symbol, session_date, time)
ASOF LEFT JOIN asks a USING (symbol, session_date, time)"""

CLASSIFIED_TRADES = f"""
WITH {TICK_CTES}
SELECT DISTINCT {_TRADE_COLUMNS}, bucket_end, direction FROM directed WHERE direction <> 'unknown'"""

LIQUIDITY_ADDED = f"""
WITH {TICK_CTES}
SELECT symbol, bucket_end, price, coalesce(b.size, 0)::BIGINT AS add_bid_size,
       coalesce(a.size, 0)::BIGINT AS add_ask_size
FROM (SELECT symbol, bucket_end, bid_price AS price, sum(bid_size) AS size
      FROM timed_quotes GROUP BY ALL) b
FULL JOIN (SELECT symbol, bucket_end, ask_price AS price, sum(ask_size) AS size
           FROM timed_quotes GROUP BY ALL) a USING (symbol, bucket_end, price)
WHERE price IS NOT NULL"""

LIQUIDITY_TAKEN = f"""
WITH {TICK_CTES}
SELECT symbol, bucket_end, price,
       coalesce(sum(volume) FILTER (direction = 'buy'), 0)::BIGINT AS take_buy_size,
       coalesce(sum(volume) FILTER (direction = 'sell'), 0)::BIGINT AS take_sell_size
FROM directed WHERE direction <> 'unknown' GROUP BY ALL"""

ORDER_PANEL = f"""
WITH {PANEL_CTES}
SELECT *, row_number() OVER (PARTITION BY fut_code ORDER BY trade_date, delist_date, ts_code)
          AS position
FROM panel"""

DAYS_TO_EXPIRY = f"""
WITH {PANEL_CTES}
SELECT ts_code, trade_date, (delist_date - trade_date)::INT AS days_to_expiry FROM panel"""

FRONT_CONTRACT = f"WITH {PANEL_CTES} FROM fronts"

GAP_STATS = f"""
WITH {PANEL_CTES}
SELECT fut_code, avg(gap_days) AS gap_mean, stddev_samp(gap_days) AS gap_sd
FROM fronts GROUP BY ALL"""

_VALID_DATES_SEMI_JOIN = "SEMI JOIN kept_picks USING (fut_code, trade_date)"
DROP_GAP_OUTLIERS = f"WITH {PANEL_CTES} FROM fronts {_VALID_DATES_SEMI_JOIN}"
KEEP_FRONT_DATES = f"WITH {PANEL_CTES} FROM panel {_VALID_DATES_SEMI_JOIN}"

SPREAD_FRONT_MONTH = f"""
WITH {PANEL_CTES}
SELECT p.*, month(f.delist_date)::INT AS front_month, gap_days
FROM panel p JOIN fronts f USING (fut_code, trade_date)"""

MONTH_OFFSET = f"""
SELECT ts_code, trade_date, ((month(delist_date) - front_month + 12) % 12)::INT AS month_offset
FROM ({SPREAD_FRONT_MONTH})"""

LABEL_CALENDAR_SERIES = f"WITH {PANEL_CTES} SELECT * EXCLUDE (kept) FROM calendar_picks"
MOST_ACTIVE_CONTRACT = f"WITH {PANEL_CTES} FROM v1"

SPREAD_EXPIRY_FLOOR = f"""
WITH {PANEL_CTES}, picks AS ({OPEN_INTEREST_CHAIN})
SELECT p.*, arg_max(k.delist_date, pick_no) AS expiry_floor
FROM panel p LEFT JOIN picks k
    ON k.fut_code = p.fut_code AND k.trade_date = p.trade_date
   AND (p.oi, k.delist_date, k.ts_code) < (k.oi, p.delist_date, p.ts_code)
WHERE p.oi IS NOT NULL GROUP BY ALL"""

RANK_BY_OPEN_INTEREST = f"""
WITH {PANEL_CTES}
SELECT fut_code, trade_date, series, ts_code, delist_date, close, oi FROM active_picks"""

ATTACH_SERIES_LABEL = f"""
WITH {PANEL_CTES}
SELECT ts_code, trade_date, p.fut_code, p.delist_date, p.close, p.oi, series
FROM panel p LEFT JOIN active_picks USING (ts_code, trade_date)"""

FORWARD_FILL = _select_series_columns("ts_code, px")
ROLL_FLAGS = _select_series_columns("ts_code, px, is_roll")
PRE_ROLL_FLAGS = _select_series_columns("ts_code, px, is_roll, is_pre_roll")
ROLL_RATIO = _select_series_columns("ts_code, px, is_roll, is_pre_roll, ratio")
REVERSE_CUMPROD = _select_series_columns(
    "ts_code, px, is_roll, is_pre_roll, ratio, later_ratios AS mult"
)
ADJUSTMENT_FACTOR = _select_series_columns("mult")
BACK_ADJUST = f"WITH {PANEL_CTES} FROM {build_adjusted_series_sql('active_picks', ROLL_GAP_RATIO)}"

PIVOT_SERIES = f"""
SELECT fut_code, trade_date, max(px) FILTER (series = 'v1') AS v1,
       max(px) FILTER (series = 'v2') AS v2, max(px) FILTER (series = 'v3') AS v3
FROM ({FORWARD_FILL}) GROUP BY ALL"""

PARSE_TICK_TIME = f"""
WITH {files_sql.TRADES_CTES}
SELECT file_id, row_no, time_text AS text, DATE '1900-01-01' + time::TIME AS time
FROM trade_lines"""

PARSE_COMPACT_DATE = f"""
WITH {files_sql.PRICES_CTES}
SELECT file_id, row_no, trade_date_text AS text, trade_date FROM price_lines"""

PARSE_AUCTION_JSON = f"""
WITH {RECORDS_CTES} SELECT * EXCLUDE (record, body, blob_chars, bad_term, bad_cusip) FROM parsed"""

VALIDATE_RESPONSES = f"""
WITH {RECORDS_CTES}
SELECT issuer, fetched_at, feed, request_type, status_code,
       if(status_code = 200, 'bad_body', 'bad_status') AS fault
FROM answers WHERE objects IS NULL"""

VALIDATE_TERM = f"SELECT * FROM ({AUCTION_INVALID_VALUES}) WHERE field = 'term'"
VALIDATE_CUSIP = f"SELECT * FROM ({AUCTION_INVALID_VALUES}) WHERE field = 'cusip'"

STAMP_VERSION = f"""
WITH {RECORDS_CTES}
SELECT issuer, fetched_at AS version, feed, request_type, len(objects)::INT AS n_records
FROM answers JOIN runs USING (issuer, fetched_at) WHERE accepted"""

ATTACH_BLOB = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, feed, request_type, position, cusip, sha256(body) AS blob_sha256
FROM records"""

PROJECT_AUCTION_COLUMNS = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, request_type, position, type, term, reopening, cusip, offering_amount,
       announcement_date, auction_date, issue_date, body AS blob
FROM records WHERE feed = 'upcoming'"""

INGEST_AUCTIONS = f"""
WITH {RECORDS_CTES}
SELECT *, nullif(concat_ws(', ', if(n_responses <> 10, 'incomplete', NULL),
                           if(n_bad_status > 0, 'bad_status', NULL),
                           if(n_bad_body > 0, 'bad_body', NULL),
                           if(n_bad_term > 0, 'bad_term', NULL),
                           if(n_bad_cusip > 0, 'bad_cusip', NULL)), '') AS reason
FROM runs"""
