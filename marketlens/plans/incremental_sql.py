"""Expected results of the incremental jobs, as DuckDB SQL batch queries over the full tables."""

from marketlens.plans.auctions_sql import (
    INGEST_AUCTION_RESULTS,
    INGEST_UPCOMING_AUCTIONS,
    RECORDS_CTES,
)
from marketlens.plans.futures_sql import BOTH_SERIES, PRODUCT_HISTORY_WINDOW, PANEL_CTES
from marketlens.plans.ticks_sql import (
    CLOSING_QUOTE,
    LIQUIDITY_FLOW,
    SPARSE_BARS,
    TICK_CTES,
    TRADE_STATISTICS,
)

BARS_LATE_TRADE_MERGE = f"""
WITH {TICK_CTES}
SELECT symbol, bucket_end, {TRADE_STATISTICS}, max(seq) AS last_seq
FROM timed_trades GROUP BY symbol, bucket_end"""

STREAM_TICK_BARS = f"""
WITH {TICK_CTES}
SELECT * REPLACE (
    coalesce(volume, 0) AS volume, coalesce(n_trd, 0) AS n_trd, coalesce(n_quo, 0) AS n_quo)
FROM ({SPARSE_BARS})"""

STREAM_LIQUIDITY_FLOW = LIQUIDITY_FLOW

STREAM_TRADE_DEDUP = f"""
WITH {TICK_CTES} SELECT DISTINCT seq, symbol, session_date, time, price, volume FROM timed_trades"""

STREAM_LATEST_QUOTES = f"""
WITH {TICK_CTES}
SELECT * EXCLUDE (last_time, last_seq), (bid_price + ask_price) / 2 AS mid_price,
       last_time, last_seq
FROM (SELECT symbol, {CLOSING_QUOTE}, max(time) AS last_time,
             last(seq ORDER BY time, seq) AS last_seq
      FROM timed_quotes GROUP BY symbol)"""

STREAM_SLIDING_VWAP = f"""
WITH {TICK_CTES}
SELECT symbol, window_end, count(*) AS n_trd, sum(volume)::BIGINT AS volume,
       sum(price * volume) / sum(volume) AS vwap, max(price) AS high, min(price) AS low
FROM (SELECT *, bucket_end + to_minutes(unnest([0, 5, 10, 15, 20, 25])) AS window_end
      FROM regular_trades)
GROUP BY symbol, window_end"""

STREAM_TRADE_BURSTS = f"""
WITH {TICK_CTES},
pauses AS (
    SELECT *, time > lag(time) OVER (PARTITION BY symbol ORDER BY time, seq) + INTERVAL 10 SECOND
              AS paused
    FROM regular_trades)
SELECT symbol, min(time) AS start_time, max(time) AS end_time,
       first(price ORDER BY time, seq) AS first_price, last(price ORDER BY time, seq) AS last_price,
       count(*) AS n_trd, sum(volume)::BIGINT AS volume, sum(price * volume) / sum(volume) AS vwap
FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY symbol ORDER BY time, seq) AS burst
      FROM pauses)
GROUP BY symbol, burst"""

STREAM_ROLL_EVENTS = f"""
WITH {PANEL_CTES}
SELECT fut_code, trade_date, lag(ts_code) OVER {PRODUCT_HISTORY_WINDOW} AS from_code, ts_code AS to_code, oi,
       delist_date < lag(delist_date) OVER {PRODUCT_HISTORY_WINDOW} AS backward
FROM v1 QUALIFY from_code <> to_code"""

STREAM_AUCTION_INGEST = f"""
WITH {RECORDS_CTES}
SELECT feed AS target, issuer, version, count(*) AS n_rows, count(DISTINCT cusip) AS n_cusips,
       sum(blob_chars)::BIGINT AS blob_chars
FROM records GROUP BY ALL"""

STREAM_SERIES_REFRESH = f"WITH {PANEL_CTES} SELECT * FROM ({BOTH_SERIES})"

AUCTION_FILES_END_TO_END = f"""
SELECT 'auctioned' AS target, * EXCLUDE (blob_chars), NULL::BIGINT AS offering_amount,
       NULL::TIMESTAMP AS announcement_date, NULL::TIMESTAMP AS auction_date, blob_chars
FROM ({INGEST_AUCTION_RESULTS})
UNION ALL BY NAME SELECT 'upcoming' AS target, * FROM ({INGEST_UPCOMING_AUCTIONS})"""
