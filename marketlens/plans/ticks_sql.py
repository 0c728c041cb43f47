"""The tick queries in DuckDB SQL, written for clarity rather than for scale."""

BUCKET_END = "time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 5 MINUTE"


def ticks(trades_relation: str = "trades", quotes_relation: str = "quotes") -> str:
    """Build the shared tick CTEs over the given trade and quote relations."""
    return f"""
timed_trades AS (
    SELECT seq, symbol, time, if(isnan(price), NULL, price) AS price, volume,
           time::DATE AS session_date, {BUCKET_END} AS bucket_end
    FROM {trades_relation} WHERE time IS NOT NULL),
timed_quotes AS (
    SELECT seq, symbol, time, if(isnan(bid_price), NULL, bid_price) AS bid_price, bid_size,
           if(isnan(ask_price), NULL, ask_price) AS ask_price, ask_size,
           time::DATE AS session_date, {BUCKET_END} AS bucket_end
    FROM {quotes_relation} WHERE time IS NOT NULL),
regular_trades AS (SELECT DISTINCT * FROM timed_trades WHERE price > 0 AND volume > 0),
sound_quotes AS (
    SELECT *, (bid_price + ask_price) / 2 AS mid
    FROM timed_quotes WHERE 0 < bid_price AND bid_price <= ask_price),
standing_quotes AS (
    SELECT * FROM sound_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq DESC) = 1),
bids AS (
    SELECT symbol, session_date, bucket_end, time, arg_max(bid_price, seq) AS price
    FROM timed_quotes WHERE bid_price IS NOT NULL GROUP BY ALL),
asks AS (
    SELECT symbol, session_date, bucket_end, time, arg_max(ask_price, seq) AS price
    FROM timed_quotes WHERE ask_price IS NOT NULL GROUP BY ALL),
directed AS ({_build_trade_direction_sql("bucket_end", ">=")}),
carried AS ({_build_trade_direction_sql("session_date", ">")})"""


def _build_trade_direction_sql(join_key: str, comparison: str) -> str:
    return f"""
    SELECT t.*, b.price AS last_bid_price, a.price AS last_ask_price,
           (b.price + a.price) / 2 AS last_mid_price,
           CASE WHEN t.price >= last_mid_price THEN 'buy'
                WHEN t.price < last_mid_price THEN 'sell' ELSE 'unknown' END AS direction
    FROM timed_trades t
    ASOF LEFT JOIN bids b
        ON t.symbol = b.symbol AND t.{join_key} = b.{join_key} AND t.time {comparison} b.time
    ASOF LEFT JOIN asks a
        ON t.symbol = a.symbol AND t.{join_key} = a.{join_key} AND t.time {comparison} a.time"""


TICK_CTES = ticks()

OHLC_AGGREGATES = """
    first(price ORDER BY time, seq) FILTER (price IS NOT NULL) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY time, seq) FILTER (price IS NOT NULL) AS close"""

TRADE_STATISTICS = f"""{OHLC_AGGREGATES},
    coalesce(sum(volume), 0)::BIGINT AS volume,
    CASE WHEN count(price * volume) = count(*)
         THEN sum(price * volume) / nullif(sum(volume), 0) END AS vwap,
    avg(price) AS twap, count(price) AS n_trd"""

CLOSING_QUOTE = ", ".join(
    f"last({name} ORDER BY time, seq) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("bid_price", "bid_size", "ask_price", "ask_size")
)

QUOTE_STATISTICS = f"{CLOSING_QUOTE}, count(bid_price) AS n_quo"


def build_dense_bars_sql(relation: str, aggregates: str) -> str:
    """Build SQL that aggregates ticks per bucket, including empty buckets within each session."""
    return f"""
    SELECT symbol, bucket_end, {aggregates}
    FROM (SELECT symbol, unnest(generate_series(
                     min(bucket_end), max(bucket_end), INTERVAL 5 MINUTE)) AS bucket_end
          FROM {relation} GROUP BY symbol, session_date)
    LEFT JOIN {relation} USING (symbol, bucket_end)
    GROUP BY symbol, bucket_end"""


DENSE_BARS = f"""
SELECT * FROM ({build_dense_bars_sql("timed_trades", TRADE_STATISTICS)})
FULL JOIN ({build_dense_bars_sql("timed_quotes", QUOTE_STATISTICS)}) USING (symbol, bucket_end)"""

SPARSE_BARS = f"""
SELECT * FROM (SELECT symbol, bucket_end, {TRADE_STATISTICS} FROM timed_trades GROUP BY 1, 2)
FULL JOIN (SELECT symbol, bucket_end, {QUOTE_STATISTICS} FROM timed_quotes GROUP BY 1, 2)
    USING (symbol, bucket_end)"""


def flow(trades_relation: str = "directed") -> str:
    """Build the liquidity flow query over a relation of trades classified by direction."""
    return f"""
SELECT symbol, bucket_end, price,
       coalesce(sum(size) FILTER (kind = 'bid'), 0)::BIGINT AS add_bid_size,
       coalesce(sum(size) FILTER (kind = 'ask'), 0)::BIGINT AS add_ask_size,
       coalesce(sum(size) FILTER (kind = 'buy'), 0)::BIGINT AS take_buy_size,
       coalesce(sum(size) FILTER (kind = 'sell'), 0)::BIGINT AS take_sell_size
FROM (SELECT symbol, bucket_end, price, volume AS size, direction AS kind FROM {trades_relation}
      UNION ALL SELECT symbol, bucket_end, bid_price, bid_size, 'bid' FROM timed_quotes
      UNION ALL SELECT symbol, bucket_end, ask_price, ask_size, 'ask' FROM timed_quotes)
WHERE price IS NOT NULL AND kind <> 'unknown'
GROUP BY ALL"""


RETURN_CTES = f"""{TICK_CTES},
mid_returns AS (
    SELECT symbol, session_date, bucket_end, ln(mid / lag(mid) OVER session) AS log_return
    FROM (SELECT symbol, session_date, bucket_end, arg_max(mid, time) AS mid
          FROM standing_quotes GROUP BY ALL)
    WINDOW session AS (PARTITION BY symbol, session_date ORDER BY bucket_end)
    QUALIFY log_return IS NOT NULL)"""

TICK_BARS = f"WITH {TICK_CTES} {DENSE_BARS}"

LIQUIDITY_FLOW = f"WITH {TICK_CTES} {flow()}"

LIQUIDITY_FLOW_CARRIED = f"WITH {TICK_CTES} {flow('carried')}"

TRADE_QUOTE_TAPE = f"""
WITH {TICK_CTES}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time, type, seq) AS position,
       time, type, seq, price, volume, bid_price, bid_size, ask_price, ask_size
FROM (SELECT *, 'trade' AS type FROM timed_trades
      UNION ALL BY NAME SELECT *, 'quote' AS type FROM timed_quotes)"""

TRADE_DIRECTION = f"""
WITH {TICK_CTES}
SELECT DISTINCT seq, symbol, time, bucket_end, price, volume,
       last_bid_price, last_ask_price, last_mid_price, direction
FROM directed"""

TRADES_ASOF_QUOTES = f"""
WITH {TICK_CTES}
SELECT DISTINCT t.seq, t.symbol, t.time, if(isnan(price), NULL, price) AS price,
       q.seq AS quote_seq, bid_price, bid_size, ask_price, ask_size,
       epoch_us(t.time) - epoch_us(q.time) AS age_micros
FROM trades t ASOF LEFT JOIN standing_quotes q
    ON t.symbol = q.symbol AND t.time::DATE = q.session_date AND t.time >= q.time"""

BARS_MULTI_WIDTH = f"""
WITH {TICK_CTES}
SELECT width_minutes, symbol,
       time_bucket(to_minutes(width_minutes), time) + to_minutes(width_minutes) AS bucket_end,
       {TRADE_STATISTICS}
FROM (SELECT * EXCLUDE (bucket_end), unnest([1, 15, 60, 1440]) AS width_minutes FROM timed_trades)
GROUP BY 1, 2, 3"""

TIME_WEIGHTED_QUOTES = f"""
WITH {TICK_CTES},
spans AS (
    SELECT symbol, mid, ask_price - bid_price AS spread, time AS since,
           lead(time, 1, bucket_end) OVER session AS until,
           generate_series(bucket_end, lead(bucket_end, 1, bucket_end) OVER session,
                           INTERVAL 5 MINUTE) AS ends
    FROM standing_quotes WINDOW session AS (PARTITION BY symbol, session_date ORDER BY time)),
pieces AS (
    SELECT *, epoch_us(least(until, bucket_end))
              - epoch_us(greatest(since, bucket_end - INTERVAL 5 MINUTE)) AS micros
    FROM (SELECT *, unnest(ends) AS bucket_end FROM spans))
SELECT symbol, bucket_end, sum(micros)::BIGINT AS covered_micros,
       sum(mid * micros) / sum(micros) AS mean_mid,
       sum(spread * micros) / sum(micros) AS mean_spread
FROM pieces GROUP BY ALL"""

QUOTE_SIZE_CHANGES = f"""
WITH {TICK_CTES},
sides AS (
    SELECT *, 'bid' AS side, bid_price AS merit, bid_size AS size
    FROM timed_quotes WHERE bid_price > 0 AND bid_size IS NOT NULL
    UNION ALL SELECT *, 'ask', -ask_price, ask_size
    FROM timed_quotes WHERE ask_price > 0 AND ask_size IS NOT NULL),
changes AS (
    SELECT symbol, bucket_end, side,
           CASE sign(merit - lag(merit) OVER book)
               WHEN 1 THEN size WHEN -1 THEN -lag(size) OVER book
               WHEN 0 THEN size - lag(size) OVER book END AS change,
           CASE sign(merit - lag(merit) OVER book)
               WHEN 1 THEN true WHEN -1 THEN false ELSE change > 0 END AS adds
    FROM sides WINDOW book AS (PARTITION BY symbol, session_date, side ORDER BY time, seq))
SELECT symbol, bucket_end,
       coalesce(sum(change) FILTER (side = 'bid' AND adds), 0)::BIGINT AS bid_added,
       coalesce(sum(-change) FILTER (side = 'bid' AND NOT adds), 0)::BIGINT AS bid_removed,
       coalesce(sum(change) FILTER (side = 'ask' AND adds), 0)::BIGINT AS ask_added,
       coalesce(sum(-change) FILTER (side = 'ask' AND NOT adds), 0)::BIGINT AS ask_removed,
       bid_added - bid_removed - ask_added + ask_removed AS imbalance
FROM (SELECT DISTINCT symbol, bucket_end FROM timed_quotes)
LEFT JOIN changes USING (symbol, bucket_end)
GROUP BY symbol, bucket_end"""

VOLUME_BARS = f"""
WITH {TICK_CTES}
SELECT symbol, session_date, (before // 5000 + 1)::BIGINT AS bar_no,
       min(time) AS first_time, max(time) AS last_time, {OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume,
       sum(price * volume) / sum(volume) AS vwap, count(*) AS n_trd
FROM (SELECT *, sum(volume) OVER (PARTITION BY symbol, session_date ORDER BY time, seq)
                - volume AS before
      FROM regular_trades)
GROUP BY 1, 2, 3"""

TICK_FEED_QUALITY = """
WITH feeds AS (
    SELECT 'trades' AS feed, symbol, seq, time, [if(isnan(price), NULL, price), volume] AS numbers
    FROM trades
    UNION ALL SELECT 'quotes', symbol, seq, time,
                     [if(isnan(bid_price), NULL, bid_price), bid_size,
                      if(isnan(ask_price), NULL, ask_price), ask_size]
    FROM quotes),
arrivals AS (
    SELECT *, epoch_us(max(time) OVER (PARTITION BY feed, symbol ORDER BY seq))
              - epoch_us(time) AS late
    FROM (SELECT *, count(*) AS copies FROM feeds GROUP BY ALL))
SELECT feed, symbol, sum(copies)::BIGINT AS n_rows, n_rows - count(*) AS n_repeats,
       count(*) FILTER (time IS NULL) AS n_untimed,
       count(*) FILTER (list_count(numbers) < len(numbers)) AS n_incomplete,
       count(*) FILTER (list_min(numbers) <= 0) AS n_not_positive,
       count(*) FILTER (numbers[1] > numbers[3]) AS n_crossed,
       count(*) FILTER (late > 0) AS n_late, coalesce(max(late), 0) AS max_late_micros
FROM arrivals GROUP BY feed, symbol"""

BAD_PRINTS = f"""
WITH {TICK_CTES}
SELECT seq, symbol, time, price, list_median(around) AS median_price,
       len(around)::INT AS n_neighbours, price / median_price - 1 AS deviation
FROM (SELECT *, list(price) OVER (PARTITION BY symbol, session_date ORDER BY time, seq
                ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW) AS around
      FROM (SELECT DISTINCT * FROM timed_trades WHERE price > 0))
WHERE n_neighbours >= 4 AND abs(deviation) > 0.05"""

DAILY_SYMBOL_SUMMARY = f"""
WITH {TICK_CTES}
SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY session_date) AS prev_close,
       open / prev_close - 1 AS overnight_return, close / prev_close - 1 AS day_return
FROM (SELECT symbol, session_date, {OHLC_AGGREGATES}, sum(volume)::BIGINT AS volume,
             sum(price * volume) AS turnover, turnover / sum(volume) AS vwap, count(*) AS n_trd
      FROM regular_trades GROUP BY symbol, session_date)"""

TRADE_IMBALANCE = f"""
WITH {TICK_CTES}
SELECT symbol, bucket_end, buy_volume, sell_volume, unknown_volume,
       buy_volume - sell_volume AS net_volume,
       net_volume / nullif(buy_volume + sell_volume, 0) AS imbalance,
       (sum(net_volume) OVER (PARTITION BY symbol, session_date ORDER BY bucket_end))::BIGINT
           AS cum_net_volume
FROM (SELECT symbol, session_date, bucket_end,
             coalesce(sum(volume) FILTER (direction = 'buy'), 0)::BIGINT AS buy_volume,
             coalesce(sum(volume) FILTER (direction = 'sell'), 0)::BIGINT AS sell_volume,
             coalesce(sum(volume) FILTER (direction = 'unknown'), 0)::BIGINT AS unknown_volume
      FROM directed GROUP BY ALL)"""

EXECUTION_COSTS = f"""
WITH {TICK_CTES},
marked AS (
    SELECT t.*, q.mid, later.mid AS later_mid,
           CASE WHEN t.price >= q.mid THEN 20000 ELSE -20000 END / q.mid * t.volume AS weight
    FROM regular_trades t
    ASOF JOIN standing_quotes q
        ON t.symbol = q.symbol AND t.session_date = q.session_date AND t.time >= q.time
    ASOF JOIN standing_quotes later
        ON t.symbol = later.symbol AND t.session_date = later.session_date
       AND t.time + INTERVAL 5 MINUTE >= later.time)
SELECT symbol, session_date, count(*) AS n_trd, sum(volume)::BIGINT AS volume,
       sum(weight * (price - mid)) / sum(volume) AS effective_bps,
       sum(weight * (price - later_mid)) / sum(volume) AS realized_bps,
       sum(weight * (later_mid - mid)) / sum(volume) AS impact_bps
FROM marked GROUP BY symbol, session_date"""

TRADES_OUTSIDE_QUOTES = f"""
WITH {TICK_CTES},
considered AS (
    SELECT t.*, bid_price, ask_price FROM regular_trades t JOIN sound_quotes q
        ON t.symbol = q.symbol AND t.session_date = q.session_date
       AND q.time BETWEEN t.time - INTERVAL 1 SECOND AND t.time
    UNION ALL
    SELECT t.*, bid_price, ask_price FROM regular_trades t ASOF JOIN standing_quotes q
        ON t.symbol = q.symbol AND t.session_date = q.session_date
       AND t.time - INTERVAL 1 SECOND > q.time)
SELECT seq, symbol, time, price, volume, min(bid_price) AS lowest_bid,
       max(ask_price) AS highest_ask,
       CASE WHEN price < lowest_bid THEN 'below' ELSE 'above' END AS breach
FROM considered GROUP BY seq, symbol, time, price, volume
HAVING price < lowest_bid OR price > highest_ask"""

REALIZED_VOLATILITY = f"""
WITH {RETURN_CTES}
SELECT symbol, session_date, count(*) AS n_returns, sqrt(sum(log_return ** 2)) AS realized_vol,
       sqrt(sum(least(log_return, 0) ** 2)) AS downside_vol, max(abs(log_return)) AS max_abs_return
FROM mid_returns GROUP BY ALL"""

EWMA_BAR_VOLATILITY = f"""
WITH {RETURN_CTES}
SELECT symbol, bucket_end, log_return,
       sqrt(list_reduce(squares, lambda variance, square: 0.94 * variance + 0.06 * square))
           AS ewma_vol
FROM (SELECT *, list(log_return ** 2) OVER (PARTITION BY symbol ORDER BY bucket_end) AS squares
      FROM mid_returns)"""

INTRADAY_VOLUME_CURVE = f"""
WITH {TICK_CTES},
sessions AS (
    SELECT symbol, session_date, sum(volume) AS day_volume,
           count(*) OVER (PARTITION BY symbol) AS n_sessions
    FROM regular_trades GROUP BY symbol, session_date)
SELECT *, sum(mean_share) OVER (PARTITION BY symbol ORDER BY slot_end_minute) AS cum_share
FROM (SELECT symbol, date_diff('minute', session_date, bucket_end)::INT AS slot_end_minute,
             sum(volume)::BIGINT AS volume, count(DISTINCT session_date) AS n_days,
             sum(volume / day_volume / n_sessions) AS mean_share
      FROM regular_trades JOIN sessions USING (symbol, session_date) GROUP BY 1, 2)"""

TOP_SYMBOLS_BY_BUCKET = f"""
WITH {TICK_CTES}
SELECT bucket_end,
       (row_number() OVER (PARTITION BY bucket_end ORDER BY volume DESC, symbol))::INT AS rank,
       symbol, volume, n_trd, volume / sum(volume) OVER (PARTITION BY bucket_end) AS market_share
FROM (SELECT bucket_end, symbol, sum(volume)::BIGINT AS volume, count(*) AS n_trd
      FROM regular_trades GROUP BY ALL)
QUALIFY rank <= 10"""

ROLLING_BAR_STATISTICS = f"""
WITH {TICK_CTES}
SELECT symbol, bucket_end, close, (count(*) OVER recent)::INT AS n_bars,
       avg(close) OVER recent AS mean_close, stddev_samp(close) OVER recent AS sd_close,
       max(high) OVER recent AS hour_high, min(low) OVER recent AS hour_low,
       (sum(volume) OVER recent)::BIGINT AS hour_volume,
       sum(turnover) OVER session / sum(volume) OVER session AS session_vwap
FROM (SELECT symbol, session_date, bucket_end, {OHLC_AGGREGATES}, sum(volume) AS volume,
             sum(price * volume) AS turnover
      FROM regular_trades GROUP BY ALL)
WINDOW session AS (PARTITION BY symbol, session_date ORDER BY bucket_end),
       recent AS (session RANGE INTERVAL 55 MINUTE PRECEDING)"""

VOLUME_VALUE_AREA = f"""
WITH RECURSIVE {TICK_CTES},
ladders AS (
    SELECT symbol, session_date, list(price ORDER BY price) AS prices,
           list(size ORDER BY price) AS sizes, sum(size)::BIGINT AS volume,
           list_position(sizes, max(size)) AS peak
    FROM (SELECT symbol, session_date, price, sum(volume) AS size FROM regular_trades GROUP BY ALL)
    GROUP BY symbol, session_date),
areas AS (
    SELECT symbol, session_date, peak AS low, peak AS high FROM ladders
    UNION ALL
    SELECT symbol, session_date, low - down::INT, high + 1 - down::INT
    FROM (SELECT *, coalesce(sizes[low - 1], 0) >= coalesce(sizes[high + 1], 0) AS down
          FROM areas JOIN ladders USING (symbol, session_date)
          WHERE 10 * list_sum(sizes[low:high]) < 7 * volume))
SELECT symbol, session_date, volume, prices[peak] AS peak_price, prices[low] AS area_low,
       prices[high] AS area_high, list_sum(sizes[low:high])::BIGINT AS area_volume,
       (high - low + 1)::BIGINT AS n_levels
FROM (SELECT symbol, session_date, min(low) AS low, max(high) AS high FROM areas GROUP BY ALL)
JOIN ladders USING (symbol, session_date)"""

DIRECTION_RULE_ACCURACY = f"""
WITH {TICK_CTES},
moves AS (
    SELECT *, nullif(lag(price) OVER (PARTITION BY symbol, session_date ORDER BY time, seq), price)
              AS moved_from
    FROM (SELECT DISTINCT * FROM timed_trades WHERE price IS NOT NULL)),
calls AS (
    SELECT 'bucket_mid' AS rule, symbol, seq, price >= last_mid_price AS buys FROM directed
    UNION SELECT 'carried_mid', symbol, seq, price >= last_mid_price FROM carried
    UNION SELECT 'tick', symbol, seq, NULL FROM timed_trades WHERE price IS NULL
    UNION SELECT 'tick', symbol, seq, price >= last_value(moved_from IGNORE NULLS)
                     OVER (PARTITION BY symbol, session_date ORDER BY time, seq)
    FROM moves)
SELECT rule, symbol, count(*) AS n_labelled,
       count(*) FILTER (buys = (side = 'buy')) AS n_correct,
       count(*) FILTER (buys <> (side = 'buy')) AS n_wrong,
       count(*) FILTER (buys IS NULL) AS n_unknown
FROM calls JOIN trade_sides USING (seq) GROUP BY ALL"""

APPROX_HEAVY_PRICE_LEVELS = """
SELECT *, (sum(est_size) OVER (PARTITION BY symbol, side))::BIGINT AS total_size
FROM (SELECT symbol, side, price, sum(size)::BIGINT AS est_size
      FROM (SELECT symbol, 'bid' AS side, bid_price AS price, bid_size AS size FROM quotes
            UNION ALL SELECT symbol, 'ask', ask_price, ask_size FROM quotes)
      WHERE price > 0 AND NOT isnan(price) AND size > 0 GROUP BY ALL)
QUALIFY 100 * est_size >= total_size"""
