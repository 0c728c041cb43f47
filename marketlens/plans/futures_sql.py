"""DuckDB SQL versions of the futures queries, written for clarity rather than for scale."""

LATEST_PRICES_CTE = """
latest_prices AS (
    SELECT ts_code, trade_date, if(isnan(close), NULL, close) AS close,
           if(isnan(oi), NULL, oi) AS oi, seq, min(seq) OVER deliveries AS first_seq
    FROM daily_prices WINDOW deliveries AS (PARTITION BY ts_code, trade_date)
    QUALIFY seq = max(seq) OVER deliveries)"""

EXPIRY_WINDOW = (
    "(PARTITION BY p.fut_code, p.trade_date ORDER BY p.delist_date, p.ts_code)"
)
OPEN_INTEREST_WINDOW = "(PARTITION BY p.fut_code, p.trade_date ORDER BY p.oi DESC, p.delist_date, p.ts_code)"
PRODUCT_HISTORY_WINDOW = "(PARTITION BY fut_code ORDER BY trade_date)"


def leaders(condition: str = "true") -> str:
    """Build SQL for each product's daily most active contract among rows matching ``condition``."""
    return f"""SELECT * FROM panel p WHERE oi IS NOT NULL AND {condition}
    QUALIFY row_number() OVER {OPEN_INTEREST_WINDOW} = 1"""


def build_selection_ctes(
    prices_table: str = "latest_prices", contracts_table: str = "contracts"
) -> str:
    """Build the CTEs for the contract panel and contract selection."""
    return f"""
panel AS (
    SELECT fut_code, trade_date, ts_code, delist_date, close, oi
    FROM {prices_table} JOIN (SELECT DISTINCT * FROM {contracts_table}) USING (ts_code)
    WHERE fut_code IS NOT NULL AND delist_date IS NOT NULL),
fronts AS (
    SELECT *, (delist_date - trade_date)::INT AS gap_days FROM panel p
    QUALIFY row_number() OVER {EXPIRY_WINDOW} = 1),
scored AS (
    SELECT *, avg(gap_days) OVER product AS gap_mean, stddev_samp(gap_days) OVER product AS gap_sd,
           abs(gap_days - gap_mean) / nullif(gap_sd, 0) AS zscore,
           coalesce(zscore <= 1.5, false) AS kept
    FROM fronts WINDOW product AS (PARTITION BY fut_code)),
calendar_picks AS (
    SELECT p.*, f.gap_days, f.kept,
           'c' || ((month(p.delist_date) - month(f.delist_date) + 12) % 12 + 1) AS series
    FROM panel p JOIN scored f USING (fut_code, trade_date)
    WHERE series IN ('c1', 'c2', 'c3')
    QUALIFY row_number() OVER (PARTITION BY fut_code, trade_date, series
                               ORDER BY p.delist_date, p.ts_code) = 1),
v1 AS ({leaders()}),
v2 AS (
    SELECT p.* FROM panel p JOIN v1 USING (fut_code, trade_date)
    WHERE p.oi IS NOT NULL AND p.delist_date >= v1.delist_date AND p.ts_code <> v1.ts_code
    QUALIFY row_number() OVER {OPEN_INTEREST_WINDOW} = 1),
v3 AS (
    SELECT p.* FROM panel p
    JOIN v1 USING (fut_code, trade_date) JOIN v2 USING (fut_code, trade_date)
    WHERE p.oi IS NOT NULL AND p.delist_date >= v2.delist_date
      AND p.ts_code NOT IN (v1.ts_code, v2.ts_code)
    QUALIFY row_number() OVER {OPEN_INTEREST_WINDOW} = 1),
active_picks AS (
    SELECT *, 'v1' AS series FROM v1
    UNION ALL SELECT *, 'v2' FROM v2 UNION ALL SELECT *, 'v3' FROM v3),
kept_picks AS (SELECT * FROM calendar_picks WHERE kept)"""


PANEL_CTES = f"{LATEST_PRICES_CTE}, {build_selection_ctes()}"

SERIES_WINDOW = "(PARTITION BY fut_code, series ORDER BY trade_date)"
LAST_RETURN_RATIO = f"px / nullif(lag(px) OVER {SERIES_WINDOW}, 0)"
ROLL_GAP_RATIO = f"lead(px) OVER {SERIES_WINDOW} / nullif(px, 0)"
SERIES_COLUMNS = (
    "fut_code, series, trade_date, ts_code, px, is_roll, mult, px * mult AS px_adj"
)


def build_adjusted_series_sql(
    relation: str, ratio_expr: str = LAST_RETURN_RATIO, columns: str = SERIES_COLUMNS
) -> str:
    """Build a subquery that forward-fills and back-adjusts the labelled contracts in ``relation``."""
    return f"""(
WITH filled AS (
    SELECT fut_code, series, trade_date, last_value(ts_code IGNORE NULLS) OVER {SERIES_WINDOW} AS ts_code,
           last_value(close IGNORE NULLS) OVER {SERIES_WINDOW} AS px
    FROM (SELECT DISTINCT fut_code, trade_date FROM {relation})
    JOIN (SELECT DISTINCT fut_code, series FROM {relation}) USING (fut_code)
    LEFT JOIN {relation} USING (fut_code, trade_date, series)),
flagged AS (SELECT *, (ts_code = lag(ts_code) OVER {SERIES_WINDOW}) IS NOT TRUE AS is_roll FROM filled),
ratios AS (
    SELECT *, lead(is_roll, 1, false) OVER {SERIES_WINDOW} AS is_pre_roll,
           CASE WHEN is_pre_roll THEN {ratio_expr} END AS ratio
    FROM flagged)
SELECT {columns}
FROM (SELECT *, product(ratio) OVER (PARTITION BY fut_code, series ORDER BY trade_date DESC)
                AS later_ratios, coalesce(later_ratios, 1) AS mult
      FROM ratios))"""


BOTH_SERIES = f"FROM {build_adjusted_series_sql('kept_picks')} UNION ALL FROM {build_adjusted_series_sql('active_picks')}"

CURVE_CTES = f"""{PANEL_CTES},
curve AS (
    SELECT *, (delist_date - trade_date)::INT AS days
    FROM panel WHERE close > 0 AND delist_date >= trade_date
    QUALIFY ts_code = min(ts_code) OVER (PARTITION BY fut_code, trade_date, delist_date))"""

NEAREST_EXPIRY_SERIES = (
    f"WITH {PANEL_CTES} SELECT * FROM {build_adjusted_series_sql('kept_picks')}"
)

MOST_ACTIVE_SERIES = (
    f"WITH {PANEL_CTES} SELECT * FROM {build_adjusted_series_sql('active_picks')}"
)

ROLL_GAP_ADJUSTED_SERIES = f"WITH {PANEL_CTES} SELECT * FROM {build_adjusted_series_sql('calendar_picks', ROLL_GAP_RATIO)}"

CHOSEN_PRODUCT_SERIES = f"""
WITH {PANEL_CTES} SELECT * FROM ({BOTH_SERIES})
WHERE (fut_code = 'IF' AND series LIKE 'c%') OR (fut_code = 'P' AND series LIKE 'v%')"""

DAILY_PRICES_UPSERT = f"WITH {LATEST_PRICES_CTE} SELECT * FROM latest_prices"

SERIES_DAILY_REFRESH = f"""
WITH old_state AS (
    WITH {LATEST_PRICES_CTE},
    earlier_prices AS (
        SELECT * FROM latest_prices WHERE trade_date < (SELECT max(trade_date) FROM daily_prices)),
    {build_selection_ctes("earlier_prices")}
    SELECT * FROM {build_adjusted_series_sql("kept_picks")}),
new_state AS ({NEAREST_EXPIRY_SERIES})
SELECT fut_code, series, trade_date,
       CASE WHEN o.mult IS NULL THEN 'added' WHEN n.mult IS NULL THEN 'removed' ELSE 'kept' END
           AS change,
       o.ts_code AS ts_code_before, n.ts_code, o.px_adj AS px_adj_before, n.px_adj
FROM old_state o FULL JOIN new_state n USING (fut_code, series, trade_date)"""

CONTRACT_PANEL = f"""
WITH {PANEL_CTES},
placed AS (
    SELECT ts_code, trade_date, (row_number() OVER {EXPIRY_WINDOW})::INT AS expiry_rank,
           ((month(delist_date) - month(first_value(delist_date) OVER {EXPIRY_WINDOW}) + 12) % 12)::INT
               AS month_offset
    FROM panel p)
SELECT ts_code, trade_date, fut_code, list_date, delist_date, close, oi,
       (delist_date - trade_date)::INT AS days_to_expiry, expiry_rank, month_offset
FROM latest_prices JOIN (SELECT DISTINCT * FROM contracts) USING (ts_code)
LEFT JOIN placed USING (ts_code, trade_date)"""

FRONT_CONTRACT_OUTLIERS = f"""
WITH {PANEL_CTES}
SELECT fut_code, trade_date, ts_code, gap_days, gap_mean, gap_sd, zscore, kept FROM scored"""

POINT_IN_TIME_OUTLIERS = f"""
WITH {PANEL_CTES}
SELECT fut_code, trade_date, ts_code, gap_days, z AS zscore, z <= 1.5 AS kept_then, kept AS kept_now
FROM (SELECT *, CASE WHEN count(*) OVER so_far >= 20
                     THEN abs(gap_days - avg(gap_days) OVER so_far)
                          / nullif(stddev_samp(gap_days) OVER so_far, 0) END AS z
      FROM scored WINDOW so_far AS {PRODUCT_HISTORY_WINDOW})"""


def _build_running_floor_cte(rank: int) -> str:
    return f"""
picked_{rank} AS (
    SELECT * EXCLUDE (expiry_floor, series, eligible),
           CASE WHEN eligible AND row_number() OVER (PARTITION BY fut_code, trade_date, eligible
                                                     ORDER BY oi DESC, delist_date, ts_code) = 1
                THEN 'v{rank}' ELSE series END AS series
    FROM (SELECT *, last_value(CASE WHEN series = 'v{rank - 1}' THEN delist_date END IGNORE NULLS)
                        OVER (PARTITION BY fut_code ORDER BY trade_date, delist_date, ts_code)
                        AS expiry_floor,
                 series IS NULL AND delist_date >= expiry_floor AS eligible
          FROM picked_{rank - 1}))"""


OPEN_INTEREST_RANKS_ROW_ORDER = f"""
WITH {PANEL_CTES},
picked_1 AS (
    SELECT *, CASE WHEN row_number() OVER {OPEN_INTEREST_WINDOW} = 1 THEN 'v1' END AS series
    FROM panel p WHERE oi IS NOT NULL),
{_build_running_floor_cte(2)}, {_build_running_floor_cte(3)}
SELECT fut_code, trade_date, series, ts_code, delist_date, close, oi
FROM picked_3 WHERE series IS NOT NULL"""

OPEN_INTEREST_CHAIN = f"""
WITH RECURSIVE {PANEL_CTES},
chain AS (
    SELECT *, [ts_code] AS taken FROM v1
    UNION ALL
    SELECT p.*, list_append(taken, p.ts_code)
    FROM panel p JOIN chain USING (fut_code, trade_date)
    WHERE p.oi IS NOT NULL AND p.delist_date >= chain.delist_date
      AND NOT list_contains(taken, p.ts_code)
    QUALIFY row_number() OVER {OPEN_INTEREST_WINDOW} = 1)
SELECT fut_code, trade_date, len(taken)::INT AS pick_no, ts_code, delist_date, close, oi
FROM chain"""

FORWARD_ONLY_ACTIVE_SERIES = f"""
WITH RECURSIVE {PANEL_CTES},
dates AS MATERIALIZED (
    SELECT fut_code, trade_date, row_number() OVER {PRODUCT_HISTORY_WINDOW} AS day_no,
           list({{ts_code: ts_code, delist_date: delist_date, close: close}}
                ORDER BY oi DESC, delist_date, ts_code) AS ranked
    FROM panel WHERE oi IS NOT NULL GROUP BY fut_code, trade_date),
walk AS (
    SELECT fut_code, trade_date, day_no, ranked[1] AS pick, ranked[1] AS held
    FROM dates WHERE day_no = 1
    UNION ALL
    SELECT fut_code, trade_date, day_no, pick, coalesce(pick, held)
    FROM (SELECT d.*, held,
                 list_filter(ranked, lambda c: c.delist_date >= held.delist_date)[1] AS pick
          FROM walk w JOIN dates d ON d.fut_code = w.fut_code AND d.day_no = w.day_no + 1))
SELECT fut_code, trade_date, held.ts_code, held.delist_date, pick.close AS px,
       held.ts_code IS DISTINCT FROM lag(held.ts_code) OVER {PRODUCT_HISTORY_WINDOW} AS is_roll
FROM walk"""

_MATRIX_PIVOT_COLUMNS = ", ".join(
    f"max({column}) FILTER (series = '{label}') AS {label}_{suffix}"
    for label in ("c1", "c2", "c3", "v1", "v2", "v3")
    for suffix, column in (("code", "ts_code"), ("px", "px"), ("adj", "px_adj"))
)

SERIES_MATRIX = f"""
WITH {PANEL_CTES} SELECT fut_code, trade_date, {_MATRIX_PIVOT_COLUMNS} FROM ({BOTH_SERIES}) GROUP BY ALL"""

ROLL_MARKERS = f"""
WITH {PANEL_CTES}
SELECT fut_code, series, trade_date, from_code, ts_code, from_px, px, px_adj,
       (count(*) OVER (PARTITION BY fut_code, series, spell))::INT AS rows_held
FROM (SELECT *, lag(ts_code) OVER {SERIES_WINDOW} AS from_code, lag(px) OVER {SERIES_WINDOW} AS from_px,
             sum(is_roll::INT) OVER {SERIES_WINDOW} AS spell
      FROM ({BOTH_SERIES}))
QUALIFY is_roll"""

DIFFERENCE_ADJUSTED_SERIES = f"""
WITH {PANEL_CTES},
gaps AS (
    SELECT l.fut_code, l.trade_date, l.ts_code, l.close AS px,
           CASE WHEN l.ts_code <> old_code THEN px - coalesce(p.close, old_px) ELSE 0 END AS gap
    FROM (SELECT *, lag(ts_code) OVER {PRODUCT_HISTORY_WINDOW} AS old_code, lag(close) OVER {PRODUCT_HISTORY_WINDOW} AS old_px
          FROM ({leaders("close IS NOT NULL")})) l
    LEFT JOIN panel p ON p.ts_code = old_code AND p.trade_date = l.trade_date)
SELECT *, coalesce(sum(gap) OVER (PARTITION BY fut_code ORDER BY trade_date
                   ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS shift,
       px + shift AS px_adj
FROM gaps"""

CALENDAR_SPREADS = f"""
WITH {CURVE_CTES}, legs AS (SELECT *, (row_number() OVER {EXPIRY_WINDOW})::INT AS leg FROM curve p)
SELECT n.fut_code, n.trade_date, n.leg, n.ts_code AS near_code, f.ts_code AS far_code,
       f.days - n.days AS days_between, f.close - n.close AS spread,
       ln(f.close / n.close) * 365 / days_between AS carry,
       CASE sign(spread) WHEN 1 THEN 'contango' WHEN -1 THEN 'backwardation' ELSE 'flat' END
           AS shape
FROM legs n JOIN legs f
    ON f.fut_code = n.fut_code AND f.trade_date = n.trade_date AND f.leg = n.leg + 1"""

CONSTANT_MATURITY_PRICES = f"""
WITH {CURVE_CTES}
SELECT t.*, n.ts_code AS near_code, f.ts_code AS far_code,
       CASE WHEN n.days = f.days THEN n.close
            ELSE n.close + (f.close - n.close) * ((tenor_days - n.days) / (f.days - n.days))
       END AS px
FROM (SELECT DISTINCT fut_code, trade_date, unnest([30, 90, 180]) AS tenor_days FROM curve) t
ASOF JOIN curve n
    ON n.fut_code = t.fut_code AND n.trade_date = t.trade_date AND tenor_days >= n.days
ASOF JOIN curve f
    ON f.fut_code = t.fut_code AND f.trade_date = t.trade_date AND tenor_days <= f.days"""

ACTIVE_SERIES_RISK = f"""
WITH {PANEL_CTES},
held AS (
    SELECT l.fut_code, l.trade_date, old_code AS ts_code, p.close / old_px - 1 AS day_return
    FROM (SELECT *, lag(ts_code) OVER {PRODUCT_HISTORY_WINDOW} AS old_code, lag(close) OVER {PRODUCT_HISTORY_WINDOW} AS old_px
          FROM ({leaders("close > 0")})) l
    LEFT JOIN panel p ON p.ts_code = old_code AND p.trade_date = l.trade_date AND p.close > 0
    WHERE old_code IS NOT NULL)
SELECT *, 1 - growth / greatest(1, max(growth) OVER {PRODUCT_HISTORY_WINDOW}) AS drawdown,
       stddev_samp(day_return) OVER (PARTITION BY fut_code ORDER BY trade_date ROWS 19 PRECEDING)
           AS vol_20
FROM (SELECT *, product(1 + coalesce(day_return, 0)) OVER {PRODUCT_HISTORY_WINDOW} AS growth FROM held)"""

ROLL_TIMING = f"""
WITH {PANEL_CTES},
leads AS (SELECT *, lag(ts_code) OVER {PRODUCT_HISTORY_WINDOW} AS old_code FROM v1)
SELECT ts_code, p.fut_code, count(f.fut_code) AS n_front, count(l.fut_code) AS n_leader,
       count(f.fut_code || l.fut_code) AS n_both,
       count(l.fut_code) FILTER (old_code IS DISTINCT FROM ts_code) AS n_spells,
       min(l.trade_date) AS first_lead, max(l.trade_date) AS last_lead,
       (p.delist_date - last_lead)::INT AS days_left
FROM panel p
LEFT JOIN fronts f USING (ts_code, trade_date) LEFT JOIN leads l USING (ts_code, trade_date)
GROUP BY ts_code, p.fut_code, p.delist_date HAVING n_front + n_leader > 0"""

FUTURES_DATA_AUDIT = f"""
WITH {LATEST_PRICES_CTE},
deliveries AS (
    SELECT ts_code, trade_date, count(*) AS n,
           count(DISTINCT (if(isnan(close), NULL, close), if(isnan(oi), NULL, oi))) AS n_variants
    FROM daily_prices GROUP BY ALL)
SELECT ts_code, fut_code,
       CASE WHEN count(c.ts_code) = 0 THEN 'unknown_contract'
            WHEN count(fut_code || list_date || delist_date) = 0 THEN 'incomplete_contract'
            WHEN count(n) = 0 THEN 'no_prices' ELSE 'ok' END AS status,
       coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_dates,
       count(n) FILTER (n_variants > 1) AS n_restated,
       count(n) FILTER (trade_date < list_date) AS n_before_listing,
       count(n) FILTER (trade_date > delist_date) AS n_after_expiry,
       count(n) FILTER (coalesce(close, 0) <= 0) AS n_bad_close,
       count(n) FILTER (oi IS NULL) AS n_no_oi
FROM latest_prices JOIN deliveries USING (ts_code, trade_date)
FULL JOIN (SELECT DISTINCT * FROM contracts) c USING (ts_code)
GROUP BY 1, 2"""

CONTRACT_PRICE_GAPS = f"""
WITH {PANEL_CTES},
pairs AS (
    SELECT *, lead(trade_date) OVER contract AS next_date, lead(close) OVER contract AS next_close
    FROM panel WHERE close IS NOT NULL
    WINDOW contract AS (PARTITION BY ts_code ORDER BY trade_date))
SELECT ts_code, min(d.trade_date) AS gap_start, max(d.trade_date) AS gap_end, p.fut_code,
       count(*)::INT AS n_missing, close AS close_before, next_close AS close_after
FROM pairs p JOIN (SELECT DISTINCT fut_code, trade_date FROM panel) d
    ON d.fut_code = p.fut_code AND d.trade_date > p.trade_date AND d.trade_date < next_date
GROUP BY ts_code, p.trade_date, p.fut_code, close, next_close"""

FUTURES_TREND_BACKTEST = f"""
WITH numbered AS (SELECT *, row_number() OVER {PRODUCT_HISTORY_WINDOW} AS n FROM ({ACTIVE_SERIES_RISK})),
trends AS (
    SELECT lookback, today.trade_date, coalesce(today.day_return, 0) AS gain,
           latest.growth / coalesce(earliest.growth, 1) - 1 AS trend
    FROM (SELECT *, unnest([20, 60, 120, 250]) AS lookback FROM numbered) today
    JOIN numbered latest ON latest.fut_code = today.fut_code AND latest.n = today.n - 1
    LEFT JOIN numbered earliest
        ON earliest.fut_code = today.fut_code AND earliest.n = today.n - 1 - lookback
    WHERE today.n > lookback),
days AS (
    SELECT lookback, trade_date, count(*) AS n_products, count(*) FILTER (trend > 1e-9) AS n_long,
           count(*) FILTER (trend < -1e-9) AS n_short,
           avg(if(abs(trend) > 1e-9, sign(trend), 0) * gain) AS portfolio_return
    FROM trends GROUP BY ALL)
SELECT *, greatest(0, max(cum_return) OVER (PARTITION BY lookback ORDER BY trade_date))
          - cum_return AS drawdown
FROM (SELECT *, sum(portfolio_return) OVER (PARTITION BY lookback ORDER BY trade_date) AS cum_return
      FROM days)"""
