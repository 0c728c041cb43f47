"""Brute-force DuckDB SQL versions of the models that have an exact solution."""

from marketlens.plans.ticks_sql import RETURN_CTES, TRADE_IMBALANCE


def _lines(slope_alias: str, intercept_alias: str) -> str:
    return f"""
SELECT symbol, count(*) AS n_obs, regr_slope(y, x) AS {slope_alias}, regr_intercept(y, x) AS {intercept_alias},
       CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM points GROUP BY symbol HAVING n_obs >= 10 AND min(x) < max(x)"""


PRICE_IMPACT_FIT = f"""
WITH {RETURN_CTES},
points AS (
    SELECT symbol, 10000 * log_return AS y,
           coalesce(sign(net_volume) * sqrt(abs(net_volume)), 0) AS x
    FROM mid_returns LEFT JOIN ({TRADE_IMBALANCE}) USING (symbol, bucket_end))
{_lines("slope", "intercept")}"""

MARKET_BETA_FIT = f"""
WITH {RETURN_CTES},
points AS (
    SELECT own.symbol, bucket_end, own.log_return AS y, avg(other.log_return) AS x
    FROM mid_returns own JOIN mid_returns other USING (bucket_end)
    WHERE own.symbol <> other.symbol GROUP BY ALL)
{_lines("beta", "alpha")}"""

ALL_CORRELATED_PAIRS = f"""
WITH {RETURN_CTES},
vectors AS (
    SELECT *, sum(log_return ** 2) OVER (PARTITION BY symbol) AS squares FROM mid_returns
    QUALIFY count(*) OVER (PARTITION BY symbol) >= 30 AND squares > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_shared,
       sum(a.log_return * b.log_return) / sqrt(max(a.squares * b.squares)) AS correlation
FROM vectors a JOIN vectors b USING (bucket_end) WHERE a.symbol < b.symbol
GROUP BY ALL HAVING correlation >= 0.7"""
