"""Risk models for every futures product: curve factors and volatility clustering."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_samp,
    greatest,
    lag,
    lit,
    log,
    pandas_udf,
    posexplode,
    when,
)

from marketlens.functions.columns import varies
from marketlens.operators.futures.curve import TENORS
from marketlens.operators.futures.panel import PRODUCT_DAY_KEY
from marketlens.operators.skew import get_shuffle_partition_count

_GRID_STEP = 0.05
_REFINEMENTS = 2
_MAX_PERSISTENCE = 0.999
_FACTORS_SCHEMA = "ARRAY<STRUCT<variance: DOUBLE, share: DOUBLE, loads: ARRAY<DOUBLE>>>"


def curve_factors(
    maturity_prices: DataFrame,
    tenors: Sequence[int] = TENORS,
    min_observations: int = 20,
) -> DataFrame:
    """Compute the principal components of each product's daily constant-maturity log returns.

    Spark aggregates each product to a covariance matrix, so NumPy only decomposes that matrix.
    """
    tenor_cols = [str(tenor) for tenor in tenors]
    product_window = Window.partitionBy("fut_code").orderBy("trade_date")
    log_returns = (
        maturity_prices.groupBy(*PRODUCT_DAY_KEY)
        .agg(
            *(
                F.max(when(col("tenor_days") == t, col("px"))).alias(str(t))
                for t in tenors
            )
        )
        .dropna()
        .withColumns(
            {
                name: log(col(name) / lag(name).over(product_window))
                for name in tenor_cols
            }
        )
        .dropna()
    )
    covariances = log_returns.groupBy("fut_code").agg(
        count("*").alias("n_obs"),
        greatest(lit(False), *map(varies, tenor_cols)).alias("moves"),
        array(
            *(covar_samp(row, column) for row in tenor_cols for column in tenor_cols)
        ).alias("matrix"),
    )
    pca_udf = pandas_udf(_principal_components, _FACTORS_SCHEMA)
    return (
        covariances.where((col("n_obs") >= min_observations) & col("moves"))
        .select(
            "fut_code", "n_obs", posexplode(pca_udf("matrix")).alias("index", "factor")
        )
        .select(
            "fut_code",
            (col("index") + 1).alias("component"),
            "n_obs",
            "factor.variance",
            "factor.share",
            *(
                col("factor.loads")[i].alias(f"load_{name}")
                for i, name in enumerate(tenor_cols)
            ),
        )
    )


def _principal_components(matrices: pd.Series) -> pd.Series:
    n_tenors = math.isqrt(len(matrices.iat[0]))
    variances, eigenvectors = np.linalg.eigh(
        np.stack(matrices).reshape(-1, n_tenors, n_tenors)
    )
    variances, loadings = variances[:, ::-1].clip(min=0), eigenvectors.mT[:, ::-1]
    variance_ratios = variances / variances.sum(axis=1, keepdims=True)
    largest = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=2, keepdims=True), axis=2
    )
    return pd.Series(
        [dict(zip(("variance", "share", "loads"), factor)) for factor in zip(*product)]
        for product in zip(variances, variance_ratios, loadings * np.sign(largest))
    )


def fit_volatility_model(returns: DataFrame, min_observations: int = 40) -> DataFrame:
    """Fit a GARCH(1,1) model to each product's daily returns and forecast next-day volatility.

    The variance follows ``omega + alpha * return ** 2 + beta * variance``, starting from and
    reverting to the mean squared return. Products are fitted in parallel, with one row per date.
    """
    product_window = Window.partitionBy("fut_code")
    schema = (
        "fut_code STRING, n_obs BIGINT, omega DOUBLE, alpha DOUBLE, beta DOUBLE, "
        "loss DOUBLE, next_vol DOUBLE"
    )
    return (
        returns.dropna(subset="day_return")
        .repartition(get_shuffle_partition_count(returns), "fut_code")
        .withColumn("n_obs", count("*").over(product_window))
        .withColumn("moves", F.max(col("day_return") != 0).over(product_window))
        .where((col("n_obs") >= min_observations) & col("moves"))
        .select(*PRODUCT_DAY_KEY, "day_return")
        .groupBy("fut_code")
        .applyInPandas(_fit_garch, schema)
    )


def _fit_garch(history: pd.DataFrame) -> pd.DataFrame:
    """Fit GARCH(1,1) with a coarse-to-fine grid search over the stationary parameter region."""
    squared_returns = history.sort_values("trade_date")["day_return"].to_numpy() ** 2
    step = _GRID_STEP
    alphas = betas = np.arange(0, 1, step)
    for _ in range(1 + _REFINEMENTS):
        best = _grid_search(squared_returns, alphas, betas)
        step /= 5
        offsets = step * np.arange(-5, 6)
        alphas = best["alpha"] + offsets
        betas = best["beta"] + offsets
    return pd.DataFrame(
        [
            {
                "fut_code": history["fut_code"].iat[0],
                "n_obs": len(squared_returns),
                **best,
            }
        ]
    )


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> dict[str, float]:
    alpha, beta = np.meshgrid(alphas, betas)
    is_stationary = (alpha >= 0) & (beta >= 0) & (alpha + beta < _MAX_PERSISTENCE)
    alpha = alpha[is_stationary]
    beta = beta[is_stationary]
    omega = squared_returns.mean() * (1 - alpha - beta)
    variance, loss = np.full(len(alpha), squared_returns.mean()), np.zeros(len(alpha))
    for squared_return in squared_returns:
        loss += (np.log(variance) + squared_return / variance) / len(squared_returns)
        variance = omega + alpha * squared_return + beta * variance
    fits = {
        "omega": omega,
        "alpha": alpha,
        "beta": beta,
        "loss": loss,
        "next_vol": variance**0.5,
    }
    return {name: values[loss.argmin()] for name, values in fits.items()}
