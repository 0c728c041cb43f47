"""Least-squares regressions for all symbols or snapshots at once, using only aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    covar_pop,
    exp,
    expm1,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    signum,
    size,
    sqrt,
    try_divide,
    when,
)

from marketlens.functions.columns import varies
from marketlens.operators.ticks.selection import BUCKET_KEY

MIN_OBSERVATIONS = 10


def fit_linear_regressions(
    points: DataFrame, slope_col: str = "slope", intercept_col: str = "intercept"
) -> DataFrame:
    """Regress ``y`` on ``x`` for each symbol with enough observations and a non-constant ``x``."""
    return (
        points.groupBy("symbol")
        .agg(
            count("*").alias("n_obs"),
            regr_slope("y", "x").alias(slope_col),
            regr_intercept("y", "x").alias(intercept_col),
            when(varies("y"), regr_r2("y", "x")).alias("r_squared"),
            varies("x").alias("is_determined"),
        )
        .filter((col("n_obs") >= MIN_OBSERVATIONS) & col("is_determined"))
        .drop("is_determined")
    )


def price_impact(returns: DataFrame, imbalance: DataFrame) -> DataFrame:
    """Regress each symbol's return in basis points on the signed square root of net buy volume."""
    net_volume = coalesce("net_volume", lit(0))
    points = returns.join(imbalance, list(BUCKET_KEY), "left").withColumns(
        {
            "y": 10_000 * col("log_return"),
            "x": signum(net_volume) * sqrt(F.abs(net_volume)),
        }
    )
    return fit_linear_regressions(points)


def market_beta(returns: DataFrame) -> DataFrame:
    """Regress each symbol's return on the mean return of all other symbols in the same bucket.

    This leave-one-out mean subtracts the symbol's own return from the bucket total. Decimals keep
    the subtraction exact, so rounding errors do not make a flat market appear to move.
    """
    decimal_return = col("log_return").cast("decimal(26,22)")
    market = returns.groupBy("bucket_end").agg(
        F.sum(decimal_return).alias("total"), (count("*") - 1).alias("n_others")
    )
    points = returns.join(market.filter(col("n_others") > 0), "bucket_end").withColumns(
        {
            "y": col("log_return"),
            "x": (col("total") - decimal_return).cast("double") / col("n_others"),
        }
    )
    return fit_linear_regressions(points, "beta", "alpha")


def fit_yield_curves(
    curve: DataFrame, decay_years: float = 2.0, min_terms: int = 5
) -> DataFrame:
    """Fit the Nelson-Siegel level, slope and curvature to each snapshot's yields.

    With a fixed decay the model is linear in two loadings and is solved from their covariances.
    """

    def factor_loadings(years: Column) -> dict[str, Column]:
        scaled_term = years / decay_years
        slope_loading = -expm1(-scaled_term) / scaled_term
        return {"tilt": slope_loading, "hump": slope_loading - exp(-scaled_term)}

    def fitted_yield(tilt: Column, hump: Column) -> Column:
        return col("level") + col("slope") * tilt + col("curvature") * hump

    snapshot_window = Window.partitionBy("issuer", "version")
    tilt = col("tilt")
    hump = col("hump")
    observed = col("high_yield")

    def covariance(left: Column, right: Column) -> Column:
        return covar_pop(left, right).over(snapshot_window)

    def coefficient(regressor: Column, other: Column) -> Column:
        other_var = covariance(other, other)
        loading_cov = covariance(tilt, hump)
        return try_divide(
            covariance(regressor, observed) * other_var
            - covariance(other, observed) * loading_cov,
            covariance(regressor, regressor) * other_var - loading_cov * loading_cov,
        )

    partial_residual = observed - col("slope") * tilt - col("curvature") * hump
    factors = ("level", "slope", "curvature")
    return (
        curve.withColumn(
            "n_terms", size(collect_set("term_years").over(snapshot_window))
        )
        .filter(col("n_terms") >= min_terms)
        .withColumns(factor_loadings(col("term_years")))
        .withColumns(
            {"slope": coefficient(tilt, hump), "curvature": coefficient(hump, tilt)}
        )
        .withColumn("level", avg(partial_residual).over(snapshot_window))
        .groupBy("issuer", "version")
        .agg(
            count("*").cast("int").alias("n_points"),
            *(F.max(name).alias(name) for name in factors),
            sqrt(avg((observed - fitted_yield(tilt, hump)) ** 2)).alias("rmse"),
        )
        .withColumn("yield_10y", fitted_yield(**factor_loadings(lit(10.0))))
    )
