"""Unsupervised models: liquidity clustering of sessions and anomaly detection on buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    cume_dist,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from marketlens.functions.columns import varies
from marketlens.models.clusters import assign_clusters
from marketlens.operators.ticks.selection import BUCKET_KEY, SESSION_KEY, sound_quotes
from marketlens.sources.workspace import cached, materialize

PROFILE_FEATURES = ("log_spread", "log_depth", "log_quotes")

# The central 95 percent of a normal distribution spans this many standard deviations.
_CENTRAL_QUANTILES = (0.025, 0.5, 0.975)
_CENTRAL_RANGE_STDDEVS = 3.92


def liquidity_profiles(quotes: DataFrame) -> DataFrame:
    """Return logs of each session's mean relative spread, mean displayed depth and quote count."""
    bid, ask = col("bid_price"), col("ask_price")
    bid_size = col("bid_size")
    ask_size = col("ask_size")
    return (
        sound_quotes(quotes)
        .filter((bid < ask) & (bid_size > 0) & (ask_size > 0))
        .select(
            *SESSION_KEY,
            "seq",
            (2 * (ask - bid) / (ask + bid)).alias("spread"),
            (bid_size.cast("double") + ask_size).alias("depth"),
        )
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            log(avg("spread")).alias("log_spread"),
            log(avg("depth")).alias("log_depth"),
            log(count("*")).alias("log_quotes"),
        )
    )


def liquidity_clusters(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster`` using k-means on the standardised profiles, numbered by ascending spread."""
    profiles = materialize(profiles)
    moments = profiles.agg(
        *(
            struct(avg(name), stddev_pop(name), varies(name))
            for name in PROFILE_FEATURES
        )
    ).first()
    if not any(has_variance for _, _, has_variance in moments):
        return profiles.withColumn("cluster", lit(1))

    z_scores = {
        f"z_{name}": (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(PROFILE_FEATURES, moments)
    }
    with cached(profiles.withColumns(z_scores)) as points:
        cluster = assign_clusters(points, list(z_scores), k)
    return points.select(*profiles.columns, cluster.alias("cluster"))


def _normalised_difference(left: str, right: str) -> Column:
    return try_divide(col(left) - col(right), F.abs(left) + F.abs(right))


def _bucket_features() -> dict[str, Column]:
    return {
        "traded_volume": asinh("volume"),
        "trade_count": log1p("n_trd"),
        "quote_count": log1p("n_quo"),
        "price_range": _normalised_difference("high", "low"),
        "price_move": _normalised_difference("close", "open"),
        "closing_spread": _normalised_difference("ask_price", "bid_price"),
        "price_levels": log1p("n_prices"),
        "book_imbalance": _normalised_difference("add_bid_size", "add_ask_size"),
        "flow_imbalance": _normalised_difference("take_buy_size", "take_sell_size"),
    }


def anomaly_scores(bars: DataFrame, flow_totals: DataFrame) -> DataFrame:
    """Score each bucket by how far its bar and liquidity flow deviate from the symbol's baseline.

    Each feature is centred on its median and scaled using its central 95 percent range, both of
    which are robust to rare outliers. ``score`` is the root mean square of these z-scores, about 1
    for a typical bucket, and ``percentile`` is its rank within the symbol. ``top_feature`` and
    ``top_deviation`` report the feature with the largest absolute z-score.
    """
    symbol_window = Window.partitionBy("symbol")
    features = _bucket_features()

    def robust_z_score(name: str) -> Column:
        low, median, high = (col(f"{name}_usual")[index] for index in range(3))
        # A near-constant feature has a zero central range, so fall back to the standard deviation.
        scale = coalesce(
            when(low < high, (high - low) / _CENTRAL_RANGE_STDDEVS), f"{name}_sd"
        )
        return coalesce(try_divide(col(name) - median, scale), lit(0.0))

    baseline_stats = {}
    for name in features:
        baseline_stats[f"{name}_usual"] = percentile_approx(
            name, _CENTRAL_QUANTILES
        ).over(symbol_window)
        baseline_stats[f"{name}_sd"] = stddev_pop(name).over(symbol_window)
    deviation_structs = (
        struct(
            F.abs(name).alias("size"), lit(name).alias("name"), col(name).alias("value")
        )
        for name in features
    )
    return (
        bars.join(flow_totals, list(BUCKET_KEY), "left")
        .withColumns(features)
        .withColumns(baseline_stats)
        .withColumns({name: robust_z_score(name) for name in features})
        .withColumn(
            "score", sqrt(sum(col(name) ** 2 for name in features) / len(features))
        )
        .withColumn("top", greatest(*deviation_structs))
        .select(
            *BUCKET_KEY,
            "score",
            cume_dist().over(symbol_window.orderBy("score")).alias("percentile"),
            col("top.name").alias("top_feature"),
            col("top.value").alias("top_deviation"),
        )
    )
