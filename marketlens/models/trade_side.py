"""Classify a trade's initiating side with a model trained on audited trades.

The features are the outputs of simple classification rules and, because order flow is persistent,
the sides of the neighbouring trades. Each feature's weight depends on the price's zone relative to
the spread. All features are discrete, so the training set aggregates to a few thousand weighted
rows regardless of how many trades were audited.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    exp,
    lit,
    signum,
    when,
)

from marketlens.functions.temporal import micros_between
from marketlens.operators.ordered import latest, with_preceding_aggregates
from marketlens.operators.skew import find_hot_groups
from marketlens.operators.ticks.direction import (
    compute_direction_benchmarks,
    classify_side,
)
from marketlens.operators.ticks.selection import SESSION_KEY
from marketlens.sources.workspace import cached, materialize

SIDE_FEATURES = ("quote_side", "bucket_side", "tick_side", "prev_side", "next_side")

# Maximum distance from the mid for each price zone, in half spreads.
PRICE_ZONE_BOUNDS = {
    "middle": 0.125,
    "inside": 0.875,
    "at_quote": 1.125,
    "outside": 4.0,
    "far": math.inf,
}


def side_features(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the price zone (``place``) and ``SIDE_FEATURES`` of each distinct timestamped trade.

    Each feature is 1 for buy, -1 for sell or 0 for no signal.
    """
    price, zone = col("price"), col("place")
    mid_offset = price - col("carried_mid")
    half_spread = (col("carried_ask") - col("carried_bid")) / 2
    zone_cases = (
        when(F.abs(mid_offset) <= half_spread * limit, name)
        for name, limit in PRICE_ZONE_BOUNDS.items()
    )
    base_features = materialize(
        compute_direction_benchmarks(trades, quotes)
        .withColumn("place", coalesce(*zone_cases, lit("far")))
        .select(
            *SESSION_KEY,
            "time",
            "seq",
            zone,
            classify_side("bucket_mid").alias("mid_rule"),
            when(zone != "middle", signum(mid_offset)).alias("quote_side"),
            signum(price - col("bucket_mid")).alias("bucket_side"),
            signum(price - col("tick")).alias("tick_side"),
            micros_between("time", col("session_date").cast("timestamp_ntz")).alias(
                "time_back"
            ),
            bitwise_not("seq").alias("seq_back"),
        )
    )
    neighbour_side = latest("quote_side")
    hot_sizes = find_hot_groups(base_features, SESSION_KEY)
    with_prev = with_preceding_aggregates(
        base_features, SESSION_KEY, {"prev_side": neighbour_side}, hot_sizes=hot_sizes
    ).drop("copies")
    reverse_order = ("time_back", "seq_back")
    features = with_preceding_aggregates(
        with_prev,
        SESSION_KEY,
        {"next_side": neighbour_side},
        reverse_order,
        hot_sizes=hot_sizes,
    )
    return features.fillna(0.0, list(SIDE_FEATURES)).select(
        "seq", *SESSION_KEY, "mid_rule", zone, *SIDE_FEATURES
    )


def fit_side_model(labelled: DataFrame) -> dict[str, float]:
    """Fit logistic regression weights per price zone and feature on trades with a ``side`` label.

    All weights are 0 if there are no labelled trades.
    """
    terms = _build_interaction_terms()
    is_buy = (col("side") == "buy").cast("double").alias("label")
    counts = labelled.groupBy("place", *SIDE_FEATURES, is_buy).count()
    # Sort the small aggregate in a single partition so the fitted weights are deterministic.
    with cached(
        counts.repartition(1).sortWithinPartitions(*counts.columns)
    ) as training_data:
        if training_data.isEmpty():
            return dict.fromkeys(terms, 0.0)
        assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
        estimator = LogisticRegression(
            weightCol="count",
            family="binomial",
            fitIntercept=False,
            regParam=2e-3,
            tol=1e-4,
        )
        model = estimator.fit(assembler.transform(training_data.withColumns(terms)))
    return dict(zip(terms, map(float, model.coefficients.toArray())))


def predict_sides(features: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``buy_probability`` and the predicted ``side``."""
    log_odds = sum(
        weights[name] * term for name, term in _build_interaction_terms().items()
    )
    return features.withColumn("buy_probability", 1 / (1 + exp(-log_odds))).withColumn(
        "side", when(col("buy_probability") >= 0.5, "buy").otherwise("sell")
    )


def predict_latest_session(
    trades: DataFrame, quotes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Predict the sides of the latest date's trades from the audited sides of earlier dates."""
    (last_date,) = trades.agg(F.max("time").cast("date")).first()
    features = materialize(side_features(trades, quotes))
    weights = fit_side_model(
        features.filter(col("session_date") < last_date).join(labels, "seq")
    )
    return predict_sides(features.filter(col("session_date") == last_date), weights)


def compute_side_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row of model and mid rule accuracy on audited trades, scoring unknowns as 0.5."""
    true_side = col("truth")
    rule_side = col("mid_rule")
    rule_score = when(rule_side == "unknown", 0.5).otherwise(
        (rule_side == true_side).cast("double")
    )
    return predictions.join(labels.withColumnRenamed("side", "truth"), "seq").agg(
        count("*").alias("n_labelled"),
        avg((col("side") == true_side).cast("double")).alias("model_accuracy"),
        avg(rule_score).alias("mid_rule_accuracy"),
    )


def _build_interaction_terms() -> dict[str, Column]:
    return {
        f"{zone}_{feature}": when(col("place") == zone, col(feature)).otherwise(0.0)
        for zone in PRICE_ZONE_BOUNDS
        for feature in SIDE_FEATURES
    }
