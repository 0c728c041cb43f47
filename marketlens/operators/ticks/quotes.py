"""Quote-only metrics: time-weighted prices, spreads and price levels."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    struct,
    when,
    xxhash64,
)

from marketlens.functions.columns import mid_price, sum_or_zero
from marketlens.functions.temporal import BAR_WIDTH, micros_between
from marketlens.operators.frames import replace_nan_with_null
from marketlens.operators.ordered import latest, with_preceding_aggregates
from marketlens.operators.ticks.bars import forward_fill_gaps
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    SESSION_KEY,
    sound_quotes,
    time_bucket,
    filter_timestamped,
)

SPREAD_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_time_weighted_quotes(
    quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute the time-weighted mid price and spread of the valid quotes in each bucket.

    A quote stays in effect until the next one, across bucket boundaries and empty buckets. A
    session's last quote stays in effect until the end of its bucket.
    """
    metrics = {"mid": mid_price(), "spread": col("ask_price") - col("bid_price")}
    quote_metrics = (
        sound_quotes(quotes)
        .withColumns(metrics)
        .select(*SESSION_KEY, "time", "seq", *metrics)
    )
    preceding_aggs = {f"prev_{name}": latest(name) for name in ("time", *metrics)}

    # Each quote closes the previous quote's interval; a bucket's last quote covers the remainder.
    bucket_start = col("bucket_end") - lit(width)
    duration_micros = micros_between(greatest("prev_time", bucket_start), "time")
    buckets = (
        time_bucket(
            with_preceding_aggregates(quote_metrics, SESSION_KEY, preceding_aggs), width
        )
        .withColumn("micros", when(col("prev_time").isNotNull(), duration_micros))
        .groupBy(*SESSION_KEY, "bucket_end")
        .agg(
            sum_or_zero("micros").alias("micros"),
            *(
                sum_or_zero(col("micros") * col(f"prev_{name}")).alias(name)
                for name in metrics
            ),
            F.max(struct("time", "seq", *metrics)).alias("last"),
        )
    )

    has_quotes = (~col("is_gap")).cast("int")
    remaining_micros = col("rest")
    covered_micros = col("covered_micros")
    means = (
        (
            (has_quotes * col(name) + remaining_micros * col(f"last.{name}"))
            / covered_micros
        ).alias(f"mean_{name}")
        for name in metrics
    )
    return (
        forward_fill_gaps(buckets, width)
        .withColumn(
            "rest", micros_between(greatest("last.time", bucket_start), "bucket_end")
        )
        .withColumn("covered_micros", has_quotes * col("micros") + remaining_micros)
        .select(*BUCKET_KEY, covered_micros, *means)
    )


def estimate_spread_quantiles(quotes: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each session's quoted spread quantiles in basis points, by symbol and market-wide.

    Mergeable summaries keep the relative rank error within about ``1 / accuracy``.
    """
    bid, ask = col("bid_price"), col("ask_price")
    estimates = percentile_approx("spread", list(SPREAD_QUANTILES.values()), accuracy)
    return (
        sound_quotes(quotes)
        .select(*SESSION_KEY, (20_000 * (ask - bid) / (ask + bid)).alias("spread"))
        .groupingSets([list(SESSION_KEY), ["session_date"]], *SESSION_KEY)
        .agg(count("*").alias("n_quotes"), estimates.alias("estimates"))
        .select(
            when(col("symbol").isNull(), "market").otherwise("symbol").alias("scope"),
            coalesce("symbol", lit("")).alias("symbol"),
            "session_date",
            "n_quotes",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(SPREAD_QUANTILES)
            ),
        )
    )


def estimate_price_level_counts(quotes: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate the number of distinct quoted prices, per session and cumulatively.

    Each session is reduced to a HyperLogLog sketch of ``2 ** precision`` registers. The cumulative
    count comes from the union of the sketches, so prices are not retained across sessions.
    """
    levels = (
        filter_timestamped(quotes)
        .select(*SESSION_KEY, explode(array("bid_price", "ask_price")).alias("price"))
        .filter(col("price") > 0)
        .distinct()
    )
    sketches = levels.groupBy(*SESSION_KEY).agg(
        hll_sketch_agg(xxhash64("price"), precision).alias("sketch")
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("session_date")
    return sketches.select(
        *SESSION_KEY,
        hll_sketch_estimate("sketch").alias("day_levels"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "cum_levels"
        ),
    )


def find_heavy_hitter_prices(
    quotes: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find prices with at least ``1 / share_denominator`` of a symbol's displayed size on a side.

    Quoted prices have low cardinality, so partial aggregation before the shuffle is effective and
    no sketch is needed: ``est_size`` is exact.
    """
    bid = (lit("bid"), col("bid_price"), col("bid_size"))
    ask = (lit("ask"), col("ask_price"), col("ask_size"))
    levels = (
        replace_nan_with_null(quotes)
        .select("symbol", stack(lit(2), *bid, *ask).alias("side", "price", "size"))
        .filter((col("price") > 0) & (col("size") > 0) & col("symbol").isNotNull())
        .filter(col("side").isNotNull())
        .groupBy("symbol", "side", "price")
        .agg(F.sum("size").alias("est_size"))
    )
    totals = levels.groupBy("symbol", "side").agg(F.sum("est_size").alias("total_size"))
    is_heavy_hitter = col("est_size").cast("decimal(20,0)") * share_denominator >= col(
        "total_size"
    )
    return levels.join(totals, ["symbol", "side"]).filter(is_heavy_hitter)
