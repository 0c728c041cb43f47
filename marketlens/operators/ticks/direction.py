"""Classification of trades as buyer-initiated or seller-initiated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from marketlens.functions.columns import ColumnOrName, as_column, mid_price
from marketlens.functions.temporal import BAR_WIDTH, MICROSECOND
from marketlens.operators.ordered import as_of_join, latest, with_preceding_aggregates
from marketlens.operators.skew import HotGroupSizes, find_hot_groups
from marketlens.operators.ticks.selection import (
    BUCKET_KEY,
    SESSION_KEY,
    time_bucket,
    filter_timestamped,
)

TIES = ("quote_first", "trade_first")
RULES = ("bucket_mid", "carried_mid", "tick")


def classify_side(benchmark: ColumnOrName) -> Column:
    """Return ``buy`` at or above the benchmark, ``sell`` below, ``unknown`` if either is null."""
    price = col("price")
    benchmark = as_column(benchmark)
    return (
        when(price >= benchmark, "buy")
        .when(price < benchmark, "sell")
        .otherwise("unknown")
    )


def with_prevailing_quote(
    trades: DataFrame,
    quotes: DataFrame,
    width: timedelta = BAR_WIDTH,
    tie: str = "quote_first",
    carry_quotes: bool = False,
) -> DataFrame:
    """Add the prevailing bid, ask and mid price to each distinct timestamped trade.

    The bid and ask are looked up independently within the trade's bucket, or within its session if
    ``carry_quotes`` is set. ``tie="trade_first"`` excludes quotes with the same timestamp as the
    trade. ``copies`` counts the trade's occurrences in the input.
    """
    if tie not in TIES:
        raise ValueError(f"tie must be one of {TIES}, got {tie!r}")
    matched_df = as_of_join(
        time_bucket(filter_timestamped(trades), width),
        time_bucket(filter_timestamped(quotes), width),
        SESSION_KEY if carry_quotes else BUCKET_KEY,
        ["bid_price", "ask_price"],
        inclusive=tie == "quote_first",
    )
    return matched_df.withColumn("last_mid_price", mid_price()).withColumnsRenamed(
        {"bid_price": "last_bid_price", "ask_price": "last_ask_price"}
    )


def with_trade_direction(trades_with_quotes: DataFrame) -> DataFrame:
    """Add ``direction`` to the result of :func:`with_prevailing_quote`."""
    return trades_with_quotes.withColumn("direction", classify_side("last_mid_price"))


def filter_classified_trades(trades_with_direction: DataFrame) -> DataFrame:
    """Keep the trades whose direction is known."""
    return trades_with_direction.filter(col("direction") != "unknown")


def compute_tick_benchmark(
    trades: DataFrame, hot_sizes: HotGroupSizes | None = None
) -> DataFrame:
    """Compute the tick rule benchmark for each distinct trade with a non-null price.

    ``tick`` is the most recent earlier price in the session that differs from the trade's price.
    """
    priced_trades = filter_timestamped(trades).filter(col("price").isNotNull())
    hot_sizes = (
        find_hot_groups(priced_trades, SESSION_KEY) if hot_sizes is None else hot_sizes
    )
    previous_price_agg = {"before": latest("price")}
    lagged_df = with_preceding_aggregates(
        priced_trades.drop("volume"),
        SESSION_KEY,
        previous_price_agg,
        distinct=True,
        hot_sizes=hot_sizes,
    )
    price_before_change = when(col("before") != col("price"), col("before"))
    last_change_agg = {"earlier": latest(price_before_change)}
    filled_df = with_preceding_aggregates(
        lagged_df.drop("copies"), SESSION_KEY, last_change_agg, hot_sizes=hot_sizes
    )
    return filled_df.select(
        "symbol", "seq", coalesce(price_before_change, "earlier").alias("tick")
    )


def compute_direction_benchmarks(
    trades: DataFrame, quotes: DataFrame, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Compute the benchmark price of every rule in ``RULES`` for each distinct timestamped trade.

    ``bucket_mid`` matches the defaults of :func:`with_prevailing_quote`. ``carried_mid`` uses the
    session's last bid and ask strictly before the trade, also returned as ``carried_bid`` and
    ``carried_ask``. A single as-of join computes both by probing at the trade's timestamp and one
    microsecond earlier.
    """
    bid = col("bid_price")
    ask = col("ask_price")
    is_strict = col("strict")
    timestamped_quotes = filter_timestamped(quotes).withColumns(
        {
            "bid_time": when(bid.isNotNull(), col("time")),
            "ask_time": when(ask.isNotNull(), col("time")),
        }
    )
    probes = (
        time_bucket(filter_timestamped(trades), width)
        .withColumn("strict", explode(lit([False, True])))
        .withColumn("time", col("time") - lit(MICROSECOND) * is_strict.cast("int"))
    )
    hot_sizes = find_hot_groups(
        probes.select(*SESSION_KEY).union(timestamped_quotes.select(*SESSION_KEY)),
        SESSION_KEY,
    )
    value_columns = ["bid_price", "ask_price", "bid_time", "ask_time"]
    matched_df = as_of_join(
        probes, timestamped_quotes, SESSION_KEY, value_columns, hot_sizes=hot_sizes
    )
    in_bucket = least("bid_time", "ask_time") >= col("bucket_end") - lit(width)
    return (
        matched_df.groupBy(*SESSION_KEY, "seq", "price", "volume")
        .agg(
            F.max("time").alias("time"),
            F.max(when(~is_strict & in_bucket, mid_price())).alias("bucket_mid"),
            F.max(when(is_strict, bid)).alias("carried_bid"),
            F.max(when(is_strict, ask)).alias("carried_ask"),
        )
        .withColumn("carried_mid", mid_price("carried_bid", "carried_ask"))
        .join(compute_tick_benchmark(trades, hot_sizes), ["symbol", "seq"], "left")
    )


def compute_rule_accuracy(
    trades: DataFrame, quotes: DataFrame, audited_sides: DataFrame
) -> DataFrame:
    """Count how often each direction rule agrees with the audited side, per symbol."""
    predictions = (
        struct(lit(rule).alias("rule"), classify_side(rule).alias("call"))
        for rule in RULES
    )
    predicted, actual = col("call"), col("side")
    return (
        compute_direction_benchmarks(trades, quotes)
        .join(audited_sides, "seq")
        .select("symbol", "side", inline(array(*predictions)))
        .groupBy("rule", "symbol")
        .agg(
            count("*").alias("n_labelled"),
            count_if(predicted == actual).alias("n_correct"),
            count_if((predicted != actual) & (predicted != "unknown")).alias("n_wrong"),
            count_if(predicted == "unknown").alias("n_unknown"),
        )
    )
