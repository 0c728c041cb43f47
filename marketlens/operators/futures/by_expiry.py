"""Contract selection by nearest expiry, and outlier filtering on front-contract days to expiry."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    lit,
    month,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from marketlens.functions.columns import integer_divide
from marketlens.functions.temporal import days_to_expiry, month_offset
from marketlens.operators.futures.panel import (
    PRODUCT_DAY_KEY,
    SELECTED_CONTRACT_COLUMNS,
)

# Keep dates whose time to expiry is within this many standard deviations of the mean.
MAX_ZSCORE = 1.5


def _select_earliest_expiring(panel: DataFrame, *group_columns: str) -> DataFrame:
    earliest = F.min(struct("delist_date", "ts_code", "close", "oi"))
    selected = panel.groupBy(*PRODUCT_DAY_KEY, *group_columns).agg(
        earliest.alias("pick")
    )
    return selected.select(
        *PRODUCT_DAY_KEY,
        *(f"pick.{name}" for name in SELECTED_CONTRACT_COLUMNS),
        *group_columns,
    )


def select_front_contract(panel: DataFrame) -> DataFrame:
    """Select each day's earliest-expiring contract and add its days to expiry as ``gap_days``."""
    return _select_earliest_expiring(panel).withColumn("gap_days", days_to_expiry())


def with_front_month(panel: DataFrame) -> DataFrame:
    """Add the ``front_month`` and ``gap_days`` of that day's front contract to every row."""
    front_expiry = F.min("delist_date").over(Window.partitionBy(*PRODUCT_DAY_KEY))
    return panel.withColumns(
        {"front_month": month(front_expiry), "gap_days": days_to_expiry(front_expiry)}
    )


def label_calendar_series(panel: DataFrame, n: int = 3) -> DataFrame:
    """Label the front contract ``c1`` and those expiring 1 to ``n - 1`` months later ``c2``, etc.

    Month offsets are computed modulo 12, and ties for a label are broken by earliest expiry. A
    label is omitted on days when its month has no contract.
    """
    offset = month_offset("delist_date", "front_month")
    candidates = (
        with_front_month(panel)
        .filter(offset < n)
        .withColumn("series", concat(lit("c"), offset + 1))
    )
    return _select_earliest_expiring(candidates, "gap_days", "series")


def compute_gap_stats(front_contracts: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of ``gap_days`` per product."""
    return front_contracts.groupBy("fut_code").agg(
        avg("gap_days").alias("gap_mean"), stddev_samp("gap_days").alias("gap_sd")
    )


def score_gaps(
    df: DataFrame, max_zscore: float = MAX_ZSCORE, window: WindowSpec | None = None
) -> DataFrame:
    """Add ``n_dates``, ``gap_mean``, ``gap_sd``, ``zscore`` and ``kept``, computed over ``window``.

    Accepts front contracts or labelled series; for the latter, only ``c1`` contributes to the
    statistics. The window defaults to the product's full history. The sums are integers and
    ``kept`` avoids a square root, so a date exactly at ``max_zscore`` is kept regardless of row
    order.
    """
    window = window or Window.partitionBy("fut_code")
    gap = col("gap_days").cast("bigint")
    front_gap = when(col("series") == "c1", gap) if "series" in df.columns else gap
    with_sums = df.withColumns(
        {
            "n_dates": count(front_gap).over(window),
            "_sum": F.sum(front_gap).over(window),
            "_squares": F.sum(front_gap * front_gap).over(window),
        }
    )

    n = col("n_dates")
    total = col("_sum")
    scaled_ssd = col("_scatter")
    # _scatter is n times the sum of squared deviations (SSD). Centre on the integer part of the
    # mean to keep intermediate values small.
    integer_mean = integer_divide(total, n)
    remainder = total % n
    centred_squares = col("_squares") - integer_mean * (total + remainder)
    scaled_deviation = F.abs(n * gap - total).cast("double")
    stddev = sqrt(try_divide(scaled_ssd, n * (n - 1)))
    return (
        with_sums.withColumn(
            "_scatter", n * centred_squares.cast("double") - remainder * remainder
        )
        .withColumns(
            {
                "gap_mean": total / n,
                "gap_sd": stddev,
                "zscore": try_divide(scaled_deviation / n, stddev),
                "kept": (scaled_ssd > 0)
                & (
                    scaled_deviation * scaled_deviation * (n - 1)
                    <= max_zscore * max_zscore * n * scaled_ssd
                ),
            }
        )
        .drop("_sum", "_squares", "_scatter")
    )


def drop_gap_outliers(
    df: DataFrame, max_zscore: float | None = MAX_ZSCORE
) -> DataFrame:
    """Drop dates on which the front contract's time to expiry is an outlier in either direction.

    A product with constant ``gap_days`` is dropped entirely. ``max_zscore=None`` disables the
    filter.
    """
    return (
        df
        if max_zscore is None
        else score_gaps(df, max_zscore).filter("kept").select(*df.columns)
    )


def filter_to_front_dates(panel: DataFrame, front_contracts: DataFrame) -> DataFrame:
    """Filter the panel to the product and date pairs present in ``front_contracts``."""
    return panel.join(front_contracts, list(PRODUCT_DAY_KEY), "left_semi")


def flag_point_in_time_outliers(
    front_contracts: DataFrame, max_zscore: float = MAX_ZSCORE, min_dates: int = 20
) -> DataFrame:
    """Compare point-in-time (``kept_then``) and full-history (``kept_now``) outlier filtering."""
    expanding_window = Window.partitionBy("fut_code").orderBy("trade_date")
    full_history_scores = score_gaps(front_contracts, max_zscore).withColumnRenamed(
        "kept", "kept_now"
    )
    zscore = when(col("n_dates") >= min_dates, col("zscore"))
    return score_gaps(full_history_scores, max_zscore, expanding_window).select(
        *PRODUCT_DAY_KEY,
        "ts_code",
        "gap_days",
        zscore.alias("zscore"),
        when(zscore.isNotNull(), col("kept")).alias("kept_then"),
        "kept_now",
    )
