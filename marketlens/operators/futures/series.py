"""Continuous futures series and the analytical tables derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from marketlens.operators.futures.adjustment import (
    SERIES_KEY,
    series_window,
    back_adjust,
    forward_fill,
)
from marketlens.operators.futures.by_activity import rank_by_open_interest
from marketlens.operators.futures.by_expiry import (
    MAX_ZSCORE,
    drop_gap_outliers,
    label_calendar_series,
)
from marketlens.operators.futures.panel import (
    PRODUCT_DAY_KEY,
    filter_dated_contracts,
    filter_product,
)
from marketlens.operators.skew import get_shuffle_partition_count


def nearest_expiry_series(
    panel: DataFrame,
    n: int = 3,
    code: str | None = None,
    z: float | None = MAX_ZSCORE,
    method: str = "last_return",
) -> DataFrame:
    """Build series ``c1`` to ``cn`` by expiry for one or all products, dropping outlier dates."""
    labelled_df = label_calendar_series(
        filter_dated_contracts(filter_product(panel, code)), n
    )
    filtered_df = drop_gap_outliers(_repartition_by_product(labelled_df), z)
    return back_adjust(forward_fill(filtered_df, build_series_labels(n, "c")), method)


def most_active_series(
    panel: DataFrame,
    n: int = 3,
    code: str | None = None,
    floor: str = "same_day",
    method: str = "last_return",
) -> DataFrame:
    """Build series ``v1`` to ``vn`` by open interest for one or all products."""
    labelled_df = rank_by_open_interest(
        filter_dated_contracts(filter_product(panel, code)), n, floor
    )
    return back_adjust(
        forward_fill(_repartition_by_product(labelled_df), build_series_labels(n, "v")),
        method,
    )


def _repartition_by_product(labelled_df: DataFrame) -> DataFrame:
    """Repartition by product so that all downstream steps share one shuffle.

    With at most ``n`` rows per product and date, the data is small but expensive to process. The
    partition count is set explicitly to stop adaptive query execution from coalescing partitions.
    """
    return labelled_df.repartition(get_shuffle_partition_count(labelled_df), "fut_code")


def continuous_series(panel: DataFrame, n: int = 3) -> DataFrame:
    """Build the nearest-expiry and most-active series for every product."""
    return nearest_expiry_series(panel, n).unionByName(most_active_series(panel, n))


def build_series_labels(n: int = 3, kinds: str = "cv") -> list[str]:
    """Return ``n`` labels per series kind: nearest expiry (``c``) or open interest (``v``)."""
    if n < 1:
        raise ValueError(f"there must be at least one series, got {n}")
    return [f"{kind}{rank}" for kind in kinds for rank in range(1, n + 1)]


def pivot_series(
    series: DataFrame, value_columns: Mapping[str, str], labels: Sequence[str]
) -> DataFrame:
    """Pivot to one row per product and date, with a column per label and value.

    ``value_columns`` maps suffixes to input columns. Output columns are named
    ``<label>_<suffix>``, or just ``<label>`` if there is only one value column.
    """
    aggregates = (
        first(column).alias(suffix) for suffix, column in value_columns.items()
    )
    return (
        series.groupBy(*PRODUCT_DAY_KEY).pivot("series", list(labels)).agg(*aggregates)
    )


def find_roll_events(series: DataFrame) -> DataFrame:
    """Return each roll with the old and new contracts and prices and the holding period in rows."""
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_roll_row = coalesce(lead("row_no").over(series_window()), col("n_rows") + 1)
    return (
        series.withColumns(
            {
                "from_code": lag("ts_code").over(series_window()),
                "from_px": lag("px").over(series_window()),
                "row_no": row_number().over(series_window()),
                "n_rows": count("*").over(unbounded_window),
            }
        )
        .filter("is_roll")
        .withColumn("rows_held", (next_roll_row - col("row_no")).cast("int"))
        .select(
            *SERIES_KEY, "from_code", "ts_code", "from_px", "px", "px_adj", "rows_held"
        )
    )


def diff_series(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots of a series, marking each row ``added``, ``removed`` or ``kept``."""
    previous_snapshot = before.select(
        *SERIES_KEY,
        lit(True).alias("was_there"),
        col("ts_code").alias("ts_code_before"),
        col("px_adj").alias("px_adj_before"),
    )
    change_type = (
        when(col("was_there").isNull(), "added")
        .when(col("is_there").isNull(), "removed")
        .otherwise("kept")
    )
    return previous_snapshot.join(
        after.withColumn("is_there", lit(True)), list(SERIES_KEY), "full"
    ).select(
        *SERIES_KEY,
        change_type.alias("change"),
        "ts_code_before",
        "ts_code",
        "px_adj_before",
        "px_adj",
    )
