"""Contract selection by open interest. Ties are broken by earliest expiry, then lowest code."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    exists,
    get,
    inline,
    lag,
    last,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from marketlens.operators.futures.panel import (
    PRODUCT_DAY_KEY,
    SELECTED_CONTRACT_COLUMNS,
    PRICE_KEY,
)
from marketlens.operators.skew import get_shuffle_partition_count

EXPIRY_FLOOR_MODES = ("same_day", "row_order")


def _drop_null_open_interest(panel: DataFrame) -> DataFrame:
    return panel.filter(col("oi").isNotNull())


def _candidate_struct() -> Column:
    """Build a struct that sorts the most active contract first."""
    return struct((-col("oi")).alias("rank"), "delist_date", "ts_code", "close", "oi")


def _open_interest_window() -> WindowSpec:
    return Window.partitionBy(*PRODUCT_DAY_KEY).orderBy(
        desc("oi"), "delist_date", "ts_code"
    )


def select_most_active_contract(panel: DataFrame) -> DataFrame:
    """Select the contract with the highest non-null open interest per product and day."""
    most_active = (
        _drop_null_open_interest(panel)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(F.min(_candidate_struct()).alias("pick"))
    )
    return most_active.select(
        *PRODUCT_DAY_KEY, *(f"pick.{name}" for name in SELECTED_CONTRACT_COLUMNS)
    )


def with_expiry_floor(panel: DataFrame) -> DataFrame:
    """Add ``expiry_floor``, the minimum expiry a contract needs to be selected that day.

    The floor is the expiry of the last contract selected among the more active ones. Skipped
    contracts expire earlier than that, so it equals the maximum expiry of all more active
    contracts. Rows with null open interest are dropped.
    """
    more_active_window = _open_interest_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _drop_null_open_interest(panel).withColumn(
        "expiry_floor", F.max("delist_date").over(more_active_window)
    )


def build_open_interest_chain(panel: DataFrame) -> DataFrame:
    """Rank each day's contracts by open interest, skipping any expiring before a more active one."""
    return (
        with_expiry_floor(panel)
        .filter(col("delist_date") >= coalesce("expiry_floor", "delist_date"))
        .select(
            *PRODUCT_DAY_KEY,
            row_number().over(_open_interest_window()).alias("pick_no"),
            *SELECTED_CONTRACT_COLUMNS,
        )
    )


def rank_by_open_interest(
    panel: DataFrame, n: int = 3, floor: str = "same_day"
) -> DataFrame:
    """Label each day's top ``n`` eligible contracts ``v1``, ``v2``, etc.

    ``floor="row_order"`` reproduces legacy series that carried the expiry floor across rows. In
    that mode, a contract expiring before the day's previous selection is checked against an
    earlier date's selection instead.
    """
    if floor not in EXPIRY_FLOOR_MODES:
        raise ValueError(f"floor must be one of {EXPIRY_FLOOR_MODES}, got {floor!r}")
    ranked = (
        build_open_interest_chain(panel)
        if floor == "same_day"
        else _select_with_running_floor(panel, n)
    )
    label = concat(lit("v"), "pick_no")
    return ranked.filter(col("pick_no") <= n).select(
        *PRODUCT_DAY_KEY, label.alias("series"), *SELECTED_CONTRACT_COLUMNS
    )


def _select_with_running_floor(panel: DataFrame, n: int) -> DataFrame:
    candidate = col("row")
    previous = element_at("picks", -1)
    prior_dates_window = (
        Window.partitionBy("fut_code")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_floor = last(previous["delist_date"], ignorenulls=True).over(
        prior_dates_window
    )

    def sort_key(contract: Column) -> Column:
        return struct(contract["delist_date"], contract["ts_code"])

    follows_previous = previous.isNotNull() & (sort_key(previous) < sort_key(candidate))
    is_selected = exists(
        "picks", lambda selected: selected["ts_code"].eqNullSafe(candidate["ts_code"])
    )
    is_eligible = ~is_selected & (
        follows_previous | (candidate["delist_date"] >= col("carried"))
    )

    candidates = _drop_null_open_interest(panel).select(
        *PRODUCT_DAY_KEY, _candidate_struct().alias("row")
    )
    daily_selections = candidates.groupBy(*PRODUCT_DAY_KEY).agg(
        array(F.min(candidate)).alias("picks")
    )
    for _ in range(n - 1):
        updated_selections = concat(
            any_value("picks"), array(F.min(when(is_eligible, candidate)))
        )
        daily_selections = (
            daily_selections.withColumn("carried", running_floor)
            .join(candidates, list(PRODUCT_DAY_KEY))
            .groupBy(*PRODUCT_DAY_KEY)
            .agg(updated_selections.alias("picks"))
        )
    return (
        daily_selections.select(
            *PRODUCT_DAY_KEY, posexplode("picks").alias("index", "pick")
        )
        .filter(col("pick").isNotNull())
        .select(
            *PRODUCT_DAY_KEY,
            (col("index") + 1).alias("pick_no"),
            *(f"pick.{name}" for name in SELECTED_CONTRACT_COLUMNS),
        )
    )


def attach_series_label(panel: DataFrame, selected_contracts: DataFrame) -> DataFrame:
    """Left-join the selected contracts' ``series`` onto the panel, preserving existing labels."""
    labels = selected_contracts.select(*PRICE_KEY, col("series").alias("_new"))
    existing = ["series"] if "series" in panel.columns else []
    labelled = panel.join(labels, list(PRICE_KEY), "left")
    return labelled.withColumn("series", coalesce(*existing, "_new")).drop("_new")


def roll_events(most_active: DataFrame) -> DataFrame:
    """Return changes in the most active contract; ``backward`` flags rolls to an earlier expiry."""
    product_window = Window.partitionBy("fut_code").orderBy("trade_date")
    return most_active.select(
        *PRODUCT_DAY_KEY,
        lag("ts_code").over(product_window).alias("from_code"),
        col("ts_code").alias("to_code"),
        "oi",
        (col("delist_date") < lag("delist_date").over(product_window)).alias(
            "backward"
        ),
    ).filter(col("from_code") != col("to_code"))


def build_forward_only_series(panel: DataFrame) -> DataFrame:
    """Select each day's most active contract without ever rolling to an earlier expiry.

    Each selection depends on the previous one, so a product's dates are processed sequentially.
    Each date is first pruned to the contracts that expire later than every more active one,
    leaving at most one candidate per expiry.
    """
    floor = col("expiry_floor")
    candidate = struct("trade_date", "delist_date", "ts_code", "close")

    def select_contract(candidates: Column, current: Column) -> Column:
        # After pruning, earlier expiries are more active, so take the first eligible candidate.
        return get(
            F.filter(candidates, lambda x: x["delist_date"] >= current["delist_date"]),
            0,
        )

    def accumulate_rolls(rolls: Column, candidates: Column) -> Column:
        current = element_at(rolls, -1)
        selected = select_contract(candidates, current)
        has_rolled = selected["ts_code"] != current["ts_code"]
        return when(has_rolled, array_append(rolls, selected)).otherwise(rolls)

    def build_row(candidates: Column) -> Column:
        trade_date = candidates[0]["trade_date"]
        current = element_at(
            F.filter("rolls", lambda roll: roll["trade_date"] <= trade_date), -1
        )
        return struct(
            trade_date.alias("trade_date"),
            current["ts_code"].alias("ts_code"),
            current["delist_date"].alias("delist_date"),
            select_contract(candidates, current)["close"].alias("px"),
            (current["trade_date"] == trade_date).alias("is_roll"),
        )

    return (
        with_expiry_floor(panel)
        .filter(floor.isNull() | (col("delist_date") > floor))
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(sort_array(collect_list(candidate)).alias("day"))
        .repartition(get_shuffle_partition_count(panel), "fut_code")
        .groupBy("fut_code")
        .agg(sort_array(collect_list("day")).alias("days"))
        .withColumn(
            "rolls", aggregate("days", array(col("days")[0][0]), accumulate_rolls)
        )
        .select("fut_code", inline(transform("days", build_row)))
    )
