"""Streaming continuous series and roll events for each product's most active contract."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, trunc
from pyspark.sql.streaming import StreamingQuery

from marketlens.jobs.futures import daily_table, refresh_series, upsert_prices
from marketlens.operators.futures.by_activity import (
    select_most_active_contract,
    roll_events,
)
from marketlens.operators.futures.panel import contract_panel, filter_dated_contracts
from marketlens.operators.futures.series import continuous_series
from marketlens.sources.store import Table
from marketlens.sources.workspace import materialize
from marketlens.streaming.runner import start


def start_roll_events(
    contracts: DataFrame,
    prices: DataFrame,
    out_dir: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``roll_events`` from a price stream and a static contract list.

    A restated price can change the most active contract on a past date, so each batch is upserted
    into ``daily_prices`` and the most active contracts are recomputed for the affected products
    and months. ``leaders`` stores only each month's first row and subsequent contract changes.
    The affected products' events are rebuilt from this small table, which removes stale events.
    """
    leaders_table = daily_table(prices.sparkSession, out_dir, "leaders")
    events_table = Table(prices.sparkSession, f"{out_dir}/roll_events")
    month_window = Window.partitionBy("fut_code", trunc("trade_date", "month")).orderBy(
        "trade_date"
    )
    is_new_leader = ~col("ts_code").eqNullSafe(lag("ts_code").over(month_window))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        months = leaders_table.partitions_of(batch_df)
        products = contracts.join(batch_df, "ts_code", "left_semi").select("fut_code")
        products = materialize(products.distinct())
        affected_contracts = contracts.join(products, "fut_code", "left_semi")
        panel = filter_dated_contracts(
            contract_panel(
                affected_contracts, upsert_prices(batch_df, out_dir).read(months)
            )
        )
        leader_changes = (
            select_most_active_contract(panel)
            .withColumn("new", is_new_leader)
            .filter("new")
            .drop("new")
        )
        if leaders_table.exists():
            unaffected = leaders_table.read(months).join(
                products, "fut_code", "left_anti"
            )
            leader_changes = leader_changes.unionByName(unaffected)
        leaders_table.replace(months, leader_changes)
        history = leaders_table.read().join(products, "fut_code", "left_semi")
        events_table.replace_groups(products, roll_events(history), batch_id)

    return start(prices, process_batch, f"{events_table.path}/checkpoint", every)


def start_series_refresh(
    contracts: DataFrame,
    prices: DataFrame,
    out_dir: str,
    n: int = 3,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain ``n`` back-adjusted series of each kind in ``live_series`` from a price stream.

    A single price can shift a roll date and rescale a product's entire history, so affected
    products are rebuilt from the stored ``daily_prices``. Other products are left unchanged.
    """
    series_table = Table(prices.sparkSession, f"{out_dir}/live_series")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history = upsert_prices(batch_df, series_table.path).read()
        refresh_series(series_table, contracts, history, batch_df, n, continuous_series)

    return start(prices, process_batch, f"{series_table.path}/checkpoint", every)
