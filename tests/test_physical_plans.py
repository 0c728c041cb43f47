"""Test the physical plan properties that the main operators rely on to scale."""

import re

import pytest
from pyspark.sql.functions import col

from marketlens.operators import skew
from marketlens.operators.auctions.records import get_accepted_records
from marketlens.operators.futures import by_activity, series
from marketlens.operators.ticks import bars, direction, execution, flow, totals, volume
from marketlens.plans.inputs import read_panel
from marketlens.sources.inputs import read_table, read_ticks

# Each entry pairs an operator, run on a data directory, with its maximum shuffle count. A series
# needs four shuffles for prices (latest delivery, join, day, product) and two for the contract list.
SHUFFLE_BUDGETS = {
    "bars": (lambda *source: bars.bars(*read_ticks(*source)), 3),
    "flow": (lambda *source: flow.liquidity_flow(*read_ticks(*source)), 2),
    "costs": (
        lambda *source: execution.compute_execution_costs(*read_ticks(*source)),
        1,
    ),
    "nearest": (lambda *source: series.nearest_expiry_series(read_panel(*source)), 6),
    "active": (lambda *source: series.most_active_series(read_panel(*source), n=12), 6),
    "forward": (
        lambda *source: by_activity.build_forward_only_series(read_panel(*source)),
        6,
    ),
    "records": (
        lambda *source: get_accepted_records(read_table(*source, "responses")),
        1,
    ),
}


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_work_is_distributed_without_forced_broadcasts(
    spark, data_dir, configure, plan_of, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    build_query, max_shuffles = SHUFFLE_BUDGETS[name]
    plan = plan_of(build_query(spark, data_dir))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python|Pandas", plan)
    assert plan.count("Exchange") <= max_shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, plan_of):
    counts_df = bars.trade_count(read_table(spark, data_dir, "trades"))
    plan = plan_of(counts_df.where(col("symbol") == "X"))
    assert "EqualTo(symbol,X)" in plan
    assert "struct<symbol:string,time:timestamp_ntz,price:double>" in plan


def test_product_filter_is_pushed_down_to_contract_scan(spark, data_dir, plan_of):
    plan = plan_of(series.most_active_series(read_panel(spark, data_dir), code="P"))
    assert "EqualTo(fut_code,P)" in plan


def test_response_bodies_are_parsed_once(spark, data_dir, plan_of):
    plan = plan_of(get_accepted_records(read_table(spark, data_dir, "responses")))
    assert plan.count("from_json") == 1


def test_top_symbols_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(volume.select_top_symbols(read_table(spark, data_dir, "trades")))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_bar_aggregation_does_not_sort_ticks(spark, data_dir, plan_of):
    trades_df, quotes_df = read_ticks(spark, data_dir)
    assert "Sort" not in plan_of(
        totals.compute_partial_trade_totals(trades_df)
    ) + plan_of(totals.compute_partial_quote_totals(quotes_df))


def test_direction_rules_share_one_skew_detection_pass(spark, data_dir, monkeypatch):
    calls = []
    for module in (skew, direction):
        monkeypatch.setattr(
            module, "find_hot_groups", lambda *args: calls.append(args) or {}
        )
    direction.compute_direction_benchmarks(*read_ticks(spark, data_dir))
    assert len(calls) == 1
