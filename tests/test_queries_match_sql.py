"""Compare every query that has an exact result with its independent DuckDB reference SQL."""

import json
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from marketlens.operators.skew import MIN_HOT_ROWS_SETTING
from marketlens.plans import auctions, auctions_sql, futures, models, ticks
from marketlens.plans.catalog import get_all_queries, get_reference_sql
from marketlens.sources.workspace import scratch_scope
from tests.compare import assert_same_rows, run_sql
from tests.markets import write_market_data

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}
MARKET_QUERY_NAMES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__
    in (ticks.__name__, futures.__name__, auctions.__name__, models.__name__)
]


def run_queries_concurrently(
    spark, names: Iterable[str], input_dir: str
) -> dict[str, Future]:
    """Run the named queries in a thread pool, since planning dominates small query runtimes."""

    def run_query(name: str) -> pa.Table:
        with scratch_scope():
            return QUERIES_WITH_SQL[name](spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.fixture(scope="module")
def selected(request) -> set[str]:
    """Return the queries selected for this pytest session."""
    callspecs = (
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    )
    return {
        callspec.params["query"] for callspec in callspecs if "query" in callspec.params
    }


@pytest.fixture(scope="module")
def sample_results(spark, data_dir, selected):
    return run_queries_concurrently(spark, selected & set(QUERIES_WITH_SQL), data_dir)


@pytest.fixture(scope="module")
def market_dir(spark, tmp_path_factory):
    return write_market_data(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="module")
def market_results(spark, market_dir, selected):
    spark.conf.set(MIN_HOT_ROWS_SETTING, "0")
    try:
        return run_queries_concurrently(
            spark, selected & set(MARKET_QUERY_NAMES), market_dir
        )
    finally:
        spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(query, sample_results, data_dir):
    expected = run_sql(get_reference_sql(QUERIES_WITH_SQL[query]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(sample_results[query].result(), expected)


@pytest.mark.parametrize("query", MARKET_QUERY_NAMES)
def test_matches_sql_on_edge_case_data_with_hot_groups(
    query, market_results, market_dir
):
    assert_same_rows(
        market_results[query].result(),
        run_sql(get_reference_sql(QUERIES_WITH_SQL[query]), market_dir),
    )


def test_record_blobs_match_reference_json(spark, data_dir):
    def normalize_json(table: pa.Table) -> pa.Table:
        blobs = [
            json.dumps(json.loads(text), sort_keys=True)
            for text in table["blob"].to_pylist()
        ]
        return table.drop_columns("blob").append_column("blob", [blobs])

    assert_same_rows(
        normalize_json(auctions.auction_record_blobs(spark, data_dir).toArrow()),
        normalize_json(run_sql(auctions_sql.RECORDS_WITH_OWN_JSON, data_dir)),
    )
