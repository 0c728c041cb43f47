"""Load futures contracts and prices into tables and build continuous series from them."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnull, lit, struct, trunc, xxhash64

from marketlens.jobs.ledger import (
    file_ledger_table,
    get_ledger_partitions,
    merge_with_ledger,
)
from marketlens.jobs.parallel import run_in_parallel
from marketlens.operators.futures.panel import (
    SELECTED_CONTRACT_COLUMNS,
    PRICE_KEY,
    prepare_price_updates,
    contract_panel,
    filter_dated_contracts,
    filter_product,
    latest_prices,
    merge_deliveries,
    build_panel_for_contracts,
)
from marketlens.operators.futures.series import (
    continuous_series,
    most_active_series,
    nearest_expiry_series,
    find_roll_events,
)
from marketlens.sources.store import Table
from marketlens.sources.vendor_files import (
    read_contracts,
    read_daily_prices,
    read_delivery,
)
from marketlens.sources.workspace import cached, materialize

SERIES_BUILDERS = {
    "nearest_expiry": nearest_expiry_series,
    "most_active": most_active_series,
}

logger = logging.getLogger(__name__)


def daily_table(spark: SparkSession, out_dir: str, name: str) -> Table:
    """Return a table partitioned by the month of ``trade_date``."""
    return Table(spark, f"{out_dir}/{name}", trunc("trade_date", "month"))


def load_contract_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Upsert a folder of contract files into ``contracts`` and return the updated table."""
    return _load_files(
        folder, out_dir, "ref", Table(spark, f"{out_dir}/contracts"), ["ts_code"]
    )


def load_price_files(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Upsert a folder of price files into ``prices`` and return the updated table."""
    table = daily_table(spark, out_dir, "prices")
    return _load_files(folder, out_dir, "price", table, list(PRICE_KEY))


def _load_files(
    folder: str, out_dir: str, kind: str, table: Table, key: list[str]
) -> DataFrame:
    """Upsert accepted files into ``table`` and update the file ledger.

    For each key, the last row of the latest accepted file is kept in full, regardless of load order.
    """

    def keep_latest_record(df: DataFrame) -> DataFrame:
        value_columns = (
            name for name in df.columns if name not in (*key, "file_id", "row_no")
        )
        latest = F.max(struct("file_id", "row_no", *value_columns))
        return df.groupBy(*key).agg(latest.alias("last")).select(*key, "last.*")

    files, records = read_delivery(table.spark, folder, kind)
    ledger = file_ledger_table(table.spark, out_dir, kind)
    with cached(files) as files:
        accepted_files = files.filter(isnull("reason")).select("file_name", "file_id")
        updates = (
            records.dropna(subset=key)
            .join(accepted_files, "file_name")
            .drop("file_name")
        )
        table.merge(updates, keep_latest_record)
        partitions = get_ledger_partitions(files, ledger)
        ledger.replace(partitions, merge_with_ledger(files, ledger, partitions))
    return table.read()


def run_futures_job(
    spark: SparkSession, in_dir: str, out_dir: str, n: int = 3
) -> DataFrame:
    """Load ``<in_dir>/ref`` and ``<in_dir>/price``, then write ``series`` and ``roll_dates``.

    Returns the stored series, ``n`` of each kind per product. Later runs are incremental and only
    rebuild products whose contracts or prices have changed.
    """
    contracts, prices = run_in_parallel(
        spark,
        lambda: load_contract_files(spark, f"{in_dir}/ref", out_dir),
        lambda: load_price_files(spark, f"{in_dir}/price", out_dir),
    )
    return _rebuild_changed_series(contracts, prices, out_dir, n)


def run_plain_futures_job(
    spark: SparkSession, contract_path: str, price_path: str, out_dir: str, n: int = 3
) -> DataFrame:
    """Write ``series`` and ``roll_dates`` from arbitrarily named CSV files and return the series.

    A path may be a folder, whose files are concatenated in name order. The last row per contract
    and date is kept. Any malformed row fails the job before anything is written.
    """
    contracts, prices = run_in_parallel(
        spark,
        lambda: materialize(read_contracts(spark, contract_path)),
        lambda: materialize(read_daily_prices(spark, price_path)),
    )
    return _rebuild_changed_series(
        contracts, latest_prices(prices.dropna(subset=PRICE_KEY)), out_dir, n
    )


def _rebuild_changed_series(
    contracts: DataFrame, prices: DataFrame, out_dir: str, n: int
) -> DataFrame:
    """Rebuild products whose input digest differs from the one stored in ``series_inputs``.

    A product's digest is set to null before the rebuild and updated afterwards, so the next run
    completes any interrupted rebuild regardless of its input files.
    """
    spark = prices.sparkSession
    series_table, roll_table, digest_table = (
        Table(spark, f"{out_dir}/{name}")
        for name in ("series", "roll_dates", "series_inputs")
    )
    panel = filter_dated_contracts(contract_panel(contracts, prices))
    # xxhash64 skips nulls, so without the null flag a row with only a close could collide with a
    # row with only open interest.
    row_hash = xxhash64(
        lit(n), "trade_date", *SELECTED_CONTRACT_COLUMNS, isnull("close")
    )
    digests = panel.groupBy("fut_code").agg(bit_xor(row_hash).alias("digest"))
    if not digest_table.exists():
        digests, _ = run_in_parallel(
            spark,
            lambda: materialize(digests),
            lambda: series_table.overwrite(continuous_series(panel, n)),
        )
        roll_table.overwrite(find_roll_events(series_table.read()))
        digest_table.overwrite(digests)
        return series_table.read()

    joined = digests.join(
        digest_table.read().withColumnRenamed("digest", "built"), "fut_code", "full"
    )
    changed = materialize(joined.filter("(digest = built) is not true").drop("built"))
    products = changed.select("fut_code")
    if not products.isEmpty():
        digest_table.replace_groups(
            products, products.withColumn("digest", lit(None).cast("bigint"))
        )
        changed_panel = panel.join(products, "fut_code", "left_semi")
        series_table.replace_groups(products, continuous_series(changed_panel, n))
        rebuilt_series = series_table.read().join(products, "fut_code", "left_semi")
        roll_table.replace_groups(products, find_roll_events(rebuilt_series))
        digest_table.replace_groups(products, changed.dropna())
    return series_table.read()


def upsert_prices(prices: DataFrame, out_dir: str) -> Table:
    """Upsert late-arriving and restated prices into ``daily_prices`` and return the table.

    The highest ``seq`` takes precedence, so the upsert is idempotent and order-independent.
    """
    table = daily_table(prices.sparkSession, out_dir, "daily_prices")
    table.merge(prepare_price_updates(prices), merge_deliveries)
    return table


def refresh_series(
    table: Table,
    contracts: DataFrame,
    prices: DataFrame,
    arrived: DataFrame,
    n: int = 3,
    series_builder: Callable[[DataFrame, int], DataFrame] = nearest_expiry_series,
) -> DataFrame:
    """Rebuild the stored series for products with new prices in ``arrived``.

    ``prices`` is the full history, including ``arrived``. One new day can rescale a product's
    history or move dates across the outlier threshold, so affected products are replaced in full.
    Other products are unchanged.
    """
    products = (
        contracts.join(arrived, "ts_code", "left_semi").select("fut_code").distinct()
    )
    panel = build_panel_for_contracts(
        contracts.join(products, "fut_code", "left_semi"), prices
    )
    table.replace_groups(products, series_builder(panel, n))
    return table.read()


def build_product_series(
    contracts: DataFrame, prices: DataFrame, code: str, method: str, n: int = 3
) -> DataFrame:
    """Build ``n`` series for one product using the ``nearest_expiry`` or ``most_active`` method.

    Logs a warning if the result is empty, for example when the product has no prices.
    """
    if method not in SERIES_BUILDERS:
        raise ValueError(
            f"method must be one of {tuple(SERIES_BUILDERS)}, got {method!r}"
        )
    panel = build_panel_for_contracts(filter_product(contracts, code), prices)
    series = materialize(SERIES_BUILDERS[method](panel, n))
    if series.isEmpty():
        logger.warning(
            "product %r has no priced contracts that give a %s series", code, method
        )
    return series
