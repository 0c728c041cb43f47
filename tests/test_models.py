"""Test estimates and models against NumPy reference results or by accuracy on held-out data."""

import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketlens.models import (
    bar_volume,
    correlation,
    futures,
    liquidity,
    regressions,
    trade_side,
)
from marketlens.operators.ticks import bars, flow, quotes
from marketlens.plans import models, models_sql
from marketlens.plans.ticks import approx_price_level_counts
from marketlens.plans.ticks_sql import TICK_CTES
from marketlens.schemas import QUOTES_SCHEMA, TRADE_SIDES_SCHEMA, TRADES_SCHEMA
from marketlens.sources.inputs import read_table
from marketlens.sources.store import Table
from tests import markets
from tests.build import NAN, SESSION_DATE, make_timestamp, make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql

RETURNS_SCHEMA = "symbol STRING, bucket_end TIMESTAMP_NTZ, log_return DOUBLE"
PROFILES_SCHEMA = (
    "symbol STRING, log_spread DOUBLE, log_depth DOUBLE, log_quotes DOUBLE"
)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def day(offset: int) -> date:
    return SESSION_DATE + timedelta(days=offset)


@pytest.fixture(params=["sample tables", "awkward market"])
def either_folder(request, spark, data_dir, tmp_path):
    return (
        data_dir
        if request.param == "sample tables"
        else markets.write_market_data(tmp_path)
    )


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, either_folder):
    spread_expr = "20000 * (ask_price - bid_price) / (ask_price + bid_price)"
    sql = f"WITH {TICK_CTES} SELECT unnest([symbol, '']) AS name, session_date, {spread_expr} AS spread"
    reference_pdf = run_sql(f"{sql} FROM sound_quotes", either_folder).to_pandas()
    spreads = reference_pdf.groupby(["name", "session_date"])["spread"]
    result = to_pandas(
        quotes.estimate_spread_quantiles(read_table(spark, either_folder, "quotes"))
    )
    assert len(result) == spreads.ngroups
    for row in result.itertuples():
        values = spreads.get_group((row.symbol, row.session_date))
        assert (row.n_quotes, row.scope) == (
            len(values),
            "symbol" if row.symbol else "market",
        )
        for name, quantile in quotes.SPREAD_QUANTILES.items():
            low, high = np.quantile(
                values, [quantile - 0.005, quantile + 0.005], method="inverted_cdf"
            )
            assert low <= getattr(row, name) <= high


def test_price_levels_are_deduplicated_across_sides_and_days(spark):
    cents_by_day = {0: range(1, 20_001), 1: range(15_001, 30_001), 2: range(1, 4)}
    rows = [
        (
            0,
            "X",
            make_timestamp("10:00", day(day_offset)),
            cents / 100,
            1,
            cents / 100,
            1,
        )
        for day_offset, levels in cents_by_day.items()
        for cents in levels
    ]
    rows += [
        (0, "X", make_timestamp("10:00", day(3)), NAN, 1, 0.0, 1),
        (0, "X", None, 1e6, 1, None, 1),
    ]
    result = collect_sorted_rows(
        quotes.estimate_price_level_counts(make_df(spark, QUOTES_SCHEMA, rows))
    )
    estimates = [count for row in result for count in row[2:]]
    assert estimates == pytest.approx(
        [20_000, 20_000, 15_000, 30_000, 3, 30_000], rel=0.05
    )


def test_correlated_pairs_match_brute_force(spark, data_dir):
    actual = models.correlated_symbol_pairs(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(models_sql.ALL_CORRELATED_PAIRS, data_dir))


def test_finds_pairs_near_threshold_in_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(correlation, "_SYMBOLS_PER_TILE", 4)
    rng = np.random.default_rng(0)
    factors = rng.standard_t(3, (40, 120))
    factor_indices = [0] * 30 + list(range(1, 40)) * 2
    vectors = factors[factor_indices] + 0.9 * rng.standard_normal(
        (len(factor_indices), 120)
    )
    vectors *= rng.random(vectors.shape) > 0.05
    rows = [
        (
            f"S{symbol:03}",
            make_timestamp("00:05") + timedelta(hours=int(bucket)),
            vectors[symbol, bucket],
        )
        for symbol, bucket in zip(*vectors.nonzero())
    ]
    rows += [("flat", end, 0.0) for _, end, _ in rows[:40]] + [
        ("few", *r[1:]) for r in rows[:29]
    ]

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = {
        (f"S{a:03}", f"S{b:03}"): cosines[a, b] for a, b in np.argwhere(cosines >= 0.7)
    }
    result = collect_sorted_rows(
        correlation.correlated_pairs(make_df(spark, RETURNS_SCHEMA, rows))
    )
    actual = {(a, b): value for a, b, _, value in result}
    assert len(result) == len(actual) >= 0.98 * len(expected) > 50
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})


def test_pair_search_scales_partition_count_without_changing_results(
    spark, monkeypatch
):
    log_returns = np.random.default_rng(0).standard_normal((20, 60))
    rows = [
        (
            f"S{index:02}{suffix}",
            make_timestamp("00:05") + timedelta(hours=bucket),
            log_return,
        )
        for (index, bucket), log_return in np.ndenumerate(log_returns)
        for suffix in "AB"
    ]
    returns_df = make_df(spark, RETURNS_SCHEMA, rows)
    partition_counts = []
    original_repartition = type(returns_df).repartition

    def spy_repartition(df, num_partitions, *keys):
        partition_counts.append(num_partitions)
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(type(returns_df), "repartition", spy_repartition)
    monkeypatch.setattr(correlation, "_ROWS_PER_TASK", 100, raising=False)
    actual = collect_sorted_rows(correlation.correlated_pairs(returns_df))
    assert actual == [
        (f"S{index:02}A", f"S{index:02}B", 60, 1.0) for index in range(20)
    ]
    assert min(partition_counts) >= 16


def test_lsh_band_length_increases_with_market_correlation(spark):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((10_000, 512))
    market_factor = rng.standard_normal(512)

    def get_band_length(market_corr: float) -> int:
        sign_bits = (
            np.sqrt(market_corr) * market_factor + np.sqrt(1 - market_corr) * noise > 0
        )
        sketches = np.packbits(sign_bits, axis=1).view(np.int64).tolist()
        sketches_df = make_df(
            spark, "sketch array<bigint>", [(sketch,) for sketch in sketches]
        )
        return correlation.choose_band_length(
            sketches_df, len(sketches), np.arccos(0.7) / np.pi
        )

    assert get_band_length(0.0) == 14 < get_band_length(0.3) < get_band_length(0.5)


def test_trade_side_model_beats_mid_rule_on_held_out_day(spark, data_dir, tmp_path):
    models.learn_trade_side(spark, data_dir, tmp_path)
    report = Table(spark, tmp_path / "trade_side_accuracy").read().first()
    assert report.n_labelled >= 500
    assert report.model_accuracy > report.mid_rule_accuracy + 0.02


def test_midpoint_trade_sides_are_learned_from_order_flow(either_way, spark):
    rng = np.random.default_rng(0)
    trade_rows = []
    quote_rows = []
    side_rows = []
    sign = 1
    for day_offset, step in itertools.product(range(3), range(400)):
        time = make_timestamp("10:00", day(day_offset)) + timedelta(seconds=step)
        sign *= 1 if rng.random() < 0.9 else -1
        price = rng.choice([10 + sign / 4, 10.0, NAN], p=[0.6, 0.35, 0.05])
        quote_rows.append(
            (len(trade_rows), "X", time - timedelta(seconds=0.5), 9.75, 1, 10.25, None)
        )
        side_rows.append((len(trade_rows), "buy" if sign > 0 else "sell"))
        trade_rows.append((len(trade_rows), "X", time, price, None))
    trade_rows += [
        *trade_rows[-5:],
        (-1, "X", None, 10.0, 1),
        (-2, "UNQUOTED", trade_rows[-1][2], 1.0, 1),
    ]

    labels_df = make_df(spark, TRADE_SIDES_SCHEMA, side_rows)
    tick_dfs = make_df(spark, TRADES_SCHEMA, trade_rows), make_df(
        spark, QUOTES_SCHEMA, quote_rows
    )
    predictions_df = trade_side.predict_latest_session(*tick_dfs, labels_df)
    report = trade_side.compute_side_accuracy(predictions_df, labels_df).first()
    assert (predictions_df.count(), report.n_labelled) == (401, 400)
    assert report.model_accuracy > 0.9 > 0.85 > report.mid_rule_accuracy


def test_last_day_labels_are_excluded_from_training(spark):
    trade_rows = markets.trades()
    last_day_seqs = {
        seq
        for seq, _, time, *_ in trade_rows
        if time and time.date() == date(2024, 3, 10)
    }
    result = trade_side.predict_latest_session(
        make_df(spark, TRADES_SCHEMA, trade_rows),
        make_df(spark, QUOTES_SCHEMA, markets.quotes()),
        make_df(spark, TRADE_SIDES_SCHEMA, [(seq, "sell") for seq in last_day_seqs]),
    )
    expected = [(seq, 0.5, "buy") for seq in sorted(last_day_seqs)]
    assert collect_sorted_rows(result, "seq", "buy_probability", "side") == expected


def test_volume_forecasts_beat_naive_baseline_on_held_out_day(
    spark, data_dir, tmp_path
):
    forecasts = to_pandas(models.learn_bar_volume(spark, data_dir, tmp_path))
    report = Table(spark, tmp_path / "bar_volume_loss").read().first()
    assert set(forecasts.groupby("symbol").size()) == {78}
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    assert report.model_loss < report.naive_loss


def test_forecasts_capture_intraday_seasonality_and_session_level(spark):
    rng = np.random.default_rng(0)
    trade_rows = []
    for symbol, day_offset in itertools.product("ABCDEF", range(5)):
        session_level = rng.normal(5, 1)
        for slot in range(78):
            size = np.exp(session_level + ((slot - 39) / 30) ** 2 + rng.normal(0, 0.2))
            time = make_timestamp("09:30", day(day_offset)) + timedelta(
                minutes=5 * slot
            )
            trade_rows.append((len(trade_rows), symbol, time, 1.0, int(size) + 1))
    _, symbol, time, _, size = trade_rows[-1]
    trade_rows += [
        trade_rows[-1],
        (-1, symbol, time, NAN, 500),
        (-2, symbol, time, 1.0, -500),
    ]

    forecasts_df = bar_volume.forecast_last_session(
        make_df(spark, TRADES_SCHEMA, trade_rows)
    )
    report = bar_volume.forecast_loss(forecasts_df).first()
    assert (
        collect_sorted_rows(forecasts_df, "symbol", "bucket_end", "volume")[-1][2]
        == size
    )
    assert report.n_bars == 6 * 78 and report.model_loss < report.naive_loss / 4


def test_forecast_ignores_trades_in_current_and_later_bars(spark):
    noon = make_timestamp("12:00", day(3))
    history = []
    for day_offset, step in itertools.product(range(4), range(50)):
        time = make_timestamp("09:30", day(day_offset)) + timedelta(minutes=7 * step)
        history.append(
            (
                len(history),
                "AB"[step % 2],
                time,
                1.0,
                1 + step**2 % 17 * (1 + day_offset),
            )
        )
    extra_trades = [
        (-1, "A", noon, 1.0, 10**9),
        (-2, "NEW", noon, 1.0, 5),
        (-3, "B", None, NAN, None),
    ]

    def get_morning_forecasts(trade_rows):
        result = bar_volume.forecast_last_session(
            make_df(spark, TRADES_SCHEMA, trade_rows)
        )
        rows = collect_sorted_rows(result, "bucket_end", "symbol", "forecast")
        return [
            forecast for end, _, forecast in rows if end <= noon + timedelta(minutes=5)
        ]

    assert get_morning_forecasts(history + extra_trades) == pytest.approx(
        get_morning_forecasts(history)
    )


def test_clusters_converge_with_inertia_no_worse_than_quartile_splits(
    spark, either_folder
):
    result = to_pandas(models.symbol_liquidity_clusters(spark, either_folder))
    profiles = result[list(liquidity.PROFILE_FEATURES)]
    points = (profiles - profiles.mean()) / profiles.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.cluster).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_spread.is_monotonic_increasing
    )
    assert np.mean(distances.argmin(axis=1) + 1 == result.cluster) >= 0.98
    for feature in points:
        quartile = (points[feature].rank(method="first") - 1) * 4 // len(points)
        assert compute_inertia(result.cluster) <= compute_inertia(quartile) + 1e-9

    sql = f"""
        WITH {TICK_CTES}
        SELECT symbol, session_date, ln(avg((ask_price - bid_price) / mid)) AS log_spread,
               ln(avg(bid_size + ask_size)) AS log_depth, ln(count(*)) AS log_quotes
        FROM (SELECT DISTINCT * FROM sound_quotes)
        WHERE bid_price < ask_price AND bid_size > 0 AND ask_size > 0 GROUP BY ALL"""
    actual = liquidity.liquidity_profiles(read_table(spark, either_folder, "quotes"))
    assert_same_rows(actual.toArrow(), run_sql(sql, either_folder))


@pytest.mark.parametrize(
    ("spreads", "clusters"),
    [
        ([], []),
        ([1.0, 1.0], [1, 1]),
        ([0.0] * 50 + [1e-5, 1e-2, 10.0], [1] * 50 + [2, 3, 4]),
        ([1.0, 1.0, 1.0, 1.0, 2.0], [1, 1, 1, 1, 2]),
        ([1.0] * 40 + [1.001, 1.003, 900.0], [1] * 40 + [2, 3, 4]),
    ],
)
def test_cluster_count_drops_only_with_too_few_distinct_points(
    spark, spreads, clusters
):
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        [(f"{i:02}", s, 1.0, 1.0) for i, s in enumerate(spreads)],
    )
    result = collect_sorted_rows(
        liquidity.liquidity_clusters(profiles_df), "symbol", "cluster"
    )
    assert [cluster for _, cluster in result] == clusters


def test_injected_price_spike_has_highest_anomaly_score(spark):
    rng = np.random.default_rng(0)
    times = [
        make_timestamp("09:30") + timedelta(seconds=int(s))
        for s in rng.integers(0, 20_000, 900)
    ]
    prices = 10 + rng.integers(0, 5, len(times)) / 100
    trade_rows = [
        (seq, "X", t, p, 100) for seq, (t, p) in enumerate(zip(times, prices))
    ]
    trades_df = make_df(
        spark,
        TRADES_SCHEMA,
        [
            *trade_rows,
            (-1, "X", make_timestamp("12:02"), 13.0, 100),
            (-2, "Y", times[0], NAN, None),
        ],
    )
    quote_rows = [
        (seq, "X", time, p - 0.01, 100, p + 0.01, 100)
        for seq, _, time, p, _ in trade_rows
    ]
    quotes_df = make_df(spark, QUOTES_SCHEMA, quote_rows)
    totals_df = flow.compute_flow_totals(flow.liquidity_flow(trades_df, quotes_df))
    scores = to_pandas(
        liquidity.anomaly_scores(bars.bars(trades_df, quotes_df), totals_df)
    )
    top = scores.loc[scores.score.idxmax()]
    assert (top.bucket_end, top.top_feature, top.percentile) == (
        make_timestamp("12:05"),
        "price_range",
        1,
    )
    assert np.isfinite(scores.score).all() and scores.score.median() < 2


def test_anomaly_scores_match_numpy_reference(spark):
    sizes = np.random.default_rng(0).integers(1, 500, 77)
    times = [
        make_timestamp("09:30") + timedelta(minutes=5 * slot)
        for slot in range(len(sizes))
    ]
    trade_rows = [
        (seq, "X", time, 10.0, size)
        for seq, (time, size) in enumerate(zip(times, sizes))
    ]
    tick_dfs = make_df(
        spark, TRADES_SCHEMA, [*trade_rows, (-1, "X", None, NAN, 9)]
    ), make_df(spark, QUOTES_SCHEMA, [])
    totals_df = flow.compute_flow_totals(flow.liquidity_flow(*tick_dfs))
    scores = to_pandas(
        liquidity.anomaly_scores(bars.bars(*tick_dfs), totals_df).orderBy("bucket_end")
    )

    values = np.arcsinh(sizes)
    low, median, high = np.quantile(values, [0.025, 0.5, 0.975], method="inverted_cdf")
    deviations = (values - median) / ((high - low) / 3.92)
    assert scores.top_deviation.to_numpy() == pytest.approx(deviations)
    assert scores.score.to_numpy() == pytest.approx(np.abs(deviations) / 3)


def test_curve_factors_match_svd_of_log_returns(spark):
    rng = np.random.default_rng(0)
    log_returns = rng.normal(0, 0.01, (60, 1)) + rng.normal(
        0, [0.004, 0.001, 0.002], (60, 3)
    )
    price_paths = {"X": np.exp(log_returns.cumsum(axis=0)), "FLAT": np.ones((60, 3))}
    price_paths["SHORT"] = price_paths["X"][:20]
    rows = [
        (code, day(2 * index), tenor, px)
        for code, path in price_paths.items()
        for index, curve in enumerate(path)
        for tenor, px in zip((30, 90, 180), curve)
    ]
    schema = "fut_code STRING, trade_date DATE, tenor_days INT, px DOUBLE"
    result = to_pandas(
        futures.curve_factors(make_df(spark, schema, [*rows, ("X", day(5), 30, 9.0)]))
    )

    _, singular_values, components = np.linalg.svd(
        log_returns[1:] - log_returns[1:].mean(axis=0)
    )
    signs = np.sign([max(component, key=abs) for component in components])
    result = result.sort_values("component")
    assert list(zip(result.fut_code, result.n_obs)) == [("X", 59)] * 3
    assert result.variance.to_numpy() == pytest.approx(
        singular_values**2 / 58, abs=1e-14
    )
    assert result.share.to_numpy() == pytest.approx(
        singular_values**2 / (singular_values**2).sum()
    )
    assert result.filter(like="load_").to_numpy() == pytest.approx(
        components * signs[:, None]
    )


def test_garch_fit_is_no_worse_than_grid_search(spark):
    rng = np.random.default_rng(0)
    series = {
        "X": rng.normal(0, np.repeat([0.005, 0.03, 0.01], 60)),
        "FLAT": np.zeros(50),
    }
    series |= {"SHORT": series["X"][:39], "ONE JUMP": np.r_[0.1, np.zeros(39)]}
    rows = [
        (code, day(i), value) for code, r in series.items() for i, value in enumerate(r)
    ]
    rows = [*reversed(rows), ("X", day(-1), None), ("SHORT", day(-1), None)]
    returns_df = make_df(
        spark, "fut_code STRING, trade_date DATE, day_return DOUBLE", rows
    )

    def evaluate_garch(squared_returns, omega, alpha, beta):
        variance, loss = squared_returns.mean(), 0.0
        for squared_return in squared_returns:
            loss += np.log(variance) + squared_return / variance
            variance = omega + alpha * squared_return + beta * variance
        return loss / len(squared_returns), variance**0.5

    fits = to_pandas(futures.fit_volatility_model(returns_df))
    assert sorted(zip(fits.fut_code, fits.n_obs)) == [("ONE JUMP", 40), ("X", 180)]
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for fit in fits.itertuples():
        squared_returns = series[fit.fut_code] ** 2
        best_grid_loss = min(
            evaluate_garch(squared_returns, squared_returns.mean() * (1 - a - b), a, b)[
                0
            ]
            for a, b in grid
        )
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        expected = evaluate_garch(squared_returns, fit.omega, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_vol) == pytest.approx(expected)
        assert fit.loss <= best_grid_loss + 1e-9


def test_yield_curves_match_least_squares_solution(spark):
    terms = {
        "WIDE": [0.08, 0.5, 1, 1, 2, 5, 10, 30],
        "BILLS": [0.077, 0.115, 0.153, 0.249, 0.326],
        "FEW": [1, 1, 2, 3, 5],
    }
    rng = np.random.default_rng(0)
    rows = [
        (issuer, make_timestamp("06:00"), t, rng.normal(4, 0.2))
        for issuer in terms
        for t in terms[issuer]
    ]
    schema = (
        "issuer STRING, version TIMESTAMP_NTZ, term_years DOUBLE, high_yield DOUBLE"
    )

    def compute_loadings(years):
        decay = np.exp(-np.array(years) / 2)
        slope = (1 - decay) / (np.array(years) / 2)
        return np.column_stack([np.ones(len(years)), slope, slope - decay])

    fits = to_pandas(regressions.fit_yield_curves(make_df(spark, schema, rows)))
    assert sorted(zip(fits.issuer, fits.n_points)) == [("BILLS", 5), ("WIDE", 8)]
    for fit in fits.itertuples():
        yields = np.array([row[3] for row in rows if row[0] == fit.issuer])
        factors, (rss,), *_ = np.linalg.lstsq(
            compute_loadings(terms[fit.issuer]), yields
        )
        expected = (
            *factors,
            np.sqrt(rss / len(yields)),
            *compute_loadings([10]) @ factors,
        )
        actual = (fit.level, fit.slope, fit.curvature, fit.rmse, fit.yield_10y)
        assert actual == pytest.approx(expected, abs=1e-6)


def test_beta_is_omitted_when_market_return_is_constant(spark):
    bucket_ends = [
        make_timestamp("10:00") + timedelta(minutes=5 * step) for step in range(12)
    ]
    rows = [("MOVER", end, 0.1 * step) for step, end in enumerate(bucket_ends)]
    rows += [("STEADY", end, 0.003) for end in bucket_ends]
    result = regressions.market_beta(make_df(spark, RETURNS_SCHEMA, rows)).where(
        col("n_obs") == 12
    )
    assert collect_sorted_rows(result, "symbol", "beta", "alpha", "r_squared") == [
        ("STEADY", 0, 0.003, None)
    ]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (approx_price_level_counts, ["symbol", "session_date"]),
        (models.tick_anomaly_scores, ["symbol", "bucket_end"]),
        (models.futures_curve_factors, ["fut_code", "component"]),
        (models.futures_volatility_model, ["fut_code"]),
        (models.yield_curve_fit, ["issuer", "version"]),
    ],
)
def test_sample_results_have_unique_keys_and_finite_values(spark, data_dir, query, key):
    result = to_pandas(query(spark, data_dir))
    assert len(result) > 0 and not result.duplicated(key).any()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
