"""Tests that compare the models with NumPy reference computations on the full dataset."""

import tracemalloc
from math import lgamma

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from hourgrid.models import (
    bootstrap,
    correlation,
    direction,
    peer_groups,
    principal_component,
    regression,
    volatility,
)
from hourgrid.models.components import connected_components
from hourgrid.queries import models
from hourgrid.storage.scratch import materialize
from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    collect_records,
    run_sql_file,
    setting,
    to_pandas,
    values,
)

FEATURES = ["ret_1h", "momentum", "funding_rate"]


def make_returns_panel(spark, returns: dict[str, np.ndarray], step_hours: int = 1):
    """Build a panel of active rows from the given returns, converting NaN to null."""
    rows = [
        (
            symbol,
            timestamp_at(step * step_hours),
            True,
            None if np.isnan(value) else float(value),
        )
        for symbol, series in returns.items()
        for step, value in enumerate(series)
    ]
    return spark.createDataFrame(
        rows, "symbol STRING, timestamp TIMESTAMP, is_active BOOLEAN, ret_1h DOUBLE"
    )


def load_training_samples(data_dir) -> pd.DataFrame:
    return (
        to_pandas(run_sql_file("research_panel", data_dir))
        .query("is_active")
        .dropna(subset=[*FEATURES, "fwd_ret_1h"])
    )


def build_design_matrix(samples: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(samples)), samples[FEATURES]])


def assert_first_principal_component(actual: pd.DataFrame, returns: pd.DataFrame):
    returns = returns.loc[:, (returns.count() >= 100) & (returns.nunique() > 1)]
    z_scores = ((returns - returns.mean()) / returns.std()).fillna(0).to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    assert sorted(actual.symbol) == sorted(returns.columns)
    actual = actual.set_index("symbol").loc[returns.columns]
    assert list(actual.hours) == list(returns.count())
    assert list(actual.loading) == approx(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-7
    )
    assert list(actual.explained_share) == approx(
        [eigenvalues[-1] / (z_scores**2).sum()] * len(actual), rel=1e-10
    )


def test_principal_component_matches_full_eigendecomposition(spark, any_data):
    active = to_pandas(run_sql_file("build_hourly_panel", any_data)).query("is_active")
    returns = active.pivot(index="timestamp", columns="symbol", values="ret_1h")
    assert_first_principal_component(
        to_pandas(models.market_principal_component(spark, any_data)), returns
    )


def test_principal_component_converges_without_dominant_factor(spark):
    noise = {
        f"S{i}": series
        for i, series in enumerate(np.random.default_rng(1).normal(size=(300, 260)))
    }
    actual = principal_component.market_principal_component(
        make_returns_panel(spark, noise)
    )
    assert_first_principal_component(to_pandas(actual), pd.DataFrame(noise))


def test_neighbours_break_ties_by_name_and_exclude_constant_or_short_overlaps(spark):
    base = np.random.default_rng(2).normal(size=300)
    gap = np.full(150, np.nan)
    returns = {symbol: np.append(base[:150], gap) for symbol in "ABCDEFGH"} | {
        "constant_where_shared": np.append(np.full(150, 0.1), base[150:]),
        "short": base[:99],
        "far_from_zero": np.append(gap, 1e6 - base[150:]),
    }
    actual = to_pandas(
        correlation.correlated_neighbours(make_returns_panel(spark, returns)).orderBy(
            "place"
        )
    )
    neighbours = actual.groupby("symbol").neighbour.sum().to_dict()
    assert neighbours == {
        symbol: "ABCDEFGH".replace(symbol, "")[:5] for symbol in "ABCDEFGH"
    } | {
        "constant_where_shared": "far_from_zero",
        "far_from_zero": "constant_where_shared",
    }
    assert list(actual.correlation.abs()) == approx([1] * len(actual), abs=1e-9)


@pytest.fixture
def little_task_memory(monkeypatch):
    """Fail any task whose peak allocation reaches 8 MB while correlating two blocks."""
    original_correlate = correlation._correlate

    def correlate_with_memory_limit(*args):
        tracemalloc.start()
        try:
            tile, (_, peak_bytes) = (
                original_correlate(*args),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        if peak_bytes >= 8e6:
            raise MemoryError(f"{peak_bytes} bytes for two blocks")
        return tile

    monkeypatch.setattr(correlation, "_correlate", correlate_with_memory_limit)


def test_neighbours_over_long_history_stay_within_memory_limit(
    spark, little_task_memory
):
    returns = pd.DataFrame(np.random.default_rng(6).normal(size=(120, 45))).add_prefix(
        "S"
    )
    actual = to_pandas(
        correlation.correlated_neighbours(
            make_returns_panel(spark, dict(returns), step_hours=500)
        )
    )
    for symbol, correlations in returns.corr().items():
        neighbours = actual[actual.symbol == symbol].sort_values("place")
        expected = correlations.drop(symbol).nlargest(5)
        assert list(neighbours.neighbour) == list(expected.index)
        assert list(neighbours.correlation) == approx(list(expected), abs=1e-12)


def test_correlations_are_exact_across_weeks_and_batches(spark):
    rng = np.random.default_rng(7)
    returns = pd.DataFrame(rng.normal(size=(900, 8))).add_prefix("S")
    returns["constant"], returns["steps"] = 0.1, np.repeat([0.1, 0.0, 0.7], 300)
    returns["late"], returns["rare"] = returns.S0[700:], returns.S1[::6]
    returns = returns.mask(rng.random(returns.shape) < 0.1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        actual = collect_records(
            correlation.correlated_neighbours(
                make_returns_panel(spark, dict(returns)), neighbours=99
            )
        )
    correlations = (
        returns.drop(columns="constant").corr(min_periods=100).stack().dropna()
    )
    expected = {
        pair: value for pair, value in correlations.items() if pair[0] != pair[1]
    }
    assert {
        (row["symbol"], row["neighbour"]): row["correlation"] for row in actual
    } == approx(expected, abs=1e-12)
    for row in actual:
        assert row["common_hours"] == len(
            returns[[row["symbol"], row["neighbour"]]].dropna()
        )


def test_clusters_include_transitively_linked_symbols(spark):
    factors = np.random.default_rng(3).normal(size=(35, 600))
    # Adjacent symbols in the chain share five of their six factors; symbols two steps apart share only four.
    chain = {
        f"S{7 * step % 30:02d}": factors[step : step + 6].sum(axis=0)
        for step in range(30)
    }
    returns = chain | {"ALONE": -factors[0]}
    actual = to_pandas(
        correlation.correlation_clusters(
            make_returns_panel(spark, returns), threshold=0.75
        )
    )
    assert actual.groupby(["cluster", "cluster_size"]).links.sum().to_dict() == {
        ("ALONE", 1): 0,
        ("S00", 30): 58,
    }


def test_clusters_over_long_history_stay_within_memory_limit(spark, little_task_memory):
    rng = np.random.default_rng(8)
    factors = rng.normal(size=(3, 120))
    returns = {f"S{i:02d}": factors[i % 3] + rng.normal(0, 0.1, 120) for i in range(45)}
    returns["LAST_HOUR_ONLY"] = np.append(np.full(119, np.nan), 0.1)
    actual = to_pandas(
        correlation.correlation_clusters(
            make_returns_panel(spark, returns, step_hours=500)
        )
    )
    expected = {(f"S{i:02d}", 15): 15 * 14 for i in range(3)} | {
        ("LAST_HOUR_ONLY", 1): 0
    }
    assert actual.groupby(["cluster", "cluster_size"]).links.sum().to_dict() == expected


def make_clustered_panel(spark, symbols: int, hours: int, groups: int):
    """Build a panel where the returns of symbol n are factor n % groups plus small idiosyncratic noise."""
    grid_df = spark.range(symbols * hours).selectExpr(
        f"id DIV {hours} AS number", f"id % {hours} AS hour"
    )
    return grid_df.selectExpr(
        "format_string('S%04d', number) AS symbol",
        "timestamp_seconds(3600 * hour) AS timestamp",
        "true AS is_active",
        f"hash(number % {groups}, hour) / 1e11 + hash(hour, number, 1) / 1e12 AS ret_1h",
    )


def test_clustering_many_symbols_uses_less_than_twice_the_moment_memory(
    spark, monkeypatch
):
    original_correlate = correlation._correlate

    def correlate_with_memory_limit(*args):
        tracemalloc.start()
        try:
            tile, (_, peak_bytes) = (
                original_correlate(*args),
                tracemalloc.get_traced_memory(),
            )
        finally:
            tracemalloc.stop()
        # Each symbol pair stores six 8-byte moments (48 bytes).
        if peak_bytes >= 2 * 48 * tile.correlation.size:
            raise MemoryError(f"{peak_bytes} bytes for {tile.correlation.size} pairs")
        return tile

    monkeypatch.setattr(correlation, "_correlate", correlate_with_memory_limit)
    actual = correlation.correlation_clusters(
        make_clustered_panel(spark, symbols=2450, hours=200, groups=7), min_hours=200
    )
    assert sorted(actual.collect()) == [
        (f"S{i:04d}", f"S{i % 7:04d}", 350, 349) for i in range(2450)
    ]


def test_correlation_tasks_receive_small_arrow_batches(spark, monkeypatch):
    original_week_matrix = correlation._week_matrix
    batch_bytes_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def week_matrix_with_memory_limit(week, symbols):
        if (buffer_bytes := week.get_total_buffer_size()) >= 3e6:
            raise MemoryError(f"a week keeps {buffer_bytes} bytes of batches alive")
        return original_week_matrix(week, symbols)

    monkeypatch.setattr(correlation, "_week_matrix", week_matrix_with_memory_limit)
    original_batch_bytes = spark.conf.get(batch_bytes_key)
    actual = correlation.correlation_clusters(
        make_clustered_panel(spark, symbols=60, hours=12_000, groups=3)
    )
    assert sorted(actual.collect()) == [
        (f"S{i:04d}", f"S{i % 3:04d}", 20, 19) for i in range(60)
    ]
    assert spark.conf.get(batch_bytes_key) == original_batch_bytes


def test_correlations_are_exact_across_submatrices(spark, monkeypatch):
    monkeypatch.setattr(correlation, "_PATCH_SYMBOLS", 4)
    rng = np.random.default_rng(9)
    returns = (
        pd.DataFrame(rng.normal(size=(400, 31))).add_prefix("S").assign(constant=0.1)
    )
    returns = returns.mask(rng.random(returns.shape) < 0.45)
    actual = collect_records(
        correlation.correlated_neighbours(
            make_returns_panel(spark, dict(returns)), neighbours=99
        )
    )
    correlations = (
        returns.drop(columns="constant").corr(min_periods=100).stack().dropna()
    )
    expected = {
        pair: value for pair, value in correlations.items() if pair[0] != pair[1]
    }
    assert {
        (row["symbol"], row["neighbour"]): row["correlation"] for row in actual
    } == approx(expected, abs=1e-12)
    for row in actual:
        assert row["common_hours"] == len(
            returns[[row["symbol"], row["neighbour"]]].dropna()
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(4).permutation(100).tolist()
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a INT, b INT")).collect()
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_walk_forward_matches_daily_refit(spark, any_data):
    samples = load_training_samples(any_data)
    expected = []
    for day_start, test in samples.groupby(samples.timestamp.dt.floor("D")):
        train = samples[samples.timestamp <= day_start - pd.Timedelta(hours=2)]
        if len(train) >= 100:
            weights = np.linalg.lstsq(build_design_matrix(train), train.fwd_ret_1h)[0]
            mse_values = [
                ((test.fwd_ret_1h - forecast) ** 2).mean()
                for forecast in (build_design_matrix(test) @ weights, 0)
            ]
            expected.append(
                (
                    day_start.date(),
                    approx([len(train), len(test), *weights, *mse_values], rel=1e-7),
                )
            )
    actual = models.walk_forward_return_model(spark, any_data).orderBy("day").collect()
    assert [(day, metrics) for day, *metrics in actual] == expected


@pytest.mark.parametrize("funding", ["0.0001D", "0.3D * ret_1h"])
def test_walk_forward_has_no_fit_for_constant_or_collinear_features(spark, funding):
    panel = make_returns_panel(
        spark, {"A": np.random.default_rng(5).normal(0, 0.01, 200)}
    ).selectExpr(
        "*",
        "2 + sin(9000 * ret_1h) AS close",
        "cos(700 * ret_1h) AS fwd_ret_1h",
        f"{funding} AS funding_rate",
    )
    actual = to_pandas(regression.walk_forward_return_model(panel))
    assert len(actual) == 3 and actual.zero_mse.notna().all()
    assert (
        actual[["intercept", "coef_ret", "coef_momentum", "coef_funding", "test_mse"]]
        .isna()
        .all(axis=None)
    )


def test_classifier_is_maximum_likelihood_fit_on_training_split(spark, any_data):
    samples = load_training_samples(any_data).sort_values(["symbol", "timestamp"])
    split_time = timestamp_at(
        7
        * len(
            set(run_sql_file("build_hourly_panel", any_data)["timestamp"].to_pylist())
        )
        // 10
    )
    train = samples[samples.timestamp < split_time]
    test = samples[samples.timestamp > split_time]
    actual = to_pandas(
        models.return_direction_classifier(spark, any_data).orderBy(
            "symbol", "timestamp"
        )
    )
    assert list(actual.went_up) == list(test.fwd_ret_1h > 0)

    # Recover the weights from the probabilities; the training log-likelihood must have zero gradient at those weights.
    weights = np.linalg.lstsq(
        build_design_matrix(test), np.log(actual.probability / (1 - actual.probability))
    )[0]
    residuals = (train.fwd_ret_1h > 0) - 1 / (
        1 + np.exp(-build_design_matrix(train) @ weights)
    )
    assert build_design_matrix(train).T @ residuals / np.abs(
        build_design_matrix(train)
    ).sum(axis=0) == approx(np.zeros(4), abs=1e-10)


@pytest.mark.parametrize(
    "samples",
    [
        [(1, 5, True), (2, 3, True), (3, 4, True)],
        [(1, 0, False), (2, 1, False), (3, 0, True), (4, 1, True)],
        [
            (1, 0, False),
            (2, 1, False),
            (2, 1, True),
            (2, 0, False),
            (2, 0, True),
            (3, 1, True),
        ],
        [(1, 2, False), (2, 4, True), (3, 6, False), (4, 8, True)],
        [(1, 7, False), (2, 7, True), (3, 7, False), (4, 7, True)],
    ],
    ids=["one class", "separable", "separable but for ties", "collinear", "constant"],
)
def test_classifier_returns_none_without_unique_finite_fit(spark, samples):
    samples_df = materialize(
        spark.createDataFrame(samples, "x INT, y INT, label BOOLEAN").coalesce(1),
        "samples",
    )
    assert direction.fit_logistic(samples_df, ["x", "y"], "label") is None


def test_classifier_raises_if_not_converged_within_max_passes(spark):
    samples_df = spark.createDataFrame(
        [(1, False), (2, True), (3, False), (4, True)], "x INT, label BOOLEAN"
    ).coalesce(1)
    with pytest.raises(RuntimeError, match="did not converge in 2 passes"):
        direction.fit_logistic(samples_df, ["x"], "label", max_passes=2)


def test_peer_groups_are_converged_k_means_clusters(spark, any_data):
    by_symbol = (
        to_pandas(run_sql_file("build_hourly_panel", any_data))
        .query("is_active")
        .groupby("symbol")
    )
    columns = [
        by_symbol.ret_1h.std(),
        np.log(by_symbol.dollar_volume.mean()),
        by_symbol.funding_rate.mean(),
    ]
    features = pd.concat(columns, axis=1)
    features = features[by_symbol.ret_1h.count() >= 100].dropna()
    actual = to_pandas(
        models.symbol_behaviour_clusters(spark, any_data).orderBy("symbol")
    )
    assert list(actual.symbol) == list(features.index)
    assert actual[peer_groups.BEHAVIOUR_FEATURES].to_numpy() == approx(
        features.to_numpy(), rel=1e-9
    )
    assert list(actual.cluster.unique()) == [1, 2, 3, 4]

    points = (features - features.mean()) / features.std()
    centroids = points.groupby(actual.cluster.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1) + 1) == list(actual.cluster)


def test_k_means_is_partition_independent_and_limits_clusters_to_distinct_points(spark):
    points = np.random.default_rng(6).normal(size=(40, 2)).tolist()
    rows = [(f"S{n:02d}", x, y, 0.1, n % 2 * 0.1) for n, (x, y) in enumerate(points)]
    points_df = spark.createDataFrame(rows, ["symbol", *"xycd"])
    single_partition_df, multi_partition_df = (
        materialize(points_df.repartition(num_partitions), "points")
        for num_partitions in (1, 5)
    )
    assert_same_rows(
        peer_groups.k_means(single_partition_df, "xyc", 4),
        peer_groups.k_means(multi_partition_df, "xyc", 4),
    )
    assert (
        values(peer_groups.k_means(multi_partition_df, "cd", 4), "cluster")
        == [1, 2] * 20
    )


def test_bootstrap_interval_approximates_reference_quantiles(spark, any_data):
    hourly = to_pandas(run_sql_file("sma_crossover_returns", any_data)).dropna(
        subset="strat_return"
    )
    daily = hourly.groupby(["symbol", hourly.timestamp.dt.date]).strat_return.sum()
    expected = {
        symbol: returns.to_numpy()
        for symbol, returns in daily.groupby("symbol")
        if len(returns) >= 2
    }
    actual = collect_records(
        models.bootstrap_return_interval(spark, any_data), "symbol"
    )
    assert [row["symbol"] for row in actual] == list(expected)
    for row, returns in zip(actual, expected.values()):
        means = (
            np.random.default_rng(7)
            .choice(returns, (40_000, len(returns)))
            .mean(axis=1)
        )
        lower_min, lower_max, upper_min, upper_max = (
            np.quantile(means, [0.005, 0.05, 0.95, 0.995])
            + np.array([-1, 1, -1, 1]) * 1e-12
        )
        assert (row["days"], row["mean_daily_ret"]) == (
            len(returns),
            approx(returns.mean()),
        )
        assert (
            lower_min <= row["lower_limit"] <= lower_max
            and upper_min <= row["upper_limit"] <= upper_max
        )


def test_bootstrap_ignores_row_order(spark):
    panel = make_returns_panel(
        spark,
        {"A": np.random.default_rng(8).normal(size=50), "ONE_DAY": np.ones(1)},
        step_hours=24,
    )
    original_result, reordered_result = (
        bootstrap.bootstrap_return_interval(df, "ret_1h")
        for df in (panel, panel.orderBy("ret_1h"))
    )
    assert_same_rows(
        original_result.drop("mean_daily_ret"), reordered_result.drop("mean_daily_ret")
    )
    assert values(original_result, "symbol") == ["A"]


def garch_variances(
    shocks: np.ndarray, omega: float, alpha: float, beta: float
) -> np.ndarray:
    """Return the GARCH(1,1) conditional variance for each shock, followed by the one-step-ahead forecast."""
    variances = [omega / (1 - alpha - beta)]
    for shock in shocks:
        variances.append(omega + alpha * shock**2 + beta * variances[-1])
    return np.array(variances)


def log_likelihood(
    shocks: np.ndarray, variances: np.ndarray | float, dof: float
) -> float:
    scales = np.sqrt(variances * (dof - 2) / dof)
    log_norm_const = (
        lgamma((dof + 1) / 2) - lgamma(dof / 2) - np.log(np.sqrt(dof * np.pi) * scales)
    )
    return (
        log_norm_const - (dof + 1) / 2 * np.log1p((shocks / scales) ** 2 / dof)
    ).sum()


@pytest.mark.parametrize(("alpha", "beta"), [(0.1, 0.85), (0.3, 0.4), (0.04, 0.95)])
def test_garch_recovers_simulated_model_and_beats_constant_variance_out_of_sample(
    spark, alpha, beta
):
    variance, returns = 1e-4, []
    for innovation in np.random.default_rng(9).normal(size=12_000):
        returns.append(innovation * np.sqrt(variance))
        variance = (
            1e-4 * (1 - alpha - beta) + alpha * returns[-1] ** 2 + beta * variance
        )
    returns = np.array(returns)
    train_returns = {"A": returns[:8000], "FLAT": np.zeros(200), "SHORT": returns[:50]}

    fit, *skipped_fits = collect_records(
        volatility.fit_garch_models(make_returns_panel(spark, train_returns)), "symbol"
    )
    assert [(row["hours"], row["omega"], row["reason"]) for row in skipped_fits] == [
        (200, None, "constant_returns"),
        (50, None, "too_few_returns"),
    ]
    assert (fit["symbol"], fit["hours"], fit["as_of"]) == (
        "A",
        8000,
        timestamp_at(7999),
    )

    # The fit must be at least as likely as the true model, which must lie in its 99.9% likelihood-ratio region.
    shocks = returns - fit["drift"]
    dof = fit["tail_dof"]
    true_variances = garch_variances(
        shocks[:8000], fit["long_run_vol"] ** 2 * (1 - alpha - beta), alpha, beta
    )
    assert (
        0
        <= fit["log_likelihood"]
        - log_likelihood(shocks[:8000], true_variances[:-1], dof)
        <= -np.log(0.001)
    )

    variances = garch_variances(shocks, fit["omega"], fit["alpha"], fit["beta"])
    assert fit["log_likelihood"] == approx(
        log_likelihood(shocks[:8000], variances[:8000], dof)
    )
    holdout_shocks = shocks[8000:]
    assert (
        log_likelihood(holdout_shocks, variances[8000:-1], dof)
        > log_likelihood(holdout_shocks, fit["long_run_vol"] ** 2, dof) + 20
    )

    variance_forecasts = [variances[8000]]
    while len(variance_forecasts) < 24:
        variance_forecasts.append(
            fit["omega"] + (fit["alpha"] + fit["beta"]) * variance_forecasts[-1]
        )
    assert (fit["next_hour_vol"] ** 2, fit["next_day_vol"] ** 2) == approx(
        (variance_forecasts[0], sum(variance_forecasts))
    )


def test_garch_forecast_is_robust_to_single_price_outlier(spark):
    clean = np.random.default_rng(10).normal(0, 0.01, 3000)
    spiked = np.concatenate([clean[:1000], [9.0, -0.9], clean[1000:]])
    fits = volatility.fit_garch_models(
        make_returns_panel(spark, {"CLEAN": clean, "SPIKED": spiked})
    )
    assert values(fits, "mean_ret") == approx([clean.mean(), spiked.mean()])
    assert values(fits, "next_day_vol") == approx([0.01 * 24**0.5] * 2, rel=0.1)


def test_garch_fits_are_stationary_and_no_worse_than_grid_search(spark, any_data):
    active = (
        to_pandas(run_sql_file("build_hourly_panel", any_data))
        .query("is_active")
        .sort_values("timestamp")
    )
    fits = collect_records(models.volatility_model_fit(spark, any_data))
    assert {fit["symbol"] for fit in fits} == set(active.symbol[active.ret_1h.notna()])
    assert sum(fit["reason"] is None for fit in fits) > 5
    for fit in fits:
        returns = active.ret_1h[active.symbol == fit["symbol"]].dropna()
        assert fit["mean_ret"] == approx(returns.mean())
        if fit["reason"]:
            continue
        shocks, long_run_variance, dof = (
            returns.to_numpy() - fit["drift"],
            fit["long_run_vol"] ** 2,
            fit["tail_dof"],
        )
        grid_log_likelihoods = [
            log_likelihood(
                shocks,
                garch_variances(
                    shocks, long_run_variance * (1 - alpha - beta), alpha, beta
                )[:-1],
                dof,
            )
            for alpha in (0, 0.02, 0.05, 0.1, 0.2, 0.4)
            for beta in (0, 0.3, 0.5, 0.7, 0.8, 0.9, 0.97)
            if alpha + beta < 1
        ]
        assert fit["log_likelihood"] >= max(grid_log_likelihoods) - 0.1
        assert (
            fit["omega"] > 0 and fit["alpha"] + fit["beta"] < 1 and fit["as_of"] > START
        )
