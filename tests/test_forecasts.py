"""Tests for return and volatility models, using brute-force references or held-out data."""

from datetime import date
from threading import Barrier

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sin, when

from factorloom.models.bootstrap import bootstrap_means
from factorloom.models.classifier import predict_winner_probabilities
from factorloom.models.ranking import FEATURES, ranking_examples, walk_forward_scores
from factorloom.models.regression import signal_premiums
from factorloom.models.volatility import fit_garch
from factorloom.plans import common_sql as sql
from factorloom.plans import models
from factorloom.plans.books import bootstrap_book_means
from factorloom.plans.books_sql import BOOK_SERIES
from factorloom.sources.dataset import Dataset
from tests.market import write_tables
from tests.support import (
    assert_same_rows,
    bars_shuffled,
    column,
    day,
    frame,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def examples(market) -> pd.DataFrame:
    signals_pdf = run_sql(
        sql.signals(sql.MONTHLY, **models.PAST_RETURNS), market.folder
    ).to_pandas()
    return signals_pdf.assign(one=1.0).sort_values(
        ["date", "ticker"], ignore_index=True
    )


def inputs(examples: pd.DataFrame) -> np.ndarray:
    return examples[["one", *models.PAST_RETURNS]].to_numpy()


def test_walk_forward_forecast_matches_ridge_fit_on_prior_dates(
    spark, market, examples
):
    expected = []
    for forecast_date, test_pdf in examples.groupby("date"):
        train_pdf = examples[examples["date"] < forecast_date]
        if len(train_pdf) >= 50:
            augmented = np.vstack([inputs(train_pdf), np.eye(4)[1:]]), np.append(
                train_pdf["ret"], [0, 0, 0]
            )
            forecasts = inputs(test_pdf) @ np.linalg.lstsq(*augmented)[0]
            expected += [(forecast, len(train_pdf)) for forecast in forecasts]
    result_df = models.walk_forward_forecast(spark, market.folder).orderBy(
        "date", "ticker"
    )
    actual = result_df.select("forecast", "train_rows").collect()
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_classifier_minimizes_regularized_log_loss(spark, market, examples):
    returns = examples["ret"].round(10)
    labels = returns > returns.groupby(examples["date"]).transform(
        "quantile", 0.5, "lower"
    )
    is_train = examples["date"] < date(2024, 1, 1)
    result_pdf = (
        models.winner_classifier(spark, market.folder)
        .orderBy("date", "ticker")
        .toPandas()
    )
    assert result_pdf["winner"].tolist() == labels[~is_train].tolist()

    log_odds = np.log(result_pdf["probability"] / (1 - result_pdf["probability"]))
    coefficients, residual_ss, *_ = np.linalg.lstsq(
        inputs(examples[~is_train]), log_odds
    )
    errors = (
        1 / (1 + np.exp(-inputs(examples[is_train]) @ coefficients)) - labels[is_train]
    )
    gradient = errors.to_numpy() @ inputs(examples[is_train]) + [0, *coefficients[1:]]
    assert residual_ss < 1e-20 and np.abs(gradient).max() < 1e-9


def test_classifier_returns_no_rows_for_single_class_training_data(spark):
    rows = [(day(n), ticker, 0.0, 1.0) for n in (1, 2) for ticker in "AB"]
    constant_df = frame(spark, rows, "date date, ticker string, ret double, x double")
    assert predict_winner_probabilities(constant_df, ["x"], split=day(2)).isEmpty()


def test_regression_returns_null_for_undefined_estimates(spark):
    cases = [
        lambda n: (n, n * n, 1 + 2 * n - 3 * n * n),
        lambda n: (n, n * n, 0.1),
        lambda n: (n, 0.1, n),
        lambda n: (n, 2 * n, n),
    ]
    rows = [
        (day(day_num), *case(n))
        for day_num, case in enumerate(cases, 1)
        for n in range(11)
    ]
    signals_df = frame(spark, rows, "date date, a double, b double, ret double")
    fits_df = signal_premiums(signals_df, "a", "b")
    exact, constant_target, constant_feature, collinear = (
        fit[2:] for fit in to_sorted_tuples(fits_df)
    )
    assert exact == pytest.approx((1, 2, -3, 1))
    assert constant_target == pytest.approx((0.1, 0, 0, None))
    assert constant_feature == collinear == (None,) * 4


def compute_garch_loss(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple:
    long_run_variance = variance = np.mean(returns**2)
    loss = 0.0
    for ret in returns:
        loss = loss + np.log(variance) + ret**2 / variance
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * ret**2 + beta * variance
        )
    return loss / len(returns), variance


def test_garch_loss_is_within_tolerance_of_grid_search(spark, market):
    returns_pdf = (
        run_sql(sql.DAILY_RETURNS, market.folder).to_pandas().sort_values("date")
    )
    returns_by_ticker = {
        ticker: pdf["ret"].to_numpy() for ticker, pdf in returns_pdf.groupby("ticker")
    }
    fits = models.volatility_model(spark, market.folder).collect()
    assert {fit.ticker for fit in fits} == set(returns_by_ticker) - {"T04", "T06"}

    persistence, alpha_share = np.meshgrid(
        np.linspace(0, 0.999, 80), np.linspace(0, 1, 80) ** 2
    )
    for fit in fits:
        returns = returns_by_ticker[fit.ticker]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.n, fit.long_run_variance) == pytest.approx(
            (len(returns), np.mean(returns**2))
        )
        assert (fit.loss, fit.next_variance) == pytest.approx(
            compute_garch_loss(returns, fit.alpha, fit.beta)
        )
        grid_losses, _ = compute_garch_loss(
            returns, persistence * alpha_share, persistence * (1 - alpha_share)
        )
        assert fit.loss <= min(grid_losses.min() + 0.005, grid_losses[0, 0] + 1e-12)


def test_garch_fit_recovers_simulation_parameters(spark):
    variance, rows = 1e-4, []
    for day_num, shock in enumerate(np.random.default_rng(0).standard_normal(6000)):
        rows.append(("A", day(day_num), np.sqrt(variance) * shock))
        variance = 0.05e-4 + 0.1 * rows[-1][2] ** 2 + 0.85 * variance
    fit = fit_garch(frame(spark, rows, "ticker string, date date, ret double")).first()
    assert (fit.alpha, fit.beta) == pytest.approx((0.1, 0.85), abs=0.03)


def test_bootstrap_standard_errors_match_analytic_values(spark, market):
    returns_by_book = (
        run_sql(BOOK_SERIES, market.folder)
        .to_pandas()
        .groupby("book_id")["portfolio_ret"]
    )
    estimates = bootstrap_book_means(spark, market.folder).collect()
    assert len(estimates) == (returns_by_book.size() >= 10).sum() < len(returns_by_book)
    for row in estimates:
        returns = returns_by_book.get_group(row.book_id).to_numpy()
        assert (row.periods, row.mean_ret) == pytest.approx(
            (len(returns), returns.mean())
        )
        assert row.std_error == pytest.approx(
            returns.std() / np.sqrt(len(returns)), rel=0.15
        )
        assert row.mean_low <= row.mean_ret <= row.mean_high


def test_bootstrap_is_deterministic_and_constant_series_has_zero_error(spark):
    rows = [(book, day(n), 0.1 + book * n) for book in (0, 1) for n in range(13)]
    returns_df = frame(spark, rows, "book long, date date, portfolio_ret double")
    estimates = to_sorted_tuples(bootstrap_means(returns_df, "book"))
    assert estimates == to_sorted_tuples(
        bootstrap_means(returns_df.repartition(5), "book")
    )
    _, _, mean, std_error, ci_low, ci_high = estimates[0]
    assert std_error == 0 and ci_low == mean == ci_high


@pytest.fixture(scope="module")
def bent_market(spark, tmp_path_factory) -> Dataset:
    """Synthetic prices with a nonlinear signal: a large move in either direction predicts a gain."""
    rng, rows = np.random.default_rng(0), []
    prices, returns = np.full(40, 50.0), np.zeros(40)
    for bar_date in pd.bdate_range("2023-05-01", "2024-03-29").date:
        returns = np.where(np.abs(returns) > 0.02, 0.01, -0.005) + rng.normal(
            0, 0.02, 40
        )
        prices = prices * (1 + returns)
        for i, price in enumerate(prices):
            volume = rng.choice([1e4, 2e4, 0.0, np.nan])
            rows.append(
                {"ticker": f"T{i}", "date": bar_date, "close": price, "volume": volume}
            )
    data_dir = write_tables(
        tmp_path_factory.mktemp("bent"), daily_bars=rows + rows[:99]
    )
    return Dataset(spark, data_dir)


def test_learned_ranking_is_profitable_out_of_sample(spark, bent_market):
    pnl_df = models.learned_ranking_backtest(spark, bent_market.folder)
    assert {pnl_date.year for pnl_date in column(pnl_df, "date")} == {2024}
    assert np.mean(column(pnl_df, "portfolio_ret")) > 0.008


def test_walk_forward_scores_all_test_rows_with_small_training_set(bent_market):
    examples_df = ranking_examples(bent_market.bars("daily"))
    subset_df = (
        examples_df.where("year(date) = 2023")
        .limit(30)
        .union(examples_df.where("year(date) = 2024"))
    )
    assert walk_forward_scores(subset_df, trees=1).count() == subset_df.count() - 30


def test_scores_have_no_lookahead_bias(bent_market):
    bars_df = bent_market.bars("daily")
    cutoff_date = date(2024, 2, 1)
    multiplier = when(
        col("date") >= cutoff_date, 1 + F.abs(F.hash("ticker", "date") % 3)
    ).otherwise(1)
    perturbed_df = bars_df.withColumns(
        {name: col(name) * multiplier for name in ("close", "volume")}
    )
    expected_df, actual_df = (
        walk_forward_scores(ranking_examples(df), trees=3)
        .where(col("date") <= cutoff_date)
        .drop("ret")
        for df in (bars_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_ranking_features_shuffle_bars_once(bent_market, monkeypatch):
    bars_df = bent_market.bars("daily")
    with bars_shuffled(monkeypatch, least_doubles=2) as shuffle_row_counts:
        ranking_examples(bars_df)
    assert sum(shuffle_row_counts) < 1.2 * bars_df.count()


def test_forests_train_concurrently_and_match_sequential_scores(spark, monkeypatch):
    feature_cols = (
        sin(col("id") * n).alias(f"{name}_z") for n, name in enumerate(FEATURES, 1)
    )
    key_exprs = "make_date(int(2021 + id % 3), 1, 1) AS date", "string(id) AS ticker"
    df = spark.range(300).selectExpr(
        "id", *key_exprs, "sin(id) AS ret", "sin(id) AS ret_z"
    )
    df = df.select("*", *feature_cols).drop("id")
    barrier = Barrier(2, timeout=60)
    original_fit = RandomForestRegressor.fit

    def fit_after_barrier(estimator, train_df):
        barrier.wait()
        return original_fit(estimator, train_df)

    with monkeypatch.context() as patch:
        patch.setattr(RandomForestRegressor, "fit", fit_after_barrier)
        concurrent_df = walk_forward_scores(df, trees=2, depth=2)
    monkeypatch.setattr("factorloom.models.ranking._PARTITIONS_PER_CORE", 0)
    assert_same_rows(concurrent_df, walk_forward_scores(df, trees=2, depth=2))
