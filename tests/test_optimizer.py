"""Tests for the factor risk model and the portfolio optimizer that uses it."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, concat, lit, posexplode, substring

from factorloom.models import optimizer
from factorloom.models.optimizer import Mandate, optimize_book
from factorloom.models.risk_model import estimate_risk_model
from factorloom.operators.universe import filter_investable_as_of
from factorloom.plans.common import load_standard_signals
from factorloom.plans.models import risk_model_book
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import materialize
from tests.support import assert_same_rows

JUNE = date(2024, 6, 1)


@pytest.fixture(scope="module")
def model(market):
    risk_model = estimate_risk_model(market.bars("daily"), market.asset_records())
    return replace(risk_model, stocks=materialize(risk_model.stocks))


@pytest.fixture(scope="module")
def book(spark, market, model) -> pd.DataFrame:
    book_df = risk_model_book(spark, market.folder)
    return book_df.join(model.stocks, ["date", "ticker"], "left").toPandas()


def compute_turnover_lower_bound(month_pdf: pd.DataFrame) -> float:
    """Return a lower bound on the turnover required by the month's exits and exposure limits.

    By weak duality, any factor multipliers give a valid bound. The trades only help to tighten it.
    """
    in_model = month_pdf["exposures"].notna()
    exposures = np.stack(month_pdf.loc[in_model, "exposures"])
    trades = month_pdf.loc[in_model, "trade"].to_numpy()
    book_exposures = month_pdf.loc[in_model, "weight"].to_numpy() @ exposures
    at_limit = np.abs(book_exposures) > Mandate.exposure - 1e-8
    duals = np.linalg.lstsq(
        exposures[trades != 0] * at_limit, -np.sign(trades[trades != 0])
    )[0]
    excess = (
        duals @ (book_exposures - trades @ exposures)
        - Mandate.exposure * np.abs(duals).sum()
    )
    return (
        month_pdf.loc[~in_model, "trade"].abs().sum()
        + max(0, excess) / np.abs(exposures @ duals).max()
    )


def test_risk_forecast_uses_only_prior_bars(market, model):
    truncated_model = estimate_risk_model(
        market.bars("daily", end=date(2024, 5, 31)), market.asset_records()
    )
    assert truncated_model.factors == model.factors
    np.testing.assert_allclose(
        truncated_model.covariances[JUNE], model.covariances[JUNE], atol=1e-10
    )
    actual_df, expected_df = (
        risk_model.stocks.where(col("date") == JUNE).select(
            "ticker", "variance", posexplode("exposures")
        )
        for risk_model in (truncated_model, model)
    )
    assert not expected_df.isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_forecast_market_variance_approximates_realized_variance(market, model):
    stocks_pdf = model.stocks.where(col("date") == JUNE).toPandas()
    exposure = np.stack(stocks_pdf["exposures"]).mean(axis=0)
    specific_var = stocks_pdf["variance"].mean() / len(stocks_pdf)
    forecast_var = exposure @ model.covariances[JUNE] @ exposure + specific_var
    future_bars_pdf = (
        market.bars("daily", JUNE)
        .where("close > 0 AND close < 1e9")
        .distinct()
        .toPandas()
    )
    prices_pdf = future_bars_pdf.pivot(
        index="date", columns="ticker", values="close"
    ).filter(stocks_pdf["ticker"])
    realized_var = (
        21 * prices_pdf.ffill().pct_change().clip(-0.5, 0.5).mean(axis=1).var()
    )
    assert 0.5 < forecast_var / realized_var < 2


def test_exposures_stay_within_limit(book):
    assert book["date"].nunique() >= 12
    for _, month_pdf in book.dropna(subset="exposures").groupby("date"):
        exposures = month_pdf["weight"].to_numpy() @ np.stack(month_pdf["exposures"])
        assert np.abs(exposures).max() <= Mandate.exposure + 1e-7


def test_each_exchange_has_a_factor_and_respects_exposure_limit(spark, market):
    exchange = concat(lit("X"), substring("id", 4, 9).cast("int") % 12)
    records_df = market.asset_records().withColumn("exchange", exchange)
    model = estimate_risk_model(market.bars("daily", end=JUNE), records_df)
    assert {f"X{i}" for i in range(12)} < set(model.factors)

    signals_df = load_standard_signals(spark, market.folder, "monthly", "mom").where(
        col("date") == JUNE
    )
    book_df = optimize_book(model, signals_df, "mom", Mandate(exposure=0.001))
    by_exchange = (
        filter_investable_as_of(book_df, records_df)
        .toPandas()
        .groupby("exchange")["weight"]
    )
    assert len(by_exchange) > 8 and by_exchange.sum().abs().max() <= 0.001 + 1e-7


def test_trades_sum_to_weights_and_respect_turnover_limit(book):
    pivoted_pdf = book.pivot(
        index="date", columns="ticker", values=["trade", "weight"]
    ).fillna(0)
    np.testing.assert_allclose(
        pivoted_pdf["trade"].cumsum(), pivoted_pdf["weight"], atol=1e-12
    )
    for _, month_pdf in book.groupby("date"):
        max_turnover = max(Mandate.turnover, compute_turnover_lower_bound(month_pdf))
        assert month_pdf["trade"].abs().sum() <= max_turnover + 1e-9
        assert (
            month_pdf["over_turnover"] == (max_turnover > Mandate.turnover + 1e-9)
        ).all()
    assert pivoted_pdf["weight"].abs().sum(axis=1).iloc[-1] > Mandate.gross / 4
    assert (book.loc[book["exposures"].isna(), "weight"] == 0).all()


def test_unconstrained_book_matches_mean_variance_optimum(spark, market, model):
    signals_df = load_standard_signals(spark, market.folder, "monthly", "mom").where(
        col("date") == JUNE
    )
    unconstrained_df = optimize_book(
        model, signals_df, "mom", Mandate(exposure=100, turnover=100)
    )
    book_pdf = (
        unconstrained_df.join(model.stocks, BAR_KEY)
        .join(signals_df, BAR_KEY, "left")
        .toPandas()
    )

    exposures = np.stack(book_pdf["exposures"])
    specific_var = book_pdf["variance"].to_numpy()
    z_scores = (book_pdf["mom"] - book_pdf["mom"].mean()) / book_pdf["mom"].std()
    alpha = z_scores.clip(-3, 3).fillna(0) * np.sqrt(specific_var)
    covariance = exposures @ model.covariances[JUNE] @ exposures.T + np.diag(
        specific_var
    )
    expected = (
        np.linalg.solve(covariance, alpha)
        * Mandate.gross
        / np.abs(alpha / specific_var).sum()
    )
    np.testing.assert_allclose(book_pdf["weight"], expected, atol=1e-9)


def test_optimizer_converges_to_same_book_from_poor_warm_start(
    spark, market, model, monkeypatch
):
    signals_df = load_standard_signals(spark, market.folder, "monthly", "mom")
    period_signals_df = signals_df.where(col("date").between(JUNE, date(2024, 7, 1)))
    expected_df = optimize_book(model, period_signals_df, "mom")
    monkeypatch.setattr(optimizer, "WARM_START_STOCKS", 25)
    assert_same_rows(optimize_book(model, period_signals_df, "mom"), expected_df)


def test_exposure_limits_take_priority_over_turnover_limit(
    spark, market, model, caplog
):
    signals_df = load_standard_signals(spark, market.folder, "monthly", "mom")
    period_signals_df = signals_df.where(col("date").between(JUNE, date(2024, 10, 1)))
    reduced_model = replace(
        model, stocks=model.stocks.where("date < '2024-10-01' OR ticker < 'T20'")
    )
    mandate = Mandate(exposure=1e-4, turnover=0.1)
    october_df = optimize_book(reduced_model, period_signals_df, "mom", mandate).where(
        "date = '2024-10-01'"
    )
    october_pdf = october_df.join(model.stocks, ["date", "ticker"]).toPandas()
    assert (
        "past its limit in 2024-10-01" in caplog.text
        and october_pdf["trade"].abs().sum() > 0.1
    )
    assert october_pdf["over_turnover"].all()
    assert (
        np.abs(
            october_pdf["weight"].to_numpy() @ np.stack(october_pdf["exposures"])
        ).max()
        <= 1e-4 + 1e-9
    )
