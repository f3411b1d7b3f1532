"""Jobs that fit return and risk models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.backtest import Backtest
from factorloom.models import regression, volatility
from factorloom.models.classifier import predict_winner_probabilities
from factorloom.models.clusters import cluster_tickers
from factorloom.models.optimizer import optimize_book
from factorloom.models.peers import nearest_peers
from factorloom.models.principal import principal_loadings
from factorloom.models.ranking import ranking_examples, walk_forward_scores
from factorloom.models.risk_model import estimate_risk_model
from factorloom.models.risk_parity import equal_risk_weights, latest_constituents
from factorloom.models.vectors import comovement_vectors, holding_vectors
from factorloom.operators.calendar import Calendar
from factorloom.operators.deciles import long_short
from factorloom.operators.signals import complete_signals
from factorloom.plans.common import load_standard_signals, load_full_panel
from factorloom.sources.dataset import Dataset

# Trailing log return features for the monthly models, mapped to their lookbacks in months.
PAST_RETURNS = {"last_month": 1, "half_year": 6, "eleven_months": 11}


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling beta to the equal-weighted market over 63 daily returns."""
    return regression.rolling_betas(load_full_panel(spark, data_dir, "daily"))


def cross_section_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily momentum and reversal premiums by cross-sectional regression."""
    signals = load_standard_signals(spark, data_dir, "daily", "mom", "rev")
    return regression.signal_premiums(signals, "mom", "rev")


def signal_premium_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily momentum and reversal premiums with their means and t-statistics."""
    coefficients = cross_section_regression(spark, data_dir)
    return regression.mean_premiums(
        coefficients, ["intercept", "mom_slope", "rev_slope"]
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly returns with a walk-forward ridge regression fitted only on past data."""
    examples = complete_signals(
        load_full_panel(spark, data_dir, "monthly"), **PAST_RETURNS
    )
    return regression.walk_forward_ridge(examples, list(PAST_RETURNS))


def winner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2024 data and predict the probability of above-median returns in later months."""
    examples = complete_signals(
        load_full_panel(spark, data_dir, "monthly"), **PAST_RETURNS
    )
    return predict_winner_probabilities(
        examples, list(PAST_RETURNS), split=date(2024, 1, 1)
    )


def learned_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily long-short decile P&L for a random forest ranking retrained every year."""
    scores = walk_forward_scores(
        ranking_examples(Dataset(spark, data_dir).bars("daily"))
    )
    return Backtest(
        long_short(scores, "score", breadth=Calendar.of(scores).breadth)
    ).pnl()


def decayed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's annualized EWMA volatility per day, using its full history to date."""
    return volatility.ewma_volatility(load_full_panel(spark, data_dir, "daily"))


def volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1, 1) model per stock and forecast the next day's variance."""
    return volatility.fit_garch(load_full_panel(spark, data_dir, "daily"))


def principal_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's loading on the first principal component of daily returns."""
    return principal_loadings(
        comovement_vectors(load_full_panel(spark, data_dir, "daily"))
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five most correlated peers as candidates for hedging or pairs trading."""
    return nearest_peers(comovement_vectors(load_full_panel(spark, data_dir, "daily")))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks into eight groups by return comovement, as a proxy for sectors."""
    return cluster_tickers(
        comovement_vectors(load_full_panel(spark, data_dir, "daily"))
    )


def risk_parity_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each submitted book's latest holdings for equal risk contribution."""
    constituents = latest_constituents(Dataset(spark, data_dir).book_positions())
    return equal_risk_weights(
        constituents, holding_vectors(load_full_panel(spark, data_dir, "daily"))
    )


def risk_model_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize a monthly momentum book with a factor risk model and exposure and turnover limits."""
    dataset = Dataset(spark, data_dir)
    risk_model = estimate_risk_model(dataset.bars("daily"), dataset.asset_records())
    return optimize_book(
        risk_model, load_standard_signals(spark, data_dir, "monthly", "mom"), "mom"
    )
