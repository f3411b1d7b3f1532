"""Jobs that evaluate the books of positions that researchers have submitted."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from factorloom.frequency import Frequency
from factorloom.models.alphas import estimate_factor_alphas, factor_returns
from factorloom.models.bootstrap import bootstrap_means
from factorloom.models.value_at_risk import value_at_risk
from factorloom.operators import books
from factorloom.operators.accounts import paper_accounts
from factorloom.operators.books import BOOK_KEY
from factorloom.operators.costs import net_returns
from factorloom.operators.pnl import (
    with_cumulative_returns,
    drawdown_periods,
    summarize_performance,
    period_returns,
)
from factorloom.operators.round_trips import round_trips
from factorloom.plans.common import load_full_panel
from factorloom.sources.dataset import Dataset


def book_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's P&L over its date range. Books with an unknown frequency are reported."""
    return with_cumulative_returns(_load_book_returns(spark, data_dir), BOOK_KEY)


def unevaluable_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books excluded from evaluation because no bars are stored at their frequency."""
    return books.filter_unknown_frequency(Dataset(spark, data_dir).books())


def book_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's returns net of transaction costs of ten basis points of traded value."""
    return net_returns(_load_priced_holdings(spark, data_dir), BOOK_KEY)


def book_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total return, annual mean and volatility, Sharpe ratio and max drawdown per book."""
    group_key = [*BOOK_KEY, "periods_per_year"]
    returns = period_returns(_load_priced_holdings(spark, data_dir), group_key)
    return summarize_performance(returns, col("periods_per_year"), group_key).drop(
        "periods_per_year"
    )


def book_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's drawdown periods with their depth, duration and recovery date."""
    return drawdown_periods(_load_book_returns(spark, data_dir), BOOK_KEY)


def book_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each book's tickers by return contribution, broken down by long and short side."""
    return books.attribution(_load_priced_holdings(spark, data_dir))


def bootstrap_book_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's mean return, standard error and confidence interval (1,000 resamples)."""
    return bootstrap_means(_load_book_returns(spark, data_dir), "book_id")


def book_factor_alphas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's alpha and its betas to the market, momentum and reversal factors."""

    def load_factor_returns(frequency: Frequency) -> DataFrame:
        factors = factor_returns(
            load_full_panel(spark, data_dir, frequency.value), frequency
        )
        return factors.withColumn("periods_per_year", lit(frequency.periods_per_year))

    returns = period_returns(
        _load_priced_holdings(spark, data_dir), [*BOOK_KEY, "periods_per_year"]
    )
    factor_lookup = broadcast(
        reduce(DataFrame.unionByName, map(load_factor_returns, Frequency))
    )
    return estimate_factor_alphas(
        returns.join(factor_lookup, ["periods_per_year", "date"], "left"), BOOK_KEY
    )


def book_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily book's one-day value at risk (one-year lookback) and its breaches."""
    data = Dataset(spark, data_dir)
    positions = books.filter_to_book_range(
        data.book_positions(), books.filter_by_frequency(data.books(), "daily")
    )
    return value_at_risk(
        books.aggregate_lots(positions), load_full_panel(spark, data_dir, "daily")
    )


def paper_trading_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each daily book as an account of cash and shares that trades at the open."""
    data = Dataset(spark, data_dir)
    daily_books = books.filter_by_frequency(data.books(), "daily")
    return paper_accounts(daily_books, data.book_positions(), data.bars("daily"))


def book_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each book's entries to exits (FIFO) and compute the stock's holding-period return."""
    data = Dataset(spark, data_dir)
    return round_trips(data.books(), data.book_positions(), data)


def book_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's long, short, gross and net exposure and its turnover by date."""
    return books.exposures(Dataset(spark, data_dir).book_positions())


def position_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the books that are long or short each stock on each date."""
    return books.crowding(Dataset(spark, data_dir).book_positions())


def _load_priced_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return books.priced_holdings(data.books(), data.book_positions(), data)


def _load_book_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.book_returns(_load_priced_holdings(spark, data_dir))
