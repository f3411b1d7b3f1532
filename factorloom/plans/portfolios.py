"""Jobs that build strategy positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factorloom.functions.numeric import is_positive
from factorloom.operators.calendar import with_date_index
from factorloom.operators.portfolios import (
    buffered_book,
    capped_weights,
    neutral_book,
    with_trades,
)
from factorloom.operators.resample import monthly_closes
from factorloom.operators.returns import distinct_bars, return_panel
from factorloom.operators.signals import complete_signals
from factorloom.operators.universe import current_exchanges
from factorloom.plans.common import FIVE_YEARS, load_standard_signals, load_full_panel
from factorloom.sources.dataset import Dataset
from factorloom.strategies import momentum, reversal


def momentum_book_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly momentum positions for 2020-2024: long past winners, short past losers."""
    return momentum("monthly").book(_load_five_year_bars(spark, data_dir, "monthly"))


def momentum_book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily momentum positions for 2020-2024: long past winners, short past losers."""
    return momentum("daily").book(_load_five_year_bars(spark, data_dir, "daily"))


def reversal_book_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily reversal positions for 2020-2024: long recent losers, short recent winners."""
    return reversal("daily").book(_load_five_year_bars(spark, data_dir, "daily"))


def reversal_book_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly reversal positions for 2020-2024: long recent losers, short recent winners."""
    return reversal("monthly").book(_load_five_year_bars(spark, data_dir, "monthly"))


def latest_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly momentum and daily reversal holdings as of the end of 2024."""
    dataset = Dataset(spark, data_dir)
    momentum_df = momentum("monthly").latest_portfolio(
        dataset.bars("monthly", *FIVE_YEARS)
    )
    reversal_df = reversal("daily").latest_portfolio(dataset.bars("daily", *FIVE_YEARS))
    return momentum_df.select(lit("momentum").alias("strategy"), "*").unionByName(
        reversal_df.select(lit("reversal").alias("strategy"), "*")
    )


def momentum_from_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly momentum positions from month-end daily closes, not vendor monthly bars."""
    return momentum("monthly")(
        return_panel(monthly_closes(Dataset(spark, data_dir).bars("daily")))
    )


def exchange_neutral_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly momentum positions with long and short legs balanced within each exchange."""
    exchanges = current_exchanges(Dataset(spark, data_dir).asset_records())
    signals = load_standard_signals(spark, data_dir, "monthly", "mom").join(
        exchanges, "ticker"
    )
    return neutral_book(signals, "mom", "exchange")


def buffered_momentum_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly momentum positions with a buffer to reduce turnover.

    A stock is held until it leaves the top three (long) or bottom three (short) deciles.
    """
    panel = with_date_index(load_full_panel(spark, data_dir, "monthly"))
    return buffered_book(
        complete_signals(panel, mom=momentum("monthly").lookback), "mom"
    )


def capped_liquidity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each month's stocks by traded value, capped at three times the equal weight."""
    is_traded = is_positive("close") & is_positive("volume")
    bars = Dataset(spark, data_dir).bars("monthly").filter(is_traded)
    traded = bars.select(
        "date", "ticker", (col("close") * col("volume")).alias("traded_value")
    )
    return capped_weights(distinct_bars(traded), "traded_value")


def rebalance_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rebalancing trades between consecutive daily reversal portfolios."""
    book = reversal("daily").book(Dataset(spark, data_dir).bars("daily"))
    trades = with_trades(book).filter(col("trade") != 0)
    return trades.select("date", "ticker", "previous_weight", "weight", "trade")


def _load_five_year_bars(
    spark: SparkSession, data_dir: str, frequency: str
) -> DataFrame:
    return Dataset(spark, data_dir).bars(frequency, *FIVE_YEARS)
