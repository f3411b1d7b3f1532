"""Jobs that build research panels and trading calendars from stored prices."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from factorloom.frequency import FREQUENCY_NAMES
from factorloom.operators.calendar import number_dates
from factorloom.operators.resample import monthly_bars
from factorloom.operators.returns import load_returns
from factorloom.operators.splits import adjusted_and_unadjusted_returns
from factorloom.operators.universe import membership_periods
from factorloom.plans.common import (
    FINAL_YEAR,
    FIVE_YEARS,
    create_empty_warehouse,
    restated_bars,
)
from factorloom.sources.dataset import Dataset


def load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily bars for 2024 with simple returns per ticker."""
    return load_returns(Dataset(spark, data_dir), "daily", *FINAL_YEAR)


def load_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly bars for 2020 through 2024 with simple returns per ticker."""
    return load_returns(Dataset(spark, data_dir), "monthly", *FIVE_YEARS)


def split_adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted daily returns alongside the unadjusted returns."""
    returns = adjusted_and_unadjusted_returns(
        restated_bars(Dataset(spark, data_dir), "daily")
    )
    return returns.withColumnsRenamed(
        {"true_ret": "adjusted_ret", "false_ret": "unadjusted_ret"}
    )


def stack_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format prices to one row per date and ticker, and store the result."""
    return create_empty_warehouse(spark).stacked_prices(
        Dataset(spark, data_dir).wide_prices()
    )


def clean_prices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the second vendor's prices as a daily return panel without nulls."""
    return _cache_and_reload_clean_prices(Dataset(spark, data_dir), "daily")


def clean_prices_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the second vendor's month-end closes as a return panel without nulls."""
    return _cache_and_reload_clean_prices(Dataset(spark, data_dir), "monthly")


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed trading calendar for each core table, with ticker counts per date."""

    def build_calendar(frequency: str) -> DataFrame:
        bars = Dataset(spark, data_dir).bars(frequency)
        dates = number_dates(
            bars.groupBy("date").agg(count_distinct("ticker").alias("tickers"))
        )
        frequency_col = lit(frequency).alias("frequency")
        return dates.select(
            frequency_col, "date", "date_idx", "previous_date", "tickers"
        )

    return reduce(DataFrame.unionByName, map(build_calendar, FREQUENCY_NAMES))


def daily_to_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily core table to monthly bars."""
    return monthly_bars(Dataset(spark, data_dir).bars("daily"))


def universe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's universe membership periods, for research without survivorship bias."""
    return membership_periods(Dataset(spark, data_dir).asset_records())


def _cache_and_reload_clean_prices(dataset: Dataset, frequency: str) -> DataFrame:
    """Store the cleaned prices and read back the stored copy."""
    warehouse = create_empty_warehouse(dataset.spark)
    warehouse.clean_prices(dataset.stacked_prices(), frequency)
    return warehouse.clean_prices(dataset.stacked_prices(), frequency)
