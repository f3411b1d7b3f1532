"""Individual steps of the pipeline from raw bars to profit and loss.

These jobs expose intermediate results for debugging: input rows, rows a merge would insert,
decile assignments and per-position returns. Most use the monthly momentum strategy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lag

from factorloom.backtest import compute_position_returns
from factorloom.functions.dates import month_label, utc_date
from factorloom.functions.quantiles import TOP_BIN
from factorloom.operators.deciles import decile_portfolios, long_short
from factorloom.operators.feed import normalize, filter_by_frequency
from factorloom.operators.pnl import (
    with_cumulative_returns,
    contribution,
    period_returns,
)
from factorloom.operators.resample import month_end_closes
from factorloom.operators.returns import distinct_bars, ticker_window
from factorloom.operators.rows import lowercased, without_nulls
from factorloom.operators.signals import log_return, with_signals, with_trailing_sums
from factorloom.operators.universe import (
    attribute_text,
    flatten_assets,
    filter_to_universe,
    is_investable,
    build_universe,
)
from factorloom.operators.windows import SlidingWindows
from factorloom.plans.common import (
    FINAL_YEAR,
    create_empty_warehouse,
    load_standard_signals,
    create_warehouse_with_bars,
    load_full_panel,
)
from factorloom.sources.dataset import Dataset
from factorloom.strategies import follow_last_move, momentum, reversal
from factorloom.warehouse.ingest import ingest_bars
from factorloom.warehouse.merge import find_new_bars

_MOMENTUM = momentum("monthly")
_REVERSAL = reversal("monthly")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily core table as stored, including duplicates."""
    return Dataset(spark, data_dir).bars("daily")


def table_create_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a core table from the monthly bars, then call create again as a no-op."""
    core_table = create_empty_warehouse(spark).core_table("monthly")
    core_table.create(Dataset(spark, data_dir).bars("monthly"))
    core_table.create()
    return core_table.read()


def table_create_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty core table with a defined schema and append the monthly bars."""
    core_table = create_empty_warehouse(spark).core_table("monthly")
    core_table.create()
    core_table.append(Dataset(spark, data_dir).bars("monthly"))
    return core_table.read()


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a monthly core table with its own deduplicated rows."""
    core_table = create_empty_warehouse(spark).core_table("monthly")
    core_table.create(Dataset(spark, data_dir).bars("monthly"))
    core_table.overwrite(distinct_bars(core_table.read()))
    return core_table.read()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the daily bar columns that a strategy needs."""
    return Dataset(spark, data_dir).bars("daily").select("date", "ticker", "close")


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily bars in the date range used for a 2024 study."""
    return Dataset(spark, data_dir).bars("daily", *FINAL_YEAR)


def assets_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all asset records to the universe table schema."""
    return flatten_assets(Dataset(spark, data_dir).asset_records())


def join_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct assets for each combination of attributes."""
    records = (
        Dataset(spark, data_dir)
        .asset_records()
        .select("id", attribute_text().alias("text"))
    )
    return records.groupBy("text").agg(count_distinct("id").alias("assets"))


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investable assets in each snapshot."""
    investable = Dataset(spark, data_dir).asset_records().filter(is_investable())
    return investable.select("snapshot_date", "id", "symbol").distinct()


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows and distinct timestamps per UTC date."""
    by_date = (
        Dataset(spark, data_dir).feed().groupBy(utc_date("timestamp").alias("date"))
    )
    return by_date.agg(
        count("*").alias("n_rows"), count_distinct("timestamp").alias("timestamps")
    )


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the daily feed to the core table schema."""
    return normalize(filter_by_frequency(Dataset(spark, data_dir).feed(), "daily"))


def semi_join_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily feed to tickers in the current universe."""
    universe = build_universe(Dataset(spark, data_dir).asset_records())
    return filter_to_universe(bars_normalize(spark, data_dir), universe)


def anti_join_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed rows whose (ticker, date) key is not in the core table."""
    return find_new_bars(
        bars_normalize(spark, data_dir), Dataset(spark, data_dir).bars("daily")
    )


def ingest_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the monthly feed into the core table and return inserted row counts per batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_bars(dataset, "monthly")
    return ingest_bars(
        warehouse, dataset.feed(), dataset.asset_records(), "monthly"
    ).by_batch


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second vendor's prices with lowercase column names."""
    return lowercased(Dataset(spark, data_dir).stacked_prices())


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows containing nulls from the second vendor's prices. NaN values are kept."""
    return without_nulls(lowercase_columns(spark, data_dir))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the second vendor's rows per ticker and month."""
    month = month_label("date").alias("month")
    by_ticker_month = lowercase_columns(spark, data_dir).groupBy("ticker", month)
    return by_ticker_month.agg(count("*").alias("n_rows"))


def resample_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and close of the last daily bar per ticker and month."""
    return month_end_closes(Dataset(spark, data_dir).bars("daily"))


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simple return of each monthly bar."""
    return load_full_panel(spark, data_dir, "monthly").select("ticker", "date", "ret")


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop null monthly returns and add a log return column."""
    return without_nulls(simple_returns(spark, data_dir)).withColumn(
        "logret", log_return()
    )


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing 11-month log return, including the current month."""
    panel = log_returns(spark, data_dir)
    trailing_sums = with_trailing_sums(
        panel, _MOMENTUM.lookback, trailing_ret=col("logret")
    )
    return trailing_sums.select("ticker", "date", "trailing_ret")


def lag_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a one-month lag of the trailing 11-month return."""
    lagged_return = lag("trailing_ret").over(ticker_window())
    return rolling_sum(spark, data_dir).withColumn("known", lagged_return)


def momentum_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum using a row-based window per ticker."""
    panel = simple_returns(spark, data_dir)
    return with_signals(panel, {"mom": _MOMENTUM.lookback}, across_gaps=True)


def reversal_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reversal using a row-based window per ticker."""
    panel = simple_returns(spark, data_dir)
    return with_signals(panel, {"rev": _REVERSAL.lookback}, across_gaps=True)


def full_window_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum for tickers with no gaps in the last 12 months."""
    return load_standard_signals(spark, data_dir, "monthly", "mom")


def min_breadth_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter momentum signals to months with enough tickers to form deciles."""
    monthly_windows = SlidingWindows.over(full_window_signal(spark, data_dir), width=1)
    return monthly_windows.without_thin_windows().rows.drop("window_end")


def decile_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tickers to momentum deciles for each month."""
    return decile_portfolios(full_window_signal(spark, data_dir), "mom", weighting=None)


def decile_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tickers in each month's top momentum decile."""
    return decile_assign(spark, data_dir).filter(col("bin") == TOP_BIN)


def equal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign tickers to monthly reversal deciles, equally weighted within each decile."""
    return decile_portfolios(
        load_standard_signals(spark, data_dir, "monthly", "rev"), "rev"
    )


def long_short_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build long and short monthly momentum positions, each with its signal and return."""
    return long_short(full_window_signal(spark, data_dir), "mom")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly momentum and reversal positions, keeping duplicates."""
    panel = simple_returns(spark, data_dir)
    return _MOMENTUM(panel).unionByName(_REVERSAL(panel))


def join_positions_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly trend-following positions to their same-date returns."""
    return compute_position_returns(simple_returns(spark, data_dir), follow_last_move)


def weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each momentum position's contribution to the monthly portfolio return."""
    positions = long_short_book(spark, data_dir)
    return positions.select("date", "ticker", contribution().alias("weighted_ret"))


def portfolio_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the momentum portfolio's monthly returns over the full history."""
    return period_returns(long_short_book(spark, data_dir))


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compounded return of monthly momentum over the full history."""
    return with_cumulative_returns(portfolio_return(spark, data_dir)).select(
        "date", "cumprod"
    )


def cumulative_log_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative log return of monthly momentum over the full history."""
    return with_cumulative_returns(portfolio_return(spark, data_dir)).select(
        "date", "cumsum"
    )
