"""Data quality jobs that detect invalid or missing market data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators import quality
from factorloom.operators.feed import (
    ARRIVAL_ORDER,
    deliveries,
    last_delivered,
    version_history,
)
from factorloom.operators.prices import daily_prices
from factorloom.operators.returns import distinct_bars
from factorloom.operators.sketches import feed_coverage
from factorloom.operators.universe import symbol_families, build_universe
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import new_scratch_folder
from factorloom.warehouse.landing import validate_and_quarantine


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and return the quarantined records with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    result = validate_and_quarantine(
        dataset.feed(), dataset.asset_records(), new_scratch_folder(spark, "screened")
    )
    return result.quarantined.select("bar_id", "symbol", "reason")


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each feed bar with its validity interval (SCD Type 2)."""
    return version_history(Dataset(spark, data_dir).feed())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and bar counts, per arrival month and cumulatively."""
    return feed_coverage(Dataset(spark, data_dir).feed())


def missing_bar_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges to backfill: consecutive trading dates on which a universe ticker has no bar."""
    dataset = Dataset(spark, data_dir)
    return quality.find_missing_ranges(
        dataset.bars("daily"), build_universe(dataset.asset_records())
    )


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag daily closes that would distort signals: spikes, unadjusted splits and stale quotes."""
    return quality.flag_suspect_closes(Dataset(spark, data_dir).bars("daily"))


def rebased_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers to re-download because the feed has restated their stored bars for a split."""
    dataset = Dataset(spark, data_dir)
    feed_bars = deliveries(dataset.feed(), "daily").select(
        *BAR_KEY, "close", "volume", *ARRIVAL_ORDER
    )
    stored_bars = dataset.bars("daily", start=feed_bars.agg(F.min("date")).first()[0])
    return quality.detect_split_restatements(
        distinct_bars(stored_bars), last_delivered(feed_bars)
    )


def reconcile_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor's monthly closes with its month-end daily closes."""
    dataset = Dataset(spark, data_dir)
    return quality.compare_month_ends(dataset.bars("daily"), dataset.bars("monthly"))


def reconcile_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the differences between the two vendors' daily returns for each ticker."""
    dataset = Dataset(spark, data_dir)
    second_vendor_prices = daily_prices(
        dataset.stacked_prices().select("Date", "Ticker", "Close")
    )
    return quality.compare_vendors(dataset.bars("daily"), second_vendor_prices)


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols linked by renames or reuse, whose price histories may be conflated."""
    return symbol_families(Dataset(spark, data_dir).asset_records())
