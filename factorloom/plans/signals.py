"""Jobs that compute signals and rank tickers by them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factorloom.operators import deciles
from factorloom.operators.signals import standard_lookbacks, with_signals
from factorloom.operators.sketches import estimated_breakpoints
from factorloom.operators.studies import blend_scores
from factorloom.plans.common import (
    load_signals_and_breadth,
    load_standard_signals,
    load_full_panel,
)


def rolling_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily log returns, momentum and reversal using row-based windows per ticker."""
    panel = load_full_panel(spark, data_dir, "daily", read_once=True)
    signals = with_signals(panel, standard_lookbacks("daily"), across_gaps=True)
    return signals.select("ticker", "date", "ret", "logret", "mom", "rev")


def full_window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily momentum and reversal only for windows with no missing trading dates."""
    signals = with_signals(
        load_full_panel(spark, data_dir, "daily"), standard_lookbacks("daily")
    )
    return signals.filter(col("rev").isNotNull()).select(
        "ticker", "date", "ret", "mom", "rev"
    )


def blended_signal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily composite score that favors long-term winners with recent losses."""
    return blend_scores(
        load_standard_signals(spark, data_dir, "daily", "mom", "rev"), "mom", "rev"
    )


def decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten exact decile breakpoints of daily reversal for each date."""
    signals, breadth = load_signals_and_breadth(spark, data_dir, "daily", "rev")
    return deciles.breakpoints(signals, "rev", breadth)


def approx_decile_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the nine interior decile breakpoints of daily reversal without a per-date sort."""
    return estimated_breakpoints(
        load_standard_signals(spark, data_dir, "daily", "rev"), "rev"
    )


def decile_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-weighted momentum decile portfolios for each month."""
    signals, breadth = load_signals_and_breadth(spark, data_dir, "monthly", "mom")
    return deciles.decile_portfolios(signals, "mom", breadth=breadth)
