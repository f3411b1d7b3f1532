"""Jobs that analyze signal behavior."""

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators import events, studies
from factorloom.operators.sketches import return_tails
from factorloom.plans.common import load_signals_and_breadth, load_full_panel
from factorloom.strategies import momentum, reversal


def decile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and compounded returns for each momentum decile."""
    signals, breadth = load_signals_and_breadth(spark, data_dir, "monthly", "mom")
    return studies.returns_by_decile(signals, "mom", breadth)


def decile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month ticker transitions between momentum deciles."""
    panel = load_full_panel(spark, data_dir, "monthly")
    return studies.transition_counts(panel, momentum("monthly").lookback)


def double_sort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly 5x5 double-sort returns to separate momentum from reversal."""
    signals, breadth = load_signals_and_breadth(
        spark, data_dir, "monthly", "mom", "rev"
    )
    return studies.double_sort(signals, "mom", "rev", breadth)


def lookback_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily winners-minus-losers returns for five lookbacks (a week to almost a year)."""
    return studies.compare_lookbacks(
        load_full_panel(spark, data_dir, "daily"), [5, 22, 63, 126, 230]
    )


def walk_forward_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns from trading the best lookback of the previous six months."""
    panel = load_full_panel(spark, data_dir, "monthly")
    return studies.follow_best_lookback(panel, lookbacks=[1, 3, 6, 11], memory=6)


def signal_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation of daily reversal with returns 0, 1, 5 and 21 days ahead."""
    panel = load_full_panel(spark, data_dir, "daily")
    return studies.rank_correlations(
        panel, reversal("daily").lookback, horizons=[0, 1, 5, 21]
    )


def price_shock_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean excess returns around daily price shocks, by year, to test for reversal."""
    excess_returns = events.excess_returns(
        load_full_panel(spark, data_dir, "daily", read_once=True)
    )
    return events.paths_around_events(events.with_shocks(excess_returns))


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles of daily returns per month, per year and overall."""
    return return_tails(load_full_panel(spark, data_dir, "daily"))
