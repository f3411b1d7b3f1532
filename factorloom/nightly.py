"""End-to-end nightly pipeline, from ingesting landed files to computing profit and loss."""

from pyspark.sql import DataFrame

from factorloom.backtest import Backtest, run_backtest
from factorloom.frequency import Frequency
from factorloom.strategies import Strategy
from factorloom.warehouse.ingest import ingest_bars
from factorloom.warehouse.store import Warehouse


def ingest_and_backtest(
    warehouse: Warehouse,
    feed: DataFrame,
    universe_records: DataFrame,
    frequency: Frequency | str,
    strategy: Strategy,
) -> Backtest:
    """Store the universe, merge and archive the feed, and backtest on the full core table.

    Idempotent: rerunning with the same feed inserts no rows and returns the same result.
    """
    ingest_bars(warehouse, feed, universe_records, frequency)
    return run_backtest(warehouse, None, None, frequency, strategy)
