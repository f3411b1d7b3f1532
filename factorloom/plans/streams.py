"""Jobs that replay a recorded table through a streaming job, stopping and resuming it mid-run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from factorloom.operators.books import filter_by_frequency
from factorloom.plans.common import create_warehouse_with_bars, load_full_panel
from factorloom.sources.dataset import Dataset
from factorloom.sources.scratch import new_scratch_folder
from factorloom.strategies import reversal
from factorloom.streaming.bars import LatestBars, StreamingIngest, MonthEndCloses
from factorloom.streaming.books import BookReturns
from factorloom.streaming.job import StreamingJob, replay
from factorloom.streaming.monitor import FeedMonitor
from factorloom.streaming.signals import LivePortfolio, ReversalSignal
from factorloom.warehouse.merge import find_added_bars


def stream_ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the daily core table and return the inserted bars."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_bars(dataset, "daily")
    universe = warehouse.universe(dataset.asset_records())
    job = StreamingIngest(
        warehouse.folder / "live", warehouse.core_table("daily"), universe
    )
    return find_added_bars(_replay_feed(job, data_dir), dataset.bars("daily"))


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest daily bar for each symbol."""
    return _replay_feed(LatestBars(new_scratch_folder(spark, "live")), data_dir)


def stream_month_end_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's monthly close and volume, updating them for late and restated bars."""
    return _replay_feed(MonthEndCloses(new_scratch_folder(spark, "live")), data_dir)


def stream_reversal_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's returns and reversal signal, updating them when late bars fill gaps."""
    return _replay_feed(ReversalSignal(new_scratch_folder(spark, "live")), data_dir)


def stream_live_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily reversal portfolio published for live trading."""
    return _replay_feed(
        LivePortfolio(new_scratch_folder(spark, "live"), reversal("daily")), data_dir
    )


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's row counts, duplicates, null keys and delays per arrival date."""
    return _replay_feed(FeedMonitor(new_scratch_folder(spark, "live")), data_dir)


def stream_book_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each daily book's return per date as its positions are submitted."""
    dataset = Dataset(spark, data_dir)
    daily_books = filter_by_frequency(dataset.books(), "daily")
    panel = load_full_panel(spark, data_dir, "daily", read_once=True)
    job = BookReturns(new_scratch_folder(spark, "live"), daily_books, panel)
    # Positions have no submission timestamp, so replay in an arbitrary but deterministic order.
    return replay(job, dataset.book_positions(), F.hash("book_id", "date", "ticker"))


def _replay_feed(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay(
        job, Dataset(job.folder.spark, data_dir).feed(), unix_seconds("received_at")
    )
