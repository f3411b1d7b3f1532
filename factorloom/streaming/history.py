"""Base classes for streaming jobs that derive results from a stored history of daily closes."""

from abc import abstractmethod
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from factorloom.frequency import Frequency
from factorloom.functions.numeric import is_positive
from factorloom.operators.feed import deliveries, first_delivered_bars
from factorloom.operators.joins import broadcast_if_small
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    schema_of,
)
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import Partitioning, Table
from factorloom.streaming.job import StreamingJob

_CLOSES_SCHEMA = schema_of(
    ticker=STRING,
    date=DATE,
    close=DOUBLE,
    volume=DOUBLE,
    received_at=TIMESTAMP,
    bar_id=LONG,
)
_FIRST_DATES_SCHEMA = schema_of(ticker=STRING, debut=DATE)

# The lookback window starts at two days per bar plus a week, and grows by this factor each pass.
_LOOKBACK_GROWTH_FACTOR = 8


class HistoryJob(StreamingJob):
    """Stores one delivery per bar in ``history``, selected by ``condense`` (default: the first).

    Stored bars keep their arrival time and are deduplicated together with incoming rows, so the
    history is unaffected by out-of-order or duplicate deliveries.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.history = Table(folder / "history", _CLOSES_SCHEMA, Partitioning("date"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries(stream_df, Frequency.DAILY).select(*_CLOSES_SCHEMA.names)

    def condense(self, df: DataFrame) -> DataFrame:
        return first_delivered_bars(df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge(
            batch_df, lambda existing, new: self.condense(existing.unionByName(new))
        )
        self.derive(batch_df, batch_id)

    @abstractmethod
    def derive(self, batch_df: DataFrame, batch_id: int) -> None:
        """Use the history to recompute any results affected by the bars in ``batch_df``."""


class LookbackJob(HistoryJob):
    """Base class for jobs that look back at earlier bars without scanning the full history.

    Each ticker's first date is tracked so that the lookback stops when no older bars exist.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._debuts = Table(folder / "debuts", _FIRST_DATES_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_first_dates(df: DataFrame) -> DataFrame:
            return df.groupBy("ticker").agg(F.min("debut").alias("debut"))

        first_dates_df = get_first_dates(batch_df.withColumnRenamed("date", "debut"))
        self._debuts.merge(
            first_dates_df,
            lambda existing, new: get_first_dates(existing.unionByName(new)),
        )
        super().apply(batch_df, batch_id)

    def bars_since(self, start_dates_df: DataFrame, warm_up: int) -> DataFrame:
        """Return the closes of each ``ticker`` from its ``start`` onward, plus a warm-up window.

        The window is the contiguous range of bars before ``start``. It holds at least ``warm_up``
        positive closes, or extends to the ticker's first bar. Older monthly partitions are read
        only while some ticker still needs more closes.
        """
        pending_df = start_dates_df.join(self._debuts.read(), "ticker").withColumn(
            "missing", lit(warm_up)
        )
        days_back = datediff("start", "date")
        chunks = [self.history.read(date.max, date.min)]
        scanned_days = None
        lookback_days = 2 * warm_up + 7
        while True:
            pending_df = materialize(pending_df)
            min_start, max_start = pending_df.agg(
                F.min("start"), F.max("start")
            ).first()
            if min_start is None:
                return reduce(
                    DataFrame.union,
                    (chunk.select(*BAR_KEY, "close") for chunk in chunks),
                )
            history_df = self.history.read(
                _subtract_days(min_start, lookback_days),
                scanned_days and _subtract_days(max_start, scanned_days),
            )
            in_window = (days_back <= lookback_days) & (
                days_back > scanned_days if scanned_days else lit(True)
            )
            chunks.append(
                history_df.join(broadcast_if_small(pending_df), "ticker").filter(
                    in_window
                )
            )
            close_counts_df = (
                chunks[-1]
                .filter((days_back > 0) & is_positive("close"))
                .groupBy("ticker")
                .count()
            )
            pending_df = (
                pending_df.join(close_counts_df, "ticker", "left")
                .withColumn("missing", col("missing") - coalesce("count", lit(0)))
                .filter(
                    (col("missing") > 0) & (datediff("start", "debut") > lookback_days)
                )
                .drop("count")
            )
            scanned_days = lookback_days
            lookback_days = lookback_days * _LOOKBACK_GROWTH_FACTOR


def _subtract_days(base_date: date, days: int) -> date:
    return date.fromordinal(max(1, base_date.toordinal() - days))
