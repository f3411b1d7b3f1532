"""Streaming jobs over the feed's daily bars: ingestion, latest bar per ticker, month-end closes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pyspark.sql.types import StructType

from factorloom.frequency import Frequency
from factorloom.functions.dates import month_start
from factorloom.functions.numeric import finite
from factorloom.operators.feed import (
    ARRIVAL_ORDER,
    deliveries,
    first_delivered_bars,
    in_batch_range,
    last_delivered,
)
from factorloom.operators.rows import last_per_key
from factorloom.operators.universe import filter_to_universe
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import (
    BARS,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    STRING,
    schema_of,
)
from factorloom.sources.tables import Partitioning, Table
from factorloom.streaming.history import HistoryJob
from factorloom.streaming.job import StreamingJob
from factorloom.warehouse.merge import insert_new

log = logging.getLogger(__name__)


class StreamingIngest(StreamingJob):
    """Inserts the first delivery of each universe bar into a core table, with no lateness limit."""

    def __init__(self, folder: Folder, core_table: Table, universe: DataFrame):
        super().__init__(folder)
        self._core = core_table
        self._universe = universe
        self.inserted_by_step: dict[int, int] = {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deliveries(stream_df.filter(in_batch_range()), Frequency.DAILY)

    def condense(self, df: DataFrame) -> DataFrame:
        return first_delivered_bars(filter_to_universe(df, self._universe)).drop(
            *ARRIVAL_ORDER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.inserted_by_step[batch_id] = insert_new(self._core, batch_df).count
        log.info("step %d inserted %d bars", batch_id, self.inserted_by_step[batch_id])

    def result(self) -> DataFrame:
        return self._core.read()


class LatestBars(StreamingJob):
    """Maintains the latest bar per ticker. Late-arriving bars for older dates never replace it."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._board = Table(
            folder / "board", StructType([*BARS, *schema_of(received_at=TIMESTAMP)])
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        latest_df = last_per_key(
            deliveries(stream_df, Frequency.DAILY), ["ticker"], ["date", *ARRIVAL_ORDER]
        )
        return latest_df.drop("bar_id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.upsert(batch_df, ["ticker"])

    def result(self) -> DataFrame:
        return self._board.read()


class MonthEndCloses(HistoryJob):
    """Maintains the last close, trading day count and total volume per ticker and month.

    Affected months are recomputed when late or restated bars arrive.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        monthly_schema = schema_of(
            ticker=STRING,
            month=DATE,
            last_date=DATE,
            close=DOUBLE,
            days=LONG,
            volume=DOUBLE,
        )
        self._months = Table(folder / "months", monthly_schema, Partitioning("month"))

    def condense(self, df: DataFrame) -> DataFrame:
        return last_delivered(df)

    def derive(self, batch_df: DataFrame, batch_id: int) -> None:
        self._months.replace_partitions(
            self.history.read_around(batch_df)
            .groupBy("ticker", month_start("date").alias("month"))
            .agg(
                F.max("date").alias("last_date"),
                max_by("close", "date").alias("close"),
                count("*").alias("days"),
                F.sum(finite("volume")).alias("volume"),
            )
        )

    def result(self) -> DataFrame:
        return self._months.read()
