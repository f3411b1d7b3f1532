"""Streaming jobs for trading: the current signal per ticker and the target portfolio."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factorloom.frequency import Frequency
from factorloom.functions.dates import date_literal, within
from factorloom.operators.calendar import collect_dates
from factorloom.operators.joins import broadcast_if_small
from factorloom.operators.returns import with_returns
from factorloom.operators.signals import REVERSAL_LOOKBACK, with_signals
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import DATE, DOUBLE, STRING, WEIGHTS, schema_of
from factorloom.sources.scratch import materialize
from factorloom.sources.tables import Partitioning, Table, read_or_build
from factorloom.strategies import DecileStrategy
from factorloom.streaming.history import LookbackJob

_SIGNALS_SCHEMA = schema_of(ticker=STRING, date=DATE, ret=DOUBLE, rev=DOUBLE)
_LOOKBACK = REVERSAL_LOOKBACK[Frequency.DAILY]


class ReversalSignal(LookbackJob):
    """Maintains returns and the reversal signal over each ticker's rows, including late bars.

    Each micro-batch recomputes only the tickers it contains, each from its earliest new bar.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._signals = Table(folder / "signals", _SIGNALS_SCHEMA, Partitioning("date"))

    def derive(self, batch_df: DataFrame, batch_id: int) -> None:
        start_dates_df = materialize(
            batch_df.groupBy("ticker").agg(F.min("date").alias("start"))
        )
        panel = with_returns(self.bars_since(start_dates_df, _LOOKBACK + 1))
        signals_df = with_signals(panel, {"rev": _LOOKBACK}, across_gaps=True)
        # Upsert rows with a null return too, because a late bar can invalidate a stored return.
        combined_df = signals_df.unionByName(
            panel.filter(col("ret").isNull()), allowMissingColumns=True
        )
        updates_df = combined_df.join(
            broadcast_if_small(start_dates_df), "ticker"
        ).filter("date >= start")
        self._signals.upsert(
            materialize(updates_df.select(*_SIGNALS_SCHEMA.names)), ["ticker", "date"]
        )

    def result(self) -> DataFrame:
        return self._signals.read().filter(col("ret").isNotNull())


class LivePortfolio(LookbackJob):
    """Publishes a daily strategy's latest portfolio after every micro-batch.

    Each snapshot is published to a new folder with an atomic rename, so readers never see a
    partial portfolio. Earlier snapshots are kept as an audit trail.
    """

    def __init__(self, folder: Folder, strategy: DecileStrategy):
        super().__init__(folder)
        self._strategy = strategy
        self._calendar = Table(folder / "calendar", schema_of(date=DATE))
        self._published = folder / "published"

    def derive(self, batch_df: DataFrame, batch_id: int) -> None:
        dates_df = batch_df.select("date").distinct()
        self._calendar.merge(
            dates_df, lambda existing, new: existing.union(new).distinct()
        )
        portfolio_df = self._strategy.latest_among(
            collect_dates(self._calendar.read()), self._panel_since
        )
        read_or_build(self._published / f"step={batch_id:010d}", lambda: portfolio_df)

    def result(self) -> DataFrame:
        snapshot_names = self._published.names("step=")
        if not snapshot_names:
            raise FileNotFoundError(f"nothing is published in {self._published.path}")
        latest_snapshot = self._published / snapshot_names[-1]
        return latest_snapshot.spark.read.schema(WEIGHTS).parquet(latest_snapshot.path)

    def _panel_since(self, start: date) -> DataFrame:
        tickers_df = self.history.read(start).select("ticker").distinct()
        bars_df = self.bars_since(
            tickers_df.withColumn("start", date_literal(start)), warm_up=1
        )
        return with_returns(bars_df).filter(within("date", start))
