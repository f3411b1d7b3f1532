"""Trading strategies: functions that map a return panel to ``date``, ``ticker`` and ``weight``."""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lag, signum

from factorloom.frequency import Frequency
from factorloom.functions.dates import within
from factorloom.functions.quantiles import BOTTOM_BIN, TOP_BIN
from factorloom.operators.calendar import (
    Calendar,
    collect_dates,
    filter_latest_date,
    with_date_aggregates,
)
from factorloom.operators.deciles import count_tickers, long_short
from factorloom.operators.returns import return_panel, return_panel_since, ticker_window
from factorloom.operators.signals import (
    MOMENTUM_LOOKBACK,
    REVERSAL_LOOKBACK,
    complete_signals,
)
from factorloom.sources.schemas import WEIGHTS
from factorloom.sources.scratch import materialize

Strategy = Callable[[DataFrame], DataFrame]

# Number of recent dates first searched for the latest portfolio, and the multiplier for each retry.
_SEARCH_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class DecileStrategy:
    """A strategy that goes long one decile of past returns and short another in each period."""

    lookback: int
    long_bin: int
    short_bin: int

    def __call__(self, panel: DataFrame) -> DataFrame:
        return self.positions(panel.select("date", "ticker", "ret")).select(
            *WEIGHTS.names
        )

    def positions(self, panel: DataFrame, ticker_count: int | None = None) -> DataFrame:
        """Return the held panel rows with a ``weight``, keeping ``ret`` so P&L needs no join."""
        signals = complete_signals(panel, signal=self.lookback)
        leg_bins = self.long_bin, self.short_bin
        ticker_count = count_tickers(panel) if ticker_count is None else ticker_count
        return long_short(signals, "signal", *leg_bins, breadth=ticker_count).drop(
            "signal"
        )

    def positions_since(
        self, bars: DataFrame, calendar: Calendar, start: date | None
    ) -> DataFrame:
        """Compute positions from ``start`` onward with one shuffle by ticker and one by date.

        The result matches a full-history run, but only one lookback window of the history before
        ``start`` is sorted.
        """
        lookback_start_idx = (
            bisect_left(calendar.dates, start or date.min) - self.lookback
        )
        if lookback_start_idx > 0:
            panel = return_panel_since(
                bars, calendar.dates[lookback_start_idx], read_once=True
            )
        else:
            panel = return_panel(bars, read_once=True)
        positions = self.positions(calendar.index(panel), calendar.breadth)
        return positions.filter(within("date", start)).drop("date_idx")

    def book(self, bars: DataFrame) -> DataFrame:
        """Compute portfolio weights for all dates directly from ``bars``."""
        return self.positions_since(bars, Calendar.of(bars), None).select(
            *WEIGHTS.names
        )

    def latest_portfolio(self, bars: DataFrame) -> DataFrame:
        """Return the latest non-empty portfolio, using as little history as possible."""
        return self.latest_among(collect_dates(bars), partial(return_panel_since, bars))

    def latest_among(
        self, dates: Sequence[date], load_panel_since: Callable[[date], DataFrame]
    ) -> DataFrame:
        """Return the latest non-empty portfolio, given trading dates and a return panel loader."""
        search_size = _SEARCH_GROWTH_FACTOR
        while True:
            required_dates = dates[-search_size - self.lookback :]
            weights = materialize(
                self(
                    load_panel_since(required_dates[0] if required_dates else date.max)
                )
            )
            if len(required_dates) == len(dates) or not weights.isEmpty():
                return filter_latest_date(weights)
            search_size *= _SEARCH_GROWTH_FACTOR


def momentum(frequency: Frequency | str = Frequency.DAILY) -> DecileStrategy:
    """Return a strategy that buys 11-month winners and shorts losers, with no skip month."""
    return DecileStrategy(MOMENTUM_LOOKBACK[Frequency(frequency)], TOP_BIN, BOTTOM_BIN)


def reversal(frequency: Frequency | str = Frequency.DAILY) -> DecileStrategy:
    """Return a strategy that buys the past month's losers and shorts its winners."""
    return DecileStrategy(REVERSAL_LOOKBACK[Frequency(frequency)], BOTTOM_BIN, TOP_BIN)


STANDARD_STRATEGIES = {"momentum": momentum, "reversal": reversal}


def follow_last_move(panel: DataFrame) -> DataFrame:
    """Take equal-sized positions in the direction of each ticker's previous return.

    This trend-following rule also serves as a template for custom strategies.
    """
    direction = signum(lag("ret").over(ticker_window()))
    signals = panel.withColumn("direction", direction).filter(
        col("direction").isNotNull()
    )
    signals_with_counts = with_date_aggregates(signals, bets=count("*"))
    return signals_with_counts.select(
        "date", "ticker", (col("direction") / col("bets")).alias("weight")
    )
