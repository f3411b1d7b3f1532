"""Backtesting of strategies against stored price bars."""

import logging
from bisect import bisect_right
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    inline,
    lead,
    lit,
    signum,
    struct,
    when,
)

from factorloom.frequency import Frequency
from factorloom.functions.dates import within
from factorloom.functions.numeric import finite, total
from factorloom.operators.calendar import Calendar, build_calendar, filter_latest_date
from factorloom.operators.deciles import count_tickers
from factorloom.operators.pnl import (
    with_cumulative_returns,
    contribution,
    period_returns,
    wealth,
)
from factorloom.operators.returns import return_panel, ticker_window
from factorloom.operators.splits import adjusted_and_unadjusted_returns
from factorloom.sources.dataset import BarSource
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import BAR_KEY, PNL, WEIGHTS
from factorloom.sources.scratch import materialize, materialize_with_metrics
from factorloom.sources.tables import Table
from factorloom.strategies import DecileStrategy, Strategy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SavedBacktest:
    """The stored results of a backtest."""

    pnl: DataFrame
    last_portfolio: DataFrame


@dataclass(frozen=True)
class Backtest:
    """A strategy's positions and their realized returns."""

    positions: DataFrame

    def pnl(self) -> DataFrame:
        """Compute period and cumulative returns, with one row per date that has positions."""
        return with_cumulative_returns(period_returns(self.positions))

    def last_portfolio(self) -> DataFrame:
        """Return the holdings of the final period."""
        return filter_latest_date(self.positions.select(*WEIGHTS.names))

    def save(self, folder: Folder) -> SavedBacktest:
        """Write the tables ``pnl`` and ``last_portfolio`` to a new folder and read them back."""
        with folder.drafted() as staging:
            positions, (last_date,) = materialize_with_metrics(
                self.positions, F.max("date")
            )
            Backtest(positions).pnl().write.parquet((staging / "pnl").path)
            last_portfolio = positions.filter(within("date", last_date)).select(
                *WEIGHTS.names
            )
            last_portfolio.write.parquet((staging / "last_portfolio").path)
        return SavedBacktest(
            folder.spark.read.schema(PNL).parquet((folder / "pnl").path),
            folder.spark.read.schema(WEIGHTS).parquet((folder / "last_portfolio").path),
        )


def run_backtest(
    source: BarSource,
    start: date | None,
    end: date | None,
    frequency: Frequency | str,
    strategy: Strategy,
    history_start: date | None = None,
) -> Backtest:
    """Backtest ``strategy`` from ``start`` to ``end`` inclusive; ``None`` means unbounded.

    Bars from ``history_start`` onward serve as warm-up data so that signals are available on the
    first day. P&L covers only the backtest range: returns with a base date before ``start`` are
    excluded.
    """
    if history_start is not None and (start is None or history_start > start):
        raise ValueError("history_start must not be later than start")
    bars = source.bars(frequency, history_start or start, end)
    if isinstance(strategy, DecileStrategy):
        positions = strategy.positions_since(bars, Calendar.of(bars), start)
    else:
        panel = return_panel(bars, read_once=True)
        positions = compute_position_returns(panel, strategy).filter(
            within("date", start)
        )
    if history_start is None:
        return Backtest(positions.drop("base_date"))
    return Backtest(
        positions.withColumn("ret", when(within("base_date", start), col("ret")))
    )


def compute_position_returns(panel: DataFrame, strategy: Strategy) -> DataFrame:
    """Run a strategy and join its positions to the return panel on ticker and date.

    Unmatched positions are dropped, and the remaining weights are not rescaled. Returns are
    computed only once, however often the strategy and the join read them.
    """
    if isinstance(strategy, DecileStrategy):
        return strategy.positions(panel)
    panel = materialize(panel)
    weights = strategy(panel.select("date", "ticker", "ret"))
    missing_columns = [name for name in WEIGHTS.names if name not in weights.columns]
    if missing_columns:
        raise ValueError(f"the strategy's output lacks {', '.join(missing_columns)}")
    return panel.join(weights.select(*BAR_KEY, col("weight").cast("double")), BAR_KEY)


def compute_delisting_adjusted_returns(
    bars: DataFrame, strategy: DecileStrategy, loss: float = 0.3
) -> DataFrame:
    """Compute strategy returns, applying a ``-loss`` return the period after a ticker's last bar.

    A plain backtest drops a delisted ticker before that holding period, omitting the loss on a long
    or the gain on a short. Gaps in the bars are not delistings. Also counts delistings per leg.
    """
    if not 0 <= loss <= 1:
        raise ValueError(f"the delisting loss is a share between 0 and 1, not {loss}")
    panel = return_panel(bars, read_once=True).join(
        broadcast(build_calendar(bars)), "date"
    )
    is_delisting = (
        lead("date").over(ticker_window()).isNull() & col("next_date").isNotNull()
    )
    observed_row = expr("struct(date, date_idx, ret, false AS is_delisted)")
    delisting_row = struct(
        col("next_date").alias("date"),
        (col("date_idx") + 1).alias("date_idx"),
        lit(-float(loss)).alias("ret"),
        lit(True).alias("is_delisted"),
    )
    periods = when(col("is_gone"), array(observed_row, delisting_row)).otherwise(
        array(observed_row)
    )
    extended_panel = panel.withColumn("is_gone", is_delisting).select(
        "ticker", inline(periods)
    )
    positions_by_date = strategy.positions(extended_panel, count_tickers(bars)).groupBy(
        "date"
    )
    return positions_by_date.agg(
        expr("count_if(is_delisted AND weight > 0)").alias("delisted_longs"),
        expr("count_if(is_delisted AND weight < 0)").alias("delisted_shorts"),
        total(contribution()).alias("portfolio_ret"),
    ).withColumn("cumprod", wealth("portfolio_ret") - 1)


def compute_split_impact(bars: DataFrame, strategy: DecileStrategy) -> DataFrame:
    """Measure the impact of unadjusted splits on a strategy for each date that has positions.

    ``bars`` must be split-adjusted and include the ``factor`` applied by ``restate_splits``.
    ``adjusted_ret`` is the strategy's return on these bars. ``reported_ret`` is its apparent return
    on the unadjusted bars, and ``realized_ret`` is what those holdings actually earn. ``misplaced``
    counts tickers that are in a leg of one portfolio but not in the same leg of the other. Building
    the calendar takes one extra scan of the bar dates.
    """
    calendar = Calendar.of(bars)
    # Both portfolios carry both returns, so they share one shuffle by ticker and avoid a join.
    panel = calendar.index(
        adjusted_and_unadjusted_returns(bars, len(calendar.dates) * calendar.breadth)
    )

    def build_portfolio(ret_col: str, weight_col: str) -> DataFrame:
        positions = strategy.positions(
            panel.withColumn("ret", col(ret_col)), calendar.breadth
        )
        position_returns = positions.withColumn(ret_col, col("ret")).filter(
            "ticker IS NOT NULL"
        )
        return position_returns.select(
            *BAR_KEY, "true_ret", "false_ret", col("weight").alias(weight_col)
        )

    adjusted = build_portfolio("true_ret", "weight")
    unadjusted = build_portfolio("false_ret", "misled_weight")
    all_positions = adjusted.unionByName(unadjusted, allowMissingColumns=True)
    agg_exprs = (
        F.max(name).alias(name) for name in ("false_ret", "weight", "misled_weight")
    )
    merged = all_positions.groupBy(*BAR_KEY).agg(
        F.max("true_ret").alias("ret"), *agg_exprs
    )
    return merged.groupBy("date").agg(
        total(contribution()).alias("adjusted_ret"),
        total(finite(col("misled_weight") * col("false_ret"))).alias("reported_ret"),
        total(contribution("misled_weight")).alias("realized_ret"),
        count_if(~signum("weight").eqNullSafe(signum("misled_weight"))).alias(
            "misplaced"
        ),
    )


def append_pnl_series(
    pnl_table: Table, bars: DataFrame, strategy: DecileStrategy
) -> int:
    """Append P&L rows for dates after the last stored date and return the number added.

    Signals are computed for the new dates only. Cumulative values continue from the stored
    returns, so the result matches a full recompute over all the bars.
    """
    pnl_table.create()
    stored_returns = pnl_table.read().select("date", "portfolio_ret")
    last_stored_date = stored_returns.agg(F.max("date")).first()[0]
    calendar = Calendar.of(bars)
    start_idx = (
        0
        if last_stored_date is None
        else bisect_right(calendar.dates, last_stored_date)
    )
    if start_idx == len(calendar.dates):
        return 0

    start = calendar.dates[start_idx]
    new_returns = period_returns(strategy.positions_since(bars, calendar, start))
    new_rows = materialize(
        with_cumulative_returns(stored_returns.unionByName(new_returns)).filter(
            within("date", start)
        )
    )
    pnl_table.append(new_rows)
    n_added = new_rows.count()
    log.info("added %d dates to %s", n_added, pnl_table.folder.path)
    return n_added
