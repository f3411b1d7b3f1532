"""Jobs over sliding windows of trading dates, which also serve as examples of custom pandas logic."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp

from factorloom.backtest import run_backtest
from factorloom.functions.quantiles import DECILES
from factorloom.operators.returns import return_panel
from factorloom.operators.windows import (
    PortfolioBuilder,
    SlidingWindows,
    Transform,
    window_rows,
)
from factorloom.plans.common import FINAL_YEAR, FIVE_YEARS, load_full_panel
from factorloom.sources.dataset import Dataset

WIDTH = 12
REVERSAL_WIDTH = 23
QUARTER_WIDTH = 63
MOMENTUM_WIDTH = 231
_CLIP_DEVIATIONS = 3
_LEAST_VOLATILITY = 1e-9


def calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each monthly return into one row per 12-date window that contains it."""
    return window_rows(_load_monthly_returns(spark, data_dir), WIDTH)


def window_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean excess return and volatility per ticker and window with two pandas transforms."""
    excess = Transform(
        _compute_excess_returns, "ticker string, date date, ret double", by_ticker=True
    )
    summary = Transform(
        _summarize_tickers,
        "ticker string, n_returns long, mean_excess double, volatility double",
        by_ticker=True,
    )
    panel = _load_monthly_returns(spark, data_dir, read_once=True)
    windows = SlidingWindows.over(
        panel, WIDTH, ret_sum=F.sum("ret"), ret_count=count("ret")
    )
    return windows.transform(excess, summary).rows


def window_portfolio_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-weight and inverse-volatility portfolios per window with a pandas builder."""
    builder = PortfolioBuilder(
        _build_equal_and_inverse_vol_portfolios, by_ticker=True, normalize=True
    )
    panel = _load_monthly_returns(spark, data_dir, read_once=True)
    return SlidingWindows.over(panel, WIDTH).portfolios(builder)


def window_custom_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unweighted daily reversal deciles with a pandas signal and a custom output schema."""
    panel = load_full_panel(spark, data_dir, "daily", read_once=True).select(
        "date", "ticker", "ret"
    )
    schema = "date date, ticker string, rev double"
    signal = Transform(
        partial(_last_signals, "rev", REVERSAL_WIDTH), schema, by_ticker=True
    )
    windows = (
        SlidingWindows.over(panel, REVERSAL_WIDTH)
        .transform(signal)
        .without_thin_windows()
    )
    return windows.portfolios(
        PortfolioBuilder(partial(_split_into_deciles, "rev"), f"{schema}, bin int")
    )


def window_momentum_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily momentum positions with a pandas signal, filter and portfolio builder."""
    panel = return_panel(
        Dataset(spark, data_dir).bars("daily", *FIVE_YEARS), read_once=True
    )
    windows = SlidingWindows.over(panel.drop("base_date"), MOMENTUM_WIDTH)
    return _build_long_short_portfolios(MOMENTUM_WIDTH, 1, windows).select(
        "date", "ticker", "weight"
    )


def window_latest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current daily momentum holdings in pandas, searching back from the latest window."""
    panel = load_full_panel(spark, data_dir, "daily", read_once=True).select(
        "date", "ticker", "ret"
    )
    windows = SlidingWindows.over(panel, MOMENTUM_WIDTH)
    holdings = windows.latest(partial(_build_long_short_portfolios, MOMENTUM_WIDTH, 1))
    return holdings.select("date", "ticker", "weight")


def window_reversal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2024 daily reversal P&L with pandas transforms, using earlier bars for the lookback."""

    def strategy(panel: DataFrame) -> DataFrame:
        windows = SlidingWindows.over(panel, REVERSAL_WIDTH).ending_in(*FINAL_YEAR)
        return _build_long_short_portfolios(REVERSAL_WIDTH, -1, windows)

    dataset, (history_start, _) = Dataset(spark, data_dir), FIVE_YEARS
    return run_backtest(dataset, *FINAL_YEAR, "daily", strategy, history_start).pnl()


def window_clipped_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each ticker's log returns per 63-date window, clipping outliers to market-wide bounds."""
    panel = load_full_panel(spark, data_dir, "daily", read_once=True).select(
        "date", "ticker", "ret"
    )
    log_returns = Transform(
        _compute_full_window_log_returns, "ticker string, logret double", by_ticker=True
    )
    clipped_sums = Transform(
        _sum_clipped_returns,
        "ticker string, plain_mom double, clipped_mom double, n_clipped long",
        totals={"center": avg("logret"), "deviation": stddev_samp("logret")},
        by_ticker=True,
    )
    return (
        SlidingWindows.over(panel, QUARTER_WIDTH)
        .transform(log_returns, clipped_sums)
        .rows
    )


def _load_monthly_returns(
    spark: SparkSession, data_dir: str, read_once: bool = False
) -> DataFrame:
    return load_full_panel(spark, data_dir, "monthly", read_once).select(
        "ticker", "date", "ret"
    )


def _build_long_short_portfolios(
    width: int, side: int, windows: SlidingWindows
) -> DataFrame:
    """Build opposing winner and loser legs per window. ``side`` is 1 to buy winners, -1 to short them.

    Small windows run all steps in one task. For large windows, only the signals are shuffled
    into a single task.
    """
    key_schema = "date date, ticker string"
    compute_signals = partial(_last_signals, "signal", width)
    signal = Transform(
        compute_signals, f"{key_schema}, signal double", by_ticker=windows.is_large
    )
    builder = PortfolioBuilder(
        partial(_build_long_short_legs, side), f"{key_schema}, weight double"
    )
    return windows.transform(signal).without_thin_windows().portfolios(builder)


def _compute_excess_returns(window: pd.DataFrame) -> pd.DataFrame:
    non_null = window.dropna(subset="ret")
    window_mean = non_null["ret_sum"] / non_null["ret_count"]
    return non_null[["ticker", "date"]].assign(ret=non_null["ret"] - window_mean)


def _summarize_tickers(window: pd.DataFrame) -> pd.DataFrame:
    returns_by_ticker = window.groupby("ticker", as_index=False)["ret"]
    return returns_by_ticker.agg(
        n_returns="count", mean_excess="mean", volatility="std"
    ).round(12)


def _build_equal_and_inverse_vol_portfolios(window: pd.DataFrame) -> list[pd.DataFrame]:
    stats = window.groupby("ticker", as_index=False)["ret"].agg(
        n="count", volatility="std"
    )
    eligible = stats[(stats["n"] == WIDTH) & (stats["volatility"] > _LEAST_VOLATILITY)]
    return [
        eligible.assign(weight=1.0),
        eligible.assign(weight=1 / eligible["volatility"]),
    ]


def _compute_full_window_log_returns(window: pd.DataFrame) -> pd.DataFrame:
    tickers = window["ticker"].to_numpy()
    returns = window["ret"].to_numpy()
    group_starts = np.flatnonzero(np.r_[True, tickers[1:] != tickers[:-1]])
    is_valid = (returns > -1) & (returns < np.inf)
    is_complete = (np.add.reduceat(is_valid, group_starts) == QUARTER_WIDTH) & pd.notna(
        tickers[group_starts]
    )
    mask = is_valid & np.repeat(is_complete, np.diff(group_starts, append=len(window)))
    return pd.DataFrame(
        {"ticker": tickers[mask], "logret": np.log1p(returns[mask])}, copy=False
    )


def _sum_clipped_returns(window: pd.DataFrame) -> pd.DataFrame:
    """Sum raw and clipped log returns per ticker, and count the clipped values.

    Histories must be complete and ordered by ticker so they reshape to one matrix row per ticker.
    """
    log_returns = window["logret"].to_numpy().reshape(-1, QUARTER_WIDTH)
    mean = window["center"].iat[0]
    max_deviation = _CLIP_DEVIATIONS * window["deviation"].iat[0]
    clipped = log_returns.clip(mean - max_deviation, mean + max_deviation)
    daily_values = {
        "plain_mom": log_returns,
        "clipped_mom": clipped,
        "n_clipped": clipped != log_returns,
    }
    sums = {name: values.sum(axis=1) for name, values in daily_values.items()}
    return pd.DataFrame(
        {"ticker": window["ticker"].to_numpy()[::QUARTER_WIDTH], **sums}
    )


def _last_signals(name: str, width: int, window: pd.DataFrame) -> pd.DataFrame:
    """Return each ticker's row for the window's last date, with the sum of its prior log returns."""
    tickers = window["ticker"].to_numpy()
    returns = window["ret"].to_numpy()
    lookback = width - 1
    # A ticker covers the full window exactly when its first and last rows are `lookback` apart.
    group_starts = np.flatnonzero(tickers[:-lookback] == tickers[lookback:])
    history = returns[group_starts[:, None] + np.arange(lookback)]
    signals = (
        np.log1p(np.where((history > -1) & (history < np.inf), history, np.nan))
        .sum(axis=1)
        .round(10)
    )
    return window.iloc[group_starts + lookback].assign(**{name: signals}).dropna()


def _split_into_deciles(signal: str, window: pd.DataFrame) -> list[pd.DataFrame]:
    breakpoint_indices = (
        (len(window) - 1) * np.arange(1, DECILES) + DECILES // 2
    ) // DECILES
    bins = np.sort(window[signal])[breakpoint_indices].searchsorted(window[signal])
    binned = window.assign(bin=bins)
    return [binned[bins == decile] for decile in range(DECILES)]


def _build_long_short_legs(side: int, window: pd.DataFrame) -> list[pd.DataFrame]:
    losers, *_, winners = _split_into_deciles("signal", window)
    if winners.empty:
        return []
    return [
        winners.assign(weight=side / len(winners)),
        losers.assign(weight=-side / len(losers)),
    ]
