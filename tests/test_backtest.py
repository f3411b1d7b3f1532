"""Tests for strategies, PnL calculation and incremental PnL appends."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from factorloom.backtest import Backtest, append_pnl_series, run_backtest
from factorloom.operators.calendar import filter_latest_date
from factorloom.operators.pnl import drawdown_periods
from factorloom.operators.returns import return_panel
from factorloom.sources.schemas import PNL
from factorloom.sources.tables import Table
from factorloom.strategies import DecileStrategy, momentum, reversal
from tests.support import assert_same_rows, closes, column, day, frame, to_sorted_tuples


def test_compounding_handles_loss_over_100_percent(spark):
    legs = [(None, None), (0.05, -0.05), (-0.2, None), (0.0, 1.5), (0.1, math.nan)]
    rows = [
        (day(n), w, ret)
        for n, rets in enumerate(legs, 1)
        for w, ret in zip((1.0, -1.0), rets)
    ]
    pnl = Backtest(frame(spark, rows, "date date, weight double, ret double")).pnl()
    assert column(pnl, "portfolio_ret") == pytest.approx([0, 0.1, -0.2, -1.5, 0.1])
    assert column(pnl, "cumprod") == pytest.approx([0, 0.1, -0.12, -1.44, -1.484])
    assert column(pnl, "cumsum") == pytest.approx(
        [0, math.log(1.1), math.log(0.88), None, None]
    )


def test_drawdown_periods_end_at_new_peak_or_stay_open(spark):
    rets = [-0.5, 0.5, 1.0, 0.0, -0.25]
    rows = [(day(n), ret) for n, ret in enumerate(rets, 1)]
    returns_df = frame(spark, rows, "date date, portfolio_ret double")
    expected = [(day(1), day(2), 2, 0.5, day(3)), (day(5), day(5), 1, 0.25, None)]
    assert to_sorted_tuples(drawdown_periods(returns_df)) == expected


@pytest.mark.parametrize("strategy", [momentum, reversal])
def test_strategy_rejects_unknown_frequency(strategy):
    with pytest.raises(ValueError, match="Daily"):
        strategy("Daily")


def test_weights_have_no_lookahead_bias_or_row_order_dependence(market):
    bars = market.bars("monthly")
    cutoff = date(2023, 9, 1)
    multiplier = when(col("date") >= cutoff, 1 + F.abs(F.hash("ticker") % 7)).otherwise(
        1
    )
    perturbed_bars = bars.withColumn("close", col("close") * multiplier).repartition(5)
    before, after = (
        momentum("monthly")(return_panel(df)) for df in (bars, perturbed_bars)
    )
    assert_same_rows(
        after.filter(col("date") <= cutoff), before.filter(col("date") <= cutoff)
    )
    assert to_sorted_tuples(after) != to_sorted_tuples(before)


def test_built_in_strategy_pnl_matches_equivalent_callable(market):
    strategy = reversal("daily")
    built_in, custom = (
        run_backtest(
            market,
            date(2024, 6, 1),
            None,
            "daily",
            func,
            history_start=date(2024, 1, 1),
        )
        for func in (
            strategy,
            lambda panel: strategy(panel).withColumn("ret", lit(9.0)),
        )
    )
    assert_same_rows(built_in.pnl(), custom.pnl())
    assert column(built_in.pnl(), "portfolio_ret")[0] == 0


def test_backtest_rejects_strategy_without_weight_column(market):
    with pytest.raises(ValueError, match="lacks weight"):
        run_backtest(market, None, None, "daily", lambda panel: panel)


def test_backtest_rejects_history_start_after_start_date(market):
    with pytest.raises(ValueError, match="history_start"):
        run_backtest(market, day(1), None, "daily", reversal(), history_start=day(2))


def test_saved_backtest_includes_last_portfolio(market, folder):
    strategy = momentum("monthly")
    saved = run_backtest(market, None, None, "monthly", strategy).save(folder / "saved")
    assert_same_rows(
        saved.last_portfolio, strategy.latest_portfolio(market.bars("monthly"))
    )
    assert set(column(saved.last_portfolio, "date")) == {column(saved.pnl, "date")[-1]}
    assert sum(map(abs, column(saved.last_portfolio, "weight"))) == pytest.approx(2)


def test_latest_portfolio_falls_back_to_last_date_with_positions(spark):
    tickers = {f"T{n:02}": [10, 11 + n, 12, 13 + n] for n in range(11)}
    bars = closes(spark, **tickers, LONE=list(range(1, 90)))
    strategy = DecileStrategy(lookback=1, long_bin=9, short_bin=0)
    latest_df = strategy.latest_portfolio(bars)
    assert set(column(latest_df, "date")) == {day(4)}
    assert_same_rows(latest_df, filter_latest_date(strategy(return_panel(bars))))


def test_append_pnl_series_appends_only_new_dates(market, folder):
    pnl_table = Table(folder / "pnl", PNL)
    strategy = reversal("monthly")
    append_pnl_series(
        pnl_table, market.bars("monthly", end=date(2024, 9, 30)), strategy
    )
    initial_files = set(pnl_table.read().inputFiles())

    assert append_pnl_series(pnl_table, market.bars("monthly"), strategy) == 3
    assert append_pnl_series(pnl_table, market.bars("monthly"), strategy) == 0
    assert initial_files < set(pnl_table.read().inputFiles())
    assert_same_rows(
        pnl_table.read(), run_backtest(market, None, None, "monthly", strategy).pnl()
    )
