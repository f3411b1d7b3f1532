"""Tests for returns and signals, using panels small enough to verify by hand."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from factorloom.functions.dates import utc_date
from factorloom.functions.numeric import round_half_up
from factorloom.operators.returns import (
    distinct_bars,
    distinct_histories,
    load_returns,
    return_panel,
    return_panel_since,
)
from factorloom.operators.rows import without_nulls
from factorloom.operators.signals import with_signals, with_trailing_sums, with_z_scores
from tests.support import assert_same_rows, closes, column, day, frame


@pytest.fixture
def gapped(spark):
    return return_panel(
        closes(spark, A=[100, 110, 99, 99, 198, 99], B=[50, 55, ..., 44, 66, 33])
    )


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([100, 110, ..., 99], [None, 0.1, -0.1]),
        ([100, None, 110], [None, 0, 0.1]),
        ([math.nan, 100, math.inf, 50], [None, None, 0, -0.5]),
        ([100, 0, 50, 100], [None, -1, None, 1]),
    ],
)
def test_returns_forward_fill_over_gaps_and_invalid_closes(spark, prices, expected):
    assert column(return_panel(closes(spark, A=prices)), "ret") == pytest.approx(
        expected
    )


def test_date_filter_is_applied_before_computing_returns(market):
    returns_df = load_returns(market, "daily", date(2024, 6, 3))
    assert set(column(returns_df.where("date <= '2024-06-03'"), "ret")) == {None}
    assert max(column(returns_df, "date")) == max(column(market.bars("daily"), "date"))


def test_load_returns_rejects_unknown_frequency(market):
    with pytest.raises(ValueError, match="weekly"):
        load_returns(market, "weekly", date(2024, 1, 1))


def test_return_panel_since_uses_last_finite_close_before_start(spark):
    bars_df = closes(
        spark,
        A=[100, None, ..., ..., 120],
        B=[1, 0, math.nan, 4, 5],
        C=[..., ..., ..., 7, 8],
    )
    expected_df = return_panel(bars_df).where(col("date") >= day(4))
    assert_same_rows(
        return_panel_since(bars_df, day(4)).drop("base_date"),
        expected_df.drop("base_date"),
    )


def test_row_based_signal_ignores_gaps(gapped):
    signals = column(with_signals(gapped, {"signal": 2}, across_gaps=True), "signal")
    expected_a = [None, None, math.log(0.99), math.log(0.9), math.log(2)]
    expected_b = [None, None, math.log(0.88), math.log(1.2)]
    assert signals == pytest.approx(expected_a + expected_b)


def test_calendar_based_signal_is_null_across_missing_bar(gapped):
    signals_df = with_signals(gapped, {"signal": 2}).where("ticker = 'B'")
    assert column(signals_df, "signal") == pytest.approx(
        [None, None, None, math.log(1.2)]
    )


def test_total_loss_nulls_signals_only_within_lookback(spark):
    panel_df = return_panel(closes(spark, A=[1, 2, -2, -4, -8, -16, -32]))
    expected = [None, None, None, None, math.log(4), math.log(4)]
    assert column(with_signals(panel_df, {"signal": 2}), "signal") == pytest.approx(
        expected
    )


def test_equal_cumulative_returns_tie_regardless_of_price_path(spark):
    panel_df = return_panel(closes(spark, A=[3, 10, 17, 11, 12], B=[900, 30, 7, 33, 1]))
    signal_a, signal_b = column(
        with_signals(panel_df, {"s": 2}).where(col("date") == day(5)), "s"
    )
    assert signal_a == signal_b


def test_lookback_must_be_positive(gapped):
    with pytest.raises(ValueError, match="at least one period"):
        with_signals(gapped, {"signal": 0})


@pytest.mark.parametrize("rows", [1, 2, 5, 9, 14])
def test_trailing_sums_match_pandas_rolling_sums(spark, rows):
    values = [1e18, *map(float, range(20)), None, *map(float, range(20))]
    sums_df = with_trailing_sums(closes(spark, A=values), rows, total=col("close"))
    expected = pd.Series(values).rolling(rows).apply(np.sum)
    actual = pd.Series(column(sums_df, "total"), dtype=float)
    np.testing.assert_allclose(actual, expected, rtol=1e-15)


def test_z_scores_are_clipped_and_zero_for_constant_signal(spark):
    rows = [(day(1), f"T{n:02}", 0.1, 1000.0 * (n == 0)) for n in range(20)]
    signals_df = frame(
        spark, rows, "date date, ticker string, flat double, spiky double"
    )
    z_scores_df = with_z_scores(signals_df, ["flat", "spiky"])
    assert set(column(z_scores_df, "flat_z")) == {0}
    assert column(z_scores_df, "spiky_z") == pytest.approx(
        [3] + [-1 / math.sqrt(20)] * 19
    )


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_special_values(spark):
    values = [0.125, -0.125, -1e-9, 1e300, math.inf, math.nan, None]
    result = column(
        closes(spark, A=values).withColumn("close", round_half_up("close", 2)), "close"
    )
    assert list(map(repr, result)) == [
        "0.13",
        "-0.13",
        "0.0",
        "1e+300",
        "inf",
        "nan",
        "None",
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        datetime(2024, 3, 1, 4, tzinfo=UTC),
    ]
    df = frame(spark, [(ts,) for ts in timestamps], "at timestamp")
    dates = column(df.select(utc_date("at").alias("date")), "date")
    assert dates == [ts.date() for ts in timestamps]


def test_dropping_nulls_keeps_nan(spark):
    assert column(without_nulls(closes(spark, A=[None, math.nan, 1])), "date") == [
        day(2),
        day(3),
    ]


def test_distinct_histories_deduplicates_like_distinct_bars(spark, market):
    assert_same_rows(
        distinct_histories(market.bars("daily")), distinct_bars(market.bars("daily"))
    )
    conflicting_df = closes(spark, A=[1, 2]).union(closes(spark, A=[..., 3]))
    assert column(distinct_histories(conflicting_df), "close") in ([1, 2], [1, 3])
