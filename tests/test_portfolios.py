"""Tests for decile binning, long/short legs and portfolio weights."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from factorloom.functions.quantiles import breakpoint_rank, count_breakpoints_before
from factorloom.operators.deciles import decile_portfolios, long_short
from factorloom.operators.portfolios import buffered_book, capped_weights, with_trades
from tests.support import column, day, frame, to_sorted_tuples


def create_signals_df(spark, *values_by_date: list):
    rows = [
        (day(date_idx), date_idx, f"T{ticker_idx:02}", value)
        for date_idx, values in enumerate(values_by_date, 1)
        for ticker_idx, value in enumerate(values)
    ]
    return frame(spark, rows, "date date, date_idx int, ticker string, signal double")


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (range(10), []),
        (range(11), [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9]),
        (range(20), [0, 0, 0, 1, 1, 2, 2, 3, 3, 4, 4, 5, 6, 6, 7, 7, 8, 8, 9, 9]),
        ([1, 1, 1, *range(1, 10)], [0, 0, 0, 0, 3, 4, 4, 5, 6, 7, 8, 9]),
        ([7] * 12, [0] * 12),
        ([None, math.nan, *range(10)], []),
    ],
)
def test_bins_follow_the_nearest_rank_rule(spark, values, bins):
    portfolios_df = decile_portfolios(create_signals_df(spark, values), "signal")
    assert column(portfolios_df, "bin") == bins
    assert column(portfolios_df, "weight") == [
        1 / bins.count(bin_idx) for bin_idx in bins
    ]


def test_bin_formula_matches_breakpoint_count_across_group_sizes(spark):
    ranks_df = spark.range(11, 400).select(
        col("id").alias("n"), explode(sequence(lit(1), "id")).alias("place")
    )
    rank, n = col("place"), col("n")
    expected_count = sum(
        (breakpoint_rank(k, n) < rank).cast("int") for k in range(1, 10)
    )
    assert ranks_df.filter(
        expected_count != count_breakpoints_before(rank, n)
    ).isEmpty()


def test_weighting_is_optional_and_rejects_unknown_scheme(spark):
    signals_df = create_signals_df(spark, range(11))
    assert (
        "weight" not in decile_portfolios(signals_df, "signal", weighting=None).columns
    )
    with pytest.raises(ValueError, match="by_value"):
        decile_portfolios(signals_df, "signal", weighting="by_value")


def test_long_short_drops_dates_missing_a_leg(spark):
    book_df = long_short(create_signals_df(spark, range(11), [5] * 11, [1]), "signal")
    expected = [(day(1), "T00", -0.5), (day(1), "T01", -0.5), (day(1), "T10", 1.0)]
    assert to_sorted_tuples(book_df, "date", "ticker", "weight") == expected


def test_long_short_rejects_same_bin_for_both_legs(spark):
    with pytest.raises(ValueError, match="two bins"):
        long_short(
            create_signals_df(spark, range(11)), "signal", long_bin=3, short_bin=3
        )


def test_buffered_position_is_held_until_outside_band_or_unranked(spark):
    t00_signals = [99, 8.5, 7.5, 6.5, 8.5, 99, None, 8.5]
    book_df = buffered_book(
        create_signals_df(spark, *([value, *range(10), -1] for value in t00_signals)),
        "signal",
    )
    assert column(book_df.filter("ticker = 'T00'"), "date") == [
        day(1),
        day(2),
        day(3),
        day(6),
    ]


def test_capped_weights_match_iterative_redistribution(spark):
    values = np.random.default_rng(0).lognormal(0, 4, 60).round(1) + 0.1
    weights = values / values.sum()
    cap = 3 / len(values)
    while weights.max() > cap:
        excess = np.maximum(weights - cap, 0).sum()
        uncapped = weights * (weights < cap)
        weights = np.minimum(weights, cap) + excess * uncapped / uncapped.sum()
    capped_df = capped_weights(
        create_signals_df(spark, values.tolist(), [5.0]), "signal"
    )
    assert column(capped_df, "weight", "date", "ticker") == pytest.approx(
        [*weights, 1.0]
    )


def test_trades_include_exits_and_skip_dates_without_a_portfolio(spark):
    rows = [
        (day(1), "A", 1.0),
        (day(5), "B", 0.5),
        (day(9), "A", 0.25),
        (day(9), "B", 0.5),
    ]
    trades_df = with_trades(
        frame(spark, rows, "date date, ticker string, weight double")
    )
    assert column(trades_df, "trade") == [1.0, -1.0, 0.25, 0.5, 0.0]
