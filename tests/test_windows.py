"""Tests for sliding windows and the user-defined pandas transforms applied to them."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    lit,
    percentile,
    spark_partition_id,
)

from factorloom.operators import windows as sliding
from factorloom.operators.deciles import decile_portfolios
from factorloom.operators.returns import return_panel
from factorloom.operators.signals import complete_signals
from factorloom.operators.windows import (
    PortfolioBuilder,
    SlidingWindows,
    Transform,
    window_rows,
)
from factorloom.plans import windows as window_jobs
from factorloom.plans.portfolios import momentum_book_daily
from factorloom.plans.windows import window_momentum_book
from factorloom.settings import MAX_GROUP_ROWS
from factorloom.sources.scratch import new_scratch_folder, scratch_scope
from tests.support import (
    assert_same_rows,
    closes,
    column,
    day,
    settings,
    measure_shuffle_row_counts,
    to_sorted_tuples,
)


@pytest.fixture
def panel(spark):
    return closes(spark, B=[50, 55, ..., 44, 66, 33], A=[100, 110, 99, 99, 198, 99])


def test_windows_slide_by_observed_dates_and_are_always_full(panel):
    counts_df = window_rows(panel, 3).groupBy("window_start", "window_end").count()
    assert to_sorted_tuples(counts_df) == [
        (day(n), day(n + 2), n_rows) for n, n_rows in enumerate([5, 5, 5, 6], 1)
    ]
    assert window_rows(panel, 7).isEmpty()


def test_each_chained_transform_receives_one_sorted_window(panel):
    reverse = Transform(
        lambda window: window[::-1], "ticker string, date date, close double"
    )
    describe = Transform(
        lambda window: window[:1][[]].assign(
            seen=str(window["close"].astype(int).tolist())
        ),
        "seen string",
    )
    result_df = SlidingWindows.over(panel, 5).transform(reverse, describe).rows
    assert to_sorted_tuples(result_df) == [
        (day(5), "[100, 110, 99, 99, 198, 50, 55, 44, 66]"),
        (day(6), "[110, 99, 99, 198, 99, 55, 44, 66, 33]"),
    ]


def test_pandas_signal_matches_builtin_signal(market):
    def sum_lagged_log_returns(window):
        valid = window.dropna(subset="ret")
        log_returns = np.log1p(valid["ret"].where(valid["ret"] > -1)).groupby(
            valid["ticker"]
        )
        return valid.assign(signal=sum(log_returns.shift(lag) for lag in (1, 2, 3)))

    panel = return_panel(market.bars("monthly")).drop("base_date")
    step = Transform(
        sum_lagged_log_returns, "ticker string, date date, ret double, signal double"
    )
    windows = SlidingWindows.over(panel, 4).transform(step).without_thin_windows()
    assert_same_rows(
        windows.rows.dropna().drop("window_end"), complete_signals(panel, signal=3)
    )


def test_size_filter_requires_more_than_ten_complete_rows(spark):
    panel = closes(spark, LAST=[1, None], **{f"T{n}": [1, 1] for n in range(10)})
    filtered_df = SlidingWindows.over(panel, 1).without_thin_windows().rows
    assert to_sorted_tuples(filtered_df.groupBy("window_end").count()) == [(day(1), 11)]


def test_totals_cover_full_window_when_partitioned_by_ticker(panel):
    schema = "ticker string, close double"
    latest_close = Transform(
        lambda w: w.groupby("ticker").tail(1).drop(columns="date"),
        schema,
        by_ticker=True,
    )
    share = Transform(
        lambda w: w[["ticker"]].assign(close=w["close"] / w["both"]),
        schema,
        totals={"both": F.sum("close")},
        by_ticker=True,
    )
    result_df = SlidingWindows.over(panel, 6).transform(latest_close, share).rows
    assert to_sorted_tuples(result_df) == [(day(6), "A", 0.75), (day(6), "B", 0.25)]


def test_sums_cover_each_window_across_gaps_and_nulls(spark):
    panel = closes(spark, A=[1, None, None, 8], B=[10, ..., None, 80])
    windows = SlidingWindows.over(panel, 2, total=F.sum("close"), n=count("close"))
    sums_df = windows.rows.groupBy("window_end", "total", "n").count()
    assert to_sorted_tuples(sums_df) == [
        (day(2), 11, 2, 3),
        (day(3), None, 0, 3),
        (day(4), 88, 2, 4),
    ]


def create_ticker_date_grid(spark, tickers: int, dates: int):
    ticker_col = (col("id") % tickers).cast("string").alias("ticker")
    date_col = date_add(lit(day(1)), (col("id") / tickers).cast("int")).alias("date")
    return spark.range(tickers * dates).select(ticker_col, date_col)


def make_row_count_transform(by_ticker: bool) -> Transform:
    return Transform(
        lambda window: window[:1][[]].assign(n=len(window)), "n long", {}, by_ticker
    )


def test_transform_receives_full_window_regardless_of_size(spark):
    windows = SlidingWindows.over(
        create_ticker_date_grid(spark, tickers=3000, dates=231), 231
    )
    assert to_sorted_tuples(
        windows.transform(make_row_count_transform(by_ticker=False)).rows
    ) == [(day(231), 693_000)]


def test_by_ticker_transform_partitions_small_input_regardless_of_max_group_rows(spark):
    def get_group_sizes() -> list[int]:
        windows = SlidingWindows.over(
            create_ticker_date_grid(spark, tickers=20, dates=2), 2
        )
        return column(
            windows.transform(make_row_count_transform(by_ticker=True)).rows, "n", "n"
        )

    with settings(spark, {MAX_GROUP_ROWS: 5}):
        sizes = get_group_sizes()
    assert sizes == get_group_sizes() and len(sizes) > 1 and sum(sizes) == 40


def test_builder_with_custom_schema_matches_builtin_deciles(market):
    def split_into_deciles(window):
        sorted_signals = sorted(window["mom"])
        n = len(window)
        edges = [sorted_signals[int((n - 1) * k / 10 + 0.5)] for k in range(1, 10)]
        window["bin"] = [
            sum(edge < signal for edge in edges) for signal in window["mom"]
        ]
        return [window[window["bin"] == decile] for decile in range(10)]

    signals_df = complete_signals(return_panel(market.bars("monthly")), mom=11)
    builder = PortfolioBuilder(
        split_into_deciles, "date date, ticker string, mom double, bin int"
    )
    actual = (
        SlidingWindows.over(signals_df, 1).without_thin_windows().portfolios(builder)
    )
    expected = decile_portfolios(signals_df, "mom", weighting=None)
    assert_same_rows(
        actual, expected.selectExpr("date AS window_end", "bin AS portfolio_id", "*")
    )


def test_builder_can_return_any_number_of_portfolios(panel):
    def build_ticker_portfolios(window):
        holdings = window[window["close"] < 100].assign(weight=1.0)
        return (
            [holdings[holdings["ticker"] == t] for t in "AB"]
            if len(window) == 2
            else []
        )

    portfolios = SlidingWindows.over(panel, 1).portfolios(
        PortfolioBuilder(build_ticker_portfolios)
    )
    expected = [(1, 1), (2, 1), (4, 0), (4, 1), (5, 1), (6, 0), (6, 1)]
    assert to_sorted_tuples(portfolios, "window_end", "portfolio_id") == [
        (day(n), p) for n, p in expected
    ]


@pytest.mark.parametrize("by_ticker", [False, True])
def test_wide_windows_shuffle_at_most_three_times_input_rows(spark, by_ticker):
    windows = SlidingWindows.over(
        create_ticker_date_grid(spark, tickers=6, dates=700), 231
    )
    counts_df = windows.transform(make_row_count_transform(by_ticker)).rows
    (n_shuffled,) = measure_shuffle_row_counts(counts_df)
    assert n_shuffled <= 3 * 6 * 700
    sizes = to_sorted_tuples(counts_df.groupBy("window_end").sum())
    assert sizes == [(day(n), 6 * 231) for n in range(231, 701)]


@pytest.mark.parametrize("width", [1, 2, 7, 12, 47, 48])
def test_in_task_windowing_matches_row_replication(market, width):
    panel = return_panel(market.bars("monthly")).drop("base_date")
    identity = Transform(lambda window: window, "ticker string, date date, ret double")
    result_df = SlidingWindows.over(panel, width).transform(identity).rows
    assert_same_rows(result_df, window_rows(panel, width).drop("window_start"))


def test_callback_momentum_matches_builtin_book_and_materializes_only_panel(
    spark, market
):
    with scratch_scope(spark):
        book_df = window_momentum_book(spark, market.folder)
        (n_shuffled,) = measure_shuffle_row_counts(book_df)
        (panel_path,) = Path(
            new_scratch_folder(spark, "any").parent.address[1]
        ).iterdir()
        assert n_shuffled <= 3 * spark.read.parquet(str(panel_path)).count()
        assert_same_rows(book_df, momentum_book_daily(spark, market.folder))


@pytest.mark.parametrize("first_by_ticker", [False, True])
@pytest.mark.parametrize("last_by_ticker", [False, True])
def test_size_filter_counts_full_windows_between_transforms(
    spark, first_by_ticker, last_by_ticker
):
    panel = closes(spark, LAST=[1, None, 1], **{f"T{n}": [1, 1, 1] for n in range(10)})
    schema = "ticker string, close double"
    first_step = Transform(
        lambda window: window.assign(dropped=None), schema, {}, first_by_ticker
    )
    filtered = (
        SlidingWindows.over(panel, 1).transform(first_step).without_thin_windows()
    )
    counts_df = filtered.transform(make_row_count_transform(last_by_ticker)).rows
    assert to_sorted_tuples(counts_df.groupBy("window_end").sum()) == [
        (day(1), 11),
        (day(3), 11),
    ]


def test_first_transform_receives_sums_and_totals_of_filtered_windows(spark):
    panel = closes(spark, **{f"T{n}": [n, 10 * n, None if n else 0] for n in range(6)})
    step = Transform(
        lambda window: window[:1], "n long, top double", {"top": F.max("close")}
    )
    windows = SlidingWindows.over(panel, 2, n=count("close")).without_thin_windows()
    assert to_sorted_tuples(windows.transform(step).rows) == [(day(2), 12, 50)]


def test_intermediate_totals_and_filters_do_not_materialize_or_shuffle_windows(spark):
    def compute_share(window):
        return window[:1][[]].assign(share=len(window) / window["total"][0])

    identity = Transform(
        lambda window: window, "ticker string, date date", by_ticker=True
    )
    share = Transform(
        compute_share, "share double", {"total": count("*")}, by_ticker=True
    )
    with scratch_scope(spark):
        windows = SlidingWindows.over(
            create_ticker_date_grid(spark, tickers=8, dates=300), 100
        ).transform(identity)
        result_df = windows.without_thin_windows().transform(share).rows
        (n_shuffled,) = measure_shuffle_row_counts(result_df)
        assert n_shuffled <= 3 * 8 * 300
        assert len(new_scratch_folder(spark, "any").parent.names()) == 1
        assert to_sorted_tuples(result_df.groupBy("window_end").sum()) == [
            (day(n), 1) for n in range(100, 301)
        ]


@pytest.mark.parametrize(
    "by_ticker", [(False, False), (False, True), (True, False), (True, True)]
)
@pytest.mark.parametrize("is_stored", [False, True])
def test_totals_are_computed_from_previous_transform_output(
    spark, by_ticker, is_stored
):
    def filter_above_median(window):
        return window[window["close"] > window["quartiles"].str[1]]

    def normalize_by_total(window):
        return window.assign(close=window["close"] / window["total"])

    schema = "ticker string, close double"
    quartiles = {"quartiles": percentile("close", [0.25, 0.5, 0.75])}
    panel = closes(spark, **{f"T{n:02}": [n, n or None, 10 - n] for n in range(11)})
    first_step = Transform(
        lambda window: window.assign(close=window["close"] + 2), schema
    )
    windows = SlidingWindows.over(panel, 1).transform(
        replace(first_step, by_ticker=by_ticker[0])
    )
    windows = (windows.stored() if is_stored else windows).without_thin_windows()
    result = windows.transform(
        Transform(filter_above_median, schema, quartiles, by_ticker[1]),
        Transform(
            normalize_by_total, schema, {"total": F.sum("close")}, by_ticker=True
        ),
    )
    assert to_sorted_tuples(result.rows) == [
        *((day(1), f"T{n:02}", (n + 2) / 50) for n in range(6, 11)),
        *((day(3), f"T{n:02}", (12 - n) / 50) for n in range(5)),
    ]


def test_materialized_transform_is_not_recomputed_for_downstream_totals(spark, panel):
    n_calls = spark.sparkContext.accumulator(0)

    def count_calls(window):
        n_calls.add(1)
        return window

    schema = "ticker string, close double"
    scale = Transform(
        lambda w: w.assign(close=w["close"] / w["n"]), schema, {"n": count("*")}
    )
    windows = (
        SlidingWindows.over(panel, 5).transform(Transform(count_calls, schema)).stored()
    )
    assert windows.transform(scale, scale).rows.count() == 18 and n_calls.value == 2


@pytest.mark.parametrize("is_stored", [False, True])
def test_transform_returns_empty_when_all_windows_are_filtered_out(panel, is_stored):
    step = Transform(
        lambda window: window, "ticker string", {"n": count("*")}, by_ticker=True
    )
    windows = SlidingWindows.over(panel, 2).transform(step)
    filtered = (windows.stored() if is_stored else windows).without_thin_windows()
    assert filtered.rows.isEmpty() and filtered.transform(step).rows.isEmpty()


@pytest.mark.parametrize(
    ("start", "end"),
    [(4, 5), (None, 3), (6, None), (1, 2), (5, 4), (9, None), (-9, -5)],
)
def test_ending_in_keeps_full_windows_that_end_in_range(panel, start, end):
    bounds = [
        None if day_number is None else day(day_number) for day_number in (start, end)
    ]
    windows = SlidingWindows.over(panel, 3).ending_in(*bounds)
    sizes = enumerate([5, 5, 5, 6], 3)
    expected = [
        (day(n), n_rows) for n, n_rows in sizes if (start or 1) <= n <= (end or 6)
    ]
    assert (
        to_sorted_tuples(
            windows.transform(make_row_count_transform(by_ticker=False)).rows
        )
        == expected
    )
    assert to_sorted_tuples(windows.rows.groupBy("window_end").count()) == expected


def test_ending_in_shuffles_only_dates_in_selected_windows(spark):
    windows = SlidingWindows.over(
        create_ticker_date_grid(spark, tickers=6, dates=700), 231
    )
    counts_df = (
        windows.ending_in(day(500), day(509))
        .transform(make_row_count_transform(by_ticker=False))
        .rows
    )
    assert measure_shuffle_row_counts(counts_df) == [6 * (230 + 10)]


@pytest.mark.parametrize(
    ("last_rich", "n_tried"), [(100, 1), (95, 9), (3, 98), (0, 98)]
)
def test_latest_searches_backward_without_recomputing_windows(
    spark, last_rich, n_tried
):
    n_calls = spark.sparkContext.accumulator(0)
    cutoff_date = day(last_rich)

    def emit_until_cutoff(window):
        n_calls.add(1)
        return window[:1] if window["date"].max() <= cutoff_date else window[:0]

    step = Transform(emit_until_cutoff, "ticker string")
    windows = SlidingWindows.over(
        create_ticker_date_grid(spark, tickers=2, dates=100), 3
    )
    latest_df = windows.latest(lambda subset: subset.transform(step).rows)
    assert (
        to_sorted_tuples(latest_df) == [(cutoff_date, "0")] * bool(last_rich)
        and n_calls.value == n_tried
    )


def test_ending_in_and_latest_work_after_materialized_transform(panel):
    windows = (
        SlidingWindows.over(panel, 3)
        .transform(make_row_count_transform(by_ticker=False))
        .stored()
    )
    assert to_sorted_tuples(
        windows.ending_in(None, day(5)).latest(lambda subset: subset.rows)
    ) == [(day(5), 5)]
    assert windows.ending_in(day(7)).latest(lambda subset: subset.rows).isEmpty()


def test_transform_error_includes_window_end_date(panel):
    step = Transform(lambda window: window.iloc[[1]], "close double")
    with pytest.raises(PythonException, match=f"on the window ending {day(3)}"):
        SlidingWindows.over(panel, 1).transform(step).rows.collect()


def test_empty_panel_has_no_windows(panel):
    windows = SlidingWindows.over(
        panel.limit(0), 3, n=count("close")
    ).without_thin_windows()
    assert (
        windows.rows.isEmpty()
        and windows.transform(make_row_count_transform(by_ticker=True)).rows.isEmpty()
    )


def test_momentum_signal_partitions_large_windows_by_ticker(spark, market, monkeypatch):
    original_last_signals = window_jobs._last_signals
    max_tickers = market.bars("daily").select("ticker").distinct().count() // 2

    def checked_last_signals(name, width, window):
        assert window["ticker"].nunique() <= max_tickers
        return original_last_signals(name, width, window)

    monkeypatch.setattr(window_jobs, "_last_signals", checked_last_signals)
    monkeypatch.setattr(
        "factorloom.operators.windows._PART_ROWS", 231 * max_tickers // 3
    )
    book_df = window_momentum_book(spark, market.folder)
    assert_same_rows(book_df, momentum_book_daily(spark, market.folder))


def test_sort_is_skipped_for_already_sorted_rows(monkeypatch):
    pdf = pd.DataFrame(
        {"ticker": list("AAB"), "date": [day(1), day(2), day(1)]}, [4, 7, 9]
    )
    monkeypatch.setattr(
        pd.DataFrame, "sort_values", lambda *_, **__: pytest.fail("sorted again")
    )
    assert sliding._sort_by_ticker_and_date(pdf).equals(pdf.reset_index(drop=True))


@pytest.mark.parametrize(
    "tickers", ["AAB", "BAA", "ABA", [None, "A", "B"], ["A", np.nan, "B"]]
)
def test_rows_out_of_order_or_with_nulls_are_sorted(tickers):
    pdf = pd.DataFrame({"ticker": list(tickers), "date": [day(2), day(1), day(3)]})
    assert sliding._sort_by_ticker_and_date(pdf).equals(
        pdf.sort_values(["ticker", "date"], ignore_index=True)
    )


def test_full_windows_are_repartitioned_by_row_count_after_by_ticker_transform(
    spark, monkeypatch
):
    monkeypatch.setattr(sliding, "_PART_ROWS", 20)
    identity = Transform(
        lambda window: window, "ticker string, date date", by_ticker=True
    )
    windows = SlidingWindows.over(
        create_ticker_date_grid(spark, tickers=5, dates=41), 2
    )
    counts_df = windows.transform(
        identity, make_row_count_transform(by_ticker=False)
    ).rows
    partition_sizes = [
        n for _, n in counts_df.groupBy(spark_partition_id()).sum("n").collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 100
