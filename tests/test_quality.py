"""Tests for data quality checks and derived panels, using hand-computed expected results."""

from math import inf, nan

from tests.examples import at, make_bars, make_daily_feed, month, near, record
from tests.support import day


def test_bar_version_is_valid_until_any_measure_changes(run):
    deliveries = [(nan, 1), (nan, 2), (2.0, 3), (nan, 3)]
    bar_key = {"ticker": "A", "date": day(1)}
    feed = make_daily_feed(
        bar_key | {"close": close, "received_at": at(day(2), hour)}
        for close, hour in deliveries
    )
    versions = run(
        "bar_version_history",
        bar_feed=[*feed, feed[0], feed[0] | {"bar_id": 9, "symbol": None}],
    )
    assert [(row[3], row[7], *row[-3:]) for row in versions] == near(
        [
            (1, nan, at(day(2), 1), at(day(2), 3), 2),
            (2, 2.0, at(day(2), 3), at(day(2), 3), 1),
            (3, nan, at(day(2), 3), None, 1),
        ]
    )


def test_missing_ranges_count_trading_dates_only(run):
    bars = make_bars(
        {"A": [..., None, ..., ..., ..., 1, ...], "FULL": [1, 1, 1, ..., 1, 1, 1]}
    )
    records = [record(symbol, day(9)) for symbol in ("A", "FULL", "NONE")]
    records += [record("GONE", day(8)), record("SHUT", day(9), shortable=None)]
    assert run("missing_bar_ranges", daily_bars=bars, asset_records=records) == [
        ("A", day(1), day(1), 1, "leading"),
        ("A", day(3), day(5), 2, "inner"),
        ("A", day(7), day(7), 1, "trailing"),
        ("NONE", day(1), day(7), 6, "all"),
    ]


def test_suspect_prices_get_first_matching_flag(run):
    closes = {
        "A": [10, 30, nan, 0, 10, 10, 5],
        "EDGE": [10, 14, 9.8],
        "STUCK": [7, 7, None, 7, 7, 7],
    }
    assert run("suspect_prices", daily_bars=make_bars(closes)) == [
        ("A", day(2), 30, 3, "spike"),
        ("A", day(5), 10, 0.3333333333, "rebound"),
        ("A", day(7), 5, 0.5, "jump"),
        ("STUCK", day(6), 7, 1, "stale"),
    ]


def test_detects_splits_of_any_ratio_and_ignores_corrections(run):
    def make_split_adjustments(factor: float) -> list[tuple]:
        return [(factor, 1 / factor)] * 3

    restatements = {
        "FIVE_FOR_FOUR": make_split_adjustments(4 / 5),
        "FOUR_FOR_THREE": make_split_adjustments(3 / 4),
        "ONE_FOR_TEN": make_split_adjustments(10),
        "TWO_FOR_ONE": [(0.5, 2), (0.5, 2), (1, 1)],
        "CORRECTED": [(1.01, 1), (1.01, 1), (1.01, 1)],
        "MISPRICED": [(0.5, 1), (0.5, 1), (0.5, 1)],
        "ONCE": [(0.5, 2), (1, 1), (1, 1)],
        "ERRATIC": [(0.5, 2), (0.8, 1.25), (2, 0.5)],
    }
    adjustments = [
        ({"ticker": ticker, "date": day(day_num)}, *factors)
        for ticker, daily_factors in restatements.items()
        for day_num, factors in enumerate(daily_factors, 1)
    ]
    stored_bars = [key | {"close": 60, "volume": 600} for key, _, _ in adjustments]
    feed = make_daily_feed(
        key | {"close": 60 * price_factor, "volume": 600 * volume_factor}
        for key, price_factor, volume_factor in adjustments
    )
    assert run("rebased_tickers", daily_bars=stored_bars, bar_feed=feed) == near(
        [
            ("FIVE_FOR_FOUR", 0.8, 3, day(1), day(3)),
            ("FOUR_FOR_THREE", 0.75, 3, day(1), day(3)),
            ("ONE_FOR_TEN", 10, 3, day(1), day(3)),
            ("TWO_FOR_ONE", 0.5, 2, day(1), day(2)),
        ]
    )


def test_monthly_reconciliation_uses_last_close_even_if_invalid(run):
    daily = make_bars({"A": [1, 2], "B": [1, 2], "C": [2, inf], "D": [None]})
    monthly = make_bars({"A": [2, 3], "B": [1], "C": [2]}, month)
    assert run("reconcile_monthly_bars", daily_bars=daily, monthly_bars=monthly) == [
        ("A", month(1), 2, 2, "equal"),
        ("A", month(2), None, 3, "monthly_only"),
        ("B", month(1), 2, 1, "different"),
        ("C", month(1), None, 2, "no_close"),
        ("D", month(1), None, None, "daily_only"),
    ]


def test_vendor_reconciliation_uses_only_dates_priced_by_both(run):
    primary_bars = make_bars({"A": [100, 100, 100, 100, 100], "B": [1]})
    quotes = [("A", 1, 0, 50), ("A", 2, 0, 7), ("A", 2, 16, nan), ("A", 3, 0, 50.5)]
    quotes += [("A", 4, 0, 60.6), ("A", 5, 0, 48.48), ("B", 1, 0, 1)]
    secondary_prices = [
        {
            "Ticker": ticker,
            "Date": at(day(day_num), hour).replace(tzinfo=None),
            "Close": close,
        }
        for ticker, day_num, hour, close in quotes
    ]
    expected = [("A", 3, 0.41 / 3, 0.2, 2, day(4))]
    assert run(
        "reconcile_vendors", daily_bars=primary_bars, stacked_prices=secondary_prices
    ) == near(expected)


def test_trading_calendar_includes_every_date_with_a_bar(run):
    daily = make_bars({"A": [1, ..., None], "a": [1]})
    monthly = make_bars({"A": [..., 1]}, month)
    assert run("trading_calendar", daily_bars=daily, monthly_bars=monthly) == [
        ("daily", day(1), 1, None, 2),
        ("daily", day(3), 2, day(1), 1),
        ("monthly", month(2), 1, None, 1),
    ]


def test_monthly_resampling_uses_first_and_last_bars_and_aggregates_valid_values(run):
    columns = ["date", "open", "high", "low", "close", "volume", "trade_count", "vwap"]
    daily_rows = [
        (day(1), None, 12, 9, 11, 100, 1, 10),
        (day(2), 11, inf, 8, 12, 300, None, 14),
        (day(31), 12, 13, nan, nan, -50, 2, 99),
        (day(32), 5, None, None, 6, 0, None, 7),
    ]
    bars = 2 * [{"ticker": "A", **dict(zip(columns, values))} for values in daily_rows]
    assert run("daily_to_monthly_bars", daily_bars=bars) == [
        ("A", month(1), None, 13, 8, None, 350, 3, 13, day(31), 3),
        ("A", month(2), 5, None, None, 6, 0, None, None, day(32), 1),
    ]
    month_ends = [("A", month(1), day(31), nan), ("A", month(2), day(32), 6)]
    assert run("resample_month_end", daily_bars=bars) == near(month_ends)


def test_membership_interval_ends_at_first_snapshot_without_ticker(run):
    records = [record("A", day(day_num)) for day_num in (1, 1, 5, 20)] + [
        record("A", day(5), id="twin")
    ]
    records += [record("B", day(1)), record("B", day(9), status="ACTIVE")]
    assert run("universe_history", asset_records=records) == [
        ("A", day(1), day(9), 2),
        ("A", day(20), None, 1),
        ("B", day(1), day(5), 1),
    ]


def test_attribute_concatenation_skips_nulls(run):
    attribute_lists = [None, [], [None], [""], ["x", None, "y"], ["x", "y"]]
    records = [
        record(f"T{i}", day(1), attributes=attrs)
        for i, attrs in enumerate(attribute_lists)
    ]
    assert run("join_attributes", asset_records=2 * records) == [
        (None, 3),
        ("", 1),
        ("x, y", 2),
    ]
