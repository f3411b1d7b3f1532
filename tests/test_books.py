"""Tests for book jobs against hand-computed results and per-book reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from math import inf, isfinite, log, nan, sqrt

import numpy as np
import pytest

from factorloom.plans import books, books_sql
from factorloom.plans import common_sql as sql
from tests.examples import (
    make_bars,
    closes_from_returns,
    make_ranked_closes,
    month,
    near,
)
from tests.support import day, run_sql, get_sample_folder, to_sorted_tuples


def tables(book_specs: list[tuple], lots: list[tuple]) -> dict:
    return {
        "books": [
            dict(zip(["book_id", "frequency", "start_date", "end_date"], r))
            for r in book_specs
        ],
        "book_positions": [
            {
                "book_id": book_id,
                "date": day(day_number),
                "ticker": ticker,
                "weight": weight,
            }
            for book_id, day_number, ticker, weight in lots
        ],
    }


# Returns on days 2-4: A is 0.1, 0, -0.1; B is missing (no bar), -0.5, 0; C is undefined, 1, -0.5.
BARS = {
    "daily_bars": make_bars(
        {"A": [100, 110, None, 99], "B": [50, ..., 25, nan], "C": [0, 10, 20, 10]}
    ),
    "monthly_bars": make_bars({"A": [10, 12]}, month),
}
EXAMPLE_TABLES = BARS | tables(
    [
        (1, "daily", day(1), None),
        (2, "daily", day(2), day(3)),
        (3, "Daily", day(1), None),
        (4, "monthly", day(1), None),
        (5, "daily", day(3), day(1)),
    ],
    [
        *[(1, 1, "A", 1.0), (1, 2, "A", 0.5), (1, 2, "A", 0.5), (1, 2, "B", -1.0)],
        *[(1, 3, "A", 1.0), (1, 3, "B", -0.4), (1, 3, "C", nan)],
        *[(1, 3, "a", 9.0), (1, 3, None, 9.0)],
        *[(1, 4, "A", 2.0), (1, 4, "A", -1.0), (1, 4, "C", 2.0)],
        *[(2, 1, "A", 1.0), (2, 2, "A", 1.0), (2, 4, "A", 1.0)],
        *[(2, 3, "B", 1.0), (2, 3, "C", 0.25)],
        *[(3, 2, "A", 1.0), (4, 32, "A", -1.0), (5, 2, "A", 1.0), (9, 2, "A", -1.0)],
    ],
)


def test_backtest_uses_only_returns_within_book_date_range(run):
    assert run("book_backtests", **EXAMPLE_TABLES) == near(
        [
            (1, day(1), 0, 0, 0, 0),
            (1, day(2), 0.1, log(1.1), 0.1, log(1.1)),
            (1, day(3), 0.2, log(1.2), 0.32, log(1.32)),
            (1, day(4), -1.1, None, -1.132, None),
            (2, day(2), 0, 0, 0, 0),
            (2, day(3), 0.25, log(1.25), 0.25, log(1.25)),
            (4, month(2), -0.2, log(0.8), -0.2, log(0.8)),
        ]
    )


def test_books_with_unknown_frequency_are_reported(run, caplog):
    run("book_backtests", **EXAMPLE_TABLES)
    assert "skipped 1 books of unknown frequency, from 3 on" in caplog.text
    assert run("unevaluable_books", **EXAMPLE_TABLES) == [
        (3, None, "Daily", day(1), None)
    ]


def test_transaction_costs_apply_only_to_matched_holdings(run):
    assert run("book_net_returns", **EXAMPLE_TABLES) == near(
        [
            (1, day(1), 0, 0.001, -0.001, -0.001),
            (1, day(2), 0.1, 0, 0.1, 0.0989),
            (1, day(3), 0.2, 0.0004, 0.1996, 1.0989 * 1.1996 - 1),
            (1, day(4), -1.1, 0.0024, -1.1024, 1.0989 * 1.1996 * -0.1024 - 1),
            (2, day(2), 0, 0.001, -0.001, -0.001),
            (2, day(3), 0.25, 0.00225, 0.24775, 0.999 * 1.24775 - 1),
            (4, month(2), -0.2, 0.001, -0.201, -0.201),
        ]
    )


def test_performance_is_annualized_by_book_frequency(run):
    assert run("book_performance", **EXAMPLE_TABLES) == near(
        [
            (1, 4, -1.132, -50.4, sqrt(92.4), -50.4 / sqrt(92.4), 1.1),
            (2, 2, 0.25, 31.5, sqrt(7.875), 31.5 / sqrt(7.875), 0),
            (4, 1, -0.2, -2.4, None, None, 0.2),
        ]
    )


def test_attribution_separates_long_and_short_and_breaks_ties_by_ticker(run):
    assert run("book_attribution", **EXAMPLE_TABLES) == near(
        [
            (1, "A", -0.1, 0.1, 0, 2),
            (1, "B", 0, 0.2, 0.2, 1),
            (1, "C", -1, 0, -1, 3),
            (2, "C", 0.25, 0, 0.25, 1),
            (4, "A", 0, -0.2, -0.2, 1),
        ]
    )
    tied_tables = tables(
        [(1, "daily", day(1), None)], [(1, 3, "C", 0.1), (1, 2, "A", 1.0)]
    )
    assert run("book_attribution", **BARS, **tied_tables) == [
        (1, "A", 0.1, 0, 0.1, 1),
        (1, "C", 0.1, 0, 0.1, 2),
    ]


def test_exposures_count_holdings_after_netting_lots(run):
    lots = [
        (7, 1, "A", 0.5),
        (7, 1, "A", 0.5),
        (7, 1, "a", -0.25),
        (7, 5, None, 1.0),
        (7, 5, "A", inf),
    ]
    lots += [(7, 6, "B", 0.1), (7, 6, "B", 0.2), (7, 6, "B", -0.3), (7, 6, "A", -2.0)]
    assert run("book_exposures", **tables([], lots)) == [
        (7, day(1), 1, 1, 1.25, 0.75, 1.25),
        (7, day(5), 0, 0, 0, 0, 1.25),
        (7, day(6), 0, 1, 2, -2, 2),
    ]


def test_crowding_breaks_largest_holder_ties_by_lowest_book_id(run):
    lots = [
        (3, 1, "A", 0.5),
        (3, 1, "A", 0.5),
        (2, 1, "A", -1.0),
        (1, 1, "A", 0.25),
        (4, 1, "A", nan),
    ]
    lots += [(1, 1, "B", 0.1), (1, 1, "B", 0.2), (1, 1, "B", -0.3), (1, 1, None, 1.0)]
    assert run("position_crowding", **tables([], lots)) == [
        ("A", day(1), 2, 1, 0.25, 2.25, 2)
    ]


def test_value_at_risk_uses_worst_five_percent_of_historical_scenarios(run):
    bars = make_bars(
        {
            "A": closes_from_returns(
                [-0.1, -0.2, -0.2, -0.05, -0.01, *[0] * 54, -0.1, -0.15, 0]
            )
        }
    )
    lots = [(1, 60, "A", 1.0), (1, 61, "A", 0.5), (1, 61, "A", 0.5), (1, 61, "B", 9.0)]
    lots += [
        (1, 62, "A", 2.0),
        (1, 62, "A", nan),
        (1, 63, None, 1.0),
        (1, 64, "A", 1.0),
    ]
    book_tables = tables(
        [(1, "daily", day(60), None), (2, "monthly", day(1), None)],
        [*lots, (2, 61, "A", 1.0)],
    )
    assert run("book_value_at_risk", daily_bars=bars, **book_tables) == near(
        [
            (1, day(61), 60, 0.1, 0.5 / 3, 0.1, False),
            (1, day(62), 61, 0.2, 1.2 / 4, 0.3, True),
            (1, day(63), 62, 0, 0, 0, False),
        ]
    )


def test_account_carries_untradable_positions_forward_and_stops_when_insolvent(run):
    prices = [("A", 1, 10, 12), ("A", 2, 15, nan), ("A", 3, 15, 30), ("A", 4, 30, 60)]
    prices += [("B", 1, 20, 20), ("B", 2, 0, 10), ("B", 4, 200, 100)]
    bars = [
        {"ticker": t, "date": day(n), "open": open_, "close": close}
        for t, n, open_, close in prices
    ]
    lots = [(1, 1, "A", 1.0), (1, 1, "B", -0.5), (1, 2, "A", 0.5), (1, 4, "A", 1.0)]
    book_tables = tables([(1, "daily", day(1), None)], lots)
    assert run("paper_trading_accounts", daily_bars=bars, **book_tables) == near(
        [
            (1, day(1), 1.5, 1.2, -0.5, 1.2),
            (1, day(2), 0.75, 0.75, -0.25, 1.75),
            (1, day(3), 0, 1.5, -0.25, 2.5),
            (1, day(4), 6.5, 0, 0, -2.25),
        ]
    )


@pytest.fixture(params=["odd_rows", "samples"])
def data_dir(request, market) -> str:
    return market.folder if request.param == "odd_rows" else get_sample_folder("sf0.01")


def test_accounts_match_share_level_simulation(spark, data_dir):
    quotes = defaultdict(lambda: ({}, {}))
    expected = []
    targets_by_book = defaultdict(lambda: defaultdict(Counter))
    for bar in run_sql("FROM daily_bars", data_dir).to_pylist():
        for prices, price in zip(quotes[bar["date"]], (bar["open"], bar["close"])):
            if price and 0 < price < inf:
                prices[bar["ticker"]] = price
    for lot in run_sql("FROM book_positions", data_dir).to_pylist():
        weight = lot["weight"] if lot["weight"] and isfinite(lot["weight"]) else 0
        targets_by_book[lot["book_id"]][lot["date"]][lot["ticker"]] += weight

    for book in run_sql("FROM books WHERE frequency = 'daily'", data_dir).to_pylist():
        targets, cash, shares, price = (
            targets_by_book[book["book_id"]],
            1.0,
            Counter(),
            {},
        )
        for today, (opens, closes) in sorted(quotes.items()):
            start = max(book["start_date"], min(targets, default=date.max))
            end = book["end_date"]
            if not start <= today <= (end or today):
                continue
            price, traded_value = price | opens, 0.0
            capital = max(
                0, cash + sum(qty * price[ticker] for ticker, qty in shares.items())
            )
            for ticker in opens if today in targets else ():
                order_value = (
                    targets[today][ticker] * capital - shares[ticker] * price[ticker]
                )
                shares[ticker] = targets[today][ticker] * capital / price[ticker]
                cash = cash - order_value
                traded_value = traded_value + abs(order_value)
            price |= closes
            values = np.array([qty * price[ticker] for ticker, qty in shares.items()])
            exposures = values[values > 0].sum(), values[values < 0].sum()
            expected.append(
                (book["book_id"], today, traded_value, *exposures, cash + values.sum())
            )
    assert expected
    assert to_sorted_tuples(books.paper_trading_accounts(spark, data_dir)) == near(
        sorted(expected)
    )


def test_alphas_match_per_book_least_squares_fit(spark, data_dir):
    expected = []
    for frequency, (mom_window, rev_window) in {
        "daily": (230, 22),
        "monthly": (11, 1),
    }.items():
        bars = sql.bars(frequency)
        query = f"""
            SELECT book_id, earned.portfolio_ret, 1, market, mom.portfolio_ret, rev.portfolio_ret
            FROM ({books_sql.BOOK_SERIES}) earned JOIN books USING (book_id)
            LEFT JOIN (SELECT date, avg(ret) AS market FROM ({sql.returns(bars)}) GROUP BY date)
                USING (date)
            LEFT JOIN ({sql.portfolio_returns(sql.momentum_legs(bars, mom_window))}) mom USING (date)
            LEFT JOIN ({sql.portfolio_returns(sql.reversal_legs(bars, rev_window))}) rev USING (date)
            WHERE frequency = '{frequency}'"""
        rows = np.column_stack(run_sql(query, data_dir).columns)
        for book_id in np.unique(rows[:, 0]):
            book_rows = rows[(rows[:, 0] == book_id) & ~np.isnan(rows).any(axis=1)]
            fit = [None] * 5
            rets = book_rows[:, 1]
            design = book_rows[:, 2:]
            if len(book_rows) > 10:
                coefs, (rss,), *_ = np.linalg.lstsq(design, rets)
                std_err = sqrt(
                    rss / (len(book_rows) - 4) * np.linalg.inv(design.T @ design)[0, 0]
                )
                fit = [*coefs, coefs[0] / std_err]
            expected.append((book_id, len(book_rows), *fit))
    assert any(row[-1] for row in expected)
    assert to_sorted_tuples(books.book_factor_alphas(spark, data_dir)) == near(
        sorted(expected)
    )


def test_perfect_fit_has_null_t_value_and_collinear_factors_have_null_coefficients(run):
    rng = np.random.default_rng(0)
    lots = [
        (1, (month(n) - day(0)).days, f"T{k:02}", 1 / 11)
        for n in range(1, 31)
        for k in range(11)
    ]
    book_tables = tables([(1, "monthly", day(1), None)], lots)
    random_closes = {
        f"T{k:02}": closes_from_returns(rng.normal(0, 0.1, 29)) for k in range(11)
    }
    perfect_fit, collinear_fit = (
        run("book_factor_alphas", monthly_bars=make_bars(closes, month), **book_tables)
        for closes in (random_closes, make_ranked_closes(list(rng.uniform(0.1, 1, 29))))
    )
    assert perfect_fit == near([(1, 18, 0, 1, 0, 0, None)])
    assert collinear_fit == [(1, 18, None, None, None, None, None)]


@pytest.mark.parametrize(
    "name",
    [
        "book_backtests",
        "book_factor_alphas",
        "book_value_at_risk",
        "paper_trading_accounts",
    ],
)
def test_empty_input_returns_no_rows(run, name):
    assert run(name) == []
