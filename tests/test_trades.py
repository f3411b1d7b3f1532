"""Round trips, pairs, capacity and delistings, checked by hand and against reference loops."""

import math
from collections import Counter, defaultdict, deque
from datetime import date
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from factorloom.backtest import compute_delisting_adjusted_returns
from factorloom.models.nearest import find_nearest_paths
from factorloom.models.pairs import run_pairs_backtest
from factorloom.operators import accounts
from factorloom.operators.capacity import capacity
from factorloom.plans.books import book_round_trips
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BARS
from factorloom.strategies import DecileStrategy
from tests.examples import make_bars, make_ranked_closes, near
from tests.market import write_tables
from tests.support import day, frame, get_sample_folder, to_sorted_tuples

BOOK = {"book_id": 1, "frequency": "daily", "start_date": day(1)}


def lots(*positions: tuple[int, str | None, float]) -> list[dict]:
    return [
        {"book_id": 1, "date": day(n), "ticker": t, "weight": w}
        for n, t, w in positions
    ]


def pivot_valid_closes(dataset: Dataset, frequency: str) -> pd.DataFrame:
    """Pivot the finite, positive closes to one row per date and one column per ticker."""
    bars = (
        dataset.bars(frequency)
        .toArrow()
        .to_pandas()
        .drop_duplicates(["ticker", "date"])
    )
    valid_bars = bars[(bars["close"] > 0) & (bars["close"] < math.inf)]
    return valid_bars.pivot(index="date", columns="ticker", values="close")


def test_exits_close_lots_in_fifo_order(run):
    positions = lots(
        (2, "A", 0.1), (3, "A", 0.1), (3, "A", 0.2), (4, "A", 0.15), (5, "A", -0.4)
    )
    positions += lots((6, None, 1.0), (7, "A", -0.4))
    bars = make_bars({"A": [100, 110, ..., 120, None, 150, 300]})
    assert run(
        "book_round_trips", books=[BOOK], book_positions=positions, daily_bars=bars
    ) == near(
        [
            (1, "A", day(2), day(3), 0.1, True, 0.1),
            (1, "A", day(3), day(3), 0.05, True, 0),
            (1, "A", day(3), day(4), 0.15, True, 120 / 110 - 1),
            (1, "A", day(5), day(5), -0.4, True, 0),
            (1, "A", day(7), day(7), -0.4, False, 1),
        ]
    )


def compute_fifo_round_trips(dates: list[date], units: Counter) -> Counter:
    """Return the units held per (first date, last date), matching lots with a FIFO queue."""
    open_lots, round_trips = deque(), Counter()
    for prev_date, current_date in pairwise([None, *dates, None]):
        prev_units = units[prev_date]
        current_units = units[current_date]
        retained = (
            min(abs(prev_units), abs(current_units))
            if prev_units * current_units > 0
            else 0
        )
        to_close = abs(prev_units) - retained
        while to_close:
            first_date, quantity = open_lots.popleft()
            round_trips[first_date, prev_date] += int(
                math.copysign(min(quantity, to_close), prev_units)
            )
            open_lots.extendleft(
                [(first_date, quantity - to_close)] * (quantity > to_close)
            )
            to_close = max(0, to_close - quantity)
        open_lots.extend(
            [(current_date, abs(current_units) - retained)]
            * (abs(current_units) > retained)
        )
    return round_trips


def test_round_trips_match_fifo_reference(spark, market):
    closes = {
        frequency: pivot_valid_closes(market, frequency)
        for frequency in ("daily", "monthly")
    }
    positions = market.book_positions().collect()
    expected = []
    for book in market.books().where(col("frequency").isin(*closes)).collect():
        book_positions = [
            p
            for p in positions
            if p.book_id == book.book_id and book.start_date <= p.date
        ]
        book_positions = [
            p for p in book_positions if p.date <= (book.end_date or date.max)
        ]
        dates = sorted({p.date for p in book_positions})
        weights_by_ticker = defaultdict(Counter)
        for p in book_positions:
            if p.ticker is not None and math.isfinite(p.weight or math.nan):
                weights_by_ticker[p.ticker][p.date] += p.weight
        for ticker, weights in weights_by_ticker.items():
            units = Counter(
                {
                    position_date: round(weight * 1e10)
                    for position_date, weight in weights.items()
                }
            )
            prices = closes[book.frequency].reindex(columns=[ticker])[ticker].dropna()
            for (first_date, last_date), quantity in compute_fifo_round_trips(
                dates, units
            ).items():
                before_entry = prices[prices.index < first_date]
                through_exit = prices[prices.index <= last_date]
                ret = (
                    through_exit.iloc[-1] / before_entry.iloc[-1] - 1
                    if len(before_entry)
                    else None
                )
                round_trip = (
                    first_date,
                    last_date,
                    quantity / 1e10,
                    last_date < dates[-1],
                    ret,
                )
                expected.append((book.book_id, ticker, *round_trip))
    assert len(expected) > 100
    assert to_sorted_tuples(book_round_trips(spark, market.folder)) == near(
        sorted(expected)
    )


def test_account_stops_tracking_ticker_after_sale(run, monkeypatch):
    tracked_days = []
    original_holding_days = accounts._holding_days

    def spy_holding_days(*args):
        tracked_days.extend(
            to_sorted_tuples(original_holding_days(*args), "ticker", "date_idx")
        )
        return original_holding_days(*args)

    monkeypatch.setattr(accounts, "_holding_days", spy_holding_days)
    bars = [bar | {"open": 1.0} for bar in make_bars(dict.fromkeys("AB", [1.0] * 7))]
    positions = lots((1, "A", 1.0), (3, "B", 1.0), (4, "B", 0.5), (6, "A", 1.0))
    run(
        "paper_trading_accounts",
        books=[BOOK],
        book_positions=positions,
        daily_bars=bars,
    )
    assert tracked_days == [
        *(("A", n) for n in (1, 2, 3, 6, 7)),
        *(("B", n) for n in (3, 4, 5, 6)),
    ]


def find_closest_ticker(paths: pd.DataFrame, ticker: str) -> tuple[str, float, float]:
    spreads = paths.drop(columns=ticker).rsub(paths[ticker], axis=0).round(10)
    distances = (spreads**2).sum()
    partner = min(distances.index[distances <= distances.min() + 1e-9])
    return partner, distances[partner], spreads[partner].std()


def traded(
    prices: np.ndarray, base_prices: np.ndarray, threshold: float
) -> tuple[int, float]:
    entry_prices, n_trades, profit = None, 0, 0.0
    for days_left, closes in zip(range(len(prices), 0, -1), prices):
        spread = round(np.subtract(*(closes / base_prices)), 10)
        if entry_prices is None and days_left > 1 and abs(spread) > threshold:
            entry_prices = closes
            long_leg = int(spread > 0)
            n_trades = n_trades + 1
        elif entry_prices is not None and (
            days_left == 1 or (spread <= 0 if long_leg else spread >= 0)
        ):
            profit = (
                profit
                + (closes / entry_prices)[long_leg]
                - (closes / entry_prices)[1 - long_leg]
            )
            entry_prices = None
    return n_trades, profit


@pytest.mark.parametrize(("tables", "block_size"), [("samples", 1024), ("odd_rows", 3)])
def test_pairs_backtest_matches_brute_force_reference(
    spark, market, tables, block_size
):
    dataset = (
        Dataset(spark, get_sample_folder("sf0.01")) if tables == "samples" else market
    )
    closes = pivot_valid_closes(dataset, "daily")
    expected = []
    half_years = np.array(
        [2 * bar_date.year + (bar_date.month > 6) for bar_date in closes.index]
    )
    for half_year in np.unique(half_years):
        formation = closes[(half_years >= half_year - 2) & (half_years < half_year)]
        if len(formation) < 60:
            continue
        formation = formation.loc[:, formation.iloc[[0, -1]].notna().all()]
        for ticker in formation.columns:
            partner, distance, spread_std = find_closest_ticker(
                (formation / formation.iloc[0]).ffill(), ticker
            )
            prices = (
                closes.loc[half_years == half_year, [ticker, partner]]
                .dropna()
                .to_numpy()
            )
            outcome = traded(
                prices, formation[[ticker, partner]].to_numpy()[0], 2 * spread_std
            )
            start_date = date(half_year // 2, 1 + 6 * (half_year % 2), 1)
            expected.append((start_date, ticker, partner, distance, *outcome))
    assert sum(row[4] for row in expected) > 20
    pairs_df = run_pairs_backtest(dataset.bars("daily"), block_size=block_size)
    assert to_sorted_tuples(pairs_df) == near(sorted(expected))


def test_nearest_paths_break_exact_and_near_ties_by_ticker_across_blocks(spark):
    rng = np.random.default_rng(5)
    path_values = np.r_[np.ones((40, 4)), 1 + 4e-5 * rng.standard_normal((50, 4))]
    paths = pd.DataFrame(
        rng.permutation(path_values), [f"T{n:02}" for n in range(90)]
    ).T
    rows = [(0, ticker, path.tolist()) for ticker, path in paths.items()] + [
        (1, "ALONE", [1.0])
    ]
    paths_df = frame(spark, rows, "period int, ticker string, path array<double>")
    actual = to_sorted_tuples(
        find_nearest_paths(paths_df, block_size=17), "ticker", "partner"
    )
    assert actual == [
        (ticker, find_closest_ticker(paths, ticker)[0]) for ticker in paths
    ]


def test_capacity_is_limited_by_largest_trade_relative_to_dollar_volume(
    spark, tmp_path
):
    bars = make_bars({"A": [10, 30, 999], "B": [10, 10, 999], "C": [..., ..., 999]})
    dataset = Dataset(
        spark, write_tables(tmp_path, daily_bars=[b | {"volume": 10.0} for b in bars])
    )
    positions = [
        (2, "A", 0.5),
        (2, "B", -0.5),
        (3, "A", 0.25),
        (3, "B", -0.5),
        (4, "C", 1.0),
    ]
    schema = "frequency string, date date, ticker string, weight double"
    holdings_df = frame(
        spark, [("daily", day(n), *lot) for n, *lot in positions], schema
    )
    last_day_capacities = [
        0.1 * 10 * 1019 / 3 / 0.5,
        0.1 * 9990,
        0.1 * 10 * 1039 / 3 / 0.25,
    ]
    assert to_sorted_tuples(
        capacity(holdings_df, dataset, share=0.1).drop("frequency")
    ) == near(
        [
            (day(2), 2, 20, 20, "A"),
            (day(3), 1, 80, 80, "A"),
            (day(4), 3, *last_day_capacities[:2], "B"),
        ]
    )


def test_delisted_long_loses_and_delisted_short_gains(spark):
    closes = make_ranked_closes([1, 1])
    closes["T00"][-1] = closes["T10"][-1] = ...
    returns_df = compute_delisting_adjusted_returns(
        frame(spark, make_bars(closes), BARS), DecileStrategy(1, 9, 0), 0.4
    )
    expected_return = -0.4 - (-0.4 + 0.01) / 2
    assert to_sorted_tuples(returns_df) == near(
        [(day(3), 1, 1, expected_return, expected_return)]
    )


def test_equal_mean_paths_are_matched_exactly_without_per_block_replication(
    spark, monkeypatch
):
    input_sizes = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, func, schema):
        input_sizes.append(grouped.count().agg(F.sum("count")).first()[0] or 0)
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    offsets = np.random.default_rng(7).integers(-3, 4, (90, 3)) / 8
    paths = pd.DataFrame(
        1 + np.c_[offsets, -offsets], [f"T{n:02}" for n in range(90)]
    ).T
    rows = [(0, ticker, path.tolist()) for ticker, path in paths.items()]
    paths_df = frame(spark, rows, "period int, ticker string, path array<double>")
    actual = to_sorted_tuples(
        find_nearest_paths(paths_df, block_size=2), "ticker", "partner"
    )
    assert actual == [
        (ticker, find_closest_ticker(paths, ticker)[0]) for ticker in paths
    ]
    assert sum(input_sizes) <= 5 * 90


def test_ticker_with_missing_open_is_tracked_only_until_deferred_sale(run, monkeypatch):
    tracked_days = []
    original_holding_days = accounts._holding_days

    def spy_holding_days(*args):
        tracked_days.extend(
            to_sorted_tuples(
                original_holding_days(*args).where("ticker = 'A'"), "date_idx"
            )
        )
        return original_holding_days(*args)

    monkeypatch.setattr(accounts, "_holding_days", spy_holding_days)
    prices = {"A": [1.0, ..., *[1.0] * 7], "B": [1.0] * 9}
    bars = [bar | {"open": 1.0} for bar in make_bars(prices)]
    positions = lots((1, "A", 1.0), (2, "B", 1.0), (4, "B", 1.0))
    account_rows = run(
        "paper_trading_accounts",
        books=[BOOK],
        book_positions=positions,
        daily_bars=bars,
    )
    assert [traded for _, _, traded, *_ in account_rows] == [1, 1, 0, 1, 0, 0, 0, 0, 0]
    assert tracked_days == [(1,), (2,), (3,), (4,)]
