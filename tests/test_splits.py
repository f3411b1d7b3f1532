"""Split restatement, tested against synthetic splits and a sequential reference implementation."""

import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from factorloom.backtest import compute_split_impact
from factorloom.functions.quantiles import BOTTOM_BIN, TOP_BIN
from factorloom.operators.returns import load_returns
from factorloom.operators.splits import PRICES, with_latest_versions
from factorloom.plans.loading import restate_split_history
from factorloom.plans.panels import split_adjusted_returns
from factorloom.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BAR_FEED, BARS, MEASURES
from factorloom.strategies import DecileStrategy
from factorloom.warehouse.merge import restate_splits
from factorloom.warehouse.store import Warehouse
from tests.examples import make_daily_feed, near
from tests.market import write_tables
from tests.support import (
    assert_same_rows,
    closes,
    column,
    day,
    frame,
    get_sample_folder,
    settings,
    to_sorted_tuples,
)


def load(ticker: str, start_day: int, end_day: int, price_scale: float) -> list[dict]:
    """Build a batch of bars gaining 1% a day, priced at ``price_scale`` times the current basis."""
    return [
        {
            "ticker": ticker,
            "date": day(n),
            "start_date": day(start_day),
            "end_date": day(end_day),
        }
        | dict.fromkeys(PRICES, price_scale * 1.01**n)
        | {"volume": 100 / price_scale, "trade_count": 7.0}
        for n in range(start_day, end_day + 1)
    ]


def test_restate_splits_removes_spurious_returns_and_is_idempotent(spark, folder):
    # A splits 2-for-1 and later 5-for-4. B splits once, and its first two loads do not overlap.
    stored_bars = [*load("A", 1, 70, 2.5), *load("B", 1, 64, 3), *load("C", 1, 70, 1)]
    feed_bars = [*load("A", 66, 75, 1.25), *load("A", 73, 80, 1)]
    feed_bars += [*load("B", 65, 75, 3), *load("B", 73, 80, 1)]
    warehouse = Warehouse(folder)
    feed_df = frame(spark, make_daily_feed(feed_bars), BAR_FEED)
    core_table = warehouse.core_table("daily")
    core_table.create(frame(spark, stored_bars, BARS))

    factor_counts_df = (
        restate_splits(core_table, feed_df, "daily").groupBy("ticker", "factor").count()
    )
    assert to_sorted_tuples(factor_counts_df) == near(
        [("A", 0.4, 65), ("A", 0.8, 7), ("B", 1 / 3, 72)]
    )
    restated_df = load_returns(warehouse, "daily", day(1)).filter("ret IS NOT NULL")
    assert to_sorted_tuples(restated_df, "ret", "volume", "trade_count") == near(
        [(0.01, 100, 7)] * 227
    )

    files_before = set(Path(folder.path).rglob("*.parquet"))
    restate_splits(core_table, feed_df, "daily")
    assert set(Path(folder.path).rglob("*.parquet")) == files_before


def test_corrections_and_small_price_differences_are_not_treated_as_splits(
    spark, folder
):
    corrected_bars = load("A", 3, 5, 1)
    corrected_bars[0]["open"] /= 2
    feed_bars = [*corrected_bars, *load("B", 3, 5, 0.96)]
    core_table = Warehouse(folder).core_table("daily")
    core_table.create(frame(spark, [*load("A", 1, 4, 1), *load("B", 1, 4, 1)], BARS))
    assert restate_splits(
        core_table, frame(spark, make_daily_feed(feed_bars), BAR_FEED), "daily"
    ).isEmpty()
    assert column(core_table.read(), "volume") == pytest.approx(
        [100] * 7 + [100 / 0.96] * 3
    )


def test_unadjusted_split_causes_spurious_loss_then_shorts_top_performer(spark):
    # Ticker Tn gains n% a day. The top performer splits 2-for-1 on day 4.
    prices = {
        f"T{n:02}": [(1 + n / 100) ** offset for offset in range(6)] for n in range(11)
    }
    factor = when((col("ticker") == "T10") & (col("date") < day(4)), 0.5).otherwise(1.0)
    bars_df = closes(spark, **prices).withColumn("factor", factor)
    assert to_sorted_tuples(
        compute_split_impact(bars_df, DecileStrategy(1, TOP_BIN, BOTTOM_BIN))
    ) == near(
        [
            (day(3), 0.095, 0.095, 0.095, 0),
            (day(4), 0.095, -0.455, 0.095, 0),
            (day(5), 0.095, 0.04, 0.04, 3),
            (day(6), 0.095, 0.095, 0.095, 0),
        ]
    )


def get_loads_by_ticker(
    dataset: Dataset, frequency: str
) -> dict[str, list[dict[date, dict]]]:
    """Return each ticker's loads as date-to-bar mappings, newest first and stored bars last."""
    loads = defaultdict(lambda: defaultdict(dict))
    for bar in dataset.bars(frequency).toArrow().to_pylist():
        loads[bar["ticker"]][()][bar["date"]] = bar
    feed_df = (
        dataset.feed()
        .filter(f"frequency = '{frequency}'")
        .orderBy("received_at", "bar_id")
    )
    for row in feed_df.toArrow().to_pylist():
        bar_date = row["timestamp"] and date(*row["timestamp"].utctimetuple()[:3])
        if (
            row["symbol"]
            and bar_date
            and row["start_date"] <= bar_date <= row["end_date"]
        ):
            loads[row["symbol"]][row["end_date"], row["start_date"]][bar_date] = row
    return {
        ticker: [ticker_loads[key] for key in sorted(ticker_loads)[::-1]]
        for ticker, ticker_loads in loads.items()
    }


def chain_loads(loads: list[dict[date, dict]]) -> dict[date, dict]:
    adjusted, factor = {}, 1.0
    for bars in loads:
        for bar_date in sorted(bars.keys() & adjusted.keys()):
            price_pairs = [
                (adjusted[bar_date][name], bars[bar_date][name]) for name in PRICES[:3]
            ]
            ratios = [
                new / old if new and old else math.nan for new, old in price_pairs
            ]
            if (
                all(0 < ratio < math.inf for ratio in ratios)
                and max(ratios) / min(ratios) <= 1.02
            ):
                factor = 1.0 if 0.95 <= ratios[0] <= 1.05 else ratios[0]
                break
        scales = {
            **dict.fromkeys(PRICES, factor),
            "volume": 1 / factor,
            "trade_count": 1,
        }
        for bar_date in bars.keys() - adjusted.keys():
            bar = bars[bar_date]
            adjusted[bar_date] = {
                name: bar[name] and bar[name] * scales[name] for name in MEASURES
            }
            adjusted[bar_date]["factor"] = factor
    return adjusted


def test_restate_split_history_matches_sequential_reference(spark):
    dataset = Dataset(spark, get_sample_folder("sf0.01"))
    expected = [
        {"frequency": frequency, "ticker": ticker, "date": bar_date, **bar}
        for frequency in ("daily", "monthly")
        for ticker, loads in get_loads_by_ticker(dataset, frequency).items()
        for bar_date, bar in chain_loads(loads).items()
    ]
    restated = restate_split_history(spark, dataset.folder).toArrow()
    assert restated.column_names == list(expected[0])
    assert_same_rows(restated, pa.Table.from_pylist(expected, restated.schema))
    assert any(bar["factor"] != 1 for bar in expected)


def test_saturated_filter_false_positives_preserve_unsplit_bars(spark, folder):
    stored_bars = [bar for n in range(80) for bar in load(f"T{n}", 30, 33, 1 + n % 2)]
    feed_bars = [bar for n in range(80) for bar in load(f"T{n}", 33, 34, 1)]
    core_table = Warehouse(folder).core_table("daily")
    core_table.create(frame(spark, stored_bars, BARS))
    with settings(spark, {MAX_BROADCAST_ROWS: 1}):
        assert (
            restate_splits(
                core_table, frame(spark, make_daily_feed(feed_bars), BAR_FEED), "daily"
            ).count()
            == 120
        )
    expected = [bar for n in range(80) for bar in load(f"T{n}", 30, 34, 1)]
    assert_same_rows(core_table.read(), frame(spark, expected, BARS))


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_with_latest_versions_bounds_partition_size(spark):
    bars_df = frame(
        spark, [bar for n in range(100) for bar in load(f"T{n}", 1, 20, 1)], BARS
    )
    loads_df = bars_df.withColumns(
        {"start_date": lit(day(1)), "end_date": lit(day(20))}
    )
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        assert get_max_partition_size(with_latest_versions(loads_df)) < 200


def test_split_adjusted_returns_bounds_partition_size(spark, tmp_path):
    stored_bars = [bar for n in range(500) for bar in load(f"T{n}", 1, 4, 1)]
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        returns_df = split_adjusted_returns(
            spark, write_tables(tmp_path, daily_bars=stored_bars)
        )
        assert (
            get_max_partition_size(returns_df.filter("adjusted_ret = unadjusted_ret"))
            < 200
        )
