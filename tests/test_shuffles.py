"""Shuffle volume of jobs on stored and landed bars with automatic broadcast joins disabled."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, size

from factorloom.backtest import compute_split_impact
from factorloom.catalog import jobs
from factorloom.models.value_at_risk import value_at_risk
from factorloom.operators.rows import resolve_duplicates, last_per_key
from factorloom.settings import MAX_BROADCAST_ROWS
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BOOK_POSITIONS, MEASURES
from factorloom.strategies import reversal
from factorloom.warehouse.landing import RawArchive
from tests.examples import make_daily_feed, near
from tests.market import write_tables
from tests.support import (
    assert_same_rows,
    bars_shuffled,
    closes,
    day,
    frame,
    settings,
    measure_shuffle_row_counts,
    to_sorted_tuples,
)

N_STORED, N_FED = 1200, 1000


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write stored and feed bars with a few duplicates and one overlapping ticker that splits."""

    def build_bars(
        ticker: str, start_day: int, end_day: int, price: float
    ) -> list[dict]:
        batch_fields = {
            "ticker": ticker,
            "start_date": day(start_day),
            "end_date": day(end_day),
        }
        measures = dict.fromkeys(MEASURES, price)
        return [
            batch_fields | measures | {"date": day(n)}
            for n in range(start_day, end_day + 1)
        ]

    tickers = [f"T{n}" for n in range(20)]
    stored_bars = [bar for ticker in tickers for bar in build_bars(ticker, 1, 60, 2.0)]
    feed_bars = build_bars("T0", 56, 105, 1.0) + [
        bar for t in tickers[1:] for bar in build_bars(t, 61, 110, 2.0)
    ]
    feed_rows = [
        row | {"received_at": datetime(2024, 6, 1, tzinfo=UTC)}
        for row in make_daily_feed(feed_bars)
    ]
    for row in feed_rows[45:]:
        row["received_at"] = datetime(2025, 1, 15, tzinfo=UTC)
    flags = dict.fromkeys(["tradable", "fractionable", "shortable"], True)
    asset_fields = {
        "asset_class": "us_equity",
        "status": "active",
        "snapshot_date": day(1),
        **flags,
    }
    return write_tables(
        tmp_path_factory.mktemp("overlapping"),
        daily_bars=stored_bars + stored_bars[:3],
        bar_feed=feed_rows + feed_rows[:3],
        asset_records=[
            asset_fields | {"id": ticker, "symbol": ticker} for ticker in tickers
        ],
    )


@pytest.fixture
def moved(spark, tables, monkeypatch):
    """Return a function that runs a job and counts the full bar rows across all its shuffles."""

    def count_shuffled_bars(job_name: str) -> int:
        no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
        with no_broadcast, bars_shuffled(monkeypatch) as shuffle_counts:
            result_df = jobs()[job_name].run(spark, tables)
            return sum(shuffle_counts) + sum(
                measure_shuffle_row_counts(result_df, len(MEASURES))
            )

    return count_shuffled_bars


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_resolve_duplicates_matches_full_deduplication(spark, filter_words):
    def keep_latest(df):
        return last_per_key(df, ["key"], ["id"])

    input_df = spark.range(500).withColumn("key", nullif(col("id") % 450, lit(7)))
    with settings(spark, {MAX_BROADCAST_ROWS: filter_words}):
        assert_same_rows(
            resolve_duplicates(input_df, ["key"], keep_latest), keep_latest(input_df)
        )


def test_finds_time_series_duplicates_without_shuffling_every_key(spark, monkeypatch):
    def deduplicate(df):
        return df.dropDuplicates(["ticker", "date"])

    # Dates on both sides of the Unix epoch, including nulls and dates that occur two or more times.
    duplicate_days = [-33, -32, -1, 0, 31, 40, 40, 100, 100, 100, 101, None, None]
    days_df = spark.range(-1000, 1000).union(
        frame(spark, [(n,) for n in duplicate_days], "id long")
    )
    input_df = days_df.selectExpr(
        "'A' AS ticker", "date_from_unix_date(int(id)) AS date"
    )
    with bars_shuffled(monkeypatch, least_doubles=0) as shuffle_counts:
        deduplicated_df = resolve_duplicates(input_df, ["ticker", "date"], deduplicate)
    assert_same_rows(deduplicated_df, deduplicate(input_df))
    assert sum(shuffle_counts) < 200


def test_split_impact_shuffles_full_bars_less_than_twice(moved):
    assert moved("split_impact_backtest") < 1.8 * (N_STORED + N_FED)


def test_split_impact_does_not_materialize_bars(market):
    bars_df = market.bars("daily").withColumn("factor", lit(1.0))
    assert (
        compute_split_impact(bars_df, reversal()).inputFiles() == bars_df.inputFiles()
    )


def test_restate_split_history_adds_factors_without_extra_shuffle(moved):
    assert moved("restate_split_history") < 1.8 * (N_STORED + N_FED)


def test_split_adjusted_returns_shuffle_full_bars_less_than_twice(moved):
    assert moved("split_adjusted_returns") < 1.8 * (N_STORED + N_FED)


def test_value_at_risk_passes_only_lookback_returns_to_udf(spark, monkeypatch):
    input_sizes = []
    original_apply = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped, func, schema):
        input_sizes.extend(
            row.n for row in grouped.agg(F.sum(size("ret")).alias("n")).collect()
        )
        return original_apply(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    returns = [... if n == 20 else -n / 100 for n in range(1, 31)]
    panel_df = closes(spark, A=returns, B=[0.0] * 30).withColumnRenamed("close", "ret")
    holdings_df = frame(spark, [(1, day(25), "A", 1.0)], BOOK_POSITIONS)
    risk_df = value_at_risk(
        holdings_df, panel_df, history=10, least_history=10, one_in=1
    )
    assert to_sorted_tuples(risk_df) == near([(1, day(25), 10, 0, 0.175, 0.25, True)])
    assert input_sizes == [11]


def test_late_page_does_not_trigger_lookup_for_other_batches(spark, moved):
    with settings(spark, {MAX_BROADCAST_ROWS: 30}):
        assert moved("ingest_run_log") < N_STORED + 3.2 * N_FED


def test_version_history_compares_only_records_with_duplicate_ids(moved):
    assert moved("bar_version_history") < 1.1 * N_FED


def test_stream_ingest_finds_new_bars_without_reshuffling_existing_bars(moved):
    assert moved("stream_ingest_bars") < N_STORED + 2.2 * N_FED


def test_upsert_joins_corrections_only_for_overlapping_ticker_months(moved):
    assert moved("upsert_restated_bars") < 2.5 * (N_STORED + N_FED)


def test_pipeline_shuffles_stored_bars_once_and_feed_bars_three_times(moved):
    assert moved("feed_to_pnl") < N_STORED + 3.2 * N_FED


def test_unfragmented_batches_are_staged_without_shuffle(moved):
    assert moved("feed_to_pnl") < N_STORED + 2.2 * N_FED


def test_archive_shuffles_only_fragmented_batches(spark, tables, folder, monkeypatch):
    feed_df = Dataset(spark, tables).feed()
    archive = RawArchive(folder)
    is_fragment = expr("symbol = 'T0' AND bar_id % 2 = 0")
    with bars_shuffled(monkeypatch) as shuffle_counts:
        archive.store(feed_df.filter(is_fragment).union(feed_df.filter(~is_fragment)))
    assert shuffle_counts == [feed_df.filter("symbol = 'T0'").count()]
    assert len(archive.read().inputFiles()) == 2
    assert_same_rows(archive.read().drop("batch"), feed_df)
