"""Tests for physical plans: scans, shuffles, broadcasts and Python UDF usage."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    length,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from factorloom.catalog import jobs
from factorloom.operators.books import priced_holdings
from factorloom.operators.joins import join_lookup, join_salted
from factorloom.operators.returns import return_panel
from factorloom.operators.signals import complete_signals
from factorloom.operators.universe import build_universe
from factorloom.settings import MAX_BROADCAST_ROWS
from factorloom.strategies import reversal
from factorloom.warehouse.ingest import select_requested_deliveries
from factorloom.warehouse.merge import find_new_bars
from factorloom.warehouse.research import BucketedBars
from factorloom.warehouse.store import Warehouse
from tests.support import assert_same_rows, day, settings, measure_shuffle_row_counts

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_signals_prune_columns_push_down_date_filter_and_sort_once(market, plan_of):
    signals_df = complete_signals(
        return_panel(market.bars("daily", day(1), day(99))), a=230, b=22
    )
    formatted_plan = plan_of(signals_df, "formatted")
    simple_plan = plan_of(signals_df)
    read_schemas = set(re.findall(r"ReadSchema: struct<(.*)>", formatted_plan))
    assert read_schemas == {"ticker:string,date:date,close:double", "date:date"}
    assert formatted_plan.count("GreaterThanOrEqual(date,2024-01-01)") == 2
    assert simple_plan.count("Exchange hashpartitioning(ticker") == 2
    assert simple_plan.count("Sort [ticker") == 1


def test_signals_from_bucketed_bars_avoid_ticker_shuffle(spark, market, plan_of):
    bucketed_bars = BucketedBars(spark, "research")
    bucketed_bars.copy_from(market, "daily", buckets=4)
    bucketed_df, unbucketed_df = (
        complete_signals(return_panel(source.bars("daily", day(1))), rev=22)
        for source in (bucketed_bars, market)
    )
    assert "Exchange hashpartitioning(ticker" not in plan_of(bucketed_df)
    assert_same_rows(bucketed_df, unbucketed_df)


def test_default_bins_and_weights_add_one_shuffle_without_materializing(
    market, plan_of
):
    book_df = reversal()(return_panel(market.bars("daily")))
    signals_df = complete_signals(return_panel(market.bars("daily")), rev=22)
    assert (
        plan_of(book_df).count("Exchange") == plan_of(signals_df).count("Exchange") + 1
    )
    assert book_df.inputFiles() == market.bars("daily").inputFiles()


def test_book_shuffles_once_by_ticker_and_once_by_date(market, plan_of):
    plan = plan_of(reversal().book(market.bars("daily")))
    assert re.findall(r" Exchange \w+\((\w+)", plan) == ["date", "ticker"]
    assert "partial_collect_set" in plan


def test_date_range_prunes_core_table_partitions(market, folder):
    core_table = Warehouse(folder).core_table("monthly")
    core_table.create(market.bars("monthly"))
    assert {file.split("/")[-2] for file in core_table.read(day(70)).inputFiles()} == {
        "period=2024-01-01"
    }


def test_requested_range_is_pushed_down_to_feed_scan(market, plan_of):
    universe = build_universe(market.asset_records())
    plan = plan_of(
        select_requested_deliveries(market.feed(), universe, "daily", day(1), day(9)),
        "formatted",
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,.*LessThan\(timestamp,", plan
    )


def test_pricing_filters_bars_to_book_dates_and_tickers(market, plan_of):
    holdings_df = priced_holdings(
        market.books().where("book_id = 1"), market.book_positions(), market
    )
    formatted_plan = plan_of(holdings_df, "formatted")
    simple_plan = plan_of(holdings_df)
    assert (
        "GreaterThanOrEqual(date,2024-10-15), LessThanOrEqual(date,2024-11-29)"
        in formatted_plan
    )
    assert re.search(
        r"(?s)Window .*Exchange hashpartitioning\(ticker.*LeftSemi.*close#", simple_plan
    )


def test_custom_strategy_and_pricing_share_one_return_panel(spark, market, plan_of):
    pnl_df = jobs()["custom_strategy_backtest"].run(spark, market.folder)
    assert "close" not in plan_of(pnl_df)
    assert len({file.rpartition("/")[0] for file in pnl_df.inputFiles()}) == 1


@pytest.mark.parametrize(
    "name",
    [
        "book_factor_alphas",
        "book_performance",
        "calendar_windows",
        "cross_section_regression",
        "custom_strategy_backtest",
        "missing_bar_ranges",
        "price_shock_event_study",
        "rolling_market_beta",
        "universe_history",
    ],
)
def test_jobs_avoid_python_udfs_and_nested_loop_joins(spark, market, plan_of, name):
    plan = plan_of(jobs()[name].run(spark, market.folder))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_join_lookup_broadcasts_small_lookup_and_falls_back_to_skew_join(
    spark, plan_of
):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(100_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id")
    )
    lookup_df = skewed_df.groupBy("key").count()
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert "BroadcastHashJoin" in plan_of(
            join_lookup(skewed_df, lookup_df, ["key"])
        )
        with settings(spark, {MAX_BROADCAST_ROWS: 100}):
            joined_df = join_lookup(skewed_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 100_000
        assert "SortMergeJoin(skew=true)" in plan_of(joined_df)


def test_find_new_bars_uses_skew_join_for_hot_key(spark, plan_of):
    ticker = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).cast("string")
    key_cols = ticker.alias("ticker"), date_add(lit(day(1)), length(ticker)).alias(
        "date"
    )
    bars_df = spark.range(100_000, numPartitions=8).select(
        *key_cols, xxhash64("id").alias("close")
    )
    stored_df = spark.range(1, 500, 2).select(*key_cols)
    with settings(spark, {**SMALL_PARTITIONS_CONF, MAX_BROADCAST_ROWS: 1}):
        new_df = find_new_bars(bars_df, stored_df.union(stored_df))
        assert len(new_df.collect()) == 75_000
        assert "SortMergeJoin(skew=true)" in plan_of(new_df)
    assert_same_rows(new_df, bars_df.where("ticker = '0' OR int(ticker) > 500"))


def test_find_new_bars_filters_stored_keys_before_shuffle(spark):
    key_cols = col("id").cast("string").alias("ticker"), lit(day(1)).alias("date")
    bars_df = spark.range(99_000, 101_000).select(*key_cols)
    stored_df = spark.range(100_000).select(*key_cols)
    with settings(spark, SMALL_PARTITIONS_CONF):
        new_df = find_new_bars(bars_df, stored_df, n_bars=2000)
        assert max(measure_shuffle_row_counts(new_df)) == 2000
    assert_same_rows(new_df, bars_df.where("int(ticker) >= 100000"))


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    skewed_df = spark.range(3000).withColumn("key", greatest(col("id") - 1500, lit(0)))
    lookup_df = spark.range(0, 2000, 2).select(
        col("id").alias("key"), F.bin("id").alias("payload")
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        joined_df = join_salted(skewed_df, lookup_df, ["key"], rows_per_task=50)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
        assert max(size for _, size in partition_sizes) < 400
