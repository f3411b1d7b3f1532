"""Sketch estimates must stay within their stated error bounds of the exact result."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds

from factorloom.operators.sketches import (
    estimated_breakpoints,
    feed_coverage,
    return_tails,
)
from factorloom.plans import common_sql as sql
from factorloom.plans.quality import approx_feed_coverage
from factorloom.plans.signals import approx_decile_breakpoints
from factorloom.plans.studies import approx_return_tails
from tests.support import assert_same_rows, day, run_sql, to_sorted_tuples


def assert_near_rank(
    values: np.ndarray, estimate: float, quantile: float, relative_error: float
) -> None:
    min_rank = np.sum(values < estimate - 1e-12) + 1
    max_rank = np.sum(values <= estimate + 1e-12)
    tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_estimated_breakpoints_are_observed_signals_within_rank_error(spark, market):
    signals_by_date = (
        run_sql(sql.signals(sql.DAILY, rev=22), market.folder)
        .to_pandas()
        .groupby("date")
    )
    estimates = to_sorted_tuples(approx_decile_breakpoints(spark, market.folder))
    assert len(estimates) == 9 * (signals_by_date.size() > 10).sum() > 0
    for date, decile, n, estimate in estimates:
        values = signals_by_date.get_group(date)["rev"].to_numpy()
        assert n == len(values)
        assert_near_rank(values, estimate, decile / 10, 0.001)


def test_return_tails_are_observed_returns_within_rank_error(spark, market):
    returns = run_sql(sql.DAILY_RETURNS, market.folder).to_pandas()
    dates = returns["date"].astype(str)
    estimates = to_sorted_tuples(approx_return_tails(spark, market.folder))
    assert {row[0] for row in estimates} == {"all", *dates.str[:4], *dates.str[:7]}
    for period, permille, n, estimate in estimates:
        values = returns["ret"][
            dates.str.startswith(period) | (period == "all")
        ].to_numpy()
        assert n == len(values)
        assert_near_rank(values, estimate, permille / 1000, 0.0002)


def test_error_bounds_hold_when_sketches_compress_and_merge(spark):
    n_rows = 400_009
    permuted_id = (col("id") * 7919 % n_rows).cast("double")
    df = spark.range(n_rows, numPartitions=16).withColumns(
        {"date": lit(day(1)), "ret": permuted_id}
    )
    for _, decile, _, estimate in estimated_breakpoints(df, "ret").collect():
        assert_near_rank(np.arange(n_rows), estimate, decile / 10, 0.001)
    for _, permille, _, estimate in return_tails(df).collect():
        assert_near_rank(np.arange(n_rows), estimate, permille / 1000, 0.0002)


def test_feed_coverage_is_exact_at_low_cardinality(spark, market):
    exact_sql = f"""
        SELECT DISTINCT month, count(*) OVER own AS n_rows,
               count(DISTINCT symbol) OVER own AS symbols, count(DISTINCT bar) OVER own AS bars,
               count(DISTINCT symbol) OVER so_far AS symbols_so_far,
               count(DISTINCT bar) OVER so_far AS bars_so_far
        FROM (SELECT CAST(date_trunc('month', {sql.RECEIVED_DATE}) AS DATE) AS month, symbol,
                     (frequency, symbol, {sql.FEED_DATE}) AS bar
              FROM bar_feed WHERE symbol IS NOT NULL AND timestamp IS NOT NULL)
        WINDOW own AS (PARTITION BY month), so_far AS (ORDER BY month)"""
    assert_same_rows(
        approx_feed_coverage(spark, market.folder), run_sql(exact_sql, market.folder)
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    feed_df = spark.range(120_000).select(
        (col("id") % 80_000).cast("string").alias("symbol"),
        lit("daily").alias("frequency"),
        timestamp_seconds(lit(0)).alias("timestamp"),
        timestamp_seconds(floor(col("id") / 60_000) * 3_000_000).alias("received_at"),
    )
    coverage_df = feed_coverage(feed_df).drop("n_rows")
    assert to_sorted_tuples(coverage_df)[1][1:] == pytest.approx(
        [60_000, 60_000, 80_000, 80_000], rel=0.05
    )
    assert_same_rows(
        feed_coverage(feed_df.union(feed_df).repartition(7)).drop("n_rows"), coverage_df
    )
