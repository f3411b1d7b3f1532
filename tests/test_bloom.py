"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import pytest
from pyspark.sql.functions import col, expr, when

from factorloom.operators.bloom import BloomFilter
from factorloom.settings import MAX_BROADCAST_ROWS
from tests.support import settings


@pytest.fixture(scope="module")
def rows(spark):
    ticker = when(col("id") > 0, col("id").cast("string")).alias("ticker")
    return spark.range(50_000).select("id", ticker, (col("id") % 7).alias("day"))


@pytest.mark.parametrize("n_keys", [None, 5000])
def test_no_false_negatives_and_few_false_positives(rows, n_keys):
    bloom = BloomFilter.of(rows.filter("id % 10 = 0"), ["ticker", "day"], n_keys)
    match_counts = dict(
        bloom.may_match(rows).groupBy(expr("id % 10 = 0")).count().collect()
    )
    assert match_counts[True] == 5000 and match_counts.get(False, 0) < 450
    assert bloom.cannot_match(rows).count() == 50_000 - sum(match_counts.values())


def test_saturated_filter_respects_broadcast_limit_without_false_negatives(spark, rows):
    with settings(spark, {MAX_BROADCAST_ROWS: 20}):
        bloom = BloomFilter.of(rows, ["ticker"], n_keys=50_000)
    assert bloom.words.count() <= 20 and bloom.cannot_match(rows).isEmpty()


def test_empty_filter_matches_no_rows(rows):
    assert BloomFilter.of(rows.limit(0), ["ticker"], n_keys=0).may_match(rows).isEmpty()
