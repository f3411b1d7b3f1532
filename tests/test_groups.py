"""Tests that windows over sliced groups match native windows and spread work across tasks."""

import random
import time
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, spark_partition_id

from factorloom.operators import groups
from factorloom.operators.components import connected_components
from factorloom.operators.groups import (
    GroupedRows,
    next_value,
    previous,
    rank,
    running_sum,
    size,
    ties,
)
from factorloom.settings import MAX_GROUP_ROWS
from tests.support import assert_same_rows, frame, settings, to_sorted_tuples


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed data: a hot key with about a third of its values tied, plus medium and small groups."""
    rng = random.Random(0)
    keys = (
        ["hot"] * 3000
        + ["warm"] * 150
        + [None] * 200
        + [f"k{n // 3}" for n in range(60)]
    )
    special_values = [None, float("nan"), float("inf"), -0.0]
    values = (
        rng.choice([0.0, rng.gauss(0, 1), rng.choice([*special_values, 1.0])])
        for _ in keys
    )
    return frame(
        spark,
        list(zip(keys, values, range(len(keys)))),
        "key string, x double, id long",
    )


@pytest.mark.parametrize("limit", [8, 100, 1_000_000])
def test_grouped_measures_match_native_windows(spark, rows, limit):
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        grouped = GroupedRows.of(rows, ["key"])
    assert (grouped.slicer is not None) == (limit < 3000)
    result = grouped.ordered(["x"], rank=rank(), ties=ties(), n=size()).ordered(
        [-col("x"), "id"],
        sum=running_sum("id"),
        before=previous("id"),
        after=next_value("id"),
    )

    key_window = Window.partitionBy("key")
    desc_window = key_window.orderBy(-col("x"), "id")
    expected_cols = {
        "rank": F.rank().over(key_window.orderBy("x")).cast("long"),
        "ties": count("*").over(Window.partitionBy("key", "x")),
        "n": count("*").over(key_window),
        "sum": F.sum("id").over(desc_window),
        "before": lag("id").over(desc_window),
        "after": lead("id").over(desc_window),
    }
    assert_same_rows(result.rows, rows.withColumns(expected_cols))


def test_hot_keys_and_tied_values_are_spread_across_partitions(spark, rows):
    conf = {"spark.sql.shuffle.partitions": 64, "spark.sql.adaptive.enabled": "false"}
    with settings(spark, {MAX_GROUP_ROWS: 100, **conf}):
        ranked_df = (
            GroupedRows.of(rows.filter("key = 'hot'"), ["key"])
            .ordered(["x"], rank=rank())
            .rows
        )
        counts_df = ranked_df.groupBy(spark_partition_id()).agg(
            count_if(col("rank") > 0).alias("n")
        )
        assert max(row.n for row in counts_df.collect()) < 300


def test_slice_size_grows_to_limit_boundary_count(spark, rows, monkeypatch):
    monkeypatch.setattr(groups, "_MAX_CUTS", 50)
    with settings(spark, {MAX_GROUP_ROWS: 8}):
        grouped = GroupedRows.of(rows, ["key"])
    oversized_row_count = (
        rows.groupBy("key").count().filter("count >= 8").agg(F.sum("count")).first()[0]
    )
    assert oversized_row_count / grouped.slicer.stride <= 50
    native_rank = F.rank().over(Window.partitionBy("key").orderBy("x")).cast("long")
    assert_same_rows(
        grouped.ordered(["x"], rank=rank()).rows, rows.withColumn("rank", native_rank)
    )


def test_search_over_a_million_boundaries_is_planned_quickly(spark, rows):
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        grouped = GroupedRows.of(rows, ["key"])
    with_many_boundaries = replace(
        grouped, slicer=replace(grouped.slicer, most_cuts=1_000_000)
    )
    start_time = time.monotonic()
    assert (
        with_many_boundaries.ordered(["id"], rank=rank())
        .rows.agg(F.max("rank"))
        .first()[0]
        == 3000
    )
    assert time.monotonic() - start_time < 60


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(200, 260)),
        (900, 900),
    ]
    components_df = connected_components(frame(spark, edges * 2, "a int, b int"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 260), 500]
    ]
    assert to_sorted_tuples(components_df) == expected
