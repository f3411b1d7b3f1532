"""Joins between a large, possibly skewed table and a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from factorloom.settings import MAX_BROADCAST_ROWS
from factorloom.sources.scratch import materialize_with_metrics


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if ``row_count`` is within the limit."""
    row_count = df.count() if row_count is None else row_count
    is_small = row_count <= MAX_BROADCAST_ROWS.of(df.sparkSession)
    return broadcast(df) if is_small else df


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table in one pass, adding a broadcast hint if small."""
    materialized_df, (row_count,) = materialize_with_metrics(lookup, count("*"))
    return broadcast_if_small(materialized_df, row_count)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, using a broadcast join if it is small and a shuffle otherwise.

    The lookup is materialized first. Adaptive query execution (AQE) splits a skewed key across
    tasks when the other side is a plain scan, but not when it is an aggregate, as most lookups are.
    """
    return df.join(materialize_lookup(lookup), list(on), how)


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    rows_per_task: int,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join distinct rows to a wide lookup table, salting the skewed keys.

    Lookup rows are replicated once per salt. AQE detects skew from a join's input size, so it would
    miss a key with only a few megabytes of input rows that each join to a large array.
    """
    salt_count = ceil(count("*") / rows_per_task).alias("_salts")
    skewed_keys = materialize_lookup(
        df.groupBy(*on).agg(salt_count).filter(col("_salts") > 1)
    )
    replication_factor = coalesce("_salts", lit(1))
    row_salt = pmod(xxhash64(*df.columns), replication_factor)
    exploded_salts = explode(sequence(lit(0), replication_factor - 1))
    left, right = (
        side.join(skewed_keys, list(on), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for side, salt in ((df, row_salt), (lookup, exploded_salts))
    )
    return left.join(right, [*on, "_salt"], how).drop("_salt")
