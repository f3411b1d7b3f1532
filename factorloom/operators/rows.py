"""Generic DataFrame helpers with no price-specific logic."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    getbit,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    unix_date,
)

from factorloom.operators.bloom import BloomFilter
from factorloom.settings import MAX_GROUP_ROWS
from factorloom.sources.scratch import materialize_with_metrics

_MIN_PARTITIONS = 8

# Days per 64-bit bitmask, one bit per day. The upper half is headroom for summing the bits.
_DATE_BUCKET_DAYS = 32


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in sort order, aggregating map-side before the shuffle."""
    return _select_one_per_key(df, key, order_by, min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in sort order, aggregating map-side before the shuffle."""
    return _select_one_per_key(df, key, order_by, max_by)


def resolve_duplicates(
    df: DataFrame, key: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` only to rows whose key may be duplicated, passing the rest through.

    Equivalent to ``deduplicate(df)`` as long as it leaves rows with a unique key unchanged. Keys
    are counted eagerly, and full rows are shuffled only for candidate duplicates. Best suited to
    wide rows that are cheap to re-read.
    """
    candidates, (n_keys,) = materialize_with_metrics(
        _candidate_duplicate_keys(df, key), count("*")
    )
    if not n_keys:
        return df
    bloom_filter = BloomFilter.of(candidates, key, n_keys).stored()
    return bloom_filter.cannot_match(df).unionByName(
        deduplicate(bloom_filter.may_match(df))
    )


def has_no_nulls(df: DataFrame) -> Column:
    """Return a predicate matching rows with no nulls. Unlike ``dropna``, treats NaN as a value."""
    return reduce(and_, (col(name).isNotNull() for name in df.columns))


def without_nulls(df: DataFrame) -> DataFrame:
    """Drop rows that have a null in any column."""
    return df.filter(has_no_nulls(df))


def lowercased(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def repartition_deterministically(
    df: DataFrame, key: Sequence[str], n_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key only, using at least ``n_partitions`` partitions.

    MLlib generates random numbers per partition, so a seeded fit is reproducible only with a
    deterministic layout.
    """
    return df.repartition(
        max(n_partitions, _MIN_PARTITIONS), *key
    ).sortWithinPartitions(*key)


def estimate_num_partitions(df: DataFrame, n_rows: int | None = None) -> int:
    """Estimate the partition count needed to use every core and sort each partition in memory.

    Pass ``n_rows`` to skip the count. Adaptive query execution sizes tasks by compressed bytes and
    never exceeds the session's shuffle partition count, so its sorts spill on large tables.
    """
    spark = df.sparkSession
    n_rows = df.count() if n_rows is None else n_rows
    return max(
        math.ceil(n_rows / MAX_GROUP_ROWS.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _candidate_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all duplicate keys, possibly with false positives on nearby dates.

    Keys containing a date are aggregated by date bucket, so many rows of a series share a counter.
    """
    date_col = next(
        (name for name, dtype in df.select(*key).dtypes if dtype == "date"), None
    )
    if date_col is None:
        return (
            df.groupBy(*key)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .select(*key)
        )
    day_bit = expr(
        f"shiftleft(1L, coalesce(pmod(unix_date(`{date_col}`), {_DATE_BUCKET_DAYS}), 0))"
    )
    bucket_start = date_sub(
        date_col, pmod(unix_date(date_col), _DATE_BUCKET_DAYS)
    ).alias(date_col)
    buckets = df.groupBy(
        *(bucket_start if name == date_col else name for name in key)
    ).agg(
        bit_or(day_bit).alias("_days"),
        (F.sum(day_bit) - bit_or(day_bit)).alias("_again"),
        (count("*") - bit_count(bit_or(day_bit))).alias("_repeats"),
    )
    # The bits of _again identify the duplicated days unless the sum carried into another bit. In
    # that case, fall back to every day present in the bucket.
    candidate_mask = expr("if(bit_count(_again) = _repeats, _again, _days)")
    return (
        buckets.filter("_repeats > 0")
        .withColumn("_place", explode(sequence(lit(0), lit(_DATE_BUCKET_DAYS - 1))))
        .filter(getbit(candidate_mask, col("_place")) == 1)
        .withColumn(date_col, date_add(date_col, col("_place")))
        .select(*key)
    )


def _select_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in key))
    selected_df = df.groupBy(*key).agg(
        agg_func(value_struct, struct(*order_by)).alias("_picked")
    )
    return selected_df.select(*key, "_picked.*").select(*df.columns)
