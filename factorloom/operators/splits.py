"""Restate bars from different loads to the latest split-adjustment basis.

The vendor adjusts each load for the splits known at request time, so every new split leaves older
loads off by a constant factor. That factor is inferred from the price ratio of a bar present in two
loads. Chaining these ratios backward from the latest load restates all of them.

A ticker has at most one row per date and load, and loads are date ranges, so the size of each
sorted group is bounded by the calendar.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    first,
    get,
    greatest,
    last,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from factorloom.functions.dates import month_start
from factorloom.functions.numeric import is_positive
from factorloom.operators.returns import with_returns
from factorloom.operators.rows import estimate_num_partitions
from factorloom.sources.schemas import BAR_KEY, MEASURES

PRICES = ("open", "high", "low", "close", "vwap")

# A split scales these prices by the same ratio, up to rounding. A bar correction does not.
_COMPARED_PRICES = ("open", "high", "low")
_AGREEMENT_TOLERANCE = 1.02

# Factors in this range are noise, not splits.
_NO_SPLIT_RANGE = (0.95, 1.05)

# Sentinel load ID for already stored bars; sorts before every incoming batch.
_STORED_LOAD_ID = -(2**63)


def with_latest_versions(bars: DataFrame, n_bars: int | None = None) -> DataFrame:
    """Add a ``load`` ID to each bar, along with its latest and stored versions.

    Input bars have their load's ``start_date`` and ``end_date``, both null for stored bars.
    ``load`` orders by end date, then start date. For a superseded bar, ``newest`` holds the latest
    version. Otherwise ``newest`` is null and ``stored`` holds the stored measures, if any.

    The output is range-partitioned by month, so it can be written without another shuffle. The
    number of partitions is estimated from ``n_bars``; if omitted, the bars are counted.
    """
    load_id = unix_date("end_date").cast("long") * 2**32 + unix_date("start_date")
    versioned_bars = bars.withColumn("load", coalesce(load_id, lit(_STORED_LOAD_ID)))
    partition_cols = ["month", *BAR_KEY]
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("load")
        .rowsBetween(*unbounded_frame)
    )
    version_exprs = {
        "newest": last(struct("load", *_COMPARED_PRICES)).over(window),
        "stored": first(when(col("load") == _STORED_LOAD_ID, struct(*MEASURES))).over(
            window
        ),
    }
    is_latest = col("load") == col("newest.load")
    return (
        versioned_bars.drop("start_date", "end_date")
        .withColumn("month", month_start("date"))
        .repartitionByRange(estimate_num_partitions(bars, n_bars), *partition_cols)
        .withColumns(version_exprs)
        .withColumn("stored", when(is_latest, col("stored")))
        .withColumn("newest", when(~is_latest, col("newest")))
        .drop("month")
    )


def split_factors_by_load(versions: DataFrame) -> DataFrame:
    """Compute the split ``factor`` and an ``is_oldest`` flag for each ``ticker`` and ``load``.

    A load's anchor is the earliest bar whose compared prices all differ from their latest version
    by the same ratio. A load without an anchor inherits the factor of the next newer load.
    """
    ratios = [try_divide(col("newest")[name], col(name)) for name in _COMPARED_PRICES]
    ratios_match = try_divide(greatest(*ratios), least(*ratios)) <= _AGREEMENT_TOLERANCE
    is_anchor = reduce(and_, map(is_positive, ratios), ratios_match)
    key = ["ticker", "load"]
    opens = struct(struct("newest.load", "newest.open").alias("newest"), "open")
    anchors = (
        versions.filter(is_anchor)
        .groupBy(*key)
        .agg(min_by(opens, "date").alias("anchor"))
    )
    loads = versions.select(*key).distinct().join(anchors, key, "left")

    def append_factor(acc: Column, load: Column) -> Column:
        latest = load["anchor"]["newest"]
        latest_idx = array_position("numbers", latest["load"]).cast("int") - 1
        ratio = latest["open"] * get(acc, latest_idx) / load["anchor"]["open"]
        factor = when(ratio.between(*_NO_SPLIT_RANGE), 1.0).otherwise(ratio)
        fallback_factor = try_element_at(acc, lit(-1))
        return array_append(acc, coalesce(factor, fallback_factor, lit(1.0)))

    loads_desc = sort_array(collect_list(struct("load", "anchor")), asc=False)
    factors = aggregate("loads", array().cast("array<double>"), append_factor)
    return (
        loads.groupBy("ticker")
        .agg(loads_desc.alias("loads"))
        .withColumn("numbers", col("loads.load"))
        .select("ticker", "numbers", posexplode(factors).alias("place", "factor"))
        .withColumn("load", get("numbers", "place"))
        .select(
            *key, "factor", (col("place") == size("numbers") - 1).alias("is_oldest")
        )
    )


def apply_split_factors(bars: DataFrame) -> DataFrame:
    """Multiply each bar's prices by its ``factor``, and divide its volume by the same factor."""
    factor = col("factor")
    adjusted_prices = {name: col(name) * factor for name in PRICES}
    return bars.withColumns({**adjusted_prices, "volume": try_divide("volume", factor)})


def adjusted_and_unadjusted_returns(
    bars: DataFrame, n_bars: int | None = None
) -> DataFrame:
    """Compute restated bars' returns with (``true_ret``) and without (``false_ret``) ``factor``.

    Both share a single sort, with the number of partitions estimated from ``n_bars``.
    """
    closes = bars.select(*BAR_KEY, "close", "factor")
    adjusted = with_returns(
        closes.repartition(estimate_num_partitions(bars, n_bars), "ticker")
    )
    raw_close = try_divide("close", "factor").alias("close")
    unadjusted = with_returns(
        adjusted.select(*BAR_KEY, raw_close, col("ret").alias("true_ret"))
    )
    return unadjusted.selectExpr(*BAR_KEY, "true_ret", "ret AS false_ret")
