"""Approximate aggregates from mergeable sketches: one pass, no sort, bounded state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from factorloom.functions.dates import month_label, month_start, utc_date
from factorloom.functions.quantiles import DECILES
from factorloom.operators.deciles import has_enough_tickers
from factorloom.operators.feed import has_key

TAIL_PERMILLES = (1, 10, 50, 500, 950, 990, 999)

# A theta sketch of 2**14 hashes is exact up to that many distinct values, then has ~0.8% error.
_SKETCH_BITS = 14


def estimated_breakpoints(
    signals: DataFrame, signal: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the nine inner decile breakpoints per date to within ``rank_error * n`` ranks."""
    deciles = {k: k / DECILES for k in range(1, DECILES)}
    estimates = _quantiles(signals, "date", signal, deciles, rank_error)
    return estimates.toDF("date", "k", "n", "breakpoint").filter(has_enough_tickers())


def return_tails(
    panel: DataFrame,
    permilles: Sequence[int] = TAIL_PERMILLES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate return quantiles across tickers per ``span``: each month, each year and ``all``."""
    spans = array(month_label("date"), date_format("date", "yyyy"), lit("all"))
    pooled = panel.filter(col("ret").isNotNull()).select(
        explode(spans).alias("span"), "ret"
    )
    estimates = _quantiles(
        pooled, "span", "ret", {p: p / 1000 for p in permilles}, rank_error
    )
    return estimates.toDF("span", "permille", "n", "quantile")


def feed_coverage(feed: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of symbols and bars by arrival month.

    A theta sketch retains the smallest hashes, so estimates are unaffected by duplicates or row
    order, and the cumulative counts only require merging the monthly sketches.
    """
    key_hashes = {
        "symbols": xxhash64("symbol"),
        "bars": xxhash64("frequency", "symbol", utc_date("timestamp")),
    }
    monthly_sketches = (
        feed.filter(has_key())
        .groupBy(month_start(utc_date("received_at")).alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                theta_sketch_agg(v, _SKETCH_BITS).alias(name)
                for name, v in key_hashes.items()
            ),
        )
    )
    window = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sketches = {name: col(name) for name in key_hashes} | {
        f"{name}_so_far": theta_union_agg(name, _SKETCH_BITS).over(window)
        for name in key_hashes
    }
    estimates = (
        theta_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    return monthly_sketches.select("month", "n_rows", *estimates)


def _quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    levels: dict[int, float],
    rank_error: float,
) -> DataFrame:
    """Return the group, label, count and approximate quantile per group and quantile level."""
    # Double the required accuracy to allow for error from merging many partial sketches.
    estimates = percentile_approx(
        value_col, list(levels.values()), round(2 / rank_error)
    )
    return (
        df.groupBy(group_col)
        .agg(count(value_col).alias("n"), estimates.alias("quantile"))
        .withColumn("label", lit(list(levels)))
        .select(group_col, "n", inline(arrays_zip("label", "quantile")))
        .select(group_col, "label", "n", "quantile")
    )
