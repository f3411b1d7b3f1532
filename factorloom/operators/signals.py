"""Momentum and reversal signals, computed as trailing sums of log returns."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    log1p,
    rint,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from factorloom.frequency import Frequency
from factorloom.functions.numeric import (
    clip_symmetric,
    finite,
    null_to_zero,
    round_half_up,
)
from factorloom.operators.calendar import with_date_index, with_date_aggregates
from factorloom.operators.returns import ticker_window

# Lookbacks in periods: about eleven months for momentum and one month for reversal.
MOMENTUM_LOOKBACK = {Frequency.DAILY: 230, Frequency.MONTHLY: 11}
REVERSAL_LOOKBACK = {Frequency.DAILY: 22, Frequency.MONTHLY: 1}

SCORE_LIMIT = 3.0

# Multiples of this step sum exactly in floating point. Summing them separately from the small
# remainders keeps rounding error from a ticker's early history out of its later signals.
_COARSE_STEP = 2.0**-24


def standard_lookbacks(frequency: Frequency | str) -> dict[str, int]:
    """Return the lookbacks of the ``mom`` and ``rev`` signals for the given frequency."""
    frequency = Frequency(frequency)
    return {"mom": MOMENTUM_LOOKBACK[frequency], "rev": REVERSAL_LOOKBACK[frequency]}


def log_return(ret: Column | str = "ret") -> Column:
    """Return ``ln(1 + ret)``, or null if the result is not finite."""
    return finite(log1p(ret))


def with_trailing_sums(panel: DataFrame, rows: int, **values: Column) -> DataFrame:
    """Add rolling sums over each ticker's last ``rows`` rows, null if any value is missing.

    Each sum includes the current row, so lag it before trading on it. Spark recomputes a sliding
    frame for every row; summing short blocks and combining them cuts the per-row cost to about
    ``sqrt(rows)``. No subtraction is used, so outliers leave no rounding error in later sums.
    """
    if rows < 1:
        raise ValueError(f"a sum must span at least one row, not {rows}")
    window = ticker_window()
    block_size = math.isqrt(rows)
    block = window.rowsBetween(1 - block_size, 0)
    block_sums = (
        when(count(value).over(block) == block_size, F.sum(value).over(block)).alias(
            name
        )
        for name, value in values.items()
    )
    covered_rows = rows - rows % block_size
    terms = {
        f"_back_{lag}": F.lag("_part", lag)
        for lag in range(0, covered_rows, block_size)
    }
    terms |= {f"_back_{lag}": F.lag("_own", lag) for lag in range(covered_rows, rows)}
    row_values = struct(
        *(value.cast("double").alias(name) for name, value in values.items())
    )
    return (
        panel.withColumns({"_own": row_values, "_part": struct(*block_sums)})
        .withColumns({term: lagged.over(window) for term, lagged in terms.items()})
        .withColumns({name: sum(col(term)[name] for term in terms) for name in values})
        .drop("_own", "_part", *terms)
    )


def with_signals(
    panel: DataFrame, lookbacks: Mapping[str, int], across_gaps: bool = False
) -> DataFrame:
    """Drop rows with a null return, and add ``logret`` and one signal column per lookback.

    A signal sums the ticker's log returns over the lookback, excluding the current period, and is
    null if any of them is missing. Periods are the dates of the whole panel, so a missing bar
    interrupts the signal. With ``across_gaps``, periods are the ticker's own rows instead.

    Each sum is a difference of cumulative sums, so its cost does not depend on the lookback.
    Results are rounded to ten decimals so equal price moves tie regardless of summation order.
    """
    if any(lookback < 1 for lookback in lookbacks.values()):
        raise ValueError(f"lookbacks must be at least one period: {dict(lookbacks)}")
    window = ticker_window()
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    if across_gaps:
        period_idx = row_number().over(window)
    else:
        panel = with_date_index(panel)
        period_idx = col("date_idx")

    logret = col("logret")
    coarse = rint(logret / _COARSE_STEP) * _COARSE_STEP
    running_totals = {
        "_coarse": null_to_zero(F.sum(coarse).over(prior_window)),
        "_fine": null_to_zero(F.sum(logret - coarse).over(prior_window)),
        # Gap counter: increments for each period with no log return.
        "_holes": period_idx - count(logret).over(prior_window),
    }

    def diff(total_col: str, lookback: int) -> Column:
        return col(total_col) - F.lag(total_col, lookback).over(window)

    signal_exprs = {
        name: when(diff("_holes", n) == 0, diff("_coarse", n) + diff("_fine", n))
        for name, n in lookbacks.items()
    }
    return (
        panel.filter(col("ret").isNotNull())
        .withColumn("logret", log_return())
        .withColumns(running_totals)
        .withColumns(signal_exprs)
        .withColumns({name: round_half_up(name) for name in signal_exprs})
        .drop(*running_totals)
    )


def complete_signals(panel: DataFrame, **lookbacks: int) -> DataFrame:
    """Add the named signals and keep only the rows where all of them are non-null."""
    longest_signal = max(lookbacks, key=lookbacks.get)
    signals = with_signals(panel, lookbacks).filter(col(longest_signal).isNotNull())
    return signals.select(*panel.columns, *lookbacks)


def signals_by_lookback(panel: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the non-null ``signal`` per ``lookback``, date and ticker in a single pass."""
    lookback_by_name = {f"signal_{lookback}": lookback for lookback in lookbacks}
    structs = [
        struct(lit(lookback).alias("lookback"), col(name).alias("signal"))
        for name, lookback in lookback_by_name.items()
    ]
    df = with_signals(panel, lookback_by_name).select(
        "date", "ticker", "ret", inline(array(*structs))
    )
    return df.filter(col("signal").isNotNull())


def with_z_scores(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the cross-sectional z-score ``<column>_z`` and the row count ``n`` for each date.

    Scores are clipped to three standard deviations. Nulls score 0, as do all values on a date with
    zero variance. The input is scanned twice, so materialize it if it is expensive to compute.
    """
    moments, scores = {}, {}
    for name in columns:
        mean_col = f"_{name}_mean"
        stddev_col = f"_{name}_spread"
        moments[mean_col] = avg(name)
        moments[stddev_col] = when(F.min(name) < F.max(name), stddev_samp(name))
        score = try_divide(col(name) - col(mean_col), col(stddev_col))
        scores[f"{name}_z"] = null_to_zero(clip_symmetric(score, SCORE_LIMIT))
    return (
        with_date_aggregates(rows, n=count("*"), **moments)
        .withColumns(scores)
        .drop(*moments)
    )
