"""Per-ticker return histories as dense arrays with one element per trading date."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    get,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from factorloom.functions.numeric import is_finite
from factorloom.operators.calendar import collect_dates, with_date_index
from factorloom.sources.scratch import materialize

# Minimum number and dispersion of returns required to compare a ticker with others.
MIN_RETURNS = 60
MIN_STDDEV = 1e-9
MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class ReturnVectors:
    """A materialized table of ``ticker`` and ``vector``, a unit vector with ``periods`` elements.

    The dot product of two vectors is the correlation of the two tickers.
    """

    rows: DataFrame
    periods: int


def collect_in_date_order(col_name: str) -> Column:
    """Aggregate a column into an array sorted by date. Requires one row per date in each group."""
    return sort_array(collect_list(struct("date", col_name)))[col_name]


def comovement_vectors(panel: DataFrame) -> ReturnVectors:
    """Build unit vectors of each ticker's demeaned returns. Missing returns are mean-imputed."""
    periods = len(collect_dates(panel))
    norm = sqrt("squares")
    histories = _collect_return_histories(panel).filter(
        (col("n") >= MIN_RETURNS) & (norm > MIN_STDDEV * sqrt(col("n") - 1))
    )
    vector = _densify_history(lambda ret: (ret - col("mean")) / norm, lit(0.0), periods)
    return ReturnVectors(
        materialize(histories.select("ticker", vector.alias("vector"))), periods
    )


def holding_vectors(panel: DataFrame) -> ReturnVectors:
    """Build each ticker's demeaned unit vector and ``volatility``. Missing returns count as 0."""
    periods = len(collect_dates(panel))
    n, observed_mean = col("n"), col("mean")
    mean = observed_mean * n / periods
    sum_squares = col("squares") + observed_mean**2 * n * (periods - n) / periods
    variance = try_divide(sum_squares, lit(periods - 1))
    norm = sqrt(sum_squares)
    vector = _densify_history(lambda ret: (ret - mean) / norm, -mean / norm, periods)
    histories = _collect_return_histories(panel).filter(variance > MIN_VARIANCE)
    df = histories.select(
        "ticker", sqrt(variance).alias("volatility"), vector.alias("vector")
    )
    return ReturnVectors(materialize(df), periods)


def _collect_return_histories(panel: DataFrame) -> DataFrame:
    observed = with_date_index(panel).filter(col("ret").isNotNull())
    histories = observed.groupBy("ticker").agg(
        sort_array(collect_list(struct("date_idx", "ret"))).alias("history"),
        count("*").alias("n"),
        avg("ret").alias("mean"),
        (var_pop("ret") * count("*")).alias("squares"),
    )
    # One ticker whose returns overflow would turn every sum over tickers into NaN.
    return histories.filter(is_finite("squares"))


def _densify_history(
    transform: Callable[[Column], Column], fill_value: Column, periods: int
) -> Column:
    """Expand ``history`` to one transformed return per date, using ``fill_value`` for gaps."""

    def pad_entry(entry: Column, index: Column) -> Column:
        prev_date_idx = coalesce(get("history", index - 1).date_idx, lit(0))
        gap = array_repeat(fill_value, entry.date_idx - prev_date_idx - 1)
        return concat(gap, array(transform(entry.ret)))

    trailing_padding = array_repeat(
        fill_value, periods - element_at("history", -1).date_idx
    )
    return concat(flatten(F.transform("history", pad_entry)), trailing_padding)
