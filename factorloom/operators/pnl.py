"""Period returns, cumulative returns and performance metrics for weighted positions.

A *series* has one ``portfolio_ret`` row per date, or per ``by`` key and date. Its length is
bounded by the calendar, so each series is sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    log1p,
    max_by,
    product,
    sqrt,
    stddev_samp,
    when,
)

from factorloom.functions.numeric import finite, total

# Volatilities and drawdowns below these thresholds are treated as floating-point noise.
_MIN_VOLATILITY = 1e-12
_MIN_DRAWDOWN = 1e-9


def contribution(weight_col: str = "weight") -> Column:
    """Compute a position's contribution to the period return, or null if it is not finite."""
    return finite(col(weight_col) * col("ret"))


def period_returns(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate positions with ``weight`` and ``ret`` columns into a return series.

    Weights are applied to same-date returns, so any lag must be applied in the signal.
    """
    return positions.groupBy(*by, "date").agg(
        total(contribution()).alias("portfolio_ret")
    )


def wealth(ret_col: str, by: Sequence[str] = ()) -> Column:
    """Compute the cumulative product of ``1 + ret_col``. Unlike a log sum, handles a total loss."""
    return product(1 + col(ret_col)).over(_expanding_window(by))


def with_cumulative_returns(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``portfolio_logret``, ``cumprod`` (compounded return) and ``cumsum`` (summed log return).

    The log return is undefined at -100% or worse, so ``cumsum`` is null from that date on.
    """
    logret = col("portfolio_logret")
    all_defined = bool_and(logret.isNotNull()).over(_expanding_window(by))
    return series.withColumn("portfolio_logret", log1p("portfolio_ret")).withColumns(
        {
            "cumprod": wealth("portfolio_ret", by) - 1,
            "cumsum": when(all_defined, F.sum(logret).over(_expanding_window(by))),
        }
    )


def with_drawdown(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``wealth``, starting from 1, and ``drawdown``, its relative decline from the peak."""
    peak = greatest(F.max("wealth").over(_expanding_window(by)), lit(1.0))
    wealth_df = series.withColumn("wealth", wealth("portfolio_ret", by))
    return wealth_df.withColumn("drawdown", 1 - col("wealth") / peak)


def summarize_performance(
    series: DataFrame, periods_per_year: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute total return, annualized return and volatility, Sharpe and max drawdown per series.

    ``periods_per_year`` is a literal or an expression over the ``by`` columns.
    """
    annual_ret = periods_per_year * avg("portfolio_ret")
    annual_vol = sqrt(periods_per_year) * stddev_samp("portfolio_ret")
    return (
        with_drawdown(series, by)
        .groupBy(*by)
        .agg(
            count("*").alias("periods"),
            (max_by("wealth", "date") - 1).alias("total_ret"),
            annual_ret.alias("annual_ret"),
            annual_vol.alias("annual_vol"),
            when(annual_vol > _MIN_VOLATILITY, annual_ret / annual_vol).alias("sharpe"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def drawdown_periods(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per contiguous drawdown period, with its depth and recovery date."""
    in_drawdown = col("drawdown") > _MIN_DRAWDOWN
    return (
        with_drawdown(series, by)
        .withColumns(
            {
                "spell": count_if(~in_drawdown).over(_expanding_window(by)),
                "next_date": lead("date").over(Window.partitionBy(*by).orderBy("date")),
            }
        )
        .filter(in_drawdown)
        .groupBy(*by, "spell")
        .agg(
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
            count("*").alias("periods"),
            F.max("drawdown").alias("depth"),
            max_by("next_date", "date").alias("recovered_on"),
        )
        .drop("spell")
    )


def _expanding_window(by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
