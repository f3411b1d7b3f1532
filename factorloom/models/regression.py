"""Linear models fitted from sufficient statistics aggregated in Spark."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions.numeric import round_half_up
from factorloom.models.matrices import as_lists, as_matrix
from factorloom.models.vectors import MIN_VARIANCE
from factorloom.operators.calendar import with_date_aggregates
from factorloom.operators.deciles import has_enough_tickers
from factorloom.operators.signals import with_trailing_sums
from factorloom.sources.scratch import materialize

# Two signals whose squared correlation exceeds this are treated as collinear.
MAX_SQUARED_CORRELATION = 0.999999


def rolling_betas(panel: DataFrame, window: int = 63) -> DataFrame:
    """Compute each ticker's rolling ``beta`` to the equal-weight market over ``window`` returns."""
    if window < 2:
        raise ValueError(f"a beta needs at least two returns, not {window}")
    returns = with_date_aggregates(
        panel.filter(col("ret").isNotNull()), market_ret=avg("ret")
    )
    ret, market = col("ret"), col("market_ret")
    sums = with_trailing_sums(
        returns, window, y=ret, x=market, xy=ret * market, xx=market * market
    )
    covariance = (col("xy") - col("x") * col("y") / window) / (window - 1)
    variance = (col("xx") - col("x") * col("x") / window) / (window - 1)
    return (
        sums.filter(col("x").isNotNull())
        .withColumn("beta", when(variance >= MIN_VARIANCE, covariance / variance))
        .select("ticker", "date", "market_ret", round_half_up("beta").alias("beta"))
    )


def signal_premiums(signals: DataFrame, signal_a: str, signal_b: str) -> DataFrame:
    """Regress each date's returns on two signals, giving ``intercept``, slopes and ``r_squared``.

    The estimates are null on dates where a signal is constant or the two are collinear.
    """

    def variance_or_null(col_name: str) -> Column:
        return when(F.min(col_name) < F.max(col_name), var_pop(col_name))

    var_a = variance_or_null(signal_a)
    var_b = variance_or_null(signal_b)
    cov_ab = covar_pop(signal_a, signal_b)
    cov_a_ret = covar_pop(signal_a, "ret")
    cov_b_ret = covar_pop(signal_b, "ret")
    not_collinear = cov_ab * cov_ab <= MAX_SQUARED_CORRELATION * var_a * var_b
    determinant = when(not_collinear, var_a * var_b - cov_ab * cov_ab)
    slope_a = try_divide(cov_a_ret * var_b - cov_b_ret * cov_ab, determinant)
    slope_b = try_divide(cov_b_ret * var_a - cov_a_ret * cov_ab, determinant)
    estimates = signals.groupBy("date").agg(
        count("*").alias("n"),
        (avg("ret") - slope_a * avg(signal_a) - slope_b * avg(signal_b)).alias(
            "intercept"
        ),
        slope_a.alias(f"{signal_a}_slope"),
        slope_b.alias(f"{signal_b}_slope"),
        try_divide(
            slope_a * cov_a_ret + slope_b * cov_b_ret, variance_or_null("ret")
        ).alias("r_squared"),
    )
    return estimates.filter(has_enough_tickers())


def mean_premiums(
    estimates: DataFrame, terms: Sequence[str], lags: int = 5
) -> DataFrame:
    """Compute the Fama-MacBeth mean and t-statistic of each term in the per-date regressions.

    Uses Newey-West standard errors, which allow for autocorrelation up to ``lags`` dates apart.
    """
    by_term = Window.partitionBy("term")
    deviation = col("surprise")
    weighted_lag_sum = sum(
        2
        * (1 - lag / (lags + 1))
        * F.lag(deviation, lag, 0.0).over(by_term.orderBy("date"))
        for lag in range(1, lags + 1)
    )
    return (
        estimates.unpivot("date", list(terms), "term", "premium")
        .filter(col("premium").isNotNull())
        .withColumn("surprise", col("premium") - avg("premium").over(by_term))
        .withColumn("variation", deviation * (deviation + weighted_lag_sum))
        .groupBy("term")
        .agg(
            count("*").alias("periods"),
            avg("premium").alias("mean"),
            (sqrt(F.sum("variation")) / count("*")).alias("std_error"),
        )
        .withColumn("t_value", try_divide("mean", "std_error"))
    )


def walk_forward_ridge(
    examples: DataFrame,
    features: Sequence[str],
    min_train_rows: int = 50,
    penalty: float = 1.0,
) -> DataFrame:
    """Forecast each row's ``ret`` with a ridge regression trained on all earlier dates.

    Each date's normal equations are cumulative sums over the earlier dates, so a single pass over
    the examples fits every model. The intercept is not penalized.
    """
    examples = materialize(examples.select("date", "ticker", "ret", *features))
    regressors = [lit(1.0), *map(col, features)]
    cross_products = [a * b for a, b in product(regressors, [*regressors, col("ret")])]
    penalty_matrix = np.diag([0.0] + [penalty] * len(features))

    @arrow_udf("array<double>")
    def solve(sums: pa.Array) -> pa.Array:
        equations = as_matrix(sums).reshape(len(sums), len(penalty_matrix), -1)
        return as_lists(
            np.linalg.solve(equations[..., :-1] + penalty_matrix, equations[..., -1:])[
                ..., 0
            ]
        )

    expanding_window = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    models = (
        examples.groupBy("date")
        .agg(
            F.sum(count("*")).over(expanding_window).alias("train_rows"),
            array(
                *(F.sum(F.sum(term)).over(expanding_window) for term in cross_products)
            ).alias("sums"),
        )
        .filter(col("train_rows") >= min_train_rows)
        .select("date", "train_rows", solve("sums").alias("model"))
    )
    forecast = sum(col("model")[i] * value for i, value in enumerate(regressors))
    joined = examples.join(broadcast(models), "date")
    return joined.select(
        "date", "ticker", "ret", forecast.alias("forecast"), "train_rows"
    )
