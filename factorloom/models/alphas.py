"""Estimate the alpha and betas of return series with a three-factor regression."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    covar_samp,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from factorloom.frequency import Frequency
from factorloom.operators.pnl import period_returns
from factorloom.sources.scratch import materialize
from factorloom.strategies import momentum, reversal

FACTORS = ("market", "mom", "rev")

# A fit requires more periods than this, and factors that are neither constant nor collinear.
INSUFFICIENT_PERIODS = 10
_MIN_VARIANCE = 1e-18
_MIN_DETERMINANT = 1e-6

_FACTOR_INDICES = range(len(FACTORS))


def factor_returns(panel: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Compute equal-weighted market, momentum and reversal returns for dates with all three."""
    panel = materialize(panel.select("date", "ticker", "ret"))
    factors = panel.groupBy("date").agg(avg("ret").alias("market"))
    for name, strategy in (("mom", momentum), ("rev", reversal)):
        strategy_returns = period_returns(strategy(frequency).positions(panel))
        factors = factors.join(
            strategy_returns.withColumnRenamed("portfolio_ret", name), "date"
        )
    return factors


def estimate_factor_alphas(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Regress each series' ``portfolio_ret`` on ``FACTORS`` over the ``periods`` with factor data.

    Returns ``alpha``, one beta per factor and the t-statistic ``alpha_t``. All are null if there
    are too few periods or the factors are degenerate. ``alpha_t`` is also null for a perfect fit.
    """
    ret = when(col(FACTORS[0]).isNotNull(), col("portfolio_ret"))
    moments = series.groupBy(*by).agg(
        count(ret).alias("periods"),
        avg(ret).alias("mean_ret"),
        array(*map(avg, FACTORS)).alias("means"),
        array(*(covar_samp(factor, ret) for factor in FACTORS)).alias("with_ret"),
        array(*(covar_samp(*pair) for pair in product(FACTORS, FACTORS))).alias(
            "covariances"
        ),
        # One entry per date. Residuals derived from the moments would be numerically unstable.
        collect_list(when(ret.isNotNull(), array(*FACTORS, ret))).alias("points"),
    )
    n, alpha, betas, means = map(col, ("periods", "alpha", "betas", "means"))
    variances = [_covariance(i, i) for i in _FACTOR_INDICES]
    determinant = sum(_covariance(0, i) * _cofactor(0, i) for i in _FACTOR_INDICES)
    is_solvable = (
        (n > INSUFFICIENT_PERIODS)
        & (least(*variances) >= _MIN_VARIANCE)
        & (determinant >= _MIN_DETERMINANT * variances[0] * variances[1] * variances[2])
    )
    residual_sum_squares = aggregate(
        "points",
        lit(0.0),
        lambda acc, point: acc
        + (point[len(FACTORS)] - alpha - _dot(betas, point)) ** 2,
    )
    residual_variance = when(col("noise") >= _MIN_VARIANCE, col("noise"))
    leverage = try_divide(lit(1), n) + try_divide(_dot(means, col("pull")), n - 1)
    return (
        moments.withColumn("determinant", when(is_solvable, determinant))
        .withColumns(
            {
                "betas": _solve_covariance_system(col("with_ret")),
                "pull": _solve_covariance_system(means),
            }
        )
        .withColumn("alpha", col("mean_ret") - _dot(betas, means))
        .withColumn("noise", try_divide(residual_sum_squares, n - len(FACTORS) - 1))
        .select(
            *by,
            n,
            alpha,
            *(betas[i].alias(f"{factor}_beta") for i, factor in enumerate(FACTORS)),
            try_divide(alpha, sqrt(residual_variance * leverage)).alias("alpha_t"),
        )
    )


def _covariance(row: int, column: int) -> Column:
    return col("covariances")[row % len(FACTORS) * len(FACTORS) + column % len(FACTORS)]


def _cofactor(row: int, column: int) -> Column:
    diagonal_product = _covariance(row + 1, column + 1) * _covariance(
        row + 2, column + 2
    )
    return diagonal_product - _covariance(row + 1, column + 2) * _covariance(
        row + 2, column + 1
    )


def _solve_covariance_system(vector: Column) -> Column:
    """Multiply the inverse factor covariance matrix by a vector, using Cramer's rule."""
    numerators = (
        sum(_cofactor(row, i) * vector[i] for i in _FACTOR_INDICES)
        for row in _FACTOR_INDICES
    )
    return array(*(numerator / col("determinant") for numerator in numerators))


def _dot(left: Column, right: Column) -> Column:
    return sum(left[i] * right[i] for i in _FACTOR_INDICES)
