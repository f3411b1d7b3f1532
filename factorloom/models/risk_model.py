"""A fundamental factor model of monthly risk, estimated from daily bars.

A stock's return is its exposures times the factor returns, plus a specific return. The factors are
the market, six styles and the exchanges. Each month's estimates use only bars before that month.
"""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    year,
)
from pyspark.sql.types import ArrayType

from factorloom.functions.dates import month_start
from factorloom.functions.numeric import clip_symmetric, dot, finite
from factorloom.models.matrices import compute_gram_by_date
from factorloom.operators.calendar import collect_dates, with_date_aggregates
from factorloom.operators.returns import distinct_bars, with_returns
from factorloom.operators.signals import with_z_scores
from factorloom.operators.universe import filter_investable_as_of
from factorloom.settings import MAX_MATRIX_CELLS
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_KEY, DATE, DOUBLE, schema_of
from factorloom.sources.scratch import materialize

STYLES = ["beta", "volatility", "liquidity", "price", "last_month", "best_day"]

# Daily returns are clipped to this magnitude so that one bad price cannot dominate an estimate.
RETURN_LIMIT = 0.5

TRAILING_MONTHS = 3
COVARIANCE_DAYS = 252
MIN_DAYS = 15
DAYS_PER_MONTH = 21

# Daily volatility below this indicates a stale price, which would make the stock look risk-free.
MIN_VOLATILITY = 1e-3

# The factors overfit a small universe, so specific variance is floored at this share of the total.
MIN_SPECIFIC_SHARE = 0.25


@dataclass(frozen=True)
class RiskModel:
    """Monthly risk forecasts, each dated the first day of the forecast month.

    ``stocks`` has ``date``, ``ticker``, the specific ``variance``, and ``exposures`` in the order
    of ``factors``. ``covariances`` holds the factor covariance matrix for each month.
    """

    factors: list[str]
    stocks: DataFrame
    covariances: dict[date, np.ndarray]


def estimate_risk_model(bars: DataFrame, universe_records: DataFrame) -> RiskModel:
    """Estimate the model for the stocks that were investable at the start of each month."""
    daily_returns = materialize(
        with_returns(distinct_bars(bars.select(*BAR_KEY, "close", "volume")))
        .filter(col("ret").isNotNull())
        .withColumns(
            {"ret": clip_symmetric("ret", RETURN_LIMIT), "month": month_start("date")}
        )
        .drop("base_date")
    )
    styles = materialize(
        filter_investable_as_of(
            _compute_style_characteristics(daily_returns), universe_records
        )
    )
    exchanges = _factor_exchanges(styles)
    loadings = array(
        lit(1.0),
        *(f"{style}_z" for style in STYLES),
        *((col("exchange") == exchange).cast("double") for exchange in exchanges),
    )
    exposures = materialize(
        with_z_scores(styles, STYLES).select(
            *BAR_KEY, "volatility", loadings.alias("exposures")
        )
    )

    regression_df = daily_returns.join(
        exposures.withColumnRenamed("date", "month"), ["ticker", "month"]
    )
    factor_returns = _estimate_factor_returns(regression_df)
    variance_floor = MIN_SPECIFIC_SHARE * col("volatility") ** 2
    stocks = exposures.join(
        _residual_variances(regression_df, factor_returns), BAR_KEY
    ).select(
        *BAR_KEY,
        "exposures",
        (DAYS_PER_MONTH * greatest("residual", variance_floor)).alias("variance"),
    )
    covariances = _estimate_factor_covariances(factor_returns, collect_dates(exposures))
    return RiskModel(["market", *STYLES, *exchanges], stocks, covariances)


def _compute_style_characteristics(daily_returns: DataFrame) -> DataFrame:
    """Compute each stock's raw trailing style characteristics, dated the following month."""
    ret, market = col("ret"), col("market")
    traded_value = finite(col("close") * col("volume"))
    market_variance = _trailing_mean(market * market) - _trailing_mean(market) ** 2
    covariance = _trailing_mean(ret * market) - _trailing_mean(ret) * _trailing_mean(
        market
    )
    by_ticker_month = with_date_aggregates(daily_returns, market=avg(ret)).groupBy(
        "ticker", "month"
    )
    styles = by_ticker_month.agg(
        add_months("month", 1).alias("date"),
        _trailing_sum(count("*")).alias("days"),
        try_divide(covariance, market_variance).alias("beta"),
        sqrt(_trailing_mean(ret * ret)).alias("volatility"),
        log(_trailing_mean(traded_value)).alias("liquidity"),
        avg(finite(log("close"))).alias("price"),
        F.sum(log1p(ret)).alias("last_month"),
        F.max(ret).alias("best_day"),
    )
    return styles.filter(
        (col("days") >= MIN_DAYS) & (col("volatility") >= MIN_VOLATILITY)
    )


def _factor_exchanges(styles: DataFrame) -> list[str]:
    """List the exchanges in order of first appearance, so later months only append to the list."""
    first_seen = styles.groupBy("exchange").agg(F.min("date").alias("debut"))
    max_exchanges = math.isqrt(MAX_MATRIX_CELLS.of(styles.sparkSession))
    exchanges = [
        row.exchange
        for row in first_seen.orderBy("debut", "exchange").take(max_exchanges + 1)
    ]
    if len(exchanges) > max_exchanges:
        raise ValueError(
            f"the covariances of over {max_exchanges} exchanges exceed {MAX_MATRIX_CELLS.key}"
        )
    return exchanges


def _estimate_factor_returns(regression_df: DataFrame) -> dict[date, np.ndarray]:
    """Regress each day's returns on the exposures.

    The exchange dummies are collinear with the market factor, so the minimum-norm least-squares
    solution is used.
    """
    grams = compute_gram_by_date(regression_df, array_append("exposures", col("ret")))
    return {
        day: np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1], rcond=1e-6)[0]
        for day, gram in grams.items()
    }


def _residual_variances(
    regression_df: DataFrame, factor_returns: dict[date, np.ndarray]
) -> DataFrame:
    """Compute each stock's trailing mean squared residual, dated the following month."""
    schema = schema_of(date=DATE, factor_returns=ArrayType(DOUBLE))
    factor_returns_df = create_local_dataframe(
        regression_df.sparkSession, factor_returns.items(), schema
    )
    residual = col("ret") - dot("exposures", "factor_returns")
    by_ticker_month = regression_df.join(broadcast(factor_returns_df), "date").groupBy(
        "ticker", "month"
    )
    variances = by_ticker_month.agg(_trailing_mean(residual**2).alias("residual"))
    return variances.select("ticker", add_months("month", 1).alias("date"), "residual")


def _estimate_factor_covariances(
    factor_returns: dict[date, np.ndarray], months: list[date]
) -> dict[date, np.ndarray]:
    covariances = {}
    for month in months:
        history = [factor_returns[day] for day in sorted(factor_returns) if day < month]
        if len(history) >= MIN_DAYS:
            covariances[month] = DAYS_PER_MONTH * np.cov(
                history[-COVARIANCE_DAYS:], rowvar=False
            )
    return covariances


def _trailing_sum(monthly_agg: Column) -> Column:
    """Sum a per-ticker monthly aggregate over the trailing calendar months."""
    month_number = year("month") * 12 + F.month("month")
    window = (
        Window.partitionBy("ticker")
        .orderBy(month_number)
        .rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    return F.sum(monthly_agg).over(window)


def _trailing_mean(daily_value: Column) -> Column:
    return try_divide(
        _trailing_sum(F.sum(daily_value)), _trailing_sum(count(daily_value))
    )
