"""Mean-variance optimization under a factor risk model, with exposure and turnover constraints.

Stocks are coupled only through the book's factor exposures and turnover. Given a shadow price for
each of those, every stock's optimal weight can be computed independently. Each month is therefore
solved in the dual, over that small price vector, with one aggregation over its stocks per iteration.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    element_at,
    first,
    greatest,
    lit,
    signum,
    size,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from factorloom.functions.numeric import dot, null_to_zero
from factorloom.models.matrices import as_matrix, sum_matrix
from factorloom.models.newton import LossTermsFn, pack_loss_terms, minimize_bounded
from factorloom.models.risk_model import RiskModel
from factorloom.operators.calendar import with_date_aggregates
from factorloom.operators.signals import with_z_scores
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_KEY, DATE, DOUBLE, BOOLEAN, STRING, schema_of
from factorloom.sources.scratch import materialize, new_scratch_folder
from factorloom.sources.tables import Partitioning, Table

log = logging.getLogger(__name__)

_BOOK = schema_of(
    date=DATE, ticker=STRING, weight=DOUBLE, trade=DOUBLE, over_turnover=BOOLEAN
)
_PRICES = schema_of(date=DATE, prices=ArrayType(DOUBLE))

# The solver is warm-started on a sample of this many stocks, which saves most passes.
# The final iterations always aggregate over all stocks.
WARM_START_STOCKS = 1024

# Alphas are scaled to about 1, so at this price a trade is made only if a constraint forces it.
_MAX_TURNOVER_PRICE = 1e3


@dataclass(frozen=True)
class Mandate:
    """Portfolio constraints, as fractions of capital.

    ``gross`` sets the risk appetite: it is the gross exposure the book would have if factors and
    turnover were ignored. ``exposure`` limits the net exposure to each factor, and ``turnover``
    limits monthly trading.
    """

    gross: float = 2.0
    exposure: float = 0.05
    turnover: float = 0.8


def optimize_book(
    model: RiskModel, signals: DataFrame, signal: str, mandate: Mandate = Mandate()
) -> DataFrame:
    """Compute each stock's monthly ``weight`` and rebalancing ``trade``, including exits.

    The weights maximize risk-adjusted expected return subject to the mandate, given the previous
    month's holdings. Stocks that leave the model are liquidated. If those exits and the exposure
    limits are infeasible within the turnover limit, it is exceeded by as little as possible, and
    the month's rows are flagged ``over_turnover``.
    """
    spark = signals.sparkSession
    forecasts = _compute_forecasts(model, signals, signal, mandate.gross)
    monthly_stats = (
        forecasts.groupBy("date").agg(first("risk_scale"), count("*")).collect()
    )
    rebalance_dir = new_scratch_folder(spark, "rebalances")
    book = create_local_dataframe(spark, [], _BOOK)
    prices_by_month = {}
    dual_vars = np.zeros(3 * len(model.factors) + 1)
    # Turnover depends on the previous month, so months run sequentially, one partition each.
    for month, risk_scale, num_stocks in sorted(
        row for row in monthly_stats if row.date in model.covariances
    ):
        stocks = _with_holdings(
            forecasts.filter(col("date") == month), book, len(model.factors)
        )
        path = (rebalance_dir / f"date={month}").path
        stocks.write.parquet(path)
        stocks = spark.read.schema(stocks.schema).parquet(path)

        covariance = risk_scale * model.covariances[month]
        prices_by_month[month], dual_vars = _solve_clearing_prices(
            stocks, num_stocks, covariance, mandate, dual_vars
        )
        if prices_by_month[month][-1] == _MAX_TURNOVER_PRICE:
            log.warning(
                "exits and exposure limits take turnover past its limit in %s", month
            )
        book = _apply_trades(stocks, lit(prices_by_month[month]))
    if not prices_by_month:
        return book

    prices = broadcast(create_local_dataframe(spark, prices_by_month.items(), _PRICES))
    book = _apply_trades(
        spark.read.parquet(rebalance_dir.path).join(prices, "date"), col("prices")
    )
    book = book.withColumn(
        "over_turnover", element_at("prices", -1) == _MAX_TURNOVER_PRICE
    )
    return book.filter((col("weight") != 0) | (col("trade") != 0)).select(*_BOOK.names)


def _compute_forecasts(
    model: RiskModel, signals: DataFrame, signal: str, gross: float
) -> DataFrame:
    """Compute ``alpha`` as signal z-score times specific volatility, stored partitioned by month.

    Stocks without a signal get alpha 0, and months without any alpha are dropped. Alphas and
    variances are rescaled so that shadow prices are near 1 regardless of the number of stocks.
    """
    stocks = model.stocks.join(signals.select(*BAR_KEY, signal), BAR_KEY, "left")
    alpha = col(f"{signal}_z") * sqrt("variance")
    variance = col("variance")
    aggregates = {
        "risk_scale": F.sum(1 / variance),
        "free_gross": F.sum(F.abs(alpha) / variance),
    }
    scale, unconstrained_gross = map(col, aggregates)
    forecasts = (
        with_date_aggregates(with_z_scores(materialize(stocks), [signal]), **aggregates)
        .filter(unconstrained_gross > 0)
        .withColumns(
            {
                "alpha": gross * scale * alpha / unconstrained_gross,
                "variance": scale * variance,
            }
        )
        .select(*BAR_KEY, "exposures", "variance", "alpha", "risk_scale")
    )
    table = Table(
        new_scratch_folder(forecasts.sparkSession, "forecasts"),
        forecasts.schema,
        Partitioning("date"),
    )
    table.create(forecasts)
    return table.read()


def _with_holdings(
    forecasts: DataFrame, book: DataFrame, num_factors: int
) -> DataFrame:
    """Join previous weights as ``old``, flagging holdings without a forecast as ``exits``."""
    holdings = book.filter(col("weight") != 0).select("ticker", "weight")
    return forecasts.join(holdings, "ticker", "full").select(
        "ticker",
        null_to_zero("weight").alias("old"),
        col("alpha").isNull().alias("exits"),
        null_to_zero("alpha").alias("alpha"),
        coalesce("variance", lit(1.0)).alias("variance"),
        coalesce("exposures", array_repeat(lit(0.0), num_factors)).alias("exposures"),
    )


def _apply_trades(stocks: DataFrame, prices: Column) -> DataFrame:
    """Trade each stock until its marginal gain no longer exceeds the turnover price."""
    factor_prices = F.slice(prices, 1, size("exposures"))
    turnover_price = element_at(prices, -1)
    prev_weight, gain = col("old"), col("gain")
    net_gain = greatest(F.abs(gain) - turnover_price, lit(0.0))
    optimal_trade = signum(gain) * net_gain / col("variance")
    marginal_cost = dot("exposures", factor_prices) + col("variance") * prev_weight
    return (
        stocks.withColumn("gain", col("alpha") - marginal_cost)
        .withColumn("trade", when(col("exits"), -prev_weight).otherwise(optimal_trade))
        .withColumn("weight", prev_weight + col("trade"))
    )


def _compute_surplus_terms(
    stocks: pa.Table | pa.RecordBatch, prices: np.ndarray
) -> np.ndarray:
    """Return the packed loss terms of the surplus from trading as in ``_apply_trades``.

    The gradient is the negative of the book's exposures and turnover.
    """
    exposures = as_matrix(stocks["exposures"])
    alpha, variance, prev_weight, is_exit = map(
        np.asarray, stocks.select(["alpha", "variance", "old", "exits"]).columns
    )
    gain = alpha - exposures @ prices[:-1] - variance * prev_weight
    trade_size = np.maximum(np.abs(gain) - prices[-1], 0) / variance * ~is_exit
    constraint_coeffs = np.column_stack([exposures, np.sign(gain)])
    constraint_offsets = np.append(
        prev_weight @ exposures, np.abs(prev_weight) @ is_exit
    )
    return pack_loss_terms(
        variance @ trade_size**2 / 2 - prices @ constraint_offsets,
        -constraint_offsets - (np.sign(gain) * trade_size) @ constraint_coeffs,
        (constraint_coeffs.T * (trade_size > 0) / variance) @ constraint_coeffs,
    )


def _solve_clearing_prices(
    stocks: DataFrame,
    num_stocks: int,
    covariance: np.ndarray,
    mandate: Mandate,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the shadow prices that enforce the constraints and account for factor risk.

    Each factor price combines three dual variables: one for risk, and one each for the upper and
    lower limit. The dual variables are also returned, for use as the next month's ``start``.
    """
    num_factors = len(covariance)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    cov_sqrt = eigenvectors * np.sqrt(eigenvalues.clip(0))
    dual_to_prices = np.zeros((num_factors + 1, 3 * num_factors + 1))
    dual_to_prices[:-1, :-1], dual_to_prices[-1, -1] = (
        np.hstack([cov_sqrt, np.eye(num_factors), -np.eye(num_factors)]),
        1,
    )

    def build_dual_vector(risk: float, exposure: float, turnover: float) -> np.ndarray:
        return np.repeat([risk, exposure, turnover], [num_factors, 2 * num_factors, 1])

    l2_penalty = build_dual_vector(1.0, 0.0, 0.0)
    limits = build_dual_vector(0.0, mandate.exposure, mandate.turnover)
    bounds = build_dual_vector(-np.inf, 0.0, 0.0), build_dual_vector(
        np.inf, np.inf, _MAX_TURNOVER_PRICE
    )

    def compute_dual_terms(
        surplus_fn: LossTermsFn, dual_vars: np.ndarray
    ) -> np.ndarray:
        surplus = surplus_fn(dual_to_prices @ dual_vars)
        return pack_loss_terms(
            surplus[-1, -1] + (limits + l2_penalty * dual_vars / 2) @ dual_vars,
            surplus[-1, :-1] @ dual_to_prices + limits + l2_penalty * dual_vars,
            dual_to_prices.T @ surplus[:-1, :-1] @ dual_to_prices + np.diag(l2_penalty),
        )

    sample = stocks.orderBy(xxhash64("ticker")).limit(WARM_START_STOCKS).toArrow()
    sample_fraction = min(1.0, len(sample) / num_stocks)
    sample_objective = partial(
        compute_dual_terms,
        lambda prices: _compute_surplus_terms(sample, prices) / sample_fraction,
    )
    full_objective = partial(
        compute_dual_terms,
        lambda prices: sum_matrix(
            stocks, partial(_compute_surplus_terms, prices=prices)
        ),
    )
    dual_vars = minimize_bounded(
        full_objective, minimize_bounded(sample_objective, start, *bounds), *bounds
    )
    return dual_to_prices @ dual_vars, dual_vars
