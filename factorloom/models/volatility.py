"""EWMA and GARCH volatility estimates over each ticker's full return history.

Both are recursive in time, so window functions cannot express them. Spark collects each ticker's
returns into one array, and Python processes many tickers per Arrow batch.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
)

from factorloom.frequency import Frequency
from factorloom.models.vectors import MIN_VARIANCE, collect_in_date_order

MIN_RETURNS_TO_FIT = 100
MAX_PERSISTENCE = 0.999

_GARCH_FIT_SCHEMA = (
    "ticker string, n long, long_run_variance double, "
    "alpha double, beta double, loss double, next_variance double"
)
_TICKERS_PER_FIT = 128
_GRID_POINTS = 13
_REFINEMENTS = 8


def ewma_volatility(
    panel: DataFrame, decay: float = 0.94, frequency: Frequency | str = Frequency.DAILY
) -> DataFrame:
    """Compute each ticker's annualized volatility from an EWMA of its squared returns."""
    if not 0 <= decay < 1:
        raise ValueError(f"decay must be at least 0 and below 1, not {decay}")

    @pandas_udf("array<double>")
    def ewma_variances(histories: pd.Series) -> pd.Series:
        return histories.map(
            lambda rets: pd.Series(rets**2)
            .ewm(alpha=1 - decay, adjust=False)
            .mean()
            .to_numpy()
        )

    annualized_vol = sqrt(Frequency(frequency).periods_per_year * col("variance"))
    return (
        panel.where(col("ret").isNotNull())
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("date", "ret"))).alias("day"))
        .withColumn("variance", ewma_variances("day.ret"))
        .select("ticker", inline(arrays_zip("day", "variance")))
        .select("ticker", "day.date", "day.ret", annualized_vol.alias("volatility"))
    )


def fit_garch(panel: DataFrame) -> DataFrame:
    """Fit GARCH(1, 1) to each ticker and forecast the variance of its next return.

    The long-run variance is fixed at the mean squared return. ``alpha`` and ``beta`` minimize
    ``loss``, the mean of ``ln(h) + ret**2 / h`` over the conditional variances ``h``.
    """
    histories = (
        panel.where(col("ret").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("n"),
            avg(col("ret") * col("ret")).alias("long_run_variance"),
            collect_in_date_order("ret").alias("rets"),
        )
        .where(
            (col("n") >= MIN_RETURNS_TO_FIT) & (col("long_run_variance") > MIN_VARIANCE)
        )
    )
    return histories.mapInPandas(_fit_batches, _GARCH_FIT_SCHEMA)


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        longest_first = batch.sort_values("n", ascending=False)
        for start in range(0, len(batch), _TICKERS_PER_FIT):
            yield _fit_by_grid_search(
                longest_first.iloc[start : start + _TICKERS_PER_FIT]
            )


def _fit_by_grid_search(histories: pd.DataFrame) -> pd.DataFrame:
    """Fit each ticker with a coarse-to-fine grid search over the feasible parameters.

    One bad price can give the loss several local minima, so a gradient-based method is not used.
    """
    lengths = histories["n"].to_numpy()
    long_run_var = histories["long_run_variance"].to_numpy()
    shocks = np.zeros((lengths[0], len(histories), 1))
    for i, rets in enumerate(histories["rets"]):
        shocks[: len(rets), i, 0] = rets**2 / long_run_var[i]

    ticker_indices = np.arange(len(histories))
    centre = np.full((len(histories), 2), 0.5)
    radius, num_points = 0.5, _GRID_POINTS
    for _ in range(1 + _REFINEMENTS):
        axis = np.linspace(-radius, radius, num_points)
        offsets = np.stack(np.meshgrid(axis, axis), axis=-1).reshape(-1, 2)
        grid = np.clip(centre[:, None] + offsets, 0, 1)
        alpha, beta = _grid_to_parameters(grid)
        loss, forecast = _run_garch_recursion(shocks, lengths, alpha, beta)
        best_idx = ticker_indices, loss.argmin(axis=1)
        centre = grid[best_idx]
        radius, num_points = axis[1] - axis[0], 5

    return histories.drop(columns="rets").assign(
        alpha=alpha[best_idx],
        beta=beta[best_idx],
        loss=loss[best_idx] + np.log(long_run_var),
        next_variance=forecast[best_idx] * long_run_var,
    )


def _grid_to_parameters(grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square to feasible (alpha, beta), densely at high persistence and low alpha."""
    # The margin keeps alpha + beta within MAX_PERSISTENCE despite floating-point rounding.
    persistence = (1 - (1 - MAX_PERSISTENCE) ** (grid[..., 0] ** 2)) * (1 - 1e-12)
    alpha = persistence * grid[..., 1] ** 3
    return alpha, persistence - alpha


def _run_garch_recursion(
    shocks: np.ndarray, lengths: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and next variance per ticker and candidate, in units of long-run variance."""
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    omega = 1 - alpha - beta
    for day, shock in enumerate(shocks):
        # Tickers are sorted by descending history length, so the active ones form a prefix.
        active = slice(np.count_nonzero(lengths > day))
        loss[active] += np.log(variance[active]) + shock[active] / variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * shock[active]
            + beta[active] * variance[active]
        )
    return loss / lengths[:, None], variance
