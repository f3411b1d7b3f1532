"""Bootstrap standard errors and confidence intervals for mean portfolio returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pandas_udf, xxhash64

from factorloom.models.vectors import collect_in_date_order

MIN_PERIODS = 10
INTERVAL_PERCENTILES = (2.5, 97.5)

_ESTIMATE_COLUMNS = ["mean_ret", "std_error", "mean_low", "mean_high"]


def bootstrap_means(
    series: DataFrame, by: str, n_resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Return each series' mean with a bootstrap standard error and 95% confidence interval.

    Resampling is seeded by the series key, so results are identical across reruns and task retries.
    """

    @pandas_udf(", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS))
    def compute_estimates(histories: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        rows = [
            _resample(returns, n_resamples, int(series_seed))
            for returns, series_seed in zip(histories, seeds)
        ]
        return pd.DataFrame(rows, columns=_ESTIMATE_COLUMNS)

    return (
        series.groupBy(by)
        .agg(
            count("*").alias("periods"),
            collect_in_date_order("portfolio_ret").alias("rets"),
        )
        .where(col("periods") >= MIN_PERIODS)
        .withColumn("estimates", compute_estimates("rets", xxhash64(by, lit(seed))))
        .select(by, "periods", "estimates.*")
    )


def _resample(returns: np.ndarray, n_resamples: int, seed: int) -> tuple[float, ...]:
    mean = returns.mean()
    samples = np.random.default_rng(abs(seed)).choice(
        returns, (n_resamples, len(returns))
    )
    errors = samples.mean(axis=1) - mean
    return (
        mean,
        errors.std(ddof=1),
        *(mean + np.percentile(errors, INTERVAL_PERCENTILES)),
    )
