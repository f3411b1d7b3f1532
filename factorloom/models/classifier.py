"""Predict the probability that a stock outperforms the median stock in its period."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, exp, when

from factorloom.functions.numeric import round_half_up
from factorloom.models.matrices import as_matrix, sum_matrix
from factorloom.models.newton import pack_loss_terms, minimize
from factorloom.operators.groups import GroupedRows, rank, size
from factorloom.sources.scratch import materialize


def with_winner_label(examples: DataFrame) -> DataFrame:
    """Add ``winner``: whether ``ret`` exceeds the lower median for its date."""
    ranked = GroupedRows.of(
        examples.withColumn("level", round_half_up("ret")), ["date"]
    ).ordered(["level"], place=rank(), n=size())
    is_winner = col("place") > ceil(col("n") / 2)
    return ranked.rows.select(*examples.columns, is_winner.alias("winner"))


def predict_winner_probabilities(
    examples: DataFrame, features: Sequence[str], split: date
) -> DataFrame:
    """Fit a logistic regression on examples before ``split`` and score those on or after it.

    The result is empty unless the training set contains both classes.
    """
    labelled = materialize(
        with_winner_label(examples.select("date", "ticker", "ret", *features))
    )
    is_train = col("date") < split
    train_df = labelled.filter(is_train)
    test_df = labelled.filter(~is_train)
    if train_df.select("winner").distinct().count() < 2:
        test_df = test_df.limit(0)
        coefficients = np.zeros(1 + len(features))
    else:
        coefficients = fit_logistic(train_df, features, "winner")
    intercept, *slopes = coefficients.tolist()
    log_odds = intercept + sum(
        slope * col(name) for slope, name in zip(slopes, features)
    )
    probability = 1 / (1 + exp(-log_odds))
    return test_df.select("date", "ticker", "winner", probability.alias("probability"))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return the intercept and slopes.

    Minimizes the log loss plus ``l2_penalty / 2`` times the sum of squared slopes. Newton's method
    converges to machine precision in a few passes over the data.
    """
    sign = when(col(label), 1.0).otherwise(-1.0)
    signed_df = df.select(
        array(sign, *(sign * col(name) for name in features)).alias("inputs")
    )

    def compute_loss_terms(coefficients: np.ndarray) -> np.ndarray:
        def compute_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
            inputs = as_matrix(batch["inputs"])
            losses = np.logaddexp(0, -inputs @ coefficients)
            error_probs = -np.expm1(-losses)
            hessian_weights = error_probs * (1 - error_probs)
            return pack_loss_terms(
                losses.sum(),
                -error_probs @ inputs,
                (inputs.T * hessian_weights) @ inputs,
            )

        return sum_matrix(signed_df, compute_batch_terms)

    return minimize(compute_loss_terms, np.array([0.0] + [l2_penalty] * len(features)))
