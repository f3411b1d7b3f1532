"""The first principal component of returns across all tickers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from factorloom.models.matrices import as_matrix, sum_matrix
from factorloom.models.vectors import ReturnVectors
from factorloom.settings import MAX_MATRIX_CELLS

_RESIDUAL_TOLERANCE = 1e-13


def principal_loadings(vectors: ReturnVectors) -> DataFrame:
    """Return the first principal component's ``loading`` per ticker and its ``explained_share``.

    The loadings are the leading eigenvector of the correlation matrix ``XX'``, signed so that their
    sum is non-negative. That matrix has an entry for every pair of tickers and is never formed:
    ``X'X`` has the same leading eigenvalue and only one row per date.
    """
    num_tickers = vectors.rows.count()
    if not num_tickers:
        null_col = lit(None).cast("double")
        return _select_ticker_columns(
            vectors, loading=null_col, explained_share=null_col
        )

    use_gram = vectors.periods**2 <= MAX_MATRIX_CELLS.of(vectors.rows.sparkSession)
    eigenvalue, eigenvector, column_sums = (
        _leading_eigenpair_gram(vectors)
        if use_gram
        else _leading_eigenpair_lanczos(vectors)
    )
    weights = (
        np.copysign(1, column_sums @ eigenvector) * eigenvector / np.sqrt(eigenvalue)
    )

    @arrow_udf("double")
    def compute_loading(vector: pa.Array) -> pa.Array:
        return pa.array(as_matrix(vector) @ weights)

    explained_variance_ratio = lit(float(eigenvalue) / num_tickers)
    return _select_ticker_columns(
        vectors,
        loading=compute_loading("vector"),
        explained_share=explained_variance_ratio,
    )


def _select_ticker_columns(vectors: ReturnVectors, **columns: Column) -> DataFrame:
    return vectors.rows.withColumns(columns).select("ticker", *columns)


def _leading_eigenpair_gram(
    vectors: ReturnVectors,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the leading eigenpair of ``X'X`` and the column sums of ``X`` in one pass."""

    def compute_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
        block = as_matrix(batch["vector"])
        return np.vstack([block.T @ block, block.sum(axis=0)])

    totals = sum_matrix(vectors.rows, compute_batch_terms)
    eigenvalues, eigenvectors = np.linalg.eigh(totals[:-1])
    return eigenvalues[-1], eigenvectors[:, -1], totals[-1]


def _leading_eigenpair_lanczos(
    vectors: ReturnVectors,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the leading eigenpair of ``X'X`` and the column sums of ``X`` by Lanczos iteration.

    Takes one pass per iteration. Used when ``X'X`` is too large to form.
    """
    direction = np.random.default_rng(0).standard_normal(vectors.periods)
    basis = matvecs = np.empty((0, vectors.periods))
    while True:
        direction = direction / np.linalg.norm(direction)

        def compute_batch_terms(
            batch: pa.RecordBatch, direction: np.ndarray = direction
        ) -> np.ndarray:
            block = as_matrix(batch["vector"])
            return np.vstack([block.T @ (block @ direction), block.sum(axis=0)])

        matvec, column_sums = sum_matrix(vectors.rows, compute_batch_terms)
        basis = np.vstack([basis, direction])
        matvecs = np.vstack([matvecs, matvec])
        ritz_values, ritz_coeffs = np.linalg.eigh(basis @ matvecs.T)
        ritz_vector = ritz_coeffs[:, -1] @ basis
        residual = ritz_coeffs[:, -1] @ matvecs - ritz_values[-1] * ritz_vector
        direction = residual - (basis @ residual) @ basis
        is_full_basis = len(basis) == vectors.periods
        if (
            is_full_basis
            or np.linalg.norm(direction) <= _RESIDUAL_TOLERANCE * ritz_values[-1]
        ):
            return ritz_values[-1], ritz_vector, column_sums
