"""Risk parity weights, which give every constituent of a book an equal risk contribution.

With correlations shrunk towards zero, a book's correlation matrix is ``AA' + (1 - s) I``, where the
rows of ``A`` are the constituents' return vectors times ``sqrt(s)``. Given the book's return
vector, each weight solves an independent quadratic equation. The optimizer therefore solves only
for that vector, which has one entry per date. No pairwise correlation matrix is needed, and a very
large book can be sharded across many tasks that exchange only vectors of that size.
"""

from dataclasses import asdict, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from factorloom.models.matrices import array_sum, as_matrix
from factorloom.models.newton import MAX_STEPS, LbfgsSearch, pack_loss_terms, minimize
from factorloom.models.vectors import ReturnVectors
from factorloom.operators.joins import broadcast_if_small, join_lookup, join_salted
from factorloom.settings import MAX_MATRIX_CELLS
from factorloom.sources.scratch import IterationScratch, materialize

# Fraction of each off-diagonal covariance that is retained after shrinkage.
SHRINKAGE = 0.9

_WEIGHTS_SCHEMA = "book_id long, ticker string, weight double"


def latest_constituents(positions: DataFrame) -> DataFrame:
    """Return the distinct tickers on each book's latest date, regardless of weight."""
    latest_dates = positions.groupBy("book_id").agg(F.max("date").alias("date"))
    latest_positions = join_lookup(
        positions, latest_dates, ["book_id", "date"], "left_semi"
    )
    return latest_positions.select("book_id", "ticker").distinct()


def equal_risk_weights(constituents: DataFrame, vectors: ReturnVectors) -> DataFrame:
    """Compute positive risk parity weights summing to 1 per book, for tickers with a vector."""
    constituents = materialize(constituents)
    rows_per_shard = max(
        1, MAX_MATRIX_CELLS.of(constituents.sparkSession) // max(1, vectors.periods)
    )
    num_shards = ceil(count("*") / rows_per_shard).alias("shards")
    large_books = materialize(
        constituents.groupBy("book_id").agg(num_shards).where(col("shards") > 1)
    )
    with_shard_counts = constituents.join(
        broadcast_if_small(large_books), "book_id", "left"
    )

    def join_vectors(condition: Column) -> DataFrame:
        return join_salted(
            with_shard_counts.where(condition), vectors.rows, ["ticker"], rows_per_shard
        )

    small_book_vectors = join_vectors(col("shards").isNull())
    weights = small_book_vectors.groupBy("book_id").applyInArrow(
        _solve_single_task, _WEIGHTS_SCHEMA
    )
    if large_books.isEmpty():
        return weights
    large_book_vectors = join_vectors(col("shards").isNotNull())
    return weights.unionByName(
        _solve_distributed(large_book_vectors, large_books, vectors.periods)
    )


def _solve_single_task(book: pa.Table) -> pa.Table:
    loadings = _loadings(book)
    if len(loadings) < loadings.shape[1]:
        # The rank is at most the number of constituents, so reduce the dimension with QR.
        loadings = np.linalg.qr(loadings.T, mode="r").T
    book_vector = minimize(
        lambda trial: _compute_loss_terms(loadings, trial), np.ones(loadings.shape[1])
    )
    weights = (
        _solve_scaled_weights(loadings @ book_vector) / book["volatility"].to_numpy()
    )
    return _build_weights_table(book, weights / weights.sum())


def _solve_distributed(
    constituents: DataFrame, books: DataFrame, periods: int
) -> DataFrame:
    """Run L-BFGS for all large books together, with one pass over their constituents per step."""
    shard_key = ["book_id", "shard"]
    sharded = constituents.withColumn("shard", pmod(xxhash64("ticker"), "shards"))
    by_shard = materialize(sharded).groupBy(*shard_key)

    def cogroup_with_shards(states: DataFrame) -> PandasCogroupedOps:
        replicated = states.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )
        return by_shard.cogroup(replicated.groupBy(*shard_key))

    initial_state = asdict(LbfgsSearch.from_origin(periods))
    initial_columns = {name: lit(value) for name, value in initial_state.items()}
    states, scratch = books.withColumns(initial_columns), IterationScratch(
        books.sparkSession
    )
    for _ in range(MAX_STEPS):
        with scratch.next():
            terms = materialize(
                cogroup_with_shards(states.where(~col("done")))
                .applyInArrow(_shard_loss_terms, "book_id long, terms array<double>")
                .groupBy("book_id")
                .agg(array_sum("terms").alias("terms"))
            )
            cogrouped = states.groupBy("book_id").cogroup(terms.groupBy("book_id"))
            states = materialize(
                cogrouped.applyInArrow(_step_optimizer, states.schema.toNullable())
            )
        if states.where(~col("done")).isEmpty():
            break
    else:
        raise ArithmeticError(
            f"some books found no equal-risk weights in {MAX_STEPS} steps"
        )

    raw_weights = materialize(
        cogroup_with_shards(states).applyInArrow(_shard_weights, _WEIGHTS_SCHEMA)
    )
    totals = raw_weights.groupBy("book_id").agg(F.sum("weight").alias("sum"))
    weight = (col("weight") / col("sum")).alias("weight")
    return join_lookup(raw_weights, totals, ["book_id"]).select(
        "book_id", "ticker", weight
    )


def _shard_loss_terms(shard: pa.Table, search: pa.Table) -> pa.Table:
    if not len(shard) or not len(search):
        return pa.table({})
    loss, gradient, _ = _partial_loss_and_derivatives(
        _loadings(shard), as_matrix(search["trial"])[0]
    )
    return pa.table(
        {"book_id": search["book_id"], "terms": [np.append(gradient, loss)]}
    )


def _step_optimizer(search: pa.Table, sums: pa.Table) -> pa.Table:
    if not len(sums):
        return search
    (terms,), (row,) = as_matrix(sums["terms"]), search.to_pylist()
    state = LbfgsSearch(
        *(np.array(row[field.name])[()] for field in fields(LbfgsSearch))
    )
    state = state.advance(
        terms[-1] + state.trial @ state.trial / 2, terms[:-1] + state.trial
    )
    return pa.Table.from_pylist([row | asdict(state)], search.schema)


def _shard_weights(shard: pa.Table, search: pa.Table) -> pa.Table:
    if not len(shard):
        return pa.table({})
    scaled_weights = _solve_scaled_weights(
        _loadings(shard) @ as_matrix(search["trial"])[0]
    )
    return _build_weights_table(shard, scaled_weights / shard["volatility"].to_numpy())


def _build_weights_table(constituents: pa.Table, weights: np.ndarray) -> pa.Table:
    return constituents.select(["book_id", "ticker"]).append_column(
        "weight", pa.array(weights)
    )


def _loadings(constituents: pa.Table) -> np.ndarray:
    return np.sqrt(SHRINKAGE) * as_matrix(constituents["vector"])


def _solve_scaled_weights(projection: np.ndarray) -> np.ndarray:
    """Solve ``x * ((1 - s) * x + projection) = 1`` for ``x > 0``, avoiding cancellation error."""
    stable_sum = np.abs(projection) + np.sqrt(projection**2 + 4 * (1 - SHRINKAGE))
    return np.where(projection > 0, 2 / stable_sum, stable_sum / (2 * (1 - SHRINKAGE)))


def _partial_loss_and_derivatives(
    loadings: np.ndarray, book_vector: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return these constituents' partial loss, its gradient and the per-constituent curvature.

    The total loss is minimized when ``book_vector`` equals the book's return vector.
    """
    projection = loadings @ book_vector
    scaled_weights = _solve_scaled_weights(projection)
    loss = np.sum(
        np.log(scaled_weights)
        - projection * scaled_weights
        - (1 - SHRINKAGE) * scaled_weights**2 / 2
    )
    return (
        loss,
        -scaled_weights @ loadings,
        scaled_weights**2 / (1 + (1 - SHRINKAGE) * scaled_weights**2),
    )


def _compute_loss_terms(loadings: np.ndarray, book_vector: np.ndarray) -> np.ndarray:
    loss, gradient, curvature = _partial_loss_and_derivatives(loadings, book_vector)
    return pack_loss_terms(loss, gradient, (loadings.T * curvature) @ loadings)
