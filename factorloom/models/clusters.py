"""Cluster stocks with correlated returns, as a proxy for sectors.

Stock returns are mostly idiosyncratic, so all return vectors lie far apart. K-means initialized
from individual stocks, as in MLlib, therefore tends to produce singleton clusters. This module
warm-starts from the best of several clusterings of a sample's principal components, then runs
Lloyd's algorithm over all tickers in Spark.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, xxhash64

from factorloom.models.matrices import as_matrix, sum_matrix
from factorloom.models.vectors import ReturnVectors

WARM_START_TICKERS = 1024

_STARTS = 10
_MAX_PASSES = 1000

# Convergence tolerance: stop when at most this fraction of tickers would change cluster.
_SETTLED_SHARE = 0.001

# Vectors within this squared distance are considered equal up to rounding error.
_SAME_VECTOR = 1e-12


def cluster_tickers(
    vectors: ReturnVectors, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each ticker's zero-based k-means ``cluster`` and squared ``distance`` to its centroid.

    Fewer clusters are returned only if there are too few distinct vectors. Results are
    deterministic across reruns.
    """
    rows = vectors.rows
    sample_table = _sample_distinct_vectors(rows)
    if not len(sample_table):
        return rows.select(
            "ticker", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    sample = as_matrix(sample_table["vector"])
    centres = _initialize_centroids(sample, clusters, np.random.default_rng(seed))
    stats = sum_matrix(rows, partial(_compute_cluster_stats, centres, centres))
    for _ in range(_MAX_PASSES):
        sizes = stats[:, -2]
        means = stats[sizes > 0, :-2] / sizes[sizes > 0, None]
        new_centres = _reseed_empty_clusters(means, sample, clusters)
        stats = sum_matrix(rows, partial(_compute_cluster_stats, new_centres, centres))
        if sizes.all() and stats[:, -1].sum() <= _SETTLED_SHARE * sizes.sum():
            break
        centres = means = new_centres
    else:
        raise ArithmeticError(f"the clusters did not settle in {_MAX_PASSES} passes")

    @arrow_udf("cluster int, distance double")
    def predict_cluster(vector: pa.Array) -> pa.Array:
        points = as_matrix(vector)
        labels = _assign_clusters(points, centres).astype(np.int32)
        distances = ((points - means[labels]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([labels, distances], ["cluster", "distance"])

    return rows.select("ticker", predict_cluster("vector").alias("placed")).select(
        "ticker", "placed.*"
    )


def _sample_distinct_vectors(rows: DataFrame) -> pa.Table:
    deduplicated = rows.groupBy(xxhash64("vector")).agg(F.min("ticker").alias("ticker"))
    sampled_tickers = deduplicated.orderBy(xxhash64("ticker")).limit(WARM_START_TICKERS)
    return (
        rows.join(broadcast(sampled_tickers), "ticker", "left_semi")
        .toArrow()
        .sort_by("ticker")
    )


def _compute_cluster_stats(
    centres: np.ndarray, earlier: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return each cluster's vector sum, size and count of vectors reassigned since ``earlier``."""
    points = as_matrix(batch["vector"])
    labels = _assign_clusters(points, centres)
    columns = np.column_stack(
        [points, np.ones(len(points)), labels != _assign_clusters(points, earlier)]
    )
    return np.eye(len(centres))[labels].T @ columns


def _initialize_centroids(
    sample: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    left_vectors, singular_values, _ = np.linalg.svd(
        sample - sample.mean(axis=0), full_matrices=False
    )
    pca_scores = (left_vectors * singular_values)[:, :clusters]
    candidates = []
    for _ in range(_STARTS):
        labels = _assign_clusters(pca_scores, rng.permutation(pca_scores)[:clusters])
        candidates.append(
            _compute_centroids(
                sample,
                _refine_assignments(sample, _refine_assignments(pca_scores, labels)),
            )
        )
    best_centres = min(
        candidates,
        key=lambda centres: _squared_distances(sample, centres).min(axis=1).sum(),
    )
    return _reseed_empty_clusters(best_centres, sample, clusters)


def _refine_assignments(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_PASSES):
        prev_labels = labels
        labels = _assign_clusters(points, _compute_centroids(points, labels))
        if np.array_equal(prev_labels, labels):
            break
    return labels


def _reseed_empty_clusters(
    centres: np.ndarray, sample: np.ndarray, clusters: int
) -> np.ndarray:
    """Reseed empty clusters with the sampled vectors farthest from their nearest centroid."""
    while len(centres) < clusters:
        distances = _squared_distances(sample, centres).min(axis=1)
        if distances.max() <= _SAME_VECTOR:
            break
        centres = np.vstack([centres, sample[distances.argmax()]])
    return centres


def _compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squared_distances(points, centres).argmin(axis=1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
