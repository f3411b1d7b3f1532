"""Approximate nearest-neighbor search for each stock's most correlated peers.

Each pass sorts tickers by their nearest sampled landmarks, splits them into blocks of bounded size
and searches within each block. Passes repeat with new landmarks until the quality targets are met
on an audit sample whose exact peers are known.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, desc, floor, lit, row_number, xxhash64

from factorloom.models.matrices import as_matrix
from factorloom.models.vectors import ReturnVectors
from factorloom.operators.groups import GroupedRows, rank
from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import IterationScratch, materialize

log = logging.getLogger(__name__)

_PAIRS_SCHEMA = "ticker string, peer string, similarity double"
_AUDIT_SAMPLE_SIZE = 256
_LANDMARKS_PER_BLOCK = 4
_MAX_PASSES = 100

# A ticker's three nearest landmarks form its locality key, allowing about a billion distinct keys.
_MAX_LANDMARKS = 1024
_NEAREST_LANDMARKS = 3

# Block size starts at this fraction of the tickers or less, and doubles every few passes to its cap.
_INITIAL_BLOCK_FRACTION = 0.25
_PASSES_PER_SIZE = 2


def nearest_peers(
    vectors: ReturnVectors,
    count: int = 5,
    tolerance: float = 0.015,
    recall: float = 0.94,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``count`` peers per ticker, as ``ticker``, ``place``, ``peer`` and ``similarity``.

    Similarities are exact, but a better peer may be missed. The search stops when the audit sample
    reaches the target ``recall`` and its mean similarity is within ``tolerance`` of the exact
    result. The default recall leaves a margin above 0.9 for sampling error. Raises
    ``ArithmeticError`` if the targets are not met; increasing ``block_size`` helps in that case.
    """
    min_block_size = 8 * (count + 1)
    if block_size < min_block_size:
        raise ValueError(
            f"a block of {block_size} tickers is too small for {count} peers"
        )
    df = vectors.rows
    num_tickers = df.count()
    audit_sample = _sample_tickers(df, _AUDIT_SAMPLE_SIZE, seed=0)
    is_audited = col("ticker").isin(audit_sample["ticker"].to_pylist())
    ground_truth = _similarity_matrix(
        _top_k_peers(_brute_force_search(df, audit_sample, count), count)
    )

    initial_size = max(min_block_size, math.ceil(num_tickers * _INITIAL_BLOCK_FRACTION))
    scratch = IterationScratch(df.sparkSession)
    top_peers = None
    for pass_idx in range(_MAX_PASSES):
        current_size = min(block_size, initial_size << pass_idx // _PASSES_PER_SIZE)
        with scratch.next():
            candidates = _search_within_blocks(
                _assign_blocks(df, num_tickers, current_size, seed=pass_idx + 1), count
            )
            if top_peers is not None:
                candidates = candidates.unionByName(
                    top_peers.drop("place")
                ).dropDuplicates(["ticker", "peer"])
            top_peers = materialize(_top_k_peers(candidates, count))
        shortfall, audit_recall = _evaluate_search_quality(
            _similarity_matrix(top_peers.filter(is_audited)), ground_truth
        )
        status = f"the audit finds {audit_recall:.3f} of the true peers and falls {shortfall:.4f} short"
        log.info("after pass %d %s", pass_idx + 1, status)
        if shortfall <= tolerance and audit_recall >= recall:
            return top_peers
    raise ArithmeticError(f"after {_MAX_PASSES} passes {status}")


def _sample_tickers(df: DataFrame, sample_size: int, seed: int) -> pa.Table:
    return df.orderBy(xxhash64("ticker", lit(seed))).limit(sample_size).toArrow()


def _assign_blocks(
    df: DataFrame, num_tickers: int, block_size: int, seed: int
) -> DataFrame:
    """Add a ``block`` column, assigned by rank so that clustered tickers do not cause skew."""
    num_blocks = math.ceil(num_tickers / block_size)
    sample = _sample_tickers(
        df, min(num_blocks * _LANDMARKS_PER_BLOCK, _MAX_LANDMARKS), seed
    )
    landmarks = (
        _order_by_similarity(as_matrix(sample["vector"])) if num_tickers else None
    )
    broadcast_landmarks = df.sparkSession.sparkContext.broadcast(landmarks)

    @arrow_udf("long")
    def compute_locality_key(vector: pa.Array) -> pa.Array:
        similarities = as_matrix(vector) @ broadcast_landmarks.value.T
        ranks = np.arange(min(_NEAREST_LANDMARKS, similarities.shape[1]))
        nearest_idx = np.argpartition(-similarities, ranks, axis=1)[:, ranks]
        return pa.array(nearest_idx @ _MAX_LANDMARKS ** ranks[::-1])

    keys = df.select(
        lit(0).alias("all"), "ticker", compute_locality_key("vector").alias("near")
    )
    ranked = (
        GroupedRows.of(keys, ["all"]).ordered(["near", "ticker"], place=rank()).rows
    )
    block_id = floor((col("place") - 1) * num_blocks / max(1, num_tickers))
    return join_lookup(df, ranked.select("ticker", block_id.alias("block")), ["ticker"])


def _order_by_similarity(landmarks: np.ndarray) -> np.ndarray:
    """Order landmarks greedily by similarity, since adjacent landmarks will share blocks."""
    similarities = landmarks @ landmarks.T
    order = [0]
    while len(order) < len(landmarks):
        similarities[:, order[-1]] = -np.inf
        order.append(int(similarities[order[-1]].argmax()))
    return landmarks[order]


def _search_within_blocks(df: DataFrame, count: int) -> DataFrame:
    def search_block(block: pa.Table) -> pa.Table:
        return _find_nearest_neighbors(block, block, count)

    return df.groupBy("block").applyInArrow(search_block, _PAIRS_SCHEMA)


def _brute_force_search(df: DataFrame, queries: pa.Table, count: int) -> DataFrame:
    broadcast_queries = df.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _find_nearest_neighbors(
                broadcast_queries.value, pa.table(batch), count
            ).to_batches()

    return df.mapInArrow(search_partition, _PAIRS_SCHEMA)


def _find_nearest_neighbors(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Return the ``count`` most similar candidates for each query, excluding self-matches."""
    similarities = as_matrix(queries["vector"]) @ as_matrix(candidates["vector"]).T
    self_idx = (
        pc.index_in(queries["ticker"], candidates["ticker"]).fill_null(-1).to_numpy()
    )
    similarities[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    count = min(count, len(candidates))
    peer_idx = np.argpartition(similarities, -count, axis=1)[:, -count:].ravel()
    query_idx = np.repeat(np.arange(len(queries)), count)
    pairs = {
        "ticker": queries["ticker"].take(query_idx),
        "peer": candidates["ticker"].take(peer_idx),
        "similarity": similarities[query_idx, peer_idx],
    }
    return pa.table(pairs).filter(self_idx[query_idx] != peer_idx)


def _top_k_peers(pairs: DataFrame, count: int) -> DataFrame:
    peer_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("similarity"), "peer")
    )
    ranked = pairs.select("ticker", peer_rank.alias("place"), "peer", "similarity")
    return ranked.filter(col("place") <= count)


def _similarity_matrix(audit_peers: DataFrame) -> np.ndarray:
    """Collect a matrix with one row per audited ticker, of peer similarities in descending order."""
    pairs = audit_peers.toArrow().sort_by(
        [("ticker", "ascending"), ("place", "ascending")]
    )
    return (
        pairs["similarity"].to_numpy().reshape(-1, pc.max(pairs["place"]).as_py() or 1)
    )


def _evaluate_search_quality(
    retrieved: np.ndarray, ground_truth: np.ndarray
) -> tuple[float, float]:
    """Return the mean similarity shortfall and the recall. Ties with a true peer count as hits."""
    if not ground_truth.size:
        return 0.0, 1.0
    return (ground_truth - retrieved).mean(), (
        retrieved >= ground_truth[:, -1:] - 1e-12
    ).mean()
