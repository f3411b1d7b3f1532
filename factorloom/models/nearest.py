"""Exact nearest-neighbor search over price paths, without an all-pairs comparison.

Paths are ranked by mean level and split into bands, the unit of shuffling, and then into blocks,
the unit of matrix multiplication. The best match in a path's own band is an upper bound on its
distance. The distance between two paths of n prices is at least n times the squared difference of
their levels, so bands and blocks that cannot beat that bound are pruned. A task holds one band and
about as many query paths. Identical paths are deduplicated to at most two before the search.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from factorloom.models.matrices import as_matrix
from factorloom.operators.groups import GroupedRows, rank
from factorloom.operators.joins import join_lookup, materialize_lookup
from factorloom.operators.rows import first_per_key
from factorloom.sources.scratch import materialize

# Distances within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

_SPREAD_DECIMALS = 10
_BLOCKS_PER_BAND = 16
_KEY_COLUMNS = ["period", "ticker"]
_SHAPE_COLUMNS = ["period", "level", "shape"]
_MATCHES_SCHEMA = (
    "period int, ticker string, partner string, distance double, deviation double"
)
_EMPTY_MATCHES = pa.schema(
    {
        "period": "i4",
        "ticker": "str",
        "partner": "str",
        "distance": "f8",
        "deviation": "f8",
    }
).empty_table()


def find_nearest_paths(paths: DataFrame, block_size: int = 1024) -> DataFrame:
    """Find the ``partner`` with the nearest path for each ``period`` and ``ticker``.

    ``paths`` must be materialized, with equal-length paths in each period. Spreads are path
    differences rounded to ten decimals, ``distance`` is their sum of squares and ``deviation`` is
    their standard deviation. Ties go to the first ticker in code point order. Periods with only
    one path produce no rows.
    """
    level = aggregate("path", lit(0.0), lambda acc, price: acc + price) / size("path")
    features = {"level": level, "shape": xxhash64("path"), "length": size("path")}
    fingerprints = paths.withColumns(features).select(*_KEY_COLUMNS, *features)
    duplicate_ranks = (
        GroupedRows.of(fingerprints, _SHAPE_COLUMNS)
        .ordered(["ticker"], twin=rank())
        .rows
    )
    ranked = GroupedRows.of(duplicate_ranks.filter("twin <= 2"), ["period"]).ordered(
        ["level", "ticker"], n=rank()
    )
    band_size = block_size * _BLOCKS_PER_BAND
    bands = ranked.rows.withColumn("band", expr(f"(n - 1) div {band_size}"))
    band_assignments = materialize(bands.drop("n"))
    banded_paths = band_assignments.select(*_KEY_COLUMNS, "band", "level").join(
        paths.select(*_KEY_COLUMNS, "path"), _KEY_COLUMNS
    )

    def search_within_band(band: pa.Table) -> pa.Table:
        return _search(band, band, np.full(len(band), np.inf), block_size)

    in_band_matches = materialize(
        banded_paths.groupBy("period", "band").applyInArrow(
            search_within_band, _MATCHES_SCHEMA
        )
    )
    matches = in_band_matches.unionByName(
        _search_other_bands(band_assignments, banded_paths, in_band_matches, block_size)
    )
    matches = matches.withColumn(
        "least", F.min("distance").over(Window.partitionBy(*_KEY_COLUMNS))
    )
    best_matches = first_per_key(
        matches.filter(col("distance") <= col("least") + TIE_TOLERANCE),
        _KEY_COLUMNS,
        ["partner"],
    )
    match_lookup = best_matches.drop("least").join(
        band_assignments.select(*_SHAPE_COLUMNS, "ticker", "twin"), _KEY_COLUMNS
    )
    # Duplicates ranked second or later share the same partner, so reuse the second one's match.
    duplicate_ranks = duplicate_ranks.withColumn("twin", least("twin", lit(2)))
    matched = join_lookup(
        duplicate_ranks, match_lookup.drop("ticker"), [*_SHAPE_COLUMNS, "twin"]
    )
    return matched.select(*_KEY_COLUMNS, "partner", "distance", "deviation")


def _search_other_bands(
    band_assignments: DataFrame,
    banded_paths: DataFrame,
    in_band_matches: DataFrame,
    block_size: int,
) -> DataFrame:
    """Search the other bands that could tie or beat each path's best in-band match."""
    band_keys = ["period", "band"]
    level_ranges = band_assignments.groupBy(*band_keys).agg(
        F.min("level").alias("lowest"), F.max("level").alias("highest")
    )
    upper_bounds = in_band_matches.groupBy(*_KEY_COLUMNS).agg(
        F.min("distance").alias("bound")
    )
    radius = sqrt((col("bound") + TIE_TOLERANCE) / col("length")) + TIE_TOLERANCE * (
        1 + F.abs("level")
    )
    level_gap = greatest(col("lowest") - col("level"), col("level") - col("highest"))
    probes = materialize(
        band_assignments.select(
            *_KEY_COLUMNS, "level", "length", col("band").alias("home")
        )
        .join(upper_bounds, _KEY_COLUMNS, "left")
        .join(materialize_lookup(level_ranges), "period")
        .filter(
            (col("band") != col("home"))
            & (col("bound").isNull() | (level_gap <= radius))
        )
        .select(*band_keys, "ticker", "bound")
    )
    # Salt the queries, regardless of their source band, and replicate the target band per salt.
    num_salts = ceil(count("*") / (block_size * _BLOCKS_PER_BAND)).alias("parties")
    salt_counts = materialize_lookup(probes.groupBy(*band_keys).agg(num_salts))
    query_paths = probes.join(banded_paths.drop("band"), _KEY_COLUMNS).join(
        salt_counts, band_keys
    )
    query_paths = query_paths.withColumn("party", pmod(xxhash64("ticker"), "parties"))
    all_salts = explode(sequence(lit(0), col("parties") - 1))
    banded_paths = banded_paths.join(salt_counts, band_keys).withColumn(
        "party", all_salts
    )
    combined = query_paths.withColumn("seeks", lit(True)).unionByName(
        banded_paths, allowMissingColumns=True
    )

    def search_group(group: pa.Table) -> pa.Table:
        is_query = group["seeks"]
        queries = group.filter(is_query)
        candidates = group.filter(is_query.is_null())
        return _search(
            queries,
            candidates,
            queries["bound"].fill_null(np.inf).to_numpy(),
            block_size,
        )

    return combined.groupBy(*band_keys, "party").applyInArrow(
        search_group, _MATCHES_SCHEMA
    )


def _search(
    queries: pa.Table, band: pa.Table, upper_bounds: np.ndarray, block_size: int
) -> pa.Table:
    """Run ``_find_nearest_candidates`` on each block that may contain a query's best match."""
    level_order = np.argsort(band["level"].to_numpy())
    blocks = [
        band.take(level_order[offset : offset + block_size])
        for offset in range(0, len(band), block_size)
    ]
    queries = queries.combine_chunks()
    candidate_mask = (
        _compute_candidate_mask(queries, blocks, upper_bounds, block_size)
        if len(queries)
        else []
    )
    matches = (
        _find_nearest_candidates(
            queries.take(query_idx[offset : offset + block_size]), block
        ).cast(_EMPTY_MATCHES.schema)
        for block, query_idx in zip(blocks, map(np.flatnonzero, candidate_mask))
        for offset in range(0, len(query_idx), block_size)
    )
    return pa.concat_tables([_EMPTY_MATCHES, *matches])


def _compute_candidate_mask(
    queries: pa.Table, blocks: list[pa.Table], upper_bounds: np.ndarray, block_size: int
) -> np.ndarray:
    """Return a mask of the (block, query) pairs that approximate distances cannot prune.

    Comparisons with NaN, which can result from overflow, never prune a pair.
    """
    query_paths = as_matrix(queries["path"])
    levels = queries["level"].to_numpy()
    query_sq_norms = np.einsum("ij,ij->i", query_paths, query_paths)
    path_length = query_paths.shape[1]
    upper_bounds = upper_bounds.copy()
    lower_bounds = np.full((len(blocks), len(query_paths)), np.inf)
    for lower_bound, block in zip(lower_bounds, blocks):
        block_paths = as_matrix(block["path"])
        level_range = block["level"].to_numpy()[[0, -1]]
        block_sq_norms = (block_paths**2).sum(axis=1)
        scaled_transpose = -2 * block_paths.T
        self_idx = (
            pc.index_in(queries["ticker"], block["ticker"]).fill_null(-1).to_numpy()
        )
        radius = np.sqrt(
            (upper_bounds + TIE_TOLERANCE) / path_length
        ) + TIE_TOLERANCE * (1 + np.abs(levels))
        in_range_idx = np.flatnonzero(
            ~(np.maximum(level_range[0] - levels, levels - level_range[1]) > radius)
        )
        for offset in range(0, len(in_range_idx), block_size):
            batch_idx = in_range_idx[offset : offset + block_size]
            approx_dist = query_paths[batch_idx] @ scaled_transpose
            approx_dist += block_sq_norms
            is_in_block = self_idx[batch_idx] >= 0
            approx_dist[is_in_block, self_idx[batch_idx][is_in_block]] = np.inf
            min_dist = approx_dist.min(axis=1) + query_sq_norms[batch_idx]
            error_bound = _distance_error_bound(
                min_dist, query_sq_norms[batch_idx] + block_sq_norms.max(), path_length
            )
            with np.errstate(invalid="ignore"):
                lower_bound[batch_idx], upper_bounds[batch_idx] = (
                    min_dist - error_bound,
                    np.fmin(upper_bounds[batch_idx], min_dist + error_bound),
                )
    return ~(lower_bounds > upper_bounds + TIE_TOLERANCE)


def _distance_error_bound(
    approx_dist: np.ndarray, sq_norms: np.ndarray, path_length: int
) -> np.ndarray:
    """Bound the error of a matrix-product distance, given the sum of its paths' squared norms."""
    return 1e-12 * sq_norms + TIE_TOLERANCE * (
        1 + np.sqrt(path_length * np.abs(approx_dist))
    )


def _find_nearest_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's nearest candidate, plus any that could beat it in a tie-break."""
    candidates = candidates.sort_by("ticker")
    query_paths = as_matrix(queries["path"])
    candidate_paths = as_matrix(candidates["path"])
    # One matrix product prunes nearly all candidates. Its error is well within the error bound.
    sq_norms = (query_paths**2).sum(axis=1)[:, None] + (candidate_paths**2).sum(axis=1)
    approx_dist = np.nan_to_num(
        sq_norms - 2 * query_paths @ candidate_paths.T, nan=np.finfo(float).max
    )
    error_bound = _distance_error_bound(approx_dist, sq_norms, query_paths.shape[1])
    self_idx = (
        pc.index_in(queries["ticker"], candidates["ticker"]).fill_null(-1).to_numpy()
    )
    approx_dist[self_idx >= 0, self_idx[self_idx >= 0]] = np.inf
    is_shortlisted = (approx_dist < np.inf) & (
        approx_dist - error_bound
        <= (approx_dist + error_bound).min(axis=1, keepdims=True)
    )

    matches = []
    for query_idx, shortlist in enumerate(map(np.flatnonzero, is_shortlisted)):
        spreads = (query_paths[query_idx] - candidate_paths[shortlist]).round(
            _SPREAD_DECIMALS
        )
        distances = (spreads**2).sum(axis=1)
        is_new_min = distances < np.minimum.accumulate(np.r_[np.inf, distances])[:-1]
        for i in np.flatnonzero(is_new_min):
            matches.append(
                (query_idx, shortlist[i], distances[i], spreads[i].std(ddof=1))
            )
    query_idx, partner_idx, distance, deviation = np.array(matches).reshape(-1, 4).T
    query_keys = queries.select(_KEY_COLUMNS).take(query_idx.astype(int))
    partners = candidates["ticker"].take(partner_idx.astype(int))
    column_names = [*_KEY_COLUMNS, "partner", "distance", "deviation"]
    return pa.table([*query_keys.columns, partners, distance, deviation], column_names)
