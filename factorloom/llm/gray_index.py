"""A hierarchical index for Hamming distance search over 64-bit codes sorted in Gray order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Adjacent codes in Gray order share most of their leading bits, even across binary
carry boundaries. Bits common to all codes in a subtree are stored in its root and masked out in its
descendants. A search accumulates the Hamming distance as it descends and prunes a subtree as soon
as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_MAX_FRONTIER_SIZE = 1 << 15


class _Level(NamedTuple):
    """One tree level. Each mask selects the pattern bits fixed by that node but by no ancestor."""

    patterns: np.ndarray
    masks: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A tree index over unsigned codes. Level 0 holds the codes and the last level is the root."""

    def __init__(self, codes: np.ndarray):
        self._order = np.argsort(gray_rank(codes))
        self._levels: list[_Level] = []
        patterns = codes[self._order]
        shared_masks = ~np.zeros_like(patterns)
        while len(patterns) > 1:
            parents = np.arange(len(patterns)) // _FAN_OUT
            parent_patterns = patterns[::_FAN_OUT].copy()
            match_masks = shared_masks & ~(patterns ^ parent_patterns[parents])
            parent_masks = np.bitwise_and.reduceat(
                match_masks, np.arange(0, len(patterns), _FAN_OUT)
            )
            self._levels.append(_Level(patterns, shared_masks & ~parent_masks[parents]))
            patterns = parent_patterns
            shared_masks = parent_masks
        self._levels.append(_Level(patterns, shared_masks))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unique index pairs of codes within ``max_distance`` bits, in bounded batches."""
        codes = self._levels[0].patterns
        all_queries = np.arange(len(codes))
        root_frontier = (
            all_queries,
            np.zeros_like(all_queries),
            np.zeros(len(codes), np.uint8),
        )
        stack = [(len(self._levels) - 1, *root_frontier)]
        while stack:
            height, queries, nodes, distances = stack.pop()
            if height == 0:
                yield self._order[queries[queries != nodes]], self._order[
                    nodes[queries != nodes]
                ]
                continue
            patterns, masks = self._levels[height - 1]
            children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            queries = queries.repeat(_FAN_OUT)
            distances = distances.repeat(_FAN_OUT)
            # Compare each code only with preceding codes. This also skips out-of-range children.
            preceding = np.flatnonzero(children * _FAN_OUT ** (height - 1) < queries)
            queries = queries[preceding]
            children = children[preceding]
            diff_bits = (codes[queries] ^ patterns[children]) & masks[children]
            distances = distances[preceding] + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(distances <= max_distance)
            for offset in range(0, len(candidates), _MAX_FRONTIER_SIZE):
                batch = candidates[offset : offset + _MAX_FRONTIER_SIZE]
                stack.append(
                    (height - 1, queries[batch], children[batch], distances[batch])
                )
