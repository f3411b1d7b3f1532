"""Threshold retrieval from an inverted index using block-max WAND, vectorized across queries.

WAND (Broder et al., 2003) keeps one cursor on each query term's posting list. With the cursors
sorted by entry, the pivot is the first cursor at which the cumulative upper bound reaches the
threshold, and all earlier entries are skipped without scoring. Block-max WAND (Ding and Suel, 2011)
takes those bounds from short blocks of postings. Here the blocks of all terms are aligned to the
same entry ranges (Dimopoulos et al., 2013), so a range whose block maxima sum to less than the
threshold is pruned without opening a cursor.

Frequent terms have a block in every range, and passages contain dozens of such terms. The index
therefore has two tiers (Rossi et al., 2013): their postings are stored in the second tier and are
only used to finish scoring candidates.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from factorloom.llm.blocks import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)

_BLOCK_SIZE = 8
_MAX_CURSORS = 1 << 18
_NO_PIVOT = 1 << 62

# Maximum total impact of an entry's second-tier postings, as a fraction of the threshold.
_SECOND_TIER_SHARE = 0.6


class TieredIndex:
    """Two-tier index of (term hash, entry ID, impact) postings with a fixed score threshold."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: int,
    ):
        terms, hashes = pd.factorize(terms)
        self.terms = pd.Index(hashes)
        self._threshold = threshold
        self._reserve = int(_SECOND_TIER_SHARE * threshold)

        order = np.lexsort((-np.bincount(terms)[terms], entries))
        terms = terms[order]
        entries = entries[order]
        impacts = impacts[order]
        prefix_sums = lengths_to_offsets(impacts)
        in_second_tier = (
            prefix_sums[1:]
            - prefix_sums[lengths_to_offsets(np.bincount(entries))[entries]]
            <= self._reserve
        )
        self._first = BlockMaxIndex(
            terms[~in_second_tier], entries[~in_second_tier], impacts[~in_second_tier]
        )
        self._first_terms = self._first.terms.get_indexer(np.arange(len(hashes)))
        self._second_terms = terms[in_second_tier]
        self._second_impacts = impacts[in_second_tier]
        self._second_starts = lengths_to_offsets(
            np.bincount(entries[in_second_tier], minlength=entries[-1] + 1)
        )

    def search(self, queries: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return all hits that reach the threshold as three rows: query IDs, entry IDs and scores.

        The inputs must be sorted, distinct pairs of a query ID and an index into ``self.terms``.
        """
        hits = [np.zeros((3, 0), np.int64)]
        query_keys = queries << 32 | terms
        first_tier_terms = self._first_terms[terms]
        first_tier_pairs = (
            queries[first_tier_terms >= 0],
            first_tier_terms[first_tier_terms >= 0],
        )
        first_tier_threshold = self._threshold - self._reserve
        for query_ids, entries, scores in self._first.search(
            *first_tier_pairs, first_tier_threshold
        ):
            starts = self._second_starts[entries]
            lengths = self._second_starts[entries + 1] - starts
            candidate_idx = lengths_to_parent_indices(lengths)
            posting_idx = concat_ranges(starts, lengths)
            lookup_keys = (
                query_ids[candidate_idx] << 32 | self._second_terms[posting_idx]
            )
            in_query = (
                query_keys.take(np.searchsorted(query_keys, lookup_keys), mode="clip")
                == lookup_keys
            )
            np.add.at(
                scores,
                candidate_idx[in_query],
                self._second_impacts[posting_idx[in_query]],
            )
            hits.append(
                np.stack([query_ids, entries, scores])[:, scores >= self._threshold]
            )
        return np.hstack(hits)


class BlockMaxIndex:
    """Block-max index of (term hash, entry ID, impact) postings. Integer impacts keep sums exact."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order]
        self._impacts = impacts[order]
        self._n_ranges = int(entries.max(initial=0)) // _BLOCK_SIZE + 1

        self._block_starts = find_run_starts(terms, self._entries // _BLOCK_SIZE)
        self._block_ranges = self._entries[self._block_starts] // _BLOCK_SIZE
        self._block_maxima = np.maximum.reduceat(self._impacts, self._block_starts)
        self._block_members = np.add.reduceat(
            1 << self._entries % _BLOCK_SIZE, self._block_starts
        )

        self._term_starts = find_run_starts(terms[self._block_starts])
        self._term_blocks = np.diff(self._term_starts, append=len(self._block_starts))
        self.terms = pd.Index(terms[self._block_starts[self._term_starts]])

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> Iterator[tuple]:
        """Yield batches of query IDs, entry IDs and scores for hits reaching a positive threshold.

        The inputs must be distinct pairs of a query ID and an index into ``self.terms``, sorted by
        query ID.
        """
        n_terms = np.bincount(queries)
        offsets = lengths_to_offsets(n_terms)
        blocks_per_query = np.bincount(queries, self._term_blocks[terms]).astype(
            np.int64
        )
        for batch in slice_by_size(blocks_per_query, _MAX_CURSORS):
            pairs = slice(offsets[batch.start], offsets[batch.stop])
            cursors = self._live_blocks(
                queries[pairs] - batch.start, terms[pairs], threshold
            )
            for query_ids, entries, scores in self._pivot(*cursors, threshold):
                yield batch.start + query_ids, entries, scores

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, block) pairs for the ranges whose summed block maxima reach the threshold.

        Only ranges that contain a query term are summed, so other entries add no cost.
        """
        blocks = concat_ranges(self._term_starts[terms], self._term_blocks[terms])
        queries = queries.repeat(self._term_blocks[terms])
        query_range_ids, _ = pd.factorize(
            queries * self._n_ranges + self._block_ranges[blocks]
        )
        is_live = np.bincount(query_range_ids, self._block_maxima[blocks]) >= threshold
        live_idx = np.flatnonzero(is_live[query_range_ids])
        return queries[live_idx], blocks[live_idx]

    def _pivot(
        self, queries: np.ndarray, blocks: np.ndarray, threshold: int
    ) -> Iterator[tuple]:
        """Run WAND on all live ranges of all queries at once, with one cursor per block."""
        stride = self._n_ranges * _BLOCK_SIZE
        cursors = self._block_starts[blocks]
        while len(cursors):
            keys = queries * stride + self._entries[cursors]
            order = np.argsort(keys)
            keys = keys[order]
            queries = queries[order]
            blocks = blocks[order]
            cursors = cursors[order]
            range_starts = find_run_starts(keys // _BLOCK_SIZE)
            sizes = np.diff(range_starts, append=len(keys))

            bounds = lengths_to_offsets(self._block_maxima[blocks])
            meets_threshold = (
                bounds[1:] - bounds[range_starts].repeat(sizes) >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, keys, _NO_PIVOT), range_starts
            )
            is_aligned = (keys[range_starts] == pivots).repeat(sizes)
            pivots = pivots.repeat(sizes)

            scored_idx = np.flatnonzero(is_aligned & (keys == pivots))
            entry_starts = find_run_starts(keys[scored_idx])
            scores = np.add.reduceat(self._impacts[cursors[scored_idx]], entry_starts)
            hits = keys[scored_idx[entry_starts]][scores >= threshold]
            yield *np.divmod(hits, stride), scores[scores >= threshold]

            # Advance the cursors to the pivot, or past it once it has been scored.
            targets = np.maximum(keys % _BLOCK_SIZE, pivots % _BLOCK_SIZE + is_aligned)
            bitmaps = self._block_members[blocks]
            cursors = self._block_starts[blocks] + np.bitwise_count(
                bitmaps & ((1 << targets) - 1)
            )
            active_idx = np.flatnonzero(
                (pivots != _NO_PIVOT) & (bitmaps >> targets != 0)
            )
            queries = queries[active_idx]
            blocks = blocks[active_idx]
            cursors = cursors[active_idx]
