"""Cache tokenization so that each distinct word is encoded only once per task.

Byte-level tokenizers pre-tokenize text with ``SPLIT_PATTERN``. The pattern has no lookbehind, and no
match continues from a letter to a non-letter or from non-whitespace to whitespace. Texts can
therefore be split at these boundaries with byte comparisons, and the segments encoded independently.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.blocks import from_byte_buffer, to_byte_buffer
from factorloom.llm.words import is_space

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


class SegmentEncoder:
    """Tokenizes texts by applying ``encode_fn`` to their segments, caching up to ``memory`` segments."""

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.ListArray], memory: int = 1_000_000
    ):
        self._encode, self._memory = encode_fn, memory
        self._segments = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        data, offsets = to_byte_buffer(texts)
        boundaries = _find_safe_boundaries(data, offsets)
        segments = from_byte_buffer(data, boundaries).dictionary_encode()
        encoded = self._ids_of(segments.dictionary).take(segments.indices)
        return concat_lists(encoded, np.searchsorted(boundaries, offsets))

    def _ids_of(self, distinct_segments: pa.Array) -> pa.ListArray:
        # Look up the cached segments in the incoming ones, rather than the reverse, to build the
        # smaller hash table.
        matches = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        new_segments = distinct_segments.take(cache_misses)
        token_ids = pa.concat_arrays(
            [self._ids, self._encode(new_segments.cast(pa.large_string()))]
        )
        if len(token_ids) <= self._memory:
            self._segments, self._ids = (
                pa.concat_arrays([self._segments, new_segments]),
                token_ids,
            )
        return token_ids.take(cache_indices)


def concat_lists(
    lists: pa.ListArray, boundaries: np.ndarray | pa.Array
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)


def _find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus byte offsets where a ``SPLIT_PATTERN`` match is guaranteed to end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_offsets = 2 + np.flatnonzero(
        is_space(data[2:]) & (data[1:-1] > 0x20) & ~is_letter[1:-1]
    )
    preceding_bytes = (
        data[space_offsets - 2].astype(np.uint16) << 8 | data[space_offsets - 1]
    )
    is_boundary[space_offsets] = ~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
