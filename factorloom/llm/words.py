"""Tokenize a block of texts into an array of 64-bit word hashes."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.llm.blocks import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    python_values,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_NGRAMS_PER_BATCH = 1 << 18

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana
# and the Han ideographs. Each pair is a half-open range of code points.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),
        (0x1000, 0x10A0),
        (0x1780, 0x1800),
        (0x3040, 0x3100),
        (0x3400, 0xA000),
        (0xF900, 0xFB00),
        (0x20000, 0x40000),
    ]
)


class HashedWords(NamedTuple):
    """Word hashes in text order. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(np.diff(self.offsets))


class WordNgrams:
    """Index of the phrases' n-grams of ``size`` words. A shorter phrase is a single n-gram."""

    def __init__(self, phrases: HashedWords, size: int):
        self.phrases = phrases
        self.n_words = np.diff(phrases.offsets)
        self._sizes = np.clip(self.n_words, 1, size)
        self._n_runs = self.n_words - self._sizes + 1
        self._firsts = lengths_to_offsets(self._n_runs)
        starts = concat_ranges(phrases.offsets[:-1], self._n_runs)
        ends = starts + self._sizes.repeat(self._n_runs)
        ngram_hashes = hash_spans(phrases.hashes.view(np.uint64), starts, ends)
        self._codes, unique_hashes = pd.factorize(ngram_hashes)
        self._hashes = pd.Index(unique_hashes)

    def overlaps(
        self,
        phrase_ids: np.ndarray,
        text: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each phrase's words covered by n-grams found in its text span.

        An empty phrase scores 1.
        """
        occurrences = self._places(text, np.unique(self._sizes[phrase_ids]))
        n_words = self.n_words[phrase_ids]
        n_ngrams = self._n_runs[phrase_ids]
        n_covered = np.zeros(len(phrase_ids))
        for batch in slice_by_size(n_ngrams, _NGRAMS_PER_BATCH):
            parent_idx = batch.start + lengths_to_parent_indices(n_ngrams[batch])
            ngram_idx = concat_ranges(self._firsts[phrase_ids[batch]], n_ngrams[batch])
            codes = self._codes[ngram_idx] << 32
            sizes = self._sizes[phrase_ids[parent_idx]]
            next_positions = (
                occurrences[np.searchsorted(occurrences, codes + starts[parent_idx])]
                - codes
            )
            matches = np.flatnonzero(next_positions + sizes <= ends[parent_idx])
            # Count only the words not already covered by the previous matching n-gram.
            n_added = np.diff(ngram_idx[matches], prepend=0)
            first_matches = find_run_starts(parent_idx[matches])
            n_added[first_matches] = sizes[matches[first_matches]]
            np.add.at(
                n_covered, parent_idx[matches], np.minimum(n_added, sizes[matches])
            )
        return np.divide(
            n_covered, n_words, out=np.ones(len(phrase_ids)), where=n_words > 0
        )

    def _places(self, text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return n-gram occurrences as sorted, packed (code, position) keys, ending in a sentinel."""
        occurrences = [np.array([1 << 62])]
        for size in sizes:
            starts = np.arange(len(text) - size + 1)
            ngram_hashes = hash_spans(text.view(np.uint64), starts, starts + size)
            codes = self._hashes.get_indexer(ngram_hashes)
            occurrences.append((codes << 32 | starts)[codes >= 0])
        return np.sort(np.concatenate(occurrences))


def tokenize_whitespace(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the tokens without normalizing them."""
    data = np.frombuffer(
        b" ".join(python_values(texts.cast(pa.large_binary()))), np.uint8
    )
    starts, ends, offsets = _find_word_boundaries(
        ~is_space(data), pc.binary_length(texts).to_numpy()
    )
    return HashedWords(hash_spans(data, starts, ends), offsets)


def tokenize_casefolded(texts: pa.Array) -> HashedWords:
    """Hash case-folded alphanumeric tokens, one per character in scripts without spaces."""
    code_points, starts, ends, offsets = _folded(texts)
    return HashedWords(hash_spans(code_points, starts, ends), offsets)


def tokenize_with_stems(
    texts: pa.Array, stem_length: int
) -> tuple[HashedWords, np.ndarray]:
    """Return the ``tokenize_casefolded`` words and a hash of each word's prefix (its stem).

    Stem hashes are bit-inverted to distinguish them from whole-word hashes.
    """
    code_points, starts, ends, offsets = _folded(texts)
    words, stems = hash_spans(
        code_points, starts, np.array([ends, np.minimum(ends, starts + stem_length)])
    )
    return HashedWords(words, offsets), ~stems


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute position-independent polynomial hashes of unsigned ``symbols[start:end]`` spans."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers[:-1] * symbols, out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(symbols), 1 << 64))
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts]) * powers[-1 - starts] * inverse_power
    )
    hashes ^= hashes >> np.uint64(29)
    return (hashes * np.uint64(_HASH_BASE)).view(np.int64)


def _folded(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the joined texts' lowercase code points and their ``_find_word_boundaries`` arrays."""
    # Sharp s uppercases to "SS", so normalize it to "ss".
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    code_points = np.frombuffer(
        " ".join(python_values(texts)).encode("utf-32-le"), "<u4"
    )
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
    in_word = np.strings.isalnum(alphabet).take(code_points)
    unspaced_idx = np.flatnonzero(code_points >= _UNSPACED_SCRIPT_RANGES[0])
    unspaced_idx = unspaced_idx[
        in_word[unspaced_idx]
        & (
            np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points[unspaced_idx], "right")
            % 2
            == 1
        )
    ]
    return code_points, *_find_word_boundaries(
        in_word, pc.utf8_length(texts).to_numpy(), unspaced_idx
    )


def _find_word_boundaries(
    in_word: np.ndarray, lengths: np.ndarray, unspaced_idx: np.ndarray | tuple = ()
) -> tuple[np.ndarray, ...]:
    """Return word starts, word ends and the index of each text's first word.

    Texts must be joined by a single separator. Each symbol at ``unspaced_idx`` is a separate word.
    """
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    if len(unspaced_idx):
        edges = np.sort(
            np.r_[
                edges,
                np.setdiff1d(np.r_[unspaced_idx, unspaced_idx + 1], edges).repeat(2),
            ]
        )
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, lengths_to_offsets(lengths + 1))
