"""Byte-level BPE that applies merges across a corpus instead of one word at a time.

Each task extracts the distinct words from a few megabytes of documents and concatenates them. An
inverted index maps each mergeable token pair to its positions. Merges are then applied in rank
order, each at all of its positions at once, and only the pairs adjacent to a merged token are
reindexed. No shuffle is required.

Token ids match those of ``tiktoken``. That library is not used for encoding, but is probed once for
the characters it classifies as letters and digits, since every Unicode version adds more.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from factorloom.llm.blocks import (
    MEGABYTE,
    from_byte_buffer,
    flatten_list_array,
    build_list_array,
    map_blocks,
    pack_token_ids,
    python_values,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
    sorted_distinct,
)
from factorloom.llm.corpus import select_texts
from factorloom.llm.segments import SPLIT_PATTERN, SegmentEncoder, concat_lists

_BLOCK_BYTES = 4 * MEGABYTE


class Vocabulary:
    """Tokens indexed by rank, which is also their id. A pair merges if it forms another token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Sentinel one past the last rank, marking both unmergeable pairs and absent tokens.
        self.none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(self.none)), pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._ranks = np.array([*merges.values(), self.none], np.int32)

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``none`` if the pair is unmergeable."""
        return self._ranks[self._pairs.get_indexer(np.int64(left) << 32 | right)]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    Null and empty texts produce no ids. Merges are applied to ``block_bytes`` of text at a time.
    Larger blocks trade memory for speed and never change the result.
    """
    encoder = _build_encoder(vocabulary)

    def encode_block(block: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        return block["doc_id"], encoder(block["text"])

    return map_blocks(
        select_texts(docs), encode_block, "doc_id long, ids array<int>", block_bytes
    )


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null lists are treated as empty; unknown ids raise an error."""
    tokens = vocabulary.tokens

    @arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        return _decode_to_bytes(batch, tokens)

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize as in ``encode``, also returning the ``packed`` ids and their ``decoded`` bytes.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decoded`` uses two.
    """
    encoder = _build_encoder(vocabulary)

    def encode_and_decode(block: pa.RecordBatch) -> tuple[pa.Array, ...]:
        ids = encoder(block["text"])
        return (
            block["doc_id"],
            ids,
            pack_token_ids(ids),
            _decode_to_bytes(ids, vocabulary.tokens),
        )

    schema = "doc_id long, ids array<int>, packed binary, decoded binary"
    return map_blocks(select_texts(docs), encode_and_decode, schema, _BLOCK_BYTES)


@cache
def _build_split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its letter and digit classes pinned to match ``tiktoken``."""
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([byte]): byte for byte in range(256)}

    def pin_char_class(pattern: str, ascii_ranges: str) -> str:
        probe = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(probe.decode(probe.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(pattern, all_chars))
        shared = (
            f"[{pattern}--[{_to_char_ranges(regex_chars - tiktoken_chars)}]]"
            if regex_chars - tiktoken_chars
            else pattern
        )
        return (
            f"[{ascii_ranges}{shared}{_to_char_ranges(tiktoken_chars - regex_chars)}]"
        )

    classes = {
        pattern: pin_char_class(pattern, ranges)
        for pattern, ranges in ((r"\p{L}", "a-zA-Z"), (r"\p{N}", "0-9"))
    }
    return "(?V1)" + regex.sub(
        r"\\p\{.\}", lambda match: classes[match[0]], SPLIT_PATTERN
    )


def _to_char_ranges(characters: set[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)), int)
    runs = np.split(
        code_points, find_run_starts(code_points - np.arange(len(code_points)))
    )[1:]
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)


def _build_encoder(vocabulary: Vocabulary) -> SegmentEncoder:
    pattern = _build_split_pattern()

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(pattern).findall
        matches = pa.array(
            map(pretokenize, python_values(segments)), pa.list_(pa.string())
        )
        words = matches.values.cast(pa.large_binary()).dictionary_encode()
        ids = _MergeState(words.dictionary, vocabulary).run()
        return concat_lists(ids.take(words.indices), matches.offsets)

    return SegmentEncoder(encode_segments)


def _decode_to_bytes(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    values, offsets = flatten_list_array(ids)
    token_bytes = tokens.take(
        pa.array(values, mask=(values < 0) | (values >= len(tokens)))
    )
    if token_bytes.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, byte_offsets = to_byte_buffer(token_bytes)
    return from_byte_buffer(data, byte_offsets[offsets]).cast(pa.binary())


class _PairIndex:
    """An inverted index from merge rank to the positions of mergeable token pairs."""

    def __init__(self, sentinel: int):
        self._none = sentinel
        self._postings: dict[int, list[np.ndarray]] = {}
        self._queue: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != self._none)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        starts = find_run_starts(ranks)
        spans = pairwise([*starts.tolist(), len(ranks)])
        for rank, (start, stop) in zip(ranks[starts].tolist(), spans):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._queue, rank)
            self._postings[rank].append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the index is empty."""
        while self._queue:
            rank = heapq.heappop(self._queue)
            yield rank, sorted_distinct(np.concatenate(self._postings.pop(rank)))


class _MergeState:
    """Distinct words stored as one linked list of tokens, indexed by each token's first byte."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_byte_buffer(words)
        self.vocabulary = vocabulary
        self.gaps = offsets + np.arange(len(offsets))
        self.ids = np.insert(vocabulary.byte_ids[data], offsets, vocabulary.none)

        # Words already in the vocabulary map directly to one token and skip merging.
        word_ids = pc.index_in(words, vocabulary.tokens).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(word_ids >= 0)
        self.ids[concat_ranges(self.gaps[in_vocab] + 1, np.diff(offsets)[in_vocab])] = (
            vocabulary.none
        )
        self.ids[self.gaps[in_vocab] + 1] = word_ids[in_vocab]

        positions = np.arange(len(self.ids), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.index = _PairIndex(vocabulary.none)
        for chunk in np.array_split(positions[:-1], len(positions) // MEGABYTE + 1):
            self.index.add(
                chunk, vocabulary.merged(self.ids[chunk], self.ids[chunk + 1])
            )

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token ids of each word."""
        token_lengths = pc.binary_length(self.vocabulary.tokens).to_pylist()
        for rank, positions in self.index.drain():
            # Drop stale entries: once either token has merged, the pair spans different bytes.
            positions = positions[self.ids[positions] != self.vocabulary.none]
            positions = positions[
                self.ids[self.after[positions]] != self.vocabulary.none
            ]
            positions = positions[
                self.after[self.after[positions]] - positions == token_lengths[rank]
            ]
            if len(positions):
                self._merge(rank, positions)
        token_positions = np.flatnonzero(self.ids != self.vocabulary.none)
        return build_list_array(
            self.ids[token_positions], np.searchsorted(token_positions, self.gaps)
        )

    def _merge(self, rank: int, candidates: np.ndarray) -> None:
        positions = self._without_overlaps(candidates)
        left = self.before[positions]
        right = self.after[self.after[positions]]
        left_ids = self.ids[left]
        adjacent = np.flatnonzero(right[:-1] == positions[1:])
        left[adjacent + 1], left_ids[adjacent + 1] = positions[adjacent], rank
        left_ranks = self.vocabulary.merged(left_ids, rank)
        right_ranks = self.vocabulary.merged(rank, self.ids[right])

        # Ranks not produced by BPE training can create a lower-ranked pair that must merge first.
        has_lower_rank = np.minimum(left_ranks, right_ranks) < rank
        batch = slice(has_lower_rank.argmax() + 1 if has_lower_rank.any() else None)
        positions, right = positions[batch], right[batch]
        if batch.stop:
            deferred = candidates[candidates > positions[-1]]
            self.index.add(deferred, np.full(len(deferred), rank))

        self.ids[self.after[positions]] = self.vocabulary.none
        self.ids[positions], self.after[positions], self.before[right] = (
            rank,
            right,
            positions,
        )
        affected = np.concatenate((left[batch], positions))
        self.index.add(
            affected, np.concatenate((left_ranks[batch], right_ranks[batch]))
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, where pairs overlap (e.g. in repeated letters)."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(np.where(np.r_[False, overlaps], 0, indices))
        return positions[(indices - run_starts) % 2 == 0]
