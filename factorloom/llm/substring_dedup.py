"""Exact substring deduplication across documents using super-k-mer partitioning.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of the word
n-grams it contains. Identical windows share a minimiser, as do most adjacent windows. Such a run of
adjacent windows forms a super-k-mer, which is shuffled to the minimiser's bucket as one packed
string. Each bucket sorts windows by their actual words, so hash collisions cannot cause removals.

Super-k-mers whose minimiser occurs in only one document skip the shuffle, as do nearly all texts
that contain only such super-k-mers. Skewed minimisers are salted across several buckets, and the
earliest occurrences from those buckets are compared by SHA-256 in a second pass.
"""

import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from factorloom.llm.blocks import (
    flatten_list_array,
    map_blocks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    python_values,
    concat_ranges,
    to_byte_buffer,
    find_run_starts,
)
from factorloom.llm.corpus import deduplicate_by_doc_id, select_texts
from factorloom.llm.words import hash_spans, tokenize_whitespace
from factorloom.operators.bloom import BloomFilter
from factorloom.sources.scratch import materialize, materialize_with_metrics

WITHOUT_REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead AS n,
           string_agg(word, ' ') OVER ahead AS content
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word, n = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS seen
    FROM windows
), covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser_words: int = 10,
    bucket_size: int = 1000,
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the ``removed`` word index ranges, and the remaining ``text`` with its original
    spacing. Texts shorter than a window are unchanged, nulls become empty strings, and repetition
    within a single document does not trigger removal. Document ids are handled as in
    ``deduplicate_by_doc_id``.

    ``minimiser_words`` and ``bucket_size`` (super-k-mers per bucket) never affect the result.
    """
    docs = select_texts(deduplicate_by_doc_id(docs))
    super_kmers = materialize(
        _find_super_kmers(docs, window, min(minimiser_words, window))
    )
    routed, (n_routed,) = materialize_with_metrics(
        _route_super_kmers(super_kmers, bucket_size), count("*")
    )
    bloom_filter = BloomFilter.of(routed, ["doc_id"], n_routed)
    candidates = bloom_filter.may_match(docs)
    packed = _pack_super_kmers(candidates, routed.hint("merge"), window)

    def find_bucket_repeats(bucket: pa.Table) -> pa.Table:
        return _repeats(bucket.combine_chunks().to_batches()[0], window)

    schema = "doc_id long, start long, end long, digest binary"
    spans = packed.groupBy("bucket").applyInArrow(find_bucket_repeats, schema)
    is_confirmed = col("digest").isNull()
    by_digest = Window.partitionBy("digest", when(is_confirmed, col("doc_id")))
    is_repeat = is_confirmed | (col("doc_id") > F.min("doc_id").over(by_digest))
    repeats = spans.withColumn("is_repeat", is_repeat).filter("is_repeat")
    cuts = repeats.groupBy("doc_id").agg(
        collect_list(array("start", "end")).alias("cuts")
    )
    with_cuts = candidates.join(
        cuts.withColumn("cuts", flatten("cuts")), "doc_id", "left"
    )
    return _apply_cuts(
        with_cuts.unionByName(bloom_filter.cannot_match(docs), allowMissingColumns=True)
    )


def _find_super_kmers(docs: DataFrame, window: int, minimiser_words: int) -> DataFrame:
    """Return each super-k-mer's ``doc_id``, ``minimiser``, first word index and window count."""

    def scan_block(block: pa.RecordBatch) -> tuple:
        words = tokenize_whitespace(block["text"])
        n_windows = np.maximum(0, np.diff(words.offsets) - window + 1)
        rows = lengths_to_parent_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        ngram_starts = np.arange(len(words.hashes) - minimiser_words + 1)
        hashes = hash_spans(
            words.hashes.view(np.uint64), ngram_starts, ngram_starts + minimiser_words
        )
        minimisers = _sliding_minimum(hashes, window - minimiser_words + 1)[starts]

        # Cap the run length, since periodic text can keep the same minimiser indefinitely.
        run_starts = find_run_starts(rows, minimisers)
        index_in_run = concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(rows))
        )
        splits = np.flatnonzero(index_in_run % window == 0)
        doc_ids = block["doc_id"].take(rows[splits])
        sizes = np.diff(splits, append=len(rows))
        return (
            doc_ids,
            minimisers[splits],
            starts[splits] - words.offsets[rows[splits]],
            sizes,
        )

    return map_blocks(
        docs, scan_block, "doc_id long, minimiser long, start int, n_windows int"
    )


def _route_super_kmers(super_kmers: DataFrame, bucket_size: int) -> DataFrame:
    """Return each document's bucket ``routes`` for super-k-mers with a cross-document minimiser."""
    n = count("*").alias("n")
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared = super_kmers.groupBy("minimiser").agg(n, is_shared).filter("is_shared")
    # Materialize first: AQE only splits a skewed key when both join sides are plain scans.
    shared = materialize(shared.drop("is_shared"))
    n_buckets = math.ceil((shared.agg(F.sum("n")).first()[0] or 1) / bucket_size)

    # Cap the salt count at sqrt(n) so second-pass groups are never larger than first-pass groups.
    n_salts = ceil(least(col("n") / bucket_size, sqrt("n")))
    salt = pmod(xxhash64("doc_id", "start"), n_salts)
    bucket = pmod(xxhash64("minimiser", salt), lit(n_buckets))
    route = struct(
        "start", "n_windows", bucket.alias("bucket"), (n_salts > 1).alias("is_salted")
    )
    routed = super_kmers.join(shared, "minimiser")
    return routed.groupBy("doc_id").agg(collect_list(route).alias("routes"))


def _pack_super_kmers(docs: DataFrame, routed: DataFrame, window: int) -> DataFrame:
    """Serialize each routed super-k-mer as a string of ``words`` separated by single spaces."""

    def pack_block(block: pa.RecordBatch) -> tuple:
        word_lists = [
            text.split()
            for text in python_values(block["text"].cast(pa.large_binary()))
        ]
        rows = pc.list_parent_indices(block["routes"])
        start, n_windows, bucket, is_salted = pc.list_flatten(block["routes"]).flatten()
        spans = zip(
            *(column.to_numpy().tolist() for column in (rows, start, n_windows))
        )
        words = [
            b" ".join(word_lists[row][first : first + n + window - 1])
            for row, first, n in spans
        ]
        return bucket, is_salted, block["doc_id"].take(rows), start, words

    schema = "bucket long, is_salted boolean, doc_id long, start int, words binary"
    return map_blocks(docs.join(routed, "doc_id"), pack_block, schema)


def _repeats(bucket: pa.RecordBatch, window: int) -> pa.Table:
    """Return the bucket's word ranges that occur in an earlier document, with a null ``digest``.

    The remaining windows of salted minimisers may have an earlier occurrence in another bucket, so
    they are appended with their digests for the second pass.
    """
    word_lists = pc.split_pattern(bucket["words"], " ")
    offsets = word_lists.offsets.to_numpy()
    n_windows = np.diff(offsets) - window + 1
    rows = lengths_to_parent_indices(n_windows)
    positions = concat_ranges(offsets[:-1], n_windows)
    ranks = _rank_windows(
        word_lists.values.dictionary_encode().indices.to_numpy(), window
    )[positions]

    doc_ids = bucket["doc_id"].to_numpy()[rows]
    starts = bucket["start"].to_numpy()[rows] + positions - offsets[rows]
    min_doc_ids = np.full(len(word_lists.values), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_repeat = doc_ids > min_doc_ids[ranks]

    run_starts = find_run_starts(rows, is_repeat)
    run_ends = (np.append(run_starts[1:], len(rows)) - 1)[is_repeat[run_starts]]
    run_starts = run_starts[is_repeat[run_starts]]
    is_salted = bucket["is_salted"].to_numpy(zero_copy_only=False)
    unresolved = np.flatnonzero(is_salted[rows] & ~is_repeat)
    digests = [None] * len(run_starts) + _hash_windows(
        word_lists.values, positions[unresolved], window
    )
    return pa.table(
        {
            "doc_id": doc_ids[np.r_[run_starts, unresolved]],
            "start": starts[np.r_[run_starts, unresolved]],
            "end": starts[np.r_[run_ends, unresolved]] + window,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _rank_windows(word_ids: np.ndarray, window: int) -> np.ndarray:
    """Rank all windows by prefix doubling, so ranks are equal exactly when the windows are."""
    ranks, width = word_ids.astype(np.int64), 1
    while width < window:
        step = min(width, window - width)
        _, ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)
        width += step
    return ranks


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _hash_windows(words: pa.Array, starts: np.ndarray, window: int) -> list[bytes]:
    """Return the SHA-256 of each window at ``starts``, hashing word lengths and then word bytes."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets).astype("<u4").tobytes()
    word_bytes = data.tobytes()
    spans = zip(
        starts.tolist(), offsets[starts].tolist(), offsets[starts + window].tolist()
    )
    return [
        hashlib.sha256(
            lengths[4 * index : 4 * (index + window)] + word_bytes[start:end]
        ).digest()
        for index, start, end in spans
    ]


def _apply_cuts(docs: DataFrame) -> DataFrame:
    """Remove ``cuts``, a flat list of possibly overlapping start/end pairs, from each ``text``."""

    def cut_block(block: pa.RecordBatch) -> tuple:
        texts = python_values(block["text"])
        n_words = np.array([len(text.encode().split()) for text in texts])
        n_removed = np.zeros_like(n_words)
        removed = [[] for _ in texts]
        cuts, offsets = flatten_list_array(block["cuts"])
        for row in np.flatnonzero(np.diff(offsets)):
            is_removed = np.zeros(n_words[row], bool)
            for start, end in (
                cuts[offsets[row] : offsets[row + 1]].reshape(-1, 2).tolist()
            ):
                is_removed[start:end] = True
            word_bounds = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            n_removed[row], removed[row] = is_removed.sum(), list(
                zip(word_bounds[::2], word_bounds[1::2])
            )
            texts[row] = _remove_word_ranges(texts[row], word_bounds)
        return block["doc_id"], n_words, n_removed, removed, texts

    ranges_type = "array<struct<start: long, end: long>>"
    schema = (
        f"doc_id long, n_words long, n_removed long, removed {ranges_type}, text string"
    )
    return map_blocks(docs, cut_block, schema)


def _remove_word_ranges(text: str, word_bounds: list[int]) -> str:
    """Remove the words in each start/end pair of ``word_bounds`` and their trailing whitespace."""
    offsets = lengths_to_offsets(list(map(len, _WORD_AND_SPACE.findall(text))))
    char_bounds = [0, *(offsets[word_bounds] + len(text) - offsets[-1]), len(text)]
    return "".join(
        text[start:end] for start, end in zip(char_bounds[::2], char_bounds[1::2])
    )
