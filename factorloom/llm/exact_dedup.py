"""Exact deduplication by progressive blocking, using only DataFrame functions.

Texts are duplicates if they are identical after collapsing each whitespace run to one space. A
first pass computes two blocking keys per document: its length and a hash of its prefix. Documents
with a unique length are ruled out first, then those with a unique prefix for their length. Only the
remaining candidates are hashed in full. Text is never shuffled, and groups of any size are
partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from factorloom.llm.corpus import deduplicate_by_doc_id, select_texts, exclude_documents
from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import materialize

PREFIX_CHARS = 256
SIEVE_WORDS = 1 << 20

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)
"""


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. Null becomes an empty string."""
    # Skip single spaces, which are by far the most common runs and need no replacement.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 digest of the normalized text, used for the final comparison."""
    return sha2(normalize_whitespace(text), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, bloom_words: int = SIEVE_WORDS
) -> DataFrame:
    """Return ``keep_id`` (lowest id with equal text), ``group_size`` and ``kept`` per ``doc_id``.

    Null and empty texts match each other, but not whitespace-only texts. Ids are deduplicated with
    ``deduplicate_by_doc_id``. ``prefix_chars`` and ``bloom_words`` only affect how many texts are
    hashed in full.
    """
    docs = select_texts(deduplicate_by_doc_id(docs))
    blocking_keys = _compute_blocking_keys(docs, prefix_chars)
    duplicates = _copies(docs, blocking_keys, bloom_words)
    keep_id = coalesce("keep_id", "doc_id")
    return blocking_keys.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest ``doc_id`` in each group unchanged."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = _copies(
        select_texts(docs),
        _compute_blocking_keys(select_texts(docs), PREFIX_CHARS),
        SIEVE_WORDS,
    )
    return exclude_documents(docs, duplicates.filter("doc_id != keep_id"))


def _compute_blocking_keys(docs: DataFrame, prefix_chars: int) -> DataFrame:
    normalized = docs.select("doc_id", normalize_whitespace("text").alias("text"))
    length = octet_length("text")
    prefix_hash = xxhash64(substring("text", 1, prefix_chars))
    return materialize(
        normalized.select("doc_id", length.alias("length"), prefix_hash.alias("prefix"))
    )


def _copies(docs: DataFrame, blocking_keys: DataFrame, bloom_words: int) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents that have a duplicate."""
    same_length = _find_duplicate_groups(blocking_keys, "length").select(
        *blocking_keys.columns
    )
    same_prefix = _find_duplicate_groups(same_length, "length", "prefix")
    candidates = _bloom_filter_documents(docs, same_prefix, bloom_words)
    digests = materialize(
        candidates.select("doc_id", unhex(text_digest("text")).alias("digest"))
    )
    return _find_duplicate_groups(digests, "digest").drop("digest")


def _find_duplicate_groups(rows: DataFrame, *key: str) -> DataFrame:
    """Return the rows with duplicate keys, annotated with their group's lowest id and size."""
    groups = rows.groupBy(*key).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return join_lookup(rows, groups.filter("group_size > 1"), key)


def _bloom_filter_documents(
    docs: DataFrame, candidates: DataFrame, words: int
) -> DataFrame:
    """Select the candidate documents with a Bloom filter, without shuffling any text.

    Candidate ids set bits in a table of at most ``words`` rows, which is safe to broadcast. A false
    positive only costs an extra full-text hash, which then shows that the document is unique.
    """
    word_index = pmod(shiftright(xxhash64("doc_id"), 6), lit(words)).alias("word")
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bloom_filter = candidates.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = docs.select("*", word_index).join(
        broadcast(materialize(bloom_filter)), "word"
    )
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0)
