"""Detect benchmark items in training documents using BM25 retrieval and n-gram verification.

Spark computes BM25 weights for the items' terms. The postings are sent to the tasks as a
``TieredIndex``, which is queried with every passage of every document. Retrieval ignores word
order, so each hit is then verified by the n-gram overlap of the item's question and answer with the
text around the passage. Documents are never shuffled.

Scores are normalized by the indexed text's score against itself, so one threshold works for items
of any length. Long items are indexed in parts that each fit within the overlap of two passages.
Questions are also indexed separately so that a long answer cannot dominate the score.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from factorloom.llm.blocks import (
    flatten_list_array,
    build_list_array,
    map_blocks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_run_starts,
    sorted_distinct,
)
from factorloom.llm.corpus import (
    deduplicate_by_doc_id,
    null_to_empty,
    select_texts,
    exclude_documents,
)
from factorloom.llm.wand import TieredIndex
from factorloom.llm.words import WordNgrams, HashedWords, tokenize_casefolded
from factorloom.operators.joins import join_lookup
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.scratch import materialize

MAX_INDEX_WORDS = 5_000_000

_LEAKS_SCHEMA = "doc_id long, item_id long, bm25 double, question_overlap double, answer_overlap double"
_SCORE_SCALE = 1 << 24


@dataclass(frozen=True)
class MatchingConfig:
    """Configuration for ``find_leaks``.

    Passages are ``2 * stride_words`` long and overlap by half. Each retrieves the items scoring at
    least ``min_score``. Question and answer overlap are the fractions of their words covered by
    n-grams of length ``gram_words`` found in the document. An item has leaked if both overlaps
    reach ``min_overlap``, or if the question overlap reaches ``min_question_overlap`` and the
    question has at least ``min_words`` words. An item shorter than ``min_words`` in total must
    appear verbatim, with at most ``gram_words`` words between its question and its answer.
    """

    stride_words: int = 64
    k1: float = 1.2
    b: float = 0.75
    min_score: float = 0.5
    gram_words: int = 3
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_words: int = 8


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return one row per document and benchmark item found in it.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. The output columns are
    ``doc_id``, ``item_id``, ``bm25``, ``question_overlap`` and ``answer_overlap``. Matching ignores
    case and punctuation. Null and empty texts never match. A null or empty question or answer
    counts as found, but an item with no words never matches. Duplicate items count once, and
    documents are deduplicated with ``deduplicate_by_doc_id``.

    Each pass over the documents covers about ``index_words`` words of items, which bounds the
    broadcast size. Larger benchmarks are sharded and take one pass per shard, with the same result.
    """
    return _search_leaks(deduplicate_by_doc_id(docs), items, config, index_words)


def contamination(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and the ``leaks`` from ``find_leaks`` for each ``doc_id``."""
    docs = deduplicate_by_doc_id(docs)
    leaks = _search_leaks(docs, items, config, MAX_INDEX_WORDS)
    sorted_leaks = sort_array(collect_list(struct(*leaks.columns[1:]))).alias("leaks")
    doc_ids = select_texts(docs).select("doc_id")
    return doc_ids.join(
        leaks.groupBy("doc_id").agg(sorted_leaks), "doc_id", "left"
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(docs, _search_leaks(docs, items, config, MAX_INDEX_WORDS))


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a completion task, with the last third as the answer."""
    words = regexp_extract_all(null_to_empty("text"), lit(r"\S+"), 0)
    n_question_words = ceil(size(words) * 2 / 3).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(words, 1, n_question_words), " ").alias("question"),
        array_join(F.slice(words, n_question_words + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def _search_leaks(
    docs: DataFrame, items: DataFrame, config: MatchingConfig, index_words: int
) -> DataFrame:
    items = _tokenize_items(items, config)
    n_words, n_parts = items.agg(F.sum("n_words"), F.sum("n_parts")).first()
    if not n_words:
        return create_local_dataframe(
            docs.sparkSession, [], StructType.fromDDL(_LEAKS_SCHEMA)
        )
    postings = _postings(items, n_parts, n_words / n_parts, config)

    shard_col = pmod("item", lit(math.ceil(n_words / index_words)))
    shard_leaks = []
    for (shard_id,) in items.select(shard_col).distinct().collect():
        shard_tables = (
            df.filter(shard_col == shard_id).toArrow() for df in (items, postings)
        )
        shard_leaks.append(
            materialize(
                map_blocks(
                    select_texts(docs),
                    _LeakFinder(*shard_tables, config),
                    _LEAKS_SCHEMA,
                )
            )
        )
    return reduce(DataFrame.unionByName, shard_leaks)


def _tokenize_items(items: DataFrame, config: MatchingConfig) -> DataFrame:
    """Tokenize the distinct items into word hashes and materialize them, keyed by ``item``."""

    @arrow_udf("array<long>")
    def hash_words(batch: pa.Array) -> pa.Array:
        return build_list_array(*tokenize_casefolded(batch))

    text_cols = [null_to_empty(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *text_cols).distinct()
    items = items.select(
        xxhash64(*items.columns).alias("item"),
        "item_id",
        *(hash_words(name).alias(name) for name in ("question", "answer")),
    )
    n_words = size("question") + size("answer")
    size_cols = {"n_words": n_words, "n_parts": ceil(n_words / config.stride_words)}
    return materialize(items.withColumns(size_cols)).filter("n_words > 0")


def _postings(
    items: DataFrame, n_parts: int, mean_length: float, config: MatchingConfig
) -> DataFrame:
    """Compute the ``impact`` (normalized BM25 weight) of each ``term`` in each item ``part``.

    Question-only parts are numbered after the full item's and do not affect document frequency.
    """

    def count_terms(df: DataFrame, words: Column, part_offset: Column) -> DataFrame:
        n_words = size(words).alias("n")
        part_count = ceil(size(words) / config.stride_words)
        exploded_terms = posexplode(words).alias("place", "term")
        terms = df.select(
            "item", "n_parts", n_words, part_count.alias("pieces"), exploded_terms
        )
        part = (part_offset + expr("place * pieces div n")).alias("part")
        return terms.groupBy("item", part, "term").count()

    term_freqs = count_terms(items, concat("question", "answer"), lit(0))
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("spread"))
    long_questions = items.filter(
        (size("question") >= config.min_words) & (size("answer") > 0)
    )
    term_freqs = term_freqs.union(
        count_terms(long_questions, col("question"), col("n_parts"))
    )
    part_window = Window.partitionBy("item", "part")

    idf = log1p((n_parts - col("spread") + 0.5) / (col("spread") + 0.5))
    length_norm = (
        1 - config.b + config.b * F.sum("count").over(part_window) / mean_length
    )
    weight = (
        idf * col("count") * (config.k1 + 1) / (col("count") + config.k1 * length_norm)
    )
    weighted = join_lookup(term_freqs, doc_freqs, ["term"]).withColumn("weight", weight)
    impact = ceil(_SCORE_SCALE * col("weight") / F.sum("weight").over(part_window))
    return weighted.select("item", "part", "term", impact.alias("impact"))


class _LeakFinder:
    """A callable that searches a block of documents for the items in one index shard."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: MatchingConfig):
        items = items.sort_by("item").combine_chunks()
        self._matching = config
        self._item_ids = items["item_id"].chunk(0)
        self._questions, self._answers = (
            WordNgrams(
                HashedWords(*flatten_list_array(items[name].chunk(0))),
                config.gram_words,
            )
            for name in ("question", "answer")
        )
        item, part, term, impact = (column.to_numpy() for column in postings.columns)
        item = np.searchsorted(items["item"].to_numpy(), item)
        part_keys, entry_ids = np.unique(item << 32 | part, return_inverse=True)
        self._item_of = part_keys >> 32
        threshold = max(1, math.ceil(config.min_score * _SCORE_SCALE))
        self._index = TieredIndex(term, entry_ids, impact, threshold)

    def __call__(self, block: pa.RecordBatch) -> list:
        config = self._matching
        words = tokenize_casefolded(block["text"])
        rows, passage_starts, items, scores = self._retrieve(words)

        # A passage may contain only part of a long item, so search the surrounding text too.
        n_question_words = self._questions.n_words[items]
        n_item_words = n_question_words + self._answers.n_words[items]
        starts = np.maximum(passage_starts - n_item_words, words.offsets[rows])
        ends = np.minimum(
            passage_starts + 2 * config.stride_words + n_item_words,
            words.offsets[rows + 1],
        )
        question_overlap = self._questions.overlaps(items, words.hashes, starts, ends)
        answer_overlap = self._answers.overlaps(items, words.hashes, starts, ends)

        is_question_leak = (n_question_words >= config.min_words) & (
            question_overlap >= config.min_question_overlap
        )
        is_leak = is_question_leak | (
            np.minimum(question_overlap, answer_overlap) >= config.min_overlap
        )
        for hit in np.flatnonzero(is_leak & (n_item_words < config.min_words)):
            is_leak[hit] = self._is_quoted(
                items[hit], words.hashes[starts[hit] : ends[hit]]
            )
        leaks = np.flatnonzero(is_leak)
        leaks = leaks[
            np.lexsort(
                [
                    key[leaks]
                    for key in (
                        -answer_overlap,
                        -question_overlap,
                        -scores,
                        items,
                        rows,
                    )
                ]
            )
        ]
        best_hits = leaks[find_run_starts(rows[leaks], items[leaks])]
        ids = block["doc_id"].take(rows[best_hits]), self._item_ids.take(
            items[best_hits]
        )
        return [
            *ids,
            scores[best_hits],
            question_overlap[best_hits],
            answer_overlap[best_hits],
        ]

    def _is_quoted(self, item: int, word_hashes: np.ndarray) -> bool:
        """Check whether a span contains the item's exact question, closely followed by its answer."""
        fields = (self._questions, self._answers)
        question, answer = (field.phrases.of(item).tolist() for field in fields)
        words, n = word_hashes.tolist(), len(question)
        question_ends = (
            pos + n for pos in range(len(words)) if words[pos : pos + n] == question
        )
        answer_starts = (
            end + gap
            for end in question_ends
            for gap in range(self._matching.gram_words + 1)
        )
        return any(words[pos : pos + len(answer)] == answer for pos in answer_starts)

    def _retrieve(self, words: HashedWords) -> tuple[np.ndarray, ...]:
        """Query with every passage and return each hit's row, passage start, item and score."""
        stride = self._matching.stride_words
        # Passage k of a text spans strides k and k + 1.
        n_passages = np.maximum(1, (np.diff(words.offsets) - 1) // stride)
        passage_offsets = lengths_to_offsets(n_passages)
        passage_to_row = lengths_to_parent_indices(n_passages)
        term_ids = self._index.terms.get_indexer(words.hashes)
        indexed_positions = np.flatnonzero(term_ids >= 0)
        rows = words.owners()[indexed_positions]
        strides = (indexed_positions - words.offsets[rows]) // stride
        passages = passage_offsets[rows] + np.clip(
            [strides - 1, strides], 0, n_passages[rows] - 1
        )
        pairs = sorted_distinct((passages << 32 | term_ids[indexed_positions]).ravel())

        hit_passages, entry_ids, scores = self._index.search(
            pairs >> 32, pairs & 0xFFFFFFFF
        )
        rows = passage_to_row[hit_passages]
        passage_starts = (
            words.offsets[rows] + (hit_passages - passage_offsets[rows]) * stride
        )
        return (
            rows,
            passage_starts,
            self._item_of[entry_ids],
            np.minimum(1.0, scores / _SCORE_SCALE),
        )
