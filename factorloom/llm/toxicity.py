"""A toxicity filter trained only on confirmed toxic examples and unlabelled text.

Uses non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017). A fraction ``prior`` of
the unlabelled text is toxic, so the loss on clean text is estimated as the unlabelled loss minus
``prior`` times the loss on the positive examples. A negative estimate indicates overfitting, in
which case training takes a gradient ascent step on that term.

All unlabelled documents are used. Spark computes document frequencies to select a vocabulary,
reduces each document to the few vocabulary words it contains, and partitions the result into
shards. One NumPy classifier is trained per shard against all examples, and the weights are averaged.

An insult can have many inflected forms, each too rare to learn from a few examples. A stem is
therefore added as a feature of any text that contains two or more distinct forms of it.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    expr,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    xxhash64,
)

from factorloom.llm.blocks import (
    MEGABYTE,
    flatten_list_array,
    limit_arrow_batch_size,
    build_list_array,
    map_blocks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    sorted_distinct,
    text_sizes,
)
from factorloom.llm.corpus import null_to_empty, select_texts
from factorloom.llm.words import HashedWords, tokenize_with_stems
from factorloom.sources.scratch import materialize, materialize_with_metrics

THRESHOLD = 0.5

# A model trained without examples keeps this bias, so it flags nothing as toxic.
_INITIAL_BIAS = -2.0

_STEM_LENGTH = 5
_MAX_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for ``fit_toxicity``.

    ``max_examples`` caps the hash-based sample of confirmed examples. A word enters the vocabulary
    if it occurs in at least ``min_examples`` of them, the estimated toxic fraction of documents
    containing it reaches ``min_toxic_share``, and its log-likelihood ratio against the prior
    reaches ``min_evidence``. ``sparsity`` is the L1 penalty, relative to the loss on one example.
    """

    max_examples: int = 50_000
    min_examples: int = 3
    min_toxic_share: float = 0.5
    min_evidence: float = 5.0
    shard_documents: int = 100_000
    sparsity: float = 0.15
    steps: int = 300
    step_size: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic classifier over binary features for hashed words and stems.

    Weights are non-negative, so padding a toxic text with harmless words cannot lower its score.
    """

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text is toxic. Null and empty texts score lowest."""
        vocabulary = pd.Index(self.words)

        @arrow_udf("double")
        def toxicity(batch: pa.Array) -> pa.Array:
            logits = np.full(len(batch), self.bias)
            for chunk in slice_by_size(text_sizes(batch), MEGABYTE):
                rows, columns = _find_word_occurrences(batch[chunk], vocabulary)
                np.add.at(logits[chunk], rows, self.weights[columns])
            return pa.array(_sigmoid(logits))

        return toxicity(null_to_empty(text))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``docs``, using those with a ``doc_id`` in ``confirmed`` as toxic examples.

    ``prior`` is the fraction of toxic documents in ``docs``. All rows are used as unlabelled data,
    including duplicates and rows with a null id. With no examples or a prior of 0, the model flags
    nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share between 0 and 1, not {prior}")
    docs = select_texts(docs)
    examples = _sample_positive_examples(docs, confirmed, config.max_examples)
    n_examples = examples.count()
    n_docs = docs.count()
    if not n_examples or not prior:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _INITIAL_BIAS)

    label_frequency = min(1.0, n_examples / (prior * n_docs))
    vocabulary = pd.Index(
        _select_predictive_words(docs, examples, label_frequency, prior, config)
    )
    positive = _count_word_sets(examples, vocabulary, shards=1).toArrow()

    def train_shard(unlabelled: pa.Table) -> pa.Table:
        fitted = _minimize_risk(positive, unlabelled, len(vocabulary), prior, config)
        return pa.table({"parameters": [fitted]})

    unlabelled = _count_word_sets(
        docs, vocabulary, math.ceil(n_docs / config.shard_documents)
    )
    classifiers = unlabelled.groupBy("shard").applyInArrow(
        train_shard, "parameters array<double>"
    )
    means = classifiers.select(posexplode("parameters")).groupBy("pos").agg(avg("col"))
    parameters = means.toArrow().sort_by("pos").column(1).to_numpy()
    return ToxicityModel(vocabulary.to_numpy(), parameters[:-1], float(parameters[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label (1 if toxic, else 0)."""
    limit_arrow_batch_size(docs.sparkSession)
    scores = docs.select("doc_id", model.score("text").alias("score"))
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that the model classifies as toxic, leaving the rest unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(model.score("text") < THRESHOLD)


def _sample_positive_examples(
    docs: DataFrame, confirmed: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` confirmed documents by id hash and materialize their texts."""
    ids = (
        docs.select("doc_id")
        .join(confirmed.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    sampled_ids = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.join(broadcast(sampled_ids), "doc_id", "left_semi")
    return materialize(examples.groupBy("doc_id").agg(F.max("text").alias("text")))


def _select_predictive_words(
    docs: DataFrame,
    examples: DataFrame,
    label_frequency: float,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Return the sorted hashes of words estimated to occur mostly in toxic documents.

    ``label_frequency`` is the fraction of all toxic documents that are in ``examples``.
    """
    frequent_words = _count_document_frequencies(examples).where(
        col("n") >= config.min_examples
    )
    candidates, (n_words,) = materialize_with_metrics(
        frequent_words.toDF("word", "in_examples"), count("*")
    )
    doc_freq = col("n")
    example_freq = col("in_examples")
    toxic_share = least(example_freq / doc_freq / label_frequency, lit(1.0))

    def log_likelihood(share: Column) -> Column:
        p_labelled = least(share * label_frequency, lit(1 - 1e-9))
        return example_freq * log(p_labelled) + (doc_freq - example_freq) * log1p(
            -p_labelled
        )

    log_ratio = log_likelihood(toxic_share) - log_likelihood(lit(prior))
    is_predictive = (toxic_share >= config.min_toxic_share) & (
        log_ratio >= config.min_evidence
    )
    frequencies = _count_document_frequencies(
        docs, _build_word_filter(candidates, n_words)
    ).join(candidates, "word")
    # Safe to collect: limited to words that occur in several of the sampled examples.
    return np.sort(
        frequencies.where(is_predictive).select("word").toArrow()["word"].to_numpy()
    )


def _build_word_filter(
    words: DataFrame, n_words: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a bitset filter (at most 8 MB) that keeps these word hashes and few false positives."""
    mask = min(_MAX_FILTER_BITS, 64 << (n_words // 4).bit_length()) - 1
    slots = words.groupBy(expr(f"(word & {mask}) div 64"))
    indices, values = slots.agg(expr("bit_or(shiftleft(1L, int(word & 63)))")).toArrow()
    bits = np.zeros(mask // 64 + 1, np.int64)
    bits[indices.to_numpy()] = values.to_numpy()
    return lambda hashes: hashes[bits[(hashes & mask) >> 6] >> (hashes & 63) & 1 == 1]


def _count_document_frequencies(
    docs: DataFrame, word_filter: Callable = np.asarray
) -> DataFrame:
    """Return the document frequency ``n`` of each ``word`` or stem that passes ``word_filter``."""

    def count_block(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words, stems = tokenize_with_stems(block["text"], _STEM_LENGTH)
        hashes = pd.unique(word_filter(np.r_[words.hashes, stems]))
        counts = np.bincount(_match_vocabulary(words, stems, pd.Index(hashes))[1])
        return hashes[np.flatnonzero(counts)], counts[counts > 0]

    return (
        map_blocks(docs, count_block, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _count_word_sets(docs: DataFrame, vocabulary: pd.Index, shards: int) -> DataFrame:
    """Count documents by ``shard`` and by the set of vocabulary ``words`` they contain."""

    def vectorize_block(block: pa.RecordBatch) -> tuple[pa.Array, pa.Array]:
        rows, columns = _find_word_occurrences(block["text"], vocabulary)
        return block["shard"], build_list_array(
            columns, lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        )

    sharded = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(shards)).alias("shard"), "text"
    )
    word_sets = map_blocks(sharded, vectorize_block, "shard long, words array<long>")
    return word_sets.groupBy("shard", "words").count()


def _minimize_risk(
    positive: pa.Table,
    unlabelled: pa.Table,
    n_words: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam. Return the weights followed by the bias."""
    word_sets = pa.concat_tables(
        [positive.select(["words"]), unlabelled.select(["words"])]
    )
    columns, offsets = flatten_list_array(word_sets["words"].combine_chunks())
    rows = lengths_to_parent_indices(np.diff(offsets))
    n_positive = positive["count"].to_numpy()
    n_unlabelled = unlabelled["count"].to_numpy()
    toxic_weights = np.r_[
        prior * n_positive / n_positive.sum(), np.zeros(len(unlabelled))
    ]
    clean_weights = (
        np.r_[np.zeros(len(positive)), n_unlabelled / n_unlabelled.sum()]
        - toxic_weights
    )
    l1_penalty = config.sparsity * prior / n_positive.sum()

    parameters = np.r_[np.zeros(n_words), _INITIAL_BIAS]
    first_moment, second_moment = np.zeros((2, n_words + 1))
    for step in range(1, config.steps + 1):
        logits = np.bincount(rows, parameters[columns], len(word_sets)) + parameters[-1]
        scores = _sigmoid(logits)
        if clean_weights @ np.logaddexp(0, logits) >= 0:
            logit_grads = toxic_weights * (scores - 1) + clean_weights * scores
        else:
            logit_grads = -clean_weights * scores
        gradient = np.r_[
            np.bincount(columns, logit_grads[rows], n_words) + l1_penalty,
            logit_grads.sum(),
        ]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12
        parameters -= config.step_size * first_moment / (1 - 0.9**step) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters


def _find_word_occurrences(
    batch: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and vocabulary indices of each distinct (text, word) match, sorted by row."""
    return _match_vocabulary(*tokenize_with_stems(batch, _STEM_LENGTH), vocabulary)


def _match_vocabulary(
    words: HashedWords, stems: np.ndarray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    # Pack the row and vocabulary indices into one key. Out-of-vocabulary terms get a negative key.
    rows = words.owners() << 32
    word_keys, stem_keys = (
        rows | vocabulary.get_indexer(hashes) for hashes in (words.hashes, stems)
    )
    matched = np.flatnonzero(stem_keys >= 0)
    matched = matched[np.argsort(stem_keys[matched])]
    is_other_form = (np.diff(stem_keys[matched]) == 0) & (
        np.diff(words.hashes[matched]) != 0
    )
    pairs = sorted_distinct(
        np.r_[word_keys[word_keys >= 0], stem_keys[matched[1:][is_other_form]]]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
