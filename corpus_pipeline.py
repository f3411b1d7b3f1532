"""Pipeline that turns raw documents into training-ready token ids.

Removes toxic documents, exact duplicates, near-duplicates and benchmark-contaminated documents, in
that order, then tokenizes the rest. Each stage is a function of ``(spark, docs, sf_dir)``, where
``sf_dir`` contains the ``labels`` and ``benchmark`` tables.

Filter stages return retained rows unchanged, including any extra columns; tokenization keeps only
``doc_id`` from its input. Null text is treated as empty, and all empty texts are duplicates of each
other. Long texts are scored and tokenized without truncation. From the second stage on, ``doc_id``
is unique and non-null. Every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.corpus import Corpus
from factorloom.llm.decontamination import drop_contaminated, split_items
from factorloom.llm.exact_dedup import drop_exact_duplicates
from factorloom.llm.jobs import summarize_bpe_round_trip, train_toxicity_model
from factorloom.llm.simhash import drop_near_duplicates
from factorloom.llm.toxicity import drop_toxic
from factorloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and their labels, and drop those scored as toxic."""
    return drop_toxic(docs, train_toxicity_model(docs, Corpus(spark, sf_dir).labels()))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, split_items(Corpus(spark, sf_dir).benchmark()))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return summarize_bpe_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
