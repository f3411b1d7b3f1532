"""Job entry points that take ``(spark, data_dir)`` and run an operator on a directory of tables.

These jobs produce corpus reports, so long texts and id lists in an operator's output are replaced
with digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    length,
    lit,
    sha2,
    size,
    transform,
    trim,
)

from factorloom.llm import bpe
from factorloom.llm.corpus import Corpus, deduplicate_by_doc_id
from factorloom.llm.decontamination import contamination, split_items
from factorloom.llm.exact_dedup import (
    find_exact_duplicates,
    normalize_whitespace,
    text_digest,
)
from factorloom.llm.html_extraction import extract_main_text
from factorloom.llm.mixing import (
    MixtureConfig,
    assign_round_robin_weights,
    build_mix_plan,
)
from factorloom.llm.periodic_runs import collapse_runs, most_repeated_run
from factorloom.llm.prefix_trie import PrefixTrie
from factorloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from factorloom.llm.simhash import find_near_duplicates
from factorloom.llm.substring_dedup import remove_repeated_passages
from factorloom.llm.token_store import read_tokens, write_tokens
from factorloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from factorloom.llm.url_filter import ALLOW, BLOCK, classify_urls, create_listed_rules
from factorloom.sources.scratch import new_scratch_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Crawl policy as (verdict, host, path prefix) rules.
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Default mix: round-robin source weights, a budget of 1.5x the corpus, and at most two epochs.
SOURCE_WEIGHTS = (5, 2, 1)
MIXTURE = MixtureConfig(budget=1.5, max_epochs=2)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity and whether it was held out of training."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    scores = score_toxicity(docs, train_toxicity_model(docs, corpus.labels()))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    return summarize_bpe_round_trip(
        Corpus(spark, data_dir).documents(), tokenizer_dir
    ).drop("ids")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of all secrets in each document, with match counts per pattern."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_secrets(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which listed or mined rule matched."""
    return classify_urls(
        Corpus(spark, data_dir).pages(), create_listed_rules(spark, URL_RULES)
    ).drop("url")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical copy, copy count and text digest."""
    docs = Corpus(spark, data_dir).documents()
    digests = deduplicate_by_doc_id(docs).select(
        "doc_id", text_digest("text").alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest document id among its near-duplicates."""
    fingerprint_hex = format_string("%016x", "fingerprint")
    return find_near_duplicates(Corpus(spark, data_dir).documents()).withColumn(
        "fingerprint", fingerprint_hex
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and top match scores."""
    corpus = Corpus(spark, data_dir)
    metrics = ("bm25", "question_overlap", "answer_overlap")
    return contamination(corpus.documents(), split_items(corpus.benchmark())).select(
        "doc_id",
        "contaminated",
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            coalesce(array_max(f"leaks.{name}"), lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def token_store_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""
    store_dir = new_scratch_folder(spark, "tokens")
    tokenizer_file = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_tokens(Corpus(spark, data_dir).documents(), store_dir, tokenizer_file)
    n_tokens = (length("ids") / 4).cast("long").alias("n_tokens")
    stored_tokens = read_tokens(store_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document repeats from earlier ones, and a digest of the rest."""
    cleaned_digest = sha2(trim(normalize_whitespace("text")), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(Corpus(spark, data_dir).documents())
    return cleaned.select("doc_id", "n_words", "n_removed", cleaned_digest)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's main text and its length in characters."""
    extracted = extract_main_text(Corpus(spark, data_dir).pages())
    return extracted.withColumn("n_chars", length("text").cast("long"))


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's periodic runs, most repeated run and collapsed text digest."""
    return summarize_runs(Corpus(spark, data_dir).documents())


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix and how much text prefix sharing would save."""
    return summarize_trie(Corpus(spark, data_dir).conversations())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document adds to the default mix, with its source's size and target."""
    docs = Corpus(spark, data_dir).documents()
    plan = build_mix_plan(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIXTURE
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repeated run, and run and collapsed text digests."""
    fields = ("start", "length", "period")
    lines = transform(
        "runs", lambda r: format_string("%d,%d,%d\n", *map(r.getField, fields))
    )
    collapsed = collapse_runs(docs).withColumn("best", most_repeated_run("runs"))
    return collapsed.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2(trim(normalize_whitespace("text")), 256).alias("collapsed_sha256"),
    )


def summarize_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each ``PrefixTrie`` node with a digest of the conversations that end at it."""
    trie = PrefixTrie(turns, conversations)
    nodes = trie.nodes().join(trie.end_digests(), "node", "left").drop("node")
    return nodes.withColumn("ends_sha256", coalesce("ends_sha256", sha2(lit(""), 256)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the documents outside the holdout set.

    Toxic labels supply the positive examples. Other labels are only used to estimate the prior.
    """
    labels = labels.filter(~is_held_out() & col("toxic").isin(0, 1))
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs.filter(~is_held_out()), labels.filter("toxic = 1"), prior)


def summarize_bpe_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each row's BPE ``ids``, token count, and SHA-256 of the ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.read(_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
