"""Tests for retrieval against brute-force scoring, and for leak detection in synthetic text."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, expr

from factorloom.llm.decontamination import (
    contamination,
    drop_contaminated,
    find_leaks,
    split_items,
)
from factorloom.llm.jobs import contamination_report
from factorloom.llm.wand import TieredIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, frame, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"
QA_PAIRS = [
    (generate_text(f"question {n}", 10 + 8 * n), generate_text(f"answer {n}", 3 + n))
    for n in range(30)
]


@pytest.fixture(scope="module")
def items(spark):
    rows = [(item_id, *pair) for item_id, pair in enumerate(QA_PAIRS)]
    rows += [
        rows[0],
        (90, None, None),
        (91, "", "?!"),
        (92, generate_text("alone", 20), None),
    ]
    return with_clashing_columns(frame(spark, rows, ITEMS_SCHEMA))


@pytest.mark.parametrize("threshold", [1, 150, 300, 10_000])
def test_block_max_wand_matches_brute_force_scoring(threshold):
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 100, (60, 203))
    impacts *= rng.random((60, 203)) < rng.random((60, 1)) ** 3
    queries = rng.random((300, 60)) < rng.random((300, 1)) / 3
    index = TieredIndex(*np.nonzero(impacts), impacts[impacts > 0], threshold)
    actual = index.search(*np.nonzero(queries[:, index.terms]))
    scores = queries @ impacts
    assert sorted(zip(*actual)) == [
        (*hit, scores[tuple(hit)]) for hit in np.argwhere(scores >= threshold)
    ]


def test_detects_items_of_any_length_at_any_offset(spark, items):
    texts = [
        f"{generate_text(n, 3 * n)} {' '.join(QA_PAIRS[n % 30])} {generate_text(-n, n)}"
        for n in range(90)
    ]
    leaks = find_leaks(documents(spark, texts), items)
    assert to_sorted_tuples(leaks) == [(n, n % 30, 1, 1, 1) for n in range(90)]
    assert_same_rows(
        find_leaks(documents(spark, texts), items, index_words=1500), leaks
    )


def test_matches_on_phrasing_not_case_punctuation_or_shared_vocabulary(spark, items):
    question, answer = QA_PAIRS[5]
    words = f"{question} {answer}".split()
    leaked = [
        ",\n".join(words).upper(),
        " ".join("other" if i % 10 == 9 else word for i, word in enumerate(words)),
        question,
        generate_text("alone", 20),
        f"{generate_text(0, 60_000)} {question} Answer: {answer}",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(sorted(words)),
        answer,
        " ".join(words[:6]),
        "ba",
        generate_text(1, 60_000),
    ]
    actual = collect_by_id(
        contamination(documents(spark, leaked + clean), items), "contaminated"
    )
    assert actual == [True] * len(leaked) + [False] * len(clean)


def test_detects_question_regardless_of_answer_length(spark):
    rows = [
        (n, generate_text(f"asked {n}", 15), generate_text(f"told {n}", n))
        for n in (4, 45, 400)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(n, 90)} {question} {generate_text(-n, 9)}"
            for n, question, _ in rows
        ],
    )
    leaks = find_leaks(docs, frame(spark, rows, ITEMS_SCHEMA))
    assert to_sorted_tuples(leaks, "doc_id", "item_id", "bm25") == [
        (0, 4, 1),
        (1, 45, 1),
        (2, 400, 1),
    ]


def test_short_items_require_verbatim_match(spark):
    rows = [
        (0, "Who wrote Middlemarch?", "George Eliot"),
        (1, None, "Zugzwang"),
        (2, "首都", "北京"),
    ]
    leaked = [
        "Q: who wrote MIDDLEMARCH\nA: George Eliot",
        f"{generate_text(0, 999)} zugzwang",
        "x首都是北京",
    ]
    clean = [
        "George Eliot, who wrote Middlemarch",
        "Who wrote Middlemarch? George",
        "北京是首都",
    ]
    clean += [f"Who wrote Middlemarch? {generate_text(0, 4)} George Eliot"]
    leaks = find_leaks(
        documents(spark, leaked + clean), frame(spark, rows, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(leaks, "doc_id", "item_id") == [(0, 0), (1, 1), (2, 2)]


def overlap_ratio(phrase: list[str], words: list[str]) -> float:
    ngram_size = min(3, len(phrase))
    text = f" {' '.join(words)} "
    starts = range(len(phrase) - ngram_size + 1)
    matched_starts = (
        i for i in starts if f" {' '.join(phrase[i : i + ngram_size])} " in text
    )
    return len(
        {i + offset for i in matched_starts for offset in range(ngram_size)}
    ) / len(phrase)


def is_leak(question: list[str], answer: list[str], words: list[str]) -> bool:
    if len(question + answer) < 8:
        pattern = rf" {' '.join(question)}( \S+){{0,3}} {' '.join(answer)} "
        return bool(re.search(pattern, f" {' '.join(words)} "))
    question_overlap = overlap_ratio(question, words)
    answer_overlap = overlap_ratio(answer, words)
    return min(question_overlap, answer_overlap) >= 0.5 or (
        len(question) >= 8 and question_overlap >= 0.8
    )


def test_leaks_match_brute_force_reference(spark):
    rng = random.Random(7)

    def generate_words(min_words: int, max_words: int) -> list[str]:
        return generate_text(rng.random(), rng.randint(min_words, max_words)).split()

    def add_noise(phrase: list[str]) -> list[str]:
        noise_rate = rng.choice([0, 0, 0.1, 0.25, 1])
        return [
            generate_words(1, 1)[0] if rng.random() < noise_rate else word
            for word in phrase
        ]

    pairs = [
        (generate_words(1, 4 + n), generate_words(1, 1 + n // 2)) for n in range(36)
    ]
    texts = [
        generate_words(0, 200)
        + add_noise(question)
        + generate_words(0, 5)
        + add_noise(answer)
        + generate_words(0, 99)
        for question, answer in pairs * 6
    ]
    doc_freq = Counter(
        word for question, answer in pairs for word in {*question, *answer}
    )
    mean_length = sum(len(question + answer) for question, answer in pairs) / len(pairs)

    def score(entry: list[str], passage: set[str]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            word: math.log((len(pairs) + 1) / (doc_freq[word] + 0.5))
            * tf
            / (tf + length_norm)
            for word, tf in Counter(entry).items()
        }
        return sum(weights[word] for word in weights.keys() & passage) / sum(
            weights.values()
        )

    def contains_item(text: list[str], question: list[str], answer: list[str]) -> bool:
        entries = (
            [question + answer, question] if len(question) >= 8 else [question + answer]
        )
        margin = len(question + answer)
        return any(
            any(
                score(entry, set(text[start : start + 128])) >= 0.5 - 1e-9
                for entry in entries
            )
            and is_leak(
                question, answer, text[max(0, start - margin) : start + 128 + margin]
            )
            for start in range(0, max(1, len(text) - 64), 64)
        )

    expected = [
        (d, i)
        for d, t in enumerate(texts)
        for i, p in enumerate(pairs)
        if contains_item(t, *p)
    ]
    items = frame(
        spark, [(n, *map(" ".join, pair)) for n, pair in enumerate(pairs)], ITEMS_SCHEMA
    )
    leaks = find_leaks(documents(spark, map(" ".join, texts)), items)
    assert (
        60 < len(expected) < 190
        and to_sorted_tuples(leaks, "doc_id", "item_id") == expected
    )


def test_scans_documents_once_for_50k_items(spark):
    def generate_phrase(first: int, last: int):
        word_expr = "concat('w', pmod(xxhash64(id, at), 20000))"
        return expr(
            f"array_join(transform(sequence({first}, {last}), at -> {word_expr}), ' ')"
        )

    qa_columns = {"question": generate_phrase(1, 20), "answer": generate_phrase(21, 26)}
    items = (
        spark.range(50_000).withColumns(qa_columns).withColumnRenamed("id", "item_id")
    )
    n_read = spark.sparkContext.accumulator(0)

    @arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        n_read.add(len(texts))
        return texts

    docs = items.filter("item_id % 5000 = 0").selectExpr(
        "item_id AS doc_id", "question"
    )
    leaks = find_leaks(docs.withColumn("text", count_reads("question")), items)
    assert to_sorted_tuples(leaks, "doc_id", "item_id") == [
        (n, n) for n in range(0, 50_000, 5000)
    ]
    assert n_read.value == 10


def test_score_is_matched_fraction_of_total_bm25_weight(spark):
    texts = ["a a b c d e f g h i", "a b b j k l m n o p q r s t"]
    term_counts = [Counter(text.split()) for text in texts]

    def bm25_weight(term: str) -> float:
        doc_freq = sum(term in counts for counts in term_counts)
        tf = term_counts[0][term]
        idf = math.log(1 + (2.5 - doc_freq) / (doc_freq + 0.5))
        return idf * tf / (tf + 1.2 * (0.25 + 0.75 * 10 / 12))

    items = split_items(
        frame(spark, list(enumerate(texts)), "item_id long, text string")
    )
    (leak,) = find_leaks(documents(spark, ["a a b c d e g h i"]), items).collect()
    assert leak.bm25 == pytest.approx(
        1 - bm25_weight("f") / sum(map(bm25_weight, term_counts[0])), abs=1e-5
    )


def test_report_flags_documents_sharing_a_13_gram_with_benchmark(
    spark, corpus, sample_texts
):
    def extract_ngrams(text: str) -> set[tuple]:
        words = "".join(c if c.isalnum() else " " for c in text.casefold()).split()
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *map(extract_ngrams, collect_by_id(corpus.benchmark(), "text"))
    )
    expected = [
        not benchmark_ngrams.isdisjoint(extract_ngrams(text))
        for text in sample_texts.values()
    ]
    assert any(expected)
    assert (
        collect_by_id(contamination_report(spark, corpus.folder), "contaminated")
        == expected
    )


def test_keeps_one_unchanged_row_per_clean_id(odd_ids, items):
    expected = odd_ids.filter("doc_id IS NOT NULL AND text IS NOT NULL").distinct()
    assert sorted(drop_contaminated(odd_ids, items).collect()) == sorted(
        expected.collect()
    )


def test_empty_inputs_produce_no_leaks(spark, no_documents, items):
    assert contamination(no_documents, items).isEmpty()
    assert collect_by_id(
        contamination(documents(spark, ["a"]), items.limit(0)), "leaks"
    ) == [[]]
