"""Test substring deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from factorloom.llm.jobs import repeated_passage_report
from factorloom.llm.substring_dedup import (
    WITHOUT_REPEATED_PASSAGES_SQL,
    remove_repeated_passages,
)
from factorloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    query_documents,
    generate_text,
)
from tests.support import assert_same_rows, measure_shuffle_row_counts


def words_of(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        seen.update(ngrams)
        results.append(
            (
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def run_substring_dedup(spark, texts: list[str | None], *args: int) -> list[tuple]:
    result_df = remove_repeated_passages(documents(spark, texts), *args)
    return [
        (n_words, n_removed, words_of(text))
        for n_words, n_removed, text in collect_by_id(
            result_df, "n_words", "n_removed", "text"
        )
    ]


def test_default_minimum_repeat_length_is_fifty_words(spark):
    passage = generate_text(0, 50)
    long_text = generate_text(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{passage} {passage}",
        f"a {passage.replace(' ', chr(10))} b",
        generate_text(0, 49) + " x",
    ]
    texts += [
        passage.upper(),
        long_text,
        f"{long_text[:90_000]} new {long_text[100_000:]}",
        "la " * 500,
        "la " * 60,
    ]
    assert run_substring_dedup(spark, texts) == brute_force_dedup(texts, 50)


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_size"),
    [(6, 2, 1000), (7, 3, 4), (5, 10, 20), (1, 1, 50)],
)
def test_deduplication_is_exact_with_skewed_minimisers(
    spark, window, minimiser_words, bucket_size
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "é"], k=rng.randrange(60)))
        for _ in range(120)
    ]
    assert run_substring_dedup(
        spark, texts, window, minimiser_words, bucket_size
    ) == brute_force_dedup(texts, window)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    # A Thue-Morse string and its complement have equal polynomial hashes modulo 2**64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [f"x {word} y", f"x {word.translate(str.maketrans('ab', 'ba'))} y"]
    assert [n_removed for _, n_removed, _ in run_substring_dedup(spark, texts, 3)] == [
        0,
        0,
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeated_passages(
        documents(spark, ["b c d", " a\tb c  d\ne\n\nf b c d"]), 3
    )
    assert collect_by_id(result_df, "removed", "text") == [
        ([], "b c d"),
        ([(1, 4), (6, 9)], " a\te\n\nf "),
    ]


def test_texts_without_shared_passages_are_not_shuffled(spark):
    texts = [" ".join(f"{doc_id}-{pos}" for pos in range(60)) for doc_id in range(500)]
    result_df = remove_repeated_passages(
        materialize(documents(spark, [*texts, texts[0]]))
    )
    assert max(measure_shuffle_row_counts(result_df)) < 50
    assert collect_by_id(result_df, "n_removed") == [0] * 500 + [60]


def test_report_matches_reference_sql(spark, corpus):
    expected = query_documents(WITHOUT_REPEATED_PASSAGES_SQL, corpus.folder)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passage_report(spark, corpus.folder), expected)


def test_deduplicates_ids_and_handles_empty_input(odd_ids, no_documents):
    assert collect_by_id(remove_repeated_passages(odd_ids, 1), "text") == [
        "least",
        "same",
        "",
        "",
    ]
    assert remove_repeated_passages(no_documents).isEmpty()
