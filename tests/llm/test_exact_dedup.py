"""Tests for exact deduplication, using full-text comparison as the reference."""

import re

import pytest

from factorloom.llm import exact_dedup
from factorloom.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from factorloom.llm.jobs import exact_duplicate_report
from factorloom.settings import MAX_BROADCAST_ROWS
from factorloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    query_documents,
    generate_text,
)
from tests.support import assert_same_rows, settings, to_sorted_tuples

LONG_TEXT = generate_text(0, 100_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "Two\tWORDS",
    "Two\u00a0WORDS",
    "two words",
    " one",
    "one\n",
    "\r\none",
    "one",
]
TEXTS += [f"{LONG_TEXT} a", f"{LONG_TEXT} b", f"{LONG_TEXT}\n\na"]


@pytest.mark.parametrize(
    ("prefix_chars", "sieve_words", "broadcast"), [(256, 1 << 20, 100), (1, 1, 1)]
)
def test_groups_duplicates_by_full_normalised_text(
    spark, prefix_chars, sieve_words, broadcast
):
    normalised = [re.sub("[ \t-\r]+", " ", text or "") for text in TEXTS]
    expected = [
        (n, normalised.index(t), normalised.count(t), normalised.index(t) == n)
        for n, t in enumerate(normalised)
    ]
    with settings(spark, {MAX_BROADCAST_ROWS: broadcast}):
        actual = find_exact_duplicates(
            documents(spark, TEXTS), prefix_chars, sieve_words
        )
        assert to_sorted_tuples(actual) == expected


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    find_exact_duplicates(
        documents(spark, ["abcd", "abce", "abcd", "xbcd", "abcde"]), prefix_chars=2
    )
    (digests,) = (df for df in materialized if "digest" in df.columns)
    assert collect_by_id(digests, "doc_id") == [0, 1, 2]


def test_report_matches_reference_sql_and_uses_no_python_udfs(spark, corpus, capsys):
    report = exact_duplicate_report(spark, corpus.folder)
    assert_same_rows(report, query_documents(EXACT_DUPLICATES_SQL, corpus.folder))
    report.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_counts_each_id_once_and_leaves_retained_rows_unchanged(odd_ids):
    assert collect_by_id(find_exact_duplicates(odd_ids), "keep_id", "group_size") == [
        (-(2**63), 2),
        (1, 2),
        (1, 2),
        (-(2**63), 2),
    ]
    deduplicated = drop_exact_duplicates(odd_ids)
    assert sorted(deduplicated.collect()) == sorted(
        odd_ids.where("doc_id <= 1").distinct().collect()
    )
    assert deduplicated.columns == odd_ids.columns


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()
    assert drop_exact_duplicates(no_documents).isEmpty()
