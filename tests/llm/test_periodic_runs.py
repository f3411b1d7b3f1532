"""Tests for finding and collapsing periodic runs, checked against a brute-force search."""

import hashlib
import random
from fractions import Fraction
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from factorloom.llm.jobs import summarize_runs
from factorloom.llm.periodic_runs import (
    RunSearchConfig,
    collapse_runs,
    find_runs,
    z_function,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import to_sorted_tuples


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def find_all_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for every run, sorted by start and then period."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_words, min_repeats * period):
                min_period_by_span.setdefault((start, n + period), period)
            start += n
    runs = [(*span, period) for span, period in min_period_by_span.items()]
    return sorted(runs, key=lambda run: run[::2])


def summary_of(words: list[bytes]) -> tuple:
    runs = find_all_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    most_repeated = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    run_stats = (
        (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
        if most_repeated
        else (None,) * 4
    )
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs).encode()
    return (
        len(runs),
        *run_stats,
        *(hashlib.sha256(data).hexdigest() for data in (runs_csv, collapsed)),
    )


def generate_periodic_texts(n_texts: int) -> list[str]:
    """Generate randomly mutated nested repeats over a small vocabulary, plus a Fibonacci word."""
    rng = random.Random(11)

    def generate_repeats(depth: int) -> list[str]:
        if not depth:
            return rng.choices("abc", k=rng.randint(1, 9))
        unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_repeats(depth - 1)
        ]
        return (unit * 9)[: int(len(unit) * rng.uniform(1, 4.5))]

    texts = []
    for _ in range(n_texts):
        words = [
            word for _ in range(3) for word in generate_repeats(rng.randint(1, 3))
        ][:700]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "x"
        texts.append(" ".join(words))
    prev_fib_word, fib_word = "a", "ab"
    while len(fib_word) < 600:
        prev_fib_word, fib_word = fib_word, fib_word + prev_fib_word
    return [*texts, " ".join(fib_word), "a " * 300, ("a " * 40 + "b ") * 5]


@given(st.lists(st.integers(0, 2), max_size=30))
def test_z_function_returns_common_prefix_length_at_each_shift(symbols):
    def common_prefix_length(shift: int) -> int:
        lengths = range(len(symbols) - shift + 1)
        return max(n for n in lengths if symbols[:n] == symbols[shift : shift + n])

    assert z_function(symbols)[1:] == [
        common_prefix_length(shift) for shift in range(1, len(symbols))
    ]


@pytest.mark.parametrize(
    "search",
    [
        RunSearchConfig(),
        RunSearchConfig(tile_words=1, spread_bytes=300),
        RunSearchConfig(min_words=3, tile_words=7),
        RunSearchConfig(min_words=17, min_repeats=4, tile_words=40),
    ],
    ids=["default", "small_tiles_spread", "all_cubes", "four_periods"],
)
def test_runs_match_brute_force_search(spark, search):
    texts = generate_periodic_texts(300)
    expected = [
        (doc_id, *run)
        for doc_id, text in enumerate(texts)
        for run in find_all_runs(text.split(), search.min_words, search.min_repeats)
    ]
    assert len(expected) > 200
    assert to_sorted_tuples(find_runs(documents(spark, texts), search)) == sorted(
        expected
    )


def test_finds_minimum_length_run_for_each_period_and_offset(spark):
    cases = [(period, start) for period in range(1, 70) for start in range(0, 70, 3)]

    def make_text(period: int, start: int, short_by: int) -> str:
        run = [f"w{i % period}" for i in range(max(24, 3 * period) - short_by)]
        return " ".join([*(f"before{i}" for i in range(start)), *run])

    texts = [make_text(*case, short_by) for short_by in (0, 1) for case in cases]
    expected = [
        (n, start, max(24, 3 * period), period)
        for n, (period, start) in enumerate(cases)
    ]
    assert (
        to_sorted_tuples(
            find_runs(documents(spark, texts), RunSearchConfig(tile_words=1))
        )
        == expected
    )


def test_summary_matches_reference_including_edge_cases(spark):
    tied_runs_text = "a b " * 12 + "then " + "c d " * 12
    texts = [
        *EDGE_CASE_TEXTS,
        tied_runs_text,
        " é \t\n" * 30,
        *generate_periodic_texts(60),
    ]
    summary = summarize_runs(documents(spark, texts))
    assert collect_by_id(summary, *summary.columns[1:]) == [
        summary_of(split_words(text)) for text in texts
    ]


def test_collapse_runs_preserves_whitespace(spark):
    text = "  Intro:\n\n" + "and\tagain " * 20 + "the  end\n"
    collapsed = collapse_runs(documents(spark, [text, " no  loop ", None]))
    assert collect_by_id(collapsed, "text") == [
        "  Intro:\n\nand\tagain the  end\n",
        " no  loop ",
        "",
    ]
    assert collect_by_id(collapsed, "runs") == [[(1, 40, 2)], [], []]


def test_long_texts_are_searched_without_truncation(spark):
    chapter = generate_text("chapter", 50_000) + " finis "
    texts = ["preface " + chapter * 3 + "appendix", "ha " * 200_000]
    runs = find_runs(documents(spark, texts), RunSearchConfig(spread_bytes=100_000))
    assert to_sorted_tuples(runs) == [(0, 1, 150_003, 50_001), (1, 0, 200_000, 1)]


def test_deduplicates_ids_and_handles_empty_input(odd_ids, no_documents):
    assert collect_by_id(collapse_runs(odd_ids), "text") == [
        "least",
        "same",
        "same",
        "least",
    ]
    assert collapse_runs(no_documents).isEmpty() and find_runs(no_documents).isEmpty()


def test_rejects_min_repeats_below_three():
    with pytest.raises(ValueError, match="three periods"):
        RunSearchConfig(min_repeats=2)
