"""Tests for secret scanning. All credentials are fake and generated from random characters."""

import hashlib
import math
import random
import re
import string
import textwrap
from collections import Counter

import numpy as np
import pytest

from factorloom.llm.automata import infer_automaton
from factorloom.llm.jobs import secret_report
from factorloom.llm.secret_scan import INFERRED_KIND, find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import frame

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def generate_fake_secret(seed: int, prefix: str, alphabet: str, length: int) -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def pattern_spans(text: str | None) -> list[tuple]:
    key_names = "password|passwd|secret|token|api_?key"
    assignment = rf"""(?ai)({key_names})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text or "")
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_use_code_point_offsets_and_may_overlap(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\U0001f642é TOKEN : '{generate_fake_secret(0, '', HEX, 32)}' and {generate_fake_secret(1, '', HEX, 31)}",
        'Api_Key"="12345678" passwd=1234567 secret=token=abcdefgh to\u212aen=abcdefgh',
        f"{generate_fake_secret(2, 'AKIA', '0123456789', 12)} {generate_fake_secret(3, 'AKIA', 'QZ', 11)} AKIA{'7' * 40}",
        f"{generate_text(4, 100_000)} password=xxxxxxxx",
    ]
    spans_per_doc = collect_by_id(find_secrets(documents(spark, texts)), "spans")
    actual = [
        [span[:3] for span in spans if span.kind != INFERRED_KIND]
        for spans in spans_per_doc
    ]
    assert actual == list(map(pattern_spans, texts))


def test_automaton_keeps_fixed_prefix_and_merges_random_suffix_states():
    automaton = infer_automaton(
        generate_fake_secret(seed, "zq_live_", HEX, 24) for seed in range(200)
    )
    assert len(automaton.states) < 20
    for transitions in automaton.states:
        assert sum(
            math.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    assert (
        automaton.log_likelihood(generate_fake_secret(-1, "zq_live_", HEX, 24))
        > -24 * math.log(16) - 8
    )
    assert (
        automaton.log_likelihood(generate_fake_secret(-1, "zq_live_", ALPHANUMERIC, 24))
        == -math.inf
    )
    assert automaton.log_likelihood(generate_fake_secret(-1, "", HEX, 32)) == -math.inf


def test_detects_unseen_credentials_of_labelled_formats_and_ignores_long_words(spark):
    formats = {
        "mixed": ("zqp_", ALPHANUMERIC, 30),
        "numeric": ("qx-", string.digits, 22),
    }
    labelled = [
        (kind, generate_fake_secret(seed, *spec))
        for kind, spec in formats.items()
        for seed in range(100)
    ]
    credentials_df = frame(
        spark, [*labelled, (None, "x"), ("mixed", None)], "kind string, secret string"
    )
    unseen = [
        (kind, generate_fake_secret(seed, *spec))
        for kind, spec in formats.items()
        for seed in range(100, 130)
    ]
    words = [
        generate_text(seed, 9).replace(" ", "").replace("ñé", "ne")
        for seed in range(300)
    ]
    texts = [
        *(f"é uses {secret}." for _, secret in unseen),
        " ".join(words),
        words[0].upper(),
    ]

    *secret_spans, word_spans, uppercase_spans = collect_by_id(
        find_secrets(documents(spark, texts), credentials_df), "spans"
    )
    assert [[span[:4] for span in spans] for spans in secret_spans] == [
        [(INFERRED_KIND, 7, 7 + len(secret), kind)] for kind, secret in unseen
    ]
    assert word_spans == uppercase_spans == []


SECRET_GENERATORS = {
    "long": lambda seed: generate_fake_secret(seed, "zql_", ALPHANUMERIC, 2000),
    "short": lambda seed: generate_fake_secret(seed, "qz-", ALPHANUMERIC, 11),
    "dotted": lambda seed: ".".join(
        textwrap.wrap(generate_fake_secret(seed, "eyJ", ALPHANUMERIC, 117), 40)
    ),
    "padded": lambda seed: generate_fake_secret(seed, "", ALPHANUMERIC + "+/", 42)
    + "==",
    "foreign": lambda seed: generate_fake_secret(seed, "ключ§", ALPHANUMERIC, 20),
}


def test_length_and_alphabet_are_inferred_only_from_examples(spark):
    labelled = [
        (kind, generate(seed))
        for kind, generate in SECRET_GENERATORS.items()
        for seed in range(100)
    ]
    unseen = [
        (kind, generate(seed))
        for kind, generate in SECRET_GENERATORS.items()
        for seed in range(100, 120)
    ]
    texts = [
        f"{generate_text(secret, 30)} OUR_KEY={secret}. Next" for _, secret in unseen
    ]
    credentials_df = frame(spark, labelled, "kind string, secret string")
    spans_per_doc = collect_by_id(
        find_secrets(documents(spark, texts), credentials_df), "spans"
    )
    actual = [
        [(s.format, text[s.start : s.end]) for s in spans]
        for text, spans in zip(texts, spans_per_doc)
    ]
    assert actual == [[credential] for credential in unseen]


def reference_state_merging(examples: list[str], significance: float) -> list[dict]:
    """Run red-blue state merging on a full prefix tree, assuming no symbols form character classes."""
    counts, edges = {}, {}
    for example in examples:
        for pos in range(len(example) + 1):
            prefix, symbol = example[:pos], example[pos : pos + 1]
            counts.setdefault(prefix, Counter())[symbol] += 1
            edges.setdefault(prefix, {}).update(
                {symbol: prefix + symbol} if symbol else {}
            )

    def distance(a: str, b: str) -> float:
        distributions = (
            {s: n / counts[x].total() for s, n in counts[x].items()} for x in (a, b)
        )
        probs_a, probs_b = map(Counter, distributions)
        return max(
            abs(probs_a[symbol] - probs_b[symbol]) for symbol in {*probs_a, *probs_b}
        )

    def is_compatible(a: str, b: str) -> bool:
        bound = sum(
            math.sqrt(math.log(2 / significance) / 2 / counts[x].total())
            for x in (a, b)
        )
        child_pairs = (
            (edges[a][symbol], edges[b][symbol])
            for symbol in edges[a].keys() & edges[b]
        )
        return distance(a, b) <= bound and all(
            is_compatible(*pair) for pair in child_pairs
        )

    def merge_states(a: str, b: str) -> None:
        counts[a] += counts[b]
        for symbol, child in edges[b].items():
            if edges[a].setdefault(symbol, child) != child:
                merge_states(edges[a][symbol], child)

    red = [""]
    while blue := [
        (r, symbol) for r in red for symbol in edges[r] if edges[r][symbol] not in red
    ]:
        parent, symbol = max(
            blue, key=lambda edge: counts[edges[edge[0]][edge[1]]].total()
        )
        state = edges[parent][symbol]
        if compatible_states := [other for other in red if is_compatible(other, state)]:
            edges[parent][symbol] = min(
                compatible_states, key=lambda other: distance(other, state)
            )
            merge_states(edges[parent][symbol], state)
        else:
            red.append(state)

    def build_transition(state: str, symbol: str) -> tuple:
        log_prob = math.log(counts[state][symbol] / counts[state].total())
        return pytest.approx(log_prob), red.index(edges[state].get(symbol, ""))

    return [
        {symbol: build_transition(state, symbol) for symbol in counts[state]}
        for state in red
    ]


@pytest.mark.parametrize("seed", range(5))
def test_state_merging_matches_reference(seed):
    rng = random.Random(seed)

    def generate_example() -> str:
        return (
            "#!"
            + "".join(rng.choices("+-", [3, 1], k=int(rng.expovariate(0.3))))
            + "=!"
        )

    examples = [generate_example() for _ in range(400)]
    assert infer_automaton(examples, 0.05).states == reference_state_merging(
        examples, 0.05
    )


def test_batch_scoring_matches_individual_scoring():
    automaton = infer_automaton(
        generate_fake_secret(seed, "zq_", HEX, seed % 30) for seed in range(300)
    )
    candidates = [
        generate_fake_secret(n, "zq_"[: n % 9], HEX + "z" * (n % 2), n % 70)
        for n in range(500)
    ]
    ends = np.cumsum(list(map(len, candidates)))
    code_points = np.array(list(map(ord, "".join(candidates))))
    scores = automaton.log_likelihoods(code_points, np.r_[0, ends[:-1]], ends)
    assert scores.tolist() == list(map(automaton.log_likelihood, candidates))
    assert 100 < np.isfinite(scores).sum() < 400


def test_report_adds_inferred_span_without_changing_digest(spark, folder):
    assignments = [
        f"token={generate_fake_secret(seed, 'zqp_', ALPHANUMERIC, 30)}"
        for seed in range(60)
    ]
    texts = [
        f"{assignments[0]} or {generate_fake_secret(99, 'zqp_', ALPHANUMERIC, 30)}",
        *assignments,
    ]
    documents(spark, texts).write.parquet((folder / "documents.parquet").path)
    with_inferred, pattern_only, *_ = collect_by_id(
        secret_report(spark, folder.path), "base_sha256", "spans"
    )
    assert (
        with_inferred == (pattern_only[0], "assign:0:40,inferred:44:78")
        and pattern_only[1] == "assign:0:40"
    )


def test_formats_are_learned_from_pattern_matches_by_default(spark):
    texts = [
        f"token={generate_fake_secret(seed, 'zqp_', ALPHANUMERIC, 30)}"
        for seed in range(60)
    ]
    texts += [f"pasted {generate_fake_secret(99, 'zqp_', ALPHANUMERIC, 30)} by mistake"]
    (span,) = collect_by_id(find_secrets(documents(spark, texts)), "spans")[-1]
    assert span[:4] == (INFERRED_KIND, 7, 41, "assign")


def test_report_contains_span_counts_digest_and_listing(spark, corpus, sample_texts):
    def build_expected_row(text: str) -> tuple:
        spans = pattern_spans(text)
        listing = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return *counts, hashlib.sha256(listing.encode()).hexdigest(), listing

    report = secret_report(spark, corpus.folder)
    assert collect_by_id(report, *report.columns[1:]) == list(
        map(build_expected_row, sample_texts.values())
    )


def test_scans_every_row_regardless_of_id(odd_ids, no_documents):
    assert collect_by_id(find_secrets(odd_ids), "spans") == [[]] * odd_ids.count()
    assert find_secrets(no_documents).isEmpty()
