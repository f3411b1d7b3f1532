"""Tests for source mix targets and document sampling, using an exact water-filling reference."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from factorloom.llm.jobs import source_mix
from factorloom.llm.mixing import (
    MixtureConfig,
    assign_round_robin_weights,
    build_mix_plan,
    summarize_mix_plan,
    apply_mix_plan,
    water_fill,
)
from factorloom.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, with_clashing_columns
from tests.support import frame, settings, to_sorted_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def compute_exact_targets(
    sizes: dict, weights: dict, config: MixtureConfig, epoch_caps: dict | None = None
) -> dict:
    """Compute targets in exact fractions, redistributing the excess from capped sources."""
    epoch_caps = dict.fromkeys(sizes, config.max_epochs) | (epoch_caps or {})
    caps = {
        source: Fraction(epoch_caps[source]) * size for source, size in sizes.items()
    }
    targets, excess = dict.fromkeys(sizes, 0), Fraction(config.budget) * sum(
        sizes.values()
    )
    while excess and (below_cap := [s for s in weights if targets[s] < caps[s]]):
        for source in below_cap:
            targets[source] += (
                excess * weights[source] / sum(weights[s] for s in below_cap)
            )
        excess = sum(max(0, targets[source] - caps[source]) for source in below_cap)
        targets = {
            source: min(target, caps[source]) for source, target in targets.items()
        }
    return {source: pytest.approx(float(target)) for source, target in targets.items()}


def make_corpus(spark, *rows: tuple[str | None, str | None]):
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return with_clashing_columns(
        frame(spark, rows, "doc_id long, source string, text string")
    )


def assert_targets_are_met(plan: list, max_epochs: int) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
        assert row.taken == row.repeats * row.size and 0 <= row.repeats <= max_epochs
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        deviation = sum(row.taken for row in rows) - rows[0].target
        assert abs(deviation) <= max(row.size for row in rows) / 2
        repeats = {row.repeats for row in rows if row.size}
        assert max(repeats, default=0) - min(repeats, default=0) <= 1


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus with one dominant source and heavy-tailed document lengths."""
    rng = random.Random(13)
    sources = rng.choices(["web", "books", "code", None], [30, 3, 1, 1], k=4000)
    return make_corpus(
        spark, *((s, "w " * min(500, int(rng.paretovariate(0.8)))) for s in sources)
    )


@pytest.mark.parametrize("budget", [0, 0.3, 1.5, 1.99, 5])
def test_targets_match_exact_water_filling(spark, budget):
    rng = random.Random(budget)
    config = MixtureConfig(budget, max_epochs=2)
    sizes = {n: rng.choice([0, 1, 10, 1000]) * rng.randint(1, 99) for n in range(40)}
    weights = {n: rng.randint(1, 30) for n in range(38)}
    rows = [(n, size, weights.get(n)) for n, size in sizes.items()]
    targets = water_fill(
        frame(spark, rows, "source long, source_size long, weight double"), config
    )
    assert dict(to_sorted_tuples(targets, "source", "target")) == compute_exact_targets(
        sizes, weights, config
    )


@pytest.mark.parametrize("budget", [0.4, 1.2, 9])
def test_targets_with_per_source_caps_match_exact_water_filling(spark, budget):
    rng = random.Random(budget)
    config = MixtureConfig(budget, max_epochs=2)
    sizes, weights = (
        {n: rng.randint(1, upper) for n in range(40)} for upper in (5000, 30)
    )
    epoch_caps = {n: rng.choice([0.0, 0.25, 1.0, 3.5]) for n in range(30)}
    rows = [(n, sizes[n], weights[n], epoch_caps.get(n)) for n in sizes]
    sources = frame(
        spark, rows, "source long, source_size long, weight double, max_epochs double"
    )
    targets = dict(to_sorted_tuples(water_fill(sources, config), "source", "target"))
    assert targets == compute_exact_targets(sizes, weights, config, epoch_caps)


def test_summary_reflects_per_source_epoch_caps(spark):
    docs = make_corpus(
        spark, *[(s, "a b") for s in ("books", "web", "odd", None)] * 4, ("void", "")
    )
    caps = [("books", 4.0), ("books", 6.0), ("web", 0.5), (None, 1.5), ("void", None)]
    caps += [("odd", invalid_cap) for invalid_cap in (-1.0, float("nan"), float("inf"))]
    weights = frame(
        spark,
        [(s, 1.0, cap) for s, cap in caps],
        f"{WEIGHTS_SCHEMA}, max_epochs double",
    )
    summary = summarize_mix_plan(
        build_mix_plan(docs, weights, MixtureConfig(budget=9, max_epochs=2))
    )
    assert to_sorted_tuples(
        summary, "source", "target", "taken", "epochs", "share", "n_unused"
    ) == [
        (None, 12, 12, 1.5, 12 / 64, 0),
        ("books", 32, 32, 4, 32 / 64, 0),
        ("odd", 16, 16, 2, 16 / 64, 0),
        ("void", 0, 0, None, 0, 1),
        ("web", 4, 4, 0.5, 4 / 64, 2),
    ]


def test_source_mix_job_meets_targets_within_tolerance(spark, corpus):
    sizes = Counter()
    for source, text in corpus.documents().select("source", "text").collect():
        sizes[source] += len(text.encode().split())
    plan = source_mix(spark, corpus.folder).collect()
    targets = compute_exact_targets(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), MixtureConfig(1.5, 2)
    )
    assert {row.source: row.target for row in plan} == targets
    assert_targets_are_met(plan, max_epochs=2)
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in plan if row.source == source)
        assert sampled_words == pytest.approx(target.expected, rel=0.02)


def test_partial_epoch_sampling_depends_only_on_seed(spark, skewed):
    def collect_plan(docs, seed: int) -> list:
        config = MixtureConfig(budget=0.7, seed=seed, lot_documents=16)
        return sorted(
            build_mix_plan(
                docs, assign_round_robin_weights(docs, [1, 9]), config
            ).collect()
        )

    baseline = collect_plan(skewed, seed=1)
    assert_targets_are_met(baseline, max_epochs=2)
    with settings(spark, {MAX_GROUP_ROWS: 16, MAX_BROADCAST_ROWS: 1}):
        assert collect_plan(skewed.repartition(5), seed=1) == baseline
    assert collect_plan(skewed, seed=2) != baseline

    web_rows = [row for row in baseline if row.source == "web"]
    for subset in (
        [row for row in web_rows if row.size > 5],
        web_rows[: len(web_rows) // 4],
    ):
        sample_rate = sum(row.repeats for row in subset) / len(subset)
        assert sample_rate == pytest.approx(
            web_rows[0].target / web_rows[0].source_size, abs=0.07
        )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark, *((source, "") for source in [None, "é", "b", "", "B", "b"])
    )
    weights = dict(assign_round_robin_weights(docs, [5, 2, 1]).collect())
    assert weights == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_counts_edge_case_texts_and_excludes_sources_with_invalid_weights(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 400_000]
    docs = make_corpus(
        spark, *((None, text) for text in texts), *((s, "a b") for s in "vwxyz")
    )
    weights = [
        (None, 1.0),
        (None, 1.0),
        ("v", float("nan")),
        ("w", -1.0),
        ("x", None),
        ("y", 0.0),
    ]
    plan = build_mix_plan(
        docs,
        frame(spark, [*weights, ("absent", 9.0)], WEIGHTS_SCHEMA),
        MixtureConfig(budget=3),
    )
    sizes = [len((text or "").encode().split()) for text in texts]
    assert collect_by_id(plan, "size", "taken") == [
        *((n, 2 * n) for n in sizes),
        *[(2, 0)] * 5,
    ]


def test_apply_mix_plan_repeats_each_document_as_planned(spark):
    docs = make_corpus(
        spark, ("rare", "a b"), ("rare", ""), ("common", "c d e f"), ("unwanted", "g")
    )
    weights = frame(spark, [("rare", 9.0), ("common", 1.0)], WEIGHTS_SCHEMA)
    plan = build_mix_plan(docs, weights, MixtureConfig(budget=10 / 7, max_epochs=3))
    mixed = apply_mix_plan(docs.withColumn("epoch", lit("own")), plan)
    assert to_sorted_tuples(mixed, "text", "epoch") == [
        ("a b", 1),
        ("a b", 2),
        ("a b", 3),
        ("c d e f", 1),
    ]
    assert mixed.columns == [*docs.columns, "epoch"]


def test_deduplicates_ids_and_handles_empty_input(spark, odd_ids):
    docs = odd_ids.withColumn("source", lit("web"))
    assert collect_by_id(
        build_mix_plan(docs, assign_round_robin_weights(docs, [1])), "taken"
    ) == [1, 1, 1, 1]
    plan = build_mix_plan(
        make_corpus(spark), assign_round_robin_weights(make_corpus(spark), [1])
    )
    assert plan.isEmpty() and summarize_mix_plan(plan).isEmpty()


def test_rejects_infinite_max_epochs():
    with pytest.raises(ValueError, match="finite"):
        MixtureConfig(max_epochs=float("inf"))


def test_rejects_zero_lot_documents():
    with pytest.raises(ValueError, match="lot"):
        MixtureConfig(lot_documents=0)
