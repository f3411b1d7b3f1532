"""Tests for the toxicity filter, evaluated on held-out documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from factorloom.llm.corpus import Corpus
from factorloom.llm.jobs import is_held_out, train_toxicity_model, toxicity_report
from factorloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from factorloom.llm.words import tokenize_casefolded
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import get_sample_folder

# These insults are made up for the test.
INSULTS = ["grobnik", "Snarfel", "blörk", "zzwit"]


def generate_texts_with_insults(seeds: range) -> list[str]:
    """Generate one text per seed, inserting an insult at a random position in every fifth text."""
    texts = []
    for seed in seeds:
        rng = random.Random(seed)
        words = generate_text(seed, rng.randint(5, 150)).split()
        if seed % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, generate_texts_with_insults(range(2000)))


@pytest.fixture(scope="module")
def model(docs):
    """Fit a model with only a third of the toxic documents labelled and no negative labels."""
    return fit_toxicity(docs, docs.where("doc_id % 15 = 0"), prior=0.2)


def compute_holdout_accuracy(spark, model) -> float:
    holdout_seeds = range(5000, 5500)
    predictions = collect_by_id(
        score_toxicity(
            documents(spark, generate_texts_with_insults(holdout_seeds)), model
        ),
        "predicted",
    )
    return np.mean(
        [
            predicted == (seed % 5 == 0)
            for seed, predicted in zip(holdout_seeds, predictions)
        ]
    )


def test_model_is_accurate_despite_unlabelled_positives(spark, model):
    assert compute_holdout_accuracy(spark, model) >= 0.99


def test_model_averaged_across_shards_is_accurate(spark, docs):
    sharded_model = fit_toxicity(
        docs, docs.where("doc_id % 15 = 0"), 0.2, TrainingConfig(shard_documents=500)
    )
    assert compute_holdout_accuracy(spark, sharded_model) >= 0.99


def fit_dense_reference(
    features: np.ndarray, positives: slice, prior: float, config: TrainingConfig
) -> tuple:
    """Run Adam on the non-negative positive-unlabelled risk, using complex-step gradients.

    Return the parameters and the number of steps that corrected a negative clean-class risk.
    """
    design_matrix = np.c_[features, np.ones(len(features))]
    l1_strength = config.sparsity * prior / len(design_matrix[positives])
    penalty = np.r_[np.full(features.shape[1], l1_strength), 0]

    def compute_risks(parameters: np.ndarray) -> np.ndarray:
        clean_loss, toxic_loss = (
            np.log(1 + np.exp(sign * design_matrix @ parameters)) for sign in (1, -1)
        )
        clean_risk = clean_loss.mean() - prior * clean_loss[positives].mean()
        return np.array([prior * toxic_loss[positives].mean(), clean_risk])

    parameters, n_corrections = np.r_[np.zeros(features.shape[1]), -2.0], 0
    first_moment = second_moment = 0.0
    for step in range(1, config.steps + 1):
        perturbed_risks = [
            compute_risks(parameters + 1e-30j * unit)
            for unit in np.eye(len(parameters))
        ]
        toxic_grad, clean_grad = np.imag(perturbed_risks).T * 1e30
        is_negative = compute_risks(parameters)[1] < 0
        gradient = penalty + (-clean_grad if is_negative else toxic_grad + clean_grad)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        parameters = parameters - config.step_size * update
        parameters[:-1] = parameters[:-1].clip(0)
        n_corrections += is_negative
    return parameters, n_corrections


def test_training_matches_dense_reference_on_non_negative_risk(docs):
    # A prior above the true one drives the estimated risk on clean text below zero.
    config, prior = TrainingConfig(steps=120), 0.25
    fitted_model = fit_toxicity(docs, docs.where("doc_id % 15 = 0"), prior, config)
    hashes = tokenize_casefolded(pa.array(INSULTS)).hashes
    assert fitted_model.words.tolist() == sorted(hashes)

    vocabulary = [INSULTS[i] for i in np.argsort(hashes)]
    features = np.array(
        [
            [word in text for word in vocabulary]
            for text in generate_texts_with_insults(range(2000))
        ]
    )
    expected, n_corrections = fit_dense_reference(
        features, slice(None, None, 15), prior, config
    )
    assert 10 < n_corrections < config.steps - 10
    np.testing.assert_allclose(
        [*fitted_model.weights, fitted_model.bias], expected, atol=1e-6
    )


def test_learns_insult_among_many_higher_frequency_words(spark):
    common_text = " ".join(f"w{i}" for i in range(66_000))
    texts = [f"{common_text} {'grobnik' * (doc_id < 8)}" for doc_id in range(40)]
    docs = documents(spark, texts)
    fitted_model = fit_toxicity(docs, docs.where("doc_id < 10"), prior=0.25)
    scores_df = score_toxicity(
        documents(spark, ["a grobnik", common_text]), fitted_model
    )
    assert collect_by_id(scores_df, "predicted") == [1, 0]


def test_detects_unseen_inflections_of_insult(spark):
    def generate_inflected_text(seed: int) -> str:
        # This insult is also made up, and no two texts share an inflection of it.
        return generate_text(seed, 40) + (
            f" zorfl{seed}a, ZORFL{seed}en" if seed % 5 == 0 else ""
        )

    docs = documents(spark, list(map(generate_inflected_text, range(1000))))
    fitted_model = fit_toxicity(docs, docs.where("doc_id % 15 = 0"), prior=0.2)
    holdout_df = documents(
        spark,
        [
            generate_inflected_text(5000),
            generate_inflected_text(5001),
            "zorflat zorflat",
            "zorflen",
        ],
    )
    assert collect_by_id(score_toxicity(holdout_df, fitted_model), "predicted") == [
        1,
        0,
        0,
        0,
    ]


def test_flags_insult_at_end_of_long_text_but_not_edge_case_texts(spark, model):
    texts = [*EDGE_CASE_TEXTS, f"{'ba de ' * 200_000}GROBNIK!"]
    scores = collect_by_id(
        score_toxicity(documents(spark, texts), model), "score", "predicted"
    )
    assert [predicted for _, predicted in scores] == [0] * len(EDGE_CASE_TEXTS) + [1]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scores
    )


def test_scores_every_row_and_leaves_clean_rows_unchanged(odd_ids, no_documents, model):
    assert score_toxicity(odd_ids, model).count() == odd_ids.count()
    assert drop_toxic(odd_ids, model).collect() == odd_ids.collect()
    assert score_toxicity(no_documents, model).isEmpty()


def test_drops_no_rows_without_usable_training_examples(odd_ids, no_documents):
    for docs, positives_df in [
        (odd_ids, no_documents),
        (no_documents, odd_ids),
        (odd_ids, odd_ids.limit(2)),
    ]:
        assert (
            drop_toxic(odd_ids, fit_toxicity(docs, positives_df, 0.1)).count()
            == odd_ids.count()
        )
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(odd_ids, odd_ids, 1.5)


@pytest.mark.parametrize("samples", ["sf0.01", "sf0.1"])
def test_holdout_f1_score_meets_threshold(spark, samples):
    corpus = Corpus(spark, get_sample_folder(samples))
    report = toxicity_report(spark, corpus.folder)
    holdout_pdf = report.where("held_out").join(corpus.labels(), "doc_id").toPandas()
    true_positives = (holdout_pdf["predicted"] * holdout_pdf["toxic"]).sum()
    assert (
        2
        * true_positives
        / (holdout_pdf["predicted"].sum() + holdout_pdf["toxic"].sum())
        >= 0.75
    )
    assert report.count() == corpus.documents().count()


def test_holdout_labels_do_not_leak_into_training(corpus):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    baseline_model, flipped_model = (
        train_toxicity_model(corpus.documents(), labels)
        for labels in (
            corpus.labels(),
            corpus.labels().withColumn("toxic", flipped_label),
        )
    )
    assert baseline_model.words.tolist() == flipped_model.words.tolist()
    np.testing.assert_allclose(baseline_model.weights, flipped_model.weights, atol=1e-9)
