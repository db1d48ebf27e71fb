"""Test solver optimality conditions and the held-out accuracy of both classifiers. The toxic word is synthetic."""

import zlib
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from alertsift.llm import plans, solvers
from alertsift.llm.naive_bayes import (
    G_TEST_THRESHOLD,
    FitLimits,
    sample_labelled_docs,
    build_scaled_examples,
)
from alertsift.llm.quality import fit_quality
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.toxicity import character_ngrams, fit_toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words
from tests.support import assert_rows_equal

LABEL_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def problem():
    rng = np.random.default_rng(0)
    indicators = rng.random((200, 12)) < 0.3
    scales = rng.normal(size=12)
    indicators[:, -1] = True
    labels = (indicators @ rng.normal(size=12) + rng.normal(size=200) > 0).astype(int)
    return (
        RaggedArray.of_lengths(np.nonzero(indicators)[1], indicators.sum(axis=1)),
        scales,
        labels,
        indicators * scales,
    )


def test_logistic_gradient_is_zero_at_fitted_weights(problem):
    *solver_args, design = problem
    weights = solvers.fit_logistic(*solver_args, cost=2.0)
    np.testing.assert_allclose(
        weights / 2 + design.T @ (solvers.sigmoid(design @ weights) - solver_args[2]),
        0,
        atol=1e-3,
    )


def test_fitted_weights_locally_minimize_hinge_loss(problem):
    *solver_args, design = problem

    def loss(weights):
        return (
            weights @ weights / 2
            + 0.5
            * np.maximum(1 - (2 * solver_args[2] - 1) * (design @ weights), 0).sum()
        )

    fitted_weights = solvers.fit_hinge(
        *solver_args, cost=0.5, epochs=3_000, tolerance=1e-6
    )
    assert all(
        loss(fitted_weights) <= loss(fitted_weights + step) + 1e-4
        for step in np.random.default_rng(1).normal(0, 0.01, (300, 12))
    )


def test_platt_scaling_recovers_a_known_sigmoid():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = (rng.random(20_000) < solvers.sigmoid(2 * margins - 1)).astype(int)
    assert solvers.fit_platt(margins, labels) == pytest.approx((2, -1), abs=0.1)


def test_informative_features_are_selected_and_scaled_by_log_count_ratio(
    docs_of, frame
):
    docs = docs_of("aaa", "Ac", "b", "bc", "bc", "")
    labels = frame(LABEL_SCHEMA, *enumerate([1, 1, 0, 0, 0, 0]))
    examples = build_scaled_examples(
        docs, labels, "label", character_ngrams([1]), FitLimits()
    )
    scale_a = pytest.approx(np.log(1.5 / 0.5))
    scale_b = pytest.approx(np.log(0.5 / 1.25))
    intercept = 1
    expected = [*[[scale_a, intercept]] * 2, *[[scale_b, intercept]] * 3, [intercept]]
    assert [examples.scales[row].tolist() for row in examples.features] == expected


def letter_trigrams(text):
    padded = f" {text} "
    return {padded[i : i + 3] for i in range(len(padded) - 2)}


def words_and_pairs(text):
    return {*text.split(), *pairwise(text.split())}


def build_dense_design_matrix(texts, labels, extract_ngrams):
    """Build one column per n-gram that passes the G-test, scaled by its log-count ratio, plus an intercept column."""
    ngram_sets = list(map(extract_ngrams, texts))
    indicators = np.array(
        [
            [gram in doc_ngrams for doc_ngrams in ngram_sets]
            for gram in set().union(*ngram_sets)
        ]
    ).T
    class_sizes = np.bincount(labels)[:, None]
    doc_freqs = np.array([indicators[labels == label].sum(axis=0) for label in (0, 1)])
    observed = np.array([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / len(texts)
    g = 2 * (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=(0, 1))
    smoothed_rates = doc_freqs / class_sizes + 1 / class_sizes.min()
    return np.column_stack(
        [
            (indicators * np.log(smoothed_rates[1] / smoothed_rates[0]))[
                :, g > G_TEST_THRESHOLD
            ],
            np.ones(len(texts)),
        ]
    )


def fit_dense_logistic(design, targets, l2_penalty):
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T * (p * (1 - p)) @ design + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, design.T @ (p - targets) + l2_penalty * weights
        )
    return weights


def fit_dense_svm(design, labels, cost):
    """Fit a linear SVM by projected gradient ascent on the dual problem."""
    signed_design = design * (2 * labels[:, None] - 1)
    duals = np.zeros(len(labels))
    step_size = 1 / np.linalg.norm(signed_design, 2) ** 2
    for _ in range(5_000):
        duals = np.clip(
            duals + step_size * (1 - signed_design @ (duals @ signed_design)), 0, cost
        )
    return duals @ signed_design


@pytest.fixture(scope="module")
def hinted():
    """Return texts without repeated words, and their labels. Three words are imperfect predictors of the label."""
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=600)
    class_probs_by_word = {"grzbx": (0.05, 0.6), "fjqh": (0.2, 0.7), "cdyy": (0.5, 0.1)}
    signal_words = (
        [
            word
            for word, probs in class_probs_by_word.items()
            if rng.random() < probs[label]
        ]
        for label in labels
    )
    return [
        " ".join(rng.permutation(sorted({*words(12, doc_id), *doc_words})))
        for doc_id, doc_words in enumerate(signal_words)
    ], labels


def test_toxicity_scores_match_dense_reference(docs_of, frame, hinted):
    texts, labels = hinted
    model = fit_toxicity(
        docs_of(*texts),
        frame(LABEL_SCHEMA, *enumerate(labels.tolist())),
        "label",
        orders=[3],
    )
    design = build_dense_design_matrix(texts, labels, letter_trigrams)
    scores = [row.score for row in sorted(model.score(docs_of(*texts)).collect())]
    np.testing.assert_allclose(
        scores,
        solvers.sigmoid(design @ fit_dense_logistic(design, labels, 1)),
        atol=1e-3,
    )


def test_quality_scores_match_dense_reference(docs_of, frame, hinted):
    texts, labels = hinted
    model = fit_quality(
        docs_of(*texts), frame(LABEL_SCHEMA, *enumerate(labels.tolist())), "label"
    )
    design = build_dense_design_matrix(texts, labels, words_and_pairs)
    folds = np.argsort(np.argsort(labels, kind="stable")) % 3
    fold_weights = np.array(
        [
            fit_dense_svm(design[folds != fold], labels[folds != fold], 0.1)
            for fold in range(3)
        ]
    )
    out_of_fold_design = np.column_stack(
        [(design * fold_weights[folds]).sum(axis=1), np.ones(len(texts))]
    )
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    slope, intercept = fit_dense_logistic(out_of_fold_design, targets, 1e-3)
    expected = solvers.sigmoid(
        slope * design @ fit_dense_svm(design, labels, 0.1) + intercept
    )
    scores = [row.score for row in sorted(model.score(docs_of(*texts)).collect())]
    # Coordinate descent stops once every margin is within 0.05 of its optimum.
    np.testing.assert_allclose(scores, expected, atol=0.05)


def test_replicating_training_data_preserves_selected_features(spark, medium_dir):
    original_dfs = [
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    replicated_dfs = [
        df.withColumn("doc_id", expr("explode(sequence(8 * doc_id, 8 * doc_id + 7))"))
        for df in original_dfs
    ]
    original, replicated = (
        build_scaled_examples(*dfs, "quality", character_ngrams([3, 5]), FitLimits())
        for dfs in (original_dfs, replicated_dfs)
    )
    assert (
        len(replicated.labels) == 8 * len(original.labels)
        and len(replicated.slots) > 10_000
        and set(original.slots) <= set(replicated.slots)
    )


def test_sampling_skips_invalid_or_conflicting_labels_and_respects_limit(frame):
    docs = frame(
        "doc_id long, text string, label string",
        *((doc_id, "t", "x") for doc_id in (1, 1, 2, 3, 4, 5, 6, None)),
    )
    labels = frame(
        LABEL_SCHEMA,
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 2),
        (5, 0),
        (None, 1),
    )
    assert_rows_equal(
        sample_labelled_docs(docs, labels, "label", 10), [(1, 1, "t"), (5, 0, "t")]
    )
    assert sample_labelled_docs(docs, labels, "label", 1).count() == 1


def test_detects_inflected_toxic_word_at_end_of_long_text(docs_of, frame):
    texts = [generate_text(10 + i, i) + " you grzbx" * (i % 4 == 0) for i in range(200)]
    model = fit_toxicity(
        docs_of(*texts),
        frame(LABEL_SCHEMA, *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(200))),
        "label",
    )
    long_text = generate_text(60_000, "long")
    docs = docs_of(f"{long_text} you GRZBXING", long_text, *EDGE_CASE_TEXTS).selectExpr(
        "*", "'old' AS score"
    )
    scores = [
        row.score for row in sorted(model.score(docs, ["doc_id", "score"]).collect())
    ]
    assert (
        scores[0] > 0.5
        and all(0 <= score < 0.5 for score in scores[1:])
        and scores[2] == scores[3]
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize("classes, side", [([], 0), ([1] * len(EDGE_CASE_TEXTS), 1)])
def test_fit_handles_empty_or_single_class_labels(docs_of, frame, fit, classes, side):
    model = fit(
        docs_of(*EDGE_CASE_TEXTS), frame(LABEL_SCHEMA, *enumerate(classes)), "label"
    )
    assert {
        np.sign(row.score - 0.5)
        for row in model.score(docs_of(*EDGE_CASE_TEXTS)).collect()
    } == {side}
    assert model.score(docs_of()).collect() == []


@pytest.mark.parametrize(
    "plan, label, cutoff, least_recall",
    [
        (plans.toxicity_scores, "toxic", 0.5, 0.85),
        (plans.quality_scores, "quality", 0.3, 0.95),
    ],
)
def test_held_out_accuracy(spark, data_root, plan, label, cutoff, least_recall):
    scored = plan(spark, str(data_root / "sf0.1")).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= cutoff)).all()
    test_set = scored[scored.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    is_correct = test_set.predicted == test_set[label]
    assert (
        is_correct.mean() >= 0.98
        and is_correct.groupby(test_set[label]).mean().min() >= least_recall
    )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels.loc[
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id],
        "quality",
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    docs.assign(lang="", source="")[::-1].to_parquet(tmp_path / "documents.parquet")
    assert_rows_equal(
        plans.quality_scores(spark, str(tmp_path)),
        plans.quality_scores(spark, small_dir),
    )
