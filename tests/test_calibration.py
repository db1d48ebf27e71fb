"""Test isotonic and sigmoid calibration against NumPy reference calculations."""

import numpy as np
import pytest
from alertsift.plans import training as plans
from tests.support import assert_rows_equal, connect_duckdb

COUNTS_SCHEMA = "model string, risk_score double, n bigint, positives bigint"


def load_labelled_scores(data_dir, model):
    sql = f"""SELECT risk_score, is_important FROM scores_{model} JOIN alert_labels USING (id)
        WHERE is_important IN (0, 1) AND risk_score IS NOT NULL"""
    return np.array(connect_duckdb(data_dir).execute(sql).fetchall()).T


def reference_isotonic_fit(counts, positives):
    """Fit isotonic regression with the max-min formula: fit[i] = max over j <= i of min over k >= i of mean(j..k)."""
    cum_counts = np.append(0, counts.cumsum())
    cum_positives = np.append(0, positives.cumsum())
    return [
        (
            (cum_positives[i + 1 :] - cum_positives[: i + 1, None])
            / (cum_counts[i + 1 :] - cum_counts[: i + 1, None])
        )
        .min(axis=1)
        .max()
        for i in range(len(counts))
    ]


def sigmoid_gradient_and_loss(scores, labels, slope, intercept):
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / ((labels == 0).sum() + 2),
    )
    logits = slope * scores + intercept
    errors = 1 / (1 + np.exp(-logits)) - targets
    return [errors.mean(), (errors * scores).mean()], (
        np.logaddexp(0, logits) - targets * logits
    ).mean()


def test_isotonic_calibration_matches_least_squares_fit(spark, small_dir):
    fitted_df = plans.calibrate_isotonic(spark, small_dir)
    for model in ("rf", "brf"):
        scores, labels = load_labelled_scores(small_dir, model)
        unique_scores, inverse_indices, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        positives = np.bincount(inverse_indices, labels).astype(int)
        columns = (
            unique_scores,
            counts,
            positives,
            np.array(reference_isotonic_fit(counts, positives)),
        )
        assert_rows_equal(
            fitted_df.where(fitted_df.model == model).drop("model"),
            list(zip(*(c.tolist() for c in columns))),
        )


def test_sigmoid_calibration_minimises_cross_entropy(spark, medium_dir):
    for row in plans.calibrate_sigmoid(spark, medium_dir).collect():
        scores, labels = load_labelled_scores(medium_dir, row.model)
        gradient, loss = sigmoid_gradient_and_loss(
            scores, labels, row.slope, row.intercept
        )
        assert (row.positives, row.negatives) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert gradient == pytest.approx(
            [0, 0], abs=1e-10
        ) and row.loss == pytest.approx(loss, rel=1e-10)
