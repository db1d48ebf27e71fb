"""Test the feature counts used to compute the classifiers' log-count ratios."""

import numpy as np
import pytest

from alertsift.llm.naive_bayes import FitLimits, log_count_ratios, build_scaled_examples
from alertsift.llm.toxicity import character_ngrams
from alertsift.sources.catalog import read_table


@pytest.mark.usefixtures("as_if_large")
def test_counts_aggregated_across_tasks_match_design_matrix(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    examples = build_scaled_examples(
        docs_df, labels_df, "toxic", character_ngrams((3, 5)), FitLimits()
    )

    doc_freqs = np.zeros((2, len(examples.scales)), int)
    for features, label in zip(examples.features, examples.labels, strict=True):
        doc_freqs[label, features] += 1
    (negative_counts, positive_counts), (num_negatives, num_positives) = (
        doc_freqs[:, :-1],
        doc_freqs[:, -1],
    )
    assert len(examples.slots) > 10
    np.testing.assert_array_equal(
        examples.scales[:-1],
        log_count_ratios(
            positive_counts, negative_counts, num_positives, num_negatives
        ),
    )
