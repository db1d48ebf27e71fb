"""Toxicity classifier: logistic regression on character n-grams, scaled by their naive Bayes log-count ratios.

Character n-grams are robust to inflections, compounds and misspellings of an abusive stem, in any language.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from alertsift.llm.naive_bayes import (
    FitLimits,
    LinearTextModel,
    NgramSource,
    build_scaled_examples,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.solvers import fit_logistic
from alertsift.llm.texts import to_code_points, ngrams


def character_ngrams(orders: Sequence[int]) -> NgramSource:
    """Return an extractor for the character n-grams of lowercased text.

    The text is padded with a space at each end so that the first and last words are treated like any other.
    """

    def extract_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
        code_points = to_code_points(
            pc.binary_join_element_wise(
                "", pc.utf8_lower(texts.cast(pa.string())), "", " "
            )
        )
        return (ngrams(code_points, order) for order in orders)

    return extract_ngrams


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    orders: Sequence[int] = (3, 5, 7),
    cost: float = 1.0,
    bounds: FitLimits = FitLimits(),
) -> LinearTextModel:
    """Train a classifier for ``label`` on the texts of ``docs``, joined to ``labels`` on ``doc_id``.

    A larger ``cost`` means less regularisation. Null and conflicting labels are ignored and duplicate rows count
    once. With no usable labels every score is 0.5; with only one class, all scores are biased towards that class.
    """
    examples = build_scaled_examples(
        docs, labels, label, character_ngrams(orders), bounds
    )
    return examples.model(
        fit_logistic(examples.features, examples.scales, examples.labels, cost)
    )
