"""Quality classifier: an SVM on binary n-gram features scaled by their naive Bayes log-count ratios (NBSVM)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from alertsift.llm.naive_bayes import (
    FitLimits,
    LinearTextModel,
    NgramSource,
    ScaledExamples,
    build_scaled_examples,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.solvers import example_sums, fit_hinge, fit_platt
from alertsift.llm.texts import CharacterClassifier, mix64, ngrams, run_hashes, runs

# Bit flags that make up a word shape.
LOWER = 1
UPPER = 2
DIGIT = 4
SYMBOL = 8
REPEAT = 16
CALIBRATION_FOLDS = 3


def _classify_char(character: str) -> int:
    if character.isalpha():
        return UPPER if character.isupper() else LOWER
    return 0 if character.isspace() else DIGIT if character.isdigit() else SYMBOL


def token_and_shape_ngrams() -> NgramSource:
    """Return a feature extractor for token unigrams and bigrams, and word-shape n-grams up to length four.

    A token is a run of letters and digits, or a run of symbols. A word shape records which character classes the word
    contains and whether it repeats the previous word, which captures all-caps text, symbol noise and keyword stuffing
    regardless of vocabulary.
    """
    classifier = CharacterClassifier(_classify_char)

    def extract_ngrams(texts: pa.Array) -> list[RaggedArray]:
        char_classes = classifier(RaggedArray.from_binary(texts).values)
        lowercased = RaggedArray.from_binary(pc.ascii_lower(texts))
        in_word = char_classes != 0
        tokens = run_hashes(lowercased, in_word + (char_classes & SYMBOL))
        words = run_hashes(lowercased, in_word)
        shapes = np.bitwise_or.reduceat(
            char_classes, runs(lowercased, in_word)[0].values
        )
        shapes[
            (words.values == np.roll(words.values, 1)) & (words.places() > 0)
        ] |= REPEAT
        shape_hashes = words.holding(mix64(shapes.astype(np.uint64)))
        return [
            tokens,
            ngrams(tokens, 2),
            *(ngrams(shape_hashes, order) for order in (1, 2, 3, 4)),
        ]

    return extract_ngrams


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 0.1,
    bounds: FitLimits = FitLimits(),
) -> LinearTextModel:
    """Train a classifier that predicts ``label`` from document text, joining ``labels`` to ``docs`` on ``doc_id``.

    A larger ``cost`` gives a harder margin. Platt scaling on out-of-fold margins calibrates scores to probabilities.
    Null and conflicting labels are ignored, and duplicate rows count once. With no usable labels every score is 0.5;
    with a single class, all scores are biased towards that class.
    """
    examples = build_scaled_examples(
        docs, labels, label, token_and_shape_ngrams(), bounds
    )
    slope, intercept = fit_platt(_out_of_fold_margins(examples, cost), examples.labels)
    return examples.model(
        slope * fit_hinge(examples.features, examples.scales, examples.labels, cost),
        intercept,
    )


def _out_of_fold_margins(examples: ScaledExamples, cost: float) -> np.ndarray:
    """Return each example's margin under a model trained on the other folds. Folds are stratified by class."""
    class_order = np.argsort(examples.labels, kind="stable")
    margins = np.zeros(len(class_order))
    for fold in range(CALIBRATION_FOLDS):
        held_out = class_order[fold::CALIBRATION_FOLDS]
        weights = fit_hinge(
            examples.features, examples.scales, examples.labels, cost, left_out=held_out
        )
        margins[held_out] = example_sums(examples.features, weights * examples.scales)[
            held_out
        ]
    return margins
