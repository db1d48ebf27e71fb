"""Shared features for the text classifiers: hashed n-gram indicators scaled by naive Bayes log-count ratios.

The scaling follows Wang and Manning (2012). Spark samples the labelled texts, counts their n-grams per class, selects
the informative ones and builds the sample's design matrix. The model has one weight per selected feature and scores
any number of texts without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, broadcast, col, expr

from alertsift.llm.batches import with_arrow_columns, with_memory_release, slice_batches
from alertsift.llm.columns import sample_by_hash, named, sanitize_text
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.solvers import sigmoid
from alertsift.llm.texts import GOLDEN_RATIO_64
from alertsift.sources.scratch import cached

# Maps a column of texts to one ``RaggedArray`` of 64-bit n-gram hashes per n-gram type.
NgramSource = Callable[[pa.Array], Iterable[RaggedArray]]

SLOT_BITS = 22
_STRIPE_SLOTS = 1 << 16
# Pseudocount added to each n-gram's document count in the minority class, scaled proportionally for the majority class.
SMOOTHING = 1.0
# Spurious n-grams would accumulate as noise in long texts, so a feature must pass the G-test at the 0.01% level or,
# when there are too few labels for that, exceed a third of the largest G statistic.
G_TEST_THRESHOLD = 15.14


@dataclass(frozen=True)
class FitLimits:
    """Training limits. ``examples`` caps the number of labelled documents; larger inputs are sampled by id hash.

    This is the only limit on a fit: every informative n-gram becomes a feature. The solvers use four bytes per feature
    of each example, so lower it if the labelled texts are very long.
    """

    examples: int = 10_000


@dataclass(frozen=True)
class LinearTextModel:
    """Linear classifier that scores a text as the sigmoid of ``bias`` plus the weights of its n-gram hash slots."""

    ngrams: NgramSource
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add or replace the ``score`` column, retaining the input columns in ``keep`` (all by default).

        Null texts are scored as empty strings. Rows are scored independently, so duplicates are preserved and empty
        input gives empty output. Each text is processed whole regardless of length, using about 40 bytes per character.
        """

        def make_scorer() -> Callable:
            featurize = _make_featurizer(self.ngrams, self.slots)

            def score_batch(texts: pa.Array) -> list[np.ndarray]:
                features = featurize(texts)
                return [
                    sigmoid(
                        self.bias
                        + features.holding(self.weights[features.values]).sums()
                    )
                ]

            return score_batch

        return with_arrow_columns(docs, make_scorer, "score double", keep)


@dataclass(frozen=True)
class ScaledExamples:
    """Labelled texts as lists of feature indices. The last feature is the intercept and is present in every row."""

    ngrams: NgramSource
    slots: np.ndarray
    scales: np.ndarray
    features: RaggedArray
    labels: np.ndarray

    def model(self, weights: np.ndarray, bias_offset: float = 0.0) -> LinearTextModel:
        """Build a model from weights fitted on the scaled features, adding ``bias_offset`` to the intercept."""
        coefficients = weights * self.scales
        return LinearTextModel(
            self.ngrams,
            self.slots,
            coefficients[:-1],
            float(coefficients[-1] + bias_offset),
        )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for up to ``sample_size`` labelled documents, without shuffling the rest.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. If an id has several texts, the
    lexicographically greatest is used.
    """
    valid_labels = labels.select(
        "doc_id", named(label_col).try_cast("double").alias("label")
    )
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    per_id = valid_labels.groupBy("doc_id").agg(
        expr("int(min(label)) AS label"), expr("max(label) AS greatest")
    )
    sampled = sample_by_hash(
        per_id.where("label = greatest"), "doc_id", sample_size, valid_labels.count()
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .select("doc_id", sanitize_text(), "label")
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def build_scaled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    ngrams: NgramSource,
    limits: FitLimits,
) -> ScaledExamples:
    """Build the design matrix for a bounded sample of the labelled documents, ordered by ``doc_id``."""
    num_tasks = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        max(1, limits.examples // 1000),
    )
    with cached(
        sample_labelled_docs(docs, labels, label_col, limits.examples).coalesce(
            num_tasks
        )
    ) as sample:
        num_pos, num_neg = sample.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        with cached(
            _with_g_statistic(
                _class_counts(sample, ngrams).coalesce(num_tasks), num_pos, num_neg
            )
        ) as counts:
            max_g = counts.selectExpr("coalesce(max(g), 0)").first()[0]
            selected = counts.where(
                col("g") > min(G_TEST_THRESHOLD, max_g / 3 + 1e-6)
            ).toArrow()
        ranked = selected.sort_by([("g", "descending"), ("slot", "ascending")])
        slots, pos_counts, neg_counts = (
            np.asarray(ranked[name]) for name in ("slot", "with_one", "with_zero")
        )

        def make_transform() -> Callable:
            featurize = _make_featurizer(ngrams, slots)
            return lambda texts: [featurize(texts).to_list()]

        features_df = with_arrow_columns(
            sample, make_transform, "features array<int>", ["doc_id", "label"]
        )
        table = features_df.withColumn(
            "features", array_append("features", len(slots))
        ).toArrow()
    scales = np.append(log_count_ratios(pos_counts, neg_counts, num_pos, num_neg), 1.0)
    order = np.argsort(np.asarray(table["doc_id"]))
    return ScaledExamples(
        ngrams,
        slots,
        scales,
        _reorder_lists(table["features"], order),
        np.asarray(table["label"])[order],
    )


def _reorder_lists(lists: pa.ChunkedArray, order: np.ndarray) -> RaggedArray:
    """Reorder the lists with a single copy; sorting the Arrow table would make three."""
    views = [row for chunk in lists.chunks for row in RaggedArray.from_list(chunk)]
    rows = [views[index] for index in order]
    return RaggedArray.of_lengths(
        np.concatenate([np.empty(0, np.int32), *rows]), list(map(len, rows))
    )


def log_count_ratios(
    pos_counts: np.ndarray, neg_counts: np.ndarray, num_pos: int, num_neg: int
) -> np.ndarray:
    """Return the log ratio of each n-gram's relative document frequency in the positive and negative classes.

    Both frequencies get the same smoothing, so class imbalance does not bias rare n-grams towards either class.
    """
    smoothing = SMOOTHING / max(min(num_pos, num_neg), 1)
    return np.log(
        (pos_counts / max(num_pos, 1) + smoothing)
        / (neg_counts / max(num_neg, 1) + smoothing)
    )


def _slots(grams: RaggedArray) -> RaggedArray:
    return grams.holding(
        ((grams.values * GOLDEN_RATIO_64) >> (64 - SLOT_BITS)).view(np.int64)
    )


def _union_slots(parts: Iterable[RaggedArray], num_rows: int) -> RaggedArray:
    """Return each row's distinct values across all parts. Values must be below ``2 ** SLOT_BITS``."""
    keys = np.sort(
        np.concatenate([part.rows() << SLOT_BITS | part.values for part in parts])
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return RaggedArray.of_rows(
        (keys & ((1 << SLOT_BITS) - 1)).astype(np.int32), keys >> SLOT_BITS, num_rows
    )


def _make_featurizer(
    ngrams: NgramSource, slots: np.ndarray
) -> Callable[[pa.Array], RaggedArray]:
    """Return a function that maps each text to its feature indices, i.e. the positions of its hash slots in ``slots``."""
    is_selected = np.zeros(1 << SLOT_BITS, bool)
    feature_index = np.zeros(1 << SLOT_BITS, np.int32)
    is_selected[slots], feature_index[slots] = True, np.arange(len(slots))

    def featurize(texts: pa.Array) -> RaggedArray:
        hits = (
            part.where(is_selected.take(part.values))
            for part in map(_slots, ngrams(texts))
        )
        return _union_slots(
            (part.holding(feature_index[part.values]) for part in hits), len(texts)
        )

    return featurize


def _class_counts(sample: DataFrame, ngrams: NgramSource) -> DataFrame:
    """Count the documents of each class that contain each hash slot.

    Each task sees most slots, so partial counts are shuffled as compressed stripes of slots instead of a row per slot.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << SLOT_BITS, np.int32)
        for batch in slice_batches(batches):
            present = _union_slots(map(_slots, ngrams(batch["text"])), len(batch))
            np.add.at(
                counts,
                2 * present.values
                + np.repeat(np.asarray(batch["label"]), present.lengths),
                np.int32(1),
            )
        stripes = counts.reshape(-1, 2 * _STRIPE_SLOTS)
        compressed = [
            pa.compress(stripe.tobytes(), "zstd", asbytes=True) for stripe in stripes
        ]
        yield pa.record_batch(
            {
                "first_slot": np.arange(len(compressed)) * _STRIPE_SLOTS,
                "counts": compressed,
            }
        )

    def merge_counts(stripes: pa.Table) -> pa.Table:
        totals = np.zeros(2 * _STRIPE_SLOTS, np.int32)
        for compressed in stripes["counts"].to_pylist():
            totals += np.frombuffer(
                pa.decompress(compressed, totals.nbytes, "zstd"), np.int32
            )
        neg_counts, pos_counts = totals.astype(np.int64).reshape(-1, 2).T
        nonzero = np.flatnonzero(neg_counts | pos_counts)
        slots = stripes["first_slot"][0].as_py() + nonzero
        return pa.table(
            {
                "slot": slots,
                "with_one": pos_counts[nonzero],
                "with_zero": neg_counts[nonzero],
            }
        )

    partial_counts = sample.select("text", "label").mapInArrow(
        with_memory_release(count_partition), "first_slot long, counts binary"
    )
    return partial_counts.groupBy("first_slot").applyInArrow(
        merge_counts, "slot long, with_one long, with_zero long"
    )


def _with_g_statistic(counts: DataFrame, num_pos: int, num_neg: int) -> DataFrame:
    """Add each slot's G statistic, which is proportional to its mutual information with the label."""

    def weighted_entropy_sql(pos: str, neg: str) -> str:
        terms = (f"({n}) * ln(greatest({n}, 1))" for n in (f"{pos} + {neg}", pos, neg))
        return f"({' - '.join(terms)})"

    overall = weighted_entropy_sql(f"{num_pos}", f"{num_neg}")
    present = weighted_entropy_sql("with_one", "with_zero")
    absent = weighted_entropy_sql(f"{num_pos} - with_one", f"{num_neg} - with_zero")
    return counts.withColumn("g", expr(f"2 * ({overall} - {present} - {absent})"))
