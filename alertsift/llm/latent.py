"""Latent semantic analysis of a corpus's passages, using a distributed randomised SVD (Halko et al., 2011).

Feature hashing maps every word to one of a fixed number of terms, so the model size is independent of the vocabulary.
A document is a packed list of 1-based term ids. Its passages are the rows of a TF-IDF matrix A, with binary term
frequencies and L2-normalised rows. A is never materialized: each task multiplies its own passages by a tall-and-skinny
matrix, and only partial sums the size of that matrix are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from alertsift.llm.batches import slice_batches
from alertsift.llm.ragged import RaggedArray

TERM = np.uint16
TERMS = 1 << 15
TERMS_AT_ONCE_BYTES = 1 << 19
_OVERSAMPLING = 8
_SHORT_LIST = 40
# Lists per batch, chosen so the running sums stay in the CPU cache.
_LISTS_AT_ONCE = 256
_STRIPE_VALUES = 1 << 14
# Tree aggregation fan-in: partitions summed per task before the shuffle, then the limit on partial sums per task.
_PARTITIONS_PER_TASK = 16
_SUMS_PER_TASK = 256
_RESIDUAL_DIRECTIONS = 80
_RESIDUAL_WEIGHT = 0.7


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(word_hashes & TERMS - 1, 1).astype(TERM)


def split_into_passages(
    documents: RaggedArray, width: int, stride: int
) -> tuple[RaggedArray, RaggedArray]:
    """Split documents into sliding windows. Return the start offsets per document and the distinct terms per window."""
    lengths = documents.lengths
    starts = RaggedArray.of_ranges(
        0, np.maximum(-((width - lengths) // stride), 0) + (lengths > 0)
    )
    starts.values *= stride
    doc_indices = starts.rows()
    terms = sliding_window_view(np.pad(documents.values, (0, width)), width)[
        documents.offsets[doc_indices] + starts.values
    ]
    last_windows = starts.offsets[1:][lengths > 0] - 1
    terms[last_windows] *= (
        np.arange(width)
        < (lengths[doc_indices[last_windows]] - starts.values[last_windows])[:, None]
    )
    terms.sort(axis=1)
    is_distinct = terms != 0
    is_distinct[:, 1:] &= terms[:, 1:] != terms[:, :-1]
    return starts, RaggedArray.of_lengths(terms[is_distinct], is_distinct.sum(axis=1))


def sum_rows(table: np.ndarray, index_lists: RaggedArray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each index list, i.e. multiply a sparse matrix of ones by a dense matrix."""
    longest_first = np.argsort(-index_lists.lengths)
    row_indices = index_lists.values.astype(np.intp)
    starts = index_lists.offsets[longest_first]
    lengths = index_lists.lengths[longest_first]
    sums = np.empty((len(index_lists), table.shape[1]), table.dtype)
    for batch_start in range(0, len(index_lists), _LISTS_AT_ONCE):
        batch = slice(batch_start, batch_start + _LISTS_AT_ONCE)
        sums[longest_first[batch]] = _sum_spans(
            table, row_indices, starts[batch], lengths[batch]
        )
    return sums


def _sum_spans(
    table: np.ndarray, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` for each span of ``row_indices``. Spans must be sorted longest first.

    The first ``_SHORT_LIST`` positions are vectorized across spans; the tail of each longer span is summed separately.
    """
    sums = np.zeros((len(starts), table.shape[1]), table.dtype)
    positions = np.arange(min(lengths[0], _SHORT_LIST))[:, None]
    for rows, num_active in zip(
        row_indices.take(starts + positions, mode="clip"),
        (lengths > positions).sum(axis=1).tolist(),
    ):
        sums[:num_active] += table.take(rows[:num_active], axis=0)
    for span in range(np.count_nonzero(lengths > _SHORT_LIST)):
        sums[span] += table.take(
            row_indices[starts[span] + _SHORT_LIST : starts[span] + lengths[span]],
            axis=0,
        ).sum(axis=0)
    return sums


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: the per-term ``idf``, the IDF-weighted basis and the number of training ``passages``."""

    idf: np.ndarray
    weighted_basis: np.ndarray
    passages: float

    def with_residual(self) -> "LatentSpace":
        """Append down-weighted random projections of the residual that the singular vectors do not capture.

        The singular vectors capture the corpus's topics. Texts on the same topic differ in their rare words, which lie
        outside that subspace.
        """
        basis = self.weighted_basis / self.idf[:, None]
        noise = np.random.default_rng(1).standard_normal(
            (len(basis), _RESIDUAL_DIRECTIONS), np.float32
        )
        residual = (noise - basis @ (basis.T @ noise)) * (
            _RESIDUAL_WEIGHT / _RESIDUAL_DIRECTIONS**0.5
        )
        return replace(
            self,
            weighted_basis=np.hstack(
                [self.weighted_basis, self.idf[:, None] * residual]
            ),
        )

    def energies(self, bags: RaggedArray) -> np.ndarray:
        """Return the squared L2 norm of each bag's TF-IDF vector before normalisation."""
        return np.maximum(
            bags.holding(self.idf.take(bags.values) ** 2).sums(), np.float32(1e-12)
        )

    def directions(self, texts: RaggedArray) -> np.ndarray:
        """Embed each list of word hashes as a unit vector, or as the zero vector if it is empty."""
        flat_indices = np.sort(texts.rows() * TERMS + hashes_to_terms(texts.values))
        rows, terms = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) != 0], TERMS
        )
        return self.projected(RaggedArray.of_rows(terms, rows, len(texts)))

    def projected(self, bags: RaggedArray) -> np.ndarray:
        """Project each bag of distinct terms to a unit vector, or to the zero vector if it is empty."""
        sums = sum_rows(self.weighted_basis, bags)
        sums /= np.maximum(
            np.sqrt(np.einsum("ij,ij->i", sums, sums)), np.float32(1e-12)
        )[:, None]
        return sums

    def gram_product(self, bags: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms in these rows of A and, for those terms, the rows' contribution to AᵀA times the basis."""
        scaled = sum_rows(self.weighted_basis, bags) / self.energies(bags)[:, None]
        counts = np.bincount(bags.values)
        terms = np.flatnonzero(counts)
        rows_by_term = RaggedArray.of_lengths(
            bags.rows()[np.argsort(bags.values, kind="stable")], counts[terms]
        )
        return terms, self.idf[terms, None] * sum_rows(scaled, rows_by_term)


def fit_latent_space(
    documents: DataFrame, width: int, rank: int, passes: int, terms: int = TERMS
) -> LatentSpace:
    """Fit a latent space from the leading right singular vectors of all passages of ``documents``.

    An initial pass counts document frequencies, followed by ``passes`` steps of subspace iteration. The last step also
    gives the Nyström approximation of AᵀA from which the singular vectors are extracted.
    """

    def count_frequencies(bags: RaggedArray) -> tuple[slice, np.ndarray]:
        counts = np.bincount(bags.values, minlength=terms)
        counts[0] = len(bags)
        return slice(None), counts[:, None]

    counts = _sum_over_passages(documents, width, (terms, 1), count_frequencies)[:, 0]
    num_passages = max(counts[0], 1)
    idf = (1 + np.log((1 + num_passages) / (1 + counts))).astype(np.float32)

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            idf, (idf[:, None] * basis).astype(np.float32, order="C"), num_passages
        )

    sketch = np.random.default_rng(0).standard_normal(
        (terms, min(rank + _OVERSAMPLING, terms)), np.float32
    )
    for _ in range(passes):
        basis = _principal_axes(sketch)
        space = build_space(basis)
        sketch = (
            _sum_over_passages(documents, width, basis.shape, space.gram_product)
            / num_passages
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    return build_space(
        _principal_axes(
            sketch
            @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
        )[:, :rank]
    )


def _principal_axes(matrix: np.ndarray) -> np.ndarray:
    """Compute the left singular vectors of a tall matrix from its small Gram matrix, by descending singular value.

    Vectors with negligible singular values are numerical noise and are set to zero.
    """
    matrix_f64 = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix_f64.T @ matrix_f64)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues.max(initial=0), eigenvalues, np.inf)
    )
    return matrix @ (eigenvectors / singular_values)[:, ::-1].astype(np.float32)


def _sum_over_passages(
    documents: DataFrame, width: int, shape: tuple[int, int], map_fn: Callable
) -> np.ndarray:
    """Sum a matrix over all passages. ``map_fn`` maps a batch of passages to row indices and the values to add."""

    def to_record_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
        packed = pa.array(
            [values.astype(np.float32).tobytes() for values in stripes.values()],
            pa.binary(),
        )
        return pa.record_batch(
            {"start": pa.array(list(stripes), pa.int64()), "sums": packed}
        )

    def sum_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slice_batches(batches, TERMS_AT_ONCE_BYTES):
            rows, values = map_fn(
                split_into_passages(
                    RaggedArray.from_binary(batch["terms"], TERM), width, width
                )[1]
            )
            sums[rows] += values
        if sums.any():
            yield to_record_batch(
                {
                    start: sums.ravel()[start : start + _STRIPE_VALUES]
                    for start in range(0, sums.size, _STRIPE_VALUES)
                }
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = {}
        for batch in batches:
            for start, values in zip(
                batch["start"].to_pylist(),
                RaggedArray.from_binary(batch["sums"], np.float32),
            ):
                stripes[start] = stripes.get(start, np.float64(0)) + values
        yield to_record_batch(stripes)

    schema = "start long, sums binary"
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, documents.rdd.getNumPartitions() // _PARTITIONS_PER_TASK
    )
    partial_sums = (
        documents.select("terms").coalesce(num_tasks).mapInArrow(sum_passages, schema)
    )
    if (num_groups := num_tasks // _SUMS_PER_TASK) > 1:
        # Add an intermediate aggregation level; otherwise each stripe would receive a partial sum from every task.
        group_id = spark_partition_id() % num_groups
        partial_sums = (
            partial_sums.withColumn("team", group_id)
            .repartition(num_groups, "team")
            .mapInArrow(sum_stripes, schema)
        )
    matrix = np.zeros(shape, np.float32)
    for start, values in (
        partial_sums.repartition(parallelism, "start")
        .mapInArrow(sum_stripes, schema)
        .collect()
    ):
        matrix.ravel()[start : start + _STRIPE_VALUES] = np.frombuffer(
            values, np.float32
        )
    return matrix
