"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid's list and, if it lies near a cluster boundary, replicated to a few
more. A query searches a graph over the centroids and probes the lists whose distance is close to that of the nearest.
Within a long list it probes only the nearest sublists. The search parameters are tuned against brute-force results
when the index is built, so recall does not depend on how well the vectors cluster.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    posexplode,
    size,
)

from alertsift.llm.batches import with_arrow_columns, slice_batches
from alertsift.llm.centroids import (
    SAMPLES_PER_LIST,
    CentroidGraph,
    to_scaled_matrix,
    fit_balanced_centroids,
    closest,
    cosine_to_squared_distance,
    split_into_chunks,
    l2_normalize,
)
from alertsift.llm.columns import sample_by_hash
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.sublists import LIST_ROWS, SublistCentroids
from alertsift.operators.groups import union_all
from alertsift.operators.skew import lookup_join
from alertsift.sources.scratch import create_literal_df, stored, work_tables

# Approximate cap on both the postings and the queries that a task compares at once. Longer lists are split into parts.
PART_ROWS = 4096
TUNING_QUERIES = 512
MIN_PROBES = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ProbeSelector:
    """Selects the lists to probe: those of the ``probes`` nearest centroids within ``ratio`` times the nearest distance.

    The first ``MIN_PROBES`` are never pruned, since a query may coincide with a centroid. ``homes`` counts the vectors
    nearest to each centroid. If the selected lists might hold ``k`` vectors or fewer, the largest are probed as well.
    """

    graph: CentroidGraph
    homes: np.ndarray
    k: int
    probes: int
    ratio: float

    def __call__(self, queries: np.ndarray) -> list[np.ndarray]:
        nearest, distances = self.graph.search(
            l2_normalize(queries), max(self.probes, MIN_PROBES)
        )
        probe_mask = distances <= self.ratio * distances[:, :1]
        probe_mask[:, :MIN_PROBES] = True
        selected = [list_ids[mask] for list_ids, mask in zip(nearest, probe_mask)]
        largest = np.argsort(-self.homes)
        largest = largest[
            : np.searchsorted(np.cumsum(self.homes[largest]), self.k + 1) + 1
        ]
        return [
            (
                list_ids
                if self.homes[list_ids].sum() > self.k
                else np.union1d(list_ids, largest)
            )
            for list_ids in selected
        ]


@dataclass(frozen=True)
class PostingIndex:
    """Inverted index over embeddings.

    ``vectors`` holds every valid row with its ``lists``, and ``postings`` a row per ``list`` and ``sublist`` assignment.
    A query probes ``sublist_probes`` sublists of each selected list. ``recall`` is measured on the tuning queries.
    """

    vectors: DataFrame
    chooser: ProbeSelector | None = None
    list_sizes: np.ndarray | None = None
    recall: float = 1.0
    postings: DataFrame | None = None
    splits: SublistCentroids = SublistCentroids()
    sublist_probes: int = 1

    def search(self, queries: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's approximate top ``k``.

        Queries follow the schema and validation rules of ``build_index``. Self-matches by id are excluded, and ties go
        to the smaller id.
        """
        spark = queries.sparkSession
        selector = self.chooser
        if selector is None:
            return _rank_neighbours(create_literal_df(spark, [], _RESULT_SCHEMA), 1)
        valid_queries = _deduplicate_by_id(
            _filter_valid_vectors(queries), selector.graph.centroids.shape[1]
        )
        key_expr = "shiftleft(bigint(list), 32) + sublist AS key"

        def salt_and_group(
            df: DataFrame, salt_counts: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salt_expr = f"pmod(xxhash64(vec_id), {salt_col}s) AS {salt_col}"
            replica_expr = f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}"
            return (
                lookup_join(df, salt_counts, "key")
                .selectExpr(*df.columns, salt_expr, replica_expr)
                .groupBy("key", "part", "lane")
            )

        def count_salts(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy("key").agg(
                expr(f"ceil(count(*) / {part_rows}) AS {output_col}")
            )

        def search_group(postings: pa.Table, group_queries: pa.Table) -> pa.Table:
            return _nearest_postings(group_queries, postings, selector.k).select(
                ["query_id", "vec_id", "score"]
            )

        with work_tables(spark, "search") as materialize:
            assigned = self.splits.entered(
                _explode_postings(materialize(_assign_lists(valid_queries, selector))),
                self.sublist_probes,
            )
            postings, probes = (
                df.selectExpr("vec_id", "embedding", key_expr)
                for df in (self.postings, materialize(assigned))
            )
            # Salt each sublist's postings by ``part`` and its queries by ``lane``, replicating both to cover every pair.
            salt_counts = materialize(
                count_salts(postings, "parts").join(count_salts(probes, "lanes"), "key")
            )
            cogrouped = salt_and_group(postings, salt_counts, "part", "lane").cogroup(
                salt_and_group(probes, salt_counts, "lane", "part")
            )
            return stored(
                _rank_neighbours(
                    cogrouped.applyInArrow(search_group, _RESULT_SCHEMA), selector.k
                ).distinct()
            )


def find_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Run ``PostingIndex.search`` with one index per dimension, since cosine similarity requires equal dimensions."""
    results = [PostingIndex(vectors).search(queries)]
    for dimension in _distinct_dimensions(queries):
        results.append(
            build_index(vectors.where(size("embedding") == dimension), k).search(
                queries
            )
        )
    return union_all(results)


def build_index(
    vectors: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    max_replicas: int = 4,
    boundary_ratio: float = 1.3,
    sample_values: int = 1 << 23,
    list_rows: int = LIST_ROWS,
) -> PostingIndex:
    """Index all ``vec_id`` and ``embedding`` rows for top-``k`` search at approximately ``target_recall``.

    Centroids are fitted on a hash sample of distinct vectors with at most ``sample_values`` components in total. Each
    vector is assigned to up to ``max_replicas`` centroids within ``boundary_ratio`` times its nearest distance. A list
    with more than ``list_rows`` postings is split into sublists, fitted on its own sample under the same size limit.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. The rest
    must have the same dimension; use ``find_neighbours`` for mixed dimensions. Duplicate ids keep their greatest
    vector. Other columns are ignored regardless of name. An empty index returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    dimensions = _distinct_dimensions(vectors)
    if not dimensions:
        return PostingIndex(valid_df)
    if len(dimensions) > 1:
        raise ValueError(
            f"one index can't hold vectors of lengths {dimensions[0]} and {dimensions[1]}"
        )
    dimension = dimensions[0]
    sample_rows = max(sample_values // dimension, SAMPLES_PER_LIST)
    with work_tables(vectors.sparkSession, "index") as materialize:
        valid_df = materialize(_deduplicate_by_id(valid_df, dimension))
        distinct_df = valid_df.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
        num_distinct = distinct_df.count()
        sample = sample_by_hash(
            distinct_df, "vec_id", sample_rows, num_distinct
        ).toArrow()
        # Training vectors lie closer to the fitted centroids, so tune on a mix of training and held-out vectors.
        tuning_queries = sample.take(np.arange(min(len(sample), TUNING_QUERIES)))
        training_vectors = l2_normalize(
            to_scaled_matrix(sample["embedding"][len(tuning_queries) // 3 :])
        )
        num_lists = max(
            min(math.isqrt(num_distinct), len(training_vectors) // SAMPLES_PER_LIST), 1
        )
        graph = CentroidGraph.over(fit_balanced_centroids(training_vectors, num_lists))

        def select_posting_lists(points: np.ndarray) -> pa.Array:
            nearest, distances = closest(
                l2_normalize(points), graph.centroids, max_replicas
            )
            within_boundary = distances <= boundary_ratio * distances[:, :1]
            return RaggedArray.of_lengths(
                nearest[within_boundary], within_boundary.sum(axis=1)
            ).to_list()

        indexed_df = stored(_assign_lists(valid_df, select_posting_lists))
        searchable_df = materialize(_limit_duplicate_vectors(indexed_df, k))
        list_sizes, primary_counts = _list_counts(searchable_df, num_lists)
        ground_truth = _brute_force_search(tuning_queries, searchable_df, k)
        splits = SublistCentroids.fit(
            _explode_postings(searchable_df), list_sizes, list_rows, sample_rows, k + 1
        )
        postings = stored(splits.entered(_explode_postings(searchable_df), 1))
    # If any list is split, list selection and sublist selection each get half of the allowed recall loss.
    list_recall = (1 + target_recall) / 2 if splits.numbers else target_recall
    selector, measured_recall = _tune_probe_selector(
        ProbeSelector(graph, primary_counts, k, num_lists, math.inf),
        tuning_queries,
        ground_truth,
        list_recall,
    )
    index = PostingIndex(
        indexed_df, selector, list_sizes, measured_recall, postings, splits
    )
    return (
        _tune_sublist_probes(index, tuning_queries, ground_truth, target_recall)
        if splits.numbers and ground_truth
        else index
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = (
        "forall(embedding, value -> coalesce(abs(value) < double('inf'), false))"
    )
    projected = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return projected.where(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, value -> value != 0)"
    )


def _distinct_dimensions(vectors: DataFrame) -> list[int]:
    return sorted(
        dim
        for (dim,) in _filter_valid_vectors(vectors)
        .select(size("embedding"))
        .distinct()
        .collect()
    )


def _deduplicate_by_id(vectors: DataFrame, dimension: int) -> DataFrame:
    return (
        vectors.where(size("embedding") == dimension)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as no others can be returned.

    Spark applies the limit before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("copy", row_number).where(col("copy") <= k + 1).drop("copy")
    )


def _assign_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], object]
) -> DataFrame:
    def make_transform() -> Callable:
        return lambda embeddings: [select_lists(to_scaled_matrix(embeddings))]

    return with_arrow_columns(
        vectors, make_transform, "lists array<int>", inputs=[col("embedding")]
    )


def _explode_postings(df: DataFrame) -> DataFrame:
    return df.selectExpr("vec_id", "embedding", "explode(lists) AS list")


def _list_counts(df: DataFrame, num_lists: int) -> np.ndarray:
    """Count the rows assigned to each list, and the rows that have it as their primary (first) list."""
    counts = np.zeros((2, num_lists), np.int64)
    counts_df = (
        df.select(posexplode("lists"))
        .groupBy("col")
        .agg(count("*"), expr("count_if(pos = 0)"))
    )
    for list_id, *list_counts in counts_df.collect():
        counts[:, list_id] = list_counts
    return counts


def _nearest_postings(queries: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest postings, with ``query_id`` and ``score`` columns added."""
    query_indices = posting_indices = np.empty(0, np.int64)
    scores = np.empty(0)
    if len(queries) and len(postings):
        query_matrix = to_scaled_matrix(queries["embedding"])
        posting_matrix = to_scaled_matrix(postings["embedding"])
        query_ids = np.asarray(queries["vec_id"])
        posting_ids = np.asarray(postings["vec_id"])
        parts = []
        for chunk in split_into_chunks(np.arange(len(queries))):
            row, column, score = _top_k_pairs(
                query_matrix[chunk], posting_matrix, query_ids[chunk], posting_ids, k
            )
            parts.append((chunk[row], column, score))
        query_indices, posting_indices, scores = map(np.concatenate, zip(*parts))
    matches = postings.drop_columns("embedding").take(posting_indices)
    return matches.append_column(
        "query_id", queries["vec_id"].take(query_indices)
    ).append_column("score", pa.array(scores))


def _top_k_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_ids: np.ndarray,
    right_ids: np.ndarray,
    k: int,
) -> tuple:
    """Select candidates with a matrix product, then rescore them pairwise so that identical vectors tie exactly."""
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    approx_scores = (left / left_norms[:, None]) @ (right / right_norms[:, None]).T
    approx_scores[left_ids[:, None] == right_ids] = -np.inf
    kth = -min(k, len(right))
    rows, columns = np.nonzero(
        approx_scores > np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
    )
    dot_products = [
        (left[row_chunk] * right[col_chunk]).sum(axis=1)
        for row_chunk, col_chunk in zip(
            split_into_chunks(rows), split_into_chunks(columns)
        )
    ]
    scores = np.concatenate(dot_products) / (left_norms[rows] * right_norms[columns])
    order = np.lexsort((right_ids[columns], -scores, rows))
    top_k = order[RaggedArray.of_rows(order, rows, len(left)).places() < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` neighbours per query. A vector retrieved from several lists gets the same rank each time."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.drop("query_id").columns
    ).where(col("rank") <= k)


def _brute_force_search(queries: pa.Table, indexed_df: DataFrame, k: int) -> list:
    """Return the exact nearest neighbours of a small set of queries, along with each neighbour's posting lists."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _nearest_postings(queries, pa.table(batch), k).to_batches()

    candidates = indexed_df.select("embedding", "vec_id", "lists").mapInArrow(
        search_partition, "vec_id long, lists array<int>, query_id long, score double"
    )
    return (
        _rank_neighbours(candidates, k).select("query_id", "vec_id", "lists").collect()
    )


def _tune_probe_selector(
    exhaustive: ProbeSelector,
    queries: pa.Table,
    ground_truth: list,
    target_recall: float,
) -> tuple[ProbeSelector, float]:
    """Split the allowed recall loss between ``probes`` and ``ratio``, raising both if graph search misses the target."""
    if not ground_truth:
        return exhaustive, 1.0
    points = to_scaled_matrix(queries["embedding"])
    row_by_id = {
        vec_id: row for row, vec_id in enumerate(queries["vec_id"].to_pylist())
    }
    centroid_distances = cosine_to_squared_distance(
        l2_normalize(points) @ exhaustive.graph.centroids.T
    )[[row_by_id[query_id] for query_id, *_ in ground_truth]]
    required_distances = np.array(
        [
            distances[list_ids].min()
            for distances, (*_, list_ids) in zip(centroid_distances, ground_truth)
        ]
    )
    probes = np.quantile(
        (centroid_distances <= required_distances[:, None]).sum(axis=1),
        (1 + target_recall) / 2,
        method="higher",
    )
    ratio = np.quantile(
        required_distances / centroid_distances.min(axis=1),
        (1 + target_recall) / 2,
        method="higher",
    )
    selector = replace(exhaustive, probes=int(probes), ratio=1.001 * float(ratio))
    while True:
        selected = selector(points)
        measured_recall = np.mean(
            [
                np.isin(list_ids, selected[row_by_id[query_id]]).any()
                for query_id, _, list_ids in ground_truth
            ]
        )
        if measured_recall >= min(target_recall, 1.0):
            return selector, float(measured_recall)
        selector = replace(
            selector,
            probes=math.ceil(1.25 * selector.probes),
            ratio=1.05 * selector.ratio,
        )


def _tune_sublist_probes(
    index: PostingIndex, queries: pa.Table, ground_truth: list, target_recall: float
) -> PostingIndex:
    """Set ``sublist_probes`` to the minimum that reaches ``target_recall`` within the lists selected for each query."""
    spark = index.postings.sparkSession
    selected = dict(
        zip(
            queries["vec_id"].to_pylist(),
            index.chooser(to_scaled_matrix(queries["embedding"])),
        )
    )
    hits = [
        (query_id, vec_id, list_id)
        for query_id, vec_id, list_ids in ground_truth
        for list_id in list_ids
        if list_id in selected[query_id]
    ]
    hits_df = create_literal_df(spark, hits, "query_id long, vec_id long, list int")
    query_hits_df = hits_df.join(
        spark.createDataFrame(queries).withColumnRenamed("vec_id", "query_id"),
        "query_id",
    )
    with work_tables(spark, "tuning") as materialize:
        target_postings = materialize(
            index.postings.drop("embedding").join(
                broadcast(query_hits_df), ["vec_id", "list"]
            )
        )
        min_rank = expr("min(array_position(sublists, sublist)) AS place")
        sublist_ranks = np.sort(
            index.splits.nearest(target_postings)
            .groupBy("query_id", "vec_id")
            .agg(min_rank)
            .toArrow()["place"]
        )
    probes = int(
        sublist_ranks[
            min(math.ceil(target_recall * len(ground_truth)), len(sublist_ranks)) - 1
        ]
    )
    return replace(
        index,
        sublist_probes=probes,
        recall=np.count_nonzero(sublist_ranks <= probes) / len(ground_truth),
    )
