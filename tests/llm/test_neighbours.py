"""Test nearest-neighbour search over posting lists against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from alertsift.llm import plans
from alertsift.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    closest,
    l2_normalize,
)
from alertsift.llm.neighbours import build_index, find_neighbours
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def make_skewed_clusters(count, dimension=12):
    """Generate vectors in clusters with highly skewed sizes."""
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, dimension))[
        rng.zipf(1.5, count) % 40
    ] + 0.4 * rng.normal(size=(count, dimension))


def recall(results, vectors, query_ids):
    """Check each query's scores and ranking, and return the mean recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in neighbours] == [
            1,
            2,
            3,
            4,
            5,
        ] and neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in neighbours] == pytest.approx(
            [cosines[key] for _, key, _ in neighbours], abs=1e-14
        )
        true_neighbours = [
            key for key in np.argsort(-cosines, kind="stable") if key != query_id
        ][:5]
        hits += len({key for _, key, _ in neighbours} & set(true_neighbours))
    assert len(results) == 5 * len(query_ids)
    return hits / len(results)


def test_centroids_are_balanced_on_skewed_data():
    points = l2_normalize(make_skewed_clusters(6_000))
    sizes = np.bincount(closest(points, fit_balanced_centroids(points, 60), 1)[0][:, 0])
    assert sizes.max() < 2.5 * sizes.mean()


def test_graph_search_finds_nearest_centroids():
    centroids, points = np.split(
        l2_normalize(np.random.default_rng(0).normal(size=(2_100, 12))), [2_000]
    )
    approximate = CentroidGraph.over(centroids).search(points, 10)[0]
    exact = closest(points, centroids, 10)[0]
    assert (
        np.mean(
            [
                len(set(approximate_ids) & set(exact_ids))
                for approximate_ids, exact_ids in zip(approximate, exact)
            ]
        )
        > 9.7
    )


def test_graph_search_reaches_small_clusters():
    points = l2_normalize(make_skewed_clusters(16_000))
    centroids = fit_balanced_centroids(points, 1_000)
    queries = points[:2_000]
    results = CentroidGraph.over(centroids).search(queries, 8)[0]
    assert np.mean(results[:, 0] == closest(queries, centroids, 1)[0][:, 0]) > 0.99
    assert all(len(set(centroid_ids)) == 8 for centroid_ids in results)


def test_search_prunes_and_maintains_recall_with_duplicate_vectors(frame, as_if_large):
    vectors = make_skewed_clusters(3_000)
    vectors[::3] = vectors[0]
    df = frame(SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(df)
    posting_stats = index.vectors.selectExpr(
        "count(*)", "min(size(lists))", "max(size(lists))"
    ).first()
    assert (
        tuple(posting_stats) == (3_000, 1, 4)
        and index.recall >= 0.98
        and index.list_sizes.max() < 300
    )
    assert (
        np.mean(list(map(len, index.chooser(vectors[1::50]))))
        < len(index.list_sizes) / 3
    )
    results = index.search(df.where("vec_id % 20 = 0"), part_rows=30).collect()
    assert recall(results, vectors, range(0, 3_000, 20)) >= 0.95
    assert sorted(row.vec_id for row in results if row.query_id == 60) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_splitting_long_lists_bounds_rows_scanned_as_table_grows(frame):
    sublist_sizes, rows_scanned = [], []
    for count in (4_000, 32_000):
        vectors = np.random.default_rng(0).normal(size=(count, 4))
        df = frame(SCHEMA, *enumerate(vectors.tolist()))
        index = build_index(df, sample_values=4 * 600, list_rows=160)
        sublist_sizes.append(
            index.postings.groupBy("list", "sublist")
            .count()
            .selectExpr("avg(count)")
            .first()[0]
        )
        rows_scanned.append(index.sublist_probes * sublist_sizes[-1])
    assert (
        index.list_sizes.mean() > 1_000
        and sublist_sizes[1] < 1.2 * sublist_sizes[0]
        and rows_scanned[1] < 2 * rows_scanned[0]
    )
    assert (
        recall(
            index.search(df.where("vec_id % 100 = 0")).collect(),
            vectors,
            range(0, count, 100),
        )
        >= 0.95
    )


def test_split_lists_maintain_recall_with_many_parallel_vectors(frame, as_if_large):
    vectors = make_skewed_clusters(1_500)
    vectors[::3] = np.ldexp(vectors[0], np.arange(-250, 250)[:, None])
    df = frame(SCHEMA, *enumerate(vectors.tolist()))
    results = (
        build_index(df, list_rows=60)
        .search(df.where("vec_id % 20 = 0"), part_rows=100)
        .collect()
    )
    assert recall(results, vectors, range(0, 1_500, 20)) >= 0.95
    assert sorted(row.vec_id for row in results if row.query_id == 60) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(frame):
    valid_rows = [
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    df = frame(SCHEMA, *valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0]))
    df = df.selectExpr("*", "7 AS lists", "8 AS score")
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -1.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -1.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(find_neighbours(df, df), expected)


def test_mixed_dimensions_are_searched_separately(frame):
    df = frame(
        SCHEMA, (1, [1.0]), (2, [2.0]), (3, [-1.0]), (4, [1.0, 0.0]), (5, [0.0, 1.0])
    )
    neighbours_df = find_neighbours(df, df.where("vec_id IN (1, 4)"))
    assert_rows_equal(neighbours_df, [(1, 1, 2, 1.0), (1, 2, 3, -1.0), (4, 1, 5, 0.0)])
    with pytest.raises(ValueError, match="lengths 1 and 2"):
        build_index(df)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(frame, rows):
    neighbours_df = build_index(frame(SCHEMA, *rows)).search(frame(SCHEMA, *rows))
    assert (
        neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours_df.collect() == []
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_plan_meets_recall_target(spark, data_root, scale):
    table = pq.read_table(data_root / scale / "embeddings.parquet").sort_by("vec_id")
    results = plans.nearest_neighbours(spark, str(data_root / scale)).collect()
    assert (
        recall(
            results, np.array(table["embedding"].to_pylist()), range(0, len(table), 50)
        )
        >= 0.95
    )
