"""Test hard negative mining against brute force, and test tree pruning. The generated vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from alertsift.llm import plans
from alertsift.llm.gnat import Gnat, cosine_to_angle, unpacked
from alertsift.llm.hard_negatives import MiningConfig, mine_hard_negatives
from alertsift.llm.score_windows import TreeLimits, WindowIndex, build_window_index
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, label int"
TINY_TREE_SIZES = TreeLimits(sample_values=400, part_values=240, leaf_rows=6)


def brute_force_hard_negatives(rows, anchor_stride, config=MiningConfig()):
    valid_rows = [
        (key, [math.floor(config.scale * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        candidates = [
            (sum(map(int.__mul__, anchor_vector, vector)), key, label)
            for key, vector, label in valid_rows
            if key != anchor
        ]
        candidates.sort(key=lambda row: (-row[0], row[1]))
        for score, positive, _ in [row for row in candidates if row[2] == anchor_label][
            : config.positives
        ]:
            low, high = config.low_percent * score, config.high_percent * score
            window = [
                row
                for row in candidates
                if row[2] != anchor_label and low <= 100 * row[0] <= high
            ]
            for rank, (negative_score, negative, _) in enumerate(
                window[: config.negatives], 1
            ):
                yield anchor, positive, rank, negative, score, negative_score


def make_clustered_vectors(count, dimension, seed):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(20, dimension))[rng.integers(20, size=count)] + rng.normal(
        0, 0.1, (count, dimension)
    )


@pytest.mark.parametrize(
    "inner, outer",
    [(0.0, 0.2), (2.4, math.pi), (0.6, 0.7)],
    ids=["ball", "outside", "ring"],
)
def test_annulus_search_prunes_most_leaves_without_false_negatives(inner, outer):
    points = make_clustered_vectors(5_000, 8, 0)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    (tree, leaves), queries = Gnat.grow(points, 32), points[:100]
    visited = np.zeros((100, 5_000), bool)
    for leaf, query_indices in tree.search(
        queries, np.full(100, inner), np.full(100, outer)
    ):
        visited[np.ix_(query_indices, leaves[leaf])] = True
    distances = cosine_to_angle(queries @ points.T)
    in_range = (inner <= distances) & (distances <= outer)
    assert in_range.any() and visited[in_range].all() and visited.mean() < 0.15
    assert sorted(leaves.values) == list(range(5_000)) and leaves.lengths.max() <= 32


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rules",
    [MiningConfig(), MiningConfig(2, 7, 50, 120, scale=2)],
    ids=["default", "full of ties"],
)
def test_triples_match_brute_force_across_partitions(frame, rules):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(900, 4, 1) * rng.uniform(0.2, 2, (900, 1))
    vectors[::3] = vectors[0]
    rows = list(
        zip(range(-100, 800), vectors.tolist(), rng.integers(4, size=900).tolist())
    )
    triples_df = mine_hard_negatives(
        frame(SCHEMA, *rows), col("vec_id") % 10 == 0, rules, TINY_TREE_SIZES
    )
    assert_rows_equal(triples_df, list(brute_force_hard_negatives(rows, 10, rules)))


def test_rare_label_anchors_are_routed_only_to_partitions_with_their_label(
    frame, monkeypatch
):
    rows = [
        (key, vector, key // 3)
        for key, vector in enumerate(make_clustered_vectors(900, 4, 2).tolist())
    ]
    routing_stats = []

    def routed_spy(
        index, queries_df, same_label, own_part_only, original_routed=WindowIndex.routed
    ):
        routed_df = original_routed(index, queries_df, same_label, own_part_only)
        if same_label and not own_part_only:
            routing_stats.append((routed_df.count(), index.part_count))
        return routed_df

    monkeypatch.setattr(WindowIndex, "routed", routed_spy)
    triples_df = mine_hard_negatives(
        frame(SCHEMA, *rows), col("vec_id") % 10 == 0, sizes=TINY_TREE_SIZES
    )
    assert_rows_equal(triples_df, list(brute_force_hard_negatives(rows, 10)))
    ((num_visits, num_partitions),) = routing_stats
    assert num_partitions >= 15 and num_visits <= 3 * 90


def test_duplicate_vectors_are_spread_across_small_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id AS vec_id", "id % 2 AS label", "array(1L, 2L) AS vector"
    )
    partitions = build_window_index(df, TreeLimits(part_values=200)).parts.collect()
    sizes = [len(unpacked(partition.subtree)[-1]) for partition in partitions]
    assert sum(sizes) == 3_000 and max(sizes) < 150


def test_handles_edge_case_rows(frame):
    rows = [
        *(
            (0, [1.0, 0.0], 0),
            (1, [1.0, 1.0], 0),
            (2, [0.8007812], 1),
            (3, [0.8007813, 5.0], 1),
            (4, [1.0, 0.0], 2),
        ),
        *(
            (5, [-1.0, 0.0], 0),
            (6, [], 0),
            (7, [0.0, 0.0], 1),
            (8, [-0.9, 0.0, 0.5], 1),
            (9, [1.1, 0.0], 3),
        ),
        *(
            (10, None, 0),
            (11, [1.0, None], 0),
            (12, [math.nan, 1.0], 1),
            (13, [math.inf], 1),
            (14, [1.0, 0.0], None),
        ),
        (None, [1.0, 0.0], 1),
    ]
    df = frame(SCHEMA, *rows, rows[1], (4, [9.0], 3)).selectExpr(
        "*", "1 AS rank", "'x' AS vector", "0 AS is_anchor"
    )
    triples_df = mine_hard_negatives(df, lit(True))
    assert_rows_equal(triples_df, list(brute_force_hard_negatives(rows, 1)))
    assert_rows_equal(
        triples_df.where("anchor_id = 0").drop("anchor_id"),
        [(1, 1, 4, 65_536, 65_536), (1, 2, 3, 65_536, 52_480), (6, 1, 7, 0, 0)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 0)], [(0, None, None)]], ids=["empty", "alone", "unusable"]
)
def test_returns_no_triples_without_candidates(frame, rows):
    assert plans.mine_training_triples(frame(SCHEMA, *rows)).collect() == []


def test_large_scores_are_exact_and_overflow_raises(frame):
    rows = [
        (key, [2.0**21 + step / 256], key // 2) for key, step in enumerate([1, 5, 3, 7])
    ]
    assert_rows_equal(
        mine_hard_negatives(frame(SCHEMA, *rows), lit(True)),
        list(brute_force_hard_negatives(rows, 1)),
    )
    with pytest.raises(ValueError, match="64 bits"):
        mine_hard_negatives(frame(SCHEMA, (0, [1e30], 0)), lit(True))


def test_triples_match_brute_force_on_sample_embeddings(spark, medium_dir):
    path = f"{medium_dir}/embeddings.parquet"
    expected = list(
        brute_force_hard_negatives(
            [tuple(row.values()) for row in pq.read_table(path).to_pylist()], 100
        )
    )
    assert len(expected) > 100
    assert_rows_equal(plans.mine_training_triples(spark.read.parquet(path)), expected)
