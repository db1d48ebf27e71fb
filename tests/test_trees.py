"""Test the NumPy tree routines against brute-force references, without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertsift.ml import trees


def cells(seed, n_features):
    rng = np.random.default_rng(seed)
    x = np.unique(
        rng.integers(-3, 4, (rng.integers(1, 60), n_features)).astype(float), axis=0
    )
    counts = rng.integers(0, 4, (2, len(x)))
    counts[0, 0] += 1
    return x, counts, rng


def rows_by_node(tree, x):
    """Map each node index to a mask of the rows that reach it and the node's depth."""
    nodes = {0: (np.ones(len(x), bool), 0)}
    for index, (feature, left, value) in enumerate(tree.tolist()):
        if left != index:
            mask, depth = nodes[index]
            nodes[left] = mask & (x[:, feature] <= value), depth + 1
            nodes[left + 1] = mask & (x[:, feature] > value), depth + 1
    return nodes


def impurity(counts, weights):
    weighted_counts = counts.sum(axis=1) * weights
    return weighted_counts.sum() * (
        1 - ((weighted_counts / weighted_counts.sum()) ** 2).sum()
    )


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(1, 9), st.integers(1, 8), st.integers(1, 4))
def test_grow_tree_splits_greedily_until_stopping_criteria(
    seed, n_features, max_depth, min_leaf
):
    x, counts, rng = cells(seed, n_features)
    weights = np.array([0.6, 4.0])
    tree, decrease = trees.grow_tree(
        x, trees.sort_keys(x), counts, weights, max_depth, min_leaf, rng
    )

    def split_impurities(mask, feature):
        splits = [
            (
                counts[:, mask & (x[:, feature] <= v)],
                counts[:, mask & (x[:, feature] > v)],
            )
            for v in range(-3, 3)
        ]
        return [
            impurity(a, weights) + impurity(b, weights)
            for a, b in splits
            if min(a.sum(), b.sum()) >= min_leaf
        ]

    nodes = rows_by_node(tree, x)
    predictions = np.zeros(len(x))
    expected_decrease = np.zeros(n_features)
    for index, (feature, left, value) in enumerate(tree.tolist()):
        mask, depth = nodes[index]
        weighted_counts = counts[:, mask].sum(axis=1) * weights
        if left == index:
            predictions[mask] = value
            assert value == pytest.approx(
                weighted_counts[1] / weighted_counts.sum(), abs=1e-9
            )
            assert (
                depth == max_depth
                or not weighted_counts.all()
                or not any(split_impurities(mask, f) for f in range(n_features))
            )
        else:
            child_impurity = sum(
                impurity(counts[:, nodes[child][0]], weights)
                for child in (left, left + 1)
            )
            assert depth < max_depth and child_impurity == pytest.approx(
                min(split_impurities(mask, feature))
            )
            expected_decrease[feature] += (
                impurity(counts[:, mask], weights) - child_impurity
            )
    np.testing.assert_array_equal(
        trees.sum_leaf_values([tree, tree], x), 2 * predictions
    )
    np.testing.assert_allclose(decrease, expected_decrease, atol=1e-9)


def test_grow_tree_separates_extreme_and_adjacent_floats():
    x = np.array(
        [[-np.inf], [-1e308], [1.0], [np.nextafter(1.0, 2)], [1e308], [np.inf]]
    )
    counts = np.array([[1, 0, 1, 0, 1, 0], [0, 1, 0, 1, 0, 1]])
    tree, _ = trees.grow_tree(
        x, trees.sort_keys(x), counts, np.ones(2), 30, 1, np.random.default_rng(0)
    )
    np.testing.assert_array_equal(trees.sum_leaf_values([tree], x), counts[1])


def test_balanced_bootstrap_samples_both_classes_equally():
    rng = np.random.default_rng(0)
    counts = np.array([[900, 0, 100], [0, 30, 20]])
    samples = np.array(
        [trees.draw_bootstrap_sample(counts, [50, 50], rng) for _ in range(2000)]
    )
    assert (samples.sum(axis=(1, 2)) == 100).all() and not samples[:, counts == 0].any()
    np.testing.assert_allclose(
        samples.mean(axis=0), [[45, 0, 5], [0, 30, 20]], atol=0.4
    )


def test_isolation_tree_leaves_store_path_lengths():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 5, (256, 3)).astype(float)
    tree = trees.grow_isolation_tree(x, rng)
    for index, (mask, depth) in rows_by_node(tree, x).items():
        assert mask.any() and depth <= 8
        if tree["left"][index] == index:
            assert tree["value"][index] == depth + trees.expected_path_length(
                mask.sum()
            )
    assert [trees.expected_path_length(n) for n in (1, 2, 256)] == [
        0,
        1,
        pytest.approx(10.2448, abs=1e-4),
    ]


def test_sort_keys_skips_sorting_for_small_integer_ranges(monkeypatch):
    x = np.random.default_rng(0).integers(-5, 20, (100, 3)).astype(np.float64)
    expected = np.argsort(x.T, kind="stable")
    assert (np.argsort(trees.sort_keys(x / 7)) == expected).all()
    assert (np.argsort(trees.sort_keys(x * 1e9)) == expected).all()
    monkeypatch.setattr(np, "unique", None)
    assert (np.argsort(trees.sort_keys(x)) == expected).all()
