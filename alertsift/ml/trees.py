"""NumPy routines that run within a single task to train decision trees on bounded data and to traverse them.

A tree is an array of ``NODE`` records with the root first. A row goes to ``left`` if its feature is at most ``value``,
otherwise to ``left + 1``. A leaf's ``left`` is its own index, and its ``value`` is the prediction.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from alertsift.ml.splits import SEED

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE = np.dtype([("feature", "<i2"), ("left", "<i4"), ("value", "<f8")])
TREE_SCHEMA = "member int, tree int, nodes binary, decrease array<double>"

# Leaf values are rounded to multiples of this, so their sums are exact and independent of task completion order.
LEAF_RESOLUTION = 2.0**-30
# The slot, value rank and row index must fit together in one 64-bit sort key.
MAX_VECTORS = 1 << 19
_ROW_BATCH_SIZE = 8192
_STEPS_PER_CHECK = 8


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers ``sqrt(num_features)`` features."""

    trees: int = 300
    max_depth: int = 30
    min_leaf: int = 1
    balanced: bool = False
    """Undersample the majority class to the minority class size for each tree, instead of using class weights."""
    seed: int = SEED

    def __post_init__(self):
        if min(self.trees, self.max_depth, self.min_leaf) < 1:
            raise ValueError("trees, depth and leaf size must be at least 1")

    def resampling(self, class_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-class sample sizes that a tree's bootstrap draws from, and the class weights."""
        sample_sizes = (
            np.full(2, class_sizes.min())
            if self.balanced and class_sizes.min()
            else class_sizes
        )
        return sample_sizes, (
            np.ones(2)
            if self.balanced
            else class_sizes.sum() / (2 * np.maximum(class_sizes, 1))
        )


def leaf_values(counts: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return the weighted fraction of attacks per leaf, or 0 if empty. ``counts`` has shape (classes, leaves)."""
    noise, attacks = counts * class_weights[:, None]
    return (
        np.round(attacks / np.where(attacks > 0, noise + attacks, 1) / LEAF_RESOLUTION)
        * LEAF_RESOLUTION
    )


def as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` using NumPy's cheapest bounds handling. The indices must be in range."""
    return values.take(indices, mode="wrap")


def sum_leaf_values(trees: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Return the sum of each row's leaf values across all trees."""
    total, flat_x = np.zeros(len(x)), x.ravel()
    for tree in trees:
        feature = tree["feature"].astype(np.intp)
        left = tree["left"].astype(np.intp)
        value = tree["value"].copy()
        is_leaf = left == np.arange(len(tree))
        threshold = np.where(is_leaf, np.inf, value)
        value[~is_leaf] = 0
        for batch_start in range(0, len(x), _ROW_BATCH_SIZE):
            rows = np.arange(batch_start, min(batch_start + _ROW_BATCH_SIZE, len(x)))
            node = np.zeros(len(rows), np.intp)
            while len(rows):
                row_offset = rows * x.shape[1]
                for _ in range(_STEPS_PER_CHECK):
                    feature_value = _take_unchecked(
                        flat_x, row_offset + _take_unchecked(feature, node)
                    )
                    node = _take_unchecked(left, node) + (
                        feature_value > _take_unchecked(threshold, node)
                    )
                total[rows] += value[node]
                is_active = ~is_leaf[node]
                rows, node = rows[is_active], node[is_active]
    return total


def draw_bootstrap_sample(
    counts: np.ndarray, sample_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Undersample each class to its sample size without replacement, then bootstrap.

    ``counts`` has shape (classes, vectors).
    """
    sampled = counts.copy()
    for label, sample_size in enumerate(sample_sizes):
        if sample_size < counts[label].sum():
            sampled[label] = rng.multivariate_hypergeometric(counts[label], sample_size)
    nonzero = sampled > 0
    sampled[nonzero] = rng.multinomial(sampled.sum(), sampled[nonzero] / sampled.sum())
    return sampled


def _ranks(column: np.ndarray) -> np.ndarray:
    """Map values to order-preserving integers below ``len(column)``. Integers in a narrow range skip the sort."""
    if (
        float(column.max()) - float(column.min()) < len(column)
        and (column == np.floor(column)).all()
    ):
        return (column - column.min()).astype(np.int64)
    return np.unique(column, return_inverse=True)[1]


def sort_keys(x: np.ndarray) -> np.ndarray:
    """Return a sort key per feature and row, with the value's rank in the high bits and the row index in the low."""
    ranks = np.stack([_ranks(column) for column in x.T])
    return ranks << len(x).bit_length() | np.arange(len(x))


class _Splits(NamedTuple):
    """Candidate splits, stored as parallel arrays."""

    slot: np.ndarray
    """Index into the flattened (node, sampled feature) matrix."""
    left: np.ndarray
    """Class counts of the left child."""
    below: np.ndarray
    """Index of a row with the largest feature value in the left child."""
    above: np.ndarray
    """Index of a row with the smallest feature value in the right child."""

    def only(self, indices: np.ndarray) -> "_Splits":
        return _Splits(*(field.take(indices, axis=-1) for field in self))


class _TreeBuilder:
    """Builds a tree by processing all open ``nodes`` at once. ``rows[i]`` belongs to ``nodes[at[i]]``."""

    def __init__(
        self,
        x: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray,
        class_weights: np.ndarray,
    ):
        self.x = x
        self.keys = keys
        self.counts = counts
        self.class_weights = class_weights
        self.rows = np.flatnonzero(counts.any(axis=0))
        self.nodes, self.at = np.zeros(1, np.intp), np.zeros(len(self.rows), np.intp)
        self.size, capacity = 1, 2 * len(self.rows)
        self.tree = np.zeros(capacity, NODE)
        self.tree["left"] = np.arange(capacity)
        self.totals = np.zeros((2, capacity), np.int64)
        self.totals[:, 0] = counts.sum(axis=1)
        self.depth = np.zeros(capacity, np.intp)
        self.spent = np.zeros((capacity, x.shape[1]), bool)
        self.decrease = np.zeros(x.shape[1])

    def gini_mass(self, counts: np.ndarray) -> np.ndarray:
        noise, attacks = counts * self.class_weights[:, None]
        return 2 * noise * attacks / (noise + attacks)

    def keep_open_nodes(self, max_depth: int, min_leaf: int) -> bool:
        """Drop nodes that must be leaves, and their rows, from the open set. Return whether any node is still open."""
        noise, attacks = self.totals.take(self.nodes, axis=1)
        is_open = (
            (noise > 0)
            & (attacks > 0)
            & (noise + attacks >= 2 * min_leaf)
            & (self.depth[self.nodes] < max_depth)
        )
        is_open &= (np.bincount(self.at, minlength=len(self.nodes)) > 1) & ~self.spent[
            self.nodes
        ].all(axis=1)
        row_mask = is_open[self.at]
        self.nodes, self.rows, self.at = (
            self.nodes[is_open],
            self.rows[row_mask],
            (is_open.cumsum() - 1)[self.at[row_mask]],
        )
        return len(self.nodes) > 0

    def candidates(self, sampled_features: np.ndarray) -> _Splits:
        """Return all splits of the open nodes on their sampled features, using one sort by slot, value and row."""
        bits = len(self.x).bit_length()
        slots = np.arange(sampled_features.size).reshape(sampled_features.shape)
        packed_keys = _take_unchecked(
            self.keys,
            (sampled_features.T * len(self.x)).take(self.at, axis=1) + self.rows,
        )
        packed_keys = (
            packed_keys | (slots.T << 2 * bits).take(self.at, axis=1)
        ).ravel()
        packed_keys.sort()
        row = packed_keys & ((1 << bits) - 1)
        value = packed_keys >> bits
        run_ends = np.flatnonzero(value[:-1] != value[1:])
        slot = value[run_ends] >> bits
        is_slot_end = slot != value[run_ends + 1] >> bits
        cum_counts = np.stack(
            [
                _take_unchecked(class_counts, row).cumsum()[run_ends]
                for class_counts in self.counts
            ]
        )
        slot_offsets = np.zeros((2, sampled_features.size), np.int64)
        slot_offsets[:, 1:] = cum_counts.compress(is_slot_end, axis=1)
        boundaries = _Splits(
            slot,
            cum_counts - slot_offsets.take(slot, axis=1),
            row[run_ends],
            row[run_ends + 1],
        )
        return boundaries.only(np.flatnonzero(~is_slot_end))

    def advance(self, min_leaf: int, rng: np.random.Generator) -> None:
        """Sample ``sqrt(num_features)`` features per open node, non-exhausted ones first, and apply the best split."""
        max_features = math.isqrt(self.x.shape[1])
        sampled_features = np.argsort(
            rng.random((len(self.nodes), self.x.shape[1])) + self.spent[self.nodes],
            axis=1,
        )[:, :max_features]
        splits = self.candidates(sampled_features)
        right = (
            self.totals.take(self.nodes[splits.slot // max_features], axis=1)
            - splits.left
        )
        valid_idx = np.flatnonzero(
            np.minimum(splits.left.sum(axis=0), right.sum(axis=0)) >= min_leaf
        )
        slot = splits.slot[valid_idx]
        impurity = (self.gini_mass(splits.left) + self.gini_mass(right))[valid_idx]
        self.spent[self.nodes[:, None], sampled_features] = (
            np.bincount(slot, minlength=sampled_features.size) == 0
        ).reshape(sampled_features.shape)

        node_idx = slot // max_features
        min_impurity = np.full(len(self.nodes), np.inf)
        best_idx = np.full(len(self.nodes), -1)
        np.minimum.at(min_impurity, node_idx, impurity)
        is_best = impurity == min_impurity[node_idx]
        best_idx[node_idx[is_best]] = valid_idx[is_best]
        has_split = best_idx >= 0
        best_splits = splits.only(best_idx[has_split])
        feature = sampled_features.take(best_splits.slot)
        self.add_children(self.nodes[has_split], feature, best_splits)
        self.hand_rows_down(has_split, feature, best_splits)

    def add_children(
        self, parents: np.ndarray, feature: np.ndarray, best_splits: _Splits
    ) -> None:
        children = self.size + 2 * np.arange(len(parents))
        self.size += 2 * len(parents)
        low = self.x[best_splits.below, feature]
        high = self.x[best_splits.above, feature]
        midpoint = low / 2 + high / 2
        self.tree["feature"][parents], self.tree["left"][parents] = feature, children
        self.tree["value"][parents] = np.where(midpoint < high, midpoint, low)
        parent_counts = self.totals.take(parents, axis=1)
        impurity_decrease = self.gini_mass(parent_counts)
        for child, child_counts in (
            (children, best_splits.left),
            (children + 1, parent_counts - best_splits.left),
        ):
            self.totals[:, child] = child_counts
            self.depth[child], self.spent[child] = (
                self.depth[parents] + 1,
                self.spent[parents],
            )
            impurity_decrease -= self.gini_mass(child_counts)
        self.decrease += np.bincount(
            feature, np.maximum(impurity_decrease, 0), len(self.decrease)
        )

    def hand_rows_down(
        self, has_split: np.ndarray, feature: np.ndarray, best_splits: _Splits
    ) -> None:
        """Assign rows to child nodes.

        Open node i becomes entries 2i and 2i + 1: its two children or, if it did not split, two copies of itself with
        all rows in the first.
        """
        feature_offset = np.zeros(len(self.nodes), np.intp)
        threshold_key = np.full(len(self.nodes), np.iinfo(np.int64).max)
        feature_offset[has_split], threshold_key[has_split] = (
            feature * len(self.x),
            self.keys[feature, best_splits.below],
        )
        self.at = 2 * self.at + (
            _take_unchecked(
                self.keys, _take_unchecked(feature_offset, self.at) + self.rows
            )
            > _take_unchecked(threshold_key, self.at)
        )
        self.nodes = np.repeat(self.tree["left"][self.nodes].astype(np.intp), 2)
        self.nodes[1::2] += has_split

    def with_leaf_values(self) -> np.ndarray:
        tree = self.tree[: self.size]
        leaves = np.flatnonzero(tree["left"] == np.arange(self.size))
        tree["value"][leaves] = leaf_values(
            self.totals.take(leaves, axis=1), self.class_weights
        )
        return tree


def grow_tree(
    x: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    class_weights: np.ndarray,
    max_depth: int,
    min_leaf: int,
    rng: np.random.Generator,
    max_nodes: float = math.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a Gini tree on distinct vectors with class counts. Return the tree and each feature's impurity decrease.

    A feature that can't split a node is marked as exhausted (``spent``) for that node's whole subtree. A node stays
    open until it splits or all features are exhausted. ``keys`` is ``sort_keys(x)``, shared by all trees in a task.
    Growth stops before any level that could exceed ``max_nodes``.
    """
    builder = _TreeBuilder(x, keys, counts, class_weights)
    while (
        builder.keep_open_nodes(max_depth, min_leaf)
        and builder.size + 2 * len(builder.nodes) <= max_nodes
    ):
        builder.advance(min_leaf, rng)
    return builder.with_leaf_values(), builder.decrease


def expected_path_length(num_rows: int) -> float:
    """Return the average path length in an isolation tree of ``num_rows`` rows (Liu, Ting and Zhou, 2008)."""
    return (
        max(num_rows - 1.0, 0.0)
        if num_rows <= 2
        else 2 * (math.log(num_rows - 1) + np.euler_gamma)
        - 2 * (num_rows - 1) / num_rows
    )


def grow_isolation_tree(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Grow an isolation tree on a small sample. A leaf's value is its depth plus the expected remaining path length."""
    max_depth = math.ceil(math.log2(max(len(x), 2)))
    queue, tree = [(x, 0)], []
    for index, (subset, depth) in enumerate(queue):
        low, high = subset.min(axis=0), subset.max(axis=0)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            tree.append((0, index, depth + expected_path_length(len(subset))))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        left_mask = subset[:, feature] <= threshold
        tree.append((feature, len(queue), threshold))
        queue += [(subset[left_mask], depth + 1), (subset[~left_mask], depth + 1)]
    return np.array(tree, NODE)
