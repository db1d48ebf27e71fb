"""Test the pruning bounds of the token-group matrix on synthetic variants of one template, without Spark."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from alertsift.llm.ragged import RaggedArray
from alertsift.llm.token_groups import (
    _find_similarity_links,
    _build_candidate_row,
    _build_partition_row,
    group_by_missing_shingles,
)

NUM_SHINGLES = 198


def make_shingle_masks(count):
    """Return a mask per text of the three-word shingles it retains after three of 200 template words are changed."""
    rng = np.random.default_rng(0)
    masks = np.ones((count, NUM_SHINGLES + 4), bool)
    changed_indices = rng.integers(NUM_SHINGLES + 2, size=(count, 3, 1)) + np.arange(3)
    np.put_along_axis(masks, changed_indices.reshape(count, -1), False, axis=1)
    return masks[:, 2:-2][:, np.random.default_rng(1).permutation(NUM_SHINGLES)]


def build_part_rows(masks, threshold, members=512):
    shingle_sets = [
        {
            "node": node,
            "size": NUM_SHINGLES,
            "copies": 1,
            "shared": np.flatnonzero(mask).tobytes(),
        }
        | {"gaps": np.flatnonzero(~mask).tolist()}
        for node, mask in enumerate(masks)
    ]
    sorted_sets = pa.array(sorted(shingle_sets, key=lambda row: row["gaps"]))
    return [
        _build_partition_row(sorted_sets[start : start + members], threshold)
        for start in range(0, len(shingle_sets), members)
    ]


def opened(partitions, threshold):
    for target, query in combinations(partitions, 2):
        matrix = {
            "target_shingles": target["shingles"],
            "unions": target["unions"],
            "cores": target["cores"],
        }
        if candidate := _build_candidate_row(
            query | matrix | {"target_id": 0}, threshold
        ):
            yield candidate | {"members": target["members"]}


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(17, 20)])
def test_pruning_bounds_have_no_false_negatives(threshold):
    masks = make_shingle_masks(2_000)
    overlaps = (masks.astype(np.float32) @ masks.T).astype(np.int64)
    is_similar = threshold.denominator * overlaps >= threshold.numerator * (
        2 * NUM_SHINGLES - overlaps
    )
    np.fill_diagonal(is_similar, False)
    partitions = build_part_rows(masks, threshold, members=150)
    link_counts = Counter()
    for row in [
        *opened(partitions, threshold),
        *(partition | {"queries": None} for partition in partitions),
    ]:
        nodes, _, links = _find_similarity_links(row, threshold).tolist()
        link_counts.update(dict(zip(nodes, links)))
    assert link_counts and link_counts == Counter(
        dict(enumerate(is_similar.sum(axis=1).tolist()))
    )


def test_candidate_groups_grow_subquadratically_with_cluster_size():
    def count_candidate_groups(num_texts, threshold=Fraction(9, 10)):
        return sum(
            row["n_opened"]
            for row in opened(
                build_part_rows(make_shingle_masks(num_texts), threshold), threshold
            )
        )

    assert count_candidate_groups(20_000) < 3 * count_candidate_groups(10_000)


def test_sets_with_same_missing_shingles_share_a_group():
    missing_shingles = [[1, 2], [7], [1, 9]] * 8
    groups = group_by_missing_shingles(
        RaggedArray.from_list(pa.array(missing_shingles))
    )
    assert (
        len(set(zip(groups.tolist(), map(tuple, missing_shingles))))
        == len(set(groups.tolist()))
        == 3
    )
    assert not group_by_missing_shingles(
        RaggedArray.from_list(pa.nulls(40, pa.list_(pa.int32())))
    ).any()
