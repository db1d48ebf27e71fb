"""A geometric near-neighbour access tree (GNAT; Brin, 1995) over unit vectors, using angular distance.

Each node has ``DEGREE`` split points, and each point is assigned to the subtree of its nearest split point. A split
point stores its minimum and maximum distance to every subtree of its node. By the triangle inequality, a query's
distance to a split point bounds its distance to each of those subtrees, so any subtree whose range does not intersect
the query's annulus is pruned.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from alertsift.llm.ragged import RaggedArray

DEGREE = 8
# Much larger than the floating-point error of any angle, so rounding never causes a subtree to be pruned.
TOLERANCE = 1e-5


def cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


@dataclass(frozen=True)
class Gnat:
    """A GNAT stored as arrays indexed by node, with the root at index 0."""

    splits: np.ndarray
    children: np.ndarray
    """The child node index for each split point, or the bitwise complement of the leaf index if the child is a leaf."""
    nearest: np.ndarray
    farthest: np.ndarray
    """``[node, i, j]`` holds the min and max distance from split point i to subtree j, or +inf and -inf if empty."""

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> tuple[Self, RaggedArray]:
        """Build a tree from one or more points. Return it with each leaf's sorted point indices (at most ``leaf_size``)."""
        rng = np.random.default_rng(0)
        queue = [np.arange(len(points))]
        nodes = []
        leaves = []
        for members in queue:
            splits = _select_split_points(points[rng.choice(members, 3 * DEGREE)])
            distances = cosine_to_angle(points[members] @ splits.T)
            assignments = distances.argmin(axis=1)
            if (assignments == assignments[0]).all():
                # Identical points cannot be separated, so distribute them evenly. The ranges hold for any assignment.
                assignments = np.arange(len(members)) * DEGREE // len(members)
            children = []
            for branch in range(DEGREE):
                child_members = members[assignments == branch]
                children.append(
                    len(queue) if len(child_members) > leaf_size else ~len(leaves)
                )
                (queue if len(child_members) > leaf_size else leaves).append(
                    child_members
                )
            ranges = np.array(
                [
                    _distance_ranges(distances[assignments == branch])
                    for branch in range(DEGREE)
                ]
            )
            nodes.append((splits, children, ranges[:, 0].T, ranges[:, 1].T))
        return cls(*map(np.array, zip(*nodes))), RaggedArray.of_lengths(
            np.concatenate(leaves), list(map(len, leaves))
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point, found by following the nearest split point at every node."""
        leaf_ids = np.empty(len(points), np.int32)
        queue = [(0, np.arange(len(points)))]
        for node, members in queue:
            if node < 0:
                leaf_ids[members] = ~node
            elif len(members):
                assignments = (points[members] @ self.splits[node].T).argmax(axis=1)
                queue += [
                    (child, members[assignments == branch])
                    for branch, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def ranges_above(
        self, leaf: int, points: np.ndarray
    ) -> Iterator[tuple[int, int, int, float, float]]:
        """Yield (node, split point, subtree, min, max) for each ancestor range that must cover a leaf's ``points``."""
        child = ~leaf
        while child:
            ((node, branch),) = np.argwhere(self.children == child).tolist()
            ranges = zip(
                *_distance_ranges(cosine_to_angle(points @ self.splits[node].T))
            )
            yield from (
                (node, split, branch, min_dist, max_dist)
                for split, (min_dist, max_dist) in enumerate(ranges)
            )
            child = node

    def search(
        self, queries: np.ndarray, inner_radii: np.ndarray, outer_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose annulus may contain one of its points.

        The caller may reduce ``outer_radii`` in place between leaves; the rest of the search uses the narrower annuli.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, query_ids, lower_bounds = stack.pop()
            query_ids = query_ids[lower_bounds <= outer_radii[query_ids] + TOLERANCE]
            if len(query_ids) and node < 0:
                yield ~node, query_ids
            elif len(query_ids):
                split_dists = cosine_to_angle(
                    queries[query_ids] @ self.splits[node].T
                ).T[:, :, None]
                min_dists = self.nearest[node, :, None]
                max_dists = self.farthest[node, :, None]
                lower_bounds = np.maximum(
                    min_dists - split_dists, split_dists - max_dists
                ).max(axis=0)
                reaches_inner = (split_dists + max_dists).min(axis=0) >= inner_radii[
                    query_ids, None
                ] - TOLERANCE
                for branch in np.argsort(-split_dists.mean(axis=(1, 2))).tolist():
                    mask = reaches_inner[:, branch]
                    stack.append(
                        (
                            int(self.children[node, branch]),
                            query_ids[mask],
                            lower_bounds[mask, branch],
                        )
                    )


def _distance_ranges(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return distances.min(axis=0, initial=np.inf), distances.max(axis=0, initial=-np.inf)


def _select_split_points(candidates: np.ndarray) -> np.ndarray:
    """Select ``DEGREE`` split points from the candidates by farthest-first traversal."""
    cosines, selected = candidates @ candidates.T, [0]
    while len(selected) < DEGREE:
        selected.append(cosines[selected].max(axis=0).argmin())
    return candidates[selected]


def packed(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    return buffer.getvalue()


def unpacked(content: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(content)).values())
