"""Balanced clustering of unit vectors, and a proximity graph for approximate nearest-centroid search.

Distances are squared Euclidean, which for unit vectors equals ``2 * (1 - cosine)``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from alertsift.llm.ragged import RaggedArray

GRAPH_DEGREE = 24
SAMPLES_PER_LIST = 16
_ENTRY_POINTS = 32
_CHUNK_ROWS = 512
# Keeps distance ratios finite when a point coincides with a centroid.
_MIN_DISTANCE = 1e-6


def to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to avoid overflow or underflow when squared."""
    matrix = (
        RaggedArray.from_list(embeddings)
        .values.astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def cosine_to_squared_distance(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * cosines, _MIN_DISTANCE)


def split_into_chunks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))


def closest(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest centroids by exact search, nearest first."""
    k = min(k, len(centroids))
    indices = []
    distances = []
    for chunk in split_into_chunks(points):
        pairwise = cosine_to_squared_distance(chunk @ centroids.T)
        top_k = np.argpartition(pairwise, k - 1, axis=1)[:, :k]
        indices.append(
            np.take_along_axis(
                top_k, np.take_along_axis(pairwise, top_k, 1).argsort(axis=1), 1
            )
        )
        distances.append(np.take_along_axis(pairwise, indices[-1], 1))
    return np.concatenate(indices), np.concatenate(distances)


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, num_iterations: int = 6
) -> np.ndarray:
    """Initialize centroids by recursive proportional bisection, then refine by k-means with a cluster size penalty."""
    centroids = l2_normalize(
        np.array(
            [cluster.sum(axis=0) for cluster in _split_evenly(points, num_clusters)]
        )
    )
    penalties = np.zeros(num_clusters, np.float32)
    for _ in range(num_iterations):
        labels = np.concatenate(
            [
                (chunk @ centroids.T - penalties).argmax(axis=1)
                for chunk in split_into_chunks(points)
            ]
        )
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.stack(
            [np.bincount(labels, column, num_clusters) for column in points.T], axis=1
        )
        mean_cosine_distance = 1 - (sums * centroids).sum() / len(points)
        penalties += 0.02 * mean_cosine_distance * np.tanh(sizes / sizes.mean() - 1)
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
    return centroids


def _split_evenly(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    if num_clusters == 1:
        return [points]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[-1] - points[0]
    for _ in range(4):
        order = np.argpartition(points @ direction, split_index)
        low = points[order[:split_index]]
        high = points[order[split_index:]]
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _split_evenly(low, num_clusters // 2) + _split_evenly(
        high, num_clusters - num_clusters // 2
    )


def _reverse_edges(neighbours: np.ndarray) -> np.ndarray:
    """Reverse each centroid's ``GRAPH_DEGREE`` highest-ranked one-way incoming edges, padding with self-loops."""
    nodes = np.arange(len(neighbours))
    sources = np.tile(nodes, neighbours.shape[1])
    targets = neighbours.T.ravel()
    one_way = np.flatnonzero((neighbours[targets] != sources[:, None]).all(axis=1))
    order = one_way[np.argsort(targets[one_way], kind="stable")]
    incoming = RaggedArray.of_rows(sources[order], targets[order], len(nodes))
    top_incoming = incoming.where(incoming.places() < GRAPH_DEGREE)
    adjacency = np.tile(nodes[:, None], GRAPH_DEGREE)
    adjacency[top_incoming.rows(), top_incoming.places()] = top_incoming.values
    return adjacency


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids. Each also links to the next by index, so that all are reachable.

    Reverse edges are included because a small cluster may not be among any other centroid's nearest neighbours.
    """

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> Self:
        neighbours, _ = closest(centroids, centroids, GRAPH_DEGREE)
        successors = np.roll(np.arange(len(centroids)), -1)
        missing_successor = (neighbours != successors[:, None]).all(axis=1)
        neighbours[missing_successor, 0] = successors[missing_successor]
        return cls(centroids, np.hstack([neighbours, _reverse_edges(neighbours)]))

    def search(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's approximate ``k`` nearest centroids and their distances, using best-first beam search."""
        results = [
            self._beam_search(chunk, k + GRAPH_DEGREE)
            for chunk in split_into_chunks(points)
        ]
        return tuple(np.concatenate(parts)[:, :k] for parts in zip(*results))

    def _beam_search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        num_centroids = len(self.centroids)
        rows = np.arange(len(points))
        shape = len(points), min(beam_width, num_centroids)
        beam, distances, unexpanded = (
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape, bool),
        )
        visited = np.zeros((len(points), num_centroids), bool)
        candidates = np.tile(
            np.arange(0, num_centroids, max(num_centroids // _ENTRY_POINTS, 1)),
            (len(points), 1),
        )
        while True:
            is_new = ~visited[rows[:, None], candidates]
            visited[rows[:, None], candidates] = True
            candidate_distances = np.where(
                is_new,
                cosine_to_squared_distance(
                    np.einsum("pd,pcd->pc", points, self.centroids[candidates])
                ),
                np.inf,
            )
            best = np.hstack([distances, candidate_distances]).argsort(
                axis=1, kind="stable"
            )[:, : shape[1]]
            beam, distances, unexpanded = (
                np.take_along_axis(np.hstack(pair), best, 1)
                for pair in (
                    (beam, candidates),
                    (distances, candidate_distances),
                    (unexpanded, is_new),
                )
            )
            if not unexpanded.any():
                return beam, distances
            nearest_unexpanded = unexpanded.argmax(axis=1)
            unexpanded[rows, nearest_unexpanded] = False
            candidates = self.neighbours[beam[rows, nearest_unexpanded]]
