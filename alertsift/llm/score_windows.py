"""Exact top-k inner product search within a score range (a *window*), using a distributed ``Gnat`` index.

An extra coordinate gives every vector the same norm as the longest one (Bachrach et al., 2014). A higher score then
corresponds to a smaller angle, and a score window to an annulus around the query.

The top-level tree is built on a bounded sample and assigns every row to a *cell*; its distance ranges are then
recomputed over all rows. Each cell is hash-partitioned by id into *parts* of bounded size, so a heavily duplicated
vector is spread over many. Each part has its own subtree, serialised as a single row. A window is routed only to the
cells that its annulus intersects. A window with no lower bound intersects them all, so for a same-label search it is
routed to the parts that contain its label instead.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, inline, isnull

from alertsift.llm.batches import with_arrow_columns, arrow_schema
from alertsift.llm.columns import sample_by_hash
from alertsift.llm.gnat import DEGREE, Gnat, cosine_to_angle, packed, unpacked
from alertsift.llm.ragged import ArrowColumn, RaggedArray
from alertsift.operators.groups import union_all
from alertsift.sources.scratch import create_literal_df, stored

# Sentinel for an open-ended window: every score lies strictly between -UNBOUNDED and UNBOUNDED.
UNBOUNDED = 1 << 62
_PART_SCHEMA = (
    "part long, subtree binary, labels array<long>, "
    "ranges array<struct<node int, split int, side int, near double, far double>>"
)
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TreeLimits:
    """Size limits that bound memory use without affecting results.

    The top-level tree is built on a sample of ``sample_values`` vector components. A partition holds at most roughly
    ``part_values`` components, and a leaf at most ``leaf_rows`` rows.
    """

    sample_values: int = 4_000_000
    part_values: int = 2_000_000
    leaf_rows: int = 512


@dataclass(frozen=True)
class Sphere:
    """The space of integer vectors with at most ``width`` components and a squared norm of at most ``energy``."""

    width: int
    energy: float

    def matrix(self, vectors: ArrowColumn) -> np.ndarray:
        """Return the vectors as a zero-padded matrix, in the fastest dtype that keeps inner products exact."""
        ragged = RaggedArray.from_list(vectors)
        matrix = np.zeros(
            (len(ragged), self.width), np.float64 if self.energy < 2.0**52 else np.int64
        )
        matrix[ragged.rows(), ragged.places()] = ragged.values
        return matrix

    def points(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / np.sqrt(self.energy)
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )


class _WindowBatch:
    """A batch of score windows and their corresponding annuli."""

    def __init__(
        self, sphere: Sphere, vectors: pa.Array, low: pa.Array, high: pa.Array
    ):
        self.matrix = sphere.matrix(vectors)
        self.low = np.array(low)
        self.high = np.array(high)
        # A zero vector stays zero, making it orthogonal to every point, which is consistent with its scores.
        norms = np.maximum(np.linalg.norm(self.matrix, axis=1), 1)
        self._directions = np.pad(self.matrix / norms[:, None], ((0, 0), (0, 1)))
        self._best_possible = norms * np.sqrt(sphere.energy)
        self._outer = cosine_to_angle(self.low / self._best_possible)

    def leaves_in(self, tree: Gnat) -> Iterator[tuple[int, np.ndarray]]:
        return tree.search(
            self._directions,
            cosine_to_angle(self.high / self._best_possible),
            self._outer,
        )

    def raise_floor(self, indices: np.ndarray, scores: np.ndarray) -> None:
        self.low[indices] = np.maximum(self.low[indices], scores)
        self._outer[indices] = cosine_to_angle(
            self.low[indices] / self._best_possible[indices]
        )


class _IndexPartition:
    """One partition of the index: a subtree and its rows, sorted by ascending id."""

    def __init__(self, content: bytes):
        *tree_arrays, row_indices, offsets, self._ids, self._labels, self._matrix = (
            unpacked(content)
        )
        self._tree = Gnat(*tree_arrays)
        self._leaves = RaggedArray(row_indices, offsets)

    @staticmethod
    def pack(
        ids: np.ndarray,
        labels: np.ndarray,
        matrix: np.ndarray,
        points: np.ndarray,
        leaf_rows: int,
    ) -> bytes:
        tree, leaves = Gnat.grow(points, leaf_rows)
        downcast_matrix = matrix.astype(
            np.min_scalar_type(-1 - int(np.abs(matrix).max()))
        )
        return packed(
            *astuple(tree), leaves.values, leaves.offsets, ids, labels, downcast_matrix
        )

    def best(
        self, sphere: Sphere, queries: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        """Score unpruned leaves exactly. Once a window has ``k`` matches, raise its lower bound to the k-th score."""
        windows = _WindowBatch(
            sphere, queries["vector"], queries["low"], queries["high"]
        )
        query_ids = np.asarray(queries["vec_id"])
        query_labels = np.asarray(queries["label"])
        scores = np.full((len(queries), k), -UNBOUNDED)
        ids = np.zeros((len(queries), k), np.int64)
        for leaf, active in windows.leaves_in(self._tree):
            rows = self._leaves[leaf]
            leaf_scores = (
                windows.matrix[active]
                @ self._matrix[rows].astype(windows.matrix.dtype).T
            ).astype(np.int64)
            is_match = (leaf_scores >= windows.low[active, None]) & (
                leaf_scores <= windows.high[active, None]
            )
            is_match &= (self._labels[rows] == query_labels[active, None]) == same_label
            is_match &= self._ids[rows] != query_ids[active, None]
            has_match = is_match.any(axis=1)
            active = active[has_match]
            leaf_scores = np.where(
                is_match[has_match], leaf_scores[has_match], -UNBOUNDED
            )
            leaf_top_k = np.argsort(-leaf_scores, axis=1, kind="stable")[:, :k]
            merged_scores = np.hstack(
                [scores[active], np.take_along_axis(leaf_scores, leaf_top_k, axis=1)]
            )
            merged_ids = np.hstack([ids[active], self._ids[rows][leaf_top_k]])
            top_k = np.lexsort((merged_ids, -merged_scores))[:, :k]
            scores[active], ids[active] = (
                np.take_along_axis(arr, top_k, axis=1)
                for arr in (merged_scores, merged_ids)
            )
            windows.raise_floor(active, scores[active, -1])
        hits = np.nonzero(scores > -UNBOUNDED)
        return pa.record_batch(
            {
                "key": queries["key"].take(hits[0]),
                "found_id": ids[hits],
                "score": scores[hits],
            }
        )


@dataclass(frozen=True)
class WindowIndex:
    """A distributed index for score window queries.

    ``top`` is the top-level tree, ``cells`` maps each cell to its ``first`` and ``last`` partition, and ``parts`` has
    one row per partition.
    """

    sphere: Sphere
    top: Gnat
    cells: DataFrame
    parts: DataFrame
    part_count: int

    def search(
        self, windows: DataFrame, k: int, same_label: bool, own_part_only: bool = False
    ) -> DataFrame:
        """Return the top ``k`` matches for each window as ``key``, 1-based ``rank``, ``found_id`` and ``score``.

        A window has a unique ``key``, the ``vec_id``, ``label`` and ``vector`` of an indexed row, and inclusive bounds
        ``low`` and ``high``. It matches other rows with the same label if ``same_label`` is set, and rows with a
        different label otherwise. Ties go to the smaller id. ``own_part_only`` searches only the partition containing
        the query row, which is a cheap way to get a lower bound for a full search.
        """
        sphere = self.sphere

        def search_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Stream any number of windows per partition. Each subtree row must directly precede its windows."""
            partition = None
            for batch in batches:
                subtree_rows = np.flatnonzero(batch["subtree"].is_valid()).tolist()
                for subtree_row, end in pairwise([-1, *subtree_rows, len(batch)]):
                    partition = (
                        partition
                        if subtree_row < 0
                        else _IndexPartition(batch["subtree"][subtree_row].as_py())
                    )
                    for start in range(subtree_row + 1, end, _WINDOW_BATCH_SIZE):
                        yield partition.best(
                            sphere,
                            batch[start : min(start + _WINDOW_BATCH_SIZE, end)],
                            k,
                            same_label,
                        )

        queries = windows.select(
            "key", "vec_id", "label", "vector", "low", "high"
        ).where("low <= high")
        combined = union_all(
            [
                self.routed(queries, same_label, own_part_only),
                self.parts.select("part", "subtree"),
            ]
        )
        partitioned = combined.repartitionById(
            max(self.part_count, 1), col("part").cast("int")
        )
        schema = queries.selectExpr(
            "key", "vec_id AS found_id", "low AS score"
        ).schema.toNullable()
        matches = partitioned.sortWithinPartitions(
            "part", isnull("subtree")
        ).mapInArrow(search_partitions, schema)
        rank = (
            "row_number() OVER (PARTITION BY key ORDER BY score DESC, found_id) AS rank"
        )
        return matches.selectExpr("key", rank, "found_id", "score").where(
            f"rank <= {k}"
        )

    def routed(
        self, queries: DataFrame, same_label: bool, own_part_only: bool = False
    ) -> DataFrame:
        """Return one row per window for each ``part`` that it must search."""
        if own_part_only:
            routed = _assign_partitions(
                _assign_cells(queries, self.sphere, self.top), self.cells
            )
        elif same_label:
            part_labels = self.parts.selectExpr("part", "explode(labels) AS label")
            is_unbounded = col("low") == -UNBOUNDED
            routed = union_all(
                [
                    queries.where(is_unbounded).join(part_labels, "label"),
                    self._fanned_out(queries.where(~is_unbounded)),
                ]
            )
        else:
            routed = self._fanned_out(queries)
        return routed.select(*queries.columns, "part")

    def _fanned_out(self, queries: DataFrame) -> DataFrame:
        """Replicate each window to every partition of the cells that the top-level tree cannot prune."""
        sphere, top = self.sphere, self.top

        def find_candidate_cells(
            vectors: pa.Array, low: pa.Array, high: pa.Array
        ) -> list[pa.Array]:
            intersects = np.zeros((len(vectors), -top.children.min()), bool)
            for cell, query_indices in _WindowBatch(
                sphere, vectors, low, high
            ).leaves_in(top):
                intersects[query_indices, cell] = True
            return [
                RaggedArray.of_lengths(
                    np.nonzero(intersects)[1], intersects.sum(axis=1)
                ).to_list()
            ]

        inputs = [col(name) for name in ("vector", "low", "high")]
        routed = with_arrow_columns(
            queries,
            lambda: find_candidate_cells,
            "met array<long>",
            None,
            inputs,
            _WINDOW_BATCH_SIZE * sphere.width,
        )
        query_cells = routed.select(
            *queries.columns, explode("met").alias("cell")
        ).join(broadcast(self.cells), "cell")
        return query_cells.withColumn("part", expr("explode(sequence(first, last))"))


def build_window_index(
    df: DataFrame,
    limits: TreeLimits = TreeLimits(),
    store: Callable[[DataFrame], DataFrame] = stored,
) -> WindowIndex:
    """Index a materialised table with a unique ``vec_id``, integer ``label`` and integer ``vector``, all non-null."""
    max_squared_norm = "max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    row_count, *extent = df.selectExpr(
        "count(*)",
        "greatest(max(size(vector)), 1)",
        f"greatest({max_squared_norm}, 1D)",
    ).first()
    sphere = Sphere(*extent)
    if sphere.energy >= UNBOUNDED / 2:
        raise ValueError(
            "the inner products of these vectors would not fit 64 bits; choose a smaller scale"
        )
    rows_per_part = max(limits.part_values // sphere.width, 1)
    top = _build_top_tree(
        df,
        row_count,
        sphere,
        max(limits.sample_values // sphere.width, 1),
        rows_per_part,
    )

    # Rounding can assign a row lying on a hyperplane to either side, so materialise the assignments before counting.
    assigned = store(_assign_cells(df, sphere, top))
    part_ranges = []
    part_count = 0
    for cell, size in sorted(assigned.groupBy("cell").count().collect()):
        part_ranges.append((cell, part_count, part_count + (size - 1) // rows_per_part))
        part_count = part_ranges[-1][-1] + 1
    cells = create_literal_df(
        df.sparkSession, part_ranges, "cell long, first long, last long"
    )
    schema = arrow_schema(_PART_SCHEMA)

    def build_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        matrix = sphere.matrix(table["vector"])
        points = sphere.points(matrix)
        ids = np.asarray(table["vec_id"])
        labels = np.asarray(table["label"])
        ranges = list(top.ranges_above(table["cell"][0].as_py(), points))
        subtree = _IndexPartition.pack(ids, labels, matrix, points, limits.leaf_rows)
        row = {
            "part": table["part"][:1],
            "subtree": [subtree],
            "labels": [np.unique(labels)],
            "ranges": [ranges],
        }
        return pa.table(row, schema)

    parts = store(
        _assign_partitions(assigned, cells)
        .groupBy("part")
        .applyInArrow(build_partition, _PART_SCHEMA)
    )
    return WindowIndex(
        sphere, _with_measured_ranges(top, parts), cells, parts, part_count
    )


def _build_top_tree(
    df: DataFrame, row_count: int, sphere: Sphere, sample_size: int, rows_per_part: int
) -> Gnat:
    """Build a tree from a sample, sized so that each leaf covers roughly one partition of the full dataset."""
    sample = sample_by_hash(df, "vec_id", sample_size, row_count).toArrow()["vector"]
    points = sphere.points(
        sphere.matrix(sample) if len(sample) else np.zeros((1, sphere.width))
    )
    return Gnat.grow(
        points, max(rows_per_part * len(points) // max(row_count, 1), 3 * DEGREE)
    )[0]


def _assign_cells(df: DataFrame, sphere: Sphere, top: Gnat) -> DataFrame:
    def find_cells(vectors: pa.Array) -> list[np.ndarray]:
        return [top.leaves_of(sphere.points(sphere.matrix(vectors)))]

    return with_arrow_columns(
        df, lambda: find_cells, "cell long", inputs=[col("vector")]
    )


def _assign_partitions(df: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash each row to a partition of its cell. ``cells`` is safe to broadcast, as the sample bounds its size."""
    part = expr("first + pmod(xxhash64(vec_id), last - first + 1)")
    return df.join(broadcast(cells), "cell").select(*df.columns, part.alias("part"))


def _with_measured_ranges(top: Gnat, parts: DataFrame) -> Gnat:
    """Replace the sample-based distance ranges with ranges computed over all rows."""
    ranges = (
        parts.select(inline("ranges"))
        .groupBy("node", "split", "side")
        .agg(F.min("near"), F.max("far"))
    )
    node, split, side, near, far = map(np.asarray, ranges.toArrow().columns)
    nearest = np.full_like(top.nearest, np.inf)
    farthest = np.full_like(top.farthest, -np.inf)
    nearest[node, split, side], farthest[node, split, side] = near, far
    return replace(top, nearest=nearest, farthest=farthest)
