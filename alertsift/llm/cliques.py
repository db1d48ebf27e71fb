"""Pivot-based pruning that avoids pairwise comparison within the largest clusters of near-duplicates.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of a pivot form a
clique, whose links can be counted without comparing any pairs. Sets slightly further away, such as documents generated
from one template, form the pivot's loose cluster (``crowd``). They are distinguished by the pivot shingles they lack.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from alertsift.llm.batches import with_arrow_columns
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.shingles import min_overlap

# Pivots are shipped to every task, so their number and size are capped. Clusters without one are compared per group.
MAX_PIVOTS = 256
PIVOT_SHINGLES = 1 << 21
# Gaps only determine how sets are grouped, so truncating the list does not affect the results.
_MAX_LISTED_GAPS = 32


def select_pivots(partitioned_sets: DataFrame) -> list[np.ndarray]:
    """Return pivots for the families with the most ``parts``, largest first: the majority shingles of one ``part``."""
    samples = partitioned_sets.where("parts > 1 AND part = 0")
    ranked_families = (
        samples.groupBy("family", "parts")
        .agg(F.max("size"))
        .orderBy(desc("parts"), "family")
    )
    families, shingle_budget = [], PIVOT_SHINGLES
    for family, _, size in ranked_families.take(MAX_PIVOTS):
        if 2 * size <= shingle_budget:
            families, shingle_budget = [*families, family], shingle_budget - 2 * size
    if not families:
        return []
    selected = samples.where(col("family").isin(families)).select("family", "shared")
    pivots = dict(
        selected.groupBy("family")
        .applyInArrow(_majority_shingles, "family long, pivot binary")
        .collect()
    )
    return [np.frombuffer(pivots[family], np.int64) for family in families]


def _majority_shingles(sets: pa.Table) -> pa.Table:
    shingles, counts = np.unique(
        RaggedArray.from_binary(sets["shared"], np.int64).values, return_counts=True
    )
    return pa.table(
        {
            "family": sets["family"][:1],
            "pivot": [shingles[2 * counts > len(sets)].tobytes()],
        }
    )


def assign_pivot_groups(
    sets: DataFrame, pivots: list[np.ndarray], threshold: Fraction
) -> DataFrame:
    """Add a ``clique`` column with the index of the first pivot within half the maximum distance of each set, or null.

    For the remaining sets, ``crowd`` is the index of the first pivot of similar size that contains enough of the set's
    shingles for a link. ``gaps`` lists the first positions in that pivot whose shingles are missing from the set.
    """
    radius_numerator, radius_denominator = ((1 - threshold) / 2).as_integer_ratio()

    def assign_batch(packed: pa.Array, sizes: pa.Array) -> list[pa.Array]:
        shared = RaggedArray.from_binary(packed, np.int64)
        sizes = np.asarray(sizes)
        (clique, cluster), gaps = np.full((2, len(sizes)), -1), np.full(
            (len(sizes), _MAX_LISTED_GAPS), -1, np.int32
        )
        for pivot_index, pivot in enumerate(pivots):
            has_similar_size = np.minimum(sizes, len(pivot)) >= min_overlap(
                np.maximum(sizes, len(pivot)), threshold
            )
            if len(rows := np.flatnonzero(has_similar_size & (clique < 0))):
                shingles = shared.take(rows)
                intersections = shingles.where(np.isin(shingles.values, pivot))
                union_sizes = sizes[rows] + len(pivot) - intersections.lengths
                in_radius = (
                    radius_denominator * (union_sizes - intersections.lengths)
                    <= radius_numerator * union_sizes
                )
                has_min_overlap = intersections.lengths >= min_overlap(
                    sizes[rows], threshold
                )
                new_members = np.flatnonzero(
                    has_min_overlap & ~in_radius & (cluster[rows] < 0)
                )
                clique[rows[in_radius]] = cluster[rows[new_members]] = pivot_index
                gaps[rows[new_members]] = _first_missing_positions(
                    intersections.take(new_members), pivot
                )
        not_in_cluster = (cluster < 0) | (clique >= 0)
        gap_lists = RaggedArray.of_lengths(
            gaps[gaps >= 0], (gaps >= 0).sum(axis=1)
        ).to_list()
        member_rows = pa.array(np.arange(len(sizes)), mask=not_in_cluster)
        return [
            pa.array(clique, mask=clique < 0),
            pa.array(cluster, mask=not_in_cluster),
            gap_lists.take(member_rows),
        ]

    schema = "clique long, crowd long, gaps array<int>"
    return with_arrow_columns(
        sets,
        lambda: assign_batch,
        schema,
        inputs=[col("shared"), col("size")],
        size=1 << 22,
    )


def _first_missing_positions(
    intersections: RaggedArray, pivot: np.ndarray
) -> np.ndarray:
    """Return the first pivot positions missing from each subset of the pivot's shingles, padded with -1."""
    present = np.pad(
        np.zeros((len(intersections), len(pivot)), bool),
        ((0, 0), (0, _MAX_LISTED_GAPS)),
        constant_values=True,
    )
    present[intersections.rows(), np.searchsorted(pivot, intersections.values)] = True
    positions = np.argsort(present, axis=1, kind="stable")[:, :_MAX_LISTED_GAPS]
    return np.where(np.take_along_axis(present, positions, axis=1), -1, positions)


def compute_clique_links(sets: DataFrame) -> DataFrame:
    """Return each clique member's ``root`` (the clique's smallest node) and its number of ``links`` to other sets."""
    members = sets.where("clique IS NOT NULL").select("clique", "node", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "node", "root", "total - copies AS links"
    )
