"""The token-group matrix: groups of similar sets, each stored with the union of its shingles.

Sets are stored in size-bounded partitions (``parts``). A partition holds one group, or many small groups if it belongs
to a loose family. It stores its shingles once, with bitmaps marking which ``members``, group ``unions`` and group
``cores`` contain each. A core is the intersection of a group's members. To compare two partitions, only the target's
group summaries are shuffled to the query partition, and only the sets that qualify for a group are shuffled back.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, isnotnull, xxhash64

from alertsift.llm.batches import arrow_schema
from alertsift.llm.components import Materializer, find_local_roots
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.shingles import min_overlap
from alertsift.operators.groups import union_all
from alertsift.operators.ordering import with_rank
from alertsift.operators.skew import lookup_join

# Approximate limits on the members and total shingles of a partition, and therefore of a group.
MAX_GROUP_MEMBERS = 512
MAX_GROUP_SHINGLES = 1 << 18
# Average number of members per group in a loose family.
_LOOSE_GROUP_MEMBERS = 8

_PACKED_SETS_SCHEMA = "struct<facts binary, bits binary>"
_PARTITION_SCHEMA = (
    "id long, family long, part long, clique long, is_loose boolean, n_members int, smallest long, largest long, "
    f"prefixes array<long>, shingles binary, unions {_PACKED_SETS_SCHEMA}, cores {_PACKED_SETS_SCHEMA}, members {_PACKED_SETS_SCHEMA}"
)
_CANDIDATE_SCHEMA = f"target_id long, n_queries int, n_opened int, queries {_PACKED_SETS_SCHEMA}, places binary, opened binary"
_SHINGLE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class _SetMatrix:
    """A set membership matrix with one metadata column per set (``facts``) and one packed row per shingle (``bits``).

    A member's metadata is its size, node, copy count and group. A union stores the size of its group's smallest member,
    and a core stores the maximum number of shared shingles that any member has outside the core.
    """

    facts: np.ndarray
    bits: np.ndarray

    @classmethod
    def of_lists(cls, metadata: list[np.ndarray], shingle_lists: RaggedArray) -> Self:
        shingle_indices = shingle_lists.values
        set_indices = shingle_lists.rows()
        bits = np.zeros(
            (shingle_indices.max() + 1, (len(shingle_lists) + 7) // 8), np.uint8
        )
        np.bitwise_or.at(
            bits.ravel(),
            shingle_indices * bits.shape[1] + set_indices // 8,
            (128 >> set_indices % 8).astype(np.uint8),
        )
        return cls(np.stack(metadata), bits)

    @classmethod
    def unpacked(cls, packed: dict, n_fields: int = 4) -> Self:
        metadata = np.frombuffer(packed["facts"], np.int64).reshape(n_fields, -1)
        return cls(
            metadata,
            np.frombuffer(packed["bits"], np.uint8).reshape(
                -1, (metadata.shape[1] + 7) // 8
            ),
        )

    def packed(self) -> dict:
        return {"facts": self.facts.tobytes(), "bits": self.bits.tobytes()}

    @property
    def sizes(self) -> np.ndarray:
        return self.facts[0]

    def at(self, shingle_indices: np.ndarray) -> Self:
        """Return the same sets restricted to the given shingles."""
        return _SetMatrix(self.facts, self.bits[shingle_indices])

    def where(self, mask: np.ndarray) -> Self:
        if mask.all():
            return self
        return _SetMatrix(
            self.facts[:, mask],
            np.vstack([np.packbits(block[:, mask], 1) for block in self._blocks()]),
        )

    def overlaps(self, other: Self) -> np.ndarray:
        """Return pairwise intersection sizes with the sets in ``other``, which must have the same shingle rows."""
        counts = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for left, right in zip(self._blocks(), other._blocks()):
            counts += (left.astype(np.float32).T @ right.astype(np.float32)).astype(
                np.int64
            )
        return counts

    def _blocks(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.bits), _SHINGLE_BATCH_SIZE):
            yield np.unpackbits(
                self.bits[start : start + _SHINGLE_BATCH_SIZE], 1, len(self.sizes)
            )


def assign_partitions(
    sets: DataFrame, max_group_members: int, store: Materializer
) -> DataFrame:
    """Hash-partition each ``family`` of sets into enough ``parts`` that each ``part`` fits the group size limits."""
    n_parts_expr = f"ceil(greatest(count(*) / {max_group_members}, least(sum(size) / {MAX_GROUP_SHINGLES}, count(*)))) AS parts"
    large_families = store(
        sets.groupBy("family").agg(expr(n_parts_expr)).where("parts > 1")
    )
    return lookup_join(sets, large_families, "family").selectExpr(
        "*", "pmod(hash(fingerprint), coalesce(parts, 1)) AS part"
    )


def partition_by_missing_shingles(partitioned_df: DataFrame) -> DataFrame:
    """Range-partition each loose family by ``gaps``, so that the sets in a partition are missing the same shingles.

    In larger families, adjacent sets share more missing shingles, so the group unions prune more candidates.
    """
    loose_df = partitioned_df.where("gaps IS NOT NULL AND parts IS NOT NULL")
    if loose_df.isEmpty():
        return partitioned_df
    ranks = with_rank(
        loose_df.select("family", "gaps", "node"), ["gaps", "node"], ["family"]
    ).drop("family", "gaps")
    reassigned_df = loose_df.join(ranks, "node").withColumn(
        "part", expr("(rank - 1) * parts div group_size")
    )
    return partitioned_df.where("gaps IS NULL OR parts IS NULL").union(
        reassigned_df.select(partitioned_df.columns)
    )


def build_groups(partitioned_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per partition with its set size range, the union of member ``prefixes``, its groups and members."""
    group_keys = (
        xxhash64("family", "part").alias("id"),
        "family",
        "part",
        "clique",
        isnotnull("gaps").alias("is_loose"),
    )
    grouped_df = partitioned_df.groupBy(*group_keys).agg(
        expr("collect_list(struct(node, size, copies, shared, gaps)) AS members")
    )
    schema = arrow_schema(_PARTITION_SCHEMA)

    def summarize_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partitions = zip(
                batch.drop_columns("members").to_pylist(), batch["members"]
            )
            rows = [
                keys | _build_partition_row(members.values, threshold)
                for keys, members in partitions
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return grouped_df.mapInArrow(summarize_partitions, _PARTITION_SCHEMA)


def _build_partition_row(members: pa.StructArray, threshold: Fraction) -> dict:
    nodes, sizes, copies = (
        np.asarray(members.field(name)) for name in ("node", "size", "copies")
    )
    shared = RaggedArray.from_binary(members.field("shared"), np.int64)
    groups = group_by_missing_shingles(RaggedArray.from_list(members.field("gaps")))
    shingles, shingle_indices = np.unique(shared.values, return_inverse=True)
    in_prefix = shared.places() <= np.repeat(
        shared.lengths - min_overlap(sizes, threshold), shared.lengths
    )
    in_group = groups == np.arange(groups.max() + 1)[:, None]
    flat_indices = shingle_indices * len(in_group) + np.repeat(groups, shared.lengths)
    member_counts = np.bincount(
        flat_indices, minlength=len(shingles) * len(in_group)
    ).reshape(len(shingles), -1)
    in_core = member_counts == in_group.sum(axis=1)
    min_sizes = np.where(in_group, sizes, sizes.max()).min(axis=1)
    max_outside_core = (in_group * shared.lengths).max(axis=1) - in_core.sum(axis=0)
    return {
        "n_members": len(nodes),
        "smallest": sizes.min(),
        "largest": sizes.max(),
        "prefixes": np.unique(shared.values[in_prefix]),
        "shingles": shingles.tobytes(),
        "unions": _SetMatrix(
            min_sizes[None], np.packbits(member_counts > 0, 1)
        ).packed(),
        "cores": _SetMatrix(max_outside_core[None], np.packbits(in_core, 1)).packed(),
        "members": _SetMatrix.of_lists(
            [sizes, nodes, copies, groups], shared.holding(shingle_indices)
        ).packed(),
    }


def group_by_missing_shingles(missing_shingles: RaggedArray) -> np.ndarray:
    """Return the group ID of each set.

    Repeatedly splits the group with the fewest missing shingles in common on its most frequent other missing shingle.
    """
    groups = np.zeros(len(missing_shingles), np.int64)
    distinct_shingles, columns = np.unique(missing_shingles.values, return_inverse=True)
    is_missing = np.zeros((len(missing_shingles), len(distinct_shingles)), bool)
    is_missing[missing_shingles.rows(), columns] = True
    split_heap, changed_groups = [], [0]
    for new_group in range(1, len(missing_shingles) // _LOOSE_GROUP_MEMBERS):
        for group in changed_groups:
            counts = (group_rows := is_missing[groups == group]).sum(axis=0)
            if (partial_counts := counts % len(group_rows)).any():
                heapq.heappush(
                    split_heap,
                    (
                        np.count_nonzero(counts == len(group_rows)),
                        -partial_counts.max(),
                        group,
                        partial_counts.argmax(),
                    ),
                )
        if not split_heap:
            break
        *_, group, split_column = heapq.heappop(split_heap)
        groups[(groups == group) & is_missing[:, split_column]] = new_group
        changed_groups = [group, new_group]
    return groups


def _candidate_partition_pairs(parts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs of partitions that may contain similar sets."""
    side = expr("if(clique IS NOT NULL OR is_loose, family, id) AS side")
    postings = parts.select(
        "id", side, "smallest", "largest", explode("prefixes").alias("shingle")
    )
    # Join to the distinct other sides first, so a shingle shared across a family never pairs up that family's partitions.
    shingle_sides = postings.selectExpr("shingle", "side AS other").distinct()
    numerator, denominator = threshold.as_integer_ratio()
    cross_side_pairs = (
        postings.alias("a")
        .join(shingle_sides, "shingle")
        .where("side < other")
        .join(
            postings.withColumnRenamed("side", "other").alias("b"), ["shingle", "other"]
        )
        .where(
            f"{denominator} * least(a.largest, b.largest) >= {numerator} * greatest(a.smallest, b.smallest)"
        )
        .selectExpr("a.id AS query_id", "b.id AS target_id")
        .distinct()
    )
    loose_pairs = parts.where("is_loose AND part > 0").selectExpr(
        "id", "family", "explode(sequence(0L, part - 1)) AS other"
    )
    return cross_side_pairs.union(loose_pairs.select("id", xxhash64("family", "other")))


def find_candidate_groups(parts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the query sets and candidate groups of each partition pair where a Jaccard upper bound meets the threshold.

    ``n_queries`` counts the query sets, and ``n_opened`` counts the qualifying (query set, group) pairs.
    """
    targets_df = parts.selectExpr(
        "id AS target_id", "shingles AS target_shingles", "unions", "cores"
    )
    queries_df = parts.selectExpr("id AS query_id", "shingles", "members")
    pairs_df = (
        _candidate_partition_pairs(parts, threshold)
        .join(targets_df, "target_id")
        .join(queries_df, "query_id")
    )
    schema = arrow_schema(_CANDIDATE_SCHEMA)

    def filter_candidates(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [
                candidate
                for row in rows
                if (candidate := _build_candidate_row(row, threshold))
            ],
            schema,
        )

    return _map_row_batches(pairs_df, filter_candidates, _CANDIDATE_SCHEMA)


def _build_candidate_row(pair: dict, threshold: Fraction) -> dict | None:
    shingle_lists = (
        np.frombuffer(pair[name], np.int64) for name in ("shingles", "target_shingles")
    )
    _, query_indices, target_indices = np.intersect1d(
        *shingle_lists, assume_unique=True, return_indices=True
    )
    queries = _SetMatrix.unpacked(pair["members"]).at(query_indices)
    unions, cores = (
        _SetMatrix.unpacked(pair[name], 1).at(target_indices)
        for name in ("unions", "cores")
    )
    overlap_bounds = np.minimum(
        queries.overlaps(unions), queries.overlaps(cores) + cores.facts[0]
    )
    # Assume the best case: a member that contains every shingle counted in the bound and as few others as possible.
    qualifies = _meets_jaccard_threshold(
        overlap_bounds,
        queries.sizes[:, None] + np.maximum(unions.sizes, overlap_bounds),
        threshold,
    )
    if not qualifies.any():
        return None
    queries = queries.where(qualifies.any(axis=1))
    return {
        "target_id": pair["target_id"],
        "n_queries": len(queries.sizes),
        "n_opened": qualifies.sum(),
        "queries": queries.packed(),
        "places": target_indices.astype(np.int32).tobytes(),
        "opened": qualifies.any(axis=0).tobytes(),
    }


def group_links(parts: DataFrame, threshold: Fraction) -> DataFrame:
    """Find similarity links within each partition and for each row of ``find_candidate_groups``.

    Each comparison yields one row per linked set, with its local component ``root`` and its number of ``links``.
    """
    cross_partition_df = find_candidate_groups(parts, threshold).join(
        parts.selectExpr("id AS target_id", "members"), "target_id"
    )
    within_partition_df = parts.where("n_members > 1 AND clique IS NULL").select(
        "members"
    )

    def find_links(rows: list[dict]) -> pa.RecordBatch:
        columns = np.hstack([_find_similarity_links(row, threshold) for row in rows])
        return pa.record_batch(list(columns), names=["node", "root", "links"])

    comparisons_df = union_all(
        [
            cross_partition_df.select("members", "queries", "places", "opened"),
            within_partition_df,
        ]
    )
    return _map_row_batches(
        comparisons_df, find_links, "node long, root long, links long"
    )


def _find_similarity_links(row: dict, threshold: Fraction) -> np.ndarray:
    """Compare queries with their candidate groups, or a partition with itself, and return nodes, roots and link counts."""
    queries = targets = _SetMatrix.unpacked(row["members"])
    if row["queries"]:
        *_, groups = targets.facts
        targets = targets.at(np.frombuffer(row["places"], np.int32)).where(
            np.frombuffer(row["opened"], bool)[groups]
        )
        queries = _SetMatrix.unpacked(row["queries"])
    is_similar = _meets_jaccard_threshold(
        queries.overlaps(targets), queries.sizes[:, None] + targets.sizes, threshold
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if queries is targets else is_similar
    )
    (_, query_nodes, query_copies, _), (_, target_nodes, target_copies, _) = (
        queries.facts,
        targets.facts,
    )
    nodes, roots = find_local_roots(query_nodes[left], target_nodes[right])
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        link_counts, np.searchsorted(nodes, query_nodes)[left], target_copies[right]
    )
    np.add.at(
        link_counts, np.searchsorted(nodes, target_nodes)[right], query_copies[left]
    )
    return np.stack([nodes, roots, link_counts])


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return threshold.denominator * overlaps >= threshold.numerator * (
        summed_sizes - overlaps
    )


def _map_row_batches(
    df: DataFrame, batch_fn: Callable[[list[dict]], pa.RecordBatch], schema: str
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: (
            batch_fn(batch.to_pylist()) for batch in batches if len(batch)
        ),
        schema,
    )
