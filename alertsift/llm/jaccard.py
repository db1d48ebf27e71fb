"""An exact Jaccard self-join of shingle sets using a token-group matrix (Li et al., 2021).

Identical sets are deduplicated first, and similar sets are partitioned into groups of bounded size. Each group stores
the union of its members' shingles, which forms its column of the matrix. A set's overlap with any member is bounded by
its overlap with that union, and also by how many of the shingles common to all members it is missing. A set is
compared with a group's members only if its upper bound reaches the threshold.

Prefix filtering skips nearly all bounds, which would be tiny: two sets that reach the threshold must share a shingle
in their prefixes (their rarest few shingles), so only groups that share such a shingle are compared. Groups within one
clique, a cluster of near-duplicates that are guaranteed to be linked, are not compared either. The sets of a looser
cluster share their prefixes, so all of its bounds are computed; it is partitioned by the shingles its sets are
missing, which keeps most of those bounds below the threshold.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    expr,
    log2,
    monotonically_increasing_id,
    xxhash64,
)

from alertsift.llm.cliques import (
    compute_clique_links,
    select_pivots,
    assign_pivot_groups,
)
from alertsift.llm.columns import filter_preserving_columns, row_key
from alertsift.llm.components import Materializer, connected_components
from alertsift.llm.shingles import find_shared_shingles
from alertsift.llm.token_groups import (
    MAX_GROUP_MEMBERS,
    build_groups,
    partition_by_missing_shingles,
    group_links,
    assign_partitions,
)
from alertsift.operators.keyed import first_per_key
from alertsift.operators.skew import lookup_join
from alertsift.sources.scratch import stored, work_tables


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Link the documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each row's ``doc_id``, shingle set size (``n_shingles``), the smallest id in its connected component
    (``component_id``) and the number of other rows it is linked to (``n_links``). Text is split on ASCII whitespace and
    A-Z is lowercased. A text with fewer than ``words`` words is a single shingle; a null or blank text has no shingles
    and no links. Duplicate rows are linked to each other. Rows are compared by their own text even if ids are repeated
    or null. Other columns are ignored, and empty input gives empty output. Each text is read whole, whatever its length.
    """
    return _compute_components(docs, words, threshold, group_members).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Keep one row with the smallest id from each of the ``jaccard_components``, with exactly the input columns.

    The columns may have any names. Ties between rows with the same id and text are broken by a hash of their other
    columns.
    """

    def deduplicate(wrapped_df: DataFrame) -> DataFrame:
        linked = _compute_components(docs, words, threshold, group_members).where(
            "n_links > 0"
        )
        duplicate_keys = (
            linked.groupBy("row_key", "is_first")
            .count()
            .where("NOT is_first OR count > 1")
            .drop("count")
        )
        flagged = lookup_join(wrapped_df, stored(duplicate_keys), "row_key")
        representatives = first_per_key(
            flagged.where("is_first"), ["row_key"], "xxhash64(string(struct(*)))"
        )
        return flagged.where("is_first IS NULL").unionByName(representatives)

    return filter_preserving_columns(docs, deduplicate, row_key())


def _compute_components(
    docs: DataFrame, words: int, threshold: float, group_members: int
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies above 0 and up to 1"
        )
    threshold = Fraction(threshold).limit_denominator(1_000_000)
    with work_tables(docs.sparkSession, "jaccard") as store:
        rows = store(find_shared_shingles(docs, words, threshold))
        sets = store(_distinct_sets(rows))
        partitioned = _partition_sets(sets, threshold, group_members, store)
        groups = store(build_groups(partitioned, threshold))
        links = store(
            group_links(groups, threshold).union(compute_clique_links(partitioned))
        )
        linked = store(_summarize_linked_sets(sets, links, store))
        enriched = lookup_join(
            rows.select("doc_id", "row_key", "fingerprint", "size"),
            linked,
            "fingerprint",
        )
        return stored(
            enriched.selectExpr(
                "doc_id",
                "row_key",
                "size AS n_shingles",
                "coalesce(first.doc_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(first.row_key = row_key, true) AS is_first",
            )
        )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with a ``node`` id, its row count (``copies``) and ``first`` row."""
    sets = (
        rows.where("size > 0")
        .groupBy("fingerprint", "size")
        .agg(
            expr("count(*) AS copies"),
            expr("min(struct(doc_id IS NULL AS unnamed, doc_id, row_key)) AS first"),
            expr("any_value(shared, true) AS shared"),
            expr("max(anchor) AS anchor"),
        )
    )
    return sets.withColumn("node", monotonically_increasing_id())


def _partition_sets(
    sets: DataFrame, threshold: Fraction, group_members: int, store: Materializer
) -> DataFrame:
    """Assign each set that might have a link to a partition (``part``) within a blocking key (``family``).

    The blocking key is the set's near-duplicate cluster if it has one, and otherwise its anchor and size bucket.
    """
    sets = sets.where("anchor IS NOT NULL").selectExpr(
        "*", "bigint(NULL) AS clique", "NULL::array<int> AS gaps"
    )
    sets = sets.withColumn("family", xxhash64("anchor", ceil(log2("size"))))
    partitioned = assign_partitions(sets, group_members, store)
    if pivots := select_pivots(partitioned):
        sets = assign_pivot_groups(sets, pivots, threshold).withColumn(
            "family", expr("coalesce(clique, ~crowd, family)")
        )
        partitioned = partition_by_missing_shingles(
            assign_partitions(store(sets), group_members, store)
        )
    return partitioned


def _summarize_linked_sets(
    sets: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """For each set with a duplicate or a link, return its component's ``first`` row and the ``n_links`` per row."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = store(
        sets.join(link_counts, "node", "left")
        .where("copies > 1 OR links > 0")
        .join(connected_components(links, store), "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": expr("copies - 1 + coalesce(links, 0)"),
            }
        )
        .select("fingerprint", "first", "root", "n_links")
    )
    representatives = store(linked.groupBy("root").agg(F.min("first").alias("first")))
    return lookup_join(linked.drop("first"), representatives, "root").drop("root")
