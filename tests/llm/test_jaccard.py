"""Test the Jaccard similarity join and its connected components against an all-pairs comparison."""

import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import array_insert, array_join, col, expr, lit

from alertsift.llm import components, jaccard, plans, plans_sql, shingles
from alertsift.llm.components import connected_components
from alertsift.llm.jaccard import drop_near_duplicates, jaccard_components
from alertsift.sources.scratch import stored
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words
from tests.support import assert_matches_sql, assert_rows_equal


def brute_force_jaccard_clusters(texts, shingle_size, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size, 0) + 1)
        }
        - {()}
        for tokens in tokenized
    ]
    adjacency = [
        [
            j
            for j, other in enumerate(shingle_sets)
            if j != i
            and shingle_set
            and len(shingle_set & other) >= threshold * len(shingle_set | other)
        ]
        for i, shingle_set in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return [
        (i, len(shingle_set), component_ids[i], len(adjacency[i]))
        for i, shingle_set in enumerate(shingle_sets)
    ]


def make_near_duplicates(count, length, seed, chained):
    """Yield copies of a base text with a few words changed. If `chained`, each copy builds on the previous one."""
    rng = random.Random(seed)
    base = words(length, seed)
    for i in range(count):
        variant = base if chained else list(base)
        for _ in range(rng.randint(0, 2)):
            variant[rng.randrange(length)] = f"changed{seed}-{i}"
        yield " ".join(variant[: length - rng.randint(0, 2)])


def make_high_overlap_corpus():
    footer = generate_text(50, "footer")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicates(90, 70, 1, chained=False),
        *make_near_duplicates(40, 90, 2, chained=True),
        *make_near_duplicates(3, 9_000, 3, chained=False),
        *(f"{generate_text(i % 14, i)} {footer}" for i in range(60)),
        *[generate_text(30, "copied").upper()] * 70,
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (5, "0.8")])
def test_finds_all_links_across_blocks_hot_keys_and_split_groups(
    docs_of, as_if_large, monkeypatch, width, threshold
):
    for name, value in {
        "BLOCK_BYTES": 2_000,
        "_PROBE_FRACTION": 0.5,
        "_FLOOD_FROM": 40,
    }.items():
        monkeypatch.setattr(shingles, name, value)
    texts = make_high_overlap_corpus()
    components_df = jaccard_components(
        docs_of(*texts), width, float(threshold), group_members=8
    )
    assert_rows_equal(
        components_df, brute_force_jaccard_clusters(texts, width, Fraction(threshold))
    )


def test_dense_cluster_is_linked_without_group_comparisons(spark, monkeypatch):
    template = lit(words(200, "template"))
    text = array_join(
        array_insert(template, expr("int(id % 150) + 1"), expr("string(id)")), " "
    )
    link_counts = []

    def group_links_spy(*args, original_group_links=jaccard.group_links):
        link_counts.append(original_group_links(*args).count())
        return original_group_links(*args)

    monkeypatch.setattr(jaccard, "group_links", group_links_spy)
    components_df = jaccard_components(
        spark.range(5_000).select(col("id").alias("doc_id"), text.alias("text")), 3, 0.9
    )
    assert_rows_equal(
        components_df.groupBy("component_id", "n_links").count(), [(0, 4_999, 5_000)]
    )
    assert link_counts == [0]


def test_loose_cluster_is_grouped_by_missing_shingles_without_losing_links(
    docs_of, monkeypatch
):
    rng = random.Random(0)
    template = words(100, "template")
    texts = []
    loose_partition_counts = []
    for _ in range(400):
        changed_positions = rng.sample(range(100), rng.choice([1, 2, 3, 3, 3, 3, 9]))
        texts.append(
            " ".join(
                str(rng.randrange(40)) if i in changed_positions else word
                for i, word in enumerate(template)
            )
        )

    def group_links_spy(parts, threshold, original_group_links=jaccard.group_links):
        loose_partition_counts.append(parts.where("is_loose").count())
        return original_group_links(parts, threshold)

    monkeypatch.setattr(jaccard, "group_links", group_links_spy)
    texts += texts[:20]
    assert_rows_equal(
        jaccard_components(docs_of(*texts), 3, 0.8, group_members=48),
        brute_force_jaccard_clusters(texts, 3, Fraction("0.8")),
    )
    assert loose_partition_counts[0] > 3


def test_threshold_is_inclusive(docs_of):
    letters = "a b c d e f g h i j k l".split()
    texts = [" ".join(letters[:9]), " ".join(letters[:10]), " ".join(letters[:12])]
    assert_rows_equal(
        jaccard_components(docs_of(*texts), 1, 0.9),
        [(0, 9, 0, 1), (1, 10, 0, 1), (2, 12, 2, 0)],
    )


def test_keeps_one_row_per_component_with_duplicate_and_null_ids(frame):
    first, second, third = (generate_text(40, seed) for seed in range(3))
    expected = [
        (3, first, "a"),
        (3, second, "b"),
        (None, third, "c"),
        (8, None, "d"),
        (9, None, "e"),
    ]
    duplicates = [
        (3, first, "a"),
        (5, f"{first} more", "f"),
        (None, second, "g"),
        (None, third, "c"),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            frame("doc_id long, text string, row_key string", *duplicates, *expected)
        ),
        expected,
    )


def test_deduplication_keeps_smallest_id_per_component(docs_of):
    texts = make_high_overlap_corpus()
    expected_ids = {
        (component,)
        for _, _, component, _ in brute_force_jaccard_clusters(
            texts, 5, Fraction("0.8")
        )
    }
    assert_rows_equal(
        drop_near_duplicates(docs_of(*texts), group_members=8).select("doc_id"),
        list(expected_ids),
    )


def test_empty_input_and_invalid_threshold(docs_of):
    assert jaccard_components(docs_of()).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(docs_of(), threshold=0)


@pytest.mark.parametrize("edges_per_task", [10, 1_000])
def test_connected_components_of_path_and_star_graphs(
    frame, as_if_large, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    path = random.Random(0).sample(range(1, 41), 40)
    edges_df = frame(
        "node long, root long",
        *zip(path, path[1:]),
        *((leaf, 199) for leaf in range(100, 200)),
        (500, 500),
    )
    expected = [(node, 1) for node in range(2, 41)] + [
        (node, 100) for node in range(101, 200)
    ]
    checkpoints = []
    assert_rows_equal(
        connected_components(
            edges_df, lambda df: checkpoints.append(stored(df)) or checkpoints[-1]
        ),
        expected,
    )
    assert (len(checkpoints) > 2) == (edges_df.count() > edges_per_task)


def test_plan_matches_reference_sql(spark, medium_dir):
    components_df = plans.near_duplicate_components(spark, medium_dir)
    assert_matches_sql(components_df, medium_dir, plans_sql.NEAR_DUPLICATE_COMPONENTS)


def test_tie_breaking_is_independent_of_row_order(frame):
    rows = [(1, "the same few words", source) for source in ("a", None, "c", "d")]
    deduplicated_dfs = [
        drop_near_duplicates(
            frame("doc_id long, text string, source string", *rows[::step])
        )
        for step in (1, -1)
    ]
    assert deduplicated_dfs[0].count() == 1
    assert_rows_equal(*deduplicated_dfs)
