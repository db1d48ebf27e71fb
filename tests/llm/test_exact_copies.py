"""Test Grace hash deduplication against a dictionary-based reference implementation, using synthetic texts."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lower

from alertsift.llm import plans, plans_sql
from alertsift.llm.exact_copies import (
    drop_exact_duplicates,
    mark_duplicates,
    find_representatives,
    remove_whitespace,
)
from alertsift.sources.scratch import get_scratch_dir, stored
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_matches_sql, assert_rows_equal

DOC_SCHEMA = "doc_id long, text string"


def reference_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split()).decode()].append((doc_id, text))
    for content, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        yield from (
            (doc_id, content, members[0][0], len(members), rank == 0)
            for rank, (doc_id, _) in enumerate(members)
        )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.binary(max_size=2), min_size=1, max_size=60),
    st.sampled_from([0, 2**63, 2**64 - 1]),
)
def test_hash_collisions_do_not_merge_distinct_contents(contents, multiplier):
    hashes = np.array(
        [len(content) * multiplier % 2**64 for content in contents], np.uint64
    )
    representatives = find_representatives(pa.array(contents), hashes).tolist()
    assert [contents[i] for i in representatives] == contents
    assert len(set(representatives)) == len(set(contents))


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(frame):
    rows = [
        (5, "a b"),
        (3, "ab"),
        (4, "a\tb"),
        (None, "a\nb"),
        (7, "é  "),
        (6, " é "),
        (6, " é "),
        (8, "a b"),
    ]
    assert_rows_equal(
        mark_duplicates(frame(DOC_SCHEMA, *rows), remove_whitespace()).select(
            "doc_id", "keep_id", "group_size", "kept"
        ),
        [
            *((doc_id, 4, 4, doc_id == 4) for doc_id in (5, 3, 4, None)),
            *((7, 6, 3, False), (6, 6, 3, True), (6, 6, 3, False), (8, 8, 1, True)),
        ],
    )


def test_handles_edge_case_texts_and_ids(frame):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "only"),
        (1, "One"),
        (-1, "x " * 70_000),
    ]
    assert_rows_equal(
        mark_duplicates(frame(DOC_SCHEMA, *rows), remove_whitespace(), ["doc_id"]),
        list(reference_deduplicate(rows)),
    )
    assert (
        mark_duplicates(frame(DOC_SCHEMA)).collect()
        == drop_exact_duplicates(frame(DOC_SCHEMA)).collect()
        == []
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_input_is_repartitioned_until_every_bucket_fits(frame):
    rng, spills = random.Random(0), []
    texts = [generate_text(5, rng.randrange(400)) for _ in range(900)]
    texts += [
        generate_text(40, "flood") + " " * rng.randrange(9) for _ in range(700)
    ] + [None] * 400
    texts += ["larger than a bucket " * 200] * 12
    rng.shuffle(texts)

    def spill(df):
        spills.append(stored(df))
        return spills[-1]

    marked_df = mark_duplicates(
        frame(DOC_SCHEMA, *enumerate(texts)),
        remove_whitespace(),
        ["doc_id"],
        3_000,
        spill,
    )
    assert_rows_equal(marked_df, list(reference_deduplicate(enumerate(texts))))
    level_stats = [
        df.selectExpr("count(*)", "max(size(members))").first() for df in spills[::2]
    ]
    row_counts, max_member_counts = zip(*level_stats)
    assert (
        len(level_stats) >= 3
        and list(row_counts) == sorted(row_counts, reverse=True)
        and max(max_member_counts) < 100
    )


def test_mark_replaces_conflicting_columns_and_drop_preserves_them(spark, frame):
    rows = [
        (1, "a", "mine", 7, [1]),
        (2, "a", "yours", 8, None),
        (3, "A", None, None, []),
    ]
    docs = frame(
        f"{DOC_SCHEMA}, Kept string, content int, `serial.x` array<int>", *rows
    )
    assert mark_duplicates(docs).columns == [
        "doc_id",
        "text",
        "serial.x",
        "content",
        "keep_id",
        "group_size",
        "kept",
    ]
    assert drop_exact_duplicates(docs).dtypes == docs.dtypes
    assert_rows_equal(drop_exact_duplicates(docs), [rows[0], rows[2]])
    assert_rows_equal(drop_exact_duplicates(docs, lower("text")), rows[:1])
    assert not list(Path(get_scratch_dir(spark)).glob("copies-*"))


def test_very_long_texts_are_compared_in_full(spark):
    text_expr = "concat(repeat('word ', 2000000), if(id = 2, 'x', 'y'), if(id = 1, ' ', '')) AS text"
    marked_df = mark_duplicates(
        spark.range(3).selectExpr("id AS doc_id", text_expr),
        remove_whitespace(),
        ["doc_id"],
        1 << 20,
    )
    assert_rows_equal(
        marked_df.select("doc_id", "keep_id", "group_size"),
        [(0, 1, 2), (1, 1, 2), (2, 2, 1)],
    )


def test_plan_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        plans.exact_copy_groups(spark, medium_dir),
        medium_dir,
        plans_sql.EXACT_COPY_GROUPS,
    )
