"""Tests for the helpers that run vectorized code over Arrow batches of text."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from alertsift.llm import columns
from alertsift.llm.batches import with_arrow_columns, slice_batches
from alertsift.llm.texts import ngrams, word_hashes
from tests.llm.made_up import edge_case_text
from tests.support import assert_rows_equal


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(edge_case_text | st.text("aA b", max_size=60), max_size=6),
    st.integers(1, 4),
)
def test_ngram_hashes_match_iff_words_match(texts, n):
    hashes = ngrams(word_hashes(pa.array(["skipped", *texts])[1:]), n)
    word_lists = [text.encode().lower().split() for text in texts]
    expected = [
        list(zip(*(words[start:] for start in range(n)))) for words in word_lists
    ]
    assert hashes.lengths.tolist() == [len(grams) for grams in expected]
    pairs = set(
        zip(hashes.values.tolist(), (gram for grams in expected for gram in grams))
    )
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({gram for _, gram in pairs})
    )


def test_slice_batches_preserves_all_rows_intact():
    batch = pa.record_batch({"text": ["", "abc", "x" * 50, "", "de", "f"]})
    slices = list(slice_batches([batch, batch.slice(0, 0)], 4))
    assert len(slices) > 2 and pa.Table.from_batches(slices) == pa.table(batch)


def test_with_arrow_columns_replaces_conflicting_columns_and_preserves_others(spark):
    df = spark.sql(
        "SELECT string(X'61FF') AS text, 'old' AS Size, map(1, array(2)) AS `a.b`, 3 AS _0"
    )
    result_df = with_arrow_columns(
        df,
        lambda: lambda texts: [np.array([len(text) for text in texts.to_pylist()])],
        "size long",
    )
    assert [row.asDict() for row in result_df.drop("text").collect()] == [
        {"a.b": {1: [2]}, "_0": 3, "size": 2}
    ]


def test_filter_preserves_conflicting_columns(frame):
    df = frame(
        "kept_1 int, score string, text string", (1, "mine", "a"), (2, "mine", "bb")
    )
    filtered_df = columns.filter_preserving_columns(
        df,
        lambda packed_df: packed_df.withColumn("score", length("text")).where(
            "score > 1"
        ),
    )
    assert filtered_df.columns == df.columns
    assert_rows_equal(filtered_df, [(2, "mine", "bb")])


def test_worker_releases_freed_memory_after_task(frame):
    def get_rss_mb(pid):
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[
                    1
                ]
            )
            >> 10
        )

    def init_task():
        arrays = [np.ones(8_000) for _ in range(3_000)]
        # Allocations that outlive the task prevent the allocator from trimming its heap automatically.
        np.survivors = arrays[::100]
        return lambda texts: [[os.getpid()], [get_rss_mb(os.getpid())], [len(arrays)]]

    (row,) = with_arrow_columns(
        frame("text string", ("a",)), init_task, "pid long, peak_mb long, tables long"
    ).collect()
    assert get_rss_mb(row.pid) < row.peak_mb - 100
