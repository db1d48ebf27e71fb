"""Test periodic runs against brute force and suffix arrays against a naive sort. The generated texts are synthetic."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertsift.llm import periodic_runs, plans
from alertsift.llm.periodic_runs import collapse_runs, describe_runs, find_runs
from alertsift.llm.suffixes import lcp_array, suffix_array
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.llm.support import (
    reference_collapse_runs,
    reference_run_report,
    reference_periodic_runs,
    split_words,
)
from tests.support import assert_rows_equal

_phrases = st.lists(
    st.sampled_from(["a ", "b\n", "A\t ", "é\x1c  "]), min_size=1, max_size=5
).map("".join)
repetitive_text = st.lists(
    st.builds(str.__mul__, _phrases, st.integers(1, 6)), max_size=6
).map("".join)


def assert_runs_match_reference(texts, min_words):
    word_counts, runs, collapsed = describe_runs(pa.array(texts), min_words)
    for text, word_count, actual_runs, collapsed_text in zip(
        texts, word_counts, runs.to_pylist(), collapsed.to_pylist(), strict=True
    ):
        words = split_words(text)
        expected_runs = reference_periodic_runs(words, min_words)
        assert [tuple(run.values()) for run in actual_runs] == expected_runs
        assert (word_count, collapsed_text) == (
            len(words),
            reference_collapse_runs(words, expected_runs),
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([1, 3, 5]), max_size=60), st.sampled_from([0, 2, 6]))
def test_suffix_and_lcp_arrays_match_naive_sort(body, sentinel):
    symbols = [*body, sentinel]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    suffix_order = suffix_array(np.array(symbols))
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp_array(np.array(symbols), suffix_order).tolist() == [0, *expected_lcp]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(repetitive_text, min_size=1, max_size=4), st.sampled_from([2, 3, 7, 12])
)
def test_runs_match_reference(texts, min_words):
    assert_runs_match_reference(texts, min_words)


def test_nested_runs_match_reference_across_many_blocks(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_BLOCK_POSITIONS", 3)
    fibonacci = ["a ", "a b "]
    while len(fibonacci) < 15:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_text = " ".join(random.Random(0).choices("ab", k=2_000))
    for min_words in (2, 12):
        assert_runs_match_reference(
            [fibonacci[-1], random_text, ("x " * 30 + "y ") * 9], min_words
        )


def test_finds_and_collapses_overlapping_runs(docs_of):
    runs_df = find_runs(
        docs_of("so ha ha ha ho ha ho ha end", "ha ha"), min_words=3, keep=["doc_id"]
    )
    first, second = sorted(runs_df.collect())
    assert (first.n_words, first.runs, first.collapsed) == (
        9,
        [(1, 3, 1), (3, 5, 2)],
        "so ha ho end",
    )
    assert (second.runs, second.collapsed) == ([], "ha ha")
    with pytest.raises(ValueError, match="two words"):
        find_runs(docs_of(), min_words=1)


def test_report_handles_edge_case_rows_and_tied_run_lengths(frame, docs_of):
    tied_runs_text = "a " * 12 + "b c " * 6
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, tied_runs_text),
        (9, "a " * 11),
        (9, "a " * 11),
    ]
    report_df = plans.summarize_runs(frame("doc_id long, text string", *rows))
    assert_rows_equal(
        report_df,
        [(key, *reference_run_report(split_words(text))) for key, text in rows],
    )
    assert_rows_equal(
        report_df.where("n_runs > 0").select(report_df.columns[:6]),
        [(None, 2, 0, 12, 1, 12_000)],
    )
    assert plans.summarize_runs(docs_of()).collect() == []


def test_collapse_changes_only_repetitive_texts_and_preserves_conflicting_columns(
    frame,
):
    schema = "doc_id long, text string, runs int, collapsed string"
    unchanged_rows = [(1, "two  spaces\n", 1, "mine"), (2, None, None, None)]
    docs_df = frame(
        schema, *unchanged_rows, (3, "buy\n" + "now please " * 9, 3, "yours")
    )
    assert_rows_equal(
        collapse_runs(docs_df), [*unchanged_rows, (3, "buy now please", 3, "yours")]
    )
    assert find_runs(docs_df).columns == [
        "doc_id",
        "text",
        "n_words",
        "runs",
        "collapsed",
    ]


def test_very_long_texts_are_not_truncated(docs_of):
    passage = " ".join(map(str, range(150_000)))
    runs_df = find_runs(
        docs_of(f"{passage} {passage} end", "start " + "la " * 500_000), keep=["doc_id"]
    )
    assert [tuple(row) for row in sorted(runs_df.collect())] == [
        (0, 300_001, [(0, 300_000, 150_000)], f"{passage} end"),
        (1, 500_001, [(1, 500_000, 1)], "start la"),
    ]


def test_report_matches_reference_on_sample_documents(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], *reference_run_report(split_words(doc["text"]))) for doc in docs
    ]
    assert_rows_equal(
        plans.summarize_runs(plans.read_texts(spark, small_dir)), expected
    )
