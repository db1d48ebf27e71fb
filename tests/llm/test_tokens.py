"""Test BPE encoding and incremental token counts against the tokenizers library."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import broadcast

from alertsift.llm import bpe, plans
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.token_counts import (
    EDITS_SCHEMA,
    SegmentTrees,
    apply_edits,
    count_tokens,
    count_leaf_tokens,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, edge_case_text
from tests.llm.support import token_digests
from tests.support import assert_rows_equal

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@HYPOTHESIS_SETTINGS
@given(st.lists(edge_case_text, max_size=8))
def test_token_ids_match_library_and_round_trip(
    encoder, vocabulary, library_ids, texts
):
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == list(map(library_ids, texts))
    assert bpe.decode_ids(vocabulary, ids) == texts


def test_encodes_long_fragments_and_tokens_split_across_texts(encoder, library_ids):
    long_texts = [
        "a" * 1001,
        "=" * 777,
        generate_text(3_000, 0).replace(" ", ""),
        "7" * 300,
        "\n" * 131,
    ]
    texts = [*long_texts, "<|endof", "text|>", "it'", "s"]
    assert [row.tolist() for row in encoder.encode(pa.array(texts))] == list(
        map(library_ids, texts)
    )


def test_splits_word_at_byte_pair_absent_from_all_tokens(encoder):
    data = RaggedArray.from_binary(pa.array(["theqZthe"]))
    assert encoder.fragments(data, encoder.kinds(data.values))[0].tolist() == [
        0,
        4,
        5,
        8,
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(docs_of, vocabulary, library_ids, packed):
    docs_df = docs_of(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS).selectExpr(
        "*", "1 AS ids", "2 AS decoded"
    )
    rows = bpe.decode(
        bpe.encode(docs_df, vocabulary, packed=packed), vocabulary
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        row.decoded == (row.text or "") for row in rows
    )
    assert all(
        list(np.frombuffer(row.ids, "<u4") if packed else row.ids)
        == library_ids(row.text)
        for row in rows
    )
    assert bpe.encode(docs_of(), vocabulary).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(
    frame, vocabulary, library_ids
):
    df = frame(
        "ids array<int>",
        (None,),
        ([64, None, -1, 99_999, 50_256],),
        (library_ids("猫")[:1],),
    )
    assert_rows_equal(
        bpe.decode(df, vocabulary, keep=[]), [("",), ("a<|endoftext|>",), ("\ufffd",)]
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE),
        encoding="utf-8",
    ) as file:
        (tmp_path / "other.json").write_text(
            json.dumps(json.load(file) | {"normalizer": {"type": "Lowercase"}})
        )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(tmp_path / "other.json")


def test_plan_digests_match_library(spark, medium_dir, library_ids):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], *token_digests(doc["text"], library_ids(doc["text"])))
        for doc in docs
    ]
    assert_rows_equal(plans.token_digests(spark, medium_dir), expected)


@HYPOTHESIS_SETTINGS
@given(st.lists(edge_case_text, max_size=5), st.integers(1, 9))
def test_encoding_leaves_separately_matches_full_text(
    encoder, library_ids, texts, leaf_bytes
):
    leaves = count_leaf_tokens(encoder, pa.array(texts, pa.string()), leaf_bytes)
    for text, (char_counts, token_counts) in zip(texts, leaves, strict=True):
        leaf_token_ids = [
            library_ids(text[end - length : end])
            for length, end in zip(char_counts, np.cumsum(char_counts))
        ]
        assert list(map(len, leaf_token_ids)) == token_counts and sum(
            leaf_token_ids, []
        ) == library_ids(text)


def test_counts_stay_exact_across_edit_batches(frame, docs_of, vocabulary, library_ids):
    rng = random.Random(0)
    fragments = [
        *" \n'slre1!é猫",
        "  ",
        "'ll",
        " word",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ]

    def make_random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    texts = [make_random_text(60) for _ in range(400)]
    counts_df = count_tokens(docs_of(*texts).coalesce(2), vocabulary, leaf_bytes=6)
    for _ in range(3):
        edits_by_doc = [[] for _ in texts]
        for doc_id in rng.choices(range(len(texts)), k=1_200):
            start = rng.randint(0, len(texts[doc_id]))
            length = rng.choice([0, 0, 1, 2, 9, 200])
            replacement = make_random_text(rng.choice([0, 1, 2, 40]))
            edits_by_doc[doc_id].append(
                {"start": start, "length": length, "replacement": replacement}
            )
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
        edits_df = broadcast(
            frame(f"doc_id long, edits {EDITS_SCHEMA}", *enumerate(edits_by_doc))
        )
        counts_df = apply_edits(
            counts_df.join(edits_df, "doc_id"), vocabulary, ["doc_id"], leaf_bytes=6
        ).checkpoint()
        for row, text in zip(sorted(counts_df.collect()), texts, strict=True):
            assert (row.text, row.n_tokens, row.char_sums[1]) == (
                text,
                len(library_ids(text)),
                len(text),
            )
            for sums in (row.char_sums, row.token_sums):
                assert SegmentTrees.sums_over(sums[len(sums) // 2 :]) == sums


def test_small_edit_reencodes_small_fraction_of_long_text(
    docs_of, vocabulary, library_ids
):
    edits_expr = (
        "array(struct(100000 AS start, 3 AS length, 'new' AS replacement)) AS edits"
    )
    row = apply_edits(
        count_tokens(docs_of(generate_text(40_000, 0)), vocabulary).selectExpr(
            "*", edits_expr
        ),
        vocabulary,
    ).first()
    assert (
        row.n_tokens == len(library_ids(row.text))
        and row.reencoded_chars < len(row.text) / 300
    )


def test_handles_edge_case_edits_and_missing_segment_trees(frame, vocabulary):
    def make_edits(start, length, replacement):
        return [{"start": start, "length": length, "replacement": replacement}]

    cases = [
        (None, None, ""),
        (None, make_edits(5, 5, "a b"), "a b"),
        ("a b", [None, *make_edits(None, 1, "x")], "a b"),
        ("a b", make_edits(-2, 3, None), " b"),
        ("a b", make_edits(99, None, " c"), "a b c"),
        ("a b", make_edits(0, 99, ""), ""),
    ]
    schema = f"text string, edits {EDITS_SCHEMA}, char_sums array<int>, token_sums array<int>, n_tokens string"
    edited_df = apply_edits(
        frame(schema, *((text, edits, None, None, "old") for text, edits, _ in cases)),
        vocabulary,
    )
    assert_rows_equal(
        edited_df.select("text", "n_tokens"),
        [(text, len(text.split())) for _, _, text in cases],
    )
    assert (
        apply_edits(count_tokens(frame(schema), vocabulary), vocabulary).collect() == []
    )
