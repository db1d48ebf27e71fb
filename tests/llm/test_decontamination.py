"""Test leak detection with injected synthetic benchmark items, and numerical routines against dense linear algebra."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alertsift.llm import latent, plans
from alertsift.llm.decontamination import (
    LeakDetectionConfig,
    summarize_contamination,
    decontaminate,
    find_leaks,
    longest_common_subsequence,
)
from alertsift.llm.item_index import ItemIndex, WordHasher
from alertsift.llm.latent import (
    TERM,
    TERMS,
    fit_latent_space,
    split_into_passages,
    sum_rows,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import mix64
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, words
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id long, text string"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_longest_common_subsequence_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [0]
        for i, text_word in enumerate(text):
            row.append(
                prev_row[i] + 1
                if pattern_word == text_word
                else max(prev_row[i + 1], row[i])
            )
    assert longest_common_subsequence(pattern, text) == (row[-1], row.index(row[-1]))
    if 0 < len(pattern) <= 64:
        pattern_hashes, text_hashes = (
            RaggedArray.of_lengths(mix64(np.array(seq, np.uint64)), [len(seq)])
            for seq in (pattern, text)
        )
        assert ItemIndex(pattern_hashes, np.ones(TERMS)).subsequence_lengths(
            np.array([0]), text_hashes
        ) == [row[-1]]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=20), max_size=5), st.integers(1, 6)
)
def test_passages_cover_each_document_without_crossing_boundaries(documents, stride):
    packed = RaggedArray.of_lengths(
        np.array(sum(documents, []), TERM), list(map(len, documents))
    )
    starts, bags = split_into_passages(packed, 6, stride)
    expected = [
        [
            start
            for start in range(0, size, stride)
            if start == 0 or start - stride + 6 < size
        ]
        for size in packed.lengths
    ]
    assert [row.tolist() for row in starts] == expected
    windows = (
        terms[start : start + 6]
        for terms, doc_starts in zip(documents, expected)
        for start in doc_starts
    )
    assert [bag.tolist() for bag in bags] == [
        sorted(set(window) - {0}) for window in windows
    ]


def test_sparse_product_matches_naive_row_sums():
    rng = np.random.default_rng(0)
    matrix = rng.integers(-9, 9, (50, 3))
    lengths = rng.choice([0, 1, 5, 32, 33, 200], 700)
    row_indices = RaggedArray.of_lengths(rng.integers(0, 50, lengths.sum()), lengths)
    np.testing.assert_array_equal(
        sum_rows(matrix, row_indices),
        [matrix[rows].sum(axis=0) for rows in row_indices],
    )


@pytest.mark.parametrize(
    "sums_per_task", [256, 1], ids=["summed at once", "summed in teams"]
)
def test_randomised_svd_finds_leading_subspace(frame, monkeypatch, sums_per_task):
    monkeypatch.setattr(latent, "_SUMS_PER_TASK", sums_per_task)
    rng = np.random.default_rng(0)
    bags = [
        np.unique(1 + 30 * (i % 4) + rng.integers(0, 30, 16)).astype(TERM)
        for i in range(400)
    ]
    documents = frame("terms binary", *((bag.tobytes(),) for bag in bags))
    space = fit_latent_space(documents, terms=121, width=16, rank=4, passes=3)

    indicators = np.array([np.bincount(bag, minlength=121) for bag in bags])
    np.testing.assert_allclose(
        space.idf[1:], 1 + np.log(401 / (1 + indicators.sum(axis=0)[1:])), rtol=1e-6
    )
    tfidf = (
        indicators
        * space.idf
        / np.linalg.norm(indicators * space.idf, axis=1, keepdims=True)
    )
    exact_basis = np.linalg.svd(tfidf).Vh[:4]
    assert (
        np.linalg.svd(exact_basis @ (space.weighted_basis / space.idf[:, None])).S.min()
        > 0.99
    )


def perturb_text(item, seed):
    """Replace a sixth of the words, swap two adjacent words and insert one word."""
    rng, perturbed = random.Random(seed), list(item)
    for i in rng.sample(range(len(perturbed)), len(perturbed) // 6):
        perturbed[i] = "other"
    perturbed[3], perturbed[4] = perturbed[4], perturbed[3]
    return [*perturbed[:7], "indeed", *perturbed[7:]]


@pytest.mark.parametrize(
    "rules",
    [LeakDetectionConfig(), LeakDetectionConfig(rank=24, block_bytes=12_000)],
    ids=["default", "in blocks"],
)
def test_detects_verbatim_reformatted_and_paraphrased_items_without_false_positives(
    docs_of, frame, rules
):
    items = [words(length, length) for length in (*range(14, 90), 400)]
    texts, expected = [*EDGE_CASE_TEXTS], set()
    for item_id, item in enumerate(items):
        shuffled = random.Random(item_id).sample(item, len(item))
        contaminated = [
            " ".join(item),
            ",\n“".join(item).upper(),
            " ".join(perturb_text(item, item_id)),
        ]
        clean = [
            " ".join(item[::-1] if len(item) < 40 else shuffled),
            " ".join(item[: min(len(item) // 4, 12)]),
        ]
        for passage in (*contaminated, *clean):
            expected |= {(len(texts), item_id)} if passage in contaminated else set()
            texts.append(
                f"{generate_text(len(texts) % 50, ('before', len(texts)))} {passage} {generate_text(item_id, ('after', item_id))}"
            )
    leaks_df = find_leaks(
        docs_of(*texts), frame(ITEM_SCHEMA, *enumerate(map(" ".join, items))), rules
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id"), list(expected))


def test_cosine_similarity_detects_leak_without_shared_skip_grams(docs_of, frame):
    question = [f"q{i}" for i in range(9)]
    scattered_text = "q0 um er q1 q4 um er q5 q8 forty two"
    docs = docs_of(scattered_text)
    benchmark = frame(
        f"{ITEM_SCHEMA}, answer string", (7, " ".join(question), "forty two")
    )
    assert_rows_equal(
        find_leaks(docs, benchmark).select("item_id", "lcs_share", "answer_found"),
        [(7, 5 / 9, True)],
    )
    assert find_leaks(docs, benchmark, LeakDetectionConfig(min_cosine=0.95)).isEmpty()


def test_weak_match_is_flagged_only_if_answer_is_present(docs_of, frame):
    question = [f"q{i}" for i in range(20)]
    weak_match = " ".join(
        word if i % 5 < 3 else "hm" for i, word in enumerate(question)
    )
    docs = docs_of(
        f"{generate_text(30_000, 0)} {weak_match} so: Forty-two",
        f"{weak_match}: two, forty",
        f"a b {' '.join(question)} c",
    )
    summary_df = summarize_contamination(
        docs,
        frame(f"{ITEM_SCHEMA}, answer string", (7, " ".join(question), "forty two")),
    )
    assert_rows_equal(
        summary_df.select(
            "doc_id",
            "contaminated",
            "item_id",
            "lcs_share",
            "answer_found",
            "first_word",
            "last_word",
        ),
        [
            (0, True, 7, 0.6, True, 30_000, 30_017),
            (1, False, *[None] * 5),
            (2, True, 7, 1.0, False, 2, 21),
        ],
    )


def test_detects_short_cjk_and_partially_copied_items(docs_of, frame):
    long_item = words(200, "long")
    chinese_item = "下列哪一项最能说明光合作用在生态系统中的重要作用"
    items = [
        (1, "Capital of old Veldoria?", "Port Amber"),
        (2, chinese_item, None),
        (3, " ".join(long_item), None),
    ]
    leaked_item_by_text = {
        "quiz: capital of old veldoria - it is Port Amber": 1,
        f"第三题，{chinese_item}请作答": 2,
        f"问{chinese_item.replace('最能', '可以')}": 2,
        f"{generate_text(40, 1)} {' '.join(long_item[70:165])} {generate_text(40, 2)}": 3,
        "the password is Xyzzy.": 4,
    }
    clean_texts = [
        "the capital of old Veldoria burnt down",
        "capital of the old Veldoria: Port Amber",
        chinese_item[::-1],
    ]
    benchmark = frame(
        f"{ITEM_SCHEMA}, answer string", *items, (4, "xyzzy", None), (9, "XYZZY!", None)
    )
    summary_df = summarize_contamination(
        docs_of(*leaked_item_by_text, *clean_texts), benchmark
    )
    assert_rows_equal(
        summary_df.select("doc_id", "item_id"),
        list(enumerate([*leaked_item_by_text.values(), None, None, None])),
    )


def test_recall_against_brute_force_is_high_regardless_of_block_size(docs_of, frame):
    rng = random.Random(0)
    items = [words(10 + item_id % 50, item_id) for item_id in range(3_000)]
    texts = []
    for item_id, item in enumerate(items[:300]):
        edits = (
            rng.choices([[word], [], ["other"], [word, "so"]], [7, 1, 1.5, 1])[0]
            for word in item
        )
        texts.append(
            [
                *words(item_id % 40, ("before", item_id)),
                *sum(edits, []),
                *words(30, ("after", item_id)),
            ]
        )

    def max_lcs_share(item, text):
        windows = (text[start : start + 2 * len(item)] for start in range(len(text)))
        return max(
            longest_common_subsequence(item, window)[0] for window in windows
        ) / len(item)

    expected = {
        (doc_id, item_id)
        for doc_id, doc_words in enumerate(map(set, texts))
        for item_id, item in enumerate(items)
        if sum(word in doc_words for word in item) >= 0.7 * len(item)
        and max_lcs_share(item, texts[doc_id]) >= 0.7
    }
    docs = docs_of(*map(" ".join, texts))
    benchmark = frame(ITEM_SCHEMA, *enumerate(map(" ".join, items)))
    leaks = sorted(find_leaks(docs, benchmark).collect())
    assert len(expected) > 200 and len(
        expected & {(row.doc_id, row.item_id) for row in leaks}
    ) >= 0.97 * len(expected)
    assert all(
        row.lcs_share <= max_lcs_share(items[row.item_id], texts[row.doc_id])
        for row in leaks
    )
    assert (
        sorted(
            find_leaks(
                docs, benchmark, LeakDetectionConfig(block_bytes=200_000)
            ).collect()
        )
        == leaks
    )


def test_term_hash_collisions_do_not_cause_false_matches(docs_of, frame):
    vocabulary = [f"w{i}" for i in range(80_000)]
    first_word_by_term, collisions = {}, []
    for word, term in zip(
        vocabulary, latent.hashes_to_terms(WordHasher()(pa.array(vocabulary)).values)
    ):
        collisions += (
            [(first_word, word)]
            if (first_word := first_word_by_term.setdefault(term, word)) != word
            else []
        )
    item, colliding_item = (
        [*vocabulary[:12], *suffix] for suffix in zip(*collisions[:20])
    )
    leaks_df = find_leaks(
        docs_of(" ".join(colliding_item), " ".join(item)),
        frame(ITEM_SCHEMA, (1, " ".join(item))),
    )
    assert_rows_equal(leaks_df.select("doc_id", "lcs_share"), [(1, 1.0)])


def test_handles_null_duplicate_and_empty_inputs(frame, docs_of):
    item = generate_text(20, "item")
    clean_rows = [(1, "harmless", "a"), (1, "harmless", "a"), (None, None, "b")]
    docs = frame(
        "doc_id long, text string, leaks string",
        *clean_rows,
        (1, item, "c"),
        (None, item, "d"),
    )
    benchmark = frame(
        ITEM_SCHEMA,
        (None, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "harmless fun"),
        (5, "?!"),
    )
    assert_rows_equal(decontaminate(docs, benchmark), clean_rows)
    assert_rows_equal(decontaminate(docs, frame(ITEM_SCHEMA)), docs)
    assert_rows_equal(
        decontaminate(
            docs, frame(ITEM_SCHEMA, (1, "?!")), LeakDetectionConfig(block_bytes=5)
        ),
        docs,
    )
    assert (
        summarize_contamination(docs_of(), frame(ITEM_SCHEMA, (1, item))).collect()
        == []
    )


def test_plan_flags_exactly_the_documents_containing_benchmark_items(spark, medium_dir):
    def read_normalized_texts(table_name):
        table = pq.read_table(f"{medium_dir}/{table_name}.parquet")
        keys, texts = table.select([0, 1]).to_pydict().values()
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in zip(keys, texts)
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, sum(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    assert any(count for _, count in expected)
    assert_rows_equal(
        plans.benchmark_contamination(spark, medium_dir).select("doc_id", "n_items"),
        expected,
    )
