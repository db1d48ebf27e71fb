"""Test PPM and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from alertsift.llm import count_models, plans
from alertsift.llm.count_models import score_texts
from alertsift.llm.ppm import fit_ppm
from alertsift.llm.unigram import fit_unigram
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

BOUNDARY_SYMBOL = 256


class ReferencePPM:
    """Reference implementation of PPM method C with exclusion that scores one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.successors = defaultdict(Counter)
        for (context, symbol), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for start in range(order + 1):
                self.successors[context[start:]][symbol] += count

    def steps(self, text):
        symbols = (
            *[BOUNDARY_SYMBOL] * self.order,
            *(text or "").encode(),
            BOUNDARY_SYMBOL,
        )
        return [
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        ]

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None,
            (self.successors.get(context[start:]) for start in range(self.order + 1)),
        ):
            denominator = sum(
                count
                for successor, count in counts.items()
                if successor not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob, excluded = escape_prob * len(
                counts
            ) / denominator, excluded | set(counts)
        return escape_prob / (257 - len(excluded))

    def score(self, text):
        return sum(
            count * math.log10(self.probability(*step))
            for step, count in Counter(self.steps(text)).items()
        )


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_unigram_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / denominator) for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), counts.total(), pytest.approx(score)


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePPM(["abracadabra"], 2)
    assert model.probability(tuple(b"ra"), ord("d")) == pytest.approx(2 / 4 * 1 / 7)
    assert sum(
        model.probability(tuple(b"ra"), symbol) for symbol in range(257)
    ) == pytest.approx(1)


@pytest.mark.parametrize("order, frequent", [(4, 1_000_000), (6, 150), (0, 0)])
def test_scores_match_reference_regardless_of_broadcast_size(
    docs_of, as_if_large, monkeypatch, order, frequent
):
    monkeypatch.setattr(count_models, "_HELD_COUNTS", 100)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "abracadabra",
        "abracadabra",
        *(generate_text(60, seed) for seed in range(8)),
    ]
    texts = [*train_texts, *["never seen: QZ§"] * 30, generate_text(200, "new")]
    models = fit_unigram(docs_of(*train_texts), frequent), fit_ppm(
        docs_of(*train_texts), order, frequent=frequent
    )
    rows = sorted(score_texts(docs_of(*texts), *models).collect())
    assert [row[1:5] for row in rows] == list(
        reference_unigram_scores(train_texts, texts)
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(ReferencePPM(train_texts, order).score, texts))
    )


def test_empty_training_set_gives_uniform_distribution(frame, docs_of):
    model = fit_ppm(docs_of())
    df = frame(
        "doc_id long, text string, score string, row int",
        *[(1, "ab", "old", 7)] * 2,
        (None,) * 4,
    )
    scored_rows = (
        score_texts(df, model, keep=["doc_id", "score", "row"]).sort("doc_id").collect()
    )
    log_prob = -math.log10(257)
    assert list(map(tuple, scored_rows)) == [
        (None, None, pytest.approx(log_prob), 0),
        *[(1, 7, pytest.approx(3 * log_prob), 2)] * 2,
    ]
    assert score_texts(docs_of(), model).collect() == []


def test_rejects_order_too_large_for_context_key(docs_of):
    with pytest.raises(ValueError, match="order"):
        fit_ppm(docs_of("a"), order=7)


def test_plan_excludes_held_out_fold_from_training(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    texts = [b" ".join(tokens(text)[:-1]).decode() for text in docs["text"]]
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in docs["doc_id"]]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    rows = sorted(plans.language_model_scores(spark, small_dir).collect())
    assert [row.held_out for row in rows] == held_out
    assert [row[2:6] for row in rows] == list(
        reference_unigram_scores(train_texts, texts)
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(ReferencePPM(train_texts, 4).score, texts))
    )
