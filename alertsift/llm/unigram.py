"""A smoothed word unigram model, used as the baseline for the scores of stronger models."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alertsift.llm.count_models import (
    FREQUENT,
    CountModel,
    FrequentEntries,
    count_keys,
    build_lookup_lists,
    broadcast_top_entries,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import word_hashes
from alertsift.sources.scratch import stored

SMOOTHING = 0.5
END = 0


def tokens(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and return each text's 64-bit word hashes followed by ``END``."""
    words = word_hashes(texts)
    return RaggedArray.of_lengths(
        np.insert(words.values.view(np.int64), words.offsets[1:], END),
        words.lengths + 1,
    )


def fit_unigram(docs: DataFrame, broadcast_limit: int = FREQUENT) -> CountModel:
    """Fit a unigram model by counting the ``tokens`` of all texts.

    For each text, the model outputs ``n_tokens``, how many of them were seen in training (``n_known``), the number N of
    ``train_tokens``, and ``base_score``: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over its tokens, where c is a
    token's count and V the vocabulary size. ``broadcast_limit`` only affects which counts are broadcast.

    Null text is treated as empty and still has an end token. Duplicate rows are all counted. For empty input, N and V are 0.
    """
    counts = stored(count_keys(docs, tokens))
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()
    unseen_log_prob = math.log10(
        SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1))
    )
    frequent_broadcast, rare_df = broadcast_top_entries(
        counts.selectExpr("*", f"log10(1 + n / {SMOOTHING}D) AS value"), broadcast_limit
    )

    def make_batch_fn() -> Callable:
        frequent_entries = FrequentEntries(frequent_broadcast)

        def score_batch(texts: pa.Array) -> list:
            keys = tokens(texts)
            log_ratios = keys.holding(frequent_entries.get(keys.values))
            hits = log_ratios.where(~np.isnan(log_ratios.values))
            misses = keys.where(np.isnan(log_ratios.values))
            lookups = build_lookup_lists(
                misses.rows(), misses.values, np.ones_like(misses.values), len(texts)
            )
            score = unseen_log_prob * keys.lengths + hits.sums()
            return [
                keys.lengths,
                hits.lengths,
                np.full(len(texts), total_tokens),
                score,
                lookups,
            ]

        return score_batch

    column_types = {
        "n_tokens": "long",
        "n_known": "long",
        "train_tokens": "long",
        "base_score": "double",
    }
    rare_df = rare_df.selectExpr(
        "key",
        "0L AS n_tokens",
        "1L AS n_known",
        "0L AS train_tokens",
        "value AS base_score",
    )
    return CountModel(column_types, rare_df, make_batch_fn)
