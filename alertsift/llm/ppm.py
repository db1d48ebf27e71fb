"""Prediction by partial matching (PPM): compute each text's code length under a pretrained trie of byte contexts.

A byte is predicted by the longest context it followed in the training data. Each longer context adds an escape cost,
with its number of distinct successors as the escape count (method C; Moffat, 1990), and excludes those successors from
the shorter contexts.

The trie is stored as a table. A key packs a context and its successor at nine bits per symbol, with the successor in
the lowest bits, so a bit mask yields a shorter context. Byte ``b`` is symbol ``b + 1``, and the boundary symbol
``EDGE`` pads both ends of every text. A key whose successor is 0 identifies the context node itself.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from alertsift.llm.count_models import (
    FREQUENT,
    CountModel,
    FrequentEntries,
    count_keys,
    build_lookup_lists,
    broadcast_top_entries,
    count_keys_per_row,
)
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import ngrams
from alertsift.sources.scratch import stored

SYMBOL_BITS = 9
EDGE = ALPHABET = 257
MAX_ORDER = 6
_SUCCESSOR_MASK = (1 << SYMBOL_BITS) - 1


def plain_words(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text and collapse whitespace to single spaces."""
    return pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts))), " "
    )


def _context_mask(order: int) -> int:
    """Return the bit mask that truncates a key's context to ``order`` symbols."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def _full_context_keys(texts: pa.Array, order: int) -> RaggedArray:
    """Return the full-length context key for every byte of each text and for its end-of-text symbol."""
    text_bytes = RaggedArray.from_binary(texts)
    pad_positions = np.sort(
        np.concatenate(
            [np.repeat(text_bytes.offsets[:-1], order), text_bytes.offsets[1:]]
        )
    )
    symbols = np.insert(text_bytes.values + np.uint16(1), pad_positions, EDGE)
    keys = ngrams(
        RaggedArray.of_lengths(symbols, text_bytes.lengths + order + 1),
        order + 1,
        np.uint64(1 << SYMBOL_BITS),
    )
    return keys.holding(keys.values.view(np.int64))


def build_trie(leaf_counts: DataFrame, order: int) -> DataFrame:
    """Build the trie's edges and nodes (``key``, ``n``, ``value``, ``weight``) from the counts of full-length keys.

    A context's successors are a subset of its parent's, so exclusion only rescales the parent's prediction. A node's
    ``value`` is the log10 of that scale factor times its escape probability; an edge's is the log10 of its probability.
    Weights are differences of values, chosen so that the entries on a byte's path sum to its log10 probability.
    No window partition or join key has more than ``ALPHABET`` rows.
    """
    masks = array(
        *(lit(_context_mask(length)).cast("long") for length in range(order + 1))
    )
    grouped_counts = leaf_counts.select("*", explode(masks).alias("mask")).groupBy(
        expr("key & mask AS key"),
        expr(f"key & shiftright(mask, {SYMBOL_BITS}) AS parent"),
    )
    over_context = "OVER (PARTITION BY context)"
    edges = (
        grouped_counts.agg(F.sum("n").alias("n"))
        .selectExpr("*", f"key & ~{_SUCCESSOR_MASK}L AS context")
        .selectExpr(
            "*",
            f"count(*) {over_context} AS escapes",
            f"sum(n + 1) {over_context} AS mass",
        )
    )
    parents = edges.selectExpr("key AS parent", "n AS parent_n", "mass AS parent_mass")
    # The empty context has no parent, so it backs off to a uniform distribution.
    with_parents = edges.join(parents, "parent", "left").fillna(
        {"parent_n": 1, "parent_mass": ALPHABET}
    )
    remaining_mass = f"greatest(parent_mass - sum(parent_n) {over_context}, 1)"
    with_backoff = with_parents.selectExpr(
        "*",
        f"log10(escapes / mass * parent_mass / {remaining_mass}) AS backoff",
        f"key = min(key) {over_context} AS carries_node",
    )
    edge = "struct(key, n, log10(n / mass) AS value, log10(n / mass * parent_mass / parent_n) - backoff AS weight)"
    node = "struct(context AS key, mass - escapes AS n, backoff AS value, backoff AS weight)"
    return with_backoff.selectExpr(
        f"inline(if(carries_node, array({edge}, {node}), array({edge})))"
    )


def fit_ppm(
    docs: DataFrame,
    order: int = 4,
    prepare: Callable[[pa.Array], pa.Array] | None = None,
    frequent: int = FREQUENT,
) -> CountModel:
    """Fit a PPM model on contexts of up to ``order`` bytes, preprocessing the texts with ``prepare`` if given.

    The model outputs each text's log10 probability as ``score``, along with ``n_bytes``; the code length in bits is
    ``-score * log2(10)``. The end of a text is also encoded, so an empty or null text has a finite score. Duplicate
    rows are all counted. With no training texts, every symbol costs log10(257). ``frequent`` only controls which
    entries are broadcast.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def extract_keys(texts: pa.Array) -> RaggedArray:
        return _full_context_keys(
            prepare(texts.cast(pa.string())) if prepare else texts, order
        )

    broadcast_entries, rare_entries = broadcast_top_entries(
        stored(build_trie(count_keys(docs, extract_keys), order)), frequent
    )

    def make_scorer() -> Callable:
        entries = FrequentEntries(broadcast_entries)
        return lambda texts: _walk_backoff(extract_keys(texts), order, entries)

    weights = rare_entries.selectExpr("key", "weight AS score", "0L AS n_bytes")
    return CountModel({"score": "double", "n_bytes": "long"}, weights, make_scorer)


def _walk_backoff(full_keys: RaggedArray, order: int, entries: FrequentEntries) -> list:
    """Back off to shorter contexts for each byte until a broadcast edge predicts it.

    Entries on the path that are not broadcast are either rare or absent, and are resolved later by the join.
    """
    values = entries.get(full_keys.values)
    miss_indices = np.flatnonzero(np.isnan(values))
    values[miss_indices] = 0
    score, lookups = full_keys.holding(values).sums(), []
    rows = np.searchsorted(full_keys.offsets, miss_indices, "right") - 1
    pending = count_keys_per_row(
        rows, full_keys.values[miss_indices], np.ones_like(miss_indices)
    )

    def accumulate_scores(
        rows: np.ndarray, keys: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Add the values of broadcast keys to the scores and return the unmatched rows, keys and counts."""
        entry_values = entries.get(keys)
        score[:] += np.bincount(rows, counts * np.nan_to_num(entry_values), len(score))
        return tuple(column[np.isnan(entry_values)] for column in (rows, keys, counts))

    for length in range(order, -1, -1):
        rows, keys, counts = pending
        lookups += [pending, accumulate_scores(rows, keys & ~_SUCCESSOR_MASK, counts)]
        if length:
            pending = accumulate_scores(rows, keys & _context_mask(length - 1), counts)
    score -= np.bincount(rows, counts, len(score)) * math.log10(ALPHABET)
    return [
        score,
        full_keys.lengths - 1,
        build_lookup_lists(*map(np.concatenate, zip(*lookups)), len(score)),
    ]
