"""Detect periodic runs (consecutively repeated word sequences), as produced by stuck generators and broken templates.

Adjacent entries of a text's suffix array form the edges of a path, weighted by their longest common prefix (LCP). As in
Kruskal's algorithm, edges are processed by descending weight to union sets of suffixes, each keeping its positions
sorted. Two positions that become adjacent in a union have exactly that edge's LCP. If their distance is at most the
LCP, the text repeats between them and the distance is its smallest period: a shorter period would already have put a
third position between them. Every run is seeded this way once at its first word.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import chain
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.llm.batches import with_arrow_columns
from alertsift.llm.columns import filter_preserving_columns
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.suffixes import lcp_array, suffix_array

MIN_WORDS = 12
_RUN_FIELDS = ("start", "length", "period")
_BLOCK_POSITIONS = 1024


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (the text with each run reduced to one period) to each document.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a smallest
    ``period`` and a ``length`` of at least two periods and ``min_words`` words, and cannot be extended in either
    direction. Runs may overlap and are sorted by start, then period. ``collapsed`` drops every word that falls after
    the first period of a run and joins the rest with single spaces.

    A null or empty text has no words or runs and collapses to ''. Rows are processed independently without a shuffle,
    so duplicates are preserved and empty input gives empty output. Input columns in ``keep`` are retained (all by
    default), and new columns replace existing ones of the same name. Each text is processed whole regardless of
    length, using about 100 bytes per word, or 400 per word in repeated passages.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")
    runs_type = f"array<struct<{', '.join(f'{name} long' for name in _RUN_FIELDS)}>>"
    added_schema = f"n_words long, runs {runs_type}, collapsed string"
    return with_arrow_columns(
        docs, lambda: lambda texts: describe_runs(texts, min_words), added_schema, keep
    )


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Collapse the runs in ``text``, preserving all rows and columns. Nulls and texts without runs are unchanged."""
    collapsed_text = expr("if(size(runs) > 0, collapsed, text)")
    return filter_preserving_columns(
        docs, lambda df: find_runs(df, min_words).withColumn("text", collapsed_text)
    )


def describe_runs(
    texts: pa.Array, min_words: int
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Compute the three output columns of ``find_runs`` for a batch of non-null texts."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    raw_word_ids = RaggedArray.of_lengths(
        np.asarray(words.indices), np.asarray(split.value_lengths())
    )
    word_ids = raw_word_ids.where(
        raw_word_ids.values != words.dictionary.index("").as_py()
    )

    # Give each text its own alphabet and end sentinel so that one suffix array covers the whole batch.
    terminated = RaggedArray.of_lengths(
        np.insert(word_ids.values + 1, word_ids.offsets[1:], 0), word_ids.lengths + 1
    )
    starts, lengths, periods = find_maximal_runs(
        terminated.rows() << 32 | terminated.values, min_words
    ).T
    starts_by_text = RaggedArray(starts, np.searchsorted(starts, terminated.offsets))
    rows = starts_by_text.rows()
    runs = pa.StructArray.from_arrays(
        [starts - terminated.offsets[rows], lengths, periods], _RUN_FIELDS
    )

    span_starts, span_ends = (
        np.bincount(starts - rows + offset, minlength=len(word_ids.values) + 1)
        for offset in (periods, lengths)
    )
    retained = word_ids.where(np.cumsum(span_starts - span_ends)[:-1] == 0)
    collapsed = pc.binary_join(
        retained.holding(words.dictionary.take(retained.values)).to_list(),
        pa.scalar(" ", texts.type),
    )
    return word_ids.lengths, starts_by_text.holding(runs).to_list(), collapsed


def find_maximal_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return (start, length, period) for each run, sorted by start, then period. The last symbol must be unique."""
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    # The suffixes at a run's first two periods share at least half of the run, so edges with a lower LCP can't seed one.
    is_edge = np.append(2 * lcp >= min_length, False)
    on_path = is_edge[:-1] | is_edge[1:]
    seeds = _find_seed_repeats(order[on_path].tolist(), (lcp * is_edge[:-1])[on_path])
    starts, lengths, periods = candidates = (
        np.fromiter(chain.from_iterable(seeds), np.int64).reshape(-1, 3).T
    )
    runs = candidates.T[
        (lengths >= min_length) & (symbols[starts - 1] != symbols[starts + periods - 1])
    ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_seed_repeats(
    positions: list[int], weights: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, period) for each repeat found by union-find. ``weights[i]`` is the edge from i - 1 to i."""
    parents = list(range(len(positions)))
    sets_by_root = {}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    edges = np.argsort(-weights, kind="stable")[: np.count_nonzero(weights)]
    for edge, lcp in zip(edges.tolist(), weights[edges].tolist()):
        root = find_root(edge - 1)
        other_root = find_root(edge)
        larger = sets_by_root.pop(root, None)
        smaller = sets_by_root.pop(other_root, None)
        if smaller is not None and (larger is None or larger.size < smaller.size):
            root, other_root, larger, smaller = other_root, root, smaller, larger
        parents[other_root] = root
        sets_by_root[root] = larger = larger or SortedPositionSet(positions[root])
        for first, second in larger.absorb(
            smaller.listed() if smaller else [positions[other_root]]
        ):
            if second - first <= lcp:
                yield first, second - first + lcp, second - first


class SortedPositionSet:
    """A set of positions stored in sorted blocks of bounded size, so inserts stay cheap with millions of entries."""

    __slots__ = ("blocks", "limits", "size")

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.limits = []
        self.size = 1

    def listed(self) -> list[int]:
        return list(chain.from_iterable(self.blocks))

    def absorb(self, new_positions: list[int]) -> list[tuple[float, float]]:
        """Insert positions given in ascending order and return the adjacent pairs of one existing and one new position.

        A new minimum is paired with ``-inf`` and a new maximum with ``inf``.
        """
        pairs, last_inserted = [], None
        for position in new_positions:
            predecessor, successor = self._insert(position)
            if predecessor == last_inserted:
                pairs[-1] = (position, successor)
            else:
                pairs += (predecessor, position), (position, successor)
            last_inserted = position
        self.size += len(new_positions)
        return pairs

    def _insert(self, position: int) -> tuple[float, float]:
        """Insert a position and return its two neighbours. ``limits`` holds the maximum of every block but the last."""
        block_index = bisect_left(self.limits, position)
        block = self.blocks[block_index]
        offset = bisect_left(block, position)
        predecessor = (
            block[offset - 1]
            if offset
            else self.limits[block_index - 1] if block_index else -inf
        )
        successor = block[offset] if offset < len(block) else inf
        block.insert(offset, position)
        if len(block) > _BLOCK_POSITIONS:
            half = len(block) // 2
            self.blocks[block_index : block_index + 1] = block[:half], block[half:]
            insort(self.limits, block[half - 1])
        return predecessor, successor
