"""Incremental token counts that are updated after edits without re-encoding the whole document.

A text is split into leaves of a few hundred bytes, at pre-token boundaries that depend only on the two adjacent
characters. Two segment trees sum the leaves' character and token counts. An edit locates the affected leaves in the
character tree; only those are re-encoded, and their ancestors are updated. The root always holds the exact count.
"""

from collections.abc import Callable, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from alertsift.llm.batches import with_arrow_columns
from alertsift.llm.bpe import BATCH_BYTES, Encoder, Vocabulary
from alertsift.llm.columns import sanitize_text
from alertsift.llm.pretokens import is_stable_boundary
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import is_char_start

LEAF_BYTES = 128
EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, replacement: string>>"
_TREE_SCHEMA = "char_sums array<int>, token_sums array<int>, n_tokens long"


class SegmentTrees:
    """Character and token sums in heap order: node 1 is the root, and the second half of each list holds the leaves."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @staticmethod
    def sums_over(leaves: list[int]) -> list[int]:
        n_leaves = 1 << max(len(leaves) - 1, 0).bit_length()
        sums = [0] * n_leaves + leaves + [0] * (n_leaves - len(leaves))
        for node in range(n_leaves - 1, 0, -1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
        return sums

    def leaf_at(self, position: int) -> int:
        """Return the index of the leaf that contains the character at ``position``."""
        node, n_leaves = 1, len(self.chars) // 2
        while node < n_leaves:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node - n_leaves

    def span(self, leaf: int) -> slice:
        """Return the character range that a leaf covers."""
        node = leaf + len(self.chars) // 2
        start, length = 0, self.chars[node]
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return slice(start, start + length)

    def assign(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + len(self.chars) // 2
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def invalidate(self, start: int, end: int, new_length: int) -> int:
        """Merge a replaced span and the character on each side into one leaf, reset its token count and return its index."""
        first = self.leaf_at(max(start - 1, 0))
        last = self.leaf_at(max(min(end, self.chars[1] - 1), 0))
        n_leaves = len(self.chars) // 2
        length = (
            sum(self.chars[n_leaves + first : n_leaves + last + 1])
            - (end - start)
            + new_length
        )
        for leaf in range(first + 1, last + 1):
            self.assign(leaf, 0, 0)
        self.assign(first, length, 0)
        return first

    def refill(self, leaf: int, chars: list[int], tokens: list[int]) -> None:
        """Replace a leaf with its recounted chunks, up to two per free leaf, rebuilding the trees if they don't fit.

        Earlier leaves keep their indices.
        """
        n_leaves = len(self.chars) // 2
        first = n_leaves + leaf
        end = next(
            (node for node in range(first + 1, 2 * n_leaves) if self.chars[node]),
            2 * n_leaves,
        )
        chunks_per_leaf = -(-len(chars) // (end - first))
        if chunks_per_leaf > 2:
            self.chars = self.sums_over(
                self.chars[n_leaves:first]
                + chars
                + list(filter(None, self.chars[end:]))
            )
            self.tokens = self.sums_over(
                self.tokens[n_leaves:first]
                + tokens
                + list(filter(None, self.tokens[end:]))
            )
        elif chars:
            for index, counts in enumerate(
                zip(batched(chars, chunks_per_leaf), batched(tokens, chunks_per_leaf)),
                leaf,
            ):
                self.assign(index, *map(sum, counts))


def count_leaf_tokens(
    encoder: Encoder, texts: pa.Array, leaf_bytes: int
) -> list[tuple[list[int], list[int]]]:
    """Split each text into leaves and return their character and token counts."""
    data = RaggedArray.from_binary(texts)
    kinds = encoder.kinds(data.values)
    bounds, token_ids = encoder.fragments(data, kinds)
    inner_bounds = bounds[1:-1]
    byte_pairs = (
        data.values[inner_bounds - 1].astype(np.int64) << 8 | data.values[inner_bounds]
    )
    stable_bounds = inner_bounds[
        is_stable_boundary(kinds[inner_bounds - 1], kinds[inner_bounds])
        & ~encoder.inside_added[byte_pairs]
    ]

    split_indices = RaggedArray.of_ranges(1, data.lengths // leaf_bytes)
    target_offsets = (
        data.offsets[split_indices.rows()] + leaf_bytes * split_indices.values
    )
    next_bounds = np.append(stable_bounds, len(data.values))[
        np.searchsorted(stable_bounds, target_offsets)
    ]
    leaf_bounds = np.union1d(
        data.offsets, np.minimum(next_bounds, data.offsets[split_indices.rows() + 1])
    )

    chars = RaggedArray(
        RaggedArray(is_char_start(data.values), leaf_bounds).sums(),
        np.searchsorted(leaf_bounds, data.offsets),
    )
    tokens = chars.holding(
        np.diff(token_ids.offsets[np.searchsorted(bounds, leaf_bounds)])
    )
    return [
        (char_counts.tolist(), token_counts.tolist())
        for char_counts, token_counts in zip(chars, tokens)
    ]


def _tree_columns(trees: list[SegmentTrees]) -> list[list]:
    return [
        [tree.chars for tree in trees],
        [tree.tokens for tree in trees],
        [tree.tokens[1] for tree in trees],
    ]


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Add each text's total ``n_tokens`` and its segment trees, ``char_sums`` and ``token_sums``.

    Null text is treated as empty. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Existing columns with the same names are overwritten. Each text is loaded whole regardless of its
    length, using about 40 bytes of memory per character.
    """

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)

        def build_trees(texts: pa.Array) -> list[list]:
            leaf_counts = count_leaf_tokens(encoder, texts, leaf_bytes)
            return _tree_columns(
                [
                    SegmentTrees(*map(SegmentTrees.sums_over, counts))
                    for counts in leaf_counts
                ]
            )

        return build_trees

    return with_arrow_columns(docs, make_batch_fn, _TREE_SCHEMA, keep, size=BATCH_BYTES)


def apply_edits(
    counted_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Apply each row's ``edits`` to the output of ``count_tokens`` or ``apply_edits`` and update its token counts.

    Overwrites ``text``, the trees and ``n_tokens``, and reports the number of re-encoded characters in ``reencoded_chars``.
    Edits apply in order: each replaces ``length`` characters from the 0-based ``start`` in the text as edited so far.
    Spans are clipped to the text. A null length is treated as 0 and a null replacement as empty; a null list, edit or
    start is a no-op. A row whose trees are null or don't match its text length is recounted from scratch.
    """

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)

        def edit_and_recount(*columns: pa.Array) -> list[list]:
            texts, trees, stale_by_row = zip(
                *map(_apply_text_edits, *(column.to_pylist() for column in columns))
            )
            stale_leaves = [
                (row, leaf)
                for row, leaves in enumerate(stale_by_row)
                for leaf in sorted(leaves, reverse=True)
            ]
            stale_texts = [
                texts[row][trees[row].span(leaf)] for row, leaf in stale_leaves
            ]
            leaf_counts = count_leaf_tokens(
                encoder, pa.array(stale_texts, pa.string()), leaf_bytes
            )
            reencoded_chars = [0] * len(texts)
            for (row, leaf), (chars, tokens) in zip(stale_leaves, leaf_counts):
                trees[row].refill(leaf, chars, tokens)
                reencoded_chars[row] += sum(chars)
            return [texts, *_tree_columns(trees), reencoded_chars]

        return edit_and_recount

    edits = expr(
        "transform(edits, edit -> struct(edit.start, edit.length, make_valid_utf8(edit.replacement)))"
    )
    inputs = [
        sanitize_text(),
        col("char_sums"),
        col("token_sums"),
        edits.cast(EDITS_SCHEMA),
    ]
    return with_arrow_columns(
        counted_df,
        make_batch_fn,
        f"text string, {_TREE_SCHEMA}, reencoded_chars long",
        keep,
        inputs,
        BATCH_BYTES,
    )


def _apply_text_edits(
    text: str, chars: list | None, tokens: list | None, edits: list | None
) -> tuple[str, SegmentTrees, set[int]]:
    """Return the edited text, its trees and the stale leaves whose tokens need recounting."""
    has_valid_trees = chars and tokens and chars[1] == len(text)
    trees, stale_leaves = (
        (SegmentTrees(chars, tokens), set())
        if has_valid_trees
        else (SegmentTrees([0, len(text)], [0, 0]), {0})
    )
    for edit in edits or ():
        if edit["start"] is not None:
            start = min(max(edit["start"], 0), len(text))
            end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
            replacement = edit["replacement"] or ""
            text = text[:start] + replacement + text[end:]
            stale_leaves.add(trees.invalidate(start, end, len(replacement)))
    return text, trees, stale_leaves
