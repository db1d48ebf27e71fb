"""Detection of verbatim and paraphrased benchmark items in a corpus.

Items are split into pieces, which are matched independently. Corpus passages and pieces are projected into a latent
semantic space, and pairs with a high enough cosine similarity become candidates. This step ignores word order and
tolerates word substitutions. A candidate is confirmed as a leak if its longest common subsequence (LCS) with the nearby
text covers enough of the piece, or meets a lower threshold and the item's answer is also present.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, pmod, xxhash64

from alertsift.llm.batches import with_arrow_columns
from alertsift.llm.columns import filter_preserving_columns, row_key, sanitize_text
from alertsift.llm.item_index import (
    CosineSearch,
    ItemIndex,
    WordHasher,
    iter_batches,
    word_classes,
)
from alertsift.llm.latent import LatentSpace, fit_latent_space, hashes_to_terms
from alertsift.llm.ragged import RaggedArray
from alertsift.operators.skew import lookup_join
from alertsift.sources.scratch import create_literal_df, stored, work_tables

_KEY_COLUMNS = ("doc_id", "row_key")
_LEAK_SCHEMA = "item_id long, cosine double, lcs_share double, answer_found boolean, first_word long, last_word long"
_TEXT_BATCH_BYTES = 1 << 19
_ALIGNMENT_BATCH_SIZE = 128


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Settings for candidate generation and verification.

    The latent space has ``rank`` singular vectors and is fitted on corpus passages of ``passage_words`` words, using
    ``passes`` steps of subspace iteration. A passage is a candidate for a piece if their cosine similarity is at least
    ``min_cosine``. Searched passages are about as long as the piece, so the cost is O(corpus words * pieces).

    A leak contains ``lcs_share`` of a piece's words in order within a window twice the length of the piece, or
    ``lcs_share_with_answer`` of them plus the answer. If an item has no answer, its ``key_words`` rarest words are used
    instead. Items with fewer than ``short_words`` words would produce false positives under fuzzy matching, so they
    must appear verbatim, along with their answer if they have one.

    The benchmark is shipped to the tasks in blocks of about ``block_bytes``, and the corpus is scanned once per block.
    All blocks share one latent space, so the block size does not affect the results.
    """

    passage_words: int = 32
    min_cosine: float = 0.25
    rank: int = 48
    passes: int = 2
    lcs_share: float = 0.7
    lcs_share_with_answer: float = 0.5
    key_words: int = 3
    short_words: int = 5
    block_bytes: int = 1 << 23


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per document row and leaked ``benchmark`` item (``item_id``, ``text``, optional ``answer``).

    The output has ``doc_id``, ``row_key``, ``item_id``, and the best match's ``cosine``, ``lcs_share``,
    ``answer_found``, and zero-based ``first_word`` and ``last_word``. Words are lowercased runs of letters and digits,
    or single letters in scripts without spaces. Every item with at least one word is searched for. Items over 64 words
    are split into evenly sized pieces, and a match on any piece counts as a leak.

    Null text is treated as empty, duplicate items are counted once, duplicate rows get the same result, and other
    columns are ignored. An empty corpus or benchmark has no leaks. Each text is loaded whole, using about 20 bytes of
    memory per character.
    """
    return _union_leaks(
        docs.sparkSession, _search_benchmark_blocks(docs, benchmark, config)
    )


def summarize_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count ``n_items`` and best ``find_leaks`` match.

    Matches are ranked by highest ``lcs_share``, then highest ``cosine``, then lowest ``item_id``.
    """
    leak_struct = (
        "struct(lcs_share, cosine, item_id, answer_found, first_word, last_word)"
    )
    best_match_expr = f"max_by({leak_struct}, struct(lcs_share, cosine, ~item_id, {leak_struct})) AS closest"
    block_results = list(_search_benchmark_blocks(docs, benchmark, config))
    leaks = _union_leaks(docs.sparkSession, block_results)
    leak_summary = leaks.groupBy("row_key").agg(
        expr("count(DISTINCT struct(item_id)) AS n"), expr(best_match_expr)
    )
    # Each block result has the keys of every row, so reusing one avoids another scan of the texts.
    keyed_rows = block_results[0] if block_results else _with_row_keys(docs)
    joined = lookup_join(
        keyed_rows.select(*_KEY_COLUMNS), stored(leak_summary), "row_key"
    )
    return joined.selectExpr(
        "doc_id",
        "n IS NOT NULL AS contaminated",
        "coalesce(n, 0) AS n_items",
        "closest.*",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving exactly the original columns regardless of their names."""
    leaked_keys = stored(
        find_leaks(docs, benchmark, config)
        .selectExpr("row_key", "true AS leaks")
        .distinct()
    )
    return filter_preserving_columns(
        docs,
        lambda df: lookup_join(df, leaked_keys, "row_key").where("leaks IS NULL"),
        row_key(),
    )


def _with_row_keys(docs: DataFrame) -> DataFrame:
    return docs.select("text", col("doc_id").cast("long"), row_key())


def _union_leaks(spark: SparkSession, block_results: Iterable[DataFrame]) -> DataFrame:
    empty_df = create_literal_df(
        spark, [], f"doc_id long, row_key string, {_LEAK_SCHEMA}"
    )
    return reduce(
        DataFrame.union,
        (df.select(*_KEY_COLUMNS, inline("leaks")) for df in block_results),
        empty_df,
    )


def _search_benchmark_blocks(
    docs: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> Iterator[DataFrame]:
    """Yield one DataFrame per benchmark block, with every row's key columns and its ``leaks`` array."""
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    total_bytes = (
        items.selectExpr("sum(8 + octet_length(text) + octet_length(answer))").first()[
            0
        ]
        or 0
    )
    num_blocks = -(-total_bytes // config.block_bytes)
    space = _fit_corpus_space(docs, config) if num_blocks else None
    for block_index in range(num_blocks):
        yield _search(
            docs,
            items.where(pmod(xxhash64("*"), num_blocks) == block_index).toArrow(),
            space,
            config,
        )


def _fit_corpus_space(docs: DataFrame, config: LeakDetectionConfig) -> LatentSpace:
    hash_words = WordHasher()

    def pack_terms(texts: pa.Array) -> list[pa.Array]:
        words = hash_words(texts)
        return [words.holding(hashes_to_terms(words.values)).to_binary()]

    with work_tables(docs.sparkSession, "terms") as store:
        terms_df = store(
            with_arrow_columns(docs, lambda: pack_terms, "terms binary", [])
        )
        return fit_latent_space(
            terms_df, config.passage_words, config.rank, config.passes
        )


def _search(
    docs: DataFrame, items: pa.Table, space: LatentSpace, config: LeakDetectionConfig
) -> DataFrame:
    def make_batch_fn() -> Callable:
        finder = LeakFinder(items, space.with_residual(), config)
        return lambda texts: [finder.leaks(texts)]

    return stored(
        with_arrow_columns(
            _with_row_keys(docs),
            make_batch_fn,
            f"leaks array<struct<{_LEAK_SCHEMA}>>",
            _KEY_COLUMNS,
            size=_TEXT_BATCH_BYTES,
        )
    )


class LeakFinder:
    """A per-task matcher that searches texts for the items of one benchmark block."""

    def __init__(
        self, items: pa.Table, space: LatentSpace, config: LeakDetectionConfig
    ):
        self._words_of = WordHasher()
        self._space = space
        self._rules = config
        self._ids = items["item_id"].to_pylist()
        self._index = ItemIndex(self._words_of(items["text"]), space.idf)
        self._answers = self._words_of(items["answer"])
        self._search = CosineSearch(self._index.pieces, space, config.short_words)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return, for each text, the best match of every item it contains."""
        documents = self._words_of(texts)
        leaks_by_row = [{} for _ in range(len(texts))]
        matches = []
        terms = documents.holding(hashes_to_terms(documents.values))
        classes = word_classes(documents.values)
        for candidates in self._search.candidates(terms, self._rules.min_cosine):
            matches += self._matches(documents, classes, *candidates)
        for lcs_share, row, piece, begin, end in sorted(matches, reverse=True):
            item = self._index.owners[piece]
            if item not in leaks_by_row[row] and (
                leak := self._confirmed(documents[row], piece, lcs_share, begin, end)
            ):
                leaks_by_row[row][item] = {
                    "item_id": self._ids[item],
                    "lcs_share": lcs_share,
                    **leak,
                }
        return [list(leaks.values()) for leaks in leaks_by_row]

    def _matches(
        self,
        documents: RaggedArray,
        classes: np.ndarray,
        row: np.ndarray,
        piece: np.ndarray,
        start: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the LCS share, document row, piece and best window bounds of each candidate that meets the threshold.

        Each passage represents all windows centred within half a stride of its own centre, so no window is missed.
        """
        config = self._rules
        length = self._index.lengths[piece]
        stride = self._search.strides[piece]
        is_short = length < config.short_words
        window_size = np.where(is_short, length, 2 * length)
        min_share = np.where(
            is_short, 1, min(config.lcs_share, config.lcs_share_with_answer)
        )
        first_begin = (
            start + (self._search.widths[piece] - window_size) // 2 - stride // 2
        )
        low, high = (
            np.clip(pos, 0, documents.lengths[row])
            for pos in (first_begin, first_begin + stride - 1 + window_size)
        )
        upper_bounds = self._index.subsequence_bounds(
            piece, classes, documents.offsets[row] + low, high - low
        )
        for batch in iter_batches(
            np.flatnonzero(upper_bounds / length >= min_share), _ALIGNMENT_BATCH_SIZE
        ):
            begins = RaggedArray.of_ranges(first_begin[batch], stride[batch])
            candidate = batch[begins.rows()]
            begin, end = (
                np.maximum(begins.values, 0),
                begins.values + window_size[candidate],
            )
            lcs_lengths = self._index.subsequence_lengths(
                piece[candidate],
                _extract_word_spans(documents, row[candidate], begin, end),
            )
            shares, best = (
                lcs_lengths / length[candidate],
                np.lexsort((lcs_lengths, candidate))[begins.offsets[1:] - 1],
            )
            accepted = best[shares[best] >= min_share[batch]]
            yield from zip(
                *(
                    column[accepted].tolist()
                    for column in (shares, row[candidate], piece[candidate], begin, end)
                )
            )

    def _confirmed(
        self, document: np.ndarray, piece: int, lcs_share: float, begin: int, end: int
    ) -> dict | None:
        """Return a match's exact span, cosine and answer flag, or None if the answer is required but missing."""
        words = self._index.pieces[piece].tolist()
        window = document[begin:end].tolist()
        prefix_length = longest_common_subsequence(words, window)[1]
        end = begin + prefix_length
        begin = (
            end
            - longest_common_subsequence(words[::-1], window[:prefix_length][::-1])[1]
        )
        answer_found = self._has_answer(self._index.owners[piece], document, begin, end)
        if answer_found or (
            lcs_share >= self._rules.lcs_share and len(words) >= self._rules.short_words
        ):
            direction = self._space.directions(
                RaggedArray.of_lengths(document[begin:end], [end - begin])
            )[0]
            cosine = (
                (direction * self._search.directions[piece])
                .sum(dtype=np.float64)
                .round(5)
            )
            return {
                "cosine": cosine,
                "answer_found": answer_found,
                "first_word": begin,
                "last_word": end - 1,
            }
        return None

    def _has_answer(
        self, item: int, document: np.ndarray, begin: int, end: int
    ) -> bool:
        """Check whether the item's answer appears in the match or within one passage length of it."""
        answer = self._answers[item].tolist()
        margin = self._rules.passage_words + len(answer)
        context = document[max(begin - margin, 0) : end + margin].tolist()
        if answer:
            return any(
                context[i : i + len(answer)] == answer for i in range(len(context))
            )
        return set(
            self._index.rarest_words(item, self._rules.key_words).tolist()
        ) <= set(context)


def _extract_word_spans(
    documents: RaggedArray, rows: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Extract the words in each ``[begin, end)`` span of the given rows, clipped to the document bounds."""
    begins, ends = (
        np.clip(positions, 0, documents.lengths[rows]) for positions in (begins, ends)
    )
    positions = RaggedArray.of_ranges(documents.offsets[rows] + begins, ends - begins)
    return positions.holding(documents.values.take(positions.values))


def longest_common_subsequence(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the lengths of the LCS and of the shortest ``text`` prefix that achieves it (Crochemore et al., 2001)."""
    match_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << i
    unmatched = full_mask = (1 << len(pattern)) - 1
    length = end = 0
    for position, word in enumerate(text, 1):
        if matched := unmatched & match_masks.get(word, 0):
            unmatched = (unmatched + matched) | (unmatched - matched)
            if unmatched > full_mask:
                unmatched = unmatched & full_mask
                length = length + 1
                end = position
    return length, end
