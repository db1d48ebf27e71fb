"""Text scoring with count-based language models whose tables grow with the corpus.

A bounded number of each model's most frequent entries are broadcast, which resolves nearly all lookups during the scan.
The remaining lookups are joined with the rest of the table. As a result, no entry is pruned, and keys that are frequent
in the training texts never reach the join.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
)

from alertsift.llm.batches import with_arrow_columns, slice_batches
from alertsift.llm.columns import named, sanitize_text
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import GOLDEN_RATIO_64
from alertsift.operators.skew import salted_join
from alertsift.sources.scratch import stored

# Maximum number of entries broadcast per model, at 16 bytes each.
FREQUENT = 1 << 19
# A task merges partial counts in memory and flushes them once it has more than this many.
_HELD_COUNTS = 1 << 19
_COUNTED_BYTES = 1 << 20
_CACHE_BITS = 18


@dataclass(frozen=True)
class CountModel:
    """A model that scores each text with a set of sums.

    ``sums`` maps each sum's name to its SQL type. ``rare`` holds each non-broadcast ``key`` and its per-occurrence
    contribution to each sum. ``start`` is called once per task and returns a function that maps texts to their partial
    sums over the broadcast entries, followed by the unresolved lookups from ``build_lookup_lists``.
    """

    sums: dict[str, str]
    rare: DataFrame
    start: Callable[[], Callable[[pa.Array], Sequence]]


def count_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], RaggedArray]
) -> DataFrame:
    """Count the occurrences (``n``) of each ``key`` across all texts, pre-aggregating per task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, _COUNTED_BYTES):
            buffer.append(
                np.unique(extract_keys(batch["text"]).values, return_counts=True)
            )
            if sum(len(keys) for keys, _ in buffer) > 2 * _HELD_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) > _HELD_COUNTS:
                    yield from _to_record_batches(*buffer.pop())
        if buffer:
            yield from _to_record_batches(*_merge_counts(buffer))

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "key long, n long"
    )
    return partial_counts.groupBy("key").agg(F.sum("n").alias("n"))


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _to_record_batches(keys: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table({"key": keys, "n": counts}).to_batches(1 << 16)


def broadcast_top_entries(
    entries: DataFrame, max_entries: int
) -> tuple[Broadcast, DataFrame]:
    """Broadcast ``key`` and ``value`` of the top entries by ``n``, up to ``max_entries``, and also return the rest.

    The cutoff count comes from a log-scale histogram with eight buckets per doubling.
    """
    buckets = entries.groupBy(floor(8 * log2("n"))).agg(
        F.max("n").alias("most"), count("*").alias("entries")
    )
    buckets = sorted(buckets.collect(), reverse=True)
    running_totals = accumulate(bucket["entries"] for bucket in buckets)
    cutoff = next(
        (
            bucket["most"]
            for bucket, total in zip(buckets, running_totals)
            if total > max_entries
        ),
        0,
    )
    frequent = (
        entries.where(f"n > {cutoff}")
        .select("key", "value", "n")
        .toArrow()
        .sort_by("n")
    )
    columns = np.asarray(frequent["key"]), np.asarray(frequent["value"])
    return entries.sparkSession.sparkContext.broadcast(columns), entries.where(
        f"n <= {cutoff}"
    )


class FrequentEntries:
    """A per-task index of the broadcast entries. A small direct-mapped cache of the hottest keys serves most reads."""

    def __init__(self, shared: Broadcast):
        keys, values = shared.value
        self._index = pd.Index(keys)
        self._values = np.append(values, np.nan)
        slot_entries = np.full(1 << _CACHE_BITS, -1)
        np.maximum.at(slot_entries, self._slots(keys), np.arange(len(keys)))
        self._cached_keys, self._cached_values = (
            np.append(keys, 0)[slot_entries],
            self._values[slot_entries],
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NaN if the key is rare or unknown."""
        slots = self._slots(keys)
        values = self._cached_values.take(slots)
        misses = np.flatnonzero(self._cached_keys.take(slots) != keys)
        values[misses] = self._values[self._index.get_indexer(keys[misses])]
        return values

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * GOLDEN_RATIO_64
        slots >>= 64 - _CACHE_BITS
        return slots.view(np.int64)


def count_keys_per_row(
    rows: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts per (row, key) pair, ordered by row."""
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    group_starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(keys, prepend=0))
    return (
        rows[group_starts],
        keys[group_starts],
        np.add.reduceat(counts[order], group_starts),
    )


def build_lookup_lists(
    rows: np.ndarray, keys: np.ndarray, counts: np.ndarray, texts: int
) -> pa.Array:
    """Return the result of ``count_keys_per_row`` as one list of (``key``, ``n``) structs per text."""
    rows, keys, counts = count_keys_per_row(rows, keys, counts)
    offsets = np.searchsorted(rows, np.arange(texts + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([keys, counts], ["key", "n"])
    )


def score_texts(
    docs: DataFrame, *models: CountModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score every row, including duplicates, in a single pass and return the ``keep`` columns with all model sums.

    Null text is treated as empty. A sum overwrites a ``keep`` column with the same name.
    """
    sums = {name: sql_type for model in models for name, sql_type in model.sums.items()}
    keep = [name for name in keep if name.lower() not in sums]
    scorer_factories = [model.start for model in models]
    fields = []
    for i, model in enumerate(models):
        fields += [f"{name} {sql_type}" for name, sql_type in model.sums.items()]
        fields.append(f"open_{i} array<struct<key: bigint, n: bigint>>")

    def make_batch_fn() -> Callable:
        scorers = [make_scorer() for make_scorer in scorer_factories]
        return lambda texts: [column for scorer in scorers for column in scorer(texts)]

    aliases = [f"kept_{i}" for i in range(len(keep))]
    aliased_df = docs.select("text", *map(named, keep)).toDF("text", *aliases)
    partial_scores = with_arrow_columns(
        aliased_df, make_batch_fn, ", ".join(fields), aliases
    )
    # Generated row ids are nondeterministic, so materialize them before using them as a join key.
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    scored = partial_scores.select("row", *aliases, *sums)
    for i, model in enumerate(models):
        unresolved_lookups = partial_scores.select("row", inline(f"open_{i}"))
        rare_sums = salted_join(unresolved_lookups, model.rare, "key").groupBy("row")
        rare_sums = rare_sums.agg(
            *(expr(f"sum(n * {name}) AS rest_{name}") for name in model.sums)
        )
        scored = scored.join(rare_sums, "row", "left")
    totals = (f"{name} + coalesce(rest_{name}, 0)" for name in sums)
    return scored.selectExpr(*aliases, *totals).toDF(*keep, *sums)
