"""Compute each document's shingle set, keeping only shingles shared with other documents, ordered rarest first.

Shingle frequencies must be counted over the whole corpus. Shingles are shuffled as packed binary payloads rather than
one row each: from a block of documents to the hash bucket that counts them, then back again unless they are unique.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode

from alertsift.llm.batches import (
    with_arrow_columns,
    arrow_schema,
    with_memory_release,
    with_group_memory_release,
    slice_batches,
)
from alertsift.llm.columns import row_key, sanitize_text
from alertsift.llm.ragged import RaggedArray, to_single_chunk
from alertsift.llm.texts import mix64, ngrams, word_hashes
from alertsift.session import get_shuffle_partitions

# Bytes of text per block and shingles per bucket. These bound task memory regardless of corpus size.
BLOCK_BYTES = 1 << 22
BUCKET_SHINGLES = 1 << 20
# Shingle counts are log-quantised to one byte (the ``commonness`` column), with this many steps per doubling.
STEPS_PER_DOUBLING = 4

# Hot shingles, detected by sampling, would skew their buckets. They stay with their block and use an estimated count.
_PROBE_FRACTION = 0.01
_FLOOD_FROM = 2_000
_MOST_FLOODS = 1 << 18

# Shuffle payload schema. One payload per block holds ``docs`` and the hot shingles. ``owners`` indexes into ``docs``.
_PARCEL = (
    "block long, bucket int, shingles binary, owners binary, commonness binary, "
    "docs array<struct<doc_id long, row_key string, fingerprint binary, size long>>"
)
_SETS = "doc_id long, row_key string, fingerprint binary, size long, shared binary, anchor long"


def shingle_sets(texts: pa.Array, words: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's n-grams of ``words`` words.

    A shorter text yields a single shingle, and an empty text yields none.
    """
    hashes = word_hashes(texts)
    pad_lengths = np.where(hashes.lengths > 0, np.maximum(words - hashes.lengths, 0), 0)
    padded = np.insert(hashes.values, np.repeat(hashes.offsets[1:], pad_lengths), 0)
    shingles = ngrams(
        RaggedArray.of_lengths(padded, hashes.lengths + pad_lengths), words
    )
    return shingles.holding(mix64(shingles.values).view(np.int64)).distinct()


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to reach the similarity threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def find_shared_shingles(docs: DataFrame, words: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id`` and ``row_key``, with the 128-bit ``fingerprint`` and ``size`` of its shingle set.

    If a set shares enough shingles that it could reach the threshold with another, at least one row with that set also
    has ``shared`` and ``anchor``. ``shared`` holds the packed shared shingles, rarest first in a global order.
    ``anchor`` is a rare shingle that most of the set's near-duplicates also select.
    """
    total_shingles, hot_shingles = _estimate_shingle_stats(docs, words)
    shuffle_partitions = get_shuffle_partitions(docs.sparkSession)
    buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        total_shingles // BUCKET_SHINGLES,
    )
    payload_schema = arrow_schema(_PARCEL)

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            slice_batches(batches, BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            for columns in _build_shuffle_blocks(batch, words, buckets, hot_shingles):
                yield pa.record_batch(
                    {"block": np.full(len(columns["bucket"]), block_id), **columns},
                    payload_schema,
                )

    # Sort within partitions so that a retried task builds the same blocks regardless of input row order.
    sorted_docs = docs.select(
        sanitize_text(), col("doc_id").cast("long"), row_key()
    ).sortWithinPartitions("row_key")
    shuffled = sorted_docs.mapInArrow(
        with_memory_release(build_payloads), _PARCEL
    ).repartitionById(min(buckets, 4 * shuffle_partitions), "bucket")
    counted = shuffled.groupBy("bucket").applyInArrow(
        with_group_memory_release(_count_bucket_shingles), _PARCEL
    )
    return counted.groupBy("block").applyInArrow(
        with_group_memory_release(
            lambda payloads: _reassemble_sets(payloads, threshold)
        ),
        _SETS,
    )


def _quantise_frequency(counts: np.ndarray) -> np.ndarray:
    return np.ceil(STEPS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)


def _estimate_shingle_stats(docs: DataFrame, words: int) -> tuple[int, pd.Series]:
    """Estimate the total shingle count and the quantised frequencies of hot shingles. Neither affects correctness."""
    sample = docs.select("text").sample(_PROBE_FRACTION, seed=0)
    sets = with_arrow_columns(
        sample,
        lambda: lambda texts: [shingle_sets(texts, words).to_list()],
        "shingles array<long>",
        [],
    )
    counts = sets.select(explode("shingles").alias("shingle")).rollup("shingle").count()
    frequent = counts.where(col("count") >= _FLOOD_FROM * _PROBE_FRACTION)
    top_counts = (
        frequent.orderBy(desc("count"), "shingle").limit(_MOST_FLOODS).toArrow()
    )
    sample_total = np.asarray(top_counts["count"]).max(initial=0)
    hot_shingles = top_counts.drop_null()
    frequencies = _quantise_frequency(
        np.asarray(hot_shingles["count"]) / _PROBE_FRACTION
    )
    return int(sample_total / _PROBE_FRACTION), pd.Series(
        frequencies, np.asarray(hot_shingles["shingle"])
    )


def _build_shuffle_blocks(
    block: pa.RecordBatch, words: int, buckets: int, hot_shingles: pd.Series
) -> Iterator[dict]:
    """Yield the columns of a block's shuffle payloads. Identical shingle sets are deduplicated, keeping the first."""
    sets = [
        row
        for batch in slice_batches([block])
        for row in shingle_sets(batch["text"], words)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    fingerprints = [
        hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
    ]
    unique_rows = np.flatnonzero(~pd.Index(fingerprints).duplicated())
    shingles = np.concatenate([sets[row] for row in unique_rows])
    doc_indices = np.repeat(unique_rows.astype(np.int32), sizes[unique_rows])

    hot_indices = hot_shingles.index.get_indexer(shingles)
    is_hot = hot_indices >= 0
    doc_columns = {
        "doc_id": block["doc_id"],
        "row_key": block["row_key"],
        "fingerprint": fingerprints,
        "size": sizes,
    }
    yield {
        "bucket": [
            int.from_bytes(hashlib.blake2b(b"".join(fingerprints)).digest()) % buckets
        ],
        "shingles": [shingles[is_hot].tobytes()],
        "owners": [doc_indices[is_hot].tobytes()],
        "commonness": [hot_shingles.to_numpy()[hot_indices[is_hot]].tobytes()],
        "docs": pa.ListArray.from_arrays(
            [0, len(block)], pa.record_batch(doc_columns).to_struct_array()
        ),
    }

    cold_indices = np.flatnonzero(~is_hot)
    sort_keys = np.sort((shingles[cold_indices] % buckets) << 32 | cold_indices)
    order, (bucket_ids, lengths) = sort_keys & 0xFFFFFFFF, np.unique(
        sort_keys >> 32, return_counts=True
    )
    yield {
        "bucket": bucket_ids,
        "shingles": RaggedArray.of_lengths(shingles[order], lengths).to_binary(),
        "owners": RaggedArray.of_lengths(doc_indices[order], lengths).to_binary(),
        "commonness": pa.nulls(len(bucket_ids)),
        "docs": pa.nulls(len(bucket_ids)),
    }


def _count_bucket_shingles(arrived: pa.Table) -> pa.Table:
    """Add quantised frequencies to the shingles in a bucket's payloads, and drop shingles that occur only once."""
    payloads = arrived.filter(arrived["docs"].is_null())
    shingles = RaggedArray.from_binary(payloads["shingles"], np.int64)
    codes, _ = pd.factorize(shingles.values)
    counts = np.bincount(codes)[codes]
    is_shared = counts > 1
    shared = shingles.where(is_shared)
    updated_columns = {
        "shingles": shared.values,
        "owners": RaggedArray.from_binary(payloads["owners"], np.int32).values[
            is_shared
        ],
        "commonness": _quantise_frequency(counts[is_shared]),
    }
    for name, values in updated_columns.items():
        payloads = payloads.set_column(
            payloads.column_names.index(name), name, shared.holding(values).to_binary()
        )
    return pa.concat_tables(
        [
            payloads.filter(shared.lengths > 0),
            arrived.filter(arrived["docs"].is_valid()),
        ]
    )


def _reassemble_sets(payloads: pa.Table, threshold: Fraction) -> pa.Table:
    docs = pa.Table.from_struct_array(to_single_chunk(payloads["docs"]).flatten())
    shingles, doc_indices, frequencies = (
        RaggedArray.from_binary(payloads[name], dtype).values
        for name, dtype in (
            ("shingles", np.int64),
            ("owners", np.int32),
            ("commonness", np.uint8),
        )
    )
    required_overlap = np.maximum(min_overlap(np.asarray(docs["size"]), threshold), 1)
    is_candidate = np.bincount(doc_indices, minlength=len(docs)) >= required_overlap
    order = np.flatnonzero(is_candidate[doc_indices])
    order = order[np.lexsort((shingles[order], frequencies[order], doc_indices[order]))]
    shared = RaggedArray.of_rows(shingles[order], doc_indices[order], len(docs))

    # The anchor is the rarest shingle that is at least half as frequent as the last shingle in the set's prefix.
    sort_keys = doc_indices[order].astype(np.int64) << 16 | frequencies[order]
    prefix_ends = (shared.offsets[1:] - required_overlap)[is_candidate]
    anchors = np.zeros(len(docs), np.int64)
    anchors[is_candidate] = shared.values[
        np.searchsorted(sort_keys, sort_keys[prefix_ends] - STEPS_PER_DOUBLING)
    ]
    candidate_indices = pa.array(np.arange(len(docs)), mask=~is_candidate)
    docs = docs.append_column("shared", shared.to_binary().take(candidate_indices))
    return docs.append_column("anchor", pa.array(anchors).take(candidate_indices))
