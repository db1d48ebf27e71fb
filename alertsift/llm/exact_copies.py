"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are spilled to shared storage and partitioned into buckets by a hash of their content. A bucket that fits in
memory is deduplicated with an open-addressing hash table that compares full contents, so hash collisions cannot cause
false matches. Buckets that overflow are repartitioned recursively with a different hash seed until all of them fit.

Rehashing cannot split a hot key (one heavily duplicated text), so before each spill every task pre-aggregates its own
records in bucket-sized chunks. A merged record represents its *members*, and only that record is passed to the next
level. A hot key therefore shrinks at each level, in parallel across tasks, and its result is propagated back through
joins on unique record ids.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from alertsift.functions.text import ASCII_WHITESPACE
from alertsift.llm.batches import slice_batches
from alertsift.llm.columns import named, sanitize_text
from alertsift.llm.ragged import RaggedArray, to_single_chunk
from alertsift.operators.skew import lookup_join, estimate_row_bytes
from alertsift.session import get_shuffle_partitions
from alertsift.sources.scratch import stored, work_tables

Spill = Callable[[DataFrame], DataFrame]

BUCKET_BYTES = 32 << 20
# Per-record overhead, excluding content and members.
_RECORD_BYTES = 64
# A chunk or bucket always fits this many of its largest record; otherwise duplicates of a huge text could never merge.
_MIN_RECORDS = 4
_BUCKETS_PER_TASK = 8
_ADDED_COLUMNS = ("content", "keep_id", "group_size", "kept")


def remove_whitespace(name: str = "text") -> Column:
    """Remove all ASCII whitespace from a text column, so duplicates match regardless of wrapping or indentation."""
    text = sanitize_text(name)
    for char in ASCII_WHITESPACE:
        text = replace(text, lit(char))
    return text


def mark_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    keep_columns: Sequence[str] | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    spill: Spill = stored,
) -> DataFrame:
    """Group rows by exact content and add the ``content``, ``keep_id``, ``group_size`` and ``kept`` columns.

    ``content`` is the deduplication key and defaults to the text; null is treated as empty. Each group keeps the row
    with the most code points in its ``text``, breaking ties by smallest ``doc_id``, nulls last. Identical rows all
    count towards ``group_size``, and exactly one row per group is ``kept``. ``keep_columns`` selects the input columns
    to retain (default: all); an added column replaces an input column of the same name. Empty input gives empty output.

    A task holds one bucket in memory at a time: ``bucket_bytes``, or four times its longest content if that is larger.
    The result reads the tables written by ``spill``, so pass ``work_tables`` only if the result is materialized before
    those tables are deleted.
    """
    names = [
        name
        for name in (docs.columns if keep_columns is None else keep_columns)
        if name.lower() not in _ADDED_COLUMNS
    ]
    return _with_duplicate_columns(docs, content, names, bucket_bytes, spill).toDF(
        *names, *_ADDED_COLUMNS
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``mark_duplicates`` keeps, with exactly the input columns, whatever their names."""
    with work_tables(docs.sparkSession, "copies") as spill:
        marked = _with_duplicate_columns(
            docs, content, docs.columns, bucket_bytes, spill
        )
        return stored(marked.where("kept").drop(*_ADDED_COLUMNS)).toDF(*docs.columns)


def _with_duplicate_columns(
    docs: DataFrame,
    content: Column | None,
    names: list[str],
    bucket_bytes: int,
    spill: Spill,
) -> DataFrame:
    """Return the ``names`` columns under positional aliases, followed by ``_ADDED_COLUMNS``."""
    if bucket_bytes < 1:
        raise ValueError("a bucket needs room for at least one byte")
    aliases = [f"column_{i}" for i in range(len(names))]
    dedup_key = (
        sanitize_text()
        if content is None
        else coalesce(content.cast("string"), lit(""))
    )
    rows = docs.select(
        *(named(name).alias(alias) for name, alias in zip(names, aliases)),
        dedup_key.cast("binary").alias("content"),
        (-length(sanitize_text())).alias("shortness"),
        col("doc_id").cast("long"),
        monotonically_increasing_id().alias("serial"),
    )
    records = _to_group_records(
        rows, "struct(shortness, doc_id, serial)", "1L", [*aliases, "serial"]
    )
    return _resolve_groups(records, 0, bucket_bytes, spill).selectExpr(
        *aliases,
        "string(content) AS content",
        "best.doc_id AS keep_id",
        "copies AS group_size",
        "serial = best.serial AS kept",
    )


def _to_group_records(
    rows: DataFrame, sort_key_expr: str, count_expr: str, member_columns: list[str]
) -> DataFrame:
    """Convert each row to a single-member record with its sort key (``best``) and duplicate count (``copies``)."""
    return rows.selectExpr(
        "content",
        f"{sort_key_expr} AS best",
        f"{count_expr} AS copies",
        f"array(struct({', '.join(member_columns)})) AS members",
        f"{estimate_row_bytes(rows.select(member_columns).schema)} AS member_bytes",
    )


def _resolve_groups(
    records: DataFrame, level: int, bucket_bytes: int, spill: Spill
) -> DataFrame:
    """Return one row per record member, with its ``content`` and the ``best`` and ``copies`` of its duplicate group."""
    hashed = records.withColumn("hash", xxhash64(lit(level), "content"))
    schema = hashed.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def merge_table(table: pa.Table) -> pa.Table:
        return merge_duplicate_records(table).cast(arrow_schema)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_records(batches, bucket_bytes // 2 + 1):
            yield from merge_table(table).to_batches()

    merged = hashed.mapInArrow(pre_aggregate, schema)
    size_expr = f"{_RECORD_BYTES} + octet_length(content) + member_bytes AS bytes"
    spilled = spill(
        merged.selectExpr("*", size_expr, "monotonically_increasing_id() AS record")
    )

    # Target an average load factor of 0.5, so random variation alone does not overflow a bucket.
    num_buckets = (
        2 + 2 * (spilled.selectExpr("sum(bytes)").first()[0] or 0) // bucket_bytes
    )
    bucketed = spilled.withColumn("bucket", expr(f"int(pmod(hash, {num_buckets}))"))
    load_factor = expr(
        f"sum(bytes) / greatest({bucket_bytes}, {_MIN_RECORDS} * max(bytes)) AS load"
    )
    overflow_buckets = spill(
        bucketed.groupBy("bucket").agg(load_factor).where("load > 1")
    )
    overflow_partitions = overflow_buckets.selectExpr("sum(ceil(load))").first()[0]
    with_load = (
        lookup_join(bucketed, overflow_buckets, "bucket")
        if overflow_partitions
        else bucketed.withColumn("load", lit(None))
    )

    num_tasks = min(
        num_buckets,
        max(
            get_shuffle_partitions(records.sparkSession),
            num_buckets // _BUCKETS_PER_TASK,
        ),
    )
    within_limit = (
        with_load.where("load IS NULL")
        .select(*schema.names, "bucket")
        .repartitionById(num_tasks, "bucket")
    )
    groups = (
        within_limit.groupBy("bucket")
        .applyInArrow(merge_table, schema)
        .select("content", "best", "copies", "members")
    )
    if overflow_partitions:
        overflow_records = with_load.where("load IS NOT NULL")
        salted = overflow_records.repartition(
            overflow_partitions, "bucket", expr("pmod(xxhash64(record), ceil(load))")
        )
        resolved = _resolve_groups(
            _to_group_records(salted, "best", "copies", ["record"]),
            level + 1,
            bucket_bytes,
            spill,
        )
        groups = groups.union(
            resolved.join(
                overflow_records.select("record", "members"), "record"
            ).select(groups.columns)
        )
    return groups.select("content", "best", "copies", inline("members"))


def _chunk_records(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    """Yield tables of about ``chunk_bytes`` bytes. All but the last have at least ``_MIN_RECORDS`` records."""
    buffered = []
    for batch in slice_batches(batches, chunk_bytes):
        buffered.append(batch)
        if (
            sum(part.nbytes for part in buffered) >= chunk_bytes
            and sum(map(len, buffered)) >= _MIN_RECORDS
        ):
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def merge_duplicate_records(records: pa.Table) -> pa.Table:
    """Merge records with equal content, taking the minimum ``best``, the sum of ``copies`` and all ``members``."""
    contents = to_single_chunk(records["content"])
    sort_keys = to_single_chunk(records["best"])
    group_ids = find_representatives(
        contents, np.asarray(records["hash"]).view(np.uint64)
    )
    key_order = np.asarray(
        pc.sort_indices(
            sort_keys, [(field.name, "ascending") for field in sort_keys.type]
        )
    )
    order = key_order[np.argsort(group_ids[key_order], kind="stable")]
    groups = RaggedArray(
        order, np.flatnonzero(np.diff(group_ids[order], prepend=-1, append=-1))
    )
    best_indices = order[groups.offsets[:-1]]
    members = to_single_chunk(records["members"].take(order))
    return pa.table(
        {
            "content": contents.take(best_indices),
            "best": sort_keys.take(best_indices),
            "copies": groups.holding(np.asarray(records["copies"])[order]).sums(),
            "members": pa.ListArray.from_arrays(
                members.offsets.take(groups.offsets), members.values
            ),
            "member_bytes": groups.holding(
                np.asarray(records["member_bytes"])[order]
            ).sums(),
            "hash": records["hash"].take(best_indices),
        }
    )


def find_representatives(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Map each content to the index of the equal content that occupies its slot in a linear-probing hash table.

    Probing is vectorized across all contents. Contents with equal hashes are then compared byte by byte.
    """
    bits = (2 * len(hashes)).bit_length()
    slots = np.full(1 << bits, -1)
    representatives = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    slot_indices = (hashes >> (64 - bits)).astype(np.int64)
    while len(pending):
        is_free = slots[slot_indices] < 0
        slots[slot_indices[is_free]] = pending[is_free]
        occupants = slots[slot_indices]
        is_resolved = occupants == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[occupants] == hashes[pending])
        )
        is_resolved[hash_matches] = pc.equal(
            contents.take(occupants[hash_matches]), contents.take(pending[hash_matches])
        )
        representatives[pending[is_resolved]] = occupants[is_resolved]
        pending = pending[~is_resolved]
        slot_indices = (slot_indices[~is_resolved] + 1) % len(slots)
    return representatives
