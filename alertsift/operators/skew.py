"""Data skew handling: keep tasks balanced when one key or file holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id
from pyspark.sql.types import DataType, NumericType, StructType

from alertsift.session import get_shuffle_partitions
from alertsift.sources.scratch import create_literal_df

# Broadcast threshold, compared against the size measured from the data.
BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32
# A key with fewer rows than this fits easily in one task, so it is never treated as skewed.
HEAVY_ROWS = 20_000
PROBE_FRACTION = 0.01


def estimate_row_bytes(schema: StructType) -> str:
    """Return a SQL expression that estimates a row's size in a hash table, in bytes."""
    return " + ".join(
        [
            f"{ROW_OVERHEAD_BYTES}L",
            *(
                _estimate_value_bytes(f"`{column.name}`", column.dataType)
                for column in schema
            ),
        ]
    )


def _estimate_value_bytes(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            _estimate_value_bytes(f"{value}.`{child.name}`", child.dataType)
            for child in kind
        )
    return (
        "8"
        if isinstance(kind, NumericType)
        else f"16 + coalesce(octet_length(string({value})), 0)"
    )


def fits_broadcast(size: int | None) -> bool:
    """Return whether a sum of ``estimate_row_bytes`` is small enough to broadcast. An empty input sums to None."""
    return (size or 0) <= BROADCAST_BYTES


def find_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys, each with its number of salt buckets in ``_ways``, or None if there are none.

    A key is skewed if it holds at least half an average partition's rows, so there are at most two per shuffle
    partition. Counts are estimated from a sample, which only affects partitioning and never changes a result.
    """
    max_skewed_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    keys = rows.select(*key)
    top_counts = (
        keys.sample(PROBE_FRACTION, seed=0)
        .groupingSets([list(key), []], *key)
        .agg(expr("count(*) AS _n"), expr("grouping_id() > 0 AS _is_total"))
        .where(f"_n >= {HEAVY_ROWS * PROBE_FRACTION}")
        .orderBy(desc("_n"))
        .take(max_skewed_keys + 1)
    )
    sample_size = max((row["_n"] for row in top_counts), default=0)
    skewed_keys = [
        (*row[: len(key)], 4 * max_skewed_keys * row["_n"] // sample_size)
        for row in top_counts
        if not row["_is_total"] and row["_n"] * max_skewed_keys >= sample_size
    ]
    return (
        create_literal_df(
            rows.sparkSession, skewed_keys, keys.selectExpr("*", "0 AS _ways").schema
        )
        if skewed_keys
        else None
    )


def salted_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join with a shuffle. If there is skew, salt the skewed and null keys to spread them across tasks."""
    skewed_keys = find_skewed_keys(rows, [key])
    if skewed_keys is None:
        return rows.join(lookup, key, "left")
    # Derive the salt from the row's content so that a retried task sends each row to the same partition.
    row_hash = (
        "xxhash64(id)"
        if "id" in rows.columns
        else f"xxhash64({', '.join(f'`{c}`' for c in rows.columns)})"
    )
    salted_rows = rows.join(broadcast(skewed_keys), key, "left").selectExpr(
        "*",
        f"if({key} IS NULL, {row_hash}, pmod({row_hash}, coalesce(_ways, 1))) AS _salt",
    )
    replicated_lookup = lookup.join(broadcast(skewed_keys), key, "left").selectExpr(
        "*", "explode(sequence(0L, coalesce(_ways, 1) - 1L)) AS _salt"
    )
    return (
        salted_rows.drop("_ways")
        .join(replicated_lookup.drop("_ways"), [key, "_salt"], "left")
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, size: int | None = None
) -> DataFrame:
    """Left-join a lookup with one row per key, using a broadcast join if it is small and a salted join otherwise.

    ``size`` is the lookup's sum of ``estimate_row_bytes``; pass it if already known to avoid recomputing it.
    """
    if size is None:
        size = lookup.selectExpr(f"sum({estimate_row_bytes(lookup.schema)})").first()[0]
    return (
        rows.join(broadcast(lookup), key, "left")
        if fits_broadcast(size)
        else salted_join(rows, lookup, key)
    )


def repartition_if_small(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before costly per-row work. Large inputs are unchanged.

    Hash partitioning by a key avoids the sort that Spark needs to make round-robin partitioning deterministic.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    active_partitions = rows.rdd.getNumPartitions()
    if cores / 2 < active_partitions <= cores:
        # Files are split by byte range, but only the splits that contain a row group produce rows.
        active_partitions = rows.select(spark_partition_id()).distinct().count()
    return (
        rows if active_partitions > cores / 2 else rows.repartition(cores, *unique_key)
    )
