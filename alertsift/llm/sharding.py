"""Weighted rendezvous hashing, implemented with built-in DataFrame functions only.

Each key is assigned to the shard with the highest score. A score depends only on the key, the shard id and the shard's
weight, so adding a shard only moves rows into that shard, and removing a shard only moves the rows it held.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    count,
    explode,
    lit,
    ln,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from alertsift.llm.columns import split_into_runs, named
from alertsift.session import get_shuffle_partitions
from alertsift.sources.scratch import stored

# A mapping of shard id to weight, or a count of equally weighted shards numbered from 0.
Shards = Mapping[int, float] | int


def _to_shard_weights(shards: Shards) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return weights


def assign_shard(key: str, shards: Shards) -> Column:
    """Return the shard for each row's ``key``. A shard's expected share of the keys is proportional to its weight.

    Keys are hashed as strings, so widening an id's type does not change assignments. Equal keys, including nulls, map
    to the same shard.
    """
    weights = _to_shard_weights(shards)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(named(key).cast("string"), shard), 12) + 0.5
        ) / 2.0**52
        return struct((-weight / ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
        )
    )["shard"]


def find_shard_moves(
    df: DataFrame, key: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return ``key``, ``from_shard`` and ``to_shard`` for the rows that a change of shards or weights would move."""
    assignments = df.select(
        named(key), assign_shard(key, old_shards), assign_shard(key, new_shards)
    ).toDF("key", "from_shard", "to_shard")
    return assignments.where("from_shard != to_shard").withColumnRenamed("key", key)


def write_shards(df: DataFrame, key: str, shards: Shards, path: str) -> None:
    """Write the rows to a new Parquet directory partitioned by shard. Large shards are split across multiple tasks.

    The ``shard`` partition column replaces any existing column of that name. Duplicate rows are preserved.
    """
    df.withColumn("shard", assign_shard(key, shards)).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def build_manifest(df: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Pass only the columns that the manifest needs. Slots are ordered by a hash of the whole row, so they are
    deterministic across runs. Duplicate rows each get their own slot. No task processes a whole shard: rows are
    numbered within hash ranges, then offset by the total size of the preceding ranges. Existing ``shard`` and ``slot``
    columns are replaced.
    """
    columns = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    aliases = [f"kept_{i}" for i in range(len(columns))]
    sharded = df.select(*map(named, columns), assign_shard(key, shards)).toDF(
        *aliases, "shard"
    )
    runs = split_into_runs(
        sharded.groupBy(*aliases, "shard").agg(count("*").alias("copies")), "copies"
    )
    range_bits = max(
        1,
        math.ceil(
            math.log2(
                16
                * get_shuffle_partitions(df.sparkSession)
                / len(_to_shard_weights(shards))
            )
        ),
    )
    runs = runs.withColumn("turn", xxhash64(*aliases, "_run"))
    runs = stored(runs.withColumn("range", shiftright("turn", 64 - range_bits)))

    def count_preceding(*order_by: str, partition_by: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("copies").over(window) - col("copies")

    # Small enough to broadcast: at most 32 ranges per task or two per shard, regardless of the row count.
    range_sizes = runs.groupBy("shard", "range").agg(F.sum("copies").alias("copies"))
    range_starts = range_sizes.select(
        "shard",
        "range",
        count_preceding("range", partition_by=["shard"]).alias("range_start"),
    )
    numbered = runs.withColumn(
        "run_start",
        count_preceding("turn", *aliases, "_run", partition_by=["shard", "range"]),
    )
    first_slot = col("range_start") + col("run_start")
    slots = explode(sequence(first_slot, first_slot + col("copies") - 1))
    manifest = numbered.join(broadcast(range_starts), ["shard", "range"]).select(
        *aliases, "shard", slots
    )
    return manifest.toDF(*columns, "shard", "slot")
