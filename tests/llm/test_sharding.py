"""Test the properties of rendezvous hashing and contiguous slot assignment."""

import math
import zlib

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException

from alertsift.llm import columns, plans
from alertsift.llm.sharding import (
    build_manifest,
    find_shard_moves,
    assign_shard,
    write_shards,
)
from tests.support import assert_rows_equal


def assert_contiguous_slots(manifest_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in manifest_pdf.groupby("shard").slot
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(60_000)
        .groupBy(assign_shard("id", {3: 1, 7: 2.0, 11: 3}))
        .count()
        .collect()
    )
    assert counts == pytest.approx({3: 10_000, 7: 20_000, 11: 30_000}, rel=0.03)


@pytest.mark.parametrize(
    "after, column, shard, share",
    [
        (5, "to_shard", 4, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, "from_shard", 1, 1 / 4),
        ({0: 1, 1: 1, 2: 3, 3: 1}, "to_shard", 2, 1 / 4),
    ],
)
def test_resharding_minimizes_moved_keys(spark, after, column, shard, share):
    move_counts = dict(
        find_shard_moves(spark.range(40_000), "id", 4, after)
        .groupBy(column)
        .count()
        .collect()
    )
    assert move_counts == pytest.approx({shard: 40_000 * share}, rel=0.04)


def test_shard_assignment_is_independent_of_key_type(spark):
    keys_df = spark.range(500).selectExpr(
        "id", "int(id) AS narrow", "string(id) AS text"
    )
    assert all(
        len(set(row)) == 1
        for row in keys_df.select(
            *(assign_shard(name, 24) for name in keys_df.columns)
        ).collect()
    )


def test_slots_are_contiguous_and_deterministic_with_duplicate_and_null_keys(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(columns, "RUN_LENGTH", 7)
    null_key_rows = [(None, key % 9, -1) for key in range(50)]
    rows = [
        *((key, key % 3, -1) for key in range(300)),
        *[(5, 2, -1)] * 200,
        *null_key_rows,
    ]
    df = frame("key long, copies int, slot int", *rows)
    manifest_df = build_manifest(df, "key", 3)
    assert_contiguous_slots(manifest_df.toPandas())
    assert_rows_equal(manifest_df.select("key", "copies"), df.drop("slot"))
    assert_rows_equal(build_manifest(df.repartition(5), "key", 3), manifest_df)


def test_empty_input_and_invalid_weights(frame):
    assert build_manifest(frame("key long"), "key", 2).collect() == []
    for shards in (0, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError, match="weight"):
            assign_shard("key", shards)


def reference_rendezvous_shard(key, weights):
    """Return the shard with the highest weighted rendezvous score for `key`.

    Spark hashes multiple values by using each hash as the next seed, starting from 42 and skipping nulls.
    """
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key), 42)

    def score_shard(shard):
        hash_value = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(weights, key=score_shard)


def test_assigns_each_key_to_highest_scoring_shard(frame):
    keys = [None, *range(-500, 500)]
    weights = {0: 1.0, 3: 2.5, 7: 0.5}
    assignments_df = frame("key long", *zip(keys)).select(
        "key", assign_shard("key", weights)
    )
    assert_rows_equal(
        assignments_df,
        [(key, reference_rendezvous_shard(key, weights)) for key in keys],
    )


def test_plan_handles_null_empty_and_duplicate_texts(spark, frame, tmp_path):
    rows = [(1, None), (2, ""), (3, "é"), (3, "é")]
    frame("doc_id long, text string", *rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = plans.shard_manifest(spark, str(tmp_path))
    expected = []
    for key, text in rows:
        shards = (
            reference_rendezvous_shard(key, dict.fromkeys(range(num_shards), 1.0))
            for num_shards in (24, 25)
        )
        expected.append(
            (
                key,
                len((text or "").encode()) + 8,
                zlib.crc32((text or "").encode()),
                *shards,
            )
        )
    assert_rows_equal(manifest_df.drop("law", "slot"), expected)
    assert_contiguous_slots(manifest_df.toPandas())


def test_write_shards_round_trips_and_refuses_to_overwrite(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "'old' AS shard")
    path = str(tmp_path / "shards")
    write_shards(df, "id", 3, path)
    assert_rows_equal(spark.read.parquet(path), df.select("id", assign_shard("id", 3)))
    with pytest.raises(AnalysisException):
        write_shards(df, "id", 3, path)


def test_plan_manifest_covers_every_document(spark, medium_dir):
    manifest_pdf = (
        plans.shard_manifest(spark, medium_dir).toPandas().sort_values("doc_id")
    )
    docs = pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id")
    texts = [text.encode() for text in docs["text"].to_pylist()]
    assert list(zip(manifest_pdf["size"], manifest_pdf.text_crc32)) == [
        (len(text) + 8, zlib.crc32(text)) for text in texts
    ]
    assert set(manifest_pdf.shard) == set(range(24)) and set(
        manifest_pdf.grown_shard[manifest_pdf.grown_shard != manifest_pdf.shard]
    ) == {24}
    assert_contiguous_slots(manifest_pdf)
