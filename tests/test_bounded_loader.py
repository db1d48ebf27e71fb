"""Test the loader's TTL-based deduplication against a row-by-row reference. All feed lines are synthetic."""

import json
import random
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id
from alertsift.plans import streams, streams_sql
from alertsift.session import overriding
from alertsift.sources.feeds import read_parquet_stream
from alertsift.sources.scratch import cached
from alertsift.streaming.ingest import load_alerts_with_bounded_memory
from alertsift.streaming.recent_ids import ID_GROUPS
from alertsift.streaming.runner import STATE_SETTINGS, replay_in_order, start
from tests.support import assert_matches_sql, assert_rows_equal, delete_last_commit

LINE_SCHEMA = "file_name string, line_no long, arrived_ms long, line string"
TTL_MS = 10


def feed(arrivals):
    """Yield a feed line for each (arrival time, alert ID) pair, with the line number as the alert's ``location``."""
    for line_no, (arrived_ms, alert_id) in enumerate(arrivals):
        yield "collector", line_no, arrived_ms, json.dumps(
            {"id": alert_id, "location": str(line_no)}
        )


def reference_deduplicate_with_ttl(arrivals):
    last_stored_ms = {}
    for line_no, (arrived_ms, alert_id) in sorted(
        enumerate(arrivals), key=lambda line: line[1][0]
    ):
        if alert_id and (
            alert_id not in last_stored_ms
            or arrived_ms > last_stored_ms[alert_id] + TTL_MS
        ):
            last_stored_ms[alert_id] = arrived_ms
            yield arrived_ms, alert_id, str(line_no)


def stored(warehouse):
    return warehouse.read("feed_events").select("arrived_ms", "id", "location")


def read_state_ids(spark, options):
    """Return the list of IDs in each row of the state store."""
    with overriding(spark, STATE_SETTINGS):
        return [
            row.value.groupState.ids
            for row in spark.read.format("statestore")
            .load(options.checkpoint)
            .collect()
        ]


@pytest.fixture
def job(warehouse):
    return partial(
        load_alerts_with_bounded_memory, warehouse, lateness=f"{TTL_MS} milliseconds"
    )


@pytest.fixture
def deliver(spark, frame, job, inbox, options):
    """Provide a function that restarts the query, processes one micro-batch and returns the IDs left in state."""

    def run_batch(*arrivals):
        frame(LINE_SCHEMA, *feed(arrivals)).coalesce(1).write.parquet(
            str(inbox), "append"
        )
        job(
            read_parquet_stream(spark, str(inbox), LINE_SCHEMA), options
        ).awaitTermination()
        return {
            alert_id for group in read_state_ids(spark, options) for alert_id in group
        }

    return run_batch


@pytest.mark.parametrize("batches", [1, 2, 6])
def test_output_is_independent_of_batch_boundaries(frame, warehouse, job, batches):
    rng = random.Random(0)
    ids = ["stuck"] * 10 + [None, *"abcdefghijk"]
    arrivals = [(rng.randrange(-20, 120), rng.choice(ids)) for _ in range(400)]
    replay_in_order(job, frame(LINE_SCHEMA, *feed(arrivals)), "arrived_ms", batches)
    assert_rows_equal(stored(warehouse), list(reference_deduplicate_with_ttl(arrivals)))


def test_empty_feed_produces_empty_table(frame, warehouse, job):
    replay_in_order(job, frame(LINE_SCHEMA), "arrived_ms")
    assert_rows_equal(stored(warehouse), [])


def test_evicts_expired_state_survives_replay_and_keeps_late_data(
    warehouse, deliver, options
):
    assert deliver((100, "a"), (100, "b"), (101, "c")) == {"a", "b", "c"}
    deliver((110, "a"), (111, "b"))
    delete_last_commit(options)
    assert deliver((111, "c"), (3, "late"), (4, "b"), (200, "d")) == {
        "b",
        "c",
        "late",
        "d",
    }
    assert deliver((201, "d")) == {"d"}
    expected = [(100, "a"), (100, "b"), (101, "c"), (111, "b"), (3, "late"), (200, "d")]
    assert_rows_equal(stored(warehouse).drop("location"), expected)


def test_state_row_count_is_bounded_and_ids_expire_individually(
    spark, warehouse, deliver, options
):
    arrivals = [(100 + 50 * (i % 2), f"id{i}") for i in range(5_000)]
    assert deliver(*arrivals) == {alert_id for _, alert_id in arrivals}
    assert len(read_state_ids(spark, options)) <= ID_GROUPS < len(arrivals)
    assert deliver((151, "id1")) == {
        alert_id for arrived_ms, alert_id in arrivals if arrived_ms == 150
    }
    assert_rows_equal(stored(warehouse).drop("location"), arrivals)


@pytest.mark.parametrize("batches", [1, 2])
def test_stream_ingest_deliveries_matches_sql_with_fewer_batches(
    spark, medium_dir, batches
):
    loaded_df = streams.stream_ingest_deliveries(spark, medium_dir, batches=batches)
    assert_matches_sql(loaded_df, medium_dir, streams_sql.STREAM_INGEST_DELIVERIES)
    assert loaded_df.count() > loaded_df.select("id").distinct().count()


def test_deduplicates_feed_without_arrival_times_using_configured_id_groups(
    spark, frame, warehouse, inbox, options
):
    alert_ids = [f"id{i}" for i in range(50)]
    lines_df = frame(
        LINE_SCHEMA, *feed((0, alert_id) for alert_id in alert_ids * 2)
    ).drop("arrived_ms")
    for _ in range(2):
        lines_df.write.parquet(str(inbox), "append")
        stream_df = spark.readStream.schema(lines_df.schema).parquet(str(inbox))
        load_alerts_with_bounded_memory(
            warehouse, stream_df, options, id_groups=3
        ).awaitTermination()
    assert len(read_state_ids(spark, options)) == 3
    assert_rows_equal(
        stored(warehouse).select("id"), [(alert_id,) for alert_id in alert_ids]
    )


def test_single_file_batch_is_split_across_partitions(spark):
    lines_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS line_no", "sha2(string(id), 256) AS line"
    )
    partition_sizes = []

    def record_partition_sizes(batch_df, _):
        partition_sizes.extend(
            row["count"]
            for row in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        replay_in_order(
            lambda stream_df, options: start(
                stream_df, record_partition_sizes, options
            ),
            lines_df,
            "line_no",
            batches=1,
        )
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 100_000


def test_flattens_alerts_only_in_sink_and_does_not_cache_raw_lines(
    spark, frame, job, inbox, options, monkeypatch, capsys
):
    cached_columns = []
    monkeypatch.setattr(
        "alertsift.streaming.ingest.cached",
        lambda df: cached_columns.append(df.columns) or cached(df),
    )
    frame(LINE_SCHEMA, *feed([(1, "a")])).write.parquet(str(inbox), "append")
    query = job(read_parquet_stream(spark, str(inbox), LINE_SCHEMA), options)
    query.awaitTermination()
    query.explain()
    upstream_plan = capsys.readouterr().out
    assert "try_variant_get" in upstream_plan and "decoder" not in upstream_plan
    assert len(cached_columns) == 1 and "line" not in cached_columns[0]
