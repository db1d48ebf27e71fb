"""Tests for incremental rollup updates with alerts and scores arriving in any order. All alerts are synthetic."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from alertsift.jobs import summaries
from alertsift.jobs.burst_counts import compute_burst_counts, probed_ports
from alertsift.jobs.history import load_scored_alerts
from alertsift.jobs.scoring import publish
from alertsift.operators import skew
from alertsift.operators.trends import score_trend
from alertsift.operators.triage import cases
from alertsift.sources.catalog import SCHEMAS, SCORE_SCHEMA
from alertsift.sources.feeds import read_parquet_stream
from alertsift.sources.warehouse import Table
from alertsift.streaming.rollups import keep_rollups, update_rollups
from tests.support import (
    assert_rows_equal,
    make_events_df,
    delete_last_commit,
    count_shuffled_rows,
    crash_on_table_commit,
)

SCORED_ROLLUPS = ["cases", "trend"]


def alert(alert_id, time, rule="scan", **extra_fields):
    return {
        "id": alert_id,
        "ts": time and f"2025-03-{time}Z",
        "rule_description": rule,
        "srcip": "s",
        **extra_fields,
    }


@pytest.fixture
def scores(frame):
    return lambda scores_by_id: frame(
        SCORE_SCHEMA,
        *((alert_id, score, None, None) for alert_id, score in scores_by_id.items()),
    )


@pytest.fixture
def store(warehouse):
    return warehouse.scores("published")


def live_cases(warehouse):
    return warehouse.read("live_cases").drop("source_ip", "destination_ip")


def read_live_trend(warehouse):
    return warehouse.read("live_score_trend").drop("n_scores", "score_sum")


def assert_equal_to_batch_reports(warehouse):
    scored_df = load_scored_alerts(warehouse)
    assert_rows_equal(warehouse.read("live_cases"), cases(scored_df))
    assert_rows_equal(read_live_trend(warehouse), score_trend(scored_df, "minute"))


def test_replaced_score_is_retracted_from_sum_count_and_max(
    spark, warehouse, store, scores
):
    alerts = (
        alert("a", "01T10:00:01"),
        alert("b", "01T10:00:02"),
        alert("c", "01T10:00:03"),
        alert("d", None, "odd"),
    )
    warehouse.table("alert_events").append(make_events_df(spark, *alerts))
    store.append(scores({"a": 0.95, "b": 0.5, "c": 0.1, "d": 0.7, "no alert": 1.0}))
    update_rollups(warehouse, store, SCORED_ROLLUPS)
    store.upsert(scores({"a": 0.2, "c": None, "d": None}))
    update_rollups(warehouse, store, SCORED_ROLLUPS)
    assert_rows_equal(
        live_cases(warehouse),
        [("2025-03-01 10:00", "scan", 2, 0.5, "Medium", "2025-03-01T10:00:02Z")],
    )
    assert_rows_equal(
        read_live_trend(warehouse),
        [("2025-03-01 10:00", 0.35, 0.5, 3), (None, None, None, 1)],
    )

    warehouse.scores("brf").append(scores({"d": 0.9}))
    publish(warehouse, "brf")
    update_rollups(warehouse, store, SCORED_ROLLUPS)
    assert_rows_equal(live_cases(warehouse), [(None, "odd", 1, 0.9, "Critical", None)])
    assert_rows_equal(read_live_trend(warehouse), [(None, 0.9, 0.9, 1)])


def test_alert_and_score_can_arrive_in_either_order_across_restarts(
    spark, warehouse, store, scores, inbox, options
):
    def run_stream(*alerts):
        if alerts:
            make_events_df(spark, *alerts).coalesce(1).write.parquet(
                str(inbox), "append"
            )
        stream_df = read_parquet_stream(spark, str(inbox), SCHEMAS["alert_events"])
        keep_rollups(warehouse, store, stream_df, options, ["cases"]).awaitTermination()
        return [row[2:5] for row in live_cases(warehouse).collect()]

    assert run_stream(alert("alert first", "01T10:00:01")) == []
    store.append(scores({"alert first": 0.3, "score first": 0.8}))
    assert run_stream() == [(1, 0.3, "Low")]
    store.append(scores({"together": 0.1}))
    alerts_with_duplicates = [
        alert(alert_id, "01T10:00:02")
        for alert_id in ("score first", "together", "together", "alert first")
    ]
    assert run_stream(*alerts_with_duplicates) == [(3, 0.8, "High")]
    delete_last_commit(options)
    assert run_stream() == [(3, 0.8, "High")]


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["small batches", "large batches"]
)
def test_rollups_match_batch_reports_after_random_writes(
    spark, warehouse, store, scores, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    times = [
        None,
        "01T10:00:01",
        "01T10:00:59",
        "01T10:01:00",
        "04T00:00:00",
        "01T10:00:61",
    ]
    ids_to_load, ids_to_score = (
        rng.sample(list(map(str, range(60))), 60) for _ in range(2)
    )

    def make_random_scores(alert_ids):
        return scores(
            {
                alert_id: rng.choice([None, 0.0, 0.25, 0.75, 1.0])
                for alert_id in alert_ids
            }
        )

    for step in range(4):
        new_alerts = [
            alert(ids_to_load.pop(), rng.choice(times), rng.choice(["scan", None]))
            for _ in range(15)
        ]
        warehouse.table("alert_events").append(make_events_df(spark, *new_alerts))
        store.append(make_random_scores(ids_to_score[15 * step : 15 * step + 15]))
        if step > 1:
            store.upsert(make_random_scores(rng.sample(ids_to_score[:30], 8)))
        update_rollups(warehouse, store, SCORED_ROLLUPS)
        assert_equal_to_batch_reports(warehouse)


def test_updates_are_exactly_once_after_crash_at_any_commit(
    spark, warehouse, store, scores, monkeypatch
):
    events_table = warehouse.table("alert_events")
    update = partial(update_rollups, warehouse, store)
    store.append(scores({str(i): i / 10 for i in range(5)}))
    for i, crash_table in enumerate(
        [None, "probed_ports", ("live_burst_counts", "live_cases"), None]
    ):
        events_table.append(
            make_events_df(
                spark, alert(str(i), "01T10:00:00", dstport=f"{i % 3}.0", dstip="d")
            )
        )
        (
            crash_on_table_commit(crash_table, update, monkeypatch)
            if crash_table
            else update()
        )
    assert_equal_to_batch_reports(warehouse)
    expected = [
        ("source", "2025-03-01T10", "s", None, 4, 3),
        ("pair", "2025-03-01T10", "s", "d", 4, None),
    ]
    assert_rows_equal(warehouse.read("live_burst_counts"), expected)


def test_stream_retains_no_state_or_cache_and_counts_late_alerts(
    spark, warehouse, store, scores, inbox, options
):
    for day in range(1, 31):
        alerts = alert(f"{day:02}", f"{day:02}T10:00:00"), alert(
            f"{day:02} late", f"{max(day - 3, 1):02}T10:00:30"
        )
        pq.write_table(
            make_events_df(spark, *alerts).toArrow(), inbox / f"{day:02}.parquet"
        )
    store.append(
        scores(
            {
                f"{day:02}{suffix}": 0.5
                for day in range(1, 31)
                for suffix in ("", " late")
            }
        )
    )
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds().keySet())

    stream_df = read_parquet_stream(
        spark, str(inbox), SCHEMAS["alert_events"], files_per_batch=1
    )
    query = keep_rollups(warehouse, store, stream_df, options, ["cases"])
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 30
    assert set(get_cached_rdds().keySet()) <= cached_before
    assert [row.n for row in sorted(live_cases(warehouse).collect())] == [
        5,
        *[2] * 26,
        1,
        1,
        1,
    ]


def test_hot_key_with_invalid_port_is_aggregated_before_shuffle(
    spark, warehouse, store
):
    skewed_df = make_events_df(
        spark, *[{"srcip": "s", "ts": "noon", "dstport": "70000"}] * 3_000
    )
    warehouse.table("alert_events").append(skewed_df)
    assert (
        count_shuffled_rows(spark, lambda: update_rollups(warehouse, store, ["bursts"]))
        < 30
    )
    assert_rows_equal(
        warehouse.read("live_burst_counts"), [("source", "noon", "s", None, 3_000, 1)]
    )
    assert_rows_equal(
        warehouse.read("live_burst_counts"),
        compute_burst_counts(skewed_df, probed_ports(skewed_df)),
    )


def test_append_during_update_is_counted_once(
    spark, warehouse, store, scores, monkeypatch
):
    def append_alert(alert_id):
        warehouse.table("alert_events").append(
            make_events_df(spark, alert(alert_id, "01T10:00:01"))
        )

    def append_then_read_changes(table, since):
        monkeypatch.undo()
        append_alert("c")
        return table.changes(since)

    store.append(scores({"a": 0.5, "b": 0.5, "c": 0.5}))
    append_alert("a")
    update_rollups(warehouse, store, ["trend"])
    append_alert("b")
    monkeypatch.setattr(Table, "changes", append_then_read_changes)
    for expected_count in (2, 3):
        update_rollups(warehouse, store, ["trend"])
        assert_rows_equal(
            read_live_trend(warehouse), [("2025-03-01 10:00", 0.5, 0.5, expected_count)]
        )


def test_restart_applies_new_scores_and_alerts_in_one_update(
    spark, warehouse, store, scores, inbox, options
):
    for num_updates, alert_id in enumerate("ab", 1):
        store.upsert(scores({"a": num_updates / 10, "b": 0.5}))
        make_events_df(spark, alert(alert_id, "01T10:00:01")).coalesce(1).write.parquet(
            str(inbox), "append"
        )
        stream_df = read_parquet_stream(spark, str(inbox), SCHEMAS["alert_events"])
        keep_rollups(
            warehouse, store, stream_df, options, SCORED_ROLLUPS
        ).awaitTermination()
        assert warehouse.table("live_cases").stamp() == num_updates
    assert_equal_to_batch_reports(warehouse)


def test_only_bulk_changes_trigger_full_rebuild(
    spark, warehouse, store, scores, monkeypatch
):
    monkeypatch.setattr(summaries, "BULK_ROWS", 2)
    store.append(scores({str(minute): 0.5 for minute in range(32)}))
    cases_table = warehouse.table("live_cases")
    rebuild_flags = []
    for minutes in (range(20), range(20, 30), range(30, 32)):
        alerts = (alert(str(minute), f"01T10:{minute:02}:00") for minute in minutes)
        previous_version = cases_table.stamp()
        warehouse.table("alert_events").append(make_events_df(spark, *alerts))
        update_rollups(warehouse, store, SCORED_ROLLUPS)
        rebuild_flags.append(cases_table.changes(previous_version).is_whole)
    assert rebuild_flags == [True, True, False]
    assert_equal_to_batch_reports(warehouse)
