"""Tests for pairing synthetic alerts with scores in a stream-stream join or, past the deadline, in the table."""

import random

import pytest

from alertsift import commands
from alertsift.operators.alerts import with_scores
from alertsift.operators.delays import hourly_delays, with_delays
from alertsift.operators.triage import cases
from alertsift.session import overriding
from alertsift.sources.catalog import SCORE_SCHEMA
from alertsift.sources.feeds import read_parquet_stream
from alertsift.streaming.pairing import (
    backfill_pairs,
    start_pairing_stream,
    paired_alerts,
)
from alertsift.streaming.runner import STATE_SETTINGS
from tests.support import assert_rows_equal, make_events_df, delete_last_commit

ALERT_STREAM_SCHEMA = (
    "id string, rule_level int, rule_description string, source_ip string, destination_ip string, ts string, "
    "arrived_ms long"
)
SCORE_STREAM_SCHEMA = f"{SCORE_SCHEMA}, arrived_ms long"
DEADLINE_MS = 10


def alert(alert_id, arrived_ms):
    return alert_id, 5, "scan", "s", "d", "2025-03-01T10:00:00Z", arrived_ms


def score(alert_id, arrived_ms, risk_score=0.5):
    return alert_id, risk_score, None, None, arrived_ms


@pytest.fixture
def land(frame, tmp_path):
    def write(alerts=(), scores=()):
        for name, schema, rows in (
            ("alerts", ALERT_STREAM_SCHEMA, alerts),
            ("scores", SCORE_STREAM_SCHEMA, scores),
        ):
            frame(schema, *rows).coalesce(1).write.parquet(
                str(tmp_path / name), "append"
            )

    return write


@pytest.fixture
def resume(spark, warehouse, options, tmp_path):
    """Return a function that restarts the stream and drains its inputs, one file per source per micro-batch."""

    def run():
        alerts_df = read_parquet_stream(
            spark, str(tmp_path / "alerts"), ALERT_STREAM_SCHEMA, files_per_batch=1
        )
        scores_df = read_parquet_stream(
            spark, str(tmp_path / "scores"), SCORE_STREAM_SCHEMA, files_per_batch=1
        )
        start_pairing_stream(
            warehouse, alerts_df, scores_df, options, DEADLINE_MS
        ).awaitTermination()

    return run


def read_pairing_results(warehouse):
    return paired_alerts(warehouse, DEADLINE_MS).select(
        "id", "risk_score", "delay_ms", "status"
    )


def test_join_state_survives_restarts_and_late_rows_are_paired(
    warehouse, options, land, resume
):
    land(
        [alert("alert first", 100), alert("slow", 100)],
        [score("score first", 101), score("orphan", 101)],
    )
    resume()
    assert_rows_equal(read_pairing_results(warehouse), [])

    # The score stream goes idle at 110, so the alerts alone advance the watermark.
    land(
        [alert("score first", 105), alert("waiting", 200)], [score("alert first", 110)]
    )
    resume()
    on_time_row = ("score first", 0.5, -4, "on_time")
    assert_rows_equal(
        read_pairing_results(warehouse),
        [
            on_time_row,
            ("alert first", 0.5, 10, "on_time"),
            ("slow", None, None, "unscored"),
        ],
    )

    delete_last_commit(options)
    alerts_behind_watermark = [alert("orphan", 3), alert("no time", None)]
    later_scores = [
        score("slow", 201),
        score("alert first", 202, 0.9),
        score("no time", 203),
    ]
    land([*alerts_behind_watermark, alert(None, 300)], later_scores)
    resume()
    late_rows = [
        ("alert first", 0.9, 102, "late"),
        ("slow", 0.5, 101, "late"),
        ("orphan", 0.5, 98, "late"),
    ]
    other_rows = [
        ("no time", 0.5, None, "untimed"),
        ("waiting", None, None, "unscored"),
    ]
    assert_rows_equal(
        read_pairing_results(warehouse), [on_time_row, *late_rows, *other_rows]
    )


def test_join_state_evicts_rows_past_deadline(spark, warehouse, options, land, resume):
    for batch in range(1, 6):
        land(
            [alert(f"{batch}.{n}", 100 * batch) for n in range(20)],
            [score(f"{batch}.0", 100 * batch)],
        )
    resume()
    with overriding(spark, STATE_SETTINGS):
        state_df = (
            spark.read.format("statestore")
            .option("joinSide", "left")
            .load(options.checkpoint)
        )
        assert_rows_equal(
            state_df.select("value.alert_id"), [(f"5.{n}",) for n in range(20)]
        )
    assert_rows_equal(
        read_pairing_results(warehouse).groupBy("status").count(),
        [("on_time", 5), ("unscored", 4 * 19)],
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_cases_match_batch_report_for_any_arrival_order(frame, warehouse, batches):
    rng = random.Random(batches)
    arrival_times = [None, -5, 0, 1 << 62, *range(1, 60)]
    alerts_df = frame(
        ALERT_STREAM_SCHEMA,
        *(alert(str(i), rng.choice(arrival_times)) for i in range(200)),
    )
    alerts_df = alerts_df.withColumn("source_ip", alerts_df["id"].substr(-1, 1))
    scores_df = frame(
        SCORE_STREAM_SCHEMA,
        *(
            score(str(i), rng.choice(arrival_times), rng.random())
            for i in range(20, 220)
        ),
    )
    backfill_pairs(warehouse, alerts_df, scores_df, DEADLINE_MS, batches)
    paired_df = paired_alerts(warehouse, DEADLINE_MS)
    assert paired_df.count() == 200
    assert_rows_equal(
        cases(paired_df), cases(with_scores(alerts_df.drop("arrived_ms"), scores_df))
    )


def test_watch_pairs_uses_batch_timestamp_as_arrival_time(
    spark, frame, warehouse, tmp_path
):
    events_df = make_events_df(
        spark, {"id": "a", "ts": "2025-03-01T10:00:00Z"}, {"id": "still waiting"}
    )
    events_df.write.parquet(str(tmp_path / "events"))
    frame(SCORE_SCHEMA, ("a", 0.5, "Medium", None)).write.parquet(
        str(tmp_path / "scores")
    )
    commands.watch_pairs(warehouse, str(tmp_path / "events"), str(tmp_path / "scores"))
    assert_rows_equal(
        commands.scoring_delays(warehouse), [("2025-03-01 10", 1, 1, 0, 0, 0, 0, None)]
    )


def test_hourly_delays_match_expected_values(frame):
    schema = (
        "ts string, rule_level int, alert_ms long, score_ms long, is_scored boolean"
    )
    ts = "2025-03-09T02:30:00Z"
    rows = (
        (ts, 15, 0, 10, True),
        (ts, 7, 0, 11, True),
        (ts, 3, 0, None, None),
        ("no date", 9, None, 4, True),
    )
    report_df = hourly_delays(with_delays(frame(schema, *rows), DEADLINE_MS))
    assert_rows_equal(
        report_df,
        [("2025-03-09 02", 3, 1, 1, 0, 1, 11, 7), (None, 1, 0, 0, 1, 0, None, None)],
    )
