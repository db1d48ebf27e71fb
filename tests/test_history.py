"""Tests for how much of a large synthetic history is scanned by time windows, ID lookups and small cycles."""

import json
import re
import shutil
from collections import Counter
from functools import partial

import pytest

from alertsift.functions.times import TimeWindow
from alertsift.jobs import history, summaries
from alertsift.jobs.cycle import run_cycle
from alertsift.jobs.dashboard import refresh_dashboard
from alertsift.operators.triage import cases
from alertsift.plans import history as plans
from alertsift.session import overriding
from alertsift.sources.catalog import SCORE_SCHEMA, read_table
from alertsift.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    make_events_df,
    make_lines_df,
    count_input_rows,
)

DAYS, PER_DAY = 25, 2_000
NUM_ALERTS = DAYS * PER_DAY
START_EPOCH_SECONDS = 1_740_787_200
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def line(alert_id, ts=None):
    return json.dumps({"id": alert_id, "timestamp": ts, "srcip": "192.0.2.1"})


@pytest.fixture(scope="module")
def organized(spark, small_dir, tmp_path_factory):
    """Return the root of a warehouse with alerts, scores and labels from 1 March 2025 on, about 25 files per table."""
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("history"))
    times_df = spark.range(NUM_ALERTS).selectExpr(
        "id AS n", f"{START_EPOCH_SECONDS} + id * 86400 div {PER_DAY} AS second"
    )
    alerts_df = times_df.selectExpr(
        "concat(second, '.', n) AS id",
        "replace(string(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, second)), ' ', 'T') AS ts",
        "concat('192.0.2.', n % 7) AS srcip",
    )
    warehouse.table("alert_events").append(alerts_df)
    warehouse.table("saved_models").append(read_table(spark, small_dir, "saved_models"))
    warehouse.scores("brf").append(
        alerts_df.selectExpr("id", "0.25D AS risk_score", "'Low' AS risk_bucket")
    )
    warehouse.table("alert_labels").append(
        alerts_df.selectExpr("id", "1 AS is_important")
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": str(DAYS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, partition_conf):
        history.organize(warehouse)
    return warehouse.root


@pytest.fixture
def long_history(spark, organized, tmp_path):
    return Warehouse(spark, shutil.copytree(organized, tmp_path / "copy"))


def test_id_lookup_skips_unrelated_files(spark, frame, long_history):
    known_ids = [
        f"{START_EPOCH_SECONDS + day * 86400}.{day * PER_DAY}" for day in (1, 23)
    ]
    # One unknown ID per day defeats min/max pruning, so data skipping must rely on the Bloom filters.
    unknown_ids = [
        f"{START_EPOCH_SECONDS + day * 86400 + 500}.x" for day in range(DAYS)
    ]
    ids_df = frame("id string", *zip([*known_ids, *known_ids, *unknown_ids, None]))
    lookup = partial(history.alerts_with_ids, long_history, ids_df, "brf")
    assert count_input_rows(spark, lambda: lookup().collect()) < 10 * PER_DAY
    assert_rows_equal(
        lookup().select("id", "risk_score", "is_important"),
        [(alert_id, 0.25, 1) for alert_id in known_ids],
    )


@pytest.mark.parametrize("request_name", ["window", "ids"])
def test_query_scans_history_once_and_preserves_duplicates_and_nulls(
    spark, frame, warehouse, request_name
):
    ts = "2025-03-05T03:30:00Z"
    regular_ids = [str(i) for i in range(500)]
    alerts = [
        {"id": alert_id, "ts": ts}
        for alert_id in (*regular_ids, "twice", "twice", None)
    ]
    warehouse.table("alert_events").append(
        make_events_df(spark, *alerts, {"id": "untimed"})
    )
    warehouse.scores("published").append(
        frame(SCORE_SCHEMA, ("twice", 0.5, "Medium", "now"), (None, 0.9, "High", ""))
    )
    ids_df = frame("id string", *zip([*regular_ids, "twice", "twice", "untimed", None]))
    run_query, edge_case_id = {
        "window": (
            lambda: history.alerts_during(warehouse, TimeWindow("2025-03-05T03:00:00")),
            None,
        ),
        "ids": (lambda: history.alerts_with_ids(warehouse, ids_df), "untimed"),
    }[request_name]
    actual = []
    assert count_input_rows(
        spark, lambda: actual.extend(run_query().collect())
    ) < 1.5 * len(alerts)
    expected = [
        *((alert_id, None) for alert_id in (*regular_ids, edge_case_id)),
        ("twice", 0.5),
        ("twice", 0.5),
    ]
    assert Counter((row.id, row.risk_score) for row in actual) == Counter(expected)


def test_cycle_and_refresh_avoid_full_scan_with_null_timestamp_and_old_id(
    spark, long_history
):
    def refresh():
        return refresh_dashboard(
            long_history,
            TimeWindow("2025-03-09T02:00:00", "2025-03-09T03:00:00"),
            ["published"],
        )

    run_cycle(long_history, make_lines_df(spark, line("first untimed")))
    refresh()
    lines_df = make_lines_df(
        spark,
        line("second untimed"),
        line(f"{START_EPOCH_SECONDS}.0"),
        line("new", "2025-03-26T00:00:00Z"),
    )
    assert (
        count_input_rows(spark, lambda: run_cycle(long_history, lines_df)) < 2 * PER_DAY
    )
    assert count_input_rows(spark, refresh) < NUM_ALERTS / 3
    assert (
        long_history.read("hourly_totals_published").selectExpr("sum(n)").first()[0]
        == NUM_ALERTS + 3
    )
    assert_rows_equal(
        long_history.read(summaries.CASES.name).drop("n_new"),
        cases(history.load_scored_alerts(long_history)),
    )


def find_id_shuffles(df, capsys):
    df.explain()
    return re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?\w*id#", capsys.readouterr().out
    )


def test_bucketed_cases_join_avoids_shuffle_after_two_loads(spark, small_dir, capsys):
    with overriding(spark, NO_BROADCASTS):
        assert (
            find_id_shuffles(
                plans.cases_after_loads(spark, small_dir, buckets=3), capsys
            )
            == []
        )
