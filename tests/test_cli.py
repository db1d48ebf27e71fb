"""End-to-end CLI tests, from feed ingestion to exported results."""

import csv

import pyarrow.parquet as pq
import pytest

from alertsift import cli
from alertsift.jobs.burst_counts import compute_burst_counts, probed_ports
from alertsift.operators.alerts import to_alerts, with_scores
from alertsift.operators.trends import score_trend
from alertsift.operators.triage import cases
from alertsift.plans import triage_sql
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def job(stocked, small_dir):
    return lambda *args: cli.main(
        ["job", *map(str, args), "--warehouse", stocked.root, "--base", small_dir]
    )


def read_csv_rows(directory):
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@pytest.mark.parametrize(
    "words", [["job"], ["plan"], ["job", "train"], ["plan", "search-alerts"]]
)
def test_help(words, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*words, "--help"])
    assert exc_info.value.code == 0 and "usage: alertsift" in capsys.readouterr().out


def test_plan_options_are_passed_to_query(small_dir, tmp_path):
    cli.main(
        [
            "plan",
            "triage-queue",
            small_dir,
            "--limit",
            "3",
            "--offset",
            "2",
            "--text",
            "SSH",
            "--csv",
            f"{tmp_path}/q",
        ]
    )
    rows = read_csv_rows(tmp_path / "q")
    assert [row["rank"] for row in rows] == ["3", "4", "5"] and all(
        "ssh" in str(row).lower() for row in rows
    )


def test_search_defaults_to_highest_risk_first_with_no_time_filter(small_dir, tmp_path):
    cli.main(
        [
            "plan",
            "search-alerts",
            small_dir,
            "--texts",
            "ssh",
            "--csv",
            f"{tmp_path}/search",
        ]
    )
    cli.main(
        [
            "plan",
            "triage-queue",
            small_dir,
            "--text",
            "ssh",
            "--csv",
            f"{tmp_path}/queue",
        ]
    )
    search_rows, queue_rows = (
        [(row["rank"], row["id"]) for row in read_csv_rows(tmp_path / name)]
        for name in ("search", "queue")
    )
    assert search_rows == queue_rows and search_rows[0][0] == "1"


def test_cycle_builds_cases_from_feed_files(job, stocked, small_dir, tmp_path):
    lines = (
        pq.read_table(f"{small_dir}/alert_lines.parquet")
        .sort_by("line_no")["line"]
        .to_pylist()
    )
    (tmp_path / "feed.json").write_text("\n".join(lines), encoding="utf-8")
    job("cycle", tmp_path / "feed.json")
    assert_matches_sql(stocked.read("cases"), small_dir, triage_sql.FEED_TO_CASES)


def test_train_then_evaluate_and_export(job, tmp_path, capsys):
    job("refresh-features")
    job(
        "train",
        "--trees",
        3,
        "--folds",
        3,
        "--rf-calibration",
        "sigmoid",
        "--drop",
        "hour",
        "--publish",
        "rf",
    )
    job("evaluate", tmp_path / "bins", "--models", "rf")
    assert "weighted" in capsys.readouterr().out and read_csv_rows(
        tmp_path / "bins" / "rf"
    )
    job(
        "export-scores",
        tmp_path / "scores",
        "--where",
        "rule_level > 9",
        "--limit",
        4,
        "--keep",
        "id",
        "rule_level",
    )
    assert [
        int(row["rule_level"]) > 9 for row in read_csv_rows(tmp_path / "scores")
    ] == [True] * 4


def test_unknown_table_exits_with_error_message(job):
    with pytest.raises(SystemExit, match="no table"):
        job("show", "nothing")


def test_load_maintenance_and_sql_commands(job, stocked, tmp_path):
    # This synthetic document is valid as a feed line, a sensor line and an export bundle.
    source_path = tmp_path / "tap.json"
    source_path.write_text('{"id":"new","srcip":"192.0.2.1","alerts":[{"user":"x"}]}')
    for command in ("load-alerts", "load-sensors", "load-bundles"):
        job(command, source_path)
    job("archive", source_path, tmp_path / "archive")
    job("refresh-alerts")
    job("publish", "rf", "--no-backup")
    job("compact", "alerts")
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name}) AS {name}"
        for name in ("network_events", "bundle_alerts")
    )
    query = f"SELECT alerts.source_ip, risk_score, {count_subqueries} FROM alerts JOIN alerts_with_scores USING (id)"
    job("sql", f"{query} WHERE id = 'new'", "--csv", tmp_path / "answer")
    assert [list(row.values()) for row in read_csv_rows(tmp_path / "answer")] == [
        ["192.0.2.1", "", "1", "1"]
    ]


def test_scoring_commands(job, stocked, capsys):
    for command in (
        "refresh-rule-features",
        "recount-bursts",
        "score-new",
        "rescore",
        "score-anomalies",
        "merge-staged",
    ):
        job(command)
    job("refresh-service-features", "--limit", 5, "--model", "rf")
    job("profile", "scores_anomaly")
    assert "Critical" in capsys.readouterr().out
    assert {stocked.scores(name).read().count() for name in ("rf", "anomaly")} == {
        stocked.read("alert_events").count()
    }
    assert stocked.read("service_features").where("kw_brute IS NULL").count() == 5


def test_streaming_commands(job, stocked, small_dir, tmp_path):
    (tmp_path / "incoming").mkdir()
    (tmp_path / "incoming" / "a.json").write_text(
        '{"id":"new","srcip":"192.0.2.1","timestamp":"noon"}'
    )
    events_glob, staging_glob = (
        f"{small_dir}/{name}.*" for name in ("alert_events", "alert_staging")
    )
    job("watch-rollups", "--rollups", "trend")
    job("watch-feed", tmp_path / "incoming", "--model", "online")
    job("watch-scores", events_glob, "--cutoffs", 0.9, 0.8, 0.7)
    job("watch-staging", staging_glob)
    (tmp_path / "by-hand.json").write_text(
        '{"id":"loaded in a batch","srcip":"192.0.2.1","timestamp":"noon"}'
    )
    job("load-alerts", tmp_path / "by-hand.json")
    job("watch-feed", tmp_path / "incoming", "--model", "online")
    job("watch-rollups")
    scored_df = with_scores(
        to_alerts(stocked.read("alert_events")), stocked.scores("published").read()
    )
    assert scored_df.count() == stocked.read("alert_events").count()
    assert_rows_equal(stocked.read("live_cases"), cases(scored_df))
    assert_rows_equal(
        stocked.read("live_score_trend").drop("n_scores", "score_sum"),
        score_trend(scored_df, "minute"),
    )
    events_df = stocked.read("alert_events")
    assert_rows_equal(
        stocked.read("live_burst_counts"),
        compute_burst_counts(events_df, probed_ports(events_df)),
    )
    assert stocked.read("alert_staging").where("risk_score IS NULL").isEmpty()


def test_history_commands(job, stocked, frame, tmp_path, capsys):
    (tmp_path / "a.json").write_text(
        '{"id":"needle","timestamp":"2024-01-01T00:00:00Z","srcip":"192.0.2.77"}'
    )
    job("organize")
    job("load-alerts", tmp_path / "a.json")
    stocked.scores("published").append(
        frame("id string, risk_score double", ("needle", 0.5))
    )
    time_range_args = (
        "--since",
        "2024-01-01T00:00:00",
        "--until",
        "2024-01-01T23:59:59",
    )
    for command in (
        ("window", *time_range_args),
        ("look-up", "needle", "unknown"),
        ("largest-cases", *time_range_args),
    ):
        job(*command)
        assert capsys.readouterr().out.count("192.0.2.77") == 1
