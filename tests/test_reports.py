"""Tests for report output files and logging, and for reports whose reference SQL needs the scores as input."""

import csv
import shutil

import pyarrow.parquet as pq
import pytest
from alertsift.operators import ranking
from alertsift.plans import ingest, inputs_sql, quality, triage
from tests.support import assert_rows_equal, connect_duckdb


def test_topk_csv_lists_baseline_first(spark, small_dir, tmp_path):
    report_df = quality.topk_report(spark, small_dir, out=str(tmp_path / "out"))
    (path,) = (tmp_path / "out").glob("*.csv")
    header, *rows = csv.reader(path.read_text().splitlines())
    assert header == report_df.columns and [row[0] for row in rows] == [
        "baseline",
        "rf",
        "brf",
    ]
    assert sorted(rows) == sorted(list(map(str, row)) for row in report_df.collect())


def test_cumulative_recall_respects_step_size(spark, small_dir):
    curve = (
        quality.cumulative_recall(spark, small_dir, max_share=1.0, step_pct=25)
        .where("method = 'rf'")
        .toPandas()
    )
    assert sorted(curve.k_pct) == [25, 50, 75, 100] and curve.recall.max() == 1


def test_review_budgets_match_expected_values(frame):
    ranked_labels = {"baseline": [0, 0, 1, 0, 1], "rf": [1, 0, 1, 0, 0]}
    rows = [
        (method, str(i), -float(i), label)
        for method in ranked_labels
        for i, label in enumerate(ranked_labels[method])
    ]
    candidates_df = frame(
        "method string, id string, sort_value double, is_important int", *rows
    )
    assert_rows_equal(
        ranking.review_budgets(candidates_df, step=0.5),
        [
            ("baseline", 1, 0.5, 2, 0, 2, 0.0, 0.0, 0.0, None, None),
            ("baseline", 2, 1.0, 5, 2, 3, 1.0, 0.4, 1.0, None, None),
            ("rf", 1, 0.5, 2, 1, 1, 0.5, 0.5, 1.25, 0.5, 0.5),
            ("rf", 2, 1.0, 5, 2, 3, 1.0, 0.4, 1.0, 0.0, 0.0),
        ],
    )
    with pytest.raises(ValueError, match="step"):
        ranking.review_budgets(candidates_df, max_share=0.1, step=0.5)


def test_profile_tables_logs_columns_of_each_table(spark, small_dir, caplog):
    with caplog.at_level("INFO", "alertsift"):
        ingest.profile_tables(spark, small_dir)
    reports = dict(message.split(": ", 1) for message in caplog.messages)
    assert list(reports) == list(ingest.PROFILED_TABLES)
    for table_name, report in reports.items():
        assert all(
            column in report
            for column in pq.read_schema(f"{small_dir}/{table_name}.parquet").names
        )


def test_empty_questionnaire_logs_no_responses(spark, small_dir, tmp_path, caplog):
    path = shutil.copyfile(
        f"{small_dir}/analyst_survey.parquet", tmp_path / "analyst_survey.parquet"
    )
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    assert (
        ingest.analyst_styles(spark, str(tmp_path)).collect() == []
        and "no responses" in caplog.text
    )


def test_published_anomaly_scores_determine_ranks_and_cases(spark, hostile_dir):
    result_df = triage.anomaly_to_dashboard(spark, hostile_dir)
    connection = connect_duckdb(hostile_dir)
    connection.register("result", result_df.toArrow())
    expected_sql = f"""
        WITH scored AS (SELECT a.*, risk_score, scored_at FROM {inputs_sql.ALERTS} a LEFT JOIN result USING (id))
        SELECT id, risk_score, {inputs_sql.bucket("risk_score", 0.95, 0.8, 0.5)}, max(scored_at) OVER (),
            CASE WHEN rule_level >= 1 THEN row_number() OVER queue END, count(*) OVER alike,
            round(max(risk_score) OVER alike, 4), {inputs_sql.bucket("max(risk_score) OVER alike", 0.9, 0.7, 0.4)}
        FROM scored
        WINDOW queue AS (PARTITION BY rule_level >= 1 ORDER BY risk_score DESC, ts DESC NULLS LAST, id),
            alike AS (
                PARTITION BY date_trunc('minute', {inputs_sql.valid_time("ts")}),
                    rule_description, source_ip, destination_ip
            )
        UNION ALL SELECT id, risk_score, risk_bucket, scored_at, NULL, NULL, NULL, NULL
        FROM scores_published ANTI JOIN alert_events USING (id)"""
    assert_rows_equal(result_df, connection.execute(expected_sql).fetchall())
