"""Tests for the stored output and failure recovery of feature refreshes, scoring, publishing and the batch cycle."""

import json
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from alertsift.functions.times import TimeWindow
from alertsift.jobs import cycle, history, registry, scoring, summaries
from alertsift.jobs.dashboard import Page, refresh_dashboard
from alertsift.ml import scoring as gaps
from alertsift.ml.deployed import find_deployed, load_deployed
from alertsift.operators.alerts import AlertFilter, with_scores
from alertsift.operators.bursts import BURST_FEATURES, alert_features
from alertsift.operators.features import rule_features
from alertsift.operators.triage import cases, largest_cases, triage_queue
from alertsift.plans import inputs, triage
from alertsift.sources.catalog import SCHEMAS, SCORE_COLUMNS, SCORE_SCHEMA
from alertsift.sources.warehouse import Table
from tests.support import assert_rows_equal, read_csv


def stop(*_, **__):
    raise InterruptedError


@pytest.fixture
def stump(frame):
    """Return a deployed single-tree model that scores 0.1 for an unknown proto, else 0.5 up to level 3 and 0.9 above."""
    feature_specs = [
        {"name": "proto", "fill": 1.0, "classes": ["missing", "tcp"]},
        {"name": "rule_level", "fill": 9.0},
    ]
    nodes = [
        {
            "tree": 4,
            "node": 7,
            "feature": "rule_level",
            "threshold": 3.0,
            "left_node": 5,
            "right_node": 2,
        },
        {
            "tree": 4,
            "node": 0,
            "feature": "proto",
            "threshold": -0.5,
            "left_node": 9,
            "right_node": 7,
        },
        *(
            {"tree": 4, "node": node, "p": p}
            for node, p in {9: 0.1, 5: 0.5, 2: 0.9}.items()
        ),
    ]
    return find_deployed(
        frame(SCHEMAS["saved_models"], ("m", None, None, feature_specs, nodes)), ["m"]
    )["m"]


@pytest.mark.parametrize(
    "policy, expected",
    [
        (gaps.MODEL_DEFAULT_IMPUTATION, [None, None, float("-inf"), 7.0, None]),
        (gaps.ZERO_IMPUTATION, [0.0, 0.0, 0.0, 7.0, 0.0]),
        (gaps.SENTINEL_IMPUTATION, [-1.0, -1.0, -1e9, 7.0, -1.0]),
    ],
)
def test_imputation_policies(frame, policy, expected):
    df = frame(
        "a int, b double, c double, d string",
        (None, float("nan"), float("-inf"), " 7 "),
    )
    assert (
        list(
            df.selectExpr(
                *gaps.model_input_exprs(df, [*"abcd", "absent"], gaps=policy)
            ).first()
        )
        == expected
    )


def test_lenient_export_tolerates_nulls_and_missing_columns(
    spark, frame, stump, tmp_path
):
    df = frame(
        "id string, proto string",
        ('a,"\nb', "tcp"),
        ("c", "TCP"),
        ("d", None),
        ("skip", "tcp"),
    )
    result = scoring.export_scores(
        df,
        stump,
        str(tmp_path / "out"),
        where="id != 'skip'",
        keep=["id"],
        score_column="p",
    )
    assert result.count == 3
    assert_rows_equal(
        result.rows.select("id", "p", "feature_count"),
        [('a,"\nb', 0.5, 2), ("c", 0.1, 2), ("d", 0.1, 2)],
    )
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), result.rows.schema), result.rows
    )


def test_strict_export_imputes_medians_and_reports_missing_columns(
    frame, stump, tmp_path
):
    df = frame(
        "id string, proto string, rule_level int",
        ("a", None, None),
        ("b", "tcp", 1),
        ("c", "tcp", 6),
    )
    result = scoring.export_scores_strict(df, stump, str(tmp_path / "out"))
    assert_rows_equal(result.rows, [("a", 0.9), ("b", 0.5), ("c", 0.9)])
    with pytest.raises(ValueError, match="proto, rule_level"):
        scoring.export_scores_strict(df.select("id"), stump, str(tmp_path / "other"))


def test_missing_model_or_feature_list_raises(spark, frame, small_dir):
    with pytest.raises(LookupError, match="nameless"):
        load_deployed(spark, small_dir, "rf", "nameless")
    with pytest.raises(LookupError, match="feature list"):
        find_deployed(frame(SCHEMAS["saved_models"], ("m", None, None, [], [])), ["m"])


def test_score_rows_supports_spark_ml_classifiers(frame):
    df = frame("x double, label double", (0.0, 0.0), (1.0, 0.0), (5.0, 1.0), (6.0, 1.0))
    classifier = LogisticRegression(maxIter=5).fit(
        VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    )
    scored_df = gaps.score_rows(df, gaps.SparkMLModel(classifier, ["x"]))
    assert scored_df.columns == ["x", "label", "risk_score"]
    assert all(round(row.risk_score) == row.label for row in scored_df.collect())


def test_interrupted_publish_preserves_existing_scores(stocked, monkeypatch):
    original_df = stocked.scores("published").read().select(*SCORE_COLUMNS)
    with pytest.raises(ValueError):
        scoring.publish(stocked, "published")
    side_effects = iter([Table.adopt, stop])
    monkeypatch.setattr(Table, "adopt", lambda *args: next(side_effects)(*args))
    with pytest.raises(InterruptedError):
        scoring.publish(stocked, "rf")
    for table_name in ("published", scoring.BACKUP_TABLE):
        assert_rows_equal(
            stocked.scores(table_name).read().select(*SCORE_COLUMNS), original_df
        )


def test_publish_is_metadata_only_and_merge_writes_only_staged_rows(stocked):
    scoring.publish(stocked, "rf")
    assert not list(Path(stocked.root).rglob("*.parquet"))
    staging_df = stocked.read("alert_staging")
    published_table = stocked.scores("published")
    assert (
        scoring.merge_staged_scores(stocked, staging_df, "now").count
        == staging_df.where("risk_score IS NOT NULL").count()
    )
    first_merge_df = published_table.read()
    scoring.merge_staged_scores(stocked, staging_df, "now")
    assert_rows_equal(published_table.read(), first_merge_df)
    assert stocked.scores("rf").read().where("scored_at = 'now'").isEmpty()


def test_registry_lists_latest_first_and_falls_back_to_default_threshold(
    frame, warehouse
):
    assert registry.get_latest_threshold(warehouse, "rf") == 0.5
    for model, score, recorded_at in (
        ("rf", 0.8, "1"),
        ("brf", 0.6, "2"),
        ("rf", 0.7, "3"),
    ):
        predictions_df = frame(
            "model string, is_important int, risk_score double",
            (model, 0, 0.1),
            (model, 1, score),
        )
        registry.record_metrics(warehouse, predictions_df, [model], 8, recorded_at)
    assert [
        (row.model, row.best_thr)
        for row in registry.list_recorded_models(warehouse).collect()
    ] == [("rf", 0.7), ("brf", 0.6)]
    assert registry.get_latest_threshold(warehouse, "rf") == 0.7


def test_dashboard_panels_match_standalone_queries(spark, small_dir, stocked):
    bounds = {"since": "2025-03-04T00:00:00", "until": "2025-03-09T00:00:00"}
    with pytest.raises(ValueError, match="other"):
        refresh_dashboard(stocked, TimeWindow(**bounds), ["rf", "other"])
    dashboard = refresh_dashboard(stocked, TimeWindow(**bounds), ["rf", "brf"])
    for panel_df, plan in (
        (dashboard.queue, triage.triage_queue),
        (dashboard.cases, triage.triage_cases),
        (dashboard.sources, triage.top_sources),
    ):
        assert_rows_equal(
            panel_df.where("model = 'rf'").drop("model"),
            plan(spark, small_dir, "rf", **bounds),
        )
    expected_count = inputs.read_scored_alerts(spark, small_dir, "rf", **bounds).count()
    assert (
        dashboard.trend.where("model = 'rf'").selectExpr("sum(n)").first()[0]
        == expected_count
    )


def test_dashboard_filters_and_paginates_anomaly_scores(spark, small_dir, stocked):
    scores_df = scoring.score_anomalies(
        stocked, rule_features(inputs.events(spark, small_dir)), trees=5
    ).rows
    alert_filter = AlertFilter(text="s", min_score=0.1)
    dashboard = refresh_dashboard(
        stocked,
        TimeWindow(),
        ["anomaly", "online"],
        panel_filter=alert_filter,
        page=Page(3, 4),
    )
    scored_df = with_scores(inputs.alerts(spark, small_dir), scores_df)
    assert sorted(row["rank"] for row in dashboard.queue.collect()) == [9, 10, 11, 12]
    assert_rows_equal(
        dashboard.queue.drop("model"),
        triage_queue(scored_df.where(alert_filter.holds()), limit=4, offset=8),
    )
    assert_rows_equal(
        dashboard.cases.drop("model"), largest_cases(cases(scored_df, min_score=0.1))
    )
    assert_rows_equal(
        dashboard.summary.select("model", "total"),
        [("anomaly", scores_df.count()), ("online", 0)],
    )


def test_hourly_totals_update_incrementally_on_score_change(frame, stocked):
    totals_spec = summaries.hourly_totals_spec("published")
    initial_count = summaries.update_hourly_totals(stocked, "published").count
    alert_id = stocked.read("alert_events").orderBy("id").first().id
    stocked.scores("published").upsert(
        frame(SCORE_SCHEMA, (alert_id, 0.123, "Critical", "now"))
    )
    assert [
        summaries.update_hourly_totals(stocked, "published").count for _ in range(2)
    ] == [1, 0]
    assert stocked.read(totals_spec.name).count() == initial_count
    assert_rows_equal(
        stocked.read(totals_spec.name),
        totals_spec.grouped(history.load_scored_alerts(stocked)),
    )
