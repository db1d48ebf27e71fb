"""Tests for the library's Spark ML pipeline stages and the wide model's two jobs. Rows and feed lines are synthetic."""

import json

import pytest
from alertsift.ml.scoring import score_rows
from alertsift.plans import ingest_sql, training
from tests.support import assert_matches_sql, assert_rows_equal, roc_auc

SCHEMA = "key int, level int, service string, label int"


@pytest.fixture(scope="module")
def rows(frame):
    """Return a DataFrame whose label is the XOR of level > 11 and service == "ssh"."""
    services = ["ssh", "web", "web", "dns", None]
    values = ((n, None if n % 50 == 7 else n % 16, services[n % 5]) for n in range(800))
    return frame(
        SCHEMA,
        *(
            (n, level, service, int(((level or 0) > 11) != (service == "ssh")))
            for n, level, service in values
        ),
    )


def test_wide_model_auc_calibration_and_feed_risk_buckets(spark, medium_dir):
    scored_df = training.train_then_score_feed(spark, medium_dir)
    test_pdf = scored_df.where("split = 'test'").toPandas()
    assert (
        len(test_pdf) >= 500
        and roc_auc(list(zip(test_pdf.is_important, test_pdf.risk_score))) >= 0.75
    )
    assert abs(test_pdf.risk_score.mean() - test_pdf.is_important.mean()) <= 0.06

    def f1(threshold):
        predicted_positive = test_pdf.risk_score >= threshold
        return (
            2
            * test_pdf.is_important[predicted_positive].sum()
            / (predicted_positive.sum() + test_pdf.is_important.sum())
        )

    best_threshold = max(sorted(set(test_pdf.risk_score)), key=f1)
    assert_rows_equal(scored_df.select("best_thr").distinct(), [(best_threshold,)])
    feed_df = scored_df.where("split = 'new'")
    assert_matches_sql(
        feed_df.select("id"),
        medium_dir,
        f"SELECT id FROM ({ingest_sql.INGEST_ALERT_FEED})",
    )
    cutoffs = {
        "Critical": 0.99,
        "High": 0.9,
        "Medium": max(0.5, best_threshold),
        "Low": 0,
    }
    assert all(
        row.risk_bucket == next(b for b in cutoffs if row.risk_score >= cutoffs[b])
        for row in feed_df.collect()
    )


def test_stacked_pipeline_ranks_held_out_alerts(spark, medium_dir):
    predictions = training.train_stacked_pipeline(spark, medium_dir, trees=30).collect()
    assert roc_auc([(row.is_important, row.probability) for row in predictions]) >= 0.75
    assert all(0 < row.anomaly_score <= 1 for row in predictions)
