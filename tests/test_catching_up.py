"""Test that scores and summaries update incrementally without rescanning their inputs. All alerts are synthetic."""

from alertsift.jobs import history, summaries
from alertsift.jobs.scoring import score_new_rows
from alertsift.operators.triage import cases
from alertsift.sources.catalog import SCORE_COLUMNS, SCORE_SCHEMA
from tests.support import assert_rows_equal, make_events_df, count_input_rows

NUM_ALERTS = 1_000
TS = "2025-03-05T03:30:00Z"


def make_alerts_with_ids(spark, *ids):
    return make_events_df(spark, *({"id": alert_id, "ts": TS} for alert_id in ids))


def scores_for(alerts):
    return alerts.selectExpr(
        "id", "0.5D AS risk_score", "'Medium' AS risk_bucket", "'now' AS scored_at"
    )


def test_initial_scoring_reads_alerts_and_scores_once(spark, frame, warehouse):
    events_table = warehouse.table("alert_events")
    scores_table = warehouse.scores("published")
    events_table.append(
        make_alerts_with_ids(
            spark, *map(str, range(NUM_ALERTS)), "unrated", "twice", "twice", None
        )
    )
    existing_scores = [
        (alert_id, None, None, None)
        for alert_id in (*map(str, range(NUM_ALERTS)), "unrated", "unrated", None)
    ]
    scores_table.append(frame(SCORE_SCHEMA, *existing_scores))
    assert (
        count_input_rows(
            spark, lambda: score_new_rows(events_table, scores_table, scores_for)
        )
        < 2.5 * NUM_ALERTS
    )
    new_scores = [
        (alert_id, 0.5, "Medium", "now") for alert_id in ("twice", "twice", None)
    ]
    assert_rows_equal(
        scores_table.read().select(*SCORE_COLUMNS), [*existing_scores, *new_scores]
    )


def test_alerts_and_scores_in_same_increment_are_read_once(spark, warehouse):
    events_table = warehouse.table("alert_events")
    scores_table = warehouse.scores("published")
    summaries.update_cases(warehouse, scores_table)
    scores_table.append(
        scores_for(
            events_table.append(
                make_alerts_with_ids(spark, *map(str, range(NUM_ALERTS)))
            ).rows
        )
    )
    assert (
        count_input_rows(spark, lambda: summaries.update_cases(warehouse, scores_table))
        < 2.5 * NUM_ALERTS
    )
    assert_rows_equal(
        warehouse.read("cases").select("n", "n_new"), [(NUM_ALERTS, NUM_ALERTS)]
    )


def test_joins_alerts_and_scores_across_increments_with_duplicate_and_null_ids(
    spark, frame, warehouse
):
    events_table = warehouse.table("alert_events")
    scores_table = warehouse.scores("published")
    summary_specs = [summaries.CASES, summaries.hourly_totals_spec("published")]
    events_table.append(make_alerts_with_ids(spark, "alert first"))
    scores_table.append(frame(SCORE_SCHEMA, ("score first", 0.9, "High", "now")))
    summaries.update_summaries(warehouse, scores_table, summary_specs)
    events_table.append(
        make_alerts_with_ids(
            spark, "score first", "both", "unrated", "twice", "twice", "no score", None
        )
    )
    new_scores = [
        (alert_id, 0.5, "Medium", "now")
        for alert_id in ("alert first", "both", "twice", "twice", "no alert", None)
    ]
    scores_table.append(frame(SCORE_SCHEMA, *new_scores, ("unrated", None, None, None)))
    summaries.update_summaries(warehouse, scores_table, summary_specs)
    assert_rows_equal(
        warehouse.read("cases").drop("n_new"),
        cases(history.load_scored_alerts(warehouse)),
    )
    assert_rows_equal(
        warehouse.read("hourly_totals_published").select("n", "n_scores"), [(8, 7)]
    )
