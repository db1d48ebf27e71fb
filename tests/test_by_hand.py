"""Test reports on small synthetic datasets against hand-computed expected values."""

import pytest

from alertsift.functions.times import TimeWindow
from alertsift.operators import (
    alerts,
    label_reports,
    parsing,
    profiling,
    ranking,
    score_reports,
    trends,
    triage,
)
from alertsift.operators.alerts import AlertFilter, to_alerts, with_labels, with_scores
from alertsift.operators.features import online_features
from alertsift.operators.groups import union_with_tag
from alertsift.sources.catalog import SCORE_SCHEMA
from tests.support import assert_rows_equal, make_events_df, make_lines_df


@pytest.fixture(scope="module")
def events(spark):
    columns = ("id", "ts", "rule_level", "rule_id", "rule_description", "srcip")
    rows = [
        ("a", "2025-03-01T10:00:59.9Z", 3, "7", "Nmap scan", "192.0.2.1"),
        ("b", "2025-03-01T10:00:59.9Z", 3, "7", "Nmap scan", "10.0.0.1"),
        ("c", "2025-03-01T11:01:00Z", 9, None, "login", "100.0.0.1"),
        ("d", "soon", None, None, None, None),
        ("e", None, 9, "10", "login", "host"),
    ]
    return make_events_df(spark, *(dict(zip(columns, row)) for row in rows))


@pytest.fixture(scope="module")
def scores(frame):
    """Return scores in which alert c is missing, alert d has a null score and one row has no matching alert."""
    rows = (
        ("a", 0.7, "High"),
        ("b", 0.7, "High"),
        ("d", None, None),
        ("e", 0.4, "Critical"),
        ("gone", 0.9, "high"),
    )
    return frame(SCORE_SCHEMA, *((*row, "now") for row in rows))


@pytest.fixture(scope="module")
def labels(frame):
    return frame(
        "id string, is_important int",
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 0),
        ("e", 0),
        ("gone", 2),
    )


def test_field_coverage_counts_each_distinct_object_once(spark):
    json_objects = (
        '{"id": "1", "data": {"srcip": "", "proto": "tcp"}}',
        '{"id": null, "data": "srcip", "ID": 0}',
    )
    lines_df = make_lines_df(
        spark, *json_objects, f" {json_objects[0]}\t", '["id"]', '{"id": "cut', ""
    )
    missing_fields = [
        ("data", name, 0, 0, 0.0) for name in ("dstip", "srcport", "dstport")
    ]
    assert_rows_equal(
        parsing.field_coverage(lines_df),
        [
            ("top", "id", 2, 1, 1.0),
            ("top", "ID", 1, 1, 0.5),
            ("top", "data", 2, 2, 1.0),
            ("data", "srcip", 1, 0, 0.5),
            ("data", "proto", 1, 1, 0.5),
            *missing_fields,
        ],
    )


def test_profile_counts_nulls_and_breaks_ties_by_smallest_value(frame):
    df = frame(
        "id string, ts string, risk_score double, risk_bucket string, source_ip string",
        ("a", None, 0.125, "Low", "x"),
        ("c", "2", 0.5, None, "x"),
        ("b", "2", None, None, "w"),
        ("d", "1", 1.0, "Low", None),
    )
    assert_rows_equal(
        profiling.profile_table(df, newest=1, top_addresses=2),
        [
            ("rows", None, 4, None),
            ("ts_min", "1", None, None),
            ("ts_max", "2", None, None),
            ("newest", "b", None, None),
            ("bucket", "Low", 2, None),
            ("bucket", "UNBUCKETED", 2, None),
            ("score", "avg", None, 0.542),
            ("score", "min", None, 0.125),
            ("score", "max", None, 1.0),
            ("score", "scored", 3, None),
            ("score", "unscored", 1, None),
            ("source_ip", "x", 2, None),
            ("source_ip", None, 1, None),
        ],
    )


def test_compare_trends_keeps_latest_hours_per_model(frame):
    scored_df = frame(
        "model string, ts string, risk_score double",
        ("rf", "2025-03-01T08:00:00Z", 0.9),
        ("rf", "2025-03-01T09:00:00Z", 0.25),
        ("rf", "2025-03-01T09:59:59Z", None),
        ("rf", "2025-03-01T10:00:00Z", None),
        ("brf", "2025-03-01T08:30:00Z", 0.5),
        ("brf", "2025-02-30T08:30:00Z", 0.75),
    )
    assert_rows_equal(
        trends.compare_trends(scored_df, ["rf", "brf"], limit=2),
        [
            ("", None, None, 0.75, 1),
            ("2025-03-01 08", None, None, 0.5, 1),
            ("2025-03-01 09", 0.25, 2, None, None),
            ("2025-03-01 10", None, 1, None, None),
        ],
    )


def test_repeat_offenders_excludes_single_occurrences(frame):
    rows = [
        ("x", "scan"),
        ("x", "login"),
        ("", "scan"),
        *[(None, None)] * 2,
        (None, "scan"),
    ]
    assert_rows_equal(
        triage.repeat_offenders(
            frame("source_ip string, rule_description string", *rows)
        ),
        [
            ("source", 1, "(missing)", None, 3),
            ("source", 2, "x", None, 2),
            ("source_rule", 1, "(missing)", None, 2),
        ],
    )


def test_scoring_status_counts_null_scores_and_includes_empty_tables(frame):
    schema = "id string, risk_score double, scored_at string"
    scores_by_model = {
        "rf": frame(schema, ("a", None, "9"), ("gone", 0.5, "10")),
        "brf": frame(schema),
    }
    status_df = score_reports.scoring_status(
        frame("id string", ("a",), ("b",), ("c",)), scores_by_model
    )
    assert_rows_equal(status_df, [("rf", 2, "9", 2), ("brf", 0, None, 3)])


def test_current_score_columns_take_precedence_over_legacy_columns(frame):
    schema = (
        f"{SCORE_SCHEMA}, score double, bucket string, pred_proba double, actual int"
    )
    scores_df = frame(
        schema,
        ("a", 0.0, "", "t", 0.5, "High", 0.6, 1),
        ("b", None, None, None, None, "Low", 0.6, None),
    )
    assert_rows_equal(
        alerts.normalize_score_columns(scores_df),
        [("a", 0.0, "", "t", 1), ("b", 0.6, "Low", None, 0)],
    )


def test_joins_keep_unscored_alerts_orphan_scores_and_duplicate_ids(
    events, scores, labels
):
    listing_df = (
        alerts.alert_listing(events, scores)
        .where("id > 'b'")
        .select("id", "time_text", "scored_at")
    )
    assert_rows_equal(
        listing_df,
        [("c", "2025-03-01 11:01:00", None), ("d", "soon", "now"), ("e", None, "now")],
    )
    enriched_df = alerts.with_event_details(scores, events).where("id > 'd'")
    assert_rows_equal(
        enriched_df.select("id", "rule_id"), [("e", "10"), ("gone", None)]
    )
    assert_rows_equal(
        alerts.filter_by_label(events, labels.union(labels), 0).select("id"),
        [("d",), ("e",)],
    )
    merged_df = alerts.merge_feeds(
        to_alerts(events), to_alerts(events).where("id = 'a'")
    )
    assert_rows_equal(merged_df.select("id"), list(zip("aabcde")))


def test_online_features_are_null_where_they_cannot_be_derived(events):
    features_df = online_features(
        to_alerts(events), ["is_nmap", "hour", "src_private", "kw_brute"]
    ).where("id > 'a'")
    expected = [
        ("b", 1, 10, 1),
        ("c", 0, 11, 0),
        ("d", 0, None, None),
        ("e", 0, None, None),
    ]
    assert_rows_equal(features_df, [(*row, None) for row in expected])


def test_stored_buckets_are_counted_verbatim_and_recomputed_buckets_use_thresholds(
    scores,
):
    tagged_df = union_with_tag({"m": scores})
    models = ["m", "empty"]
    expected_counts = [("High", 2, 1), (None, 1, 2), ("Critical", 1, 3), ("high", 1, 4)]
    assert_rows_equal(
        score_reports.bucket_counts(tagged_df).drop("model"), expected_counts
    )
    expected_distribution = [("Critical", 1), ("High", 2), ("Medium", 1), ("Low", 1)]
    assert_rows_equal(
        score_reports.score_distribution(tagged_df).drop("model"), expected_distribution
    )
    assert_rows_equal(
        score_reports.score_stats(tagged_df, models),
        [("m", 5, 0.675, 0.4, 0.9), ("empty", 0, None, None, None)],
    )
    assert_rows_equal(
        score_reports.score_summary(tagged_df, models)
        .where("risk_bucket IS NULL")
        .drop("risk_bucket"),
        [
            ("m", True, 5, 0.675, 0.4, 0.9),
            ("m", False, 1, None, None, None),
            ("empty", True, 0, None, None, None),
        ],
    )


def test_filter_bounds_are_inclusive(events, scores):
    filters = {
        "all": AlertFilter(),
        "scored": AlertFilter(scored_only=True),
        "from 0.7": AlertFilter(min_score=0.7),
        "whole second": AlertFilter(TimeWindow(until="2025-03-01T10:00:59")),
        "wildcard": AlertFilter(text="L_GIN", bucket="Critical"),
    }
    assert_rows_equal(
        triage.filtered_counts(to_alerts(events), scores, filters),
        list(zip(filters, [5, 4, 2, 2, 1])),
    )


def test_alert_volume_groups_missing_and_invalid_timestamps_into_null_bucket(events):
    hourly_counts = [
        ("hour", "2025-03-01 10", 2),
        ("hour", "2025-03-01 11", 1),
        ("hour", None, 2),
    ]
    assert_rows_equal(
        trends.alert_volume(events, ["hour", "day"]),
        [*hourly_counts, ("day", "2025-03-01", 3), ("day", None, 2)],
    )


def test_label_reports_by_level_class_source_and_rule(events, scores, labels):
    assert_rows_equal(
        label_reports.labels_by_level(with_labels(events, labels)),
        [(3, 2, 0), (9, 1, 1), (None, 0, 1)],
    )
    by_class_df = label_reports.score_by_class(
        with_labels(union_with_tag({"m": scores}), labels)
    )
    assert_rows_equal(by_class_df, [("m", 1, 0.7, 2), ("m", 0, 0.4, 2)])
    assert_rows_equal(
        label_reports.top_attackers(events, labels),
        [(1, "100.0.0.1", 1), (2, "192.0.2.1", 1)],
    )
    assert_rows_equal(
        label_reports.top_false_positive_rules(events, labels),
        [(1, None, 1), (2, "login", 1)],
    )


def test_rule_and_alert_rankings_break_ties_by_smallest_value(events, scores):
    scored_df = with_scores(to_alerts(events), scores)
    assert_rows_equal(
        triage.noisy_rules(events), [(None, 2, 1), ("7", 2, 2), ("10", 1, 3)]
    )
    assert_rows_equal(
        triage.recent_high_risk(scored_df).select("rank", "id"),
        [(1, "a"), (2, "b"), (3, "e")],
    )
    by_count = [("count", 1, "Nmap scan", 2, None), ("count", 2, "login", 2, None)]
    by_score = [("score", 1, "Nmap scan", 2, 0.7), ("score", 2, "login", 1, 0.4)]
    assert_rows_equal(
        triage.top_alert_types(to_alerts(events), scored_df, limit=2),
        by_count + by_score,
    )


def test_recall_gain_may_be_negative_and_is_null_for_baseline(frame):
    rows = [(ranking.BASELINE, 4, 0.5), ("rf", 4, 0.75), ("brf", 0, 0.0)]
    gains_df = ranking.recall_gain(
        frame("method string, topk_count long, recall double", *rows)
    )
    assert_rows_equal(
        gains_df, [(*row, gain) for row, gain in zip(rows, [None, 0.25, -0.5])]
    )
