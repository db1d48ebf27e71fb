"""Test evaluation metrics against hand-computed expected values."""

import pytest

from alertsift.operators import evaluation, label_reports, ranking, triage
from alertsift.operators.alerts import to_alerts
from tests.support import assert_rows_equal, make_events_df

PREDICTION_SCHEMA = "model string, is_important int, risk_score double"
RANKING_SCHEMA = "method string, id string, sort_value double, is_important int"


def test_ranking_quality(frame):
    predictions_df = frame(
        PREDICTION_SCHEMA,
        *[
            ("mixed", 0, 0.1),
            ("mixed", 0, 0.4),
            ("mixed", 1, 0.35),
            ("mixed", 1, 0.8),
            ("mixed", 1, None),
        ],
        *[("tied", 0, 0.3), ("tied", 1, 0.3)],
        *[
            ("equal_f1", 1, 0.9),
            ("equal_f1", 0, 0.8),
            ("equal_f1", 0, 0.7),
            ("equal_f1", 1, 0.6),
        ],
        ("one_class", 1, 0.5),
    )
    assert_rows_equal(
        evaluation.ranking_quality(
            predictions_df, ["mixed", "tied", "equal_f1", "one_class", "absent"]
        ),
        [
            ("mixed", 4, 2, 0.75, 5 / 6, 0.8, 0.35, 0.1),
            ("tied", 2, 1, 0.5, 0.5, 2 / 3, 0.3, 0.5),
            ("equal_f1", 4, 2, 0.5, 0.75, 2 / 3, 0.6, 0.5),
            ("one_class", 1, 1, *[None] * 5),
            ("absent", 0, 0, *[None] * 5),
        ],
    )


def test_undefined_precision_is_null_in_threshold_metrics_and_zero_in_classification_report(
    frame,
):
    predictions_df = frame(
        f"{PREDICTION_SCHEMA}, ts string", ("m", 1, 0.1, "t"), ("m", 0, 0.2, "u")
    )
    assert_rows_equal(
        evaluation.threshold_metrics(predictions_df, ["m"]),
        [("m", 2, 0, 0, 1, None, 0.0, None, "t", "u")],
    )
    report_df = evaluation.classification_report(
        evaluation.confusion_counts(predictions_df, {"m": 0.5})
    )
    assert_rows_equal(
        report_df.select("label", "precision", "recall", "accuracy"),
        [
            ("0", 0.5, 1.0, 0.5),
            ("1", 0.0, 0.0, 0.5),
            ("macro", 0.25, 0.5, 0.5),
            ("weighted", 0.25, 0.5, 0.5),
        ],
    )


def test_score_of_one_falls_in_last_bin(frame):
    bins_df = evaluation.reliability_bins(
        frame(PREDICTION_SCHEMA, ("m", 1, 1.0), ("m", 0, 0.9), ("m", 0, 0.0))
    )
    assert_rows_equal(
        bins_df, [("m", 9, 2, 0.95, 0.5, 0.95), ("m", 0, 1, 0.0, 0.0, 0.05)]
    )


def test_ranking_breaks_ties_by_id_in_descending_lexicographic_order(frame):
    ranked_df = ranking.rank_candidates(
        frame(
            RANKING_SCHEMA,
            ("m", "10", 0.5, 1),
            ("m", "9", 0.5, 0),
            ("m", "99", None, 1),
        )
    )
    assert_rows_equal(
        ranked_df.select("id", "rank", "important_so_far"),
        [("9", 1, 0), ("10", 2, 1), ("99", 3, 2)],
    )


def test_top_k_count_rounds_half_to_even(frame):
    rows = [
        (method, str(n), float(n), 0)
        for method, size in (("baseline", 25), ("m", 35))
        for n in range(size)
    ]
    metrics_df = ranking.topk_metrics(frame(RANKING_SCHEMA, *rows), ["m", "absent"])
    assert_rows_equal(
        ranking.false_positive_reduction(metrics_df),
        [
            ("baseline", 2, 2, 1.0, None),
            ("m", 4, 4, 1.0, -1.0),
            ("absent", 0, 0, 0.0, 1.0),
        ],
    )


@pytest.mark.parametrize("share", [0, 1.5])
def test_topk_metrics_rejects_out_of_range_fraction(frame, share):
    with pytest.raises(ValueError):
        ranking.topk_metrics(frame(RANKING_SCHEMA), [], share)


def test_class_balance_without_labels(frame):
    assert_rows_equal(
        label_reports.class_balance(frame("is_important int")), [(0, 0, 0, 0.0)]
    )


def test_backlog_smaller_than_batch_size_has_no_duplicates(spark, frame):
    alerts_df = to_alerts(
        make_events_df(spark, {"ts": "3"}, {"ts": None}, {"ts": "2"}, {"ts": "9"})
    )
    batch_df = triage.next_backlog_batch(alerts_df, frame("id string", ("3",)), size=4)
    assert_rows_equal(
        batch_df.select("id", "side"),
        [("0", "newest"), ("2", "newest"), ("1", "oldest")],
    )
