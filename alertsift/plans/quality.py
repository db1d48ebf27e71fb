"""Evaluate rule severity and stored model scores against analyst labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from alertsift.operators import evaluation, label_reports, ranking
from alertsift.operators.alerts import filter_valid_labels
from alertsift.operators.groups import union_with_tag
from alertsift.plans import inputs
from alertsift.plans.inputs import TimeBound
from alertsift.sources.catalog import FOREST_MODELS, SCORE_STORES
from alertsift.sources.exports import write_report_csv
from alertsift.sources.scratch import new_scratch_path, pinned


def class_balance(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Return the share of attacks among all valid labels and among those that match a stored alert."""
    labels_by_scope = {
        "labels": filter_valid_labels(inputs.labels(spark, data_dir)),
        "alerts": inputs.read_labelled_events(spark, data_dir, since, until),
    }
    return union_with_tag(
        {
            scope: label_reports.class_balance(df)
            for scope, df in labels_by_scope.items()
        },
        "scope",
    )


def labelled_alerts(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Return labelled alerts with their rule descriptions, for reviewing past triage decisions."""
    return inputs.read_labelled_events(spark, data_dir, since, until).select(
        "id", "rule_description", "is_important"
    )


def labels_by_level(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Count attacks and false positives per rule level."""
    return label_reports.labels_by_level(
        inputs.read_labelled_events(spark, data_dir, since, until)
    )


def score_by_class(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Return each forest model's mean score per label class."""
    return label_reports.score_by_class(
        inputs.read_labelled_scores(spark, data_dir, FOREST_MODELS, since, until)
    )


def top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external source IPs with the most confirmed attacks."""
    return label_reports.top_attackers(
        inputs.events(spark, data_dir), inputs.labels(spark, data_dir)
    )


def top_false_positive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules with the most alerts labelled as false positives."""
    return label_reports.top_false_positive_rules(
        inputs.events(spark, data_dir), inputs.labels(spark, data_dir)
    )


def _load_ranking_candidates(
    spark: SparkSession, data_dir: str, since: TimeBound, until: TimeBound
) -> DataFrame:
    labelled_events = inputs.read_labelled_events(spark, data_dir, since, until)
    return ranking.build_ranking_candidates(
        labelled_events, inputs.read_score_stores(spark, data_dir, FOREST_MODELS)
    )


def rank_labelled_alerts(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Rank labelled alerts by rule severity and by each forest model's score, with a cumulative attack count."""
    return ranking.rank_candidates(
        _load_ranking_candidates(spark, data_dir, since, until)
    )


def cumulative_recall(
    spark: SparkSession,
    data_dir: str,
    max_share: float = 0.20,
    step_pct: int = 1,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return recall at the top k% of each ranking, in whole-percent steps."""
    curve = ranking.cumulative_recall(
        _load_ranking_candidates(spark, data_dir, since, until),
        max_share,
        step_pct / 100,
    )
    return curve.selectExpr("method", "int(round(100 * k)) AS k_pct", "cut", "recall")


def review_budget_report(
    spark: SparkSession,
    data_dir: str,
    step: float = 0.005,
    max_share: float = 1.0,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return recall, precision, lift and false positive reduction for each ranking at every review budget."""
    return ranking.review_budgets(
        _load_ranking_candidates(spark, data_dir, since, until), max_share, step
    )


def topk_report(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.10,
    since: TimeBound = None,
    until: TimeBound = None,
    out: str | None = None,
) -> DataFrame:
    """Return top-k recall, precision and lift for each ranking, and export them as CSV."""
    metrics = pinned(
        ranking.topk_metrics(
            _load_ranking_candidates(spark, data_dir, since, until),
            FOREST_MODELS,
            share,
        )
    )
    method_order = array_position(
        lit([ranking.BASELINE, *FOREST_MODELS]), col("method")
    )
    write_report_csv(metrics, out or new_scratch_path(spark, "topk"), method_order)
    return metrics


def false_positive_reduction(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.10,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return each forest model's reduction in top-k false positives relative to the rule severity baseline."""
    metrics = ranking.topk_metrics(
        _load_ranking_candidates(spark, data_dir, since, until), FOREST_MODELS, share
    )
    return ranking.false_positive_reduction(metrics)


def recall_gain(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.15,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return each forest model's recall gain over the rule severity baseline at the same review budget."""
    return ranking.recall_gain(
        ranking.topk_metrics(
            _load_ranking_candidates(spark, data_dir, since, until),
            FOREST_MODELS,
            share,
        )
    )


def threshold_metrics(
    spark: SparkSession,
    data_dir: str,
    threshold: float = evaluation.OPERATING_THRESHOLD,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return precision, recall and F1 for each score store at the operating threshold."""
    predictions = inputs.read_labelled_scores(
        spark, data_dir, SCORE_STORES, since, until
    )
    return evaluation.threshold_metrics(predictions, SCORE_STORES, threshold)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forest model's precision and recall at every distinct score threshold."""
    return evaluation.precision_recall_curve(
        inputs.read_labelled_scores(spark, data_dir, FOREST_MODELS)
    )


def exact_ranking_quality(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Compute each store's exact ROC AUC, average precision and best threshold on the labelled alerts."""
    return evaluation.ranking_quality(
        inputs.read_labelled_scores(spark, data_dir, SCORE_STORES, since, until),
        SCORE_STORES,
    )


def approx_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's ROC AUC (within 0.005) and average precision (within 0.01) for low-cost continuous monitoring."""
    return evaluation.approx_ranking_quality(
        inputs.read_labelled_scores(spark, data_dir, SCORE_STORES), SCORE_STORES
    )
