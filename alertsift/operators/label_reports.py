"""Reports on analyst labels by rule, source IP and model score."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.functions.text import quoted, ratio
from alertsift.operators.alerts import filter_by_label
from alertsift.operators.triage import most_frequent

_CLASS_COUNTS = (
    "count_if(is_important = 1) AS important",
    "count_if(is_important = 0) AS not_important",
)


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and the percentage of attacks. All values are 0 if there are no labels."""
    counts_df = labelled_df.selectExpr("count(*) AS total", *_CLASS_COUNTS)
    return counts_df.selectExpr(
        "*", f"bround({ratio('100 * important', 'total')}, 2) AS pct_important"
    )


def labels_by_level(labelled_df: DataFrame) -> DataFrame:
    """Count attacks and benign alerts per rule level, to show how well severity alone separates the classes."""
    return labelled_df.groupBy("rule_level").agg(*map(expr, _CLASS_COUNTS))


def score_by_class(labelled_scores: DataFrame) -> DataFrame:
    """Compute the mean score and alert count per model and label."""
    return labelled_scores.groupBy("model", "is_important").agg(
        expr("avg(risk_score) AS avg_score"), expr("count(*) AS n")
    )


def top_attackers(
    events: DataFrame, labels: DataFrame, limit: int = 10, internal_prefix: str = "10."
) -> DataFrame:
    """Return the source IPs with the most confirmed attacks, excluding the internal network."""
    external_df = events.where(f"NOT startswith(srcip, {quoted(internal_prefix)})")
    return most_frequent(filter_by_label(external_df, labels, 1), ["srcip"], limit)


def top_false_positive_rules(
    events: DataFrame, labels: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the rule descriptions with the most false positives."""
    return most_frequent(
        filter_by_label(events, labels, 0), ["rule_description"], limit
    )
