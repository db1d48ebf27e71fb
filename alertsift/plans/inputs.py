"""Table reads and joins shared across plans. ``since`` and ``until`` are the bounds of a ``TimeWindow``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alertsift.functions.times import TimeWindow
from alertsift.operators.alerts import (
    to_alerts,
    with_model_scores,
    with_labels,
    with_scores,
)
from alertsift.operators.bursts import FOREST_FEATURES, alert_features
from alertsift.operators.groups import union_with_tag
from alertsift.operators.skew import repartition_if_small
from alertsift.sources.catalog import read_table

TimeBound = str | None


def events(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    df = read_table(spark, data_dir, "alert_events")
    return df.where(TimeWindow(since, until).holds()) if since or until else df


def read_repartitioned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events, repartitioning small inputs to parallelize expensive per-row work."""
    return repartition_if_small(events(spark, data_dir), "id")


def alerts(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    return to_alerts(events(spark, data_dir, since, until))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_labels")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "alert_lines"), "line_no")


def read_score_store(
    spark: SparkSession, data_dir: str, model: str = "published"
) -> DataFrame:
    return read_table(spark, data_dir, f"scores_{model}")


def read_score_stores(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> dict[str, DataFrame]:
    return {model: read_score_store(spark, data_dir, model) for model in models}


def read_combined_scores(
    spark: SparkSession, data_dir: str, models: Sequence[str]
) -> DataFrame:
    return union_with_tag(read_score_stores(spark, data_dir, models))


def read_scored_alerts(
    spark: SparkSession,
    data_dir: str,
    model: str,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Read alerts inner-joined with one model's score store."""
    return with_scores(
        alerts(spark, data_dir, since, until), read_score_store(spark, data_dir, model)
    )


def read_scored_alerts_by_model(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str],
    value_col: str,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Inner-join alerts with ``value_col`` from each score store, returning one row per ``model`` and alert."""
    return with_model_scores(
        alerts(spark, data_dir, since, until),
        read_score_stores(spark, data_dir, models),
        [value_col],
    )


def read_labelled_events(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    return with_labels(events(spark, data_dir, since, until), labels(spark, data_dir))


def read_labelled_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str],
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Inner-join labelled alerts with each score store, returning one row per ``model`` and alert."""
    return with_model_scores(
        read_labelled_events(spark, data_dir, since, until),
        read_score_stores(spark, data_dir, models),
    )


def read_forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id``, ``ts`` and the supervised forest models' features for all alerts."""
    return alert_features(events(spark, data_dir)).selectExpr(
        "id", "ts", *FOREST_FEATURES
    )


def read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_labels(read_forest_features(spark, data_dir), labels(spark, data_dir))
