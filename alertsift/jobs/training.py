"""Jobs for training, evaluating and publishing the supervised random forest models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from alertsift.functions.buckets import CUTOFF_QUANTILES
from alertsift.functions.text import quoted
from alertsift.functions.times import hour_key, utc_now
from alertsift.jobs import registry, scoring
from alertsift.ml.forest import BALANCED, WEIGHTED, Forest, ForestSettings, train_forest
from alertsift.ml.scoring import Model, score_rows
from alertsift.ml.splits import (
    TEST_FILTER,
    TRAIN_FILTER,
    TimeCut,
    feature_names,
    holdout_split,
    time_split,
)
from alertsift.ml.training_set import MAX_FIT_ROWS, prepare_training
from alertsift.operators import evaluation
from alertsift.operators.alerts import with_model_scores, with_labels
from alertsift.operators.bursts import LEAKY_FEATURES, alert_features
from alertsift.operators.groups import union_with_tag
from alertsift.session import run_concurrently
from alertsift.sources.catalog import FOREST_MODELS
from alertsift.sources.exports import write_report_csv
from alertsift.sources.scratch import (
    truncate_lineage,
    create_literal_df,
    pinned,
    temporary_folder,
)
from alertsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_FORESTS = {"rf": WEIGHTED, "brf": BALANCED}
DEFAULT_CALIBRATION = {"rf": "isotonic", "brf": "sigmoid"}
MIN_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class TrainingOptions:
    """Training configuration. A forest without an entry in ``calibration`` is left uncalibrated."""

    forests: Mapping[str, ForestSettings] = field(default_factory=DEFAULT_FORESTS.copy)
    calibration: Mapping[str, str] = field(default_factory=DEFAULT_CALIBRATION.copy)
    folds: int = 5
    drop: Sequence[str] = LEAKY_FEATURES
    time_column: str | None = None
    quantiles: Sequence[float] = CUTOFF_QUANTILES
    publish: str | None = "brf"
    max_rows: int | None = MAX_FIT_ROWS


@dataclass(frozen=True)
class TrainingRun:
    """The result of ``train_and_publish``. ``metrics`` and ``confusion`` are computed on the holdout set."""

    forests: Mapping[str, Forest]
    metrics: DataFrame
    confusion: DataFrame
    scores: DataFrame
    """One row per model and alert, with its split, label, score and risk bucket."""


def train_and_publish(
    warehouse: Warehouse,
    features_df: DataFrame,
    labels_df: DataFrame,
    options: TrainingOptions | None = None,
) -> TrainingRun:
    """Train calibrated forests, evaluate them on a holdout set, register them, rescore all alerts and publish one."""
    options = options or TrainingOptions()
    scoring.check_publishable(options.publish)
    spark = warehouse.spark
    model_names = list(options.forests)
    trained_at = utc_now()
    feature_cols = feature_names(features_df, options.drop, options.time_column)

    alerts_df = truncate_lineage(with_labels(features_df, labels_df, "left"))
    labelled_df = holdout_split(
        alerts_df.where("is_important IS NOT NULL"), options.time_column
    )
    all_splits_df = labelled_df.unionByName(
        alerts_df.where("is_important IS NULL").withColumn("split", lit("unlabelled"))
    )
    num_folds = max(options.folds, MIN_CALIBRATION_FOLDS)
    training_set = prepare_training(
        labelled_df.where(TRAIN_FILTER), feature_cols, num_folds, options.max_rows
    )

    def train_and_score(name: str) -> tuple[Forest, DataFrame]:
        model_path = registry.new_model_folder(warehouse, name)
        forest = train_forest(
            training_set,
            options.forests[name],
            model_path,
            options.calibration.get(name),
        )
        return forest, truncate_lineage(
            score_rows(all_splits_df, forest).select(
                "id", "split", "is_important", "risk_score"
            )
        )

    results = dict(
        zip(
            model_names,
            run_concurrently(
                spark, *(partial(train_and_score, name) for name in model_names)
            ),
        )
    )
    scores_by_model = {name: df for name, (_, df) in results.items()}
    test_predictions = union_with_tag(scores_by_model).where(TEST_FILTER)

    metrics_df = registry.record_metrics(
        warehouse,
        test_predictions,
        model_names,
        labelled_df.where(TRAIN_FILTER).count(),
        trained_at,
    )
    best_thresholds = {row.model: row.best_thr for row in metrics_df.collect()}
    forests = {
        name: replace(forest, threshold=best_thresholds[name])
        for name, (forest, _) in results.items()
    }
    cutoffs, confusion_df, *_ = run_concurrently(
        spark,
        lambda: scoring.replace_scores(warehouse, scores_by_model, options.quantiles),
        lambda: pinned(
            evaluation.confusion_counts(
                test_predictions, get_decision_thresholds(forests)
            )
        ),
        lambda: registry.record_importances(warehouse, forests, trained_at),
        lambda: registry.record_versions(warehouse, forests, trained_at),
    )
    for row in confusion_df.collect():
        log.info("%s on the test rows at %.4f: tp %d, fp %d, fn %d, tn %d", *row)
    if options.publish:
        scoring.publish(warehouse, options.publish)
    bucketed_scores = {
        name: df.selectExpr("*", f"{cutoffs[name].bucket()} AS risk_bucket")
        for name, df in scores_by_model.items()
    }
    return TrainingRun(
        forests, metrics_df, confusion_df, union_with_tag(bucketed_scores)
    )


def evaluate_stored_scores(
    warehouse: Warehouse, models: Sequence[str] = FOREST_MODELS
) -> DataFrame:
    """Evaluate the models' stored scores on the most recent 20% of labelled alerts and record the metrics."""
    labelled_df = with_labels(
        warehouse.read("alert_events").select("id", "ts"),
        warehouse.read("alert_labels"),
    )
    split_df = time_split(labelled_df)
    test_predictions = with_model_scores(
        split_df.where(TEST_FILTER),
        {name: warehouse.scores(name).read() for name in models},
    )
    return registry.record_metrics(
        warehouse,
        test_predictions,
        models,
        split_df.where(TRAIN_FILTER).count(),
        utc_now(),
    )


def get_decision_thresholds(models: Mapping[str, Model]) -> dict[str, float]:
    """Return each model's recorded threshold, falling back to the default."""
    default = evaluation.DEFAULT_THRESHOLD
    return {
        name: default if model.threshold is None else model.threshold
        for name, model in models.items()
    }


def load_holdout_features(events_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the features and labels of the time-based holdout set. Hours before the split are pruned at the scan."""
    split_point = TimeCut.of(with_labels(events_df, labels_df))
    if split_point.time:
        events_df = events_df.where(
            f"ts IS NULL OR ts >= {hour_key(quoted(split_point.time))}"
        )
    return split_point.apply(with_labels(alert_features(events_df), labels_df)).where(
        TEST_FILTER
    )


def predict_labelled(labelled_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return each model's score and the label for every row, in the format the evaluation operators expect."""
    return union_with_tag(
        scoring.score_with_models(labelled_df, models, keep=["is_important"])
    )


def export_reliability(
    test_predictions: DataFrame,
    models: Sequence[str],
    output_dir: str,
    num_bins: int = 10,
) -> DataFrame:
    """Write each model's reliability bins to ``<output_dir>/<model>`` as CSV and return the bins for all models."""
    bins_df = pinned(evaluation.reliability_bins(test_predictions, num_bins))
    write_tasks = (
        partial(
            write_report_csv,
            bins_df.where(col("model") == name).drop("model"),
            f"{output_dir}/{name}",
            "bin",
        )
        for name in models
    )
    run_concurrently(bins_df.sparkSession, *write_tasks)
    return bins_df


def cross_validate(
    labelled_df: DataFrame,
    feature_cols: Sequence[str],
    output_dir: str,
    forests: Mapping[str, ForestSettings] = DEFAULT_FORESTS,
    num_folds: int = 5,
    max_rows: int | None = MAX_FIT_ROWS,
) -> DataFrame:
    """Cross-validate uncalibrated forests on the same stratified folds.

    Reports are written to ``<output_dir>/folds`` and ``<output_dir>/summary``.
    """
    spark = labelled_df.sparkSession
    training_set = prepare_training(labelled_df, feature_cols, num_folds, max_rows)
    predicted_positive = f"risk_score >= {evaluation.DEFAULT_THRESHOLD}"
    confusion_exprs = {
        "tp": f"if({predicted_positive}, positives, 0)",
        "fp": f"if({predicted_positive}, n - positives, 0)",
        "fn": f"if({predicted_positive}, 0, positives)",
        "tn": f"if({predicted_positive}, 0, n - positives)",
    }

    def compute_confusion_counts(name: str) -> list[tuple]:
        with temporary_folder(spark, "forest") as model_path:
            counts_df = train_forest(
                training_set, forests[name], model_path
            ).held_out_counts(training_set)
            fold_rows = (
                counts_df.groupBy("fold")
                .agg(*(F.expr(f"sum({expr})") for expr in confusion_exprs.values()))
                .collect()
            )
        counts_by_fold = {fold: counts for fold, *counts in fold_rows}
        total = sum(map(sum, counts_by_fold.values()))
        return [
            (name, fold, total, *counts_by_fold.get(fold, [0] * len(confusion_exprs)))
            for fold in range(1, num_folds + 1)
        ]

    rows = [
        row
        for model_rows in run_concurrently(
            spark, *(partial(compute_confusion_counts, name) for name in forests)
        )
        for row in model_rows
    ]
    schema = "model string, fold int, total bigint, " + ", ".join(
        f"{name} bigint" for name in confusion_exprs
    )
    metric_exprs = (
        f"{sql} AS {name}" for name, sql in evaluation.precision_recall_f1().items()
    )
    results_df = create_literal_df(spark, rows, schema).selectExpr("*", *metric_exprs)
    summary_df = evaluation.summarize_folds(results_df)
    run_concurrently(
        spark,
        lambda: write_report_csv(results_df, f"{output_dir}/folds", "model", "fold"),
        lambda: write_report_csv(summary_df, f"{output_dir}/summary", "model"),
    )
    return results_df.join(summary_df.select("model", "f1_mean", "f1_std"), "model")
