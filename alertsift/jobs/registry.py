"""Model registry: tracks the versions, evaluation metrics and feature importances of trained models."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit

from alertsift.ml.deployed import find_deployed
from alertsift.ml.importances import feature_importances
from alertsift.ml.scoring import Model
from alertsift.operators.evaluation import DEFAULT_THRESHOLD, ranking_quality
from alertsift.operators.groups import union_with_tag
from alertsift.operators.keyed import last_per_key
from alertsift.session import run_concurrently
from alertsift.sources.files import Folder
from alertsift.sources.scratch import create_literal_df
from alertsift.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

_METRICS_SCHEMA = (
    "model string, n_train bigint, n_test bigint, pos_rate_test double, auc double, ap double, best_f1 double, "
    "best_thr double, previous_thr double, recorded_at string"
)
_VERSIONS_SCHEMA = "model string, trained_at string, location string, best_thr double, features array<string>, settings string"
_IMPORTANCES_SCHEMA = (
    "model string, feature string, importance double, rank int, trained_at string"
)


def _metrics_table(warehouse: Warehouse) -> Table:
    return warehouse.table("model_metrics", ["model"], _METRICS_SCHEMA)


def _versions_table(warehouse: Warehouse) -> Table:
    return warehouse.table("model_versions", ["model", "trained_at"], _VERSIONS_SCHEMA)


def new_model_folder(warehouse: Warehouse, model_name: str) -> str:
    """Return an unused absolute URI for a new model version."""
    models_dir = Folder(warehouse.spark, f"{warehouse.root}/models")
    return models_dir.uri(models_dir.new_subfolder(model_name).name)


def record_metrics(
    warehouse: Warehouse,
    test_predictions: DataFrame,
    models: Sequence[str],
    n_train: int,
    recorded_at: str,
) -> DataFrame:
    """Evaluate the models on their test predictions, upsert one metrics row per model and return those rows."""
    metrics_df = ranking_quality(test_predictions, models).selectExpr(
        "model",
        f"{n_train}L AS n_train",
        "n AS n_test",
        "try_divide(positives, n) AS pos_rate_test",
        *("auc", "ap", "best_f1", "best_thr", "previous_thr"),
    )
    return (
        _metrics_table(warehouse)
        .upsert(metrics_df.withColumn("recorded_at", lit(recorded_at)).coalesce(1))
        .rows
    )


def list_recorded_models(warehouse: Warehouse) -> DataFrame:
    """Return each model's latest metrics, newest first, with the feature list of its latest version, if any."""
    features_df = last_per_key(
        _versions_table(warehouse).read(), ["model"], "trained_at"
    ).select("model", "features")
    return (
        _metrics_table(warehouse)
        .read()
        .join(features_df, "model", "left")
        .orderBy(desc("recorded_at"), "model")
    )


def get_latest_threshold(
    warehouse: Warehouse, model: str, default: float | None = DEFAULT_THRESHOLD
) -> float | None:
    """Return the model's most recently recorded best-F1 threshold, or ``default`` if there is none."""
    row = _metrics_table(warehouse).read().where(col("model") == model).first()
    return default if row is None or row.best_thr is None else row.best_thr
