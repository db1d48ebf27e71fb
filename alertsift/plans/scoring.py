"""Score alerts with the deployed forest models, manage the score stores, and compute bucket cutoffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from alertsift.functions import buckets
from alertsift.functions.text import double
from alertsift.jobs import scoring
from alertsift.jobs.features import FEATURES, refresh_features
from alertsift.jobs.training import evaluate_stored_scores
from alertsift.ml.deployed import load_deployed
from alertsift.operators import quantiles, score_reports, triage
from alertsift.operators.groups import union_with_tag
from alertsift.operators.techniques import with_techniques
from alertsift.plans import inputs
from alertsift.sources.catalog import (
    FOREST_MODELS,
    SCORE_SCHEMA,
    SCORE_STORES,
    read_table,
)
from alertsift.sources.scratch import create_literal_df, new_scratch_path
from alertsift.sources.warehouse import Warehouse, WriteResult


def upsert_staged_scores(
    spark: SparkSession, data_dir: str, scored_at: str | None = None
) -> DataFrame:
    """Upsert staged scores into the published store and return the store. ``scored_at`` defaults to the current time."""
    warehouse = Warehouse.fresh(spark, data_dir)
    scoring.merge_staged_scores(
        warehouse, read_table(spark, data_dir, "alert_staging"), scored_at
    )
    return warehouse.scores("published").read()


def score_new_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each forest model's backlog, publish the balanced forest's scores, and return the new scores."""
    warehouse = Warehouse.fresh(spark, data_dir)
    refresh_features(warehouse)
    return _union_written_rows(
        spark, scoring.score_new(warehouse, warehouse.table(FEATURES))
    )


def evaluate_then_score_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each forest model's best threshold on labelled alerts, use it to bucket the backlog, and return the new scores."""
    warehouse = Warehouse.fresh(spark, data_dir)
    thresholds = evaluate_stored_scores(warehouse).selectExpr(
        "model", "best_thr AS recorded_thr"
    )
    refresh_features(warehouse)
    write_results = scoring.score_new(
        warehouse, warehouse.table(FEATURES), recorded_thresholds=True
    )
    medium_cutoff_expr = f"greatest({double(buckets.INCREMENTAL_CUTOFFS.medium)}, recorded_thr) AS medium_cutoff"
    new_scores = _union_written_rows(spark, write_results).join(
        broadcast(thresholds), "model"
    )
    return new_scores.selectExpr(
        "model",
        "id",
        "risk_score",
        "risk_bucket",
        "recorded_thr",
        medium_cutoff_expr,
        "scored_at",
    )


def _union_written_rows(
    spark: SparkSession, added: dict[str, WriteResult]
) -> DataFrame:
    if not added:
        return create_literal_df(spark, [], f"model string, {SCORE_SCHEMA}")
    return union_with_tag({model: result.rows for model, result in added.items()})


def rescore_all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all alerts and overwrite both forest models' stores, bucketing by each model's score quantiles."""
    warehouse = Warehouse.fresh(spark)
    scoring.rescore_all(
        warehouse,
        inputs.read_forest_features(spark, data_dir),
        load_deployed(spark, data_dir, *FOREST_MODELS),
    )
    return union_with_tag(
        {model: warehouse.scores(model).read() for model in FOREST_MODELS}
    )


def publish_scores_with_backup(
    spark: SparkSession, data_dir: str, model: str = "brf"
) -> DataFrame:
    """Publish a model's scores and return them along with the backup of the previously published scores."""
    warehouse = Warehouse.fresh(spark, data_dir)
    scoring.publish(warehouse, model)
    published = warehouse.scores("published").read()
    return union_with_tag(
        {
            "published": published,
            "backup": warehouse.scores(scoring.BACKUP_TABLE).read(),
        },
        "slot",
    )


def _load_events_with_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_techniques(
        inputs.read_repartitioned_events(spark, data_dir),
        read_table(spark, data_dir, "technique_lookup"),
    )


def score_table_to_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score all events with the batch model, allowing missing values, and export them as CSV."""
    model = load_deployed(spark, data_dir, "batch")["batch"]
    out = out or new_scratch_path(spark, "scores")
    passthrough_cols = ("id", "ts", "rule_description", "srcip")
    return scoring.export_scores(
        _load_events_with_techniques(spark, data_dir), model, out, keep=passthrough_cols
    ).rows


def score_table_strict(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score all events with the batch model, imputing missing values with medians, and export them with their techniques."""
    model = load_deployed(spark, data_dir, "batch")["batch"]
    out = out or new_scratch_path(spark, "scores")
    return scoring.export_scores_strict(
        _load_events_with_techniques(spark, data_dir), model, out
    ).rows


def quantile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's bucket cutoffs from the exact quantiles of its scores."""
    return quantiles.quantile_cutoffs(
        inputs.read_combined_scores(spark, data_dir, SCORE_STORES), SCORE_STORES
    )


def approx_quantile_cutoffs(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each store's bucket cutoffs with a quantile sketch, avoiding a full sort of large stores."""
    return quantiles.approx_quantile_cutoffs(
        inputs.read_combined_scores(spark, data_dir, SCORE_STORES),
        SCORE_STORES,
        rank_error,
    )


def bucket_by_ladder(
    spark: SparkSession, data_dir: str, model: str = "brf"
) -> DataFrame:
    """Bucket a model's stored scores using each of the five sets of cutoffs."""
    scores = inputs.read_combined_scores(spark, data_dir, [model])
    saved_models = read_table(spark, data_dir, "saved_models")
    threshold = (
        saved_models.where(saved_models.model == model)
        .selectExpr("max(best_thr)")
        .first()[0]
    )
    cutoffs_by_column = {
        "report_bucket": buckets.REPORT_CUTOFFS,
        "online_bucket": buckets.ONLINE_CUTOFFS,
        "anomaly_bucket": buckets.ANOMALY_CUTOFFS,
        "incremental_bucket": buckets.INCREMENTAL_CUTOFFS.raised_to(threshold),
        "quantile_bucket": quantiles.quantile_ladders(scores, [model])[model],
    }
    return score_reports.with_buckets(
        scores.select("id", "risk_score"), cutoffs_by_column
    )


def scoring_status(
    spark: SparkSession,
    data_dir: str,
    since: str | None = None,
    until: str | None = None,
) -> DataFrame:
    """Report each score store's freshness and number of unscored alerts."""
    alerts = inputs.alerts(spark, data_dir, since, until)
    return score_reports.scoring_status(
        alerts, inputs.read_score_stores(spark, data_dir, SCORE_STORES)
    )


def backlog_batch(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Return the next batch of alerts to score from those without a published score."""
    return triage.next_backlog_batch(
        inputs.alerts(spark, data_dir), inputs.read_score_store(spark, data_dir), size
    )
