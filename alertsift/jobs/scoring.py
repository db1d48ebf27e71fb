"""Jobs for batch scoring into the score stores, publishing scores and exporting scored tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from alertsift.functions.buckets import (
    ANOMALY_CUTOFFS,
    CUTOFF_QUANTILES,
    INCREMENTAL_CUTOFFS,
    Ladder,
)
from alertsift.functions.text import quoted
from alertsift.functions.times import utc_now
from alertsift.jobs.registry import available_models, get_latest_threshold
from alertsift.ml.isolation import fit_isolation_forest, scaled_to_unit_range
from alertsift.ml.scoring import (
    ANOMALY_IMPUTATION,
    STRICT_ZERO_IMPUTATION,
    ZERO_IMPUTATION,
    Model,
    fit_median_imputation,
    score_rows,
)
from alertsift.ml.splits import SEED
from alertsift.operators.features import RULE_FEATURES, with_endpoint_features
from alertsift.operators.groups import union_with_tag
from alertsift.operators.keyed import exclude_processed
from alertsift.operators.ordering import top_k
from alertsift.operators.quantiles import quantile_ladders
from alertsift.operators.techniques import REQUIRED_COLUMNS, with_missing_technique_flag
from alertsift.session import run_concurrently
from alertsift.sources.catalog import FOREST_MODELS, SCORE_COLUMNS, filter_and_limit
from alertsift.sources.exports import write_csv
from alertsift.sources.scratch import truncate_lineage
from alertsift.sources.warehouse import Table, Warehouse, WriteResult

log = logging.getLogger(__name__)

BACKUP_TABLE = "published_backup"


def to_score_records(
    scored_df: DataFrame, ladder: Ladder, scored_at: str | None = None
) -> DataFrame:
    """Project scored rows to the score store schema, with the same ``scored_at`` timestamp on every row."""
    timestamp_sql = quoted(scored_at or utc_now())
    return scored_df.selectExpr(
        "id",
        "risk_score",
        f"{ladder.bucket()} AS risk_bucket",
        f"{timestamp_sql} AS scored_at",
    )


def batch_scores(features: DataFrame, model: Model, ladder: Ladder) -> DataFrame:
    """Score feature rows and return them in the score store schema. Null inputs are imputed with 0."""
    return to_score_records(score_rows(features, model, STRICT_ZERO_IMPUTATION), ladder)


def check_publishable(model: str | None) -> None:
    """Fail fast if the model cannot be published. None is valid and disables publishing."""
    if model is not None and model not in FOREST_MODELS:
        raise ValueError(
            f"only {' or '.join(FOREST_MODELS)} can be published, not {model!r}"
        )


def publish(warehouse: Warehouse, model: str, backup: bool = True) -> None:
    """Atomically replace the published scores that dashboards read with one forest's scores, without copying data.

    The backup is committed first, so an interrupted run loses neither the old scores nor the new ones.
    """
    check_publishable(model)
    store = warehouse.scores(model)
    published_store = warehouse.scores("published")
    if not store.exists():
        raise FileNotFoundError(f"{model} has no scores to publish")
    if backup:
        warehouse.scores(BACKUP_TABLE).adopt(published_store, SCORE_COLUMNS)
    published_store.adopt(store, SCORE_COLUMNS)
    log.info("published the scores of %s", model)


def merge_staged_scores(
    warehouse: Warehouse, staging: DataFrame, scored_at: str | None = None
) -> WriteResult:
    """Upsert the producer-supplied scores of staged alerts into the published store."""
    scored_at_expr = f"{quoted(scored_at or utc_now())} AS scored_at"
    batch_df = staging.where("risk_score IS NOT NULL").selectExpr(
        "id", "risk_score", "risk_bucket", scored_at_expr
    )
    return warehouse.scores("published").upsert(batch_df)


def score_new_rows(
    source: Table,
    store: Table,
    score_fn: Callable[[DataFrame], DataFrame],
    limit: int | None = None,
) -> WriteResult:
    """Apply ``score_fn`` to the unscored rows added to ``source`` since the last call and append them to the store.

    With a ``limit``, at most that many rows are scored, lowest ids first. The rest are deferred to the next call.
    """
    changes = source.changes(last_offset := store.mark(source.name))
    if changes.stamp == last_offset:
        return WriteResult(store.read().select(*SCORE_COLUMNS).limit(0), 0)
    # On a full read, the source's ids cannot prune the store, so skip the extra pass that profiles and collects them.
    pending_df = (
        exclude_processed(changes.rows, store.read())
        if changes.is_whole
        else store.lacking(changes.rows)
    )
    offsets = {source.name: changes.stamp}
    if limit and pending_df.count() > limit:
        pending_df = top_k(pending_df, ["id"], limit)
        offsets = None
    result = store.append(score_fn(pending_df), marks=offsets)
    log.info("%s: %d alerts scored", store.name, result.count)
    return result


def score_new(
    warehouse: Warehouse,
    features: Table,
    model_names: Sequence[str] = FOREST_MODELS,
    ladder: Ladder = INCREMENTAL_CUTOFFS,
    batch_size: int | None = None,
    publish_model: str | None = "brf",
    recorded_thresholds: bool = False,
) -> dict[str, WriteResult]:
    """Incrementally score each model's unscored alerts, up to ``batch_size`` if given, then publish.

    Only a store's first run scans the full feature table. Later runs read just the rows written since.
    The Medium cutoff is raised to at least the model's own threshold or, with ``recorded_thresholds``, the latest one
    in the metrics table. If there is no such threshold, the cutoffs in ``ladder`` are used unchanged.
    """
    check_publishable(publish_model)
    models = available_models(warehouse, model_names)

    def append_scores(name: str) -> WriteResult:
        threshold = (
            get_latest_threshold(warehouse, name, None)
            if recorded_thresholds
            else models[name].threshold
        )
        score_fn = partial(
            batch_scores, model=models[name], ladder=ladder.raised_to(threshold)
        )
        return score_new_rows(features, warehouse.scores(name), score_fn, batch_size)

    results = dict(
        zip(
            models,
            run_concurrently(
                warehouse.spark, *(partial(append_scores, name) for name in models)
            ),
        )
    )
    if publish_model and warehouse.scores(publish_model).exists():
        publish(warehouse, publish_model, backup=False)
    return results


def replace_scores(
    warehouse: Warehouse,
    scores_by_model: Mapping[str, DataFrame],
    quantiles: Sequence[float] = CUTOFF_QUANTILES,
) -> dict[str, Ladder]:
    """Overwrite each model's store, assigning risk buckets by the quantiles of its new scores. Return the cutoffs."""
    cutoffs = quantile_ladders(
        union_with_tag(scores_by_model), list(scores_by_model), quantiles
    )
    scored_at = utc_now()
    write_tasks = (
        partial(
            warehouse.scores(name).replace,
            to_score_records(df, cutoffs[name], scored_at),
        )
        for name, df in scores_by_model.items()
    )
    for name, result in zip(
        scores_by_model, run_concurrently(warehouse.spark, *write_tasks)
    ):
        log.info("%s: %d scores stored with %s", name, result.count, cutoffs[name])
    return cutoffs


def rescore_all(
    warehouse: Warehouse,
    features: DataFrame,
    models: Mapping[str, Model],
    quantiles: Sequence[float] = CUTOFF_QUANTILES,
) -> dict[str, Ladder]:
    """Score every alert with every model in one pass over the features, and overwrite the models' stores."""
    return replace_scores(warehouse, score_with_models(features, models), quantiles)


def score_with_models(
    df: DataFrame, models: Mapping[str, Model], keep: Sequence[str] = ("id",)
) -> dict[str, DataFrame]:
    """Return one DataFrame per model with the ``keep`` columns and ``risk_score``, all backed by one checkpoint."""
    for name, model in models.items():
        df = score_rows(df, model, output=f"_score_{name}")
    scored_df = truncate_lineage(
        df.select(*keep, *(f"_score_{name}" for name in models))
    )
    return {
        name: scored_df.selectExpr(*keep, f"`_score_{name}` AS risk_score")
        for name in models
    }


def score_anomalies(
    warehouse: Warehouse,
    features: DataFrame,
    trees: int = 200,
    seed: int = SEED,
    store: str = "anomaly",
) -> WriteResult:
    """Fit an isolation forest on the rule features and upsert every alert's scaled score into a store."""
    input_df = truncate_lineage(features.selectExpr("id", *RULE_FEATURES))
    forest = fit_isolation_forest(
        input_df, RULE_FEATURES, ANOMALY_IMPUTATION, trees, seed=seed
    )
    scored_df = truncate_lineage(
        score_rows(input_df, forest, ANOMALY_IMPUTATION).select("id", "risk_score")
    )
    result = warehouse.scores(store).upsert(
        to_score_records(scaled_to_unit_range(scored_df), ANOMALY_CUTOFFS)
    )
    log.info("%s: %d alerts scored", store, result.count)
    return result


def export_scores(
    df: DataFrame,
    model: Model,
    path: str,
    where: str | None = None,
    limit: int | None = None,
    keep: Sequence[str] | None = None,
    score_column: str = "risk_score",
) -> WriteResult:
    """Score any alert table and export it to a CSV directory.

    Nulls and missing columns are imputed with 0, and unknown categories are encoded as -1.
    """
    features_df = with_missing_technique_flag(
        with_endpoint_features(_select_rows(df, where, limit)), strict=False
    )
    passthrough_cols = [
        f"`{name}`"
        for name in keep or df.columns
        if name in df.columns and name != score_column
    ]
    scored_df = score_rows(
        features_df, model, ZERO_IMPUTATION, score_column
    ).selectExpr(
        *passthrough_cols,
        f"`{score_column}`",
        f"{len(model.features)} AS feature_count",
        f"{quoted(model.location)} AS model_path",
    )
    return _export_csv(scored_df, path)


def export_scores_strict(
    df: DataFrame, model: Model, path: str, limit: int | None = None
) -> WriteResult:
    """Score a table and export it to a CSV directory.

    All of the model's input columns are required. Nulls are imputed with the table's medians.
    """
    features_df = with_missing_technique_flag(
        with_endpoint_features(_select_rows(df, None, limit)), strict=True
    )
    passthrough_cols = [
        name
        for name in ("id", "ts", "rule_description", *REQUIRED_COLUMNS)
        if name in df.columns
    ]
    return _export_csv(
        score_rows(
            features_df, model, fit_median_imputation(features_df, model)
        ).selectExpr(*passthrough_cols, "risk_score"),
        path,
    )


def _select_rows(df: DataFrame, where: str | None, limit: int | None) -> DataFrame:
    """Apply the filter and limit. A limit is non-deterministic, so its result is checkpointed before reuse."""
    selected_df = filter_and_limit(df, where, limit)
    return truncate_lineage(selected_df) if limit and limit > 0 else selected_df


def _export_csv(scored_df: DataFrame, path: str) -> WriteResult:
    result = WriteResult(scored_df, write_csv(scored_df, path))
    log.info("%d scored rows written to %s", result.count, path)
    return result
