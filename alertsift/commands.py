"""CLI commands for the jobs. Each takes the warehouse first; its remaining parameters become CLI arguments."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, replace
from typing import Literal

from pyspark.sql import DataFrame

from alertsift.functions.buckets import (
    CUTOFF_QUANTILES,
    INCREMENTAL_CUTOFFS,
    ONLINE_CUTOFFS,
    Ladder,
)
from alertsift.functions.times import TimeWindow, duration_ms
from alertsift.jobs import (
    features,
    feed_model,
    history,
    ingest,
    registry,
    scoring,
    training,
)
from alertsift.jobs.cycle import run_cycle
from alertsift.jobs.dashboard import Page, refresh_dashboard
from alertsift.jobs.snapshot import write_snapshot
from alertsift.jobs.views import register_views
from alertsift.ml.forest import BALANCED, WEIGHTED
from alertsift.ml.splits import SEED, TEST_FILTER, feature_names, holdout_split
from alertsift.ml.training_set import MAX_FIT_ROWS
from alertsift.operators import evaluation, profiling, triage
from alertsift.operators.alerts import AlertFilter, to_alerts, with_labels
from alertsift.operators.bursts import LEAKY_FEATURES
from alertsift.operators.delays import hourly_delays
from alertsift.operators.techniques import with_techniques
from alertsift.sources import feeds
from alertsift.sources.catalog import (
    FOREST_MODELS,
    SCHEMAS,
    SCORE_SCHEMA,
    SCORE_STORES,
    filter_and_limit,
)
from alertsift.sources.field_map import STANDARD_MAP, FieldMap
from alertsift.sources.scratch import create_literal_df
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming import ingest as live_ingest
from alertsift.streaming import scoring as live_scoring
from alertsift.streaming.dashboard import keep_dashboard
from alertsift.streaming.pairing import start_pairing_stream, paired_alerts
from alertsift.streaming.rollups import ROLLUPS, keep_rollups
from alertsift.streaming.runner import StreamOptions
from alertsift.streaming.windows import keep_closed_bursts

log = logging.getLogger(__name__)

Calibration = Literal["isotonic", "sigmoid"]
Publish = Literal["rf", "brf", "none"]


def _load_field_map(path: str | None) -> FieldMap:
    return FieldMap.load(path) if path else STANDARD_MAP


def _parse_publish_model(model: Publish) -> str | None:
    return None if model == "none" else model


def _stream_options(
    warehouse: Warehouse, name: str, trigger_interval: str | None
) -> StreamOptions:
    return StreamOptions(f"{warehouse.root}/_checkpoints/{name}", trigger_interval)


def load_alerts(
    warehouse: Warehouse,
    path: str,
    field_map: str | None = None,
    target: str = "alert_events",
) -> None:
    """Load JSON Lines alert files into the event table."""
    ingest.load_alert_lines(
        warehouse,
        feeds.read_feed_files(warehouse.spark, path),
        _load_field_map(field_map),
        target,
    )


def load_sensors(warehouse: Warehouse, path: str) -> None:
    """Load JSON Lines sensor files into the network event table."""
    ingest.load_sensor_lines(warehouse, feeds.read_sensor_files(warehouse.spark, path))


def load_bundles(warehouse: Warehouse, path: str) -> None:
    """Load multi-line alert export documents."""
    ingest.load_bundles(warehouse, feeds.read_bundle_files(warehouse.spark, path))


def archive(warehouse: Warehouse, path: str, out: str) -> None:
    """Deduplicate feed lines and write them, with their hashes, to a new folder."""
    ingest.archive_lines(feeds.read_feed_files(warehouse.spark, path), out)


def refresh_alerts(warehouse: Warehouse) -> None:
    """Add new events to the narrow alert table."""
    ingest.refresh_alerts(warehouse)


def refresh_features(warehouse: Warehouse) -> None:
    """Compute rule and burst features for new events, and update the affected hours."""
    features.refresh_features(warehouse)


def refresh_rule_features(warehouse: Warehouse) -> None:
    """Compute only the rule features for new events."""
    features.refresh_rule_features(warehouse)


def recount_bursts(warehouse: Warehouse, table: str = features.FEATURES) -> None:
    """Recompute a feature table's burst features for the hours that received new alerts."""
    features.update_burst_features(warehouse, table)


def refresh_service_features(
    warehouse: Warehouse, limit: int | None = None, model: str | None = None
) -> None:
    """Compute service features for new events, adding null columns for any other features the model expects."""
    expected_features = (
        registry.require_model(warehouse, model).features if model else ()
    )
    features.refresh_service_features(warehouse, limit, expected_features)


def train(
    warehouse: Warehouse,
    trees: int = WEIGHTED.trees,
    rf_depth: int = WEIGHTED.max_depth,
    brf_depth: int = BALANCED.max_depth,
    brf_min_leaf: int = BALANCED.min_leaf,
    folds: int = 5,
    rf_calibration: Calibration = "isotonic",
    brf_calibration: Calibration = "sigmoid",
    table: str = features.FEATURES,
    drop: Sequence[str] = LEAKY_FEATURES,
    time_column: str | None = None,
    quantiles: Sequence[float] = CUTOFF_QUANTILES,
    publish: Publish = "brf",
    max_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train, calibrate and evaluate both forests on a feature table, rescore all alerts and publish.

    Trees are fit on a sample of at most ``max_rows`` rows, or on all rows if ``max_rows`` is 0.
    """
    forests = {
        "rf": replace(WEIGHTED, trees=trees, max_depth=rf_depth),
        "brf": replace(
            BALANCED, trees=trees, max_depth=brf_depth, min_leaf=brf_min_leaf
        ),
    }
    calibration = {"rf": rf_calibration, "brf": brf_calibration}
    options = training.TrainingOptions(
        forests,
        calibration,
        folds,
        drop,
        time_column,
        quantiles,
        _parse_publish_model(publish),
        max_rows or None,
    )
    features_df = features.read_with_times(warehouse, table)
    return training.train_and_publish(
        warehouse, features_df, warehouse.read("alert_labels"), options
    ).metrics


def train_wide(
    warehouse: Warehouse, trees: int = WEIGHTED.trees, folds: int = 5
) -> DataFrame:
    """Train and register a calibrated forest on all training rows of the wide feature table, including text columns."""
    feed_model.train_wide_model(warehouse, replace(WEIGHTED, trees=trees), folds)
    return registry.list_recorded_models(warehouse)


def score_feed(
    warehouse: Warehouse, path: str, field_map: str | None = None
) -> DataFrame:
    """Load feed files and score the new alerts with the wide model."""
    return feed_model.score_feed(
        warehouse,
        feeds.read_feed_files(warehouse.spark, path),
        _load_field_map(field_map),
    ).rows


def cross_validate(
    warehouse: Warehouse,
    out: str,
    trees: int = WEIGHTED.trees,
    folds: int = 5,
    max_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Compare both forests by stratified cross-validation and write the results as CSV."""
    labelled_df = with_labels(
        warehouse.read(features.FEATURES), warehouse.read("alert_labels")
    )
    forests = {
        name: replace(params, trees=trees)
        for name, params in training.DEFAULT_FORESTS.items()
    }
    return training.cross_validate(
        labelled_df, feature_names(labelled_df), out, forests, folds, max_rows or None
    )


def evaluate(
    warehouse: Warehouse,
    out: str,
    models: Sequence[str] = FOREST_MODELS,
    table: str = features.FEATURES,
) -> DataFrame:
    """Evaluate the current models on the holdout set and write their reliability bins as CSV."""
    loaded_models = {name: registry.require_model(warehouse, name) for name in models}
    labelled_df = with_labels(
        features.read_with_times(warehouse, table), warehouse.read("alert_labels")
    )
    predictions_df = training.predict_labelled(
        holdout_split(labelled_df).where(TEST_FILTER), loaded_models
    )
    training.export_reliability(predictions_df, models, out)
    return evaluation.classification_report(
        evaluation.confusion_counts(
            predictions_df, training.get_decision_thresholds(loaded_models)
        )
    )


def record_metrics(
    warehouse: Warehouse, models: Sequence[str] = FOREST_MODELS
) -> DataFrame:
    """Evaluate the stored scores against the latest labels and record each model's best threshold."""
    return training.evaluate_stored_scores(warehouse, models)


def list_models(warehouse: Warehouse) -> DataFrame:
    """List the registered models with their metrics, newest first."""
    return registry.list_recorded_models(warehouse)


def score_new(
    warehouse: Warehouse,
    cutoffs: Sequence[float] = astuple(INCREMENTAL_CUTOFFS),
    batch_size: int | None = None,
    publish: Publish = "brf",
    table: str = features.FEATURES,
    recorded_thresholds: bool = False,
) -> None:
    """Score the alerts that each forest has not scored yet, then publish."""
    feature_table = warehouse.table(table)
    severity_cutoffs = Ladder(*cutoffs)
    scoring.score_new(
        warehouse,
        feature_table,
        FOREST_MODELS,
        severity_cutoffs,
        batch_size,
        _parse_publish_model(publish),
        recorded_thresholds,
    )


def rescore(
    warehouse: Warehouse,
    quantiles: Sequence[float] = CUTOFF_QUANTILES,
    table: str = features.FEATURES,
) -> None:
    """Rescore all alerts and overwrite both forests' score stores."""
    models = {name: registry.require_model(warehouse, name) for name in FOREST_MODELS}
    scoring.rescore_all(warehouse, warehouse.read(table), models, quantiles)


def score_anomalies(
    warehouse: Warehouse,
    trees: int = 200,
    seed: int = SEED,
    store: Literal["anomaly", "published"] = "anomaly",
) -> None:
    """Compute an unsupervised anomaly score for each alert."""
    scoring.score_anomalies(
        warehouse, warehouse.read(features.FEATURES), trees, seed, store
    )


def merge_staged(warehouse: Warehouse) -> None:
    """Merge the scores of staged alerts into the published store."""
    scoring.merge_staged_scores(warehouse, warehouse.read("alert_staging"))


def publish(
    warehouse: Warehouse, model: Literal["rf", "brf"], backup: bool = True
) -> None:
    """Publish one forest's score store for dashboards to read."""
    scoring.publish(warehouse, model, backup)


def export_scores(
    warehouse: Warehouse,
    out: str,
    model: str = "batch",
    table: str = "alert_events",
    where: str | None = None,
    limit: int | None = None,
    keep: Sequence[str] | None = None,
    score_column: str = "risk_score",
    lookup_csv: str | None = None,
    strict: bool = False,
) -> None:
    """Enrich a table with techniques, score it, and write it as CSV."""
    lookup_df = (
        feeds.read_technique_csv(warehouse.spark, lookup_csv)
        if lookup_csv
        else warehouse.read("technique_lookup")
    )
    enriched_df = with_techniques(warehouse.read(table), lookup_df)
    loaded_model = registry.require_model(warehouse, model)
    if strict:
        scoring.export_scores_strict(
            filter_and_limit(enriched_df, where), loaded_model, out, limit
        )
    else:
        scoring.export_scores(
            enriched_df, loaded_model, out, where, limit, keep, score_column
        )


def cycle(
    warehouse: Warehouse,
    path: str,
    model: Literal["rf", "brf"] = "brf",
    field_map: str | None = None,
) -> None:
    """Load feed files, refresh features, score, publish and update the cases."""
    run_cycle(
        warehouse,
        feeds.read_feed_files(warehouse.spark, path),
        model,
        _load_field_map(field_map),
    )


def dashboard(
    warehouse: Warehouse,
    since: str | None = None,
    until: str | None = None,
    models: Sequence[str] = SCORE_STORES,
    threshold: float = evaluation.OPERATING_THRESHOLD,
    bucket: str | None = None,
    min_score: float | None = None,
    text: str | None = None,
    page: int = 1,
    page_size: int = Page.size,
    panel: Literal["summary", "queue", "cases", "sources", "trend"] = "summary",
) -> DataFrame:
    """Refresh the monitoring dashboard with the given filters and show its summary or another panel."""
    alert_filter = AlertFilter(text=text, bucket=bucket, min_score=min_score)
    panels = refresh_dashboard(
        warehouse,
        TimeWindow(since, until),
        models,
        threshold,
        alert_filter,
        Page(page, page_size),
    )
    return getattr(panels, panel)


def window(
    warehouse: Warehouse,
    since: str | None = None,
    until: str | None = None,
    model: str = "published",
) -> DataFrame:
    """List the alerts in a time window with their scores and labels."""
    return history.alerts_during(warehouse, TimeWindow(since, until), model)


def look_up(
    warehouse: Warehouse, ids: Sequence[str], model: str = "published"
) -> DataFrame:
    """Look up alerts by ID across the full history, with their scores and labels."""
    return history.alerts_with_ids(
        warehouse, create_literal_df(warehouse.spark, zip(ids), "id string"), model
    )


def largest_cases(
    warehouse: Warehouse,
    since: str | None = None,
    until: str | None = None,
    model: str = "published",
    limit: int = 100,
) -> DataFrame:
    """Group the stored alerts in a time window into cases using the given model's scores, and list the largest."""
    return triage.largest_cases(
        triage.cases(
            history.load_scored_alerts(warehouse, model, TimeWindow(since, until))
        ),
        limit,
    )


def show(
    warehouse: Warehouse, table: str, where: str | None = None, limit: int | None = None
) -> DataFrame:
    """Show or export a stored table."""
    readers = {"alerts": ingest.read_alerts, "quarantine": ingest.read_quarantine}
    return filter_and_limit(
        readers[table](warehouse) if table in readers else warehouse.read(table),
        where,
        limit,
    )


def sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query against views of the tables and their common joins; SHOW VIEWS lists them."""
    register_views(warehouse)
    return warehouse.spark.sql(query)


def snapshot(warehouse: Warehouse, out: str, buckets: int = 256) -> None:
    """Write a bucketed snapshot to a new folder so plans can join alerts, labels and scores without a shuffle."""
    write_snapshot(warehouse, out, buckets)


def organize(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Optimize the initial history's layout for time-range scans and ID lookups; with buckets, also for joins on ID."""
    history.organize(warehouse, buckets)


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact a table fragmented by many small writes, and log the folders that it no longer uses."""
    target_table = warehouse.table(table)
    target_table.compact()
    for folder in target_table.unused_folders():
        log.info("unused: %s", folder)


def profile(warehouse: Warehouse, table: str) -> DataFrame:
    """Profile a stored table based on its available columns."""
    df = warehouse.read(table)
    log.info("%s: %s", table, profiling.describe_columns(df))
    return profiling.profile_table(df)


def watch_feed(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    field_map: str | None = None,
    model: str | None = None,
    store: Literal["published", "online"] = "published",
    lateness: str | None = None,
) -> None:
    """Load feed files as they arrive, optionally scoring with a model or deduplicating IDs within a lateness limit.

    Scoring into the published store also keeps the case table up to date.
    """
    if model and lateness:
        raise ValueError("choose either a model or a lateness limit")
    lines_df = feeds.read_feed_stream(warehouse.spark, folder, files_per_batch)
    mapping = _load_field_map(field_map)
    options = _stream_options(warehouse, "bounded-feed" if lateness else "feed", every)
    if lateness:
        query = live_ingest.load_alerts_with_bounded_memory(
            warehouse, lines_df, options, lateness, mapping
        )
    elif model and store == "published":
        loaded_model = registry.require_model(warehouse, model)
        query = keep_dashboard(warehouse, loaded_model, lines_df, options, mapping)
    elif model:
        loaded_model = registry.require_model(warehouse, model)
        query = live_ingest.load_and_score_alerts(
            warehouse, loaded_model, lines_df, options, mapping, store
        )
    else:
        query = live_ingest.load_alerts(warehouse, lines_df, options, mapping)
    query.awaitTermination()


def watch_scores(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    model: str = "online",
    cutoffs: Sequence[float] = astuple(ONLINE_CUTOFFS),
) -> None:
    """Score a Parquet stream of events and write the scores to the published store."""
    alerts_df = to_alerts(
        feeds.read_parquet_stream(
            warehouse.spark, folder, SCHEMAS["alert_events"], files_per_batch
        )
    )
    loaded_model = registry.require_model(warehouse, model)
    options = _stream_options(warehouse, "scores", every)
    store = warehouse.scores("published")
    live_scoring.score_new_alerts(
        store, loaded_model, alerts_df, options, Ladder(*cutoffs)
    ).awaitTermination()


def watch_staging(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    model: str = "online",
    cutoffs: Sequence[float] = astuple(ONLINE_CUTOFFS),
) -> None:
    """Upsert a Parquet stream of staged alerts into the staging table, filling in missing scores."""
    staged_df = feeds.read_parquet_stream(
        warehouse.spark, folder, SCHEMAS["alert_staging"], files_per_batch
    )
    loaded_model = registry.require_model(warehouse, model)
    options = _stream_options(warehouse, "staging", every)
    target = warehouse.table("alert_staging")
    live_scoring.fill_staging_scores(
        target, loaded_model, staged_df, options, Ladder(*cutoffs)
    ).awaitTermination()


def watch_rollups(
    warehouse: Warehouse,
    rollups: Sequence[str] = ROLLUPS,
    folder: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Keep the live case, trend and burst rollups in sync with all stored alerts and the current published scores.

    If a folder is given, Parquet events arriving in it are ingested first. Otherwise other jobs load the alerts.
    """
    spark = warehouse.spark
    name = "-".join(["rollups", *sorted(rollups), "fed" if folder else "following"])
    events_df = (
        feeds.read_parquet_stream(
            spark, folder, SCHEMAS["alert_events"], files_per_batch
        )
        if folder
        else None
    )
    options = _stream_options(warehouse, name, every)
    keep_rollups(
        warehouse, warehouse.scores("published"), events_df, options, rollups
    ).awaitTermination()


def watch_bursts(
    warehouse: Warehouse,
    folder: str,
    grace: str = "15 minutes",
    every: str | None = None,
) -> None:
    """Aggregate a Parquet stream of events without storing them, writing burst counts as each hourly window closes."""
    spark = warehouse.spark
    options = _stream_options(warehouse, "closed-bursts", every)
    events_df = feeds.read_parquet_stream(spark, folder, SCHEMAS["alert_events"])
    keep_closed_bursts(
        warehouse, events_df, options, duration_ms(spark, grace)
    ).awaitTermination()


def watch_pairs(
    warehouse: Warehouse,
    event_folder: str,
    score_folder: str,
    deadline: str = "1 hour",
    every: str | None = None,
) -> None:
    """Join separate Parquet streams of events and scores, and store the alerts whose score is overdue."""
    spark = warehouse.spark
    options = _stream_options(warehouse, "pairs", every)
    alerts_df = to_alerts(
        feeds.read_parquet_stream(spark, event_folder, SCHEMAS["alert_events"])
    )
    scores_df = feeds.read_parquet_stream(spark, score_folder, SCORE_SCHEMA)
    start_pairing_stream(
        warehouse, alerts_df, scores_df, options, duration_ms(spark, deadline)
    ).awaitTermination()


def scoring_delays(warehouse: Warehouse, deadline: str = "1 hour") -> DataFrame:
    """Report hourly counts of the alerts from watch-pairs that were scored on time, late or not at all."""
    return hourly_delays(
        paired_alerts(warehouse, duration_ms(warehouse.spark, deadline))
    )
