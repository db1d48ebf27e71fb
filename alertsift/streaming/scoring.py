"""Streaming jobs that score alerts as they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from alertsift.functions.buckets import ONLINE_CUTOFFS, Ladder
from alertsift.jobs.scoring import to_score_records
from alertsift.ml.scoring import (
    MODEL_DEFAULT_IMPUTATION,
    SENTINEL_IMPUTATION,
    ImputationPolicy,
    Model,
    score_rows,
)
from alertsift.operators.features import with_online_features
from alertsift.operators.keyed import deduplicate_by_id
from alertsift.sources.scratch import cached
from alertsift.sources.warehouse import Table
from alertsift.streaming.runner import StreamOptions, start

Featurizer = Callable[[DataFrame], DataFrame]


def score_alert_batch(
    alerts: DataFrame,
    model: Model,
    ladder: Ladder,
    featurize: Featurizer = with_online_features,
) -> DataFrame:
    """Score a batch of alerts and return score store records. Features that can't be derived are imputed as -1."""
    return to_score_records(
        score_rows(featurize(alerts), model, SENTINEL_IMPUTATION), ladder
    )


def score_new_alerts(
    store: Table,
    model: Model,
    alerts: DataFrame,
    options: StreamOptions,
    ladder: Ladder = ONLINE_CUTOFFS,
    featurize: Featurizer = with_online_features,
) -> StreamingQuery:
    """Append a score for every incoming alert that is not in the store yet. Existing rows are left unchanged.

    ``alerts`` must have the triage schema, unless ``featurize`` derives the model's features from a different one.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            store.append(
                score_alert_batch(
                    deduplicate_by_id(store.lacking(batch_df)), model, ladder, featurize
                )
            )

    return start(alerts, write_batch, options)


def fill_staging_scores(
    target: Table,
    model: Model,
    staging: DataFrame,
    options: StreamOptions,
    ladder: Ladder = ONLINE_CUTOFFS,
    gaps: ImputationPolicy = MODEL_DEFAULT_IMPUTATION,
) -> StreamingQuery:
    """Upsert staged alerts by id, computing a risk score and bucket for those that arrive without a score."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(deduplicate_by_id(batch_df)) as staged_df:
            scored_df = score_rows(
                with_online_features(staged_df.where("risk_score IS NULL")), model, gaps
            )
            filled_df = scored_df.withColumn(
                "risk_bucket", expr(ladder.bucket())
            ).select(batch_df.columns)
            target.upsert(staged_df.where("risk_score IS NOT NULL").union(filled_df))

    return start(staging, write_batch, options)
