"""End-to-end batch pipeline, from raw log lines to the case table."""

from functools import partial

from pyspark.sql import DataFrame

from alertsift.functions.buckets import INCREMENTAL_CUTOFFS
from alertsift.jobs import features, ingest, scoring
from alertsift.jobs.registry import available_models
from alertsift.jobs.summaries import update_cases
from alertsift.sources.field_map import STANDARD_MAP, FieldMap
from alertsift.sources.warehouse import Warehouse, WriteResult


def run_cycle(
    warehouse: Warehouse,
    lines_df: DataFrame,
    model: str = "brf",
    field_map: FieldMap = STANDARD_MAP,
) -> WriteResult:
    """Ingest lines, refresh features, score new alerts, publish, and update the cases. Returns the cases written.

    Each stage reads its source incrementally from its own last commit, so its cost scales with the batch rather than
    the full history. Rerunning after a failure at any stage completes the cycle without repeating committed work.
    """
    scoring.check_publishable(model)
    ingest.load_alert_lines(warehouse, lines_df, field_map)
    features.refresh_features(warehouse)
    store = warehouse.scores(model)
    if forest := available_models(warehouse, [model]).get(model):
        cutoffs = INCREMENTAL_CUTOFFS.raised_to(forest.threshold)
        score_fn = partial(scoring.batch_scores, model=forest, ladder=cutoffs)
        scoring.score_new_rows(warehouse.table(features.FEATURES), store, score_fn)
    if store.exists():
        scoring.publish(warehouse, model, backup=False)
    return update_cases(warehouse, store)
