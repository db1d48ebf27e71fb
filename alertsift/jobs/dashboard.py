"""Builds the panels and summary metrics for one refresh of the monitoring dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.functions.text import double
from alertsift.functions.times import TimeWindow
from alertsift.jobs.summaries import (
    BUCKET_COUNTS,
    hourly_totals_spec,
    update_hourly_totals,
)
from alertsift.operators import trends, triage
from alertsift.operators.alerts import (
    AlertFilter,
    to_alerts,
    with_model_scores,
    with_labels,
)
from alertsift.operators.evaluation import OPERATING_THRESHOLD, threshold_metrics
from alertsift.operators.groups import fill_missing_groups, union_with_tag, union_all
from alertsift.operators.keyed import BatchIds
from alertsift.operators.periods import during
from alertsift.session import run_concurrently
from alertsift.sources.catalog import SCORE_COLUMNS, DASHBOARD_STORES, SCORE_STORES
from alertsift.sources.scratch import truncate_lineage
from alertsift.sources.warehouse import Warehouse, WriteResult


@dataclass(frozen=True)
class Dashboard:
    """One summary row per model, and the four panels as stored in the ``dashboard_*`` tables."""

    summary: DataFrame
    queue: DataFrame
    cases: DataFrame
    sources: DataFrame
    trend: DataFrame


@dataclass(frozen=True)
class Page:
    """Pagination settings for the triage queue. Pages are numbered from 1."""

    number: int = 1
    size: int = 50

    @property
    def offset(self) -> int:
        return self.size * (self.number - 1)


def _validate_models(models: Sequence[str]) -> None:
    if unknown := [name for name in models if name not in DASHBOARD_STORES]:
        raise ValueError(
            f"unknown models: {', '.join(unknown)}; choose from {', '.join(DASHBOARD_STORES)}"
        )


def load_scored_window(
    warehouse: Warehouse, window: TimeWindow, models: Sequence[str]
) -> DataFrame:
    """Inner join the window's alerts with each model's scores, returning one row per ``model`` and alert.

    The result is checkpointed so that all panels share a single join.
    """
    _validate_models(models)
    alerts_df = to_alerts(warehouse.table("alert_events").read(during(window)))
    ids = BatchIds.of(alerts_df)
    scores_by_model = {
        name: warehouse.scores(name).read(ids.narrowed) for name in models
    }
    return truncate_lineage(
        with_model_scores(alerts_df, scores_by_model, SCORE_COLUMNS[1:])
    )


def build_panels(
    scored_df: DataFrame, panel_filter: AlertFilter, page: Page
) -> dict[str, DataFrame]:
    """Build the four panels for each model. Bucket and text filters apply only to the queue and sources panels."""
    filtered_df = scored_df.where(panel_filter.holds())
    group_cols = ["model"]
    context_df = scored_df.where(replace(panel_filter, bucket=None, text=None).holds())
    return {
        "queue": triage.triage_queue(
            filtered_df, page.size, page.offset, by=group_cols
        ),
        "cases": triage.largest_cases(
            triage.cases(context_df, by=group_cols), by=group_cols
        ),
        "sources": triage.top_sources(filtered_df, by=group_cols),
        "trend": trends.latest_buckets(
            trends.score_trend(context_df, "hour", group_cols), by=group_cols
        ),
    }


def refresh_dashboard(
    warehouse: Warehouse,
    window: TimeWindow,
    models: Sequence[str] = SCORE_STORES,
    threshold: float = OPERATING_THRESHOLD,
    panel_filter: AlertFilter = AlertFilter(),
    page: Page = Page(),
) -> Dashboard:
    """Write the panels from ``build_panels`` for the window and compute the summary tiles, for all models at once."""
    _validate_models(models)

    def write_panels() -> tuple[DataFrame, BatchIds, list[WriteResult]]:
        scored_df = load_scored_window(warehouse, window, models)
        write_tasks = (
            partial(warehouse.table(f"dashboard_{name}", ["model"]).replace, panel_df)
            for name, panel_df in build_panels(scored_df, panel_filter, page).items()
        )
        batch_ids, *write_results = run_concurrently(
            warehouse.spark, lambda: BatchIds.of(scored_df), *write_tasks
        )
        return scored_df, batch_ids, write_results

    update_tasks = (partial(update_hourly_totals, warehouse, model) for model in models)
    window_df, ids, panel_results = run_concurrently(
        warehouse.spark, write_panels, *update_tasks
    )[0]
    queue_df, cases_df, sources_df, trend_df = (result.rows for result in panel_results)
    totals_df = union_with_tag(
        {model: hourly_totals_spec(model).table(warehouse).read() for model in models}
    )

    labelled_df = with_labels(
        window_df, warehouse.table("alert_labels").read(ids.narrowed)
    )
    metrics_df = threshold_metrics(labelled_df, models, threshold)
    tiles_df = union_all(
        [
            totals_df.groupBy("model").agg(
                expr("sum(n) AS total"),
                expr(
                    "round(try_divide(sum(score_sum), sum(n_scores)), 4) AS avg_score"
                ),
                *(expr(f"sum({name}) AS {name}") for name in BUCKET_COUNTS),
            ),
            window_df.groupBy("model").agg(
                expr(f"count_if(risk_score >= {double(threshold)}) AS surfaced")
            ),
            metrics_df.select("model", "precision", "recall", "f1"),
            queue_df.where(f"rank = {page.offset + 1}").selectExpr(
                "model", "id AS top_alert_id"
            ),
            sources_df.where("rank = 1").selectExpr("model", "source_ip AS top_source"),
            cases_df.where("rank = 1").selectExpr("model", "n AS top_case_size"),
        ]
    )
    merged_df = tiles_df.groupBy("model").agg(
        *(expr(f"max({name}) AS {name}") for name in tiles_df.columns[1:])
    )
    summary_df = fill_missing_groups(
        merged_df, models, zeros=["total", *BUCKET_COUNTS, "surfaced"]
    )
    return Dashboard(summary_df, queue_df, cases_df, sources_df, trend_df)
