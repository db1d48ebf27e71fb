"""Analyst-facing triage plans: cases, queues, searches and the top sources and rules by alert volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from alertsift.functions.times import TimeWindow
from alertsift.jobs.cycle import run_cycle
from alertsift.jobs.dashboard import (
    Page,
    build_panels,
    refresh_dashboard,
    load_scored_window,
)
from alertsift.jobs.scoring import score_anomalies
from alertsift.operators import alerts, triage
from alertsift.operators.alerts import ALERT_COLUMNS, AlertFilter
from alertsift.operators.evaluation import OPERATING_THRESHOLD
from alertsift.operators.features import rule_features
from alertsift.operators.groups import union_with_tag
from alertsift.plans import inputs
from alertsift.plans.inputs import TimeBound
from alertsift.sources.catalog import SCORE_COLUMNS, SCORE_STORES
from alertsift.sources.warehouse import Warehouse


def triage_cases(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    min_score: float = 0.0,
    limit: int = 100,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Group alerts into cases by rule, source, destination and minute, and return the largest to investigate first."""
    return triage.largest_cases(
        triage.cases(
            inputs.read_scored_alerts(spark, data_dir, model, since, until), min_score
        ),
        limit,
    )


def feed_to_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch cycle on the raw feed and return the rebuilt case table."""
    return run_cycle(
        Warehouse.fresh(spark, data_dir), inputs.feed(spark, data_dir)
    ).rows


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = SCORE_STORES,
    threshold: float = OPERATING_THRESHOLD,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Write the monitoring dashboard's panels for each model and return its summary tiles."""
    return refresh_dashboard(
        Warehouse.fresh(spark, data_dir), TimeWindow(since, until), models, threshold
    ).summary


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = SCORE_STORES,
    bucket: str | None = None,
    min_score: float | None = None,
    text: str | None = None,
    page: int = 1,
    page_size: int = Page.size,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return each model's queue page, top sources and cases for the given filters as a single DataFrame."""
    scored_df = load_scored_window(
        Warehouse.fresh(spark, data_dir), TimeWindow(since, until), models
    )
    panels = build_panels(
        scored_df,
        AlertFilter(text=text, bucket=bucket, min_score=min_score),
        Page(page, page_size),
    )
    combined_df = union_with_tag(
        {name: panels[name] for name in ("queue", "sources", "cases")}, "panel"
    )
    case_columns = ("minute", "n", "max_score", "bucket", "last_seen")
    return combined_df.select(
        "model", "panel", "rank", *ALERT_COLUMNS, *SCORE_COLUMNS[1:], *case_columns
    )


def anomaly_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish unsupervised anomaly scores and return them with each alert's queue rank and case statistics."""
    warehouse = Warehouse.fresh(spark, data_dir)
    score_anomalies(
        warehouse,
        rule_features(inputs.read_repartitioned_events(spark, data_dir)),
        store="published",
    )
    return triage.with_queue_rank_and_case_stats(
        inputs.alerts(spark, data_dir), warehouse.scores("published").read()
    )


def triage_queue(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    limit: int = 50,
    offset: int = 0,
    min_level: int = 1,
    text: str | None = None,
    bucket: str | None = None,
    min_score: float | None = None,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return a page of scored alerts, highest risk first."""
    predicate = AlertFilter(text=text, bucket=bucket, min_score=min_score).holds()
    scored_df = inputs.read_scored_alerts(spark, data_dir, model, since, until).where(
        predicate
    )
    return triage.triage_queue(scored_df, limit, offset, min_level)


def search_alerts(
    spark: SparkSession,
    data_dir: str,
    texts: Sequence[str] = ("%",),
    limit: int = 50,
    offset: int = 0,
    min_level: int = 1,
    min_score: float | None = None,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return a page of published alerts for each search term. Terms may contain the wildcards % and _."""
    predicate = AlertFilter(min_level=min_level, min_score=min_score).holds()
    scored_df = inputs.read_scored_alerts(
        spark, data_dir, "published", since, until
    ).where(predicate)
    return triage.search(scored_df, texts, limit, offset)


def filtered_alert_counts(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    text: str | None = None,
    threshold: float = OPERATING_THRESHOLD,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Count the alerts that match each dashboard filter."""
    window = TimeWindow(since, until)
    filters = {
        "all": AlertFilter(),
        "scored": AlertFilter(scored_only=True),
        "critical": AlertFilter(bucket="Critical"),
        "surfaced": AlertFilter(window, min_score=threshold),
        "search": AlertFilter(window, text=text),
    }
    return triage.filtered_counts(
        inputs.alerts(spark, data_dir),
        inputs.read_score_store(spark, data_dir, model),
        filters,
    )


def recent_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts published as Critical or High, newest first."""
    return triage.recent_high_risk(
        inputs.read_scored_alerts(spark, data_dir, "published")
    )


def alerts_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert with its published score, if any."""
    return alerts.alert_listing(
        inputs.events(spark, data_dir), inputs.read_score_store(spark, data_dir)
    )


def model_scores_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all score stores under a common schema, including legacy rows, and join each score to its alert."""
    scores = union_with_tag(
        {
            model: alerts.normalize_score_columns(
                inputs.read_score_store(spark, data_dir, model)
            )
            for model in SCORE_STORES
        }
    )
    return alerts.with_event_details(scores, inputs.events(spark, data_dir))


def top_sources(
    spark: SparkSession,
    data_dir: str,
    model: str = "published",
    limit: int = 10,
    text: str | None = None,
    bucket: str | None = None,
    min_score: float | None = None,
    since: TimeBound = None,
    until: TimeBound = None,
) -> DataFrame:
    """Return the sources with the most scored alerts."""
    predicate = AlertFilter(text=text, bucket=bucket, min_score=min_score).holds()
    return triage.top_sources(
        inputs.read_scored_alerts(spark, data_dir, model, since, until).where(
            predicate
        ),
        limit,
    )


def repeat_offenders(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Return the sources and source-rule pairs with recurring alerts, as candidates for blocking or tuning."""
    return triage.repeat_offenders(inputs.alerts(spark, data_dir, since, until))


def top_alert_types(
    spark: SparkSession, data_dir: str, since: TimeBound = None, until: TimeBound = None
) -> DataFrame:
    """Compare the most frequent alert types with those the balanced forest scores highest."""
    scored_df = inputs.read_scored_alerts(spark, data_dir, "brf", since, until)
    return triage.top_alert_types(
        inputs.alerts(spark, data_dir, since, until), scored_df
    )


def noisy_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rules by alert count."""
    return triage.noisy_rules(inputs.events(spark, data_dir))
