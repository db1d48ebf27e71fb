"""Plans that load the alert history incrementally and query it."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from alertsift.functions.buckets import ONLINE_CUTOFFS
from alertsift.functions.times import TimeWindow
from alertsift.jobs import history
from alertsift.jobs.ingest import load_alert_lines
from alertsift.jobs.scoring import score_new_rows
from alertsift.ml.deployed import load_deployed
from alertsift.operators.alerts import to_alerts
from alertsift.operators.groups import union_with_tag
from alertsift.operators.ordering import split_by_range
from alertsift.operators.triage import cases, largest_cases
from alertsift.plans import inputs
from alertsift.session import run_concurrently
from alertsift.sources.catalog import read_table
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming.scoring import score_alert_batch

LOOKBACKS = {"hour": timedelta(hours=1), "week": timedelta(weeks=1)}


def load_and_query_history(
    spark: SparkSession, data_dir: str, until: str | None = None, loads: int = 3
) -> DataFrame:
    """Load the feed into the history, then query the hour and week up to ``until`` (default now) and the staged ids."""
    warehouse = Warehouse.fresh(spark, data_dir)
    end = datetime.fromisoformat(until) if until else datetime.now(UTC)
    history.organize(
        warehouse, names=["alert_events", "scores_published", "alert_labels"]
    )
    for batch in split_by_range(inputs.feed(spark, data_dir), "line_no", loads):
        load_alert_lines(warehouse, batch)

    queries = {
        name: partial(
            history.alerts_during,
            warehouse,
            TimeWindow((end - lookback).isoformat(), end.isoformat()),
        )
        for name, lookback in LOOKBACKS.items()
    }
    queries["ids"] = partial(
        history.alerts_with_ids, warehouse, read_table(spark, data_dir, "alert_staging")
    )
    return union_with_tag(
        dict(zip(queries, run_concurrently(spark, *queries.values()))), "request"
    )


def cases_after_loads(
    spark: SparkSession,
    data_dir: str,
    buckets: int = 8,
    loads: int = 2,
    limit: int = 100,
) -> DataFrame:
    """Load and score the feed into bucketed tables, then return the largest cases overall using a shuffle-free join."""
    warehouse = Warehouse.fresh(spark, data_dir)
    model = load_deployed(spark, data_dir, "online")["online"]
    events = warehouse.table("alert_events")
    published_scores = warehouse.scores("published")
    history.organize(warehouse, buckets, [events.name, published_scores.name])
    for batch in split_by_range(inputs.feed(spark, data_dir), "line_no", loads):
        load_alert_lines(warehouse, batch)
        score_new_rows(
            events,
            published_scores,
            lambda unscored: score_alert_batch(
                to_alerts(unscored), model, ONLINE_CUTOFFS
            ),
        )
    return largest_cases(cases(history.load_scored_alerts(warehouse)), limit)
