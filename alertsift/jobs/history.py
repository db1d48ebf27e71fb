"""Queries historical alerts by time window or id, joined with their scores and labels."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from alertsift.functions.times import ALL_TIME, TimeWindow
from alertsift.operators.alerts import (
    ALERT_COLUMNS,
    to_alerts,
    with_labels,
    with_scores,
)
from alertsift.operators.keyed import BatchIds
from alertsift.operators.periods import during
from alertsift.session import run_concurrently
from alertsift.sources.catalog import ID_KEYED_TABLES
from alertsift.sources.scratch import truncate_lineage
from alertsift.sources.warehouse import RowFilter, Warehouse

log = logging.getLogger(__name__)


def organize(
    warehouse: Warehouse,
    num_buckets: int | None = None,
    names: Sequence[str] = ID_KEYED_TABLES,
) -> None:
    """Rewrite alerts, labels and scores once, so that reads prune initial data as effectively as incremental loads.

    With ``num_buckets``, the tables are also bucketed by id and join without a shuffle, even after later loads. Each
    load then writes one file per bucket and day, so bucketing is best for large loads and full-history reports.
    """
    if num_buckets is not None and num_buckets < 1:
        raise ValueError("a table needs at least one bucket")
    tables = [table for table in map(warehouse.table, names) if table.exists()]
    run_concurrently(
        warehouse.spark, *(partial(table.organize, num_buckets) for table in tables)
    )
    log.info("organized %s", ", ".join(table.name for table in tables))


def load_scored_alerts(
    warehouse: Warehouse, model: str = "published", window: TimeWindow = ALL_TIME
) -> DataFrame:
    """Inner join alerts with a model's scores, without id pruning. Intended for reports over long periods."""
    return with_scores(
        to_alerts(warehouse.table("alert_events").read(during(window))),
        warehouse.scores(model).read(),
    )


def alerts_during(
    warehouse: Warehouse, window: TimeWindow, model: str = "published"
) -> DataFrame:
    """Return the alerts in a time window, including late arrivals.

    The scan is pruned to the window's days, and the score and label lookups to the matching ids.
    """
    return _described(warehouse, during(window), model)


def alerts_with_ids(
    warehouse: Warehouse, ids: DataFrame, model: str = "published"
) -> DataFrame:
    """Return one row per stored alert whose id is in ``ids``. Unknown ids are ignored."""
    return _described(warehouse, BatchIds.of(ids).matching, model)


def _described(warehouse: Warehouse, row_filter: RowFilter, model: str) -> DataFrame:
    """Left join the alerts matching ``row_filter`` with their score, risk bucket and label."""
    # Checkpoint because the lookups below use the ids several times, and each use would rescan the history.
    alerts_df = truncate_lineage(
        to_alerts(warehouse.table("alert_events").read(row_filter))
    )
    id_filter = BatchIds.of(alerts_df).narrowed
    scored_df = with_scores(alerts_df, warehouse.scores(model).read(id_filter), "left")
    labelled_df = with_labels(
        scored_df, warehouse.table("alert_labels").read(id_filter), "left"
    )
    return labelled_df.select(
        *ALERT_COLUMNS, "risk_score", "risk_bucket", "is_important"
    )
