"""Incrementally maintained hourly activity counts per source IP and per source-destination pair.

Distinct counts are not additive, so a second table stores one row per source, hour and port, and only previously unseen
ports increment the count. This avoids collecting a scanner's ports in one task and lets any hour accept late data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.jobs.summaries import upsert_aggregates, summed
from alertsift.operators.bursts import select_source_activity
from alertsift.sources.layout import Layout
from alertsift.sources.warehouse import Warehouse

BURST_COUNTS_TABLE = "live_burst_counts"
PROBED_PORTS_TABLE = "probed_ports"
BURST_COLUMNS = ("scope", "hour_key", "srcip", "dstip", "n", "distinct_ports")

_KEY_COLUMNS = ("hour_key", "scope", "srcip", "dstip")


@dataclass(frozen=True)
class BurstTables:
    """Names of the source table and two derived tables. ``weight`` is a SQL expression for alerts per source row."""

    source: str = "alert_events"
    ports: str = PROBED_PORTS_TABLE
    counts: str = BURST_COUNTS_TABLE
    weight: str = "1"


def probed_ports(events_df: DataFrame) -> DataFrame:
    """Return the distinct numeric ports per source and hour, with an ``id`` that sorts by hour."""
    ports_df = (
        select_source_activity(events_df)
        .where("port IS NOT NULL")
        .select("hour_key", "srcip", "port")
        .distinct()
    )
    return ports_df.selectExpr(
        "to_json(array(hour_key, srcip, string(port))) AS id", "*"
    )


def compute_burst_counts(
    events_df: DataFrame, ports_df: DataFrame, weight: str = "1"
) -> DataFrame:
    """Count hourly events per source and per pair, plus hourly distinct ports per source from ``probed_ports`` rows."""
    scope_expr = (
        "explode(if(dstip IS NULL, array('source'), array('source', 'pair'))) AS scope"
    )
    alerts_df = (
        select_source_activity(events_df, f"{weight} AS alerts")
        .selectExpr("*", scope_expr)
        .selectExpr(
            "scope",
            "hour_key",
            "srcip",
            "if(scope = 'pair', dstip, NULL) AS dstip",
            "alerts",
            "0 AS ports",
        )
    )
    combined_df = alerts_df.union(
        ports_df.selectExpr("'source'", "hour_key", "srcip", "NULL", "0", "1")
    )
    return combined_df.groupBy(*BURST_COLUMNS[:4]).agg(
        expr("sum(alerts) AS n"),
        expr("if(scope = 'source', sum(ports), NULL) AS distinct_ports"),
    )


def update_burst_counts(
    warehouse: Warehouse, tables: BurstTables = BurstTables()
) -> None:
    """Update the counts with events stored since the last run. Each derived table resumes from its own last commit."""
    events_table = warehouse.table(tables.source).pinned()
    ports_table = warehouse.table(tables.ports)
    event_changes = events_table.changes(
        ports_checkpoint := ports_table.mark(events_table.name)
    )
    if event_changes.is_whole or event_changes.may_revise:
        ports_table.replace(
            probed_ports(events_table.read()), {events_table.name: event_changes.stamp}
        )
    elif event_changes.stamp != ports_checkpoint:
        ports_table.append(
            ports_table.lacking(probed_ports(event_changes.rows)),
            marks={events_table.name: event_changes.stamp},
        )

    counts_table = warehouse.table(
        tables.counts, _KEY_COLUMNS, layout=Layout.by_period("hour_key")
    )
    counts_checkpoint = counts_table.mark("reached") or {}
    event_changes, port_changes = (
        source.changes(counts_checkpoint.get(source.name))
        for source in (events_table, ports_table)
    )
    checkpoints = {
        "reached": {
            events_table.name: event_changes.stamp,
            ports_table.name: port_changes.stamp,
        }
    }
    if port_changes.is_whole:
        counts_table.replace(
            compute_burst_counts(events_table.read(), port_changes.rows, tables.weight),
            checkpoints,
        )
    elif checkpoints["reached"] != counts_checkpoint:
        increments_df = compute_burst_counts(
            event_changes.rows, port_changes.rows, tables.weight
        )
        upsert_aggregates(
            counts_table,
            _KEY_COLUMNS,
            increments_df,
            summed("n", "distinct_ports"),
            checkpoints,
        )
