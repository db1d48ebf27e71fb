"""Exposes warehouse tables as temporary views for ad hoc SQL queries."""

from alertsift.operators import alerts
from alertsift.operators.groups import union_with_tag
from alertsift.sources.catalog import DASHBOARD_STORES
from alertsift.sources.warehouse import Warehouse


def register_views(warehouse: Warehouse) -> list[str]:
    """Register temporary views for each table's current snapshot and for common joins. Return the view names."""
    events_df = warehouse.read("alert_events")
    alerts_df = alerts.to_alerts(events_df)
    all_scores_df = union_with_tag(
        {
            model: alerts.normalize_score_columns(warehouse.scores(model).read())
            for model in DASHBOARD_STORES
        }
    )
    views = {name: warehouse.read(name) for name in warehouse.table_names()} | {
        "current_alerts": alerts.with_address_aliases(alerts_df),
        "alerts_and_inbox": alerts.merge_feeds(
            alerts_df, warehouse.read("alert_staging")
        ),
        "alerts_with_scores": alerts.alert_listing(
            events_df, warehouse.scores("published").read()
        ),
        "labelled_alerts": alerts.with_labels(
            alerts_df, warehouse.read("alert_labels")
        ),
        "all_scores": all_scores_df,
        "scores_with_events": alerts.with_event_details(all_scores_df, events_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"`{name}`")
    return sorted(views)
