"""Plans with preset parameters for the March 2025 investigation. Use them as templates for your own saved views."""

from pyspark.sql import DataFrame, SparkSession

from alertsift.plans import history, scoring, triage

INVESTIGATION = {"since": "2025-03-03T00:00:00", "until": "2025-03-12T12:00:00"}


def search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the investigation's three searches, skipping the first ten results of each, which were already reviewed."""
    search_terms = ("SSH", "100.64.%.1", "http_proxy")
    return triage.search_alerts(
        spark,
        data_dir,
        search_terms,
        offset=10,
        min_level=3,
        min_score=0.02,
        **INVESTIGATION
    )


def filtered_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard counts filtered to the investigation's SSH alerts."""
    return triage.filtered_alert_counts(spark, data_dir, text="ssh", **INVESTIGATION)


def dashboard_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the investigation's SSH alerts in the Low bucket with a score of at least 0.1."""
    filters = {"bucket": "Low", "min_score": 0.10, "text": "SSH"}
    return triage.dashboard_drilldown(
        spark, data_dir, page=2, **filters, **INVESTIGATION
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monitoring page data for 02:00 to 03:00 on the last day of the investigation."""
    return triage.dashboard_refresh(
        spark, data_dir, since="2025-03-12T02:00:00", until="2025-03-12T03:00:00"
    )


def upsert_staged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged scores with a fixed ``scored_at`` timestamp so the result is reproducible."""
    return scoring.upsert_staged_scores(
        spark, data_dir, scored_at="2025-03-17T00:00:00Z"
    )


def load_and_query_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the history for the hour and the week ending at 04:00 on the feed's first day, and for the inbox alerts."""
    return history.load_and_query_history(spark, data_dir, until="2025-03-15T04:00:00")
