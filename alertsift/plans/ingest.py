"""Plans that ingest and profile the raw feeds and stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from alertsift.jobs import ingest
from alertsift.operators import parsing, profiling, questionnaire
from alertsift.operators.alerts import merge_feeds
from alertsift.operators.groups import union_with_tag
from alertsift.operators.skew import repartition_if_small
from alertsift.plans import inputs
from alertsift.sources.catalog import read_table, table_path
from alertsift.sources.field_map import SENSOR_FIRST_MAP, FieldMap
from alertsift.sources.scratch import new_scratch_path
from alertsift.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROFILED_TABLES = (
    "alert_events",
    "alert_staging",
    "alert_labels",
    "scores_rf",
    "scores_brf",
    "scores_published",
)


def ingest_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into the existing events table and return the newly inserted alerts."""
    return ingest.load_alert_lines(
        Warehouse.fresh(spark, data_dir), inputs.feed(spark, data_dir)
    ).rows


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-file load report covering every line of the feed, without loading it."""
    return parsing.build_load_report(
        inputs.feed(spark, data_dir), inputs.events(spark, data_dir)
    )


def ingest_with_field_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed using the bundled field map, which prefers the network sensors' field names."""
    field_map = FieldMap.load(SENSOR_FIRST_MAP)
    return ingest.load_alert_lines(
        Warehouse.fresh(spark, data_dir), inputs.feed(spark, data_dir), field_map
    ).rows


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a load would quarantine, with rejection reasons to report to the upstream producer."""
    return parsing.collect_rejected_lines(
        parsing.parse_alert_lines(inputs.feed(spark, data_dir)), "file_name", "line_no"
    )


def archive_distinct_lines(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the deduplicated feed lines and return the archive's index."""
    return ingest.archive_lines(
        read_table(spark, data_dir, "alert_lines"),
        out or new_scratch_path(spark, "archive"),
    ).rows


def ingest_sensor_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load network sensor lines into a typed table that retains each raw line."""
    return ingest.load_sensor_lines(
        Warehouse.fresh(spark),
        repartition_if_small(read_table(spark, data_dir, "sensor_lines")),
    ).rows


def ingest_alert_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported alert documents, producing one row with a stable id per distinct record."""
    bundles = repartition_if_small(
        read_table(spark, data_dir, "alert_bundles"), "bundle_no"
    )
    return ingest.load_bundles(Warehouse.fresh(spark), bundles).rows


def materialize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the six-column alerts table used for triage."""
    warehouse = Warehouse.fresh(spark, data_dir)
    ingest.refresh_alerts(warehouse)
    return warehouse.read("alerts")


def merge_inbox_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and staged alerts into one feed."""
    return merge_feeds(
        inputs.alerts(spark, data_dir), read_table(spark, data_dir, "alert_staging")
    )


def feed_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are present in the feed, as a starting point for writing a field map."""
    return parsing.field_coverage(inputs.feed(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored table's size, time range, buckets, scores and most frequent addresses, and log its schema."""
    tables = {
        name: spark.read.parquet(table_path(data_dir, name)) for name in PROFILED_TABLES
    }
    for name, table in tables.items():
        log.info("%s: %s", name, profiling.describe_columns(table))
    return union_with_tag(
        {name: profiling.profile_table(table) for name, table in tables.items()},
        "table_name",
    )


def analyst_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each questionnaire response as analytic, intuitive or balanced."""
    responses = read_table(spark, data_dir, "analyst_survey")
    if responses.isEmpty():
        log.warning("the questionnaire has no responses")
    return questionnaire.analyst_styles(responses)
