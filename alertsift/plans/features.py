"""Plans that derive model features from alerts."""

from pyspark.sql import DataFrame, SparkSession

from alertsift.jobs import features as jobs
from alertsift.ml.deployed import load_deployed
from alertsift.operators import bursts, features, techniques
from alertsift.operators.skew import repartition_if_small
from alertsift.plans import inputs
from alertsift.sources.catalog import read_table
from alertsift.sources.warehouse import Warehouse


def refresh_rule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the table of rule, port and address features."""
    warehouse = Warehouse.fresh(spark, data_dir)
    jobs.refresh_rule_features(warehouse)
    return warehouse.read(jobs.FEATURES)


def refresh_service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the wide table of service features."""
    warehouse = Warehouse.fresh(spark, data_dir)
    jobs.refresh_service_features(warehouse)
    return warehouse.read(jobs.SERVICE_FEATURES)


def update_burst_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hourly activity counts to the feature table and return them."""
    warehouse = Warehouse.fresh(spark, data_dir)
    jobs.refresh_rule_features(warehouse)
    return jobs.update_burst_features(warehouse).rows.select(
        "id", *bursts.BURST_FEATURES
    )


def ip_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's source and destination IPs as numeric values and private-range flags."""
    events = inputs.read_repartitioned_events(spark, data_dir)
    return features.with_endpoint_features(events).select(
        "id", *features.ADDRESS_FEATURES
    )


def online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online model's features for each staged alert, before missing values are imputed."""
    feature_names = load_deployed(spark, data_dir, "online")["online"].features
    return features.online_features(
        repartition_if_small(read_table(spark, data_dir, "alert_staging"), "id"),
        feature_names,
    )


def enrich_techniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's attack technique, plus two flags for missing or incomplete lookup entries."""
    enriched = techniques.with_techniques(
        inputs.events(spark, data_dir), read_table(spark, data_dir, "technique_lookup")
    )
    flags = (
        f"{techniques.missing_id()} AS missing_id",
        f"{techniques.missing_any()} AS missing_any",
    )
    return enriched.selectExpr("id", *techniques.TECHNIQUE_COLUMNS, *flags)


def approx_port_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destination ports per source and hour, an indicator of port scanning."""
    return bursts.approx_distinct_ports(inputs.events(spark, data_dir))
