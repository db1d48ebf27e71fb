"""Names, schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from alertsift.sources.bucketing import get_bucket_count, read_bucketed

EVENT_TYPES = {
    "id": "string",
    "ts": "string",
    "agent_ip": "string",
    "agent_name": "string",
    "agent_id": "string",
    "manager_name": "string",
    "srcip": "string",
    "dstip": "string",
    "data_id": "string",
    "rule_firedtimes": "int",
    "rule_mail": "int",
    "rule_level": "int",
    "rule_description": "string",
    "rule_groups": "array<string>",
    "rule_id": "string",
    "location": "string",
    "decoder_parent": "string",
    "decoder_name": "string",
    "full_log": "string",
    "raw_timestamp": "string",
    "srcport": "string",
    "dstport": "string",
    "proto": "string",
}
SCORE_COLUMNS = ("id", "risk_score", "risk_bucket", "scored_at")
SCORE_SCHEMA = "id string, risk_score double, risk_bucket string, scored_at string"
_LEGACY_SCORE_SCHEMA = f"{SCORE_SCHEMA}, score double, bucket string, pred_proba double, pred_class int, actual int"

SCHEMAS = {
    "alert_events": ", ".join(
        f"{name} {data_type}" for name, data_type in EVENT_TYPES.items()
    ),
    "alert_lines": "line_no bigint, file_name string, line string",
    "alert_deliveries": "delivery_no bigint, arrived_ms bigint, line string",
    "sensor_lines": "sensor string, line string",
    "alert_bundles": "bundle_no bigint, body string",
    "alert_staging": (
        "id string, rule_level int, rule_description string, source_ip string, destination_ip string, ts string, "
        "risk_score double, risk_bucket string"
    ),
    "alert_labels": "id string, is_important int",
    "scores_rf": _LEGACY_SCORE_SCHEMA,
    "scores_brf": _LEGACY_SCORE_SCHEMA,
    "scores_published": _LEGACY_SCORE_SCHEMA,
    "scores_anomaly": SCORE_SCHEMA,
    "scores_online": SCORE_SCHEMA,
    "technique_lookup": (
        "desc_key string, technique_id string, tactic string, technique string, subtechnique string, "
        "technique_url string"
    ),
    "saved_models": (
        "model string, trained_at string, best_thr double, "
        "features array<struct<name string, fill double, classes array<string>>>, "
        "nodes array<struct<tree int, node int, feature string, threshold double, "
        "left_node int, right_node int, p double>>"
    ),
}

# "rf" is the class-weighted random forest and "brf" the balanced random forest. Dashboards read "published".
FOREST_MODELS = ("rf", "brf")
SCORE_STORES = (*FOREST_MODELS, "published")
# Dashboards can also display scores from the isolation forest and the online scorer.
DASHBOARD_STORES = (*SCORE_STORES, "anomaly", "online")

ID_KEYED_TABLES = (
    "alert_events",
    "alert_staging",
    "alert_labels",
    *(f"scores_{model}" for model in DASHBOARD_STORES),
)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet``. Known tables skip schema inference."""
    path = table_path(data_dir, table_name)
    if table_name in ID_KEYED_TABLES and (num_buckets := get_bucket_count(spark, path)):
        return read_bucketed(spark, [path], SCHEMAS[table_name], num_buckets)
    return (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    ).parquet(path)


def filter_and_limit(
    df: DataFrame, predicate: str | None = None, limit: int | None = None
) -> DataFrame:
    """Apply an optional SQL predicate and an optional row limit. A limit of zero or less is ignored."""
    df = df.where(predicate) if predicate else df
    return df.limit(limit) if limit and limit > 0 else df
