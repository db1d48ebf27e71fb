"""DuckDB SQL for the expected contents of each streaming sink after all input has been processed."""

from alertsift.plans.features_sql import EXACT_PORT_SPREAD, online_features
from alertsift.plans.ingest_sql import DELIVERED_ALERTS, INGEST_ALERT_FEED
from alertsift.plans.inputs_sql import (
    ALERTS,
    PUBLISHED_ALERTS,
    TRIAGE_COLUMNS,
    bucket,
    cases,
)
from alertsift.plans.monitoring_sql import ALERT_DELAYS, trend
from alertsift.plans.scoring_sql import forest_scores_sql


def _live_scores_sql(alerts_sql: str, fill_expr: str) -> str:
    return f"""
    SELECT id, risk_score, {bucket("risk_score", 0.95, 0.85, 0.5)} AS risk_bucket
    FROM {forest_scores_sql(f"({online_features(alerts_sql)})", fill_expr, "online")}"""


STREAM_INGEST_ALERTS = INGEST_ALERT_FEED

STREAM_INGEST_DELIVERIES = f"""
WITH RECURSIVE delivered AS MATERIALIZED ({DELIVERED_ALERTS}), admitted(id, arrived_ms) AS (
    SELECT id, min(arrived_ms) FROM delivered GROUP BY id
    UNION ALL
    SELECT id, min(delivered.arrived_ms) FROM admitted JOIN delivered USING (id)
    WHERE delivered.arrived_ms > admitted.arrived_ms + 24 * 3600 * 1000 GROUP BY id
)
SELECT delivered.* EXCLUDE (delivery_no) FROM delivered JOIN admitted USING (id, arrived_ms)
QUALIFY row_number() OVER (PARTITION BY id, arrived_ms ORDER BY delivery_no) = 1"""

STREAM_FEED_TO_SCORES = f"""
WITH loaded AS MATERIALIZED (SELECT {TRIAGE_COLUMNS} FROM ({INGEST_ALERT_FEED}))
SELECT * FROM loaded JOIN ({_live_scores_sql("loaded", "-1")}) USING (id)"""

# Omits scored_at because it is the processing time of each micro-batch.
LIVE_SCORES_WITHOUT_TIME = _live_scores_sql(
    f"(SELECT * FROM {ALERTS} ANTI JOIN scores_published USING (id))", "-1"
)

STREAM_FILL_STAGING_SCORES = f"""
WITH unscored AS (SELECT * EXCLUDE (risk_score, risk_bucket) FROM alert_staging WHERE risk_score IS NULL)
SELECT * FROM alert_staging WHERE risk_score IS NOT NULL
UNION ALL BY NAME SELECT * FROM unscored JOIN ({_live_scores_sql("unscored", "fill")}) USING (id)"""

STREAM_BURST_COUNTS = f"""
SELECT 'source' AS scope, hour_key, srcip, NULL::VARCHAR AS dstip, n, distinct_ports FROM ({EXACT_PORT_SPREAD})
UNION ALL
SELECT 'pair', ts[:13], srcip, dstip, count(*), NULL FROM alert_events
WHERE srcip <> '' AND ts IS NOT NULL AND dstip IS NOT NULL GROUP BY 2, 3, 4"""

STREAM_CLOSED_BURSTS = f"""
WITH alert_events AS MATERIALIZED (
    SELECT * FROM ({DELIVERED_ALERTS}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_ms, delivery_no) = 1
)
{STREAM_BURST_COUNTS}"""

STREAM_SCORE_TREND = trend("published", "minute")

STREAM_CASES = cases(PUBLISHED_ALERTS)

STREAM_FEED_TO_DASHBOARD = f"""
WITH alerts AS MATERIALIZED (
    SELECT *, false AS from_feed FROM {ALERTS}
    UNION ALL SELECT {TRIAGE_COLUMNS}, true FROM ({INGEST_ALERT_FEED})
), published AS (
    SELECT id, risk_score FROM scores_published
    UNION ALL SELECT id, risk_score
    FROM ({_live_scores_sql("(SELECT * FROM alerts ANTI JOIN scores_published USING (id))", "-1")})
)
{cases("(SELECT * FROM alerts JOIN published USING (id))", ", count(*) FILTER (from_feed) AS n_new")}"""

STREAM_ROLLUPS_FOLLOW_SCORES = f"""
WITH corrections AS (
    SELECT id, risk_score FROM alert_staging WHERE risk_score IS NOT NULL
), scores_final AS (
    SELECT * FROM corrections UNION ALL SELECT id, risk_score FROM scores_brf ANTI JOIN corrections USING (id)
)
SELECT 'case' AS panel, minute, rule_description, source_ip, destination_ip, n, NULL::DOUBLE AS avg_score, max_score,
    bucket, last_seen
FROM ({cases(f"(SELECT * FROM {ALERTS} JOIN scores_final USING (id))")})
UNION ALL
SELECT 'trend', time_bucket, NULL, NULL, NULL, n, avg_score, max_score, NULL, NULL FROM ({trend("final", "minute")})"""

STREAM_PAIRED_ALERTS = ALERT_DELAYS
