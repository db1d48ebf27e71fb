"""DuckDB reference queries for the history plans."""

from alertsift.plans.ingest_sql import INGEST_ALERT_FEED
from alertsift.plans.inputs_sql import ALERTS, TRIAGE_COLUMNS
from alertsift.plans.streams_sql import STREAM_FEED_TO_DASHBOARD

LOAD_AND_QUERY_HISTORY = f"""
WITH history AS MATERIALIZED (
    SELECT * FROM {ALERTS} UNION ALL SELECT {TRIAGE_COLUMNS} FROM ({INGEST_ALERT_FEED})
), answers AS (
    SELECT 'hour' AS request, * FROM history WHERE ts[:19] BETWEEN '2025-03-15T03:00:00' AND '2025-03-15T04:00:00'
    UNION ALL SELECT 'week', * FROM history WHERE ts[:19] BETWEEN '2025-03-08T04:00:00' AND '2025-03-15T04:00:00'
    UNION ALL SELECT 'ids', * FROM history SEMI JOIN alert_staging USING (id)
)
SELECT answers.*, risk_score, risk_bucket, CASE WHEN is_important IN (0, 1) THEN is_important END AS is_important
FROM answers LEFT JOIN scores_published USING (id) LEFT JOIN alert_labels USING (id)"""

CASES_AFTER_LOADS = f"""
SELECT (row_number() OVER (ORDER BY n DESC, max_score DESC, minute NULLS FIRST, rule_description NULLS FIRST,
    source_ip NULLS FIRST, destination_ip NULLS FIRST))::INT AS rank, * EXCLUDE (n_new)
FROM ({STREAM_FEED_TO_DASHBOARD}) QUALIFY rank <= 100"""
