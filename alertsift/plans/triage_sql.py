"""DuckDB SQL queries that define the expected results of the triage plans."""

from alertsift.plans.features_sql import forest_features
from alertsift.plans.ingest_sql import INGEST_ALERT_FEED
from alertsift.plans.inputs_sql import (
    ALERTS,
    ALL_STORES,
    PUBLISHED_ALERTS,
    TRIAGE_COLUMNS,
    cases,
    valid_time,
)
from alertsift.plans.scoring_sql import forest_scores_sql

_RISK_ORDER = "risk_score DESC NULLS LAST, ts DESC NULLS LAST, id"
_INVESTIGATION_TIME_FILTER = (
    "ts[:19] BETWEEN '2025-03-03T00:00:00' AND '2025-03-12T12:00:00'"
)


def _text_search_sql(pattern: str) -> str:
    return " OR ".join(
        f"{column} ILIKE {pattern}"
        for column in ("rule_description", "source_ip", "destination_ip")
    )


def _largest_cases_sql(scored_relation: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY n DESC, max_score DESC, minute NULLS FIRST, rule_description NULLS FIRST,
        source_ip NULLS FIRST, destination_ip NULLS FIRST)::INT AS rank, *
    FROM ({cases(scored_relation)}) QUALIFY rank <= 100"""


TRIAGE_CASES = _largest_cases_sql(PUBLISHED_ALERTS)

FEED_TO_CASES = f"""
WITH enlarged AS MATERIALIZED (
    SELECT *, false AS from_feed FROM alert_events
    UNION ALL BY NAME SELECT *, true AS from_feed FROM ({INGEST_ALERT_FEED})
), scored AS (
    SELECT {TRIAGE_COLUMNS}, from_feed, CASE WHEN kept.id IS NULL THEN fresh.risk_score ELSE kept.risk_score END
        AS risk_score
    FROM enlarged JOIN {forest_scores_sql(forest_features("enlarged"), "0", "brf")} fresh USING (id)
    LEFT JOIN scores_brf kept USING (id)
)
{cases("scored", ", count(*) FILTER (from_feed) AS n_new")}"""

DASHBOARD_REFRESH = "\nUNION ALL ".join(f"""(
    WITH scored AS (SELECT a.*, risk_score, risk_bucket FROM {ALERTS} a JOIN scores_{model} USING (id)),
    recent AS (SELECT * FROM scored WHERE ts[:19] BETWEEN '2025-03-12T02:00:00' AND '2025-03-12T03:00:00'),
    quality AS (
        SELECT avg(is_important) FILTER (risk_score >= 0.32) AS p,
            avg((risk_score >= 0.32)::INT) FILTER (is_important = 1) AS r
        FROM recent JOIN alert_labels USING (id) WHERE is_important IN (0, 1)
    )
    SELECT '{model}' AS model, count(*) AS total, round(avg(risk_score), 4) AS avg_score,
        count(*) FILTER (risk_bucket = 'Critical') AS n_critical, count(*) FILTER (risk_bucket = 'High') AS n_high,
        count(*) FILTER (risk_bucket = 'Medium') AS n_medium, count(*) FILTER (risk_bucket = 'Low') AS n_low,
        (SELECT count(*) FROM recent WHERE risk_score >= 0.32) AS surfaced,
        (SELECT p FROM quality) AS precision, (SELECT r FROM quality) AS recall,
        (SELECT 2 * p * r / nullif(p + r, 0) FROM quality) AS f1,
        (SELECT id FROM recent WHERE rule_level >= 1 ORDER BY {_RISK_ORDER} LIMIT 1) AS top_alert_id,
        (SELECT coalesce(source_ip, '(null)') FROM recent GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_source,
        (SELECT max(n) FROM ({cases("recent")})) AS top_case_size
    FROM scored)""" for model in ("rf", "brf", "published"))

DASHBOARD_DRILLDOWN = "\nUNION ALL ".join(f"""(
    WITH taken AS (
        SELECT a.*, risk_score, risk_bucket, scored_at FROM {ALERTS} a JOIN scores_{model} USING (id)
        WHERE risk_score >= 0.10 AND {_INVESTIGATION_TIME_FILTER}
    ), matching AS (SELECT * FROM taken WHERE risk_bucket = 'Low' AND ({_text_search_sql("'%SSH%'")}))
    SELECT '{model}' AS model, panel, rank, id, rule_level, rule_description, source_ip, destination_ip, ts,
        risk_score, risk_bucket, scored_at, minute, n, max_score, bucket, last_seen
    FROM (
        SELECT 'queue' AS panel, row_number() OVER (ORDER BY {_RISK_ORDER})::INT AS rank, *
        FROM matching WHERE rule_level >= 1 QUALIFY rank BETWEEN 51 AND 100
        UNION ALL BY NAME
        SELECT 'sources' AS panel, row_number() OVER (ORDER BY n DESC, source_ip)::INT AS rank, *
        FROM (SELECT coalesce(source_ip, '(null)') AS source_ip, count(*) AS n FROM matching GROUP BY 1)
        QUALIFY rank <= 10
        UNION ALL BY NAME SELECT 'cases' AS panel, * FROM ({_largest_cases_sql("taken")})
    ))""" for model in ("rf", "brf", "published"))

TRIAGE_QUEUE = f"""
SELECT row_number() OVER (ORDER BY {_RISK_ORDER})::INT AS rank, *
FROM {PUBLISHED_ALERTS} WHERE rule_level >= 1 QUALIFY rank <= 50"""

SEARCH_ALERTS = "\nUNION ALL ".join(
    f"""SELECT '{term}' AS search_text, row_number() OVER (ORDER BY {_RISK_ORDER})::INT AS rank, *
    FROM {PUBLISHED_ALERTS}
    WHERE rule_level >= 3 AND risk_score >= 0.02 AND {_INVESTIGATION_TIME_FILTER} AND ({_text_search_sql(f"'%{term}%'")})
    QUALIFY rank BETWEEN 11 AND 60"""
    for term in ("SSH", "100.64.%.1", "http_proxy")
)

FILTERED_ALERT_COUNTS = f"""
SELECT 'all' AS filter_name, count(*) AS n FROM alert_events
UNION ALL SELECT 'scored', count(*) FROM {PUBLISHED_ALERTS}
UNION ALL SELECT 'critical', count(*) FROM {PUBLISHED_ALERTS} WHERE risk_bucket = 'Critical'
UNION ALL SELECT 'surfaced', count(*) FROM {PUBLISHED_ALERTS} WHERE {_INVESTIGATION_TIME_FILTER} AND risk_score >= 0.32
UNION ALL SELECT 'search', count(*) FROM {ALERTS} WHERE {_INVESTIGATION_TIME_FILTER} AND ({_text_search_sql("'%ssh%'")})"""

RECENT_HIGH_RISK = f"""
SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, id) AS rank, * EXCLUDE (scored_at)
FROM {PUBLISHED_ALERTS} WHERE risk_bucket IN ('Critical', 'High')"""

ALERTS_WITH_SCORES = f"""
SELECT id, coalesce(strftime({valid_time("ts")}, '%Y-%m-%d %H:%M:%S'), ts) AS time_text, rule_level, rule_description,
    agent_name, source_ip, destination_ip, risk_score, risk_bucket, scored_at
FROM (SELECT {TRIAGE_COLUMNS}, agent_name FROM alert_events) LEFT JOIN scores_published USING (id)"""

MODEL_SCORES_WITH_EVENTS = f"""
SELECT model, id, coalesce(risk_score, score, pred_proba) AS score, coalesce(risk_bucket, bucket) AS bucket, scored_at,
    coalesce(actual, 0) AS actual, rule_id, rule_level, rule_description, srcip, dstip, agent_name, ts
FROM {ALL_STORES} LEFT JOIN alert_events USING (id)"""

TOP_SOURCES = f"""
SELECT row_number() OVER (ORDER BY n DESC, source_ip)::INT AS rank, *
FROM (SELECT coalesce(source_ip, '(null)') AS source_ip, count(*) AS n FROM {PUBLISHED_ALERTS} GROUP BY 1)
QUALIFY rank <= 10"""

REPEAT_OFFENDERS = """
SELECT grouped_by,
    row_number() OVER (PARTITION BY grouped_by ORDER BY n DESC, source_ip, rule_description NULLS FIRST)::INT AS rank,
    source_ip, rule_description, n
FROM (
    SELECT CASE grouping(rule_description) WHEN 1 THEN 'source' ELSE 'source_rule' END AS grouped_by,
        coalesce(srcip, '(missing)') AS source_ip, rule_description, count(*) AS n
    FROM alert_events GROUP BY GROUPING SETS ((source_ip), (source_ip, rule_description)) HAVING n > 1)
QUALIFY rank <= 10"""

TOP_ALERT_TYPES = """
SELECT 'count' AS ranked_by, row_number() OVER (ORDER BY count(*) DESC, rule_description NULLS FIRST)::INT AS rank,
    rule_description, count(*) AS n, NULL::DOUBLE AS max_score
FROM alert_events GROUP BY rule_description QUALIFY rank <= 10
UNION ALL
SELECT 'score', row_number() OVER (ORDER BY max(risk_score) DESC NULLS LAST, rule_description NULLS FIRST)::INT AS rank,
    rule_description, count(*), max(risk_score)
FROM alert_events JOIN scores_brf USING (id) GROUP BY rule_description QUALIFY rank <= 10"""

NOISY_RULES = """
SELECT rule_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, rule_id NULLS FIRST)::INT AS rank
FROM alert_events GROUP BY rule_id"""
