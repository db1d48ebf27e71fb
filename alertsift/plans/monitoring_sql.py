"""DuckDB SQL equivalents of the monitoring plans."""

from alertsift.plans.inputs_sql import (
    ALERTS,
    ALL_STORES,
    FOREST_STORES,
    STORE_NAMES,
    bucket,
    valid_time,
)

_TIME_BUCKET_FORMATS = {
    "minute": "%Y-%m-%d %H:%M",
    "hour": "%Y-%m-%d %H",
    "day": "%Y-%m-%d",
}
_SCORES_WITH_ALERT = f"(SELECT * FROM {ALL_STORES} SEMI JOIN alert_events USING (id))"


def trend(model: str, unit: str) -> str:
    return f"""
    SELECT strftime({valid_time("ts")}, '{_TIME_BUCKET_FORMATS[unit]}') AS time_bucket, round(avg(risk_score), 4) AS avg_score,
        round(max(risk_score), 4) AS max_score, count(*) AS n
    FROM alert_events JOIN scores_{model} USING (id) GROUP BY time_bucket"""


def _latest_trend_buckets(model: str, unit: str) -> str:
    return f"({trend(model, unit)} ORDER BY time_bucket DESC NULLS LAST LIMIT 200)"


ALERT_VOLUME = "\nUNION ALL ".join(
    f"""SELECT '{unit}' AS granularity, strftime({valid_time("ts")}, '{time_format}') AS time_bucket, count(*) AS n
    FROM alert_events GROUP BY time_bucket"""
    for unit, time_format in _TIME_BUCKET_FORMATS.items()
)

SCORE_TREND = "\nUNION ALL ".join(
    f"SELECT '{unit}' AS granularity, * FROM {_latest_trend_buckets('published', unit)}"
    for unit in _TIME_BUCKET_FORMATS
)

COMPARE_MODEL_TRENDS = f"""
SELECT coalesce(rf.time_bucket, brf.time_bucket, '') AS time_bucket, rf.avg_score AS avg_rf, rf.n AS count_rf,
    brf.avg_score AS avg_brf, brf.n AS count_brf
FROM {_latest_trend_buckets("rf", "hour")} rf FULL JOIN {_latest_trend_buckets("brf", "hour")} brf
    ON rf.time_bucket IS NOT DISTINCT FROM brf.time_bucket"""

BUCKET_COUNTS = f"""
SELECT model, risk_bucket, count(*) AS n,
    row_number() OVER (PARTITION BY model ORDER BY count(*) DESC, risk_bucket NULLS FIRST)::INT AS rank
FROM {_SCORES_WITH_ALERT} GROUP BY model, risk_bucket"""

SEVERITY_BREAKDOWN = f"""
SELECT model, severity, risk_bucket AS bucket, count(id) AS n,
    count(id) / nullif(sum(count(id)) OVER (PARTITION BY model), 0) AS share
FROM (SELECT model, unnest([1, 2, 3, 4]) AS severity, unnest(['Critical', 'High', 'Medium', 'Low']) AS risk_bucket
      FROM {STORE_NAMES})
LEFT JOIN {_SCORES_WITH_ALERT} USING (model, risk_bucket) GROUP BY model, severity, risk_bucket"""

SCORE_STATS = f"""
SELECT model, count(id) AS total, round(avg(risk_score), 4) AS avg_score, round(min(risk_score), 4) AS min_score,
    round(max(risk_score), 4) AS max_score
FROM {STORE_NAMES} LEFT JOIN {_SCORES_WITH_ALERT} USING (model) GROUP BY model"""

SCORE_DISTRIBUTION = f"""
SELECT model, {bucket("risk_score", 0.9, 0.7, 0.4)} AS bucket, count(*) AS n
FROM {FOREST_STORES} SEMI JOIN alert_events USING (id) GROUP BY 1, 2"""

_SCORE_AGGREGATES = """count(id) AS n, round(avg(risk_score), 4) AS avg_score, min(risk_score) AS min_score,
    max(risk_score) AS max_score"""

SCORE_SUMMARY = f"""
SELECT model, false AS is_total, risk_bucket, {_SCORE_AGGREGATES} FROM {ALL_STORES} GROUP BY model, risk_bucket
UNION ALL SELECT model, true, NULL, {_SCORE_AGGREGATES} FROM {STORE_NAMES} LEFT JOIN {ALL_STORES} USING (model) GROUP BY model"""

ALERT_DELAYS = f"""
SELECT a.*, risk_score, risk_bucket, scored_at,
    epoch_ms({valid_time("scored_at")}) - epoch_ms({valid_time("ts")}) AS delay_ms,
    CASE WHEN s.id IS NULL THEN 'unscored' WHEN delay_ms > 3600000 THEN 'late'
        WHEN delay_ms IS NOT NULL THEN 'on_time' ELSE 'untimed' END AS status
FROM {ALERTS} a LEFT JOIN scores_published s ON a.id = s.id"""

SCORING_DELAYS = f"""
SELECT strftime({valid_time("ts")}, '%Y-%m-%d %H') AS hour, count(*) AS n,
    count(*) FILTER (status = 'on_time') AS n_on_time, count(*) FILTER (status = 'late') AS n_late,
    count(*) FILTER (status = 'untimed') AS n_untimed, count(*) FILTER (status = 'unscored') AS n_unscored,
    max(delay_ms) AS longest_delay_ms,
    max(rule_level) FILTER (status IN ('late', 'unscored')) AS worst_level_kept_waiting
FROM ({ALERT_DELAYS}) GROUP BY 1"""
