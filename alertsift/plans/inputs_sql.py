"""Shared DuckDB SQL fragments for the plans' reference queries. Business rules are reimplemented rather than imported."""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def valid_time(ts: str) -> str:
    parsed = f"try_strptime({ts}[:19], '%Y-%m-%dT%H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%S') = {ts}[:19] THEN {parsed} END"


def leading_integer(text: str) -> str:
    digits = f"regexp_extract({text}, '^ *([+-]?[0-9]+)', 1)"
    return f"CASE WHEN {text} = '' THEN NULL WHEN {digits} = '' THEN 0 ELSE try_cast({digits} AS INT) END"


def decimal_number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *') THEN try_cast({text} AS DOUBLE) END"


def bucket(score: str, critical: object, high: object, medium: object) -> str:
    return f"""CASE WHEN {score} >= {critical} THEN 'Critical' WHEN {score} >= {high} THEN 'High'
        WHEN {score} >= {medium} THEN 'Medium' ELSE 'Low' END"""


def union_score_stores(*models: str) -> str:
    return (
        "("
        + " UNION ALL ".join(
            f"SELECT '{model}' AS model, * FROM scores_{model}" for model in models
        )
        + ")"
    )


FOREST_STORES = union_score_stores("rf", "brf")
ALL_STORES = union_score_stores("rf", "brf", "published")
FOREST_NAMES = "(VALUES ('rf'), ('brf')) AS wanted(model)"
STORE_NAMES = "(VALUES ('rf'), ('brf'), ('published')) AS wanted(model)"

TRIAGE_COLUMNS = """id, rule_level, rule_description, srcip AS source_ip,
    CASE WHEN dstip <> '' THEN dstip WHEN agent_ip <> '' THEN agent_ip ELSE agent_name END AS destination_ip, ts"""
ALERTS = f"(SELECT {TRIAGE_COLUMNS} FROM alert_events)"
PUBLISHED_ALERTS = f"""(
    SELECT a.*, risk_score, risk_bucket, scored_at FROM {ALERTS} a JOIN scores_published USING (id))"""
LABELLED = "(SELECT * FROM alert_events JOIN alert_labels USING (id) WHERE is_important IN (0, 1))"
TIME_SPLIT = f"""(
    SELECT *, CASE WHEN row_number() OVER (ORDER BY ts NULLS LAST, id) <= count(*) OVER () * 4 // 5
        THEN 'train' ELSE 'test' END AS split
    FROM {LABELLED})"""


def cases(scored_alerts: str, also: str = "") -> str:
    return f"""
    SELECT strftime({valid_time("ts")}, '%Y-%m-%d %H:%M') AS minute, rule_description, source_ip, destination_ip,
        count(*) AS n, round(max(risk_score), 4) AS max_score, {bucket("max(risk_score)", 0.9, 0.7, 0.4)} AS bucket,
        max(ts) AS last_seen {also}
    FROM {scored_alerts} WHERE risk_score >= 0 GROUP BY ALL"""
