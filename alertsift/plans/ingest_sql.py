"""DuckDB SQL equivalents of the ingest plans."""

from alertsift.plans.inputs_sql import ALERTS, WHITE_SPACE


def _json_documents(table: str, column: str) -> str:
    return f"""(
    SELECT *, CASE WHEN starts_with(text, '{{') AND json_valid(text) THEN text END AS doc
    FROM (SELECT *, trim({column}, {WHITE_SPACE}) AS text FROM {table}))"""


def _json_string(path: str) -> str:
    return f"json_extract_string(doc, '$.{path}')"


def _json_integer(path: str) -> str:
    type_expr = f"json_type(doc, '$.{path}')"
    return f"""CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT')
        OR {type_expr} = 'VARCHAR' AND regexp_full_match({_json_string(path)}, '[0-9]+') THEN try_cast({_json_string(path)} AS INT) END"""


def _first_non_empty(*paths: str) -> str:
    return (
        "coalesce("
        + ", ".join(f"nullif({_json_string(path)}, '')" for path in paths)
        + ")"
    )


def _first_non_null(*paths: str) -> str:
    return f"coalesce({', '.join(map(_json_string, paths))})"


_STRING_ID = (
    f"CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN {_json_string('id')} END"
)
_FEED = f"""(
    SELECT *, id IS NOT NULL AND line_no = min(line_no) OVER (PARTITION BY id)
        AND id NOT IN (SELECT id FROM alert_events) AS is_new
    FROM (SELECT *, nullif({_STRING_ID}, '') AS id FROM {_json_documents("alert_lines", "line")}))"""

_STANDARD_EVENT_COLUMNS = {
    "id": "id",
    "ts": _json_string("timestamp"),
    "agent_ip": _json_string("agent.ip"),
    "agent_name": _json_string("agent.name"),
    "agent_id": _json_string("agent.id"),
    "manager_name": _json_string("manager.name"),
    "srcip": _first_non_empty("data.srcip", "srcip", "source.ip", "agent.ip"),
    "dstip": _first_non_empty("data.dstip", "dstip", "destination.ip"),
    "data_id": "NULL::VARCHAR",
    "rule_firedtimes": _json_integer("rule.firedtimes"),
    "rule_mail": """(coalesce(json_extract(doc, '$.rule.mail')::VARCHAR, 'null')
        NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}'))::INT""",
    "rule_level": _json_integer("rule.level"),
    "rule_description": _json_string("rule.description"),
    "rule_groups": f"""CASE json_type(doc, '$.rule.groups')
        WHEN 'ARRAY' THEN {_json_string("rule.groups[*]")} WHEN 'VARCHAR' THEN [{_json_string("rule.groups")}] END""",
    "rule_id": _json_string("rule.id"),
    "location": _json_string("location"),
    "decoder_parent": _json_string("decoder.parent"),
    "decoder_name": _json_string("decoder.name"),
    "full_log": f"CASE WHEN json_exists(doc, '$.full_log') THEN {_json_string('full_log')} ELSE '' END",
    "raw_timestamp": _json_string("timestamp"),
    "srcport": _first_non_empty("data.srcport", "srcport", "source.port"),
    "dstport": _first_non_empty("data.dstport", "dstport", "destination.port"),
    "proto": _first_non_empty("data.proto", "data.protocol", "proto"),
}
_MAPPED_EVENT_COLUMNS = _STANDARD_EVENT_COLUMNS | {
    "srcip": _first_non_null("data.src_ip", "data.srcip"),
    "dstip": _first_non_null("data.dest_ip", "data.dstip"),
    "srcport": _first_non_null("data.src_port", "data.srcport"),
    "dstport": _first_non_null("data.dest_port", "data.dstport"),
    "proto": _json_string("data.proto"),
    "data_id": _json_string("data.id"),
    "full_log": _json_string("full_log"),
    "raw_timestamp": _json_string("predecoder.timestamp"),
}


def _select_new_events(columns: dict[str, str]) -> str:
    return f"SELECT {', '.join(f'{sql} AS {name}' for name, sql in columns.items())} FROM {_FEED} WHERE is_new"


INGEST_ALERT_FEED = _select_new_events(_STANDARD_EVENT_COLUMNS)

DELIVERED_ALERTS = f"""
SELECT {", ".join(f"{sql} AS {name}" for name, sql in _STANDARD_EVENT_COLUMNS.items())}, arrived_ms, delivery_no
FROM (SELECT *, nullif({_STRING_ID}, '') AS id FROM {_json_documents("alert_deliveries", "line")}) WHERE id IS NOT NULL"""

INGEST_WITH_FIELD_MAP = _select_new_events(_MAPPED_EVENT_COLUMNS)

INGEST_RUN_REPORT = f"""
SELECT file_name, count(*) FILTER (text <> '') AS n_lines, count(*) FILTER (is_new) AS inserted,
    count(id) FILTER (NOT is_new) AS skipped, count(*) FILTER (text <> '' AND id IS NULL) AS bad
FROM {_FEED} GROUP BY file_name"""

REJECTED_FEED_LINES = f"""
SELECT file_name AS origin, sha256(text) AS text_hash, min(line_no)::VARCHAR AS position,
    CASE WHEN doc IS NULL THEN 'not one JSON object' ELSE 'no id' END AS reason, count(*) AS copies, text
FROM {_FEED} WHERE text <> '' AND id IS NULL GROUP BY ALL"""

ARCHIVE_DISTINCT_LINES = f"""
SELECT sha256(doc) AS line_hash, min(line_no) AS first_line_no, count(*) AS copies, {_STRING_ID} AS id
FROM {_json_documents("alert_lines", "line")} WHERE doc IS NOT NULL GROUP BY doc"""

MATERIALIZE_ALERTS = f"SELECT * FROM {ALERTS}"

MERGE_INBOX_FEED = f"""
SELECT * FROM {ALERTS}
UNION ALL SELECT id, rule_level, rule_description, source_ip, destination_ip, ts FROM alert_staging"""

INGEST_ALERT_BUNDLES = f"""
WITH records AS (
    SELECT unnest(json_extract(doc, '$.alerts[*]')) AS doc FROM {_json_documents("alert_bundles", "body")}
), counted AS (
    SELECT {_json_string("rule_description")} AS rule_description, {_json_string("srcip")} AS srcip, {_json_string("timestamp")} AS ts,
        {_json_string("agent_name")} AS agent_name, {_json_string("proto")} AS proto, {_json_string("user")} AS user_name,
        {_json_integer("destination_port")} AS destination_port, count(*) AS copies
    FROM records WHERE json_type(doc) = 'OBJECT' GROUP BY ALL
)
SELECT sha256(to_json([rule_description, srcip, ts, agent_name, proto, user_name, destination_port::VARCHAR])) AS id, *
FROM counted"""

# Excludes the id column, a surrogate key that can be any unique number.
SENSOR_EVENTS_WITHOUT_ID = f"""
SELECT sensor, {_json_string("timestamp")} AS ts, {_json_integer("alert.severity")} AS severity,
    {_json_string("alert.signature_id")} AS signature_id, {_json_string("alert.signature")} AS signature,
    {_json_string("src_ip")} AS src_ip, {_json_integer("src_port")} AS src_port, {_json_string("dest_ip")} AS dest_ip,
    {_json_integer("dest_port")} AS dest_port, {_json_string("proto")} AS proto, {_json_string("event_type")} AS event_type,
    text AS raw_json
FROM {_json_documents("sensor_lines", "line")} WHERE doc IS NOT NULL"""

FEED_FIELD_COVERAGE = f"""
WITH objects AS (
    SELECT DISTINCT doc FROM {_json_documents("alert_lines", "line")} WHERE doc IS NOT NULL
), seen AS (
    SELECT 'top' AS scope, unnest(json_keys(doc)) AS field, unnest({_json_string("*")}) AS value FROM objects
    UNION ALL
    SELECT 'data', unnest(json_keys(doc, '$.data')), unnest({_json_string("data.*")}) FROM objects
), fields AS (
    SELECT scope, field FROM seen WHERE scope = 'top'
    UNION SELECT 'data', unnest(['srcip', 'dstip', 'srcport', 'dstport', 'proto'])
)
SELECT scope, field, count(seen.field) AS n_present, count(*) FILTER (value <> '') AS n_filled,
    count(seen.field) / nullif((SELECT count(*) FROM objects), 0) AS share
FROM fields LEFT JOIN seen USING (scope, field) GROUP BY scope, field"""

_SIZE_QUERIES = [
    "SELECT 'rows' AS section, NULL::VARCHAR AS item, count(*) AS n, NULL::DOUBLE AS value FROM {table}"
]
_TIME_QUERIES = [
    "SELECT 'ts_min', min(ts), NULL, NULL FROM {table}",
    "SELECT 'ts_max', max(ts), NULL, NULL FROM {table}",
    "SELECT 'newest', id, NULL, NULL FROM {table} ORDER BY ts DESC NULLS LAST, id LIMIT 5",
]
_SCORE_QUERIES = [
    "SELECT 'bucket', coalesce(risk_bucket, 'UNBUCKETED'), count(*), NULL FROM {table} GROUP BY 2",
    *(
        f"SELECT 'score', '{agg}', NULL, round({agg}(risk_score), 3) FROM {{table}}"
        for agg in ("avg", "min", "max")
    ),
    "SELECT 'score', 'scored', count(risk_score), NULL FROM {table}",
    "SELECT 'score', 'unscored', count(*) - count(risk_score), NULL FROM {table}",
]
_ADDRESS_QUERIES = [
    f"SELECT '{column}', {column}, count(*), NULL FROM {{table}} GROUP BY 2 ORDER BY 3 DESC, 2 NULLS FIRST LIMIT 10"
    for column in ("source_ip", "destination_ip")
]
_PROFILE_QUERIES_BY_TABLE = {
    "alert_events": _SIZE_QUERIES + _TIME_QUERIES,
    "alert_staging": _SIZE_QUERIES + _TIME_QUERIES + _SCORE_QUERIES + _ADDRESS_QUERIES,
    "alert_labels": _SIZE_QUERIES,
    **dict.fromkeys(
        ("scores_rf", "scores_brf", "scores_published"), _SIZE_QUERIES + _SCORE_QUERIES
    ),
}

PROFILE_TABLES = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({query.format(table=table)})"
    for table, queries in _PROFILE_QUERIES_BY_TABLE.items()
    for query in queries
)


def _agreement_score(*statement_numbers: int) -> str:
    return " + ".join(
        f"CASE statement_2_{n} WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE 0.5 END"
        for n in statement_numbers
    )


ANALYST_STYLES = f"""
SELECT *, count(*) OVER (PARTITION BY style) AS style_count FROM (
    SELECT response_no, analyst_id, ({_agreement_score(1, 4, 5)})::DOUBLE AS analytic_score,
        ({_agreement_score(2, 3)})::DOUBLE AS intuitive_score, analytic_score - intuitive_score AS balance,
        CASE WHEN balance > 1 THEN 'Analytic' WHEN balance < -1 THEN 'Intuitive' ELSE 'Balanced' END AS style
    FROM analyst_survey)"""
