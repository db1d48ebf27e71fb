"""DuckDB SQL equivalents of the scoring plans."""

from alertsift.plans.features_sql import (
    EVENTS_WITH_ADDRESS_FEATURES,
    ENRICH_TECHNIQUES,
    forest_features,
)
from alertsift.plans.inputs_sql import (
    ALERTS,
    ALL_STORES,
    FOREST_NAMES,
    FOREST_STORES,
    STORE_NAMES,
    bucket,
    decimal_number,
)


def forest_scores_sql(features_sql: str, fill_expr: str, *models: str) -> str:
    """Build a subquery that scores rows with the saved forests, returning ``model``, ``id`` and ``risk_score``.

    ``features_sql`` must provide an id and numeric features. ``fill_expr`` is the SQL used to impute missing values.
    """
    selected_models = f"saved_models WHERE model IN ({', '.join(map(repr, models))})"
    return f"""(
    WITH RECURSIVE tree_nodes AS MATERIALIZED (SELECT model, unnest(nodes, recursive := true) FROM {selected_models}),
    listed AS (SELECT model, unnest(features, max_depth := 2) FROM {selected_models}),
    given AS MATERIALIZED (
        SELECT model, id, name AS feature, coalesce(value, {fill_expr}) AS value
        FROM (SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM {features_sql})
              UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id)))))
        JOIN listed USING (name)
    ), walk AS (
        SELECT model, id, tree, node FROM (SELECT DISTINCT model, id FROM given) JOIN tree_nodes USING (model)
        WHERE node = 0
        UNION ALL
        SELECT model, id, tree, CASE WHEN value <= threshold THEN left_node ELSE right_node END
        FROM walk JOIN tree_nodes USING (model, tree, node) JOIN given USING (model, id, feature)
    )
    SELECT model, id, avg(p) AS risk_score FROM walk JOIN tree_nodes USING (model, tree, node) GROUP BY ALL)"""


def quantile_cutoffs_sql(scores_sql: str, model_names_sql: str) -> str:
    return f"""
    SELECT model, n, q[1] AS critical, CASE WHEN q[2] >= q[1] THEN greatest(q[3], q[1] - 1e-6) ELSE q[2] END AS high,
        CASE WHEN q[3] >= high THEN greatest(0, high - 1e-6) ELSE q[3] END AS medium
    FROM (
        SELECT model, n, CASE WHEN n = 0 THEN [0.9, 0.7, 0.4] ELSE [
            s[floor(x)::INT + 1] + (s[ceil(x)::INT + 1] - s[floor(x)::INT + 1]) * (x - floor(x))
            FOR x IN [0.995::DOUBLE * (n - 1), 0.99::DOUBLE * (n - 1), 0.97::DOUBLE * (n - 1)]] END AS q
        FROM (SELECT model, count(risk_score) AS n, list(risk_score ORDER BY risk_score NULLS LAST) AS s
              FROM {model_names_sql} LEFT JOIN {scores_sql} USING (model) GROUP BY model))"""


UPSERT_STAGED_SCORES = """
WITH batch AS (
    SELECT id, risk_score, risk_bucket, '2025-03-17T00:00:00Z' AS scored_at FROM alert_staging
    WHERE risk_score IS NOT NULL
)
SELECT * FROM scores_published ANTI JOIN batch USING (id) UNION ALL BY NAME SELECT * FROM batch"""

# The next two queries omit scored_at because it depends on when the job runs.
NEW_SCORES_WITHOUT_TIME = f"""
SELECT model, id, risk_score, {bucket("risk_score", 0.99, 0.9, "greatest(0.5, best_thr)")} AS risk_bucket
FROM {forest_scores_sql(forest_features("alert_events"), "0", "rf", "brf")} JOIN saved_models USING (model)
ANTI JOIN {FOREST_STORES} USING (model, id)"""

ALL_SCORES_WITHOUT_TIME = f"""
WITH scored AS MATERIALIZED {forest_scores_sql(forest_features("alert_events"), "fill", "rf", "brf")}
SELECT model, id, risk_score, {bucket("risk_score", "critical", "high", "medium")} AS risk_bucket
FROM scored JOIN ({quantile_cutoffs_sql("scored", FOREST_NAMES)}) USING (model)"""

PUBLISH_SCORES_WITH_BACKUP = """
SELECT 'published' AS slot, id, risk_score, risk_bucket, scored_at FROM scores_brf
UNION ALL SELECT 'backup', id, risk_score, risk_bucket, scored_at FROM scores_published"""

_EVENTS_WITH_TECHNIQUES_CTE = f"""tagged AS MATERIALIZED (
    SELECT * REPLACE ({decimal_number("dstport")} AS dstport)
    FROM {EVENTS_WITH_ADDRESS_FEATURES} JOIN ({ENRICH_TECHNIQUES}) USING (id))"""


def _category_codes_sql(fill_expr: str) -> str:
    return ", ".join(
        f"""coalesce(list_position(
            (SELECT [f.classes FOR f IN features IF f.name = '{name}'][1] FROM saved_models WHERE model = 'batch'),
            coalesce({name}, {fill_expr})), 0) - 1 AS {name}"""
        for name in ("proto", "decoder_name", "agent_name")
    )


_NUMERIC_COLUMNS = ("rule_level", "rule_firedtimes", "dstport")
_LENIENT_INPUTS = f"""(
    SELECT id, {", ".join(_NUMERIC_COLUMNS)}, srcip_int, dstip_int, missing_id AS mitre_missing, {_category_codes_sql("NULL")}
    FROM tagged)"""
_STRICT_INPUTS = f"""(
    SELECT id, {", ".join(f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in _NUMERIC_COLUMNS)},
        coalesce(srcip_int, -1) AS srcip_int, coalesce(dstip_int, -1) AS dstip_int, missing_any AS mitre_missing,
        {_category_codes_sql("'missing'")}
    FROM tagged)"""

EXPORTED_SCORES_WITHOUT_PATH = f"""
WITH {_EVENTS_WITH_TECHNIQUES_CTE}
SELECT id, ts, rule_description, srcip, risk_score, len(features)::INT AS feature_count
FROM tagged JOIN {forest_scores_sql(_LENIENT_INPUTS, "0", "batch")} USING (id)
JOIN (SELECT model, [f.name FOR f IN features] AS features FROM saved_models) USING (model)"""

SCORE_TABLE_STRICT = f"""
WITH {_EVENTS_WITH_TECHNIQUES_CTE}
SELECT id, ts, rule_description, technique_id, tactic, technique, risk_score
FROM tagged JOIN {forest_scores_sql(_STRICT_INPUTS, "0", "batch")} USING (id)"""

QUANTILE_CUTOFFS = quantile_cutoffs_sql(ALL_STORES, STORE_NAMES)

BUCKET_BY_LADDER = f"""
SELECT id, risk_score,
    {bucket("risk_score", 0.9, 0.7, 0.4)} AS report_bucket,
    {bucket("risk_score", 0.95, 0.85, 0.5)} AS online_bucket,
    {bucket("risk_score", 0.95, 0.8, 0.5)} AS anomaly_bucket,
    {bucket("risk_score", 0.99, 0.9, "greatest(0.5, best_thr)")} AS incremental_bucket,
    {bucket("risk_score", "critical", "high", "medium")} AS quantile_bucket
FROM {FOREST_STORES} JOIN saved_models USING (model) JOIN ({QUANTILE_CUTOFFS}) USING (model) WHERE model = 'brf'"""

SCORING_STATUS = "\nUNION ALL ".join(
    f"""SELECT '{model}' AS model, count(*) AS total_scored, max(scored_at) AS last_scored_at,
        (SELECT count(*) FROM alert_events ANTI JOIN scores_{model} USING (id)) AS unscored FROM scores_{model}"""
    for model in ("rf", "brf", "published")
)

BACKLOG_BATCH = f"""
SELECT id, CASE WHEN size - place < 100 THEN 'newest' ELSE 'oldest' END AS side, * EXCLUDE (id, place, size)
FROM (SELECT *, row_number() OVER (ORDER BY ts NULLS FIRST, id) AS place, count(*) OVER () AS size
      FROM {ALERTS} ANTI JOIN scores_published USING (id))
WHERE place <= 100 OR size - place < 100"""
