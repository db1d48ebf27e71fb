"""DuckDB SQL equivalents of the deterministic training plans."""

from alertsift.plans.features_sql import forest_features
from alertsift.plans.inputs_sql import (
    FOREST_NAMES,
    FOREST_STORES,
    TIME_SPLIT,
    bucket,
    leading_integer,
)
from alertsift.plans.quality_sql import ranking_quality
from alertsift.plans.scoring_sql import forest_scores_sql

TRAINING_SET_TIME_SPLIT = f"""
SELECT * FROM (SELECT id, ts, split, is_important FROM {TIME_SPLIT})
JOIN {forest_features("alert_events")} USING (id)"""


def _mode_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM divided WHERE split = 'train' AND {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def _imputation_sql(column: str, numeric_fill: str, text_fill: str) -> str:
    return f"""
    SELECT '{column}' AS feature, {numeric_fill}::DOUBLE AS fill_number, {text_fill}::VARCHAR AS fill_text,
        count(*) FILTER ({column} IS NULL AND split = 'train') AS missing_train,
        count(*) FILTER ({column} IS NULL AND split = 'test') AS missing_test
    FROM divided"""


_IMPUTATION_QUERIES = [
    *(
        _imputation_sql(name, f"(median({name}) FILTER (split = 'train'))", "NULL")
        for name in ("rule_level", "rule_firedtimes", "src_port", "dst_port")
    ),
    *(
        _imputation_sql(name, "NULL", _mode_sql(name))
        for name in (
            "rule_description",
            "srcip",
            "dstip",
            "proto",
            "agent_name",
            "decoder_name",
        )
    ),
]

FIT_IMPUTER = f"""
WITH divided AS MATERIALIZED (
    SELECT *, {leading_integer("srcport")} AS src_port, {leading_integer("dstport")} AS dst_port FROM {TIME_SPLIT}
)
{" UNION ALL ".join(_IMPUTATION_QUERIES)}"""

_CATEGORY_CODE_EXPRS = (
    f"""coalesce(list_position(
        (SELECT list(DISTINCT {name} ORDER BY {name}) FROM divided WHERE split = 'train' AND {name} IS NOT NULL),
        coalesce({name}, {_mode_sql(name)})), 0)::BIGINT - 1 AS {name}_code"""
    for name in ("rule_description", "srcip", "proto", "agent_name")
)

ENCODE_CATEGORIES = f"WITH divided AS MATERIALIZED {TIME_SPLIT} SELECT id, split, {', '.join(_CATEGORY_CODE_EXPRS)} FROM divided"

_HOLDOUT_CTES = f"""held_out AS MATERIALIZED (SELECT * FROM ({TRAINING_SET_TIME_SPLIT}) WHERE split = 'test'),
tested AS (
    SELECT model, risk_score, is_important FROM held_out
    JOIN {forest_scores_sql("(SELECT * EXCLUDE (ts, split, is_important) FROM held_out)", "fill", "rf", "brf")} USING (id)
)"""

HOLDOUT_CALIBRATION_REPORT = f"""
WITH {_HOLDOUT_CTES}
SELECT model, least(floor(10 * risk_score), 9)::INT AS bin, count(*) AS n, avg(risk_score) AS mean_p,
    avg(is_important) AS hit_rate, (bin + 0.5::DOUBLE) / 10 AS center
FROM tested GROUP BY model, bin"""

_WEIGHTED_AVG_EXPRS = [
    f"coalesce(sum(weight * {name}) / nullif(sum(weight), 0), 0)"
    for name in ("precision", "recall", "f1")
]

HOLDOUT_CLASSIFICATION_REPORT = f"""
WITH {_HOLDOUT_CTES},
counted AS (
    SELECT model, is_important::VARCHAR AS label, threshold, count(risk_score) AS support,
        count(*) FILTER (risk_score < threshold) AS predicted_0,
        count(*) FILTER (risk_score >= threshold) AS predicted_1
    FROM (SELECT model, coalesce(best_thr, 0.5) AS threshold, unnest([0, 1]) AS is_important FROM saved_models
          WHERE model IN ('rf', 'brf'))
    LEFT JOIN tested USING (model, is_important) GROUP BY model, is_important, threshold
), classes AS (
    SELECT * EXCLUDE (hits, claimed), coalesce(hits / nullif(claimed, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        coalesce(sum(hits) OVER (PARTITION BY model) / nullif(sum(support) OVER (PARTITION BY model), 0), 0) AS accuracy
    FROM (SELECT *, if(label = '1', predicted_1, predicted_0) AS hits,
              if(label = '1', sum(predicted_1) OVER own, sum(predicted_0) OVER own) AS claimed
          FROM counted WINDOW own AS (PARTITION BY model))
)
SELECT * FROM classes
UNION ALL
SELECT model, mean, threshold, sum(support)::BIGINT, sum(predicted_0)::BIGINT, sum(predicted_1)::BIGINT,
    {", ".join(_WEIGHTED_AVG_EXPRS)}, accuracy
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS weight FROM classes) GROUP BY ALL"""

_HOLDOUT_SCORES = (
    f"(SELECT * FROM {TIME_SPLIT} JOIN {FOREST_STORES} USING (id) WHERE split = 'test')"
)

# Omits recorded_at because it depends on when the job runs.
MODEL_METRICS_WITHOUT_TIME = f"""
SELECT model, (SELECT count(*) FROM {TIME_SPLIT} WHERE split = 'train') AS n_train, n AS n_test,
    positives / nullif(n, 0) AS pos_rate_test, auc, ap, best_f1, best_thr, previous_thr
FROM ({ranking_quality(_HOLDOUT_SCORES, FOREST_NAMES)})"""

SCORES_BY_RECORDED_THRESHOLD_WITHOUT_TIME = f"""
SELECT model, id, risk_score, {bucket("risk_score", 0.99, 0.9, "greatest(0.5, best_thr)")} AS risk_bucket,
    best_thr AS recorded_thr, greatest(0.5, best_thr) AS medium_cutoff
FROM {forest_scores_sql(forest_features("alert_events"), "0", "rf", "brf")}
JOIN ({MODEL_METRICS_WITHOUT_TIME}) USING (model)
ANTI JOIN {FOREST_STORES} USING (model, id)"""
