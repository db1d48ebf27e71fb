"""DuckDB SQL equivalents of the quality plans."""

from itertools import accumulate

from alertsift.plans.inputs_sql import ALL_STORES, FOREST_STORES, LABELLED, STORE_NAMES

_CLASS_COUNTS = "count(*) FILTER (is_important = 1) AS important, count(*) FILTER (is_important = 0) AS not_important"


def _rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio rounded half to even. Scale before dividing so floating-point error does not affect ties."""
    return f"coalesce(round_even({10**digits} * ({numerator}) / nullif({denominator}, 0), 0) / {10**digits}, 0)"


CLASS_BALANCE = "\nUNION ALL ".join(
    f"""SELECT '{scope}' AS scope, count(*) AS total, {_CLASS_COUNTS},
        {_rounded_ratio("100 * important", "total", 2)} AS pct_important
    FROM {relation} WHERE is_important IN (0, 1)"""
    for scope, relation in {"labels": "alert_labels", "alerts": LABELLED}.items()
)

LABELLED_ALERTS = f"SELECT id, rule_description, is_important FROM {LABELLED}"

LABELS_BY_LEVEL = (
    f"SELECT rule_level, {_CLASS_COUNTS} FROM {LABELLED} GROUP BY rule_level"
)

SCORE_BY_CLASS = f"""
SELECT model, is_important, avg(risk_score) AS avg_score, count(*) AS n
FROM {LABELLED} JOIN {FOREST_STORES} USING (id) GROUP BY ALL"""

TOP_ATTACKERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, srcip)::INT AS rank, srcip, count(*) AS n
FROM {LABELLED} WHERE is_important = 1 AND srcip NOT LIKE '10.%' GROUP BY srcip QUALIFY rank <= 10"""

TOP_FALSE_POSITIVE_RULES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, rule_description NULLS FIRST)::INT AS rank, rule_description,
    count(*) AS n
FROM {LABELLED} WHERE is_important = 0 GROUP BY rule_description QUALIFY rank <= 10"""

RANK_LABELLED_ALERTS = f"""
SELECT method, id, sort_value, row_number() OVER best_first AS rank, is_important,
    (sum(is_important) OVER best_first)::BIGINT AS important_so_far
FROM (SELECT 'baseline' AS method, id, rule_level::DOUBLE AS sort_value, is_important FROM {LABELLED}
      UNION ALL SELECT model, id, risk_score, is_important FROM {LABELLED} JOIN {FOREST_STORES} USING (id))
WINDOW best_first AS (PARTITION BY method ORDER BY sort_value DESC NULLS LAST, id DESC)"""

_RANKING_CTES = f"""ranked AS MATERIALIZED ({RANK_LABELLED_ALERTS}),
sizes AS (
    SELECT method, count(id) AS total, count(*) FILTER (is_important = 1) AS important
    FROM (VALUES ('baseline'), ('rf'), ('brf')) AS wanted(method) LEFT JOIN ranked USING (method) GROUP BY method
)"""

CUMULATIVE_RECALL = f"""
WITH {_RANKING_CTES},
grid AS (
    SELECT *, unnest(range(1, 21))::INT AS k_pct, unnest({[repr(k) for k in accumulate([0.01] * 20)]})::DOUBLE AS k
    FROM sizes
), cuts AS (SELECT *, least(greatest(round_even(total * k, 0), 1), total)::BIGINT AS rank FROM grid)
SELECT method, k_pct, rank AS cut, {_rounded_ratio("important_so_far", "important", 4)} AS recall
FROM cuts JOIN ranked USING (method, rank)"""

REVIEW_BUDGET_REPORT = f"""
WITH {_RANKING_CTES},
grid AS (
    SELECT *, unnest(range(1, 201))::INT AS step_no, unnest({[repr(k) for k in accumulate([0.005] * 200)]})::DOUBLE AS k
    FROM sizes
), cuts AS (SELECT *, least(greatest(round_even(total * k, 0), 1), total)::BIGINT AS rank FROM grid),
figures AS (
    SELECT method, step_no, k, rank AS cut, important_so_far AS tp, rank - important_so_far AS fp,
        coalesce(tp / nullif(important, 0), 0) AS recall, tp / rank AS precision,
        coalesce(tp / rank / nullif(important / total, 0), 0) AS lift
    FROM cuts JOIN ranked USING (method, rank)
)
SELECT own.*, own.recall - base.recall AS recall_gain,
    CASE WHEN base.fp = 0 THEN 0 ELSE (base.fp - own.fp) / base.fp END AS fp_reduction
FROM figures own
LEFT JOIN figures base ON base.step_no = own.step_no AND base.method = 'baseline' AND own.method <> 'baseline'"""


def _topk_metrics(share: float) -> str:
    return f"""
    WITH {_RANKING_CTES},
    cuts AS (SELECT *, least(greatest(round_even(total * {share}::DOUBLE, 0), 1), total)::BIGINT AS rank FROM sizes)
    SELECT method, total, important, rank AS topk_count, coalesce(important_so_far, 0) AS topk_important,
        {_rounded_ratio("topk_important", "important", 4)} AS recall,
        {_rounded_ratio("topk_important", "topk_count", 4)} AS precision,
        {_rounded_ratio("topk_important * total", "topk_count * important", 2)} AS lift
    FROM cuts LEFT JOIN ranked USING (method, rank)"""


TOPK_REPORT = _topk_metrics(0.10)

FALSE_POSITIVE_REDUCTION = f"""
WITH noise AS (SELECT method, topk_count, topk_count - topk_important AS fp FROM ({TOPK_REPORT}))
SELECT method, topk_count, fp, coalesce(fp / nullif(topk_count, 0), 0) AS fp_share,
    CASE WHEN method <> 'baseline' THEN coalesce((baseline - fp) / nullif(baseline, 0), 0) END AS reduction
FROM (SELECT *, (SELECT fp FROM noise WHERE method = 'baseline') AS baseline FROM noise)"""

RECALL_GAIN = f"""
WITH found AS ({_topk_metrics(0.15)})
SELECT method, topk_count, recall,
    CASE WHEN method <> 'baseline' THEN recall - (SELECT recall FROM found WHERE method = 'baseline') END AS gain
FROM found"""

THRESHOLD_METRICS = f"""
SELECT model, count(id) AS n, count(*) FILTER (risk_score >= 0.32 AND is_important = 1) AS tp,
    count(*) FILTER (risk_score >= 0.32 AND is_important = 0) AS fp,
    count(*) FILTER (risk_score < 0.32 AND is_important = 1) AS fn,
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    2 * precision * recall / nullif(precision + recall, 0) AS f1, min(ts) AS from_ts, max(ts) AS to_ts
FROM {STORE_NAMES} LEFT JOIN (SELECT * FROM {LABELLED} JOIN {ALL_STORES} USING (id)) USING (model) GROUP BY model"""


def _precision_recall_curve(predictions: str) -> str:
    return f"""
    SELECT *, tp / (tp + fp) AS precision, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS recall,
        fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS false_positive_rate
    FROM (
        SELECT DISTINCT model, risk_score AS threshold, (sum(is_important) OVER down_to_here)::BIGINT AS tp,
            (sum(1 - is_important) OVER down_to_here)::BIGINT AS fp
        FROM {predictions} WHERE risk_score IS NOT NULL
        WINDOW down_to_here AS (PARTITION BY model ORDER BY risk_score DESC))"""


def ranking_quality(predictions: str, model_names: str) -> str:
    return f"""
    WITH steps AS (
        SELECT *, coalesce(lag(recall) OVER descending, 0) AS recall_before,
            false_positive_rate - coalesce(lag(false_positive_rate) OVER descending, 0) AS width,
            coalesce(lead(threshold) OVER descending, 0.5) AS next_lower,
            2 * tp / (tp + fp + max(tp) OVER (PARTITION BY model)) AS f1
        FROM ({_precision_recall_curve(predictions)}) WINDOW descending AS (PARTITION BY model ORDER BY threshold DESC)
    ), figures AS (
        SELECT model, sum(width * (recall + recall_before) / 2) AS auc, sum((recall - recall_before) * precision) AS ap,
            max(f1) AS best_f1, first(threshold ORDER BY f1 DESC, threshold) AS best_thr,
            first(next_lower ORDER BY f1 DESC, threshold) AS previous_thr
        FROM steps GROUP BY model HAVING max(tp) > 0 AND max(fp) > 0
    ), sizes AS (
        SELECT model, coalesce(max(tp + fp), 0) AS n, coalesce(max(tp), 0) AS positives
        FROM {model_names} LEFT JOIN steps USING (model) GROUP BY model
    )
    SELECT * FROM sizes LEFT JOIN figures USING (model)"""


PRECISION_RECALL_CURVE = _precision_recall_curve(
    f"{LABELLED} JOIN {FOREST_STORES} USING (id)"
)

EXACT_RANKING_QUALITY = ranking_quality(
    f"{LABELLED} JOIN {ALL_STORES} USING (id)", STORE_NAMES
)
