"""Top-k ranking metrics: how many attacks an analyst finds by reviewing the highest-ranked alerts."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, repeat, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from alertsift.functions.text import double, ratio
from alertsift.operators.alerts import with_model_scores
from alertsift.operators.groups import fill_missing_groups
from alertsift.operators.ordering import with_rank, with_running_sums

# The method that the models are compared against: ranking by rule severity alone.
BASELINE = "baseline"


def build_ranking_candidates(
    labelled_alerts: DataFrame, score_stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each ``method``'s alerts with their ``sort_value``. A model ranks only alerts present in its store."""
    baseline_score = f"struct('{BASELINE}' AS model, double(rule_level) AS risk_score)"
    scored = with_model_scores(labelled_alerts, score_stores, also=[baseline_score])
    return scored.selectExpr(
        "model AS method", "id", "risk_score AS sort_value", "is_important"
    )


def _ranking_order() -> list:
    return [desc("sort_value"), desc("id")]


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Return each candidate's ``rank`` within its method and the cumulative attack count at that rank."""
    running_sums = {"rank": "1", "important_so_far": "is_important"}
    ranked = with_running_sums(candidates, _ranking_order(), running_sums, ["method"])
    return ranked.select(
        "method", "id", "sort_value", "rank", "is_important", "important_so_far"
    )


def _top_share_counts(
    candidates: DataFrame, step: float, max_share: float
) -> DataFrame:
    """Count alerts and attacks per method and ``step_no``, both overall and within the top fraction ``k``."""
    if not 0 < step <= max_share <= 1:
        raise ValueError(
            "the step and the share of alerts to look at must lie in (0, 1], the step not above the share"
        )
    # The grid is built by repeated addition; its floating-point error decides which way a cutoff at .5 rounds.
    shares = f"array({', '.join(map(double, takewhile(lambda k: k <= max_share + 1e-9, accumulate(repeat(step)))))})"

    def cutoff_sql(share: str) -> str:
        return f"least(greatest(bigint(rint(group_size * {share})), 1), group_size)"

    # Count each attack at the first step that includes it. Keep rank 1 so that methods with no attacks still appear.
    attacks = with_rank(candidates, _ranking_order(), ["method"]).where(
        "is_important = 1 OR rank = 1"
    )
    nearest = attacks.selectExpr(
        "*",
        f"greatest(int(rint((rank - 0.5D) / (group_size * {double(step)}))), 1) AS near",
    )
    first_step = f"if(rank = 1, 1, near + int(rank > {cutoff_sql(f'try_element_at({shares}, near)')})) AS taken_at"
    counts = nearest.groupBy("method", "group_size", expr(first_step)).agg(
        expr("sum(is_important) AS attacks")
    )
    steps = counts.selectExpr("*", f"posexplode({shares}) AS (place, k)").selectExpr(
        "*", "place + 1 AS step_no"
    )
    size_columns = expr("group_size AS total"), expr(f"{cutoff_sql('k')} AS topk_count")
    return steps.groupBy("method", "step_no", "k", *size_columns).agg(
        expr("sum(attacks) AS important"),
        expr("sum(if(taken_at <= step_no, attacks, 0)) AS topk_important"),
    )


_RECALL = f"bround({ratio('topk_important', 'important')}, 4) AS recall"


def cumulative_recall(
    candidates: DataFrame, max_share: float = 0.20, step: float = 0.01
) -> DataFrame:
    """Compute recall within the top fraction ``k`` of each ranking, for ``k`` from ``step`` up to ``max_share``."""
    counts = _top_share_counts(candidates, step, max_share)
    return counts.selectExpr("method", "round(k, 4) AS k", "topk_count AS cut", _RECALL)


def review_budgets(
    candidates: DataFrame, max_share: float = 1.0, step: float = 0.005
) -> DataFrame:
    """Compute true and false positives per method and review budget ``k``, and the gain over the baseline."""
    counts = _top_share_counts(candidates, step, max_share).selectExpr(
        "*",
        "topk_count AS cut",
        "topk_important AS tp",
        "topk_count - topk_important AS fp",
    )
    metrics = counts.selectExpr(
        *("method", "step_no", "k", "cut", "tp", "fp"),
        f"{ratio('tp', 'important')} AS recall",
        f"{ratio('tp', 'cut')} AS precision",
        f"{ratio(ratio('tp', 'cut'), 'important / total')} AS lift",
    )
    baseline_exprs = (
        f"max(if(method = '{BASELINE}', {name}, NULL)) OVER (PARTITION BY step_no) AS base_{name}"
        for name in ("recall", "fp")
    )
    return metrics.selectExpr("*", *baseline_exprs).selectExpr(
        *metrics.columns,
        f"if(method = '{BASELINE}', NULL, recall - base_recall) AS recall_gain",
        f"if(method = '{BASELINE}', NULL, {ratio('base_fp - fp', 'base_fp')}) AS fp_reduction",
    )


def topk_metrics(
    candidates: DataFrame, models: Sequence[str], share: float = 0.10
) -> DataFrame:
    """Compute recall, precision and lift within the top ``share`` of each ranking."""
    count_columns = ("total", "important", "topk_count", "topk_important")
    counts = fill_missing_groups(
        _top_share_counts(candidates, share, share),
        [BASELINE, *models],
        zeros=count_columns,
        tag="method",
    )
    precision = ratio("topk_important", "topk_count")
    lift = ratio(precision, "try_divide(important, total)")
    return counts.selectExpr(
        "method",
        *count_columns,
        _RECALL,
        f"bround({precision}, 4) AS precision",
        f"bround({lift}, 2) AS lift",
    )


def _with_baseline_metric(metrics: DataFrame, column: str) -> DataFrame:
    """Add the baseline's value of ``column`` to every row as ``baseline``. Expects a small, one-row-per-method input."""
    baseline = f"max(if(method = '{BASELINE}', {column}, NULL)) AS baseline"
    return metrics.selectExpr(
        "collect_list(struct(*)) AS methods", baseline
    ).selectExpr("inline(methods)", "baseline")


def false_positive_reduction(metrics: DataFrame) -> DataFrame:
    """Compute each method's false positives and their reduction relative to the baseline, from ``topk_metrics``."""
    false_positives = metrics.selectExpr(
        "method", "topk_count", "topk_count - topk_important AS fp"
    )
    return _with_baseline_metric(false_positives, "fp").selectExpr(
        *false_positives.columns,
        f"{ratio('fp', 'topk_count')} AS fp_share",
        f"if(method = '{BASELINE}', NULL, {ratio('baseline - fp', 'baseline')}) AS reduction",
    )


def recall_gain(metrics: DataFrame) -> DataFrame:
    """Compute each model's recall gain over the baseline, from ``topk_metrics``."""
    gain = f"if(method = '{BASELINE}', NULL, recall - baseline) AS gain"
    return _with_baseline_metric(metrics, "recall").selectExpr(
        "method", "topk_count", "recall", gain
    )
