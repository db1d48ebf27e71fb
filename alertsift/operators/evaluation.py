"""Model evaluation metrics. ``predictions`` must contain ``model``, ``risk_score`` and the label ``is_important``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from alertsift.functions.text import double, ratio
from alertsift.operators.groups import fill_missing_groups
from alertsift.operators.ordering import with_running_sums
from alertsift.sources.scratch import create_literal_df, pinned

# The minimum score at which dashboards show an alert, and the fallback for models with no recorded threshold.
OPERATING_THRESHOLD = 0.32
DEFAULT_THRESHOLD = 0.5

# The histogram bins scores by log-odds to preserve resolution near 0 and 1, where scores are concentrated.
BINS_PER_LOGIT = 128
LOGIT_LIMIT = 40


def threshold_metrics(
    predictions: DataFrame,
    models: Sequence[str],
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Compute precision, recall and F1 at ``threshold``, plus the ``ts`` range. Undefined ratios are null."""
    is_flagged = f"risk_score >= {double(threshold)}"
    counts_df = predictions.groupBy("model").agg(
        expr("count(*) AS n"),
        expr(f"count_if({is_flagged} AND is_important = 1) AS tp"),
        expr(f"count_if({is_flagged} AND is_important = 0) AS fp"),
        expr(f"count_if(NOT {is_flagged} AND is_important = 1) AS fn"),
        expr("min(ts) AS from_ts"),
        expr("max(ts) AS to_ts"),
    )
    count_columns = ("n", "tp", "fp", "fn")
    return fill_missing_groups(counts_df, models, zeros=count_columns).selectExpr(
        "model",
        *count_columns,
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp + fn) AS recall",
        "if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1",
        "from_ts",
        "to_ts",
    )


def score_counts(predictions: DataFrame) -> DataFrame:
    """Count alerts (``n``) and attacks (``positives``) per model and distinct non-null score."""
    return (
        predictions.where("risk_score IS NOT NULL")
        .groupBy("model", "risk_score")
        .agg(expr("count(*) AS n"), expr("count_if(is_important = 1) AS positives"))
    )


def _sweep_thresholds(predictions: DataFrame) -> DataFrame:
    """Count true positives (``tp``) and false positives (``fp``) using each distinct score as the threshold."""
    sum_exprs = {"tp": "positives", "fp": "n - positives"}
    return with_running_sums(
        score_counts(predictions), [desc("risk_score")], sum_exprs, ["model"]
    )


def precision_recall_curve(predictions: DataFrame) -> DataFrame:
    """Return the operating point at each distinct score. Alerts with tied scores share one point."""
    return _sweep_thresholds(predictions).selectExpr(
        "model",
        "risk_score AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp + fp) AS precision",
        "try_divide(tp, tp_total) AS recall",
        "try_divide(fp, fp_total) AS false_positive_rate",
    )


# Mann-Whitney form of ROC AUC: for each negative, count the higher-scoring positives plus half of the tied ones.
_AUC = "try_divide(sum((n - positives) * (tp - positives / 2)), double(sum(positives)) * sum(n - positives))"


def _null_unless_both_classes(
    summary_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    count_columns = ("n", "positives")
    metric_columns = (
        name for name in summary_df.columns if name not in ("model", *count_columns)
    )
    return fill_missing_groups(summary_df, models, zeros=count_columns).selectExpr(
        "model",
        *count_columns,
        *(
            f"if(positives > 0 AND positives < n, {name}, NULL) AS {name}"
            for name in metric_columns
        ),
    )


def ranking_quality(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC, average precision and best F1. All are null unless both classes are present.

    ``best_thr`` is the lowest threshold that achieves the best F1, and ``previous_thr`` is the next lower one.
    """
    sweep_df = _sweep_thresholds(predictions).selectExpr(
        "*",
        "try_divide(2 * tp, tp + fp + tp_total) AS f1",
        "try_divide(2 * (tp - positives), tp + fp - n + tp_total) AS f1_above",
    )
    best_threshold = "max_by(risk_score, struct(f1, -risk_score))"
    previous_threshold = "max_by(risk_score, struct(f1_above, -risk_score))"
    summary_df = sweep_df.groupBy("model").agg(
        expr("sum(n) AS n"),
        expr("sum(positives) AS positives"),
        expr(f"{_AUC} AS auc"),
        expr("try_divide(sum(positives * (tp / (tp + fp))), sum(positives)) AS ap"),
        expr("max(f1) AS best_f1"),
        expr(f"{best_threshold} AS best_thr"),
        expr(
            f"if({previous_threshold} < {best_threshold}, {previous_threshold}, {double(DEFAULT_THRESHOLD)}) AS previous_thr"
        ),
    )
    return _null_unless_both_classes(summary_df, models)


def approx_ranking_quality(
    predictions: DataFrame,
    models: Sequence[str],
    auc_error: float = 0.005,
    ap_error: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision from up to about 10,000 histogram bins per model, avoiding a full sort.

    The histogram also bounds the error caused by the unknown order within each bin. If a model's scores are so
    concentrated that this bound exceeds the tolerance, that model falls back to exact evaluation.
    """
    logit = f"coalesce(ln(try_divide(risk_score, 1 - risk_score)), sign(risk_score - 0.5D) * {LOGIT_LIMIT})"
    histogram_df = (
        predictions.where("risk_score IS NOT NULL")
        .groupBy(
            "model",
            expr(f"floor(greatest({logit}, -{LOGIT_LIMIT}) * {BINS_PER_LOGIT}) AS bin"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("count_if(is_important = 1) AS positives"),
            expr("min(risk_score) < max(risk_score) AS is_mixed"),
        )
    )
    running_window = "OVER (PARTITION BY model ORDER BY bin DESC)"
    sweep_df = histogram_df.selectExpr(
        "*",
        f"sum(positives) {running_window} AS tp",
        f"sum(n) {running_window} AS flagged",
    ).selectExpr(
        "*",
        "if(is_mixed, (tp - positives + 1) / (flagged - positives + 1), tp / flagged) AS worst_precision",
        "if(is_mixed, try_divide(tp, flagged - n + positives), tp / flagged) AS best_precision",
        "if(is_mixed, double(positives) * (n - positives), 0) AS open_pairs",
    )
    estimates_df = pinned(
        sweep_df.groupBy("model").agg(
            expr("sum(n) AS n"),
            expr("sum(positives) AS positives"),
            expr(f"{_AUC} AS auc"),
            expr(
                "try_divide(sum(positives * (best_precision + worst_precision)), 2 * sum(positives)) AS ap"
            ),
            expr(
                f"sum(open_pairs) > 2 * {double(auc_error)} * sum(positives) * sum(n - positives) OR "
                f"sum(positives * (best_precision - worst_precision)) > 2 * {double(ap_error)} * sum(positives)"
            ).alias("too_coarse"),
        )
    )
    fallback_models = [row.model for row in estimates_df.collect() if row.too_coarse]
    approx_df = _null_unless_both_classes(
        estimates_df.drop("too_coarse"),
        [model for model in models if model not in fallback_models],
    )
    if not fallback_models:
        return approx_df
    exact_df = ranking_quality(
        predictions.where(col("model").isin(fallback_models)), fallback_models
    )
    return approx_df.union(exact_df.select(approx_df.columns))


def confusion_counts(
    predictions: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` for each model at its own ``threshold``."""
    thresholds_df = create_literal_df(
        predictions.sparkSession, thresholds.items(), "model string, threshold double"
    )
    cell_conditions = {"tp": (">=", 1), "fp": (">=", 0), "fn": ("<", 1), "tn": ("<", 0)}
    counts_df = (
        predictions.join(broadcast(thresholds_df), "model")
        .groupBy("model")
        .agg(
            *(
                expr(
                    f"count_if(risk_score {operator} threshold AND is_important = {label}) AS {name}"
                )
                for name, (operator, label) in cell_conditions.items()
            )
        )
    )
    return thresholds_df.join(broadcast(counts_df), "model", "left").fillna(
        0, list(cell_conditions)
    )


def precision_recall_f1(
    tp: str = "tp", fp: str = "fp", fn: str = "fn"
) -> dict[str, str]:
    """Build SQL expressions for precision, recall and F1 from confusion counts. Undefined metrics are 0."""
    return {
        "precision": ratio(tp, f"{tp} + {fp}"),
        "recall": ratio(tp, f"{tp} + {fn}"),
        "f1": ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Expand ``confusion_counts`` output into one row per class, plus macro and weighted average rows."""
    negative_metrics = precision_recall_f1("tn", "fn", "fp")
    positive_metrics = precision_recall_f1()
    total = "tp + fp + fn + tn"
    macro_avg = {
        name: f"({negative_metrics[name]} + {positive_metrics[name]}) / 2"
        for name in positive_metrics
    }
    weighted_avg = {
        name: ratio(
            f"{negative_metrics[name]} * (tn + fp) + {positive_metrics[name]} * (fn + tp)",
            total,
        )
        for name in positive_metrics
    }
    report_rows = {
        "0": ("tn", "fp", negative_metrics),
        "1": ("fn", "tp", positive_metrics),
        "macro": ("tn + fn", "fp + tp", macro_avg),
        "weighted": ("tn + fn", "fp + tp", weighted_avg),
    }
    row_structs = ", ".join(
        f"struct('{label}' AS label, threshold, {predicted_0} + {predicted_1} AS support, {predicted_0} AS predicted_0, "
        f"{predicted_1} AS predicted_1, {', '.join(f'{sql} AS {name}' for name, sql in metrics.items())})"
        for label, (predicted_0, predicted_1, metrics) in report_rows.items()
    )
    return confusion_df.selectExpr(
        "model",
        f"inline(array({row_structs}))",
        f"{ratio('tp + tn', total)} AS accuracy",
    )


def reliability_bins(predictions: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed attack rate in equal-width bins. Empty bins are omitted."""
    return (
        predictions.where("risk_score IS NOT NULL")
        .groupBy(
            "model",
            expr(f"int(least(floor(risk_score * {num_bins}), {num_bins - 1})) AS bin"),
        )
        .agg(
            expr("count(*) AS n"),
            expr("avg(risk_score) AS mean_p"),
            expr("avg(is_important) AS hit_rate"),
        )
        .selectExpr("*", f"(bin + 0.5D) / {num_bins} AS center")
    )


def summarize_folds(folds_df: DataFrame) -> DataFrame:
    """Return each model's fold count and the mean and sample standard deviation of F1, precision and recall."""
    agg_exprs = (
        expr(f"round({agg_func}({name}), 4) AS {name}_{suffix}")
        for name in ("f1", "precision", "recall")
        for suffix, agg_func in {"mean": "avg", "std": "stddev_samp"}.items()
    )
    return folds_df.groupBy("model").agg(expr("count(*) AS folds"), *agg_exprs)
