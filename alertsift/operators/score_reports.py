"""Summary reports for score stores. ``scores`` is a union of several stores, identified by the ``model`` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from alertsift.functions.buckets import BUCKETS, REPORT_CUTOFFS, Ladder
from alertsift.operators.alerts import with_model_scores
from alertsift.operators.groups import fill_missing_groups, union_with_tag
from alertsift.operators.ordering import with_rank
from alertsift.sources.scratch import create_literal_df


def scoring_status(
    alerts: DataFrame, score_stores: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each model's stored row count, latest scoring time and number of unscored alerts."""
    aggregates = ("count(*) AS total_scored", "max(scored_at) AS last_scored_at")
    store_stats = union_with_tag(
        {model: store.selectExpr(*aggregates) for model, store in score_stores.items()}
    )
    scored_counts = (
        with_model_scores(alerts, score_stores, values=()).groupBy("model").count()
    )
    unscored = f"{alerts.count()} - coalesce(count, 0) AS unscored"
    return store_stats.join(broadcast(scored_counts), "model", "left").selectExpr(
        *store_stats.columns, unscored
    )


def bucket_counts(scores: DataFrame) -> DataFrame:
    """Count rows per stored risk bucket and rank the buckets by count within each model."""
    counts = scores.groupBy("model", "risk_bucket").agg(expr("count(*) AS n"))
    return with_rank(counts, [desc("n"), "risk_bucket"], ["model"]).selectExpr(
        *counts.columns, "int(rank) AS rank"
    )


def severity_breakdown(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return all four buckets per model, most severe first, with each one's count and share of their total."""
    counts = scores.groupBy("model").agg(
        *(expr(f"count_if(risk_bucket = '{name}') AS {name}") for name in BUCKETS)
    )
    total = " + ".join(BUCKETS)
    bucket_structs = ", ".join(
        f"struct({severity} AS severity, '{name}' AS bucket, {name} AS n, try_divide({name}, {total}) AS share)"
        for severity, name in enumerate(BUCKETS, start=1)
    )
    return fill_missing_groups(counts, models, zeros=BUCKETS).selectExpr(
        "model", f"inline(array({bucket_structs}))"
    )


def score_stats(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the row count and the mean, minimum and maximum score per model."""
    aggregates = (
        expr(f"round({name}(risk_score), 4) AS {name}_score")
        for name in ("avg", "min", "max")
    )
    return fill_missing_groups(
        scores.groupBy("model").agg(expr("count(*) AS total"), *aggregates),
        models,
        zeros=["total"],
    )


def score_distribution(scores: DataFrame, ladder: Ladder = REPORT_CUTOFFS) -> DataFrame:
    """Count rows per model and bucket using the cutoffs in ``ladder``, regardless of each store's own cutoffs."""
    return scores.groupBy("model", expr(f"{ladder.bucket()} AS bucket")).agg(
        expr("count(*) AS n")
    )


def score_summary(scores: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return count, mean and range per stored bucket, plus a total row per model, even if its store is empty."""
    bucket_stats = scores.groupBy("model", "risk_bucket").agg(
        expr("count(*) AS n"),
        expr("count(risk_score) AS n_scores"),
        expr("sum(risk_score) AS total"),
        expr("min(risk_score) AS least"),
        expr("max(risk_score) AS greatest"),
    )
    rollup_rows = bucket_stats.selectExpr(
        "*", "explode(array(false, true)) AS is_total"
    )
    zero_totals = create_literal_df(
        scores.sparkSession,
        [(m, True, 0) for m in models],
        "model string, is_total boolean, n bigint",
    )
    return (
        rollup_rows.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy(
            "model", "is_total", expr("if(is_total, NULL, risk_bucket) AS risk_bucket")
        )
        .agg(
            expr("sum(n) AS n"),
            expr("round(try_divide(sum(total), sum(n_scores)), 4) AS avg_score"),
            expr("min(least) AS min_score"),
            expr("max(greatest) AS max_score"),
        )
    )


def with_buckets(
    scores: DataFrame, cutoffs_by_column: Mapping[str, Ladder]
) -> DataFrame:
    """Add one bucket column per named set of cutoffs."""
    return scores.withColumns(
        {name: expr(cutoffs.bucket()) for name, cutoffs in cutoffs_by_column.items()}
    )
