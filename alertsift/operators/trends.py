"""Alert volume and risk over time. Alerts without a valid timestamp share a null bucket, and gaps are not filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from alertsift.functions.text import quoted
from alertsift.functions.times import GRANULARITIES, time_label, unit_width
from alertsift.operators.ordering import top_k


def _roll_up_by_granularity(
    df: DataFrame, units: Sequence[str], *aggregates: str
) -> DataFrame:
    """Pre-aggregate at the finest time unit, then explode each partial aggregate into one row per ``granularity``."""
    finest_bucket = expr(f"{time_label('ts', max(units, key=unit_width))} AS finest")
    map_entries = ", ".join(
        f"'{unit}', left(finest, {unit_width(unit)})" for unit in units
    )
    partial_aggs = df.groupBy(finest_bucket).agg(*map(expr, aggregates))
    return partial_aggs.selectExpr(
        "*", f"explode(map({map_entries})) AS (granularity, time_bucket)"
    )


def alert_volume(alerts: DataFrame, units: Sequence[str] = GRANULARITIES) -> DataFrame:
    """Count alerts per ``granularity`` and ``time_bucket``."""
    partial_counts = _roll_up_by_granularity(alerts, units, "count(*) AS n")
    return partial_counts.groupBy("granularity", "time_bucket").agg(expr("sum(n) AS n"))


def score_trend(
    scored: DataFrame,
    unit: str = "hour",
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Compute mean score, maximum score and alert count per ``time_bucket``, plus the SQL aggregates in ``also``."""
    return scored.groupBy(*by, expr(f"{time_label('ts', unit)} AS time_bucket")).agg(
        expr("round(avg(risk_score), 4) AS avg_score"),
        expr("round(max(risk_score), 4) AS max_score"),
        expr("count(*) AS n"),
        *map(expr, also),
    )


def score_trends(scored: DataFrame, units: Sequence[str] = GRANULARITIES) -> DataFrame:
    """Compute ``score_trend`` for several granularities in a single pass."""
    aggregates = (
        "sum(risk_score) AS total",
        "count(risk_score) AS n_scores",
        "max(risk_score) AS peak",
        "count(*) AS n",
    )
    return (
        _roll_up_by_granularity(scored, units, *aggregates)
        .groupBy("granularity", "time_bucket")
        .agg(
            expr("round(try_divide(sum(total), sum(n_scores)), 4) AS avg_score"),
            expr("round(max(peak), 4) AS max_score"),
            expr("sum(n) AS n"),
        )
    )


def latest_buckets(
    trend: DataFrame, limit: int = 200, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``limit`` time buckets per group. The null bucket sorts as the oldest."""
    return top_k(trend, [desc("time_bucket")], limit, by).drop("rank")


def compare_trends(
    scored: DataFrame, models: Sequence[str], unit: str = "hour", limit: int = 200
) -> DataFrame:
    """Pivot the latest time buckets by model. A model's columns are null for buckets it does not have."""
    trends = latest_buckets(
        score_trend(scored, unit, ["model"]), limit, ["model"]
    ).fillna("", ["time_bucket"])
    pivot_columns = [
        expr(f"max(if(model = {quoted(model)}, {metric}, NULL)) AS `{prefix}_{model}`")
        for model in models
        for prefix, metric in {"avg": "avg_score", "count": "n"}.items()
    ]
    return trends.groupBy("time_bucket").agg(*pivot_columns)
