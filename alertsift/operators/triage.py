"""Triage views that prioritize alerts for analysts: queues, searches, cases, and top sources and rules.

Inputs are alerts in the triage schema; parameters named ``scored`` also include the score columns. Filter them first
with ``where(AlertFilter(...).holds())``; Spark pushes the predicates down to the scans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from alertsift.functions.buckets import REPORT_CUTOFFS
from alertsift.functions.text import double, quoted
from alertsift.functions.times import time_label
from alertsift.operators.alerts import ALERT_COLUMNS, AlertFilter, with_scores
from alertsift.operators.groups import union_with_tag
from alertsift.operators.keyed import exclude_processed
from alertsift.operators.ordering import top_k, with_rank
from alertsift.operators.skew import lookup_join
from alertsift.sources.catalog import SCORE_COLUMNS
from alertsift.sources.scratch import truncate_lineage

CASE_KEY = ("minute", "rule_description", "source_ip", "destination_ip")


def _risk_order() -> list[Column | str]:
    return [desc("risk_score"), desc("ts"), "id"]


def _count() -> Column:
    return expr("count(*) AS n")


def triage_queue(
    scored: DataFrame,
    limit: int = 50,
    offset: int = 0,
    min_level: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a page of alerts by descending risk, then recency. Excludes informational (level 0) alerts by default."""
    return top_k(
        scored.where(AlertFilter(min_level=min_level).holds()),
        _risk_order(),
        limit,
        by,
        offset,
    )


def search(
    scored: DataFrame, search_texts: Sequence[str], limit: int = 50, offset: int = 0
) -> DataFrame:
    """Return a page of matching alerts in queue order for each search text, using a single pass over the alerts."""
    match_exprs = ", ".join(
        f"if({AlertFilter(text=text).holds()}, {quoted(text)}, NULL)"
        for text in dict.fromkeys(search_texts)
    )
    matches_any = " OR ".join(
        f"({AlertFilter(text=text).holds()})" for text in search_texts
    )
    matches = scored.where(matches_any).selectExpr(
        f"explode(array({match_exprs})) AS search_text", "*"
    )
    return top_k(
        matches.where("search_text IS NOT NULL"),
        _risk_order(),
        limit,
        ["search_text"],
        offset,
    )


def filtered_counts(
    alerts: DataFrame, scores: DataFrame, filters: Mapping[str, AlertFilter]
) -> DataFrame:
    """Count the alerts matching each named filter in a single pass. Scores are joined only if a filter needs them."""
    if any(criteria.needs_score for criteria in filters.values()):
        alerts = alerts.join(
            scores.selectExpr("id", "risk_score", "risk_bucket", "true AS is_scored"),
            "id",
            "left",
        )
    count_exprs = ", ".join(
        f"{quoted(name)}, count_if({'is_scored AND ' if criteria.needs_score else ''}{criteria.holds()})"
        for name, criteria in filters.items()
    )
    return alerts.selectExpr(f"map({count_exprs}) AS counts").selectExpr(
        "explode(counts) AS (filter_name, n)"
    )


def recent_high_risk(scored: DataFrame) -> DataFrame:
    """Return all Critical and High alerts, ranked newest first."""
    high_risk = scored.where("risk_bucket IN ('Critical', 'High')").selectExpr(
        *ALERT_COLUMNS, "risk_score", "risk_bucket"
    )
    return with_rank(high_risk, [desc("ts"), "id"]).selectExpr(
        "rank", *high_risk.columns
    )


def cases(
    scored: DataFrame,
    min_score: float = 0.0,
    by: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Group alerts by minute, rule and endpoints, so that a burst becomes one case. Supports streaming DataFrames.

    ``also`` lists additional SQL aggregates to compute per case.
    """
    return (
        scored.where(f"risk_score >= {double(min_score)}")
        .withColumn("minute", expr(time_label("ts", "minute")))
        .groupBy(*by, *CASE_KEY)
        .agg(
            _count(),
            expr("round(max(risk_score), 4) AS max_score"),
            expr(f"{REPORT_CUTOFFS.bucket('max(risk_score)')} AS bucket"),
            expr("max(ts) AS last_seen"),
            *map(expr, also),
        )
    )


def largest_cases(
    all_cases: DataFrame, limit: int = 100, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top cases by alert count, then by maximum score."""
    return top_k(all_cases, [desc("n"), desc("max_score"), *CASE_KEY], limit, by)


def with_queue_rank_and_case_stats(alerts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return every score row with its alert's global queue rank and case statistics, or nulls where it has none."""
    scored = with_scores(alerts, scores).selectExpr(
        "*", f"({AlertFilter(min_level=1).holds()}) IS TRUE AS is_queued"
    )
    ranked = with_rank(scored, _risk_order(), ["is_queued"])
    # Wrapping the join key in a struct makes the comparison of its fields null-safe.
    case_key = f"struct({', '.join(CASE_KEY)}) AS case_key"
    case_stats = cases(ranked).selectExpr(
        case_key, *(f"{name} AS case_{name}" for name in ("n", "max_score", "bucket"))
    )
    keyed = ranked.withColumn("minute", expr(time_label("ts", "minute")))
    keyed = keyed.selectExpr(
        *SCORE_COLUMNS, "if(is_queued, rank, NULL) AS queue_rank", case_key
    )
    enriched = lookup_join(keyed, truncate_lineage(case_stats), "case_key").drop(
        "case_key"
    )
    return enriched.unionByName(
        exclude_processed(scores.select(*SCORE_COLUMNS), alerts),
        allowMissingColumns=True,
    )


def most_frequent(
    df: DataFrame,
    columns: Sequence[str],
    limit: int = 10,
    by: Sequence[str] = (),
    at_least: int = 1,
) -> DataFrame:
    """Return the most frequent values with their count ``n``. Nulls are counted, and ties sort by ascending value."""
    counts = df.groupBy(*by, *columns).agg(_count()).where(f"n >= {at_least}")
    return top_k(counts, [desc("n"), *columns], limit, by)


def top_sources(
    scored: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the source IPs with the most alerts. A missing source IP is reported as '(null)'."""
    return most_frequent(
        scored.fillna("(null)", ["source_ip"]), ["source_ip"], limit, by
    )


def repeat_offenders(alerts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent sources and source-rule pairs that have at least two alerts."""
    filled = alerts.fillna("(missing)", ["source_ip"])
    groupings = {
        "source": ["source_ip"],
        "source_rule": ["source_ip", "rule_description"],
    }
    rankings = union_with_tag(
        {
            name: most_frequent(filled, key, limit, at_least=2)
            for name, key in groupings.items()
        },
        "grouped_by",
    )
    return rankings.select("grouped_by", "rank", "source_ip", "rule_description", "n")


def top_alert_types(alerts: DataFrame, scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top rule descriptions by alert count and by maximum score, tagged with ``ranked_by``."""
    rule_stats = scored.groupBy("rule_description").agg(
        _count(), expr("max(risk_score) AS max_score")
    )
    rankings = {
        "count": most_frequent(alerts, ["rule_description"], limit),
        "score": top_k(rule_stats, [desc("max_score"), "rule_description"], limit),
    }
    return union_with_tag(rankings, "ranked_by")


def noisy_rules(events: DataFrame) -> DataFrame:
    """Rank all rules by the number of alerts they raised."""
    ranked = with_rank(events.groupBy("rule_id").agg(_count()), [desc("n"), "rule_id"])
    return ranked.selectExpr("rule_id", "n", "int(rank) AS rank")


def next_backlog_batch(
    alerts: DataFrame, scores: DataFrame, size: int = 200
) -> DataFrame:
    """Select the next batch to score: half newest alerts to keep dashboards fresh, half oldest to drain the backlog."""
    backlog = exclude_processed(alerts, scores)
    n_newest = max(1, size // 2)
    halves = {
        "newest": backlog.orderBy(desc("ts"), desc("id")).limit(n_newest),
        "oldest": backlog.orderBy("ts", "id").limit(max(0, size - n_newest)),
    }
    # The halves overlap on a short backlog; deduplicating with min(side) keeps 'newest', which sorts first.
    batch = (
        union_with_tag(halves, "side")
        .groupBy(*ALERT_COLUMNS)
        .agg(expr("min(side) AS side"))
    )
    return batch.selectExpr("id", "side", *ALERT_COLUMNS[1:])
