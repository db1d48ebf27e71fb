"""The compact alert schema used for triage, with its filters and its joins to scores and labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alertsift.functions.text import contains_pattern, double, quoted
from alertsift.functions.times import ALL_TIME, TimeWindow, time_label
from alertsift.sources.catalog import SCORE_COLUMNS

ALERT_COLUMNS = (
    "id",
    "rule_level",
    "rule_description",
    "source_ip",
    "destination_ip",
    "ts",
)
SEARCHED_COLUMNS = ("rule_description", "source_ip", "destination_ip")
EVENT_DETAIL_COLUMNS = (
    "rule_id",
    "rule_level",
    "rule_description",
    "srcip",
    "dstip",
    "agent_name",
    "ts",
)


def to_alerts(events_df: DataFrame, *also: str) -> DataFrame:
    """Select the six triage columns plus ``also``. A missing destination falls back to the reporting host."""
    destination_expr = "coalesce(nullif(dstip, ''), nullif(agent_ip, ''), agent_name) AS destination_ip"
    return events_df.selectExpr(
        "id",
        "rule_level",
        "rule_description",
        "srcip AS source_ip",
        destination_expr,
        "ts",
        *also,
    )


def with_address_aliases(alerts_df: DataFrame) -> DataFrame:
    """Add ``srcip`` and ``dstip`` aliases for consumers that expect the event table schema."""
    return alerts_df.selectExpr("*", "source_ip AS srcip", "destination_ip AS dstip")


def merge_feeds(alerts_df: DataFrame, inbox_df: DataFrame) -> DataFrame:
    """Union stored and staged alerts without deduplicating, so an id present in both appears twice."""
    return alerts_df.selectExpr(*ALERT_COLUMNS).union(
        inbox_df.selectExpr(*ALERT_COLUMNS)
    )


@dataclass(frozen=True)
class AlertFilter:
    """Filter criteria for an alert list. All are optional, and those that are set are combined with AND."""

    window: TimeWindow = ALL_TIME
    min_level: int | None = None
    text: str | None = None
    bucket: str | None = None
    min_score: float | None = None
    scored_only: bool = False

    @property
    def needs_score(self) -> bool:
        return self.scored_only or bool(self.bucket) or self.min_score is not None

    def holds(self) -> str:
        conditions = [self.window.holds()]
        if self.min_level is not None:
            conditions.append(f"rule_level >= {int(self.min_level)}")
        if self.bucket:
            conditions.append(f"risk_bucket = {quoted(self.bucket)}")
        if self.min_score is not None:
            conditions.append(f"risk_score >= {double(self.min_score)}")
        if self.text:
            conditions.append(
                f"({' OR '.join(contains_pattern(name, self.text) for name in SEARCHED_COLUMNS)})"
            )
        return " AND ".join(conditions)


def with_scores(
    alerts_df: DataFrame, scores_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the score, risk bucket and scoring time from one score table."""
    return alerts_df.join(scores_df.selectExpr(*SCORE_COLUMNS), "id", how)


def with_model_scores(
    alerts_df: DataFrame,
    score_tables: Mapping[str, DataFrame],
    values: Sequence[str] = ("risk_score",),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return one row per alert and ``model`` with a row in that model's score table, including its ``values`` columns.

    The score tables are joined one by one because unioning them first would lose any bucketing. ``also`` holds SQL
    struct expressions with the same fields, for scores derived from the alert itself.
    """
    struct_cols = [f"_entry_{i}" for i in range(len(score_tables))]
    for struct_col, (model, scores_df) in zip(struct_cols, score_tables.items()):
        fields = ", ".join([f"{quoted(model)} AS model", *values])
        alerts_df = alerts_df.join(
            scores_df.selectExpr("id", f"struct({fields}) AS {struct_col}"),
            "id",
            "left",
        )
    exploded_df = alerts_df.selectExpr(
        "*", f"inline(array({', '.join([*struct_cols, *also])}))"
    )
    return exploded_df.where("model IS NOT NULL").drop(*struct_cols)


def alert_listing(events_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return all alerts, scored or not, with valid timestamps formatted for display."""
    return with_scores(
        to_alerts(events_df, "agent_name"), scores_df, "left"
    ).selectExpr(
        "id",
        f"coalesce({time_label('ts', 'second')}, ts) AS time_text",
        "rule_level",
        "rule_description",
        "agent_name",
        "source_ip",
        "destination_ip",
        *SCORE_COLUMNS[1:],
    )


def normalize_score_columns(store: DataFrame) -> DataFrame:
    """Coalesce the columns from every score table schema version into one ``score`` and ``bucket`` per row."""

    def coalesce_existing(*names: str, default: str = "NULL") -> str:
        return f"coalesce({', '.join([*(name for name in names if name in store.columns), default])})"

    return store.selectExpr(
        "id",
        f"{coalesce_existing('risk_score', 'score', 'pred_proba')} AS score",
        f"{coalesce_existing('risk_bucket', 'bucket')} AS bucket",
        "scored_at",
        f"{coalesce_existing('actual', default='0')} AS actual",
    )


def with_event_details(scores_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Left-join event details to each score. They are null if the event no longer exists."""
    details_df = events_df.selectExpr("id", *EVENT_DETAIL_COLUMNS)
    return scores_df.join(details_df, "id", "left").selectExpr(
        *scores_df.columns, *EVENT_DETAIL_COLUMNS
    )


def filter_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Keep only the labels that are 1 (attack) or 0 (noise)."""
    return labels_df.where("is_important IN (0, 1)").selectExpr(
        "string(id) AS id", "int(is_important) AS is_important"
    )


def with_labels(df: DataFrame, labels_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join the ``is_important`` label. By default, rows without a valid label are dropped."""
    return df.join(filter_valid_labels(labels_df), "id", how)


def filter_by_label(df: DataFrame, labels_df: DataFrame, label: int) -> DataFrame:
    """Return the rows that have the given label."""
    return df.join(
        filter_valid_labels(labels_df).where(f"is_important = {int(label)}"),
        "id",
        "left_semi",
    )
