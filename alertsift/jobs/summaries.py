"""Incrementally maintained aggregates of the scored alerts, kept consistent with the current scores.

Alerts and scores are two growing inputs, and either side can arrive arbitrarily late. Each update joins the new rows of
both sides with the stored rows of the other. The tables therefore act as the join state, and nothing is held in memory
or expires. A newly matched row is merged into its group's stored aggregates. A score that may have overwritten another
can't be merged, since max is not invertible: its period's aggregates are retracted and recomputed from the alerts.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from alertsift.functions.buckets import BUCKETS
from alertsift.functions.times import time_label
from alertsift.operators.alerts import to_alerts, with_scores
from alertsift.operators.groups import union_all
from alertsift.operators.keyed import BatchIds, exclude_processed
from alertsift.operators.periods import HOUR, MINUTE, TouchedPeriods
from alertsift.operators.trends import score_trend
from alertsift.operators.triage import CASE_KEY, cases
from alertsift.session import run_concurrently
from alertsift.sources.catalog import SCORE_COLUMNS
from alertsift.sources.layout import Layout
from alertsift.sources.scratch import truncate_lineage
from alertsift.sources.warehouse import (
    CommitMetadata,
    RowFilter,
    Table,
    Warehouse,
    WriteResult,
)

log = logging.getLogger(__name__)

# Merging a row costs several times as much as recomputing it, so a full rebuild is used once the changes reach both
# this row count and this fraction of each input table. The cost stays proportional to the size of the change.
BULK_ROWS = 100_000
BULK_SHARE = 0.2

BUCKET_COUNTS = {
    f"n_{name.lower()}": f"count_if(risk_bucket = '{name}')" for name in BUCKETS
}
_SCORE_SUMS = {"n_scores": "count(risk_score)", "score_sum": "sum(risk_score)"}
_HOURLY_SUMS = {"n": "count(*)", **_SCORE_SUMS, **BUCKET_COUNTS}


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary table with one row per ``key``, whose first column identifies the time ``period``.

    ``grouped`` aggregates scored alerts into summary rows, with the alert count as ``n``. ``merges`` maps each non-key
    column to the SQL aggregate that combines partial aggregates of the same group.
    """

    name: str
    key: Sequence[str]
    grouped: Callable[[DataFrame], DataFrame]
    merges: Mapping[str, str]
    period: str = MINUTE
    label: str = time_label("ts", "minute")
    grows_with_alerts: bool = False
    """If true, the table is partitioned by day. A table with one row per period is small enough to only be sorted."""

    def table(self, warehouse: Warehouse) -> Table:
        layout = (
            Layout.by_period(self.key[0])
            if self.grows_with_alerts
            else Layout(self.key[0])
        )
        return warehouse.table(self.name, self.key, layout=layout)


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in aggregates.items()]


def summed(*names: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in names}


LIVE_CASES = SummarySpec(
    "live_cases",
    CASE_KEY,
    cases,
    {
        "n": "sum(n)",
        "max_score": "max(max_score)",
        "bucket": f"min_by(bucket, array_position(array{BUCKETS}, bucket))",
        "last_seen": "max(last_seen)",
    },
    grows_with_alerts=True,
)
# ``n_new`` counts the alerts ingested from feeds, excluding the initial historical load.
CASES = replace(
    LIVE_CASES,
    name="cases",
    grouped=partial(cases, also=["count_if(is_new) AS n_new"]),
    merges={**LIVE_CASES.merges, **summed("n_new")},
)
LIVE_TREND = SummarySpec(
    "live_score_trend",
    ["time_bucket"],
    partial(score_trend, unit="minute", also=_alias_aggregates(_SCORE_SUMS)),
    {
        "avg_score": "round(try_divide(sum(score_sum), sum(n_scores)), 4)",
        "max_score": "max(max_score)",
        **summed("n", *_SCORE_SUMS),
    },
)


def hourly_totals_spec(model: str) -> SummarySpec:
    """Return the spec for a model's hourly counts and score sums, so all-time totals need no full-history join."""

    def aggregate_by_hour(scored_df: DataFrame) -> DataFrame:
        return scored_df.groupBy(expr(f"{HOUR} AS hour_key")).agg(
            *map(expr, _alias_aggregates(_HOURLY_SUMS))
        )

    return SummarySpec(
        f"hourly_totals_{model}",
        ["hour_key"],
        aggregate_by_hour,
        summed(*_HOURLY_SUMS),
        HOUR,
        HOUR,
    )


def update_cases(warehouse: Warehouse, store: Table) -> WriteResult:
    """Update the ``CASES`` summary from the given score store."""
    return update_summaries(warehouse, store, [CASES])[0]


def update_hourly_totals(warehouse: Warehouse, model: str) -> WriteResult:
    return update_summaries(
        warehouse, warehouse.scores(model), [hourly_totals_spec(model)]
    )[0]


def update_summaries(
    warehouse: Warehouse, store: Table, summaries: Sequence[SummarySpec]
) -> list[WriteResult]:
    """Incrementally update summaries from the event table and a score store, and return each write result.

    Each summary commits its input offsets together with its rows, so an interruption never loses or double-counts data.
    A summary is rebuilt if it is new, its score store has been switched, or an input was replaced or changed in bulk.
    """
    events, store = warehouse.table("alert_events").pinned(), store.pinned()
    offsets = {source.name: source.stamp() for source in (events, store)}
    changes_since = cache(
        partial(_ScoredChanges.of, events, store, is_shared=len(summaries) > 1)
    )

    def apply_changes(
        summary: SummarySpec, changes: _ScoredChanges | None
    ) -> WriteResult:
        table = summary.table(warehouse)
        marks = {"reached": offsets}
        if changes is None:
            return WriteResult(table.read().limit(0), 0)
        aggregated_df = summary.grouped(changes.scored)
        if changes.is_whole:
            result = table.replace(aggregated_df, marks)
        else:
            retracted_periods = (
                None
                if changes.rescored is None
                else changes.rescored.selectExpr(summary.label)
            )
            result = upsert_aggregates(
                table,
                summary.key,
                aggregated_df,
                summary.merges,
                marks,
                retracted_periods,
            )
        log.info("%s: %d rows written", table.name, result.count)
        return result

    tasks = []
    for summary in summaries:
        committed = summary.table(warehouse).mark("reached") or {}
        start_offsets = (committed.get(source.name) for source in (events, store))
        tasks.append(
            partial(
                apply_changes,
                summary,
                (
                    None
                    if committed == offsets
                    else changes_since(*start_offsets, summary.period)
                ),
            )
        )
    return run_concurrently(warehouse.spark, *tasks)


@dataclass(frozen=True)
class _ScoredChanges:
    """The ``scored`` alerts to aggregate, including every alert of any period that contains a ``rescored`` alert."""

    scored: DataFrame
    is_whole: bool = False
    rescored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        events: Table,
        store: Table,
        event_offset: int | None,
        score_offset: int | None,
        period: str,
        is_shared: bool,
    ) -> "_ScoredChanges":
        def read_alerts(row_filter: RowFilter | None = None) -> DataFrame:
            return to_alerts(events.read_flagged("is_new", row_filter), "is_new")

        event_changes = events.changes(event_offset)
        score_changes = store.changes(score_offset)
        is_replaced = (
            event_changes.is_whole or score_changes.is_whole or event_changes.may_revise
        )
        if is_replaced or _is_bulk_update(
            event_changes.size + score_changes.size, events, store
        ):
            scored_df = with_scores(read_alerts(), store.read())
            return cls(
                truncate_lineage(scored_df) if is_shared else scored_df, is_whole=True
            )

        pending_df = to_alerts(event_changes.rows, "true AS is_new")
        scores_df = score_changes.rows
        matched_df = None
        rescored_df = None
        if event_changes.size and score_changes.size and not score_changes.may_revise:
            # Scores usually arrive in the same batch as their alerts. Only unmatched rows are looked up in the history.
            joined_df = truncate_lineage(
                pending_df.join(
                    scores_df.selectExpr(*SCORE_COLUMNS, "true AS is_scored"),
                    "id",
                    "full",
                )
            )
            matched_df = joined_df.where("is_new AND is_scored").drop("is_scored")
            if not joined_df.where("is_new IS NULL OR is_scored IS NULL").count():
                return cls(matched_df)
            pending_df = joined_df.where("is_scored IS NULL").select(pending_df.columns)
            scores_df = joined_df.where("is_new IS NULL")
        if score_changes.stamp != score_offset:
            historical_df = exclude_processed(
                read_alerts(BatchIds.of(scores_df).matching), pending_df
            )
            if score_changes.may_revise:
                rescored_df = truncate_lineage(historical_df.select("ts"))
                historical_df = exclude_processed(
                    read_alerts(TouchedPeriods.of(rescored_df, period).rows_in),
                    pending_df,
                )
            pending_df = truncate_lineage(pending_df.union(historical_df))
        scored_df = with_scores(
            pending_df, store.read(BatchIds.of(pending_df).narrowed)
        )
        scored_df = (
            scored_df if matched_df is None else scored_df.unionByName(matched_df)
        )
        return cls(
            truncate_lineage(scored_df) if is_shared else scored_df,
            rescored=rescored_df,
        )


def _is_bulk_update(num_changed: int, *inputs: Table) -> bool:
    return num_changed >= BULK_ROWS and all(
        num_changed >= BULK_SHARE * table.size() for table in inputs
    )


def upsert_aggregates(
    table: Table,
    key: Sequence[str],
    updates_df: DataFrame,
    merges: Mapping[str, str],
    marks: CommitMetadata,
    retracted_periods: DataFrame | None = None,
) -> WriteResult:
    """Merge partial aggregates into the stored rows by key, reading only the affected periods (the first key column).

    Stored aggregates in ``retracted_periods`` are reset before merging, and groups whose ``n`` ends up 0 are deleted.
    """
    period_col = key[0]
    updates_df = truncate_lineage(updates_df)
    periods_df = (
        updates_df.select(period_col)
        if retracted_periods is None
        else updates_df.select(period_col).union(retracted_periods)
    )
    existing_df = table.read(
        TouchedPeriods.of(periods_df, period_col, period_col).rows_in
    )
    if retracted_periods is not None:
        retractions_df = (
            retracted_periods.toDF("_void")
            .distinct()
            .selectExpr("*", "true AS _changed")
        )
        reset_exprs = (
            f"if(_changed, {0 if name == 'n' else 'NULL'}, {name}) AS {name}"
            for name in merges
        )
        existing_df = existing_df.join(
            retractions_df, expr(f"{period_col} <=> _void"), "left"
        ).selectExpr(*key, *reset_exprs, "_changed")
    combined_df = union_all(
        [updates_df.selectExpr("*", "true AS _changed"), existing_df]
    )
    merged_df = combined_df.groupBy(*key).agg(
        *map(expr, _alias_aggregates({**merges, "_changed": "any(_changed)"}))
    )
    return table.upsert(
        merged_df.where("_changed").select(updates_df.columns), marks, removing="n = 0"
    )
