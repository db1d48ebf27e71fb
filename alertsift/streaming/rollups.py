"""Incremental rollups of cases, the risk trend and hourly activity, so that dashboards need not re-aggregate history.

The job consumes two streams: incoming alerts and the commits of a score store. It is stateless, because a score may
arrive weeks after its alert or be corrected at any time, so no watermark could evict state without losing data.
Instead, each batch reads back only the stored rows that it affects, as described in ``jobs.summaries``.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from alertsift.jobs.burst_counts import update_burst_counts
from alertsift.jobs.summaries import LIVE_CASES, LIVE_TREND, update_summaries
from alertsift.operators.groups import union_all
from alertsift.operators.keyed import deduplicate_by_id
from alertsift.session import run_concurrently
from alertsift.sources.files import Folder
from alertsift.sources.scratch import cached
from alertsift.sources.warehouse import Table, Warehouse
from alertsift.streaming.runner import StreamOptions, start

_SUMMARIES = {"cases": LIVE_CASES, "trend": LIVE_TREND}
ROLLUPS = (*_SUMMARIES, "bursts")
# The event columns that the rollups require.
ROLLUP_INPUT_COLUMNS = (
    "id",
    "ts",
    "rule_description",
    "srcip",
    "dstip",
    "dstport",
    "agent_ip",
    "agent_name",
)


def update_rollups(
    warehouse: Warehouse, store: Table, rollups: Collection[str] = ROLLUPS
) -> None:
    """Update the selected ``ROLLUPS`` from the event table and a score store."""
    update_tasks = (
        [partial(update_burst_counts, warehouse)] if "bursts" in rollups else []
    )
    if summaries := [
        summary for name, summary in _SUMMARIES.items() if name in rollups
    ]:
        update_tasks.append(partial(update_summaries, warehouse, store, summaries))
    run_concurrently(warehouse.spark, *update_tasks)


def keep_rollups(
    warehouse: Warehouse,
    store: Table,
    arriving: DataFrame | None,
    options: StreamOptions,
    rollups: Collection[str] = ROLLUPS,
) -> StreamingQuery:
    """Start a stream that keeps the rollups equal to the batch reports over all stored alerts and current scores.

    ``arriving`` is a stream of events, and those with new ids are appended to the event table. If it is None, the job
    processes what other jobs add to that table. Arrival order, lateness, batch boundaries and restarts do not affect
    the result.
    """
    if unknown_rollups := [name for name in rollups if name not in ROLLUPS]:
        raise ValueError(
            f"unknown rollups: {', '.join(unknown_rollups)}; choose from {', '.join(ROLLUPS)}"
        )
    events_table = warehouse.table("alert_events")
    seen_stamps = Folder(warehouse.spark, f"{options.checkpoint}/store-stamps")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        if not seen_stamps.has(stamp := str(store.stamp())):
            seen_stamps.create_json(stamp, None)
        if arriving is not None:
            with cached(
                batch_df.where("id IS NOT NULL").select(arriving.columns)
            ) as alerts_df:
                events_table.append(deduplicate_by_id(events_table.lacking(alerts_df)))
        update_rollups(warehouse, store, rollups)

    # Skip the initial update if unseen scores will trigger a batch, which then covers them and new alerts in one pass.
    has_pending_scores = (
        seen_stamps.exists()
        and (stamp := store.stamp()) > 0
        and not seen_stamps.has(str(stamp))
    )
    if events_table.exists() and not has_pending_scores:
        update_rollups(warehouse, store, rollups)
    return start(
        union_all(
            [events_table.commits() if arriving is None else arriving, store.commits()]
        ),
        write_batch,
        options,
    )
