"""Event-time windowed alert counts, held in streaming state until the watermark closes each window.

The live rollups rewrite a frequently updated group on every batch and require all alerts to be stored. This module
stores no alerts. An open window exists only in Spark's state store and is emitted to a counts table once, a grace
period after its end. Alerts that arrive after that are appended immediately as late counts, and the stored counts for
their hour are reloaded and incremented.

The watermark follows the maximum event time seen so far. Each alert's event time is capped at its arrival time
(``arrived_ms``, or the batch time if that column is absent), so a sender with a wrong date cannot close windows early.
A row without an id is a heartbeat: it is not counted and only advances the watermark, using its arrival time.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, timestamp_millis, window
from pyspark.sql.streaming import StreamingQuery

from alertsift.functions.times import epoch_ms, hour_key
from alertsift.jobs.burst_counts import BurstTables, update_burst_counts
from alertsift.operators.groups import union_all
from alertsift.sources.scratch import cached, create_literal_df
from alertsift.sources.warehouse import Table, Warehouse
from alertsift.streaming.runner import (
    MAX_EVENT_TIME_MS,
    StreamOptions,
    get_batch_name,
    replay_in_order,
    start,
    with_arrival_time,
)

CLOSED_BURSTS = BurstTables(
    "hourly_tallies", "closed_probed_ports", "closed_burst_counts", weight="n"
)
HOUR_MS = 3_600_000

_BURST_KEY = {
    "ts": hour_key("ts"),
    "srcip": "srcip",
    "dstip": "dstip",
    "dstport": "dstport",
}
# Invalid times are treated as 0. The upper half of the time range is reserved for heartbeats (rows without an id), so
# a heartbeat at the maximum time closes every window.
_ARRIVAL_MS = f"if(arrived_ms BETWEEN 0 AND {MAX_EVENT_TIME_MS} div if(id IS NULL, 1, 2), arrived_ms, 0L)"
_EVENT_TIME_MS = (
    f"least({_ARRIVAL_MS}, if(id IS NULL, NULL, greatest({epoch_ms('ts')}, 0L)))"
)
_WINDOW_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # Spark's default, under which late rows are identified using the previous batch's watermark.
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
}


def start_windowed_counts(
    alerts: DataFrame,
    key_exprs: Mapping[str, str],
    counts_table: Table,
    options: StreamOptions,
    window_ms: int,
    grace_ms: int,
    after_batch: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Start a query that appends the count ``n`` per window and grouping key once the window has closed.

    ``key_exprs`` maps key column names to SQL expressions. Late alerts, including those without a valid timestamp, are
    appended as additional rows with ``is_late`` set. Every alert is therefore either counted in exactly one row or
    still in state, regardless of ordering, batching, restarts and replays. State holds one count per open window and
    key. Hot keys are partially aggregated before the shuffle.
    """
    key_columns = (f"{sql} AS {name}" for name, sql in key_exprs.items())
    keyed_df = with_arrival_time(alerts).selectExpr(
        *key_columns, "bigint(id IS NOT NULL) AS n", f"{_EVENT_TIME_MS} AS clock_ms"
    )
    watermarked_df = keyed_df.withColumn(
        "clock", timestamp_millis("clock_ms")
    ).withWatermark("clock", f"{grace_ms} milliseconds")
    window_counts_df = watermarked_df.groupBy(
        window("clock", f"{window_ms} milliseconds"), *key_exprs
    ).agg(F.sum("n").alias("n"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(counts_table.spark, options, batch_id)
        prev_max_event_ms, max_event_ms = (
            counts_table.mark("clocks_ms") if batch_id else (0, 0)
        )
        with cached(batch_df):
            # State only advances if the whole batch is computed, so this must also run for a replayed batch.
            new_max_event_ms = batch_df.selectExpr(
                f"greatest(max(clock_ms), {max_event_ms}L)"
            ).first()[0]
            if counts_table.mark("batch") != batch_name:
                late_condition = f"(clock_ms div {window_ms} + 1) * {window_ms} <= {prev_max_event_ms - grace_ms}"
                closed_or_late_df = batch_df.where(
                    f"n > 0 AND (clock_ms IS NULL OR {late_condition})"
                )
                counts_df = closed_or_late_df.groupBy(
                    *key_exprs, isnotnull("clock_ms").alias("is_late")
                ).agg(F.sum("n").alias("n"))
                counts_table.append(
                    counts_df,
                    marks={
                        "batch": batch_name,
                        "clocks_ms": [max_event_ms, new_max_event_ms],
                    },
                )
        after_batch()

    # The aggregation silently drops late rows, so union its output with all input rows and their event times.
    return start(
        union_all([window_counts_df.drop("window"), keyed_df]),
        write_batch,
        options,
        settings=_WINDOW_SETTINGS,
    )


def keep_closed_bursts(
    warehouse: Warehouse, events: DataFrame, options: StreamOptions, grace_ms: int
) -> StreamingQuery:
    """Maintain per-source and per-pair counts for each closed hour. ``events`` come from a loader, deduplicated by id."""
    counts_table = warehouse.table(CLOSED_BURSTS.source, ())
    update_counts = partial(update_burst_counts, warehouse, CLOSED_BURSTS)
    return start_windowed_counts(
        events, _BURST_KEY, counts_table, options, HOUR_MS, grace_ms, update_counts
    )


def backfill_closed_bursts(
    warehouse: Warehouse, events: DataFrame, grace_ms: int, num_batches: int
) -> None:
    """Replay stored events in ``arrived_ms`` order, then advance the watermark to close every window."""
    final_heartbeat_df = create_literal_df(
        warehouse.spark, [(MAX_EVENT_TIME_MS,)], "arrived_ms bigint"
    )
    input_df = union_all(
        [events.select("id", "arrived_ms", *_BURST_KEY), final_heartbeat_df]
    )
    with cached(input_df.withColumn("turn", expr(_ARRIVAL_MS))) as replay_df:
        replay_in_order(
            partial(keep_closed_bursts, warehouse, grace_ms=grace_ms),
            replay_df,
            "turn",
            num_batches,
        )
