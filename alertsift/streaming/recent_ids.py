"""Stateful stream deduplication with a time to live (TTL) per id.

Spark's ``dropDuplicatesWithinWatermark`` evicts state only between batches, so which late duplicates it emits depends
on batch boundaries. Here every row is compared with the arrival time of the last accepted row for its id. The
watermark only evicts ids that can no longer affect the result.

Spark calls Python once per state key, which takes milliseconds. To amortize that cost, ids are hashed into groups and
each call processes a whole group.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from alertsift.streaming.runner import MAX_EVENT_TIME_MS

# A group's state is read and written in full. With 100 million tracked ids, that is about 5 MB per group.
ID_GROUPS = 1024
_STATE_SCHEMA = "ids array<string>, until_ms array<bigint>, kept_until_ms array<bigint>"
_NEVER_MS = np.iinfo(np.int64).max


def deduplicate_with_ttl(
    stream_df: DataFrame, ttl_ms: int, num_groups: int = ID_GROUPS
) -> DataFrame:
    """Deduplicate a stream by id, emitting each accepted (``id``, ``arrived_ms``) pair once. Null ids are ignored.

    An id is accepted when it first arrives, and again when it arrives more than ``ttl_ms`` after it was last accepted.
    If batches are in time order, their boundaries do not affect the result. A row from before an earlier batch's end
    is a duplicate if its id is still in state, and is accepted otherwise. State holds two timestamps per id, in
    ``num_groups`` groups. The group count does not affect the result, but must not change for the life of a checkpoint.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Reduce rows to distinct (id, time) pairs before the shuffle, to limit skew from a stuck sender.

        Each Arrow batch also gets a heartbeat row with its latest arrival time, which advances the watermark.
        """
        for batch in batches:
            distinct_arrivals = (
                pa.table(batch).drop_null().group_by(["id", "arrived_ms"]).aggregate([])
            )
            heartbeat = pa.table({"clock_ms": [pc.max(batch["arrived_ms"])]})
            yield from pa.concat_tables(
                [distinct_arrivals, heartbeat], promote_options="default"
            ).to_batches()

    def deduplicate_group(
        key: tuple[int | None], pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        ids, *deadlines = state.get if state.exists else ([], [], [])
        expires_at, evict_at = (dict(zip(ids, timestamps)) for timestamps in deadlines)
        watermark_ms = state.getCurrentWatermarkMs()
        accepted = []
        if not state.hasTimedOut:
            arrivals_pdf = pd.concat(pdf_iter).sort_values("arrived_ms")
            for alert_id, arrived_ms in zip(
                arrivals_pdf["id"], arrivals_pdf["arrived_ms"]
            ):
                if alert_id not in expires_at or arrived_ms > expires_at[alert_id]:
                    accepted.append((alert_id, arrived_ms))
                    expires_at[alert_id] = min(arrived_ms + ttl_ms, _NEVER_MS)
                evict_at[alert_id] = max(expires_at[alert_id], watermark_ms, 1)
        if retained := {
            alert_id: deadline
            for alert_id, deadline in evict_at.items()
            if deadline >= watermark_ms
        }:
            state.update(
                (
                    list(retained),
                    [expires_at[alert_id] for alert_id in retained],
                    list(retained.values()),
                )
            )
            state.setTimeoutTimestamp(min(retained.values()))
        else:
            state.remove()
        if accepted:
            yield pd.DataFrame(accepted, columns=["id", "arrived_ms"])

    # Only heartbeats have an event time, so the watermark never drops a data row as late.
    event_time_expr = f"timestamp_millis(if(clock_ms BETWEEN 0 AND {MAX_EVENT_TIME_MS}, clock_ms, NULL)) AS clock"
    return (
        stream_df.select("id", "arrived_ms")
        .mapInArrow(pre_aggregate, "id string, arrived_ms bigint, clock_ms bigint")
        .selectExpr(
            f"if(id IS NULL, NULL, pmod(xxhash64(id), {num_groups})) AS id_group",
            "id",
            "arrived_ms",
            event_time_expr,
        )
        .withWatermark("clock", "0 seconds")
        .groupBy("id_group")
        .applyInPandasWithState(
            deduplicate_group,
            "id string, arrived_ms bigint",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        # Spark can emit an all-null row from a task whose groups produce no output.
        .where("id IS NOT NULL")
    )
