"""Join a stream of alerts with a stream of scores from an external scorer, and detect when the scorer stalls.

The stream-stream join buffers rows from each side only until a deadline, so its state holds one deadline's worth of
rows. A row that expires unmatched is evicted to the pairs table. An alert stored this way is overdue, and its score is
merged into the stored row however late it arrives.

Event time is ``arrived_ms``, or the batch timestamp if that column is missing. A row with a null id is a heartbeat
that only advances the watermark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from alertsift.operators.alerts import ALERT_COLUMNS
from alertsift.operators.delays import with_delays
from alertsift.operators.groups import union_with_tag, union_all
from alertsift.operators.keyed import BatchIds
from alertsift.sources.catalog import SCORE_COLUMNS
from alertsift.sources.scratch import cached, create_literal_df
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming.runner import (
    MAX_EVENT_TIME_MS,
    StreamOptions,
    get_batch_name,
    replay_in_order,
    start,
    with_arrival_time,
)

PAIRS_TABLE = "paired_alerts"
# How far the watermark trails the latest arrival, so that rows with the same timestamp can span several batches.
_WATERMARK_DELAY_MS = 1
# An invalid time maps to 0, which is always behind the watermark. Only heartbeats may use the upper half of the time
# range, so that a heartbeat at the maximum time expires every deadline.
_EVENT_TIME_MS = f"if(arrived_ms BETWEEN 0 AND {MAX_EVENT_TIME_MS} div if(id IS NULL, 1, 2), arrived_ms, 0L)"
_JOIN_SETTINGS = {
    # By default the slower stream would hold back the global watermark, and a stalled scorer would go undetected.
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # One state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_pairing_stream(
    warehouse: Warehouse,
    alerts_df: DataFrame,
    scores_df: DataFrame,
    options: StreamOptions,
    deadline_ms: int,
) -> StreamingQuery:
    """Maintain one row per id with the earliest ``alert`` and the latest ``score`` by arrival time.

    ``alerts_df`` has the triage schema and comes from a loader, which has already removed bursts of duplicate ids. A
    pair is stored as soon as it matches, and an unmatched row once the deadline has passed. Late data is never dropped:
    a row from before an earlier batch's end, or without a valid time, is stored immediately. Restarts and replays do
    not affect the result.
    """
    join_sides = [
        _prepare_join_side(alerts_df, "alert", ALERT_COLUMNS),
        _prepare_join_side(scores_df, "score", SCORE_COLUMNS),
    ]
    joined_df = _join_within_deadline(*join_sides, deadline_ms)
    table = warehouse.table(
        PAIRS_TABLE, schema=", ".join(map(" ".join, joined_df.dtypes))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(warehouse.spark, options, batch_id)
        previous_max_ms = table.mark("clock_ms") or _WATERMARK_DELAY_MS
        with cached(batch_df):
            # State is only committed if the whole batch is computed, so materialize it even on a replay.
            max_event_time_ms = batch_df.selectExpr(
                f"greatest(max(clock_ms), {previous_max_ms})"
            ).first()[0]
            if table.mark("batch") != batch_name:
                updates_df = batch_df.where(
                    f"id IS NOT NULL AND (clock_ms IS NULL OR clock_ms <= {previous_max_ms - _WATERMARK_DELAY_MS})"
                )
                combined_df = updates_df.select(joined_df.columns).unionByName(
                    table.read(BatchIds.of(updates_df).matching)
                )
                merged_df = combined_df.groupBy("id").agg(
                    F.min("alert").alias("alert"), F.max("score").alias("score")
                )
                table.upsert(
                    merged_df, {"batch": batch_name, "clock_ms": max_event_time_ms}
                )

    # The join silently drops rows behind its watermark, so all input rows also go to the sink, with their ``clock_ms``.
    return start(
        union_all([joined_df, *join_sides]),
        write_batch,
        options,
        settings=_JOIN_SETTINGS,
    )


def backfill_pairs(
    warehouse: Warehouse,
    alerts_df: DataFrame,
    scores_df: DataFrame,
    deadline_ms: int,
    num_batches: int = 2,
) -> None:
    """Replay stored alerts and scores in ``arrived_ms`` order, then advance the watermark past every deadline."""

    def start_query(stream_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        join_sides = (
            stream_df.where(col("side") == side) for side in ("alert", "score")
        )
        return start_pairing_stream(warehouse, *join_sides, options, deadline_ms)

    final_heartbeat_df = create_literal_df(
        warehouse.spark, [(MAX_EVENT_TIME_MS,)], "arrived_ms bigint"
    )
    tagged_df = union_with_tag(
        {"alert": union_all([alerts_df, final_heartbeat_df]), "score": scores_df},
        "side",
    )
    replay_in_order(
        start_query,
        tagged_df.withColumn("turn", expr(_EVENT_TIME_MS)),
        "turn",
        num_batches,
    )


def paired_alerts(warehouse: Warehouse, deadline_ms: int) -> DataFrame:
    """Return the stored alerts with their scores, delays and statuses. 'unscored' alerts have timed out of the join."""
    pairs_df = (
        warehouse.read(PAIRS_TABLE)
        .where("alert IS NOT NULL")
        .selectExpr(
            "id",
            *(f"alert.{name}" for name in ALERT_COLUMNS[1:]),
            *(f"score.{name}" for name in SCORE_COLUMNS[1:]),
            *(
                "alert.arrived_ms AS alert_ms",
                "score.arrived_ms AS score_ms",
                "score IS NOT NULL AS is_scored",
            ),
        )
    )
    return with_delays(pairs_df, deadline_ms)


def _prepare_join_side(df: DataFrame, side: str, columns: Sequence[str]) -> DataFrame:
    struct_expr = f"struct(arrived_ms, {', '.join(columns[1:])}) AS {side}"
    return with_arrival_time(df).selectExpr(
        "id", struct_expr, f"{_EVENT_TIME_MS} AS clock_ms"
    )


def _join_within_deadline(
    alerts_df: DataFrame, scores_df: DataFrame, deadline_ms: int
) -> DataFrame:
    """Full outer join alerts and scores on id, matching rows up to ``deadline_ms`` apart in either order."""

    def with_watermark(df: DataFrame, side: str) -> DataFrame:
        timestamped_df = df.selectExpr(
            f"id AS {side}_id", side, f"timestamp_millis(clock_ms) AS {side}_at"
        )
        return timestamped_df.withWatermark(
            f"{side}_at", f"{_WATERMARK_DELAY_MS} milliseconds"
        )

    interval = f"INTERVAL {deadline_ms} MILLISECONDS"
    join_condition = expr(
        f"alert_id = score_id AND score_at >= alert_at - {interval} AND score_at <= alert_at + {interval}"
    )
    joined_df = with_watermark(alerts_df, "alert").join(
        with_watermark(scores_df, "score"), join_condition, "full"
    )
    return joined_df.selectExpr("coalesce(alert_id, score_id) AS id", "alert", "score")
