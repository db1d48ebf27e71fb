"""Streaming ingestion of the alert feed. ``lines`` come from ``read_feed_stream`` or use the ``alert_lines`` schema."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from alertsift.functions.buckets import ONLINE_CUTOFFS, Ladder
from alertsift.functions.times import duration_ms
from alertsift.jobs.ingest import load_alert_lines, quarantine
from alertsift.ml.scoring import Model
from alertsift.operators import parsing
from alertsift.operators.alerts import to_alerts
from alertsift.operators.groups import union_all
from alertsift.operators.keyed import first_per_key
from alertsift.sources.feeds import add_line_numbers
from alertsift.sources.field_map import STANDARD_MAP, FieldMap
from alertsift.sources.scratch import cached
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming.recent_ids import ID_GROUPS, deduplicate_with_ttl
from alertsift.streaming.runner import (
    StreamOptions,
    get_batch_name,
    start,
    with_arrival_time,
)
from alertsift.streaming.scoring import score_alert_batch

_ARRIVAL_COLUMNS = ["id", "arrived_ms"]
# The JVM does not JIT-compile methods above this size, and the generated code that flattens an alert is about as large.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def load_alerts(
    warehouse: Warehouse,
    lines: DataFrame,
    options: StreamOptions,
    field_map: FieldMap = STANDARD_MAP,
) -> StreamingQuery:
    """Append each id once, however late its duplicates arrive.

    Ids are deduplicated against the event table, so the stream is stateless.
    """
    return start(
        lines,
        lambda batch_df, _: load_alert_lines(
            warehouse, add_line_numbers(batch_df), field_map
        ),
        options,
    )


def load_and_score_alerts(
    warehouse: Warehouse,
    model: Model,
    lines: DataFrame,
    options: StreamOptions,
    field_map: FieldMap = STANDARD_MAP,
    store: str = "online",
    ladder: Ladder = ONLINE_CUTOFFS,
) -> StreamingQuery:
    """Load alerts like ``load_alerts``, and score the new ones before they are committed.

    A failure between the two commits only repeats idempotent steps, and never leaves a stored alert without a score.
    """

    def upsert_scores(events_df: DataFrame) -> None:
        warehouse.scores(store).upsert(
            score_alert_batch(to_alerts(events_df), model, ladder)
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        load_alert_lines(
            warehouse,
            add_line_numbers(batch_df),
            field_map,
            before_commit=upsert_scores,
        )

    return start(lines, write_batch, options)


def load_alerts_with_bounded_memory(
    warehouse: Warehouse,
    lines: DataFrame,
    options: StreamOptions,
    lateness: str = "3 days",
    field_map: FieldMap = STANDARD_MAP,
    target: str = "feed_events",
    id_groups: int = ID_GROUPS,
) -> StreamingQuery:
    """Load alerts, deduplicating each id only for a TTL of ``lateness`` after it was stored. The target is never read.

    The TTL uses ``arrived_ms``, or the batch timestamp if that column is missing. Alert timestamps are too unreliable.
    A duplicate within the TTL is dropped and a later one is stored as another row; see ``deduplicate_with_ttl``. If
    several lines share an id and arrival millisecond, the first is stored. A checkpoint must always be resumed with the
    same ``id_groups``, the number of state rows that the tracked ids are hashed into.
    """
    table = warehouse.table(target)
    ttl_ms = duration_ms(warehouse.spark, lateness)
    lines = with_arrival_time(lines)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = get_batch_name(warehouse.spark, options, batch_id)
        with cached(
            parsing.parse_alert_lines(add_line_numbers(batch_df), field_map)
        ) as parsed_df:
            # State is only committed if the whole batch is computed, so materialize it even on a replay.
            parsed_df.count()
            if table.mark("batch") != batch_name:
                lines_df = parsed_df.where("_admitted IS NULL")
                keys_df = parsed_df.selectExpr("_admitted AS id", "arrived_ms")
                quarantine(warehouse, lines_df, "file_name", "line_no")
                first_lines_df = first_per_key(
                    parsing.filter_valid_lines(lines_df)[
                        *_ARRIVAL_COLUMNS, "line_no", "alert"
                    ],
                    _ARRIVAL_COLUMNS,
                    "line_no",
                )
                accepted_df = first_lines_df.join(
                    keys_df.hint("merge"), _ARRIVAL_COLUMNS, "left_semi"
                )
                table.append(
                    accepted_df.select("alert.*", "arrived_ms"),
                    marks={"batch": batch_name},
                )

    # Only ids and arrival times enter the stateful operator. Lines bypass it and join the accepted keys in the sink.
    accepted_keys_df = deduplicate_with_ttl(
        parsing.parse_alert_lines(lines, field_map.only("id")), ttl_ms, id_groups
    )
    # The sink parses lines and keys in one pass, so key rows need a placeholder line to avoid being dropped as blank.
    accepted_keys_df = accepted_keys_df.selectExpr(
        "id AS _admitted", "arrived_ms", "'-' AS line"
    )
    return start(
        union_all([lines, accepted_keys_df]),
        write_batch,
        options,
        settings=_CODEGEN_SETTINGS,
    )
