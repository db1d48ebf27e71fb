"""Alert scoring latency. An alert does not appear in any queue or case until it is scored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_subtract

from alertsift.functions.times import time_label

STATUSES = ("on_time", "late", "untimed", "unscored")


def with_delays(timings_df: DataFrame, deadline_ms: int) -> DataFrame:
    """Replace ``alert_ms``, ``score_ms`` and ``is_scored`` with ``delay_ms`` and a ``status`` from ``STATUSES``.

    The deadline is inclusive. A score that precedes its alert has a negative delay and counts as on time. A scored
    alert that is missing either timestamp is 'untimed'.
    """
    status_expr = f"""CASE WHEN is_scored IS NOT TRUE THEN 'unscored' WHEN delay_ms IS NULL THEN 'untimed'
        WHEN delay_ms <= {deadline_ms} THEN 'on_time' ELSE 'late' END"""
    delays_df = timings_df.withColumn("delay_ms", try_subtract("score_ms", "alert_ms"))
    return delays_df.withColumn("status", expr(status_expr)).drop(
        "alert_ms", "score_ms", "is_scored"
    )


def hourly_delays(delays_df: DataFrame) -> DataFrame:
    """Aggregate status counts and the maximum delay per event-time hour, to help detect outages."""
    return delays_df.groupBy(expr(f"{time_label('ts', 'hour')} AS hour")).agg(
        expr("count(*) AS n"),
        *(expr(f"count_if(status = '{status}') AS n_{status}") for status in STATUSES),
        expr("max(delay_ms) AS longest_delay_ms"),
        expr(
            "max(rule_level) FILTER (WHERE status IN ('late', 'unscored')) AS worst_level_kept_waiting"
        ),
    )
