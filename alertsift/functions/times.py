"""Alert timestamp helpers. Timestamps are handled as ISO 8601 UTC strings, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from alertsift.functions.text import quoted

# Prefix length of 'yyyy-MM-dd HH:mm:ss' for each time unit.
UNIT_WIDTHS = {"second": 19, "minute": 16, "hour": 13, "day": 10}
GRANULARITIES = ("minute", "hour", "day")

_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def unit_width(unit: str) -> int:
    if unit not in UNIT_WIDTHS:
        raise ValueError(
            f"unknown time unit {unit!r}; choose from {', '.join(UNIT_WIDTHS)}"
        )
    return UNIT_WIDTHS[unit]


def time_label(ts: str, unit: str) -> str:
    """Truncate ``ts`` to a unit, e.g. '2025-03-01 13' for an hour. Null unless it starts with a valid datetime."""
    is_valid = f"{ts} RLIKE {quoted(_TIME_PATTERN)} AND try_cast(left({ts}, 10) AS DATE) IS NOT NULL"
    return f"if({is_valid}, replace(left({ts}, {unit_width(unit)}), 'T', ' '), NULL)"


def hour_key(ts: str) -> str:
    """Extract the date-and-hour prefix without validating it. Used as the grouping key for activity counts."""
    return f"left({ts}, {UNIT_WIDTHS['hour']})"


def epoch_ms(ts: str) -> str:
    """The time, to the whole second, in milliseconds since 1970. Null unless ``ts`` starts with a real date-time."""
    return f"unix_millis(timestamp(concat({time_label(ts, 'second')}, 'Z')))"


def duration_ms(spark: SparkSession, interval: str) -> int:
    """Convert a non-negative interval such as '3 days' to milliseconds."""
    epoch = "TIMESTAMP_NTZ '1970-01-01'"
    millis = spark.sql(
        f"SELECT timestampdiff(MILLISECOND, {epoch}, {epoch} + INTERVAL {quoted(interval)})"
    ).first()[0]
    if millis < 0:
        raise ValueError(f"a time limit must not be negative: {interval}")
    return millis


def utc_now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


@dataclass(frozen=True)
class TimeWindow:
    """A time range with optional, inclusive bounds at second precision. Setting a bound excludes null timestamps."""

    since: str | None = None
    until: str | None = None

    def holds(self, ts: str = "ts") -> str:
        """Build the filter predicate on the raw column so that Parquet statistics can be used to skip row groups."""
        width = UNIT_WIDTHS["second"]
        conditions = []
        if self.since:
            conditions.append(f"{ts} >= {quoted(self.since[:width])}")
        if self.until and len(self.until) >= width:
            exclusive_end = self.until[: width - 1] + chr(
                ord(self.until[width - 1]) + 1
            )
            conditions.append(f"{ts} < {quoted(exclusive_end)}")
        elif self.until:
            conditions.append(f"{ts} <= {quoted(self.until)}")
        return " AND ".join(conditions) or "true"


ALL_TIME = TimeWindow()
