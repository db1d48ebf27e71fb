"""Tests for windows that are evicted from streaming state when they close. All alerts are synthetic."""

import os
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from alertsift.session import overriding
from alertsift.sources.feeds import read_parquet_stream
from alertsift.streaming.runner import STATE_SETTINGS
from alertsift.streaming.windows import (
    CLOSED_BURSTS,
    HOUR_MS,
    keep_closed_bursts,
    start_windowed_counts,
)
from tests.support import assert_rows_equal, crash_on_table_commit

STRING_COLUMNS = ("id", "ts", "srcip", "dstip", "dstport")
EVENT_SCHEMA = ", ".join(
    [*(f"{name} string" for name in STRING_COLUMNS), "arrived_ms long"]
)
MARCH_1_MS = 1_740_787_200_000
GRACE_MS = HOUR_MS // 4


def at(hour):
    return datetime.fromtimestamp((MARCH_1_MS + hour * HOUR_MS) / 1000, UTC).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )


@pytest.fixture
def land(inbox):
    """Write the next file, of alerts that arrive at one hour and are given as time, source, destination and port."""
    counter = count(1)
    schema = pa.schema(
        [*((name, pa.string()) for name in STRING_COLUMNS), ("arrived_ms", pa.int64())]
    )

    def write_batch(arrival_hour, *alerts):
        arrival = {"arrived_ms": int(MARCH_1_MS + arrival_hour * HOUR_MS)}
        rows = [
            dict(zip(STRING_COLUMNS, (str(next(counter)), *alert))) | arrival
            for alert in alerts
        ]
        path = inbox / f"{(file_number := next(counter))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows or [arrival], schema), path)
        os.utime(path, (file_number, file_number))

    return write_batch


def test_state_is_bounded_and_alerts_are_counted_exactly_once(
    spark, warehouse, land, inbox, options
):
    hours = [3 * i + 0.5 for i in range(30)]
    delays = (0, 0, 3, 6, 9, 72)
    for hour in hours:
        land(
            hour,
            *((at(hour - delay), f"{delay} hours late") for delay in delays),
            ("no date", "untimed"),
        )
    land(1_000)
    counts_table = warehouse.table("tallies", ())
    stream_df = read_parquet_stream(spark, str(inbox), EVENT_SCHEMA, 1)
    start_windowed_counts(
        stream_df,
        {"ts": "ts", "srcip": "srcip"},
        counts_table,
        options,
        HOUR_MS,
        GRACE_MS,
    ).awaitTermination()

    with overriding(spark, STATE_SETTINGS):
        state_dfs = (
            spark.read.format("statestore").load(options.checkpoint, batchId=batch_id)
            for batch_id in (5, 17, 29)
        )
        # State holds one key for the latest window and two for the previous window.
        assert [state_df.count() for state_df in state_dfs] == [3, 3, 3]
    expected = {
        (at(hour - delay), f"{delay} hours late", delays.count(delay))
        for hour in hours
        for delay in delays
    }
    assert_rows_equal(
        counts_table.read().groupBy("ts", "srcip").sum("n"),
        [*expected, ("no date", "untimed", 30)],
    )
    late_df = counts_table.read().where("is_late").select("srcip").distinct()
    assert_rows_equal(late_df, [("9 hours late",), ("72 hours late",), ("untimed",)])


def test_late_alerts_increment_closed_window_counts_after_crash(
    spark, warehouse, land, inbox, options, monkeypatch
):
    def run_stream():
        keep_closed_bursts(
            warehouse,
            read_parquet_stream(spark, str(inbox), EVENT_SCHEMA),
            options,
            GRACE_MS,
        ).awaitTermination()
        return warehouse.read(CLOSED_BURSTS.counts)

    # The second alert's event time is a year in the future, which must not close the first alert's window.
    land(1.1, (at(0.5), "s", "d", "22"), (at(8_760), "wrong clock"))
    assert_rows_equal(run_stream(), [])
    land(1.3, (at(0.9), "s", None, "022"), (at(1.3), None))
    crash_on_table_commit(CLOSED_BURSTS.counts, run_stream, monkeypatch)
    land(
        1.4,
        (at(0.1), "s", "d", "22.0"),
        (at(0.2), "s", "d", "80"),
        (at(1.4), "still open"),
    )
    assert_rows_equal(
        run_stream(),
        [
            ("source", "2025-03-01T00", "s", None, 4, 2),
            ("pair", "2025-03-01T00", "s", "d", 3, None),
        ],
    )
    assert_rows_equal(
        warehouse.read(CLOSED_BURSTS.source).groupBy("is_late").sum("n"),
        [(False, 2), (True, 2)],
    )
