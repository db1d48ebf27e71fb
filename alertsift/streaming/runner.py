"""Helpers for starting streaming queries and replaying stored tables through them."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from alertsift.operators.ordering import split_by_range
from alertsift.session import is_local, overriding
from alertsift.sources.files import Folder
from alertsift.sources.scratch import temporary_folder

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing uploads only a batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# The start of the year 2200, which is still within the pandas timestamp range.
MAX_EVENT_TIME_MS = 7_258_118_400_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Each row group is read by one task. A batch is often a few large files, so small row groups let all cores read it.
_STAGING_ROW_GROUP_BYTES = 2 << 20
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state partitioning options for a streaming query."""

    checkpoint: str
    """A shared folder for offsets and state. Restarting with the same folder resumes the query."""
    every: str | None = None
    """A trigger interval such as '10 seconds'. If None, the query processes all available data and stops."""
    state_partitions: int | None = None
    """Fixed by the first run of a checkpoint. Defaults to the cluster's shuffle partition count."""


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    options: StreamOptions,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write_batch``, which must be idempotent."""
    spark = stream_df.sparkSession
    settings = {**STATE_SETTINGS, **(settings or {})}
    if options.state_partitions:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(options.state_partitions)
    elif is_local(spark):
        # State partitions are never coalesced, and a single machine gains nothing from more state stores than cores.
        settings[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", options.checkpoint
    )
    writer = (
        writer.trigger(processingTime=options.every)
        if options.every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session config at startup, so the overrides are only needed until then.
    with _query_start_lock, overriding(spark, settings):
        return writer.foreachBatch(write_batch).start()


def with_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add ``arrived_ms`` if it is missing, using the batch timestamp, which is stable across replays."""
    if "arrived_ms" in stream_df.columns:
        return stream_df
    return stream_df.selectExpr("*", "unix_millis(current_timestamp()) AS arrived_ms")


def get_batch_name(spark: SparkSession, options: StreamOptions, batch_id: int) -> str:
    """Return an idempotency key for a batch that is stable across replays and unique across checkpoints."""
    return f"{Folder(spark, options.checkpoint).read_json('metadata')['id']}-{batch_id}"


StreamJob = Callable[[DataFrame, StreamOptions], StreamingQuery]


def run_available_now(job: StreamJob, stream_df: DataFrame) -> None:
    """Run a job once over all currently available data, using a temporary checkpoint."""
    with temporary_folder(stream_df.sparkSession, "stream") as checkpoint:
        job(stream_df, StreamOptions(checkpoint)).awaitTermination()


@contextmanager
def feeding(job: StreamJob, like: DataFrame) -> Iterator[Callable[[DataFrame], None]]:
    """Yield a function that stages rows with the schema of ``like`` and runs the job over all available input.

    The job stops after each call and resumes from its checkpoint on the next.
    """
    spark = like.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:

        def feed_batch(batch_df: DataFrame) -> None:
            batch_df.write.mode("append").option(
                "parquet.block.size", _STAGING_ROW_GROUP_BYTES
            ).parquet(f"{temp_dir}/landed")
            stream_df = spark.readStream.schema(like.schema).parquet(
                f"{temp_dir}/landed"
            )
            job(stream_df, StreamOptions(f"{temp_dir}/checkpoint")).awaitTermination()

        yield feed_batch


def replay_in_order(
    job: StreamJob, df: DataFrame, order_column: str, batches: int = 3
) -> None:
    """Backfill by replaying a table through a streaming job in batches of ascending ``order_column``.

    The file source does not preserve row order, so each range is staged and fully processed before the next.
    """
    with feeding(job, df) as feed_batch:
        for batch_df in split_by_range(df, order_column, batches):
            feed_batch(batch_df)
