"""Plans that run streaming jobs to completion over stored tables, as in a backfill, and return the sink contents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from alertsift.functions.times import duration_ms, epoch_ms
from alertsift.jobs.burst_counts import BURST_COUNTS_TABLE
from alertsift.jobs.scoring import merge_staged_scores, publish
from alertsift.jobs.summaries import CASES, LIVE_CASES, LIVE_TREND
from alertsift.ml.deployed import DeployedForest, load_deployed
from alertsift.operators.alerts import to_alerts, with_scores
from alertsift.operators.groups import union_with_tag
from alertsift.operators.keyed import first_per_key
from alertsift.operators.parsing import filter_valid_lines, parse_alert_lines
from alertsift.operators.skew import repartition_if_small
from alertsift.operators.triage import CASE_KEY
from alertsift.plans import inputs
from alertsift.sources.catalog import SCHEMAS, SCORE_COLUMNS, read_table
from alertsift.sources.feeds import read_table_stream
from alertsift.sources.warehouse import Warehouse
from alertsift.streaming import ingest, scoring
from alertsift.streaming.dashboard import keep_dashboard
from alertsift.streaming.pairing import backfill_pairs, paired_alerts
from alertsift.streaming.rollups import ROLLUP_INPUT_COLUMNS, keep_rollups
from alertsift.streaming.runner import run_available_now, feeding, replay_in_order
from alertsift.streaming.windows import CLOSED_BURSTS, backfill_closed_bursts

_TREND_COLUMNS = ("time_bucket", "avg_score", "max_score", "n")


def _load_online_model(spark: SparkSession, data_dir: str) -> DeployedForest:
    return load_deployed(spark, data_dir, "online")["online"]


def _read_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_alerts(read_table_stream(spark, data_dir, "alert_events"))


def _read_delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    deliveries = repartition_if_small(
        read_table(spark, data_dir, "alert_deliveries"), "delivery_no"
    )
    return deliveries.selectExpr(
        "'collector' AS file_name", "delivery_no AS line_no", "arrived_ms", "line"
    )


def _build_rollup_warehouse(
    spark: SparkSession, data_dir: str, rollup: str
) -> Warehouse:
    """Stream all alerts into a rollup in an empty warehouse, using the published scores, and return the warehouse."""
    warehouse = Warehouse.fresh(spark)
    store = Warehouse.fresh(spark, data_dir).scores("published")
    job = partial(keep_rollups, warehouse, store, rollups=[rollup])
    run_available_now(
        job,
        read_table_stream(spark, data_dir, "alert_events").select(
            *ROLLUP_INPUT_COLUMNS
        ),
    )
    return warehouse


def stream_ingest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the event table and return the newly inserted alerts."""
    warehouse = Warehouse.fresh(spark, data_dir)
    replay_in_order(
        partial(ingest.load_alerts, warehouse), inputs.feed(spark, data_dir), "line_no"
    )
    return warehouse.table("alert_events").added()


def stream_ingest_bounded_state(
    spark: SparkSession, data_dir: str, lateness: str = "3 days"
) -> DataFrame:
    """Stream the feed into a separate table, deduplicating by id within ``lateness``, and return that table."""
    warehouse = Warehouse.fresh(spark)
    job = partial(
        ingest.load_alerts_with_bounded_memory,
        warehouse,
        lateness=lateness,
        target="feed_events",
    )
    replay_in_order(job, inputs.feed(spark, data_dir), "line_no")
    return warehouse.read("feed_events").drop("arrived_ms")


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, lateness: str = "1 day", batches: int = 6
) -> DataFrame:
    """Replay the collector feed by arrival time, deduplicating by id within ``lateness``.

    Returns the stored alerts with their arrival times.
    """
    warehouse = Warehouse.fresh(spark)
    job = partial(
        ingest.load_alerts_with_bounded_memory,
        warehouse,
        lateness=lateness,
        target="feed_events",
    )
    replay_in_order(job, _read_delivery_lines(spark, data_dir), "arrived_ms", batches)
    return warehouse.read("feed_events")


def stream_feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw lines through to published scores and cases, and return the cases for historical and new alerts."""
    warehouse = Warehouse.fresh(spark, data_dir)
    job = partial(keep_dashboard, warehouse, _load_online_model(spark, data_dir))
    replay_in_order(job, inputs.feed(spark, data_dir), "line_no")
    return warehouse.read(CASES.name)


def stream_feed_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and score a stream of raw lines, and return the new alerts with their scores."""
    warehouse = Warehouse.fresh(spark, data_dir)
    job = partial(
        ingest.load_and_score_alerts,
        warehouse,
        _load_online_model(spark, data_dir),
        store="online",
    )
    replay_in_order(job, inputs.feed(spark, data_dir), "line_no")
    new_alerts = to_alerts(warehouse.table("alert_events").added())
    return with_scores(new_alerts, warehouse.scores("online").read()).drop("scored_at")


def stream_score_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the event stream with the online model and return the scores added to the published store."""
    store = Warehouse.fresh(spark, data_dir).scores("published")
    run_available_now(
        partial(scoring.score_new_alerts, store, _load_online_model(spark, data_dir)),
        _read_alert_stream(spark, data_dir),
    )
    return store.added().select("id", "risk_score", "risk_bucket", "scored_at")


def stream_fill_staging_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging table and return its rows with missing scores filled in by the online model."""
    scored_table = Warehouse.fresh(spark).table(
        "scored_staging", schema=SCHEMAS["alert_staging"]
    )
    job = partial(
        scoring.fill_staging_scores, scored_table, _load_online_model(spark, data_dir)
    )
    run_available_now(job, read_table_stream(spark, data_dir, "alert_staging"))
    return scored_table.read()


def stream_burst_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the running hourly counts per source and per source-destination pair."""
    return _build_rollup_warehouse(spark, data_dir, "bursts").read(BURST_COUNTS_TABLE)


def stream_closed_bursts(
    spark: SparkSession, data_dir: str, grace: str = "15 minutes", batches: int = 3
) -> DataFrame:
    """Replay collector alerts by first arrival and return counts for hourly windows closed after a grace period."""
    warehouse = Warehouse.fresh(spark)
    lines = filter_valid_lines(parse_alert_lines(_read_delivery_lines(spark, data_dir)))
    alerts = lines.select(
        "arrived_ms", "line_no", *(f"alert.{name}" for name in ROLLUP_INPUT_COLUMNS)
    )
    first_arrivals = first_per_key(alerts, ["id"], "struct(arrived_ms, line_no)")
    backfill_closed_bursts(
        warehouse, first_arrivals, duration_ms(spark, grace), batches
    )
    return warehouse.read(CLOSED_BURSTS.counts)


def stream_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the running per-minute risk trend."""
    return (
        _build_rollup_warehouse(spark, data_dir, "trend")
        .read(LIVE_TREND.name)
        .select(*_TREND_COLUMNS)
    )


def stream_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events and return the live case table."""
    return _build_rollup_warehouse(spark, data_dir, "cases").read(LIVE_CASES.name)


def stream_rollups_follow_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave alert batches with initial scores, a publish and corrections, and return the live cases and trend."""
    warehouse = Warehouse.fresh(spark)
    alerts = inputs.events(spark, data_dir).select(*ROLLUP_INPUT_COLUMNS)
    published_store = warehouse.scores("published")
    warehouse.scores("brf").replace(
        inputs.read_score_store(spark, data_dir, "brf").select(*SCORE_COLUMNS)
    )
    score_writes = (
        partial(
            published_store.append,
            inputs.read_score_store(spark, data_dir).select(*SCORE_COLUMNS),
        ),
        partial(publish, warehouse, "brf", backup=False),
        partial(
            merge_staged_scores, warehouse, read_table(spark, data_dir, "alert_staging")
        ),
    )
    # Hash alerts into batches by id, so each batch has late data for every minute
    # and scores arrive both before and after their alerts.
    assigned_batch = pmod(xxhash64("id"), len(score_writes) + 1)
    with feeding(
        partial(keep_rollups, warehouse, published_store, rollups=["cases", "trend"]),
        alerts,
    ) as send_batch:
        send_batch(alerts.where(assigned_batch == 0))
        for batch_index, write_scores in enumerate(score_writes, 1):
            write_scores()
            send_batch(alerts.where(assigned_batch == batch_index))
    trend = warehouse.read(LIVE_TREND.name).withColumnRenamed("time_bucket", "minute")
    panels = union_with_tag(
        {"case": warehouse.read(LIVE_CASES.name), "trend": trend}, "panel"
    )
    return panels.select(
        "panel", *CASE_KEY, "n", "avg_score", "max_score", "bucket", "last_seen"
    )


def stream_paired_alerts(
    spark: SparkSession, data_dir: str, deadline: str = "1 hour", batches: int = 2
) -> DataFrame:
    """Replay alerts and published scores as two event-time streams, and return every alert with its scoring delay."""
    warehouse = Warehouse.fresh(spark)
    deadline_ms = duration_ms(spark, deadline)
    alerts = inputs.alerts(spark, data_dir).selectExpr(
        "*", f"{epoch_ms('ts')} AS arrived_ms"
    )
    scores = inputs.read_score_store(spark, data_dir).selectExpr(
        *SCORE_COLUMNS, f"{epoch_ms('scored_at')} AS arrived_ms"
    )
    backfill_pairs(warehouse, alerts, scores, deadline_ms, batches)
    return paired_alerts(warehouse, deadline_ms)
