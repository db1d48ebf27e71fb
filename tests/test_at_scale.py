"""Test the code paths for large or skewed data by forcing them on small inputs, and check the physical plans."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import desc, expr, spark_partition_id

from alertsift.jobs.snapshot import write_snapshot
from alertsift.ml.deployed import load_deployed
from alertsift.ml.scoring import score_rows
from alertsift.operators import bursts, evaluation, ordering, parsing, skew
from alertsift.operators.features import service_features
from alertsift.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    inputs,
    quality,
    quality_sql,
    saved_views,
    training,
    training_sql,
    triage,
)
from alertsift.session import overriding
from alertsift.sources.catalog import read_table
from alertsift.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows_equal

NO_COALESCE_OR_BROADCAST = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 0.5)
    with overriding(spark, NO_COALESCE_OR_BROADCAST):
        yield


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.groupBy(spark_partition_id())
        .agg(expr("count(*) AS n"), expr("max(xxhash64(*))"))
        .collect()
    )
    return max(size.n for size in sizes) / sum(size.n for size in sizes)


@pytest.mark.parametrize(
    "plan, sql",
    [
        (features.update_burst_features, features_sql.UPDATE_BURST_FEATURES),
        (features.enrich_techniques, features_sql.ENRICH_TECHNIQUES),
        (ingest.ingest_alert_feed, ingest_sql.INGEST_ALERT_FEED),
        (training.encode_categories, training_sql.ENCODE_CATEGORIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_salting_and_without_broadcast(
    spark, as_if_large, hostile_dir, plan, sql
):
    assert_matches_sql(plan(spark, hostile_dir), hostile_dir, sql)


@pytest.mark.parametrize(
    "source, destination",
    [("'hot'", "'one'"), ("'hot'", "NULL"), ("'hot'", "id"), ("NULL", "'one'")],
)
def test_burst_features_spread_hot_key_across_partitions(
    spark, as_if_large, source, destination
):
    events_df = spark.range(6000).selectExpr(
        "string(id) AS id",
        "'2025-03-01T08:00:00Z' AS ts",
        f"if(id % 2 = 0, {source}, string(id)) AS srcip",
        f"string({destination}) AS dstip",
        "string(id % 100) AS dstport",
    )
    features_df = bursts.burst_features(events_df)
    assert max_partition_fraction(features_df) < 0.2
    pair_count = {"'one'": 3000, "NULL": 0, "id": 1}[destination]
    assert_rows_equal(
        features_df.where("id = '0'"),
        [("0", 0, 0, 0) if source == "NULL" else ("0", 3000, 50, pair_count)],
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_is_balanced_and_matches_left_join(spark, as_if_large, hot_key):
    skewed_df = spark.range(6000).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = skew.lookup_join(skewed_df, lookup_df, "key")
    assert max_partition_fraction(joined_df) < 0.3
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_ranks_and_running_sums_match_in_memory_sort(frame, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaab"), str(n), rng.choice([None, 1, 1, 1, 2]), rng.randrange(2))
        for n in range(1500)
    ]
    expected = []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: (row[2] or 0, row[1]),
            reverse=True,
        )
        running_hits = list(accumulate(row[3] for row in group_rows))
        expected += [
            (row[1], i + 1, len(group_rows), running_hits[i])
            for i, row in enumerate(group_rows)
        ]
    df = frame("g string, id string, level int, hit int", *rows)
    order_by = [desc("level"), desc("id")]
    ranked_df = ordering.with_rank(df, order_by, ["g"])
    assert max_partition_fraction(ranked_df) < 0.25
    assert_rows_equal(
        ranked_df.select("id", "rank", "group_size"), [row[:3] for row in expected]
    )
    running_sums_df = ordering.with_running_sums(
        df, order_by, {"rank": "1", "hits": "hit"}, ["g"]
    )
    assert max_partition_fraction(running_sums_df) < 0.25
    assert_rows_equal(
        running_sums_df.select("id", "rank", "rank_total", "hits"), expected
    )
    for offset in (3, ordering.SMALL_TOP_K_LIMIT):
        page_df = ordering.top_k(df, order_by, 5, ["g"], offset)
        assert_rows_equal(
            page_df.select("id", "rank"),
            [row[:2] for row in expected if offset < row[1] <= offset + 5],
        )


def test_approx_distinct_ports_is_accurate_for_high_volume_sources(spark):
    events_df = spark.range(150_000).selectExpr(
        "string(id % 3) AS srcip", "'t' AS ts", "'d' AS dstip", "id"
    )
    events_df = events_df.withColumn(
        "dstport", expr("string(id DIV 3 % array(50, 3000, 50000)[int(id % 3)])")
    )
    estimates = [
        row.distinct_ports
        for row in sorted(bursts.approx_distinct_ports(events_df).collect())
    ]
    assert estimates == pytest.approx([50, 3000, 50000], rel=0.05)


def test_approx_ranking_quality_falls_back_to_exact_for_clustered_scores(spark):
    predictions_df = spark.range(400).selectExpr(
        "'m' AS model",
        "0.6 + id / 1e12 AS risk_score",
        "int(id >= 300) AS is_important",
    )
    assert_rows_equal(
        evaluation.approx_ranking_quality(predictions_df, ["m"]),
        [("m", 400, 100, 1.0, 1.0)],
    )


def test_search_uses_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    plan = get_query_plan(saved_views.search_alerts(spark, small_dir), capsys)
    assert (
        "GreaterThanOrEqual(ts,2025-03-03T00:00:00)" in plan
        and "LessThan(ts,2025-03-12T12:00:01)" in plan
    )
    assert "GreaterThanOrEqual(risk_score,0.02)" in plan
    assert "full_log" not in plan
    assert re.search(r"row_number\(\), 60, Partial", plan)


def test_triage_cases_uses_top_k_without_python_udfs(spark, small_dir, capsys):
    plan = get_query_plan(triage.triage_cases(spark, small_dir), capsys)
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_bucketed_snapshot_joins_without_shuffle(
    spark, as_if_large, stocked, small_dir, tmp_path, capsys
):
    snapshot_dir = str(tmp_path / "snapshot")
    write_snapshot(stocked, snapshot_dir, buckets=4)
    with pytest.raises(FileExistsError):
        write_snapshot(stocked, snapshot_dir, buckets=4)
    # Drop the catalog entries to simulate a new session that has only the snapshot directory.
    for table in spark.sql("SHOW TABLES LIKE 'alertsift_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    metrics_df = quality.threshold_metrics(spark, snapshot_dir)
    assert "hashpartitioning(id" not in get_query_plan(metrics_df, capsys)
    assert_matches_sql(metrics_df, small_dir, quality_sql.THRESHOLD_METRICS)
    assert "hashpartitioning(id" not in get_query_plan(
        triage.triage_cases(spark, snapshot_dir), capsys
    )
    snapshot_warehouse = Warehouse.fresh(spark, snapshot_dir)
    scored_df = snapshot_warehouse.read("alert_events").join(
        snapshot_warehouse.scores("rf").read(), "id"
    )
    assert "Exchange" not in get_query_plan(scored_df, capsys)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    ranked_df = ordering.with_rank(
        inject_task_failure(spark.range(0, 500, 1, 3)), [desc("id")]
    )
    write_result = warehouse.table("ranked").append(
        inject_task_failure(ranked_df.select("id", "rank"))
    )
    assert write_result.count == 500
    assert_rows_equal(warehouse.read("ranked"), [(i, 500 - i) for i in range(500)])


def test_hot_path_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    events_df = inputs.events(spark, small_dir)
    lines_df = read_table(spark, small_dir, "alert_lines")
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            parsing.parse_alert_lines(lines_df),
            service_features(events_df),
            bursts.alert_features(events_df),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, capsys, "codegen")
            )
            assert max(map(int, method_sizes)) < 8000


def test_multiple_models_share_one_arrow_eval_python_node(spark, small_dir, capsys):
    df = inputs.read_forest_features(spark, small_dir)
    for name, model in load_deployed(spark, small_dir, "rf", "brf").items():
        df = score_rows(df, model, output=name)
    assert (
        get_query_plan(df.selectExpr("rf", "brf", "rf > 0.5"), capsys, "simple").count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_forest_features_require_one_shuffle(spark, small_dir, capsys):
    assert (
        get_query_plan(
            inputs.read_forest_features(spark, small_dir), capsys, "simple"
        ).count("Exchange")
        == 1
    )
