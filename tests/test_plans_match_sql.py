"""Compare every plan that has a SQL equivalent against DuckDB, on both standard and adversarial datasets."""

import math
import re
from functools import partial
from importlib import import_module

import pytest

from alertsift.cli import iter_public_functions
from alertsift.plans import (
    features,
    features_sql,
    ingest_sql,
    quality,
    quality_sql,
    saved_views,
    scoring,
    scoring_sql,
    streams_sql,
    training_sql,
)
from alertsift.session import run_concurrently
from tests.support import assert_matches_sql, connect_duckdb

PLAN_MODULES = (
    "ingest",
    "history",
    "features",
    "scoring",
    "triage",
    "monitoring",
    "quality",
    "training",
    "streams",
)

# Maps plan name to (column the reference SQL can't reproduce, query for the remaining columns).
PLANS_WITH_EXCLUDED_COLUMN = {
    "ingest_sensor_events": ("id", ingest_sql.SENSOR_EVENTS_WITHOUT_ID),
    "score_new_and_publish": ("scored_at", scoring_sql.NEW_SCORES_WITHOUT_TIME),
    "evaluate_then_score_new": (
        "scored_at",
        training_sql.SCORES_BY_RECORDED_THRESHOLD_WITHOUT_TIME,
    ),
    "rescore_all_alerts": ("scored_at", scoring_sql.ALL_SCORES_WITHOUT_TIME),
    "score_table_to_csv": ("model_path", scoring_sql.EXPORTED_SCORES_WITHOUT_PATH),
    "stream_score_new_alerts": ("scored_at", streams_sql.LIVE_SCORES_WITHOUT_TIME),
    "record_model_metrics": ("recorded_at", training_sql.MODEL_METRICS_WITHOUT_TIME),
}


def discover_plans_with_sql():
    for module_name in PLAN_MODULES:
        plan_module = import_module(f"alertsift.plans.{module_name}")
        sql_module = import_module(f"alertsift.plans.{module_name}_sql")
        for plan in iter_public_functions(plan_module):
            name = plan.__name__
            free_column, sql = PLANS_WITH_EXCLUDED_COLUMN.get(
                name, (None, getattr(sql_module, name.upper(), None))
            )
            if sql:
                yield pytest.param(
                    getattr(saved_views, name, plan), free_column, sql, id=name
                )


def check_plan(spark, data_dir, plan, free_column, sql):
    result_df = plan(spark, data_dir)
    assert_matches_sql(
        result_df.drop(free_column) if free_column else result_df, data_dir, sql
    )
    values = (
        [value for (value,) in result_df.select(free_column).collect()]
        if free_column
        else []
    )
    assert None not in values
    if free_column == "id":
        assert len(set(values)) == len(values)
    elif free_column in ("scored_at", "recorded_at"):
        assert all(
            re.fullmatch(r"\d{4}-\d\d-\d\dT[\d:.]+Z", value) for value in set(values)
        )


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("plan, free_column, sql", list(discover_plans_with_sql()))
def test_plan_matches_reference_sql(
    spark, medium_dir, hostile_dir, plan, free_column, sql
):
    checks = (
        partial(check_plan, spark, dataset_dir, plan, free_column, sql)
        for dataset_dir in (medium_dir, hostile_dir)
    )
    run_concurrently(spark, *checks)


def test_approx_port_spread_is_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in connect_duckdb(data_dir)
        .execute(features_sql.EXACT_PORT_SPREAD)
        .fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in features.approx_port_spread(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, (n, num_ports) in exact.items():
        assert estimated[key][0] == n
        assert abs(estimated[key][1] - num_ports) <= (
            max(2, num_ports / 10) if num_ports else 0
        )


def test_approx_ranking_quality_is_within_tolerance(spark, data_dir):
    exact = sorted(
        connect_duckdb(data_dir).execute(quality_sql.EXACT_RANKING_QUALITY).fetchall()
    )
    estimated = sorted(quality.approx_ranking_quality(spark, data_dir).collect())
    for row, (*counts, auc, ap) in zip(
        estimated, (row[:5] for row in exact), strict=True
    ):
        assert list(row) == [
            *counts,
            pytest.approx(auc, abs=0.005),
            pytest.approx(ap, abs=0.01),
        ]


def test_approx_quantile_cutoffs_are_within_rank_error(spark, data_dir):
    cutoffs = scoring.approx_quantile_cutoffs(spark, data_dir).collect()
    assert len(cutoffs) == 9
    for model, _, quantile, n, cutoff in cutoffs:
        sql = f"SELECT risk_score FROM scores_{model} WHERE risk_score IS NOT NULL ORDER BY 1"
        scores = [
            score for (score,) in connect_duckdb(data_dir).execute(sql).fetchall()
        ]
        min_rank = math.floor((quantile - 0.001) * n)
        max_rank = min(math.ceil((quantile + 0.001) * n) + 1, n)
        assert (
            n == len(scores) and scores[min_rank - 1] <= cutoff <= scores[max_rank - 1]
        )
