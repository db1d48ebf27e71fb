"""Helpers for comparing results."""

import math
import os
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from alertsift.sources.catalog import EVENT_TYPES, SCHEMAS
from alertsift.sources.files import Folder
from alertsift.sources.scratch import create_literal_df


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        (value is None, value if isinstance(value, float) else 0.0) for value in row
    ]


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a canonical order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    actual_rows = collect_sorted(actual)
    expected_rows = (
        collect_sorted(expected)
        if isinstance(expected, DataFrame)
        else sorted(expected, key=_sort_key)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir, sql: str) -> None:
    result = connect_duckdb(data_dir).execute(sql)
    assert actual.columns == [column[0] for column in result.description]
    assert_rows_equal(actual, result.fetchall())


def make_events_df(spark, *alerts: dict) -> DataFrame:
    """Build an events DataFrame from partial records. ``id`` defaults to the row index, other fields to null."""
    rows = [
        [{"id": str(index), **alert}.get(name) for name in EVENT_TYPES]
        for index, alert in enumerate(alerts)
    ]
    return create_literal_df(spark, rows, SCHEMAS["alert_events"])


def make_lines_df(spark, *lines: str, first: int = 0) -> DataFrame:
    rows = [(line_no, "feed.json", line) for line_no, line in enumerate(lines, first)]
    return create_literal_df(spark, rows, SCHEMAS["alert_lines"])


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # With the default nullValue (the empty string), Spark would also read a quoted empty field as null.
    return spark.read.csv(
        path,
        schema,
        header=True,
        multiLine=True,
        escape='"',
        lineSep="\n",
        nullValue="\0",
    )


def count_shuffled_rows(spark, action) -> int:
    """Return the number of shuffle records written by the Spark jobs that ``action`` triggers."""
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())


def count_input_rows(spark, action) -> int:
    """Return the number of rows that ``action`` reads from files and caches, after Parquet data skipping."""
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def _sum_stage_metric(spark, action, get_metric) -> int:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        get_metric(status_store.lastStageAttempt(stage_id))
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def delete_last_commit(options):
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the batch commit."""
    commits_dir = f"{options.checkpoint}/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        os.remove(f"{commits_dir}/{name}")


def crash_on_table_commit(table, run, monkeypatch):
    def create_or_fail(folder, name, content, original_create=Folder.create_json):
        if folder.path.endswith(table):
            raise OSError("power cut")
        original_create(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(
        (StreamingQueryException, OSError), match="power cut"
    ):
        patch.setattr(Folder, "create_json", create_or_fail)
        run()


def roc_auc(labels_and_scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    positive_scores = [score for label, score in labels_and_scores if label == 1]
    negative_scores = [score for label, score in labels_and_scores if label == 0]
    return sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
