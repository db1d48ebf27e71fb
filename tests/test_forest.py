"""Tests for forests, data splits and preprocessing on synthetic rows with a known labeling rule."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from alertsift.ml import splits
from alertsift.ml.scoring import score_rows
from alertsift.plans import training as plans
from tests.support import assert_rows_equal, collect_sorted

SCHEMA = (
    "id string, is_important int, level int, noise double, constant int, service string"
)
NUMERIC_COLUMNS = ["level", "noise", "constant"]


def planted(count, seed):
    """Yield rows labeled positive when level > 13 or the service is ssh; other features are uninformative."""
    rng = np.random.default_rng(seed)
    for i in range(count):
        level = int(rng.integers(16))
        service = ["dns", "ssh", "web", "web", "web", "web", None][rng.integers(7)]
        yield f"{seed}-{i}", int(level > 13 or service == "ssh"), level, float(
            rng.integers(50)
        ), 1, service


@pytest.mark.parametrize(
    "times, train",
    [
        ([], []),
        (["a"], []),
        (["b", None, "a", "b", "b"], "0234"),
        ([None, None, "z", None, None], "0123"),
    ],
)
def test_time_split(frame, times, train):
    df = splits.time_split(
        frame("id string, ts string", *((str(n), ts) for n, ts in enumerate(times)))
    )
    assert_rows_equal(
        df.select("id", "split"),
        [(str(n), "train" if str(n) in train else "test") for n in range(len(times))],
    )


def test_feature_names_exclude_metadata_and_leaky_columns(frame):
    df = frame("id string, ts string, is_important int, is_nmap int, hour int")
    assert splits.feature_names(df) == ["hour"]
    assert splits.feature_names(df, drop=["hour"]) == ["is_nmap"]


def test_stratified_splits_are_proportional_and_deterministic(spark, medium_dir):
    split_df = plans.stratified_split(spark, medium_dir)
    folds_df = plans.stratified_folds(spark, medium_dir)
    split_rows = collect_sorted(split_df)
    fold_rows = collect_sorted(folds_df)
    for label in (0, 1):
        assignments = [
            split for _, row_label, split in split_rows if row_label == label
        ]
        assert abs(assignments.count("test") - len(assignments) / 5) < 1
        assert (
            0.4
            < assignments[: len(assignments) // 2].count("test")
            / assignments.count("test")
            < 0.6
        )
        fold_sizes = Counter(
            fold for _, row_label, fold in fold_rows if row_label == label
        )
        assert (
            sorted(fold_sizes) == [1, 2, 3, 4, 5]
            and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
        )
    repartitioned_df = split_df.drop("split").repartition(5)
    assert_rows_equal(splits.holdout_split(repartitioned_df), split_rows)
    assert_rows_equal(splits.stratified_folds(repartitioned_df), fold_rows)
