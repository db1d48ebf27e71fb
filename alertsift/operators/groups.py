"""Helpers for reports over a small set of named groups, such as models."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from alertsift.functions.text import quoted
from alertsift.sources.scratch import create_literal_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(
    dfs_by_name: Mapping[str, DataFrame], tag: str = "model"
) -> DataFrame:
    """Union DataFrames, prepending a ``tag`` column with the name of each row's source DataFrame."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS {tag}", "*")
        for name, df in dfs_by_name.items()
    )


def fill_missing_groups(
    summary_df: DataFrame,
    group_names: Sequence[str],
    zeros: Sequence[str] = (),
    tag: str = "model",
) -> DataFrame:
    """Fill in missing groups with nulls, or 0 in the ``zeros`` columns. Expects at most one row per group."""
    groups_df = create_literal_df(
        summary_df.sparkSession, [(name,) for name in group_names], f"{tag} string"
    )
    select_exprs = [
        f"coalesce({name}, 0) AS {name}" if name in zeros else name
        for name in summary_df.columns
    ]
    return groups_df.join(broadcast(summary_df), tag, "left").selectExpr(*select_exprs)
