"""Skew-resistant ranks, running sums and top-k queries that never sort a whole group in one task.

``group_by`` columns must be non-null and low-cardinality, such as model or class. One group may hold most of the rows.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
)

from alertsift.sources.scratch import truncate_lineage, create_literal_df

Order = Sequence[Column | str]

# Up to this limit, Spark reduces each partition to its local top-k rows before the shuffle.
SMALL_TOP_K_LIMIT = 1000


def top_k(
    df: DataFrame,
    order_by: Order,
    k: int,
    group_by: Sequence[str] = (),
    offset: int = 0,
) -> DataFrame:
    """Return the top ``k`` rows per group after skipping ``offset``. A 1-based ``rank`` follows the group columns."""
    if k < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    max_rank = offset + k
    if max_rank > SMALL_TOP_K_LIMIT:
        ranked_df = with_rank(df, order_by, group_by)
    elif group_by:
        ranked_df = df.withColumn(
            "rank", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    else:
        top_df = (
            df.orderBy(*order_by)
            .limit(max_rank)
            .coalesce(1)
            .sortWithinPartitions(*order_by)
        )
        ranked_df = top_df.withColumn("rank", monotonically_increasing_id() + 1)
    value_columns = _quoted_column_names(df.drop(*group_by))
    return ranked_df.where(f"rank <= {max_rank} AND rank > {offset}").selectExpr(
        *group_by, "int(rank) AS rank", *value_columns
    )


def with_rank(
    df: DataFrame, order_by: Order, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``. The ordering must have no ties."""
    sorted_df = _sort_into_partitions(df, [*group_by, *order_by])
    joined_df = sorted_df.join(
        _partition_offsets(sorted_df, group_by, {"rank": "1"}), ["_run", *group_by]
    )
    return joined_df.selectExpr(
        *_quoted_column_names(df),
        "_rank_before + _row - _first_row + 1 AS rank",
        "rank_total AS group_size",
    )


def with_running_sums(
    df: DataFrame,
    order_by: Order,
    sum_exprs: Mapping[str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """For each ``name: expr``, add the inclusive running sum as ``name`` and the group total as ``<name>_total``."""
    sorted_df = _sort_into_partitions(df, [*group_by, *order_by])
    # Hash partitioning on _run would assign several sorted partitions to some tasks and none to others.
    repartitioned_df = sorted_df.repartitionById(
        max(1, sorted_df.rdd.getNumPartitions()), "_run"
    )
    running_window = f"OVER (PARTITION BY {', '.join(['_run', *group_by])} ORDER BY _row ROWS UNBOUNDED PRECEDING)"
    local_sums_df = repartitioned_df.selectExpr(
        "*",
        *(
            f"sum({expr}) {running_window} AS _{name}"
            for name, expr in sum_exprs.items()
        ),
    )
    return local_sums_df.join(
        _partition_offsets(sorted_df, group_by, sum_exprs), ["_run", *group_by]
    ).selectExpr(
        *_quoted_column_names(df),
        *(f"_{name}_before + _{name} AS {name}" for name in sum_exprs),
        *(f"{name}_total" for name in sum_exprs),
    )


def split_by_range(df: DataFrame, column: str, num_splits: int) -> Iterator[DataFrame]:
    """Split the rows into at most ``num_splits`` similarly sized ranges of a non-null numeric column."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        df.agg(percentile_approx(column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for low, high in pairwise([None, *sorted(set(boundaries or [])), None]):
        split_df = df if low is None else df.where(col(column) > low)
        yield split_df if high is None else split_df.where(col(column) <= high)


def _quoted_column_names(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]


def _sort_into_partitions(df: DataFrame, sort_keys: Order) -> DataFrame:
    """Sort into balanced range partitions with consecutive row numbers. Checkpointing fixes the sampled boundaries."""
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return truncate_lineage(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _run", "monotonically_increasing_id() AS _row"
        )
    )


def _partition_offsets(
    sorted_df: DataFrame, group_by: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """For each partition and group, compute the group's sums over preceding partitions and over all partitions.

    Groups are contiguous, so the broadcast result has at most one row per partition plus one per group.
    """
    subtotals_df = sorted_df.groupBy("_run", *group_by).agg(
        F.expr("min(_row) AS _first_row"),
        *(F.expr(f"sum({expr}) AS _{name}") for name, expr in sum_exprs.items()),
    )
    running_totals = defaultdict(lambda: [0] * len(sum_exprs))
    offset_rows = []
    for row in sorted(subtotals_df.collect()):
        group_key = tuple(row[name] for name in group_by)
        offset_rows.append(
            (
                group_key,
                [
                    row["_run"],
                    *group_key,
                    row["_first_row"],
                    *running_totals[group_key],
                ],
            )
        )
        running_totals[group_key] = [
            total + row[f"_{name}"]
            for total, name in zip(running_totals[group_key], sum_exprs)
        ]
    columns = (
        *(f"_{name} AS _{name}_before" for name in sum_exprs),
        *(f"_{name} AS {name}_total" for name in sum_exprs),
    )
    schema = subtotals_df.selectExpr("_run", *group_by, "_first_row", *columns).schema
    return broadcast(
        create_literal_df(
            sorted_df.sparkSession,
            [
                offset_row + running_totals[group_key]
                for group_key, offset_row in offset_rows
            ],
            schema,
        )
    )
