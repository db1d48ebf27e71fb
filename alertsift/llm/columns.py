"""Column expressions and helpers shared across operators, built only on native DataFrame functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

RUN_LENGTH = 10_000


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit(""))).alias(name)


def row_key() -> Column:
    """Build a non-null key from ``doc_id`` and a text hash, to distinguish documents with duplicate or null ids."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text"))).alias(
        "row_key"
    )


def filter_preserving_columns(
    docs: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    *derived_columns: Column,
) -> DataFrame:
    """Filter rows with ``filter_fn`` and return them with exactly their original columns.

    ``filter_fn`` can use ``text`` and the ``derived_columns``. All other columns are passed through under temporary
    aliases, so they cannot collide with any columns it adds.
    """
    aliases = [
        name if name == "text" else f"kept_{i}" for i, name in enumerate(docs.columns)
    ]
    aliased_df = docs.select(
        *(named(name).alias(alias) for name, alias in zip(docs.columns, aliases)),
        *derived_columns,
    )
    return filter_fn(aliased_df).select(aliases).toDF(*docs.columns)


def sample_by_hash(rows: DataFrame, key: str, size: int, total_rows: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes out of about ``total_rows``, prefiltering before the sort."""
    fraction = 4 * size / max(total_rows, 1)
    return (
        rows.where(xxhash64(key) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key), key)
        .limit(size)
    )


def split_into_runs(df: DataFrame, copies: str) -> DataFrame:
    """Split each row representing ``copies`` duplicates into numbered runs (``_run``) of at most ``RUN_LENGTH``."""
    runs = df.selectExpr(
        "*", f"explode(sequence(0L, ({copies} - 1) div {RUN_LENGTH})) AS _run"
    )
    return runs.withColumn(
        copies, expr(f"least({copies} - _run * {RUN_LENGTH}, {RUN_LENGTH})")
    )


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times, without materializing an array of that length."""
    return (
        split_into_runs(df, copies)
        .selectExpr("*", f"explode(sequence(1L, {copies})) AS _copy")
        .drop("_run", "_copy")
    )
