"""Key-based operations: deduplication, insert-or-ignore, upserts and column updates."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from alertsift.functions.text import quoted
from alertsift.operators import skew
from alertsift.operators.groups import union_all

# Limits on the IN-list size and the number of id ranges pushed down to a scan. These only affect performance.
MAX_LISTED_IDS = 1_000
_MAX_ID_RANGES = 12


def first_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Partial aggregation drops duplicates before the shuffle."""
    return _select_row_per_key(df, key_columns, order_by, min_by)


def last_per_key(df: DataFrame, key_columns: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key."""
    return _select_row_per_key(df, key_columns, order_by, max_by)


def deduplicate_by_id(batch: DataFrame) -> DataFrame:
    """Deduplicate ids that a sender repeated within a batch. Ordering by content hash keeps replays deterministic."""
    return first_per_key(batch, ["id"], "xxhash64(*)")


def _select_row_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: str,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = ", ".join(
        f"`{name}`" for name in df.columns if name not in key_columns
    )
    deduplicated_df = df.groupBy(*key_columns).agg(
        agg_func(expr(f"struct({value_columns})"), expr(order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *(
            f"`{name}`" if name in key_columns else f"_row.`{name}`"
            for name in df.columns
        )
    )


def exclude_processed(df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows whose id is not in ``processed_df``."""
    return df.join(processed_df.select("id"), "id", "left_anti")


@dataclass(frozen=True)
class BatchIds:
    """The ids of an incoming batch and their statistics, used for lookups in a much larger table."""

    ids: DataFrame
    count: int
    size: int | None
    least: str | None
    greatest: str | None

    @classmethod
    def of(cls, batch: DataFrame) -> "BatchIds":
        ids_df = batch.select("id")
        return cls(
            ids_df,
            *ids_df.selectExpr(
                "count(*)",
                f"sum({skew.estimate_row_bytes(ids_df.schema)})",
                "min(id)",
                "max(id)",
            ).first(),
        )

    def narrowed(self, stored_df: DataFrame) -> DataFrame:
        """Prune the stored rows to a subset that includes every row whose id is in the batch.

        If the batch is small enough to broadcast, only matching rows are returned and the stored table is not shuffled.
        """
        if not skew.fits_broadcast(self.size):
            return stored_df.where(col("id").between(self.least, self.greatest))
        return union_all(map(stored_df.where, self._conditions)).join(
            broadcast(self.ids), "id", "left_semi"
        )

    def matching(self, stored_df: DataFrame) -> DataFrame:
        """Return exactly the stored rows whose id is in the batch."""
        candidates_df = self.narrowed(stored_df)
        return (
            candidates_df
            if skew.fits_broadcast(self.size)
            else candidates_df.join(self.ids, "id", "left_semi")
        )

    @cached_property
    def _conditions(self) -> list[str]:
        """Pushdown predicates for one or two scans that cover the batch's ids and let Parquet skip most other rows.

        Ids start with a timestamp, so old ids that were resent sort first. The lowest ids therefore go in an IN list,
        which uses the Bloom filters, and the rest in a range predicate. Parquet can't use both methods for one filter.
        """
        lowest_ids_df = (
            self.ids.where("id IS NOT NULL")
            .distinct()
            .orderBy("id")
            .limit(MAX_LISTED_IDS)
        )
        lowest_ids = [key for (key,) in lowest_ids_df.collect()]
        if not lowest_ids:
            return ["false"]
        in_predicate = f"({_id_range_predicate(lowest_ids)}) AND id IN ({', '.join(map(quoted, lowest_ids))})"
        range_predicate = (
            f"id > {quoted(lowest_ids[-1])} AND id <= {quoted(self.greatest)}"
        )
        return (
            [in_predicate]
            if lowest_ids[-1] == self.greatest
            else [in_predicate, range_predicate]
        )

    def candidates_in(self, stored_df: DataFrame) -> DataFrame:
        """Return the ``narrowed`` ids. Stored ids are unique, so the result can be broadcast whenever the batch can."""
        ids_df = self.narrowed(stored_df.select("id"))
        return broadcast(ids_df) if skew.fits_broadcast(self.size) else ids_df


def _id_range_predicate(sorted_ids: Sequence[str]) -> str:
    """Build a predicate covering the ids with a few ranges, split where adjacent ids share the shortest prefix."""
    split_candidates = sorted(
        range(1, len(sorted_ids)),
        key=lambda i: len(commonprefix(sorted_ids[i - 1 : i + 1])),
    )
    boundaries = [0, *sorted(split_candidates[: _MAX_ID_RANGES - 1]), len(sorted_ids)]
    return " OR ".join(
        f"(id >= {quoted(sorted_ids[start])} AND id <= {quoted(sorted_ids[end - 1])})"
        for start, end in pairwise(boundaries)
    )


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key_columns: Sequence[str] = ("id",),
    null_keys: bool = True,
) -> DataFrame:
    """Insert new rows and fully replace existing ones by key. With ``null_keys``, key comparison is null-safe."""
    batch_keys_df = batch.selectExpr(
        *(f"`{name}` AS `_new_{name}`" for name in key_columns)
    )
    join_condition = expr(
        " AND ".join(
            f"`{name}` {'<=>' if null_keys else '='} `_new_{name}`"
            for name in key_columns
        )
    )
    return target.join(batch_keys_df, join_condition, "left_anti").unionByName(
        batch, allowMissingColumns=True
    )


def update_columns(
    target: DataFrame, patch: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Update the ``defaults`` columns by id. Unmatched rows keep their value, or get the default for a new column."""
    updates_df = patch.select("id", struct(*defaults).alias("_update"))
    column_exprs = {
        name: when(isnotnull("_update"), col("_update")[name]).otherwise(
            col(name) if name in target.columns else lit(default)
        )
        for name, default in defaults.items()
    }
    return (
        target.join(updates_df, "id", "left").withColumns(column_exprs).drop("_update")
    )
