"""Feature column selection, train/test splits and cross-validation folds for labelled data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct, when

from alertsift.operators.bursts import LEAKY_FEATURES
from alertsift.operators.ordering import with_rank

# Candidate names for a feature table's time column, in order of preference.
TIME_COLUMNS = ("timestamp", "ts", "event_time", "time")
TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"
SEED = 42


def find_time_column(df: DataFrame, time_column: str | None = None) -> str | None:
    """Return ``time_column`` if given (it must exist), otherwise the first of ``TIME_COLUMNS`` in ``df``, if any."""
    if time_column and time_column not in df.columns:
        raise ValueError(f"the table has no time column {time_column}")
    return time_column or next(
        (name for name in TIME_COLUMNS if name in df.columns), None
    )


def feature_names(
    df: DataFrame, drop: Sequence[str] = LEAKY_FEATURES, time_column: str | None = None
) -> list[str]:
    """Return all column names except the id, label, time, split, fold and ``drop`` columns."""
    excluded = {
        "id",
        "is_important",
        "split",
        "fold",
        find_time_column(df, time_column),
        *drop,
    }
    return [name for name in df.columns if name not in excluded]


@dataclass(frozen=True)
class TimeCut:
    """The train/test cutoff: the last training row when ordered by time (nulls last), then id.

    If ``id`` is ``None``, the training set is empty.
    """

    column: str
    time: object = None
    id: str | None = None

    @classmethod
    def of(
        cls, df: DataFrame, column: str = "ts", train_fraction: float = 0.8
    ) -> "TimeCut":
        """Find the cutoff, sorting only the time and id columns."""
        ranked_df = with_rank(df.select(column, "id"), [asc_nulls_last(column), "id"])
        cutoff_rows = (
            ranked_df.where(f"rank = floor({train_fraction:.9f} * group_size)")
            .select(column, "id")
            .collect()
        )
        return cls(column, *cutoff_rows[0]) if cutoff_rows else cls(column)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column by comparing each row with the cutoff."""
        if self.id is None:
            return df.withColumn("split", lit("test"))

        def sort_key(time: Column, row_id: Column) -> Column:
            return struct(
                time.isNull().alias("untimed"), time.alias("time"), row_id.alias("id")
            )

        cutoff = sort_key(
            lit(self.time).cast(df.schema[self.column].dataType), lit(self.id)
        )
        is_train = sort_key(col(self.column), col("id")) <= cutoff
        return df.withColumn("split", when(is_train, "train").otherwise("test"))


def time_split(
    df: DataFrame, time_column: str = "ts", train_fraction: float = 0.8
) -> DataFrame:
    """Add a chronological ``split`` column, so that the test set simulates future data.

    Exactly the oldest ``train_fraction`` of rows is used for training. Null times sort as newest.
    """
    return TimeCut.of(df, time_column, train_fraction).apply(df)


def _with_random_class_rank(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Rank rows within each class by a seeded hash of the id, so sampling is independent of order and partitioning."""
    return with_rank(
        labelled_df, [expr(f"xxhash64({int(seed)}, id)"), "id"], ["is_important"]
    )


def stratified_split(
    labelled_df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a random ``split`` column that holds out ``test_fraction`` of each class, to within one row."""
    split = expr(
        f"if(rank <= round({test_fraction:.9f} * group_size), 'test', 'train')"
    )
    return (
        _with_random_class_rank(labelled_df, seed)
        .withColumn("split", split)
        .drop("rank", "group_size")
    )


def stratified_folds(
    labelled_df: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin in random order within each class."""
    if num_folds < 2:
        raise ValueError("at least two folds are needed")
    fold = expr(f"int((rank - 1) % {num_folds}) + 1")
    return (
        _with_random_class_rank(labelled_df, seed)
        .withColumn("fold", fold)
        .drop("rank", "group_size")
    )


def stratified_sample(
    labelled_df: DataFrame, class_limits: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Randomly sample each class up to its limit. ``class_limits`` is ``(max_noise, max_attacks)``."""
    max_noise, max_attacks = class_limits
    sampled_df = _with_random_class_rank(labelled_df, seed).where(
        f"rank <= if(is_important = 1, {max_attacks}, {max_noise})"
    )
    return sampled_df.drop("rank", "group_size")


def holdout_split(labelled_df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Split chronologically if there is a time column, otherwise use a stratified random split."""
    column = find_time_column(labelled_df, time_column)
    return time_split(labelled_df, column) if column else stratified_split(labelled_df)
