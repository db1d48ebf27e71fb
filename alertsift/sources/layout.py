"""Physical table layouts that let Spark and Parquet skip most historical data automatically.

Time filters use daily partition pruning and, within a day, the statistics of sorted row groups. Point lookups by id use
Parquet Bloom filters. Bucketing keeps joins on id shuffle-free, regardless of how often the tables are appended to.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from alertsift.functions.times import time_label
from alertsift.operators.groups import union_all
from alertsift.sources.bucketing import read_bucketed, save_bucketed
from alertsift.sources.files import Folder
from alertsift.sources.scratch import create_literal_df

# Partition column. Null means the row could be from any day: it has no valid timestamp or was written unpartitioned.
DAY_COLUMN = "_day"

# A row group of one million ids gets a 4 MB Bloom filter; smaller row groups get smaller filters. At this false
# positive rate, looking up 1,000 absent ids reads about 1% of the row groups.
_ID_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.00001",
    "parquet.bloom.filter.max.bytes": str(4 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "12",
    "parquet.block.row.count.limit": "1000000",
}


@dataclass(frozen=True)
class Layout:
    """A table's sort column (``order``), SQL date partition expression (``day``) and bucket count (``buckets``)."""

    order: str | None = None
    day: str | None = None
    buckets: int | None = None

    @classmethod
    def by_period(cls, period_column: str) -> "Layout":
        """Return a layout sorted by a string column of hour or minute labels and partitioned by its date."""
        return cls(
            period_column,
            time_label(f"concat(left({period_column}, 10), 'T00:00:00')", "day"),
        )

    def write(self, df: DataFrame, path: str) -> int:
        """Write the DataFrame to a new directory and return the row count."""
        partition_columns = [DAY_COLUMN] if self.day else []
        df = (
            df.withColumn(DAY_COLUMN, expr(self.day))
            if self.day
            else df.drop(DAY_COLUMN)
        )
        if self.buckets:
            df = df.repartition(self.buckets, "id")
        elif self.day:
            # Rebalancing splits skewed days across tasks and coalesces a day's few late-arriving rows into one file.
            df = df.hint("rebalance", DAY_COLUMN)
        df = (
            df.sortWithinPartitions(*partition_columns, self.order)
            if self.order in df.columns
            else df
        )
        writer = df.write.partitionBy(*partition_columns).options(
            **_ID_BLOOM_FILTER_OPTIONS if "id" in df.columns else {}
        )
        if self.buckets:
            save_bucketed(
                writer, Folder(df.sparkSession, path), self.buckets, self.order or "id"
            )
        else:
            writer.parquet(path)
        # Count rows from the Parquet footers. In Spark 4.1, an Observation would make the session unserializable, along
        # with every Spark ML model that holds a training summary.
        return (
            df.sparkSession.read.schema(df.drop(DAY_COLUMN).schema)
            .parquet(path, recursiveFileLookup=True)
            .count()
        )

    def scan(
        self,
        spark: SparkSession,
        schema: str,
        data_paths: Sequence[str],
        base_path: str | None = None,
    ) -> DataFrame:
        """Read directories written with this layout, including ``DAY_COLUMN`` if it is partitioned by day.

        The optional table at ``base_path`` is read too. It shares at most this layout's bucketing.
        """
        paths = [*filter(None, [base_path]), *data_paths]
        full_schema = f"{schema}, {DAY_COLUMN} string" if self.day else schema
        if not paths:
            return create_literal_df(spark, [], full_schema)
        if self.buckets:
            return read_bucketed(
                spark, paths, schema, self.buckets, self.day and DAY_COLUMN
            )
        if not self.day:
            return spark.read.schema(schema).parquet(*paths)
        dfs = (
            [
                spark.read.schema(schema)
                .parquet(base_path)
                .selectExpr("*", f"string(NULL) AS {DAY_COLUMN}")
            ]
            if base_path
            else []
        )
        if data_paths:
            # Without this option, partition discovery fails when partitions are under multiple root paths.
            dfs.append(
                spark.read.schema(full_schema)
                .option("ignoreInvalidPartitionPaths", True)
                .parquet(*data_paths)
            )
        return union_all(dfs)


UNORDERED = Layout()
BY_ID = Layout("id")
BY_TIME = Layout("ts", time_label("ts", "day"))
