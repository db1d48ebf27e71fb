"""Read and write tables bucketed by alert id, so that joins between them avoid a shuffle.

Spark stores the bucket spec in its catalog rather than in the data files. A metadata file in the table directory lets
later sessions register the table again, with or without a metastore.
"""

import hashlib
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from alertsift.functions.text import quoted
from alertsift.sources.files import Folder

_BUCKET_METADATA_FILE = "_buckets.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_catalog_lock = threading.Lock()


def _short_hash(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]


def save_bucketed(
    writer: DataFrameWriter, folder: Folder, num_buckets: int, sort_column: str = "id"
) -> None:
    """Write bucketed Parquet to a new directory.

    Spark only supports bucketed writes to tables, so this creates an external table and drops it, leaving the files.
    """
    if folder.has("."):
        raise FileExistsError(folder.path)
    temp_table = f"alertsift_draft_{_short_hash(folder.uri('.'))}"
    writer.bucketBy(num_buckets, "id").sortBy(sort_column).saveAsTable(
        temp_table, format="parquet", path=folder.uri(".")
    )
    folder.spark.sql(f"DROP TABLE {temp_table}")
    folder.create_json(_BUCKET_METADATA_FILE, {"buckets": num_buckets})


def write_bucketed(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one file per bucket to a new directory. Ids are time-prefixed, so sorting by id preserves time pruning."""
    save_bucketed(
        df.repartition(num_buckets, "id").write,
        Folder(df.sparkSession, path),
        num_buckets,
    )


def get_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the table's bucket count, or None if it was not written by ``save_bucketed``."""
    folder = Folder(spark, path)
    return (
        int(folder.read_json(_BUCKET_METADATA_FILE)["buckets"])
        if folder.exists() and folder.has(_BUCKET_METADATA_FILE)
        else None
    )


def read_bucketed(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str,
    num_buckets: int,
    partition_column: str | None = None,
) -> DataFrame:
    """Read identically bucketed directories in a single scan that exposes the bucketing to the optimizer.

    Each directory is registered as one partition of a shared catalog table, or as several if it is partitioned by the
    string column ``partition_column``. The scan selects its directories through partition pruning, so directories
    registered later don't affect it.
    """
    folders = {
        _short_hash(folder.uri(".")): folder
        for folder in (Folder(spark, path) for path in paths)
    }
    table_name = f"alertsift_{_short_hash(schema, num_buckets, partition_column)}"
    partition_keys = ["_folder", *filter(None, [partition_column])]
    with _catalog_lock:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(f'{column} string' for column in partition_keys)}) "
            f"CLUSTERED BY (id) INTO {num_buckets} BUCKETS LOCATION {quoted(Folder(spark, paths[0]).uri('.'))}"
        )
        registered_partitions = {
            spec.split("/")[0]
            for (spec,) in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        for folder_key, folder in folders.items():
            if f"_folder={folder_key}" not in registered_partitions:
                spark.sql(
                    f"ALTER TABLE {table_name} ADD IF NOT EXISTS {_partition_specs_sql(folder, folder_key, partition_column)}"
                )
    return (
        spark.table(table_name)
        .where(f"_folder IN ({', '.join(map(quoted, folders))})")
        .drop("_folder")
    )


def _partition_specs_sql(folder: Folder, folder_key: str, column: str | None) -> str:
    """Build a directory's PARTITION clauses. A directory not partitioned by ``column`` maps to the null partition."""
    partition_dirs = (
        [entry for entry in folder.names(".") if entry.startswith(f"{column}=")]
        if column
        else []
    )
    partition_values = {entry: entry.partition("=")[2] for entry in partition_dirs} or {
        ".": _NULL_PARTITION
    }
    clauses = []
    for entry, value in partition_values.items():
        column_spec = (
            f", {column} = {'NULL' if value == _NULL_PARTITION else quoted(value)}"
            if column
            else ""
        )
        clauses.append(
            f"PARTITION (_folder = '{folder_key}'{column_spec}) LOCATION {quoted(folder.uri(entry))}"
        )
    return " ".join(clauses)
