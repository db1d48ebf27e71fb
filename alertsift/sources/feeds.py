"""Batch and streaming readers that load raw input files with the same columns as the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from alertsift.sources.catalog import SCHEMAS, table_path

_LINE_COLUMNS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block",
    "value AS line",
)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as ``(line_no, file_name, line)``. ``line_no`` sorts by file name, then by position."""
    return add_line_numbers(
        spark.read.text(path, lineSep="\n").selectExpr(*_LINE_COLUMNS)
    )


def read_feed_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory, oldest first. Pass each micro-batch to ``add_line_numbers``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return reader.text(input_dir, lineSep="\n").selectExpr(*_LINE_COLUMNS)


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_no`` column that sorts in read order, unless it already exists. Call directly after the scan.

    The value is a (file, block, row) struct rather than a counter, so large files can be split across tasks and read
    in a single pass.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    line_no_expr = (
        "struct(file_name, block, monotonically_increasing_id() AS row) AS line_no"
    )
    return lines_df.selectExpr(line_no_expr, "*").drop("block")


def read_sensor_files(spark: SparkSession, path: str) -> DataFrame:
    """Read sensor logs as ``(sensor, line)``, where ``sensor`` is the file name without its extension."""
    sensor_expr = r"regexp_replace(_metadata.file_name, r'\.(jsonl?|log|txt)(\.\w+)?$', '') AS sensor"
    return spark.read.text(path, lineSep="\n").selectExpr(sensor_expr, "value AS line")


def read_bundle_files(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents, one per file, as ``(bundle_no, body)``. The file path is used as ``bundle_no``."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS bundle_no", "value AS body"
    )


def read_technique_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained technique lookup table from a CSV file with a header row."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files. Without ``files_per_batch``, each micro-batch is limited to 1 GiB per core."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option(
        "maxBytesPerTrigger", spark.sparkContext.defaultParallelism << 30
    ).parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table directly from its existing location."""
    # A streaming source requires a directory or a glob. The braces form a glob that also matches a single file.
    return read_parquet_stream(
        spark,
        table_path(data_dir, f"{{{table_name}}}"),
        SCHEMAS[table_name],
        files_per_batch,
    )
