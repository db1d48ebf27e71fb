"""Helpers for materializing intermediate results so that they survive executor loss."""

import atexit
import logging
import posixpath
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertsift.session import is_local, overriding
from alertsift.sources.files import Folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Small row groups let later scans split a file across tasks, and limit writer and reader memory usage.
ROW_GROUP_BYTES = 16 << 20
_scratch_dir_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without and gets a temporary one."""
    sc = spark.sparkContext
    with _scratch_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if scratch_dir is None:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            scratch_dir = tempfile.mkdtemp(prefix="alertsift-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        # Spark only reads this setting at session startup, so later changes must be applied explicitly.
        if (
            checkpoint_dir is None
            or posixpath.normpath(urlsplit(scratch_dir).path) not in checkpoint_dir
        ):
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory for output that outlives the call."""
    path = Folder(spark, get_scratch_dir(spark)).new_subfolder(label).path
    log.info("output goes to %s", path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique path in the scratch directory and delete it on exit."""
    folder = Folder(spark, get_scratch_dir(spark)).new_subfolder(label)
    try:
        yield folder.path
    finally:
        folder.discard()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch directory, preserving its partitioning and ordering."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet, by default in the scratch directory, and read it back.

    Unlike a checkpoint, the output is compressed and supports column pruning. Upstream shuffle files are cleaned up.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with overriding(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(
            compression="zstd", **{"parquet.block.size": ROW_GROUP_BYTES}
        ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def work_tables(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames like ``stored``, into temporary tables deleted on exit."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda rows: stored(
            rows, Folder(spark, temp_dir).new_subfolder("step").path
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, as a local relation whose size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pinned(summary_df: DataFrame) -> DataFrame:
    """Collect a bounded-size summary into a local relation, so later uses avoid recomputation and stay consistent."""
    return create_literal_df(
        summary_df.sparkSession, summary_df.collect(), summary_df.schema
    )
