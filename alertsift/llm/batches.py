"""Helpers for running vectorised code over a DataFrame's ``text`` column in Arrow batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertsift.llm.columns import named, sanitize_text

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 18

ArrowMapFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that each slice's first column holds about ``size`` bytes or elements."""
    for batch in batches:
        first_col = batch.column(0)
        lengths = (
            pc.list_value_length(first_col)
            if pa.types.is_list(first_col.type)
            else pc.binary_length(first_col)
        )
        slice_ids = np.cumsum(np.asarray(lengths.fill_null(0)), dtype=np.int64) // size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(batch)]
        ):
            yield batch.slice(start, end - start)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the operating system.

    Python workers are reused across tasks, and an executor may have several per core. Without this, each worker would
    retain its peak memory even while idle.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(func: ArrowMapFunc) -> ArrowMapFunc:
    """Wrap a ``mapInArrow`` function to call ``release_memory`` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def with_group_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap an ``applyInArrow`` function to call ``release_memory`` after each group. Intended for large groups."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        release_memory()
        return result

    return wrapper


def with_arrow_columns(
    df: DataFrame,
    make_transform: Callable[[], Callable[..., Sequence]],
    added_ddl: str,
    keep: Sequence[str] | None = None,
    inputs: Sequence[Column] | None = None,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` using ``mapInArrow``, without a shuffle.

    Each task calls ``make_transform`` once. The returned function maps Arrow arrays of ``inputs`` (the text column by
    default) to one array per new column. Existing columns in ``keep`` (all by default) are passed through, unless a
    new column of the same name replaces them.
    """
    added_schema = StructType.fromDDL(added_ddl)
    added_names = {name.lower() for name in added_schema.names}
    passthrough_cols = [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in added_names
    ]
    inputs = [sanitize_text()] if inputs is None else inputs
    input_df = df.select(
        *(
            column.alias(f"_{i}")
            for i, column in enumerate([*inputs, *map(named, passthrough_cols)])
        )
    )
    num_inputs = len(inputs)
    output_schema = StructType(
        [*input_df.schema.fields[num_inputs:], *added_schema.fields]
    )
    output_names = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def add_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in slice_batches(batches, size):
            transform = transform or make_transform()
            results = zip(
                transform(*batch.columns[:num_inputs]), added_types, strict=True
            )
            yield pa.record_batch(
                [
                    *batch.columns[num_inputs:],
                    *(pa.array(*result) for result in results),
                ],
                names=output_names,
            )

    return input_df.mapInArrow(with_memory_release(add_columns), output_schema).toDF(
        *passthrough_cols, *added_schema.names
    )
