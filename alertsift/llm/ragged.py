"""Variable-length rows stored as flat value and offset arrays, matching Arrow's layout for strings and lists."""

from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_single_chunk(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Build ``num_rows`` rows from each value's row index. ``row_indices`` must be sorted in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(num_rows + 1)))

    @classmethod
    def of_ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> Self:
        """Build an array whose row ``i`` holds ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        ranges = cls.of_lengths(np.arange(np.sum(lengths, dtype=np.int64)), lengths)
        ranges.values += np.repeat(starts - ranges.offsets[:-1], lengths)
        return ranges

    @classmethod
    def from_binary(cls, column: ArrowColumn, dtype: type = np.uint8) -> Self:
        """Read a string or binary column as packed ``dtype`` values. The column must not contain nulls."""
        column = to_single_chunk(column.cast(pa.large_binary()))
        if len(column) == 0:
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_list(cls, column: ArrowColumn) -> Self:
        """Read a column of numeric lists. Null lists become empty rows."""
        column = to_single_chunk(column)
        return cls.of_lengths(
            np.asarray(column.flatten()),
            np.asarray(column.value_lengths().fill_null(0)),
        )

    def to_binary(self) -> pa.Array:
        """Pack each row into one binary value, which Spark can transfer without per-element processing."""
        buffers = (
            self.offsets.astype(np.int64) * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        packed = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        return packed.cast(pa.binary())

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return RaggedArray.of_ranges(0, self.lengths).values

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(
            self.values.take(indices), np.searchsorted(indices, self.offsets)
        )

    def take(self, row_indices: np.ndarray) -> Self:
        value_indices = RaggedArray.of_ranges(
            self.offsets.take(row_indices), self.lengths.take(row_indices)
        )
        return value_indices.holding(self.values.take(value_indices.values))

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate the rows between consecutive entries of ``group_offsets``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros(len(self), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])
