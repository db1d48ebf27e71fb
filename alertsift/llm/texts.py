"""Vectorised character, word and n-gram extraction. Text columns must contain valid UTF-8 and no nulls."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertsift.llm.ragged import RaggedArray

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_UNKNOWN_KIND = 255


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Decode each text into Unicode code points."""
    return RaggedArray.of_lengths(
        _decode_utf8(RaggedArray.from_binary(texts).values),
        np.asarray(pc.utf8_length(texts)),
    )


def _decode_utf8(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return data & 0xC0 != 0x80


class CharacterClassifier:
    """Labels every byte with the kind of its character, calling ``classify`` once per distinct character."""

    def __init__(self, classify: Callable[[str], int]):
        self._kind_of = classify
        self._ascii = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._others = np.full(sys.maxunicode + 1, _UNKNOWN_KIND, np.uint8)

    def __reduce__(self):
        return CharacterClassifier, (self._kind_of,)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        kinds = np.frombuffer(bytearray(data).translate(self._ascii), np.uint8)
        non_ascii = np.flatnonzero(data >= 128)
        code_points = _decode_utf8(data[non_ascii])
        for code_point in np.unique(
            code_points[self._others[code_points] == _UNKNOWN_KIND]
        ).tolist():
            self._others[code_point] = self._kind_of(chr(code_point))
        kinds[non_ascii] = self._others[code_points][
            np.cumsum(is_char_start(data[non_ascii])) - 1
        ]
        return kinds


def runs(data: RaggedArray, kinds: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the start and length of each run of bytes of the same kind. Runs of kind 0 are delimiters and are omitted."""
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[data.offsets] = True
    in_run = kinds != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_run)
    return (
        RaggedArray(starts, np.searchsorted(starts, data.offsets)),
        np.flatnonzero(is_boundary[1:] & in_run) + 1 - starts,
    )


def run_hashes(data: RaggedArray, kinds: np.ndarray) -> RaggedArray:
    """Return a 64-bit hash of each run found by ``runs``."""
    starts, lengths = runs(data, kinds)
    return starts.holding(_span_hashes(data.values, starts.values, lengths))


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks, each salted with its distance from the span's end."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_windows[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunks = RaggedArray.of_ranges(1, (lengths[long_spans] - 1) // 8)
    span_ids = np.repeat(long_spans, tail_chunks.lengths)
    chunk_offsets = 8 * tail_chunks.values
    hashes[long_spans] += tail_chunks.holding(
        hash_chunks(starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets)
    ).sums()
    return hashes


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Lowercase A-Z, split on ASCII whitespace and hash each word."""
    data = RaggedArray.from_binary(pc.ascii_lower(texts))
    return run_hashes(
        data, (data.values != 32) & ((data.values < 9) | (data.values > 13))
    )


def ngrams(
    sequences: RaggedArray, n: int, base: np.uint64 = GOLDEN_RATIO_64
) -> RaggedArray:
    """Return a 64-bit polynomial hash of every ``n`` consecutive values within each row."""
    values = sequences.values.astype(np.uint64, copy=False)
    n_windows = max(len(values) - n + 1, 0)
    hashes = values[:n_windows].copy()
    for offset in range(1, n):
        hashes *= base
        hashes += values[offset : offset + n_windows]
    cross_row_starts = (sequences.offsets[1:, None] - np.arange(1, n)).ravel()
    is_valid = np.ones(n_windows, bool)
    is_valid[
        cross_row_starts[(cross_row_starts >= 0) & (cross_row_starts < n_windows)]
    ] = False
    return RaggedArray.of_lengths(
        hashes[is_valid], np.maximum(sequences.lengths - n + 1, 0)
    )
