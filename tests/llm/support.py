"""Reference implementations that compute expected values for several test modules."""

import hashlib
import re
import struct

import numpy as np


def token_digests(text: str | None, token_ids: list[int]) -> tuple[int, str, str]:
    packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
    return (
        len(token_ids),
        hashlib.sha256(packed).hexdigest(),
        hashlib.sha256((text or "").encode()).hexdigest(),
    )


def reference_periodic_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Find maximal periodic runs by brute force, returning each as ``(start, length, smallest period)``."""
    word_ids = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.diff(
            word_ids[period:] == word_ids[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, 2 * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reference_run_report(words: list[str]) -> tuple:
    runs = reference_periodic_runs(words, 12)
    start, length, period = max(
        runs, key=lambda run: run[1], default=(None, None, None)
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), reference_collapse_runs(
        words, runs
    )
    digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
    return (
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
