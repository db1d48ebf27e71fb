"""Suffix and longest common prefix (LCP) arrays for integer sequences that end in a unique sentinel."""

import numpy as np

_COMPARISON_BATCH_SIZE = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling (Larsson and Sadakane, 2007).

    A suffix's rank is the first index of its group of ties. Only tied suffixes are sorted again.
    """
    order = np.argsort(symbols)
    ranks = np.empty_like(order)
    unsorted = np.arange(len(order))
    keys = symbols[order]
    depth = 1
    while len(unsorted):
        is_boundary = np.ones(len(unsorted) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        ranks[order[unsorted]] = np.maximum.accumulate(unsorted * is_boundary[:-1])
        unsorted = unsorted[~(is_boundary[:-1] & is_boundary[1:])]
        tied = order[unsorted]
        keys = ranks[tied] * len(order) + ranks[tied + depth]
        key_order = np.argsort(keys)
        order[unsorted], keys, depth = tied[key_order], keys[key_order], 2 * depth
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix with its predecessor in the suffix array, or 0 for the first.

    Adjacent suffixes preceded by the same symbol mismatch at the same position as the pair one symbol earlier, so only
    the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009). This takes O(n log n) steps
    even on highly repetitive input.
    """
    current, previous = order[1:], order[:-1]
    irreducible = (symbols[current] == symbols[previous]) & (
        symbols[current - 1] != symbols[previous - 1]
    )
    mismatch_positions = np.arange(len(order))
    mismatch_positions[current[irreducible]] += _match_lengths(
        symbols, current[irreducible], previous[irreducible]
    )
    return np.maximum.accumulate(mismatch_positions)[order] - order


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffix pairs that share their first symbol, comparing windows of doubling width."""
    lengths, matching, width = (
        np.ones(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(matching):
        offsets = lengths[matching, None] + np.arange(width)
        left, right = (
            symbols.take(starts[matching, None] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        n_matched = np.logical_and.accumulate(left == right, axis=1).sum(axis=1)
        lengths[matching] += n_matched
        matching = matching[n_matched == width]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (len(matching) + 1))
    return lengths
