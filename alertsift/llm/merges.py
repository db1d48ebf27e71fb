"""Apply a ranked list of byte-pair encoding (BPE) merges to a batch of independent fragments."""

import heapq

import numpy as np
import pandas as pd

from alertsift.llm.ragged import RaggedArray

# Fragments up to this length are vectorized, one merge each per iteration. Longer ones use a heap to avoid O(n^2) time.
SHORT_FRAGMENT_LENGTH = 64


class MergeTable:
    """BPE merge rules: ``pairs[rank]``, packed as ``left << 32 | right``, merges into ``merged_ids[rank]``.

    The lowest-ranked pair is merged first, with ties going to the leftmost.
    """

    def __init__(self, pairs: np.ndarray, merged_ids: np.ndarray):
        self._ranks = pd.Index(pairs)
        self._results = merged_ids
        self._rank_by_pair: dict[int, int] | None = None

    def apply(self, fragments: RaggedArray) -> RaggedArray:
        """Merge each row of token ids until no merge rule applies. Rows must be non-empty."""
        is_short = fragments.lengths <= SHORT_FRAGMENT_LENGTH
        finished = self._side_by_side(
            np.flatnonzero(is_short), fragments.take(np.flatnonzero(is_short))
        )
        for row in np.flatnonzero(~is_short):
            ids = self._by_heap(fragments[row].tolist())
            finished.append(([row], RaggedArray.of_lengths(np.array(ids), [len(ids)])))
        rows, parts = zip(*finished)
        values = np.concatenate([part.values for part in parts], dtype=np.int32)
        merged = RaggedArray.of_lengths(
            values, np.concatenate([part.lengths for part in parts])
        )
        return merged.take(np.argsort(np.concatenate(rows)))

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or one past the last rank if the pair has no merge rule."""
        return self._ranks.get_indexer(left << 32 | right) % (len(self._results) + 1)

    def _side_by_side(
        self, rows: np.ndarray, fragments: RaggedArray
    ) -> list[tuple[np.ndarray, RaggedArray]]:
        no_merge_rank = len(self._results)
        ids = fragments.values.astype(np.int64)
        lengths = fragments.lengths
        ranks = self._lookup(ids, np.roll(ids, -1))
        finished = [(rows[:0], fragments.take(rows[:0]))]
        while len(rows):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = no_merge_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), ends - lengths
            )
            active = best >> 32 < no_merge_rank
            keep_mask = np.repeat(active, lengths)
            finished.append(
                (
                    rows[~active],
                    RaggedArray.of_lengths(ids[~keep_mask], lengths[~active]),
                )
            )

            left = best[active] & 0xFFFFFFFF
            ids[left] = self._results[ranks[left]]
            keep_mask[left + 1] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            rows = rows[active]
            lengths = lengths[active] - 1
            merged_positions = np.cumsum(lengths) - (ends[active] - left - 1)
            changed = np.concatenate([merged_positions - 1, merged_positions])
            ranks[changed] = self._lookup(
                ids[changed], ids.take(changed + 1, mode="clip")
            )
        return finished

    def _by_heap(self, ids: list[int]) -> list[int]:
        if self._rank_by_pair is None:
            self._rank_by_pair = {
                pair: rank for rank, pair in enumerate(self._ranks.tolist())
            }
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def rank_at(pos: int) -> int | None:
            if pos < 0 or ids[pos] is None or next_pos[pos] == end:
                return None
            return self._rank_by_pair.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_candidate(pos: int) -> None:
            if (rank := rank_at(pos)) is not None:
                heapq.heappush(heap, rank * end + pos)

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), end)
            if rank_at(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._results[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [token for token in ids if token is not None]
