"""An index over a block of benchmark items, split into pieces and embedded in a latent space.

A matrix product compares every passage with every piece of similar length, and candidate pairs are selected by cosine
similarity alone. The longest common subsequence (LCS) is then computed for the candidates in vectorized batches.
"""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alertsift.llm.latent import LatentSpace, split_into_passages, hashes_to_terms
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import (
    GOLDEN_RATIO_64,
    CharacterClassifier,
    run_hashes,
    is_char_start,
)

# Each word of a piece maps to one bit of a 64-bit mask.
PIECE_WORDS = 64
# Maximum piece length -> passage width, in words. Similar sizes keep the surrounding text from diluting a match.
_PASSAGE_WIDTHS = {11: 8, 27: 18, PIECE_WORDS: 40}
_PASSAGE_BATCH_SIZE = 4096
_PIECE_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1 << 14
_WORD_CLASSES = 512
_FILTER_BITS_PER_KEY = 32

# Unicode character name prefixes for scripts written without spaces between words.
_UNSPACED_SCRIPTS = (
    "CJK",
    "HIRAGANA",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "THAI",
    "LAO",
    "KHMER",
    "MYANMAR",
    "TIBETAN",
)
_UNSPACED_KIND = 2


def _classify_char(character: str) -> int:
    if not character.isalnum():
        return 0
    return (
        _UNSPACED_KIND
        if unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else 1
    )


class WordHasher:
    """Tokenizes text into 64-bit hashes: one per lowercased alphanumeric run, or per letter in unspaced scripts."""

    def __init__(self):
        self._kinds_of = CharacterClassifier(_classify_char)

    def __call__(self, texts: pa.Array) -> RaggedArray:
        data = RaggedArray.from_binary(pc.utf8_lower(texts))
        kinds = self._kinds_of(data.values)
        unspaced = np.flatnonzero(kinds == _UNSPACED_KIND)
        kinds[unspaced] += (
            np.cumsum(is_char_start(data.values[unspaced]), dtype=np.uint8) & 1
        )
        return run_hashes(data, kinds)


class _KeyTable:
    """A sorted lookup table of uniformly distributed 64-bit keys. A prefilter on the top bits rejects most misses."""

    def __init__(self, keys: np.ndarray):
        bits = (_FILTER_BITS_PER_KEY * len(keys) + 1).bit_length()
        self._keys = keys
        self._shift = 64 - bits
        self._seen = np.zeros(1 << bits, bool)
        self._seen[keys >> self._shift] = True

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching keys in ``query_keys`` and their positions in the table."""
        candidates = np.flatnonzero(
            self._seen.take((query_keys >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self._keys, query_keys[candidates])
        is_present = self._keys.take(positions, mode="clip") == query_keys[candidates]
        return candidates[is_present], positions[is_present]


def word_classes(words: np.ndarray) -> np.ndarray:
    """Map each word hash to one of ``_WORD_CLASSES`` buckets."""
    return (words & _WORD_CLASSES - 1).astype(np.intp)


class ItemIndex:
    """Texts split evenly into ``pieces`` of at most ``PIECE_WORDS`` words. ``owners`` maps each piece to its text."""

    def __init__(self, texts: RaggedArray, idf: np.ndarray):
        self._texts, self._idf = texts, idf
        piece_numbers = RaggedArray.of_ranges(0, -(-texts.lengths // PIECE_WORDS))
        self.owners = text_ids = piece_numbers.rows()
        starts = (
            texts.offsets[text_ids]
            + texts.lengths[text_ids]
            * piece_numbers.values
            // piece_numbers.lengths[text_ids]
        )
        self.pieces = pieces = RaggedArray(
            texts.values, np.append(starts, len(texts.values))
        )
        self.lengths = pieces.lengths
        piece_ids = pieces.rows()
        positions = pieces.places()

        unique_keys, mask_indices = np.unique(
            self._word_keys(pieces.values, piece_ids), return_inverse=True
        )
        self._words = _KeyTable(unique_keys)
        self._masks = np.zeros(len(unique_keys), np.uint64)
        np.bitwise_or.at(
            self._masks, mask_indices, np.uint64(1) << positions.astype(np.uint64)
        )

    @staticmethod
    def _word_keys(words: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return words + piece_ids.astype(np.uint64) * GOLDEN_RATIO_64

    def rarest_words(self, text_id: int, count: int) -> np.ndarray:
        words = np.unique(self._texts[text_id])
        return words[
            np.argsort(-self._idf[hashes_to_terms(words)], kind="stable")[:count]
        ]

    def subsequence_bounds(
        self,
        piece_ids: np.ndarray,
        classes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return a cheap upper bound on ``subsequence_lengths`` for each piece and its span of words.

        Words are compared by their ``word_classes``, so collisions can only add matches.
        """
        longest_first = np.argsort(-lengths)
        unique_ids, inverse = np.unique(piece_ids[longest_first], return_inverse=True)
        unique_pieces = self.pieces.take(unique_ids)
        masks = np.zeros(len(unique_ids) * _WORD_CLASSES, np.uint64)
        mask_indices = unique_pieces.rows() * _WORD_CLASSES + word_classes(
            unique_pieces.values
        )
        np.bitwise_or.at(
            masks,
            mask_indices,
            np.uint64(1) << unique_pieces.places().astype(np.uint64),
        )
        starts = starts[longest_first]
        mask_offsets = inverse * _WORD_CLASSES
        unmatched = ~np.zeros(len(piece_ids), np.uint64)
        for step, num_active in enumerate(
            np.searchsorted(-lengths[longest_first], -np.arange(lengths.max())).tolist()
        ):
            mask_indices = mask_offsets[:num_active] + classes[step:].take(
                starts[:num_active]
            )
            _advance_lcs(unmatched[:num_active], masks.take(mask_indices))
        return np.bitwise_count(~unmatched)[np.argsort(longest_first)]

    def subsequence_lengths(
        self, piece_ids: np.ndarray, spans: RaggedArray
    ) -> np.ndarray:
        """Return the LCS length of each piece and its span, using a vectorized bit-parallel algorithm (Hyyrö, 2004)."""
        span_ids = spans.rows()
        match_indices, mask_indices = self._words.find(
            self._word_keys(spans.values, piece_ids[span_ids])
        )
        match_masks = RaggedArray.of_rows(
            self._masks[mask_indices], span_ids[match_indices], len(piece_ids)
        )
        masks_by_step = np.zeros(
            (match_masks.lengths.max(initial=0), len(piece_ids)), np.uint64
        )
        masks_by_step[match_masks.places(), span_ids[match_indices]] = (
            match_masks.values
        )
        unmatched = ~np.zeros(len(piece_ids), np.uint64)
        for masks in masks_by_step:
            _advance_lcs(unmatched, masks)
        return np.bitwise_count(~unmatched).astype(np.int64)


def _advance_lcs(unmatched: np.ndarray, masks: np.ndarray) -> None:
    """Advance each LCS state by one word, in place. The bits of each mask mark that word's positions in the piece."""
    matched = unmatched & masks
    np.bitwise_or(unmatched + matched, unmatched - matched, out=unmatched)


class CosineSearch:
    """Cosine similarity search over piece embeddings, grouped by the width and stride of the passages to compare with.

    Passages overlap by half. A piece shorter than ``short_words`` is instead compared with every window of its length.
    """

    def __init__(self, pieces: RaggedArray, space: LatentSpace, short_words: int):
        self._space = space
        self.directions = space.directions(pieces)
        is_short = pieces.lengths < short_words
        max_lengths, widths = np.array(list(_PASSAGE_WIDTHS.items())).T
        self.widths = np.where(
            is_short,
            pieces.lengths,
            widths[np.searchsorted(max_lengths, pieces.lengths)],
        )
        self.strides = np.where(is_short, 1, self.widths // 2)
        self._shelves = {
            (width, stride): np.flatnonzero(
                (self.widths == width) & (self.strides == stride)
            )
            for width, stride in set(zip(self.widths.tolist(), self.strides.tolist()))
        }

    def candidates(
        self, terms: RaggedArray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (document index, piece index, passage start) for all pairs scoring at least ``min_cosine``."""
        for window_shape, group_piece_ids in self._shelves.items():
            starts, bags = split_into_passages(terms, *window_shape)
            for batch_start in range(0, len(bags), _PASSAGE_BATCH_SIZE):
                offsets = bags.offsets[
                    batch_start : batch_start + _PASSAGE_BATCH_SIZE + 1
                ]
                embeddings = self._space.projected(
                    RaggedArray(
                        bags.values[offsets[0] : offsets[-1]], offsets - offsets[0]
                    )
                )
                for piece_ids in iter_batches(group_piece_ids, _PIECE_BATCH_SIZE):
                    matches = np.flatnonzero(
                        embeddings @ self.directions[piece_ids].T >= min_cosine
                    )
                    for pairs in iter_batches(matches, _CANDIDATE_BATCH_SIZE):
                        passage_ids = batch_start + pairs // len(piece_ids)
                        doc_indices = (
                            np.searchsorted(starts.offsets, passage_ids, "right") - 1
                        )
                        yield doc_indices, piece_ids[
                            pairs % len(piece_ids)
                        ], starts.values[passage_ids]


def iter_batches(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
