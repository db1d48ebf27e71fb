"""Vectorised pre-tokenization: find where a byte-level tokenizer splits a text before applying merges.

The tokenizer's regex matches a contraction, an optional space followed by a run of letters, numbers or other symbols,
or a run of whitespace (minus its last character if non-whitespace follows). Each rule depends only on the classes of a
few neighbouring characters, so array comparisons can find the boundaries for a whole column of texts.
"""

from collections.abc import Callable

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from alertsift.llm.texts import is_char_start

SPACE, LETTER, NUMBER, SYMBOL = range(4)
# Suffixes that the regex treats as a contraction after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def make_char_classifier() -> Callable[[str], int]:
    """Return a character classifier backed by the tokenizers library, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return SPACE

    return classify


def find_pretoken_boundaries(
    data: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the bytes at which a pre-token starts.

    ``hard_boundaries`` marks the positions that the regex cannot match across: the boundaries of texts and of added
    tokens. Like the result, it has one more element than ``data``.
    """
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_space = char_classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~hard_boundaries[1:-1])
    boundaries[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while not (at_char_start := is_char_start(data[last_spaces])).all():
        last_spaces -= ~at_char_start
    boundaries[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries


def is_stable_boundary(left_class: np.ndarray, right_class: np.ndarray) -> np.ndarray:
    """Check whether these character classes are split in any context, with each side encoding the same on its own.

    This holds at the end of a run of letters or numbers, and between a symbol and whitespace.
    """
    return (
        (left_class != right_class)
        & (left_class != SPACE)
        & ((left_class != SYMBOL) | (right_class == SPACE))
    )
