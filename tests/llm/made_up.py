"""Synthetic text data for tests."""

import random

from hypothesis import strategies as st

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "one  TWO",
    "Ünï\u00a0ÜNÏ\x00\x1c 猫🙂",
    "x" * 70_000,
]
_SYLLABLES = "ka lo mi nu pe ra si to vu we".split()

# Fragments that exercise every kind of split boundary in the byte-level pre-tokenizer.
_CHARACTERS = " \n\t'srelvdmtS1²!<|>é猫🙂  \x85\x1ć"
_TEXT_FRAGMENTS = [
    *_CHARACTERS,
    "  ",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
]
edge_case_text = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def words(count: int, seed: object) -> list[str]:
    """Generate random words of one to four syllables. Shorter words repeat more often."""
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))
