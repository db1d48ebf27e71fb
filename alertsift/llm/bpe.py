"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A merge can never join two bytes that are not adjacent in any vocabulary token. Texts are split at all such byte pairs
and at the pre-tokenizer's boundaries. The resulting fragments are short and highly repetitive, so they are deduplicated
per batch and each distinct fragment is merged once. A text's token ids are the concatenated ids of its fragments.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col

from alertsift.llm.batches import with_arrow_columns
from alertsift.llm.merges import MergeTable
from alertsift.llm.pretokens import make_char_classifier, find_pretoken_boundaries
from alertsift.llm.ragged import RaggedArray
from alertsift.llm.texts import CharacterClassifier

# Larger batches have a higher share of duplicate fragments, so deduplication saves more work.
BATCH_BYTES = 1 << 21


def _char_to_byte_map() -> dict[int, int]:
    """Map vocabulary code points to bytes. Visible Latin-1 bytes are stored as is, the rest as U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into a 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_byte_pair_table(tokens: RaggedArray) -> np.ndarray:
    """Build a boolean lookup table that marks the byte pairs occurring within any token."""
    in_token = np.zeros(1 << 16, bool)
    in_token[byte_pairs(tokens.values)[tokens.places()[1:] > 0]] = True
    return in_token


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id, ids by byte, ranked merges, and added tokens that are matched whole."""

    tokens: RaggedArray
    byte_ids: np.ndarray
    merge_pairs: np.ndarray
    merge_results: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a byte-level BPE file in the tokenizers library's format. The file is only needed on the driver.

        Truncation and padding are ignored. Any other setting that would change the token ids raises ``ValueError``.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _char_to_byte_map()
        regular = {
            token.translate(char_to_byte).encode("latin-1", "replace"): idx
            for token, idx in vocab.items()
        }
        added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            idx: token for tokens in (regular, added) for token, idx in tokens.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        return cls(
            RaggedArray.from_binary(
                pa.array(
                    [id_to_token.get(idx, b"") for idx in range(max(id_to_token) + 1)]
                )
            ),
            np.array([regular[bytes([byte])] for byte in range(256)]),
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            ),
            np.array([vocab[left + right] for left, right in merges], np.int32),
            added,
        )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, dropout or affixes"
        )


class Encoder:
    """A BPE encoder that holds the per-task lookup tables for one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeTable(vocabulary.merge_pairs, vocabulary.merge_results)
        self._forced = ~_build_byte_pair_table(vocabulary.tokens)
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.inside_added = _build_byte_pair_table(
            RaggedArray.from_binary(pa.array(longest_first, pa.binary()))
        )
        self.kinds = CharacterClassifier(make_char_classifier())

    def fragments(
        self, data: RaggedArray, char_classes: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray]:
        """Split the texts and return the fragment offsets, including the final end, and each fragment's token ids."""
        added = list(self._added_tokens(data))
        is_hard_boundary = np.zeros(len(data.values) + 1, bool)
        is_hard_boundary[data.offsets] = True
        for start, end, _ in added:
            is_hard_boundary[[start, end]] = True
        is_boundary = find_pretoken_boundaries(
            data.values, char_classes, is_hard_boundary
        )
        is_boundary[1:-1] |= self._forced.take(byte_pairs(data.values))
        for start, end, _ in added:
            is_boundary[start + 1 : end] = False
        offsets = np.flatnonzero(is_boundary)

        dict_encoded = RaggedArray(data.values, offsets).to_binary().dictionary_encode()
        distinct = RaggedArray.from_binary(dict_encoded.dictionary)
        indices = np.array(dict_encoded.indices)
        merged = self._merges.apply(
            distinct.holding(self._vocabulary.byte_ids[distinct.values])
        )
        starts, _, added_ids = np.array(added, np.int64).reshape(-1, 3).T
        indices[np.searchsorted(offsets, starts)] = len(merged) + np.arange(len(added))
        values = np.concatenate([merged.values, added_ids], dtype=np.int32)
        return offsets, RaggedArray.of_lengths(
            values, np.append(merged.lengths, np.ones_like(added_ids))
        ).take(indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        data = RaggedArray.from_binary(texts)
        offsets, ids = self.fragments(data, self.kinds(data.values))
        return ids.joined(np.searchsorted(offsets, data.offsets))

    def _added_tokens(self, data: RaggedArray):
        """Yield the start, end and id of each added token. Matches never cross text boundaries."""
        buffer = data.values.tobytes()
        if self._added.search(buffer):
            for start, end in zip(data.offsets.tolist(), data.offsets[1:].tolist()):
                for match in self._added.finditer(buffer, start, end):
                    yield *match.span(), self._vocabulary.added[match[0]]


def decode_ids(vocabulary: Vocabulary, ids: RaggedArray) -> list[str]:
    """Decode each row of token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    valid_ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary.tokens)))
    texts = vocabulary.tokens.take(valid_ids.values).joined(valid_ids.offsets)
    return [text.tobytes().decode(errors="replace") for text in texts]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, matching the tokenizers library with no special tokens added.

    ``ids`` is an array or, if ``packed``, one binary value of little-endian unsigned 32-bit integers, which is cheaper
    to transfer and directly readable by a trainer. Null text is treated as empty. A special token that appears
    literally in a text is encoded as its id.

    Rows are encoded independently, so duplicates are preserved and empty input gives empty output. An existing column
    with the same name is overwritten. Each text is loaded whole, using about 40 bytes of memory per character.
    """

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)
        return lambda texts: [
            (
                encoder.encode(texts).to_binary()
                if packed
                else encoder.encode(texts).to_list()
            )
        ]

    return with_arrow_columns(
        docs,
        make_batch_fn,
        "ids binary" if packed else "ids array<int>",
        keep,
        size=BATCH_BYTES,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode packed or unpacked ``ids`` into a ``decoded`` column, including special tokens. Nulls produce no text."""
    packed = dict(df.dtypes)["ids"] == "binary"

    def decode_batch(ids: pa.Array) -> list:
        id_lists = (
            RaggedArray.from_binary(ids.fill_null(b""), np.int32)
            if packed
            else RaggedArray.from_list(ids)
        )
        return [decode_ids(vocabulary, id_lists)]

    return with_arrow_columns(
        df,
        lambda: decode_batch,
        "decoded string",
        keep,
        [col("ids") if packed else array_compact("ids")],
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] | None = None
) -> DataFrame:
    """Encode to packed ``ids`` and decode them again in a single Python pass, with the same semantics as ``encode``."""

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)

        def encode_and_decode(texts: pa.Array) -> list:
            ids = encoder.encode(texts)
            return [ids.to_binary(), decode_ids(vocabulary, ids)]

        return encode_and_decode

    return with_arrow_columns(
        docs, make_batch_fn, "ids binary, decoded string", keep, size=BATCH_BYTES
    )
