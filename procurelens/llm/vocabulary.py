"""Load byte-level BPE vocabularies in the `tokenizers` JSON format, and cache token ids per word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from procurelens.errors import ConfigurationError
from procurelens.llm import arrays

DEFAULT_FILE = "byte_bpe_50k.json"

# Vocabulary files store these bytes as is and map the rest, in order, to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}
# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]
_BYTES_PER_CACHE_ENTRY = 130


class Vocabulary(NamedTuple):
    """A tokenizer's raw JSON, token bytes indexed by id, merges as (left, right, result), and special tokens."""

    source: str
    tokens: list[bytes]
    merges: np.ndarray
    special: dict[str, int]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file on the driver, defaulting to `DEFAULT_FILE` in the `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
    source = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    ).read_text(encoding="utf-8")
    spec = json.loads(source)
    if not _is_plain_byte_level(spec):
        raise ConfigurationError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )
    token_to_id = spec["model"]["vocab"]
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    tokens = {
        token_id: token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        for token, token_id in token_to_id.items()
    }
    tokens |= {token_id: token.encode() for token, token_id in special_tokens.items()}
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    )
    merges = np.array(
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ],
        np.int64,
    ).reshape(-1, 3)
    merge_ranks = np.full(max(tokens) + 1, -1)
    merge_ranks[merges[:, 2]] = np.arange(len(merges))
    if (merge_ranks[merges[:, :2]].T >= np.arange(len(merges))).any():
        raise ConfigurationError(
            "a merge must come after the merges that make its two parts"
        )
    return Vocabulary(
        source,
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        merges,
        special_tokens,
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent bytes into an unsigned 16-bit integer."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def mark_intra_token_pairs(tokens: list[bytes]) -> np.ndarray:
    """Return a boolean mask of the `byte_pairs` that occur within any token."""
    data, offsets = arrays.get_text_buffers(pa.array(tokens, pa.binary()))
    mask = np.zeros(2**16, bool)
    mask[byte_pairs(data)[np.diff(arrays.parent_indices(offsets)) == 0]] = True
    return mask


class WordCache:
    """Encodes texts by splitting them at guaranteed token boundaries and tokenizing only the uncached pieces.

    `encode_pieces` returns the concatenated token ids for a list of pieces. The cache is cleared once it exceeds
    `max_bytes`.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        encode_pieces: Callable[[list[str]], np.ndarray],
        max_bytes: int,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._token_sizes = np.array([len(token) for token in vocabulary.tokens])
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        special_tokens = [token.encode() for token in vocabulary.special]
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        ] = False
        is_letter = np.array([bytes([byte]).isalpha() for byte in range(256)])
        is_punct_or_digit = (
            ~is_letter & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
        )
        self._ends_word = np.outer(
            is_letter, is_punct_or_digit
        ).ravel() & ~mark_intra_token_pairs(special_tokens)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split.

        These are text boundaries, the last whitespace before a word, and ASCII punctuation or digits that follow an
        ASCII letter.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(arrays.is_space(data[:-1]))
        is_boundary[1:-1] = self._ends_word.take(byte_pairs(data))
        is_boundary[space_indices] = self._begins_word.take(data[space_indices + 1])
        # Don't split at a text's last byte: the lookahead byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, pieces: list[str]) -> None:
        ids = self._encode_pieces(pieces).astype(np.int32)
        _, piece_offsets = arrays.get_text_buffers(pa.array(pieces, pa.string()))
        packed_offsets = (
            np.searchsorted(
                arrays.sizes_to_offsets(self._token_sizes[ids]), piece_offsets
            )
            * ids.itemsize
        ).tolist()
        packed_ids = ids.tobytes()
        self._known.update(
            zip(
                pieces,
                [
                    packed_ids[start:end]
                    for start, end in zip(packed_offsets, packed_offsets[1:])
                ],
            )
        )
        self._known_bytes += (
            len(packed_ids) + piece_offsets[-1] + _BYTES_PER_CACHE_ENTRY * len(pieces)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets at which each text's ids start."""
        if self._known_bytes > self._max_bytes:
            self._known, self._known_bytes = {}, 0
        data, offsets = arrays.get_text_buffers(texts)
        split_offsets = self._cuts(data, offsets)
        pieces = arrays.binary_array(data, split_offsets).dictionary_encode()
        distinct_pieces = (
            pieces.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        if cache_misses := [
            piece for piece in distinct_pieces if piece not in self._known
        ]:
            self._learn(sorted(cache_misses, key=lambda piece: piece[0] != " "))
        packed_ids = pa.array(
            [self._known[piece] for piece in distinct_pieces], pa.large_binary()
        ).take(pieces.indices)
        ids, piece_offsets = arrays.get_text_buffers(packed_ids)
        return (
            ids.view(np.int32),
            piece_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )
