"""Byte-level BPE encoding and decoding that matches the `tokenizers` library, using forced-boundary splitting.

If two bytes are not adjacent in any vocabulary token, no merge can join them. Such pairs are forced boundaries, as
are the pre-tokenizer's word boundaries. The fragments between boundaries are encoded independently and their ids
concatenated. Fragments are short, even in text without spaces, so each merge step is vectorized over all fragments
in a batch and encoding finishes in a few NumPy iterations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from procurelens.llm import arrays
from procurelens.llm.frames import select_id_and_text
from procurelens.llm.vocabulary import (
    Vocabulary,
    WordCache,
    byte_pairs,
    mark_intra_token_pairs,
)

# The byte-level pre-tokenizer regex. Non-ASCII characters must first be mapped to ASCII ones of the same class.
_PRETOKENIZE_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
_CACHE_BYTES = 24 * 2**20


class _AsciiTranslationTable(dict):
    """A `str.translate` table that maps each non-ASCII character to an ASCII letter, digit, tab or punctuation mark.

    Character classes depend on the Unicode version, so each character is classified once by the `tokenizers` library.
    """

    def __missing__(self, code: int) -> str:
        self[code] = chr(code)
        if code >= 0x80:
            pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
            self[code] = next(
                (char for char in "x0!" if len(pre_tokenize(char + chr(code))) == 1),
                "\t",
            )
        return self[code]


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        left, right, self._result = vocabulary.merges.T
        self._size = len(vocabulary.tokens)
        self._no_merge = len(left)
        pairs = np.append(left * self._size + right, self._size**2)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._is_forced_cut = ~mark_intra_token_pairs(vocabulary.tokens)
        self._special = vocabulary.special
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self._special_pattern = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        self._stand_ins = _AsciiTranslationTable()

    def _rank_after(
        self, positions: np.ndarray, tokens: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the token at each position and the next token in its fragment."""
        next_idx = (positions + 1) % len(tokens)
        pairs = tokens[positions] * self._size + tokens[next_idx]
        pair_idx = np.searchsorted(self._pairs, pairs)
        return np.where(
            (self._pairs[pair_idx] == pairs) & ~is_start[next_idx],
            self._ranks[pair_idx],
            self._no_merge,
        )

    def _merge(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Apply BPE merges and return the id of the token starting at each byte, or -1 if there is none.

        `is_start` marks the first byte of each fragment.
        """
        ids, tokens, byte_idx = (
            np.full(len(data), -1),
            self._byte_ids[data],
            np.arange(len(data)),
        )
        rank, is_new = np.empty(len(data), np.int64), np.ones(len(data), bool)
        while len(tokens):
            stale = np.flatnonzero(is_new | np.roll(is_new, -1))
            rank[stale] = self._rank_after(stale, tokens, is_start)
            starts = np.flatnonzero(is_start)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, starts), np.diff(starts, append=len(tokens))
            )
            is_active = min_rank < self._no_merge
            ids[byte_idx[~is_active]] = tokens[~is_active]
            left = np.flatnonzero(is_active & (rank == min_rank))
            # In a run of three or more identical tokens the pairs overlap, so merge only every other pair.
            run_start = np.maximum.accumulate(
                left * arrays.mark_run_starts(left - np.arange(len(left)))
            )
            left = left[(left - run_start) % 2 == 0]
            is_new = np.zeros(len(tokens), bool)
            tokens[left], is_new[left], is_active[left + 1] = (
                self._result[rank[left]],
                True,
                False,
            )
            active = np.flatnonzero(is_active)
            tokens, byte_idx, rank, is_start, is_new = (
                x[active] for x in (tokens, byte_idx, rank, is_start, is_new)
            )
        return ids

    def _words(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk into ASCII-mapped words. Each special token is a separate word and is left unchanged."""
        if not self._special_pattern.search(chunk):
            return _PRETOKENIZE_PATTERN.findall(
                chunk if chunk.isascii() else chunk.translate(self._stand_ins)
            )
        parts = self._special_pattern.split(chunk)
        return [
            word
            for i, part in enumerate(parts)
            for word in ([part] if i % 2 else self._words(part))
        ]

    def __call__(self, chunks: list[str]) -> np.ndarray:
        text = "".join(chunks)
        data = np.frombuffer(text.encode(), np.uint8)
        char_offsets = arrays.sizes_to_offsets(
            np.array([len(word) for chunk in chunks for word in self._words(chunk)])
        )
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[
            char_offsets
        ]
        is_start = np.append(True, self._is_forced_cut[byte_pairs(data)])
        is_start[byte_offsets[:-1]] = True
        ids = self._merge(data, is_start)
        for token in filter(text.__contains__, self._special):
            for word_idx in np.flatnonzero(np.diff(char_offsets) == len(token)):
                if text.startswith(token, char_offsets[word_idx]):
                    ids[byte_offsets[word_idx] : byte_offsets[word_idx + 1]] = -1
                    ids[byte_offsets[word_idx]] = self._special[token]
        return ids[ids >= 0]


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = arrays.sizes_to_offsets(id_lists.value_lengths().fill_null(0))
    data, token_offsets = arrays.get_text_buffers(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = arrays.binary_array(data, token_offsets[offsets])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize the full text of each row and return `doc_id` and token `ids`.

    No special tokens are added, but any in the text are mapped to their ids. With `decode_again`, the same task also
    decodes the ids into a `decoded` column.

    Null and empty texts produce no ids. Every row is encoded, including duplicate rows and rows with null or duplicate
    ids. Empty input gives an empty result, and extra columns are ignored.
    """
    encoder, vocabulary = _Encoder(vocabulary), vocabulary._replace(source="")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(vocabulary, encoder, _CACHE_BYTES)
        tokens = pa.array(vocabulary.tokens, pa.large_binary())
        for batch in arrays.split_batches(batches):
            ids = arrays.list_array(*cache.encode(batch["text"]))
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield (
                encoded.append_column("decoded", _decode(ids, tokens))
                if decode_again
                else encoded
            )

    schema = "doc_id long, ids array<int>"
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"{schema}, decoded string" if decode_again else schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, including special tokens, and return `doc_id` and `text`.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    tokens = pa.array(vocabulary.tokens, pa.large_binary())

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.iter_slices(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": _decode(batch["ids"][rows], tokens),
                    }
                )

    id_lists = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return id_lists.mapInArrow(decode_batches, "doc_id long, text string")
