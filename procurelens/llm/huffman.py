"""Canonical, length-limited Huffman codes for token ids.

Codes are packed most significant bit first into big-endian 32-bit words. A *checkpoint* is the bit offset of every
`interval`-th id. Decoding can start at any checkpoint, so it is vectorised across all segments of a block, with one
lookup per step in a table of 2^longest entries.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from procurelens.llm import arrays

# A code plus its offset of up to 7 bits within its first byte must fit into one 32-bit word.
MAX_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` per id. Ids that never occur get length 0.

    Uses package-merge (Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes", 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits; at most {MAX_BITS} work"
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        items = np.concatenate(
            [counts[ids_by_frequency], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(items, kind="stable")
        weights = items[order]
        leaf_masks.append(order < len(used_ids))
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """The canonical Huffman code for the given code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self.longest = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._in_order = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._table_rows = 1 << (
            self.longest - lengths[self._in_order].astype(np.int64)
        )
        self._at_top_of_64_bits = np.zeros(len(lengths), np.uint64)
        table_offsets = arrays.sizes_to_offsets(self._table_rows)[:-1].astype(np.uint64)
        self._at_top_of_64_bits[self._in_order] = table_offsets << np.uint64(
            64 - self.longest
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each `longest`-bit pattern to `id << 5 | length` of its leading code."""
        entries = (self._in_order << 5 | self.lengths[self._in_order]).astype(np.uint32)
        return np.resize(np.repeat(entries, self._table_rows), 2**self.longest)

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids and return the bitstream and its checkpoints."""
        offsets = arrays.sizes_to_offsets(self.lengths.take(ids))
        starts = offsets[:-1]
        aligned_codes = self._at_top_of_64_bits.take(ids) >> (starts & 31).view(
            np.uint64
        )
        # Codes are shorter than a word, so one starts in every word except possibly the last, and spans at most two.
        word_pairs = np.add.reduceat(
            aligned_codes, np.flatnonzero(arrays.mark_run_starts(starts >> 5))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0)).astype(np.uint32)
        words[1:] |= word_pairs.astype(np.uint32)
        return (
            words[: (offsets[-1] + 31) // 32].astype(">u4").tobytes(),
            starts[::interval],
        )

    def decode(
        self, bitstream: bytes, checkpoints: np.ndarray, interval: int, count: int
    ) -> np.ndarray:
        """Decode `count` ids starting at the first checkpoint. The checkpoints must be consecutive."""
        word_at_byte = np.ndarray(
            len(bitstream) + 1, ">u4", bitstream + bytes(4), strides=(1,)
        ).astype(np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((min(interval, count), len(checkpoints)), np.uint32)
        for step_entries in entries:
            lookahead = word_at_byte.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> np.uint32(32 - self.longest), out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & np.uint32(31)
        return (entries >> np.uint32(5)).T.ravel()[:count]
