"""NumPy views of Arrow batches, and words and their hashes, for the operators that work inside tasks.

Lists of unequal length are held as Arrow holds them: all values in one array, and `offsets` where each list begins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and sizes, one after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks each position that differs from the one before it in any column."""
    heads = np.ones(len(columns[0]), bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def iter_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`; a larger item gets a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slices of about `limit` bytes of text, which bound the working memory of a task."""
    return iter_slices(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of `text`."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], limit):
            yield batch[rows]


def get_text_buffers(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their offsets. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each list of values."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def is_space(data: np.ndarray) -> np.ndarray:
    """Marks ASCII white space: the bytes 0x09 to 0x0D, and 0x20."""
    return (data - np.uint8(0x09) < 5) | (data == 0x20)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    return mix64(first * _GOLDEN_RATIO_64 + second)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every `length` consecutive hashes, built by doubling; the halves of the last step may overlap."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        reach = reach + step
    return hashes


class WordBatch:
    """The words of a batch of texts: the stretches between ASCII white space.

    `starts` and `ends` are byte positions in `data`, and `offsets` tells which words belong to which text.
    """

    def __init__(self, data: np.ndarray, text_offsets: np.ndarray) -> None:
        inside = ~is_space(data)
        continued = np.zeros(len(data) + 1, bool)
        np.logical_and(inside[1:], inside[:-1], out=continued[1:-1])
        continued[text_offsets] = False
        self.data = data
        self.starts = np.flatnonzero(inside > continued[:-1])
        self.ends = np.flatnonzero(inside > continued[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of all bytes of each word. Different seeds give unrelated hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_bytes_at = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        salt = mix64(np.array([seed + 1], np.uint64) * _GOLDEN_RATIO_64) | np.uint64(1)
        sizes = self.ends - self.starts
        hashes = mix64(
            (eight_bytes_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) ^ salt
        )
        long = np.flatnonzero(sizes > 8)
        further = (sizes[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        parts = (
            eight_bytes_at[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word] - skipped, 8)]
        )
        np.add.at(
            hashes, word, combine_hashes(mix64(parts ^ salt), skipped.view(np.uint64))
        )
        return hashes + sizes.view(np.uint64) * salt

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every `length` consecutive words of one text, the number of the first word and that of the text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), parent_indices(
            sizes_to_offsets(counts)
        )
