"""Ragged arrays backed by a flat buffer, with vectorised text splitting and hashing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """Variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`.

    The first offset is always 0.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | Sequence[int]
    ) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> Ragged:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build one row of UTF-8 bytes per text. Nulls become empty rows."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def sums(self, weights: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Sum `weights` by row. There must be one weight per value."""
        totals = np.zeros(len(self.offsets) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.sums(mask))

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, viewing uint64 as int64 since Spark types are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, tab, LF, VT, FF and CR)."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are ASCII letters or part of a non-ASCII character."""
    lowercased = data | 0x20
    return (data >= 0x80) | ((lowercased >= ord("a")) & (lowercased <= ord("z")))


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets (grouped by text) and end offsets of maximal true runs in `mask`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    counts = (lengths[long_spans] - 1) // 8
    block_offsets = Ragged.of_lengths(
        8 * concat_ranges(np.ones_like(counts), counts), counts
    )
    positions = np.repeat(starts[long_spans], counts) + block_offsets.values
    blocks = (
        uint64_view[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], counts) - positions, 8)
        ]
    )
    hashes[long_spans] += block_offsets.sums(
        mix64(mix64(blocks) + block_offsets.values.astype(np.uint64)), np.uint64
    )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_words(texts: Ragged, word_mask: np.ndarray) -> Ragged:
    """Hash the words of each text, where a word is a run of bytes selected by `word_mask`."""
    starts, ends = find_runs(texts, word_mask)
    return Ragged(hash_spans(texts.values, starts.values, ends), starts.offsets)


def karp_rabin(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2^64, of each sliding window of `width` values.

    Each pass doubles the window or extends it by one value, so this takes O(log(width)) passes.
    """
    if len(values) < width:
        return values[:0]
    hashes, current_width = values, 1
    for bit in f"{width:b}"[1:]:
        multiplier = np.uint64(pow(int(GOLDEN_GAMMA), current_width, 1 << 64))
        hashes = hashes[:-current_width] * multiplier + hashes[current_width:]
        current_width = 2 * current_width
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + values[current_width:]
            current_width = current_width + 1
    return hashes


def hash_windows(words: Ragged, width: int) -> tuple[Ragged, np.ndarray]:
    """Return the hashes of each text's `width`-word windows and each window's flat start index."""
    counts = np.maximum(words.lengths - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return Ragged.of_lengths(karp_rabin(words.values, width)[starts], counts), starts


def covered_by_windows(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true within each window `[start, start + width)`."""
    covered = np.zeros(size, bool)
    for offset in range(width):
        covered[starts + offset] = True
    return covered
