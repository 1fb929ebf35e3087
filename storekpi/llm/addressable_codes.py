"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of documents.

Token ids are replaced by their frequency rank, and each rank is split into chunks. Level 0
holds the lowest chunk of every token, level 1 the next chunk of those that have one, and so on.
A level's bitmap holds each token's continuation bit. The number of set bits before a token, which
a rank directory gives in constant time, is its index in the next level.

A segment is little-endian and consists of:

    header      "DAC1", chunk bits, levels, symbols, documents (uint32 each)
    sizes       uint64 per level: its number of chunks
    symbols     uint32 per rank: the token id
    documents   int64 doc_ids, then uint8 null flags (1 for a null id), then int64 end offsets
    each level  chunks; and, except in the last, bitmap and rank directory (uint64 per 512 bits)
"""

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from storekpi.llm.ragged import Ragged

CHUNK_WIDTHS = (1, 2, 4, 8)

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sIIII")
_BITS_PER_RANK = 512


class _Level(NamedTuple):
    """A level's chunk count and the byte offsets of its sections."""

    size: int
    chunks: int
    bitmap: int
    ranks: int


def encode_segment(doc_ids: pa.Array, token_ids: Ragged, chunk_bits: int = 8) -> bytes:
    """Encode the given documents' token ids as a segment."""
    counts = np.bincount(token_ids.values)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_rank = np.zeros(len(counts), np.uint32)
    token_to_rank[symbols] = np.arange(len(symbols))

    level_sizes, sections = [], []
    remaining = token_to_rank[token_ids.values]
    while len(remaining):
        level_sizes.append(len(remaining))
        sections.append(
            _pack_chunks(
                remaining.astype(np.uint8) & ((1 << chunk_bits) - 1), chunk_bits
            )
        )
        remaining >>= chunk_bits
        has_next = remaining > 0
        remaining = remaining[has_next]
        if len(remaining):
            bitmap = np.packbits(has_next, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            sections += [
                bitmap,
                (np.cumsum(popcounts, dtype="<u8") - popcounts)[:: _BITS_PER_RANK // 8],
            ]

    header = _HEADER.pack(
        _MAGIC, chunk_bits, len(level_sizes), len(symbols), len(doc_ids)
    )
    tables = [
        np.array(level_sizes, "<u8"),
        symbols.astype("<u4"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_ids.offsets[1:].astype("<i8"),
    ]
    return b"".join([header, *[section.tobytes() for section in tables + sections]])


class Segment:
    """A segment reader backed by `read(offset, size)`, which returns the given byte range."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        magic, self._chunk_bits, num_levels, self._symbols, self._documents = (
            _HEADER.unpack(read(0, _HEADER.size))
        )
        if magic != _MAGIC:
            raise ValueError("Not a segment of directly addressable codes")
        self._symbols_at = _HEADER.size + 8 * num_levels
        self._documents_at = self._symbols_at + 4 * self._symbols
        self._levels = []
        offset = self._documents_at + 17 * self._documents
        for size in self._array(_HEADER.size, num_levels, "<u8").tolist():
            bitmap_offset = offset + _count_blocks(size * self._chunk_bits, 8)
            ranks_offset = bitmap_offset + _count_blocks(size, 8)
            self._levels.append(_Level(size, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 8 * _count_blocks(size, _BITS_PER_RANK)

    def token(self, index: int) -> int:
        """Decode only the token id at `index`, reading at most 73 bytes per level."""
        if not 0 <= index < self._levels[0].size:
            raise IndexError(index)
        rank = 0
        for depth, level in enumerate(self._levels):
            byte, shift = divmod(index * self._chunk_bits, 8)
            chunk = (self._number(level.chunks + byte, 1) >> shift) % (
                1 << self._chunk_bits
            )
            rank |= chunk << (depth * self._chunk_bits)
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _BITS_PER_RANK)
            bitmap = self._number(
                level.bitmap + block * _BITS_PER_RANK // 8, bit // 8 + 1
            )
            if not (bitmap >> bit) & 1:
                break
            index = (
                self._number(level.ranks + 8 * block, 8)
                + (bitmap % (1 << bit)).bit_count()
            )
        return self._number(self._symbols_at + 4 * rank, 4)

    def documents(self) -> tuple[pa.Array, Ragged]:
        """Decode the whole segment and return the document ids and their token ids."""
        ranks = self._chunks(self._levels[-1])
        for level in reversed(self._levels[:-1]):
            bitmap = self._array(level.bitmap, level.ranks - level.bitmap, "u1")
            has_next = np.unpackbits(bitmap, count=level.size, bitorder="little").view(
                bool
            )
            high_bits, ranks = ranks, self._chunks(level)
            ranks[np.flatnonzero(has_next)] |= high_bits << self._chunk_bits

        start, count = self._documents_at, self._documents
        doc_ids = pa.array(
            self._array(start, count, "<i8"),
            mask=self._array(start + 8 * count, count, "?"),
        )
        offsets = np.concatenate([[0], self._array(start + 9 * count, count, "<i8")])
        return doc_ids, Ragged(
            self._array(self._symbols_at, self._symbols, "<u4")[ranks], offsets
        )

    def _chunks(self, level: _Level) -> np.ndarray:
        packed = self._array(level.chunks, level.bitmap - level.chunks, "u1")
        return _unpack_chunks(packed, self._chunk_bits)[: level.size].astype(np.uint32)

    def _array(self, offset: int, count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._read(offset, count * np.dtype(dtype).itemsize), dtype, count
        )

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")


def _count_blocks(size: int, block_size: int) -> int:
    return (size + block_size - 1) // block_size


def _pack_chunks(chunks: np.ndarray, chunk_bits: int) -> np.ndarray:
    chunks_per_byte = 8 // chunk_bits
    packed = np.zeros(_count_blocks(len(chunks), chunks_per_byte), np.uint8)
    for position in range(chunks_per_byte):
        bit_field = chunks[position::chunks_per_byte]
        packed[: len(bit_field)] |= bit_field << (position * chunk_bits)
    return packed


def _unpack_chunks(packed: np.ndarray, chunk_bits: int) -> np.ndarray:
    bit_fields = [
        (packed >> shift) & ((1 << chunk_bits) - 1) for shift in range(0, 8, chunk_bits)
    ]
    return np.stack(bit_fields, axis=1).ravel()
