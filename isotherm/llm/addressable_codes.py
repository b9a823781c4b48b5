"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of token ids.

Ids are dictionary-encoded by descending frequency, and each code is split into bytes. Level 0
holds the lowest byte of every code, level 1 the next byte of those that need one, and so on. A
bitmap marks the entries that continue into the next level, and its rank directory gives their
index there, so random access reads a few bytes per level without decoding other tokens.

A segment is a sequence of little-endian arrays, each padded to a multiple of eight bytes:

    uint64[2]   number of distinct ids, number of levels
    uint64[]    number of entries in each level
    uint32[]    the distinct ids, most frequent first
    and for each level
    uint8[]     its chunks
    and, except for the last level,
    uint64[]    its continuation bitmap, in blocks of four words
    uint32[]    number of set bits before each block
    uint8[]     number of set bits before each word within its block
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS


class _Bitmap(NamedTuple):
    words: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, flags: np.ndarray) -> "_Bitmap":
        padded = np.pad(flags, (0, -len(flags) % _BLOCK_BITS))
        words = np.packbits(padded, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(words)
        ranks = (np.cumsum(popcounts) - popcounts).reshape(-1, _BLOCK_WORDS)
        return cls(
            words,
            ranks[:, 0].astype("<u4"),
            (ranks - ranks[:, :1]).astype("u1").ravel(),
        )

    def follow(self, entry_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the entries that continue, and their indices in the next level."""
        word_idx = entry_idx >> 6
        bit_mask = np.uint64(1) << (entry_idx & 63).astype(np.uint64)
        has_next = self.words[word_idx] & bit_mask != 0
        word_idx = word_idx[has_next]
        bit_mask = bit_mask[has_next]
        ranks = (
            self.block_ranks[word_idx // _BLOCK_WORDS].astype(np.int64)
            + self.word_ranks[word_idx]
        )
        return has_next, ranks + np.bitwise_count(
            self.words[word_idx] & (bit_mask - np.uint64(1))
        )


def encode_segment(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids."""
    inverse_idx, unique_ids = pd.factorize(ids)
    frequency_order = np.argsort(-np.bincount(inverse_idx), kind="stable")
    remaining_bits = np.argsort(frequency_order).astype(np.uint32)[inverse_idx]
    level_sizes, arrays = [], []
    while len(remaining_bits):
        level_sizes.append(len(remaining_bits))
        arrays.append(remaining_bits.astype("u1"))
        has_next = remaining_bits > 0xFF
        remaining_bits = remaining_bits[has_next] >> 8
        if len(remaining_bits):
            arrays.extend(_Bitmap.of(has_next))
    header = np.array([len(unique_ids), len(level_sizes), *level_sizes], "<u8")
    arrays = [header, unique_ids[frequency_order].astype("<u4"), *arrays]
    return b"".join(array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)


class Segment:
    """A zero-copy view of an encoded segment, decoded on demand."""

    def __init__(self, content: bytes) -> None:
        self._content, self._read = content, 0
        num_unique_ids, num_levels = self._next("<u8", 2).tolist()
        level_sizes = self._next("<u8", num_levels).tolist()
        self._ids = self._next("<u4", num_unique_ids)
        self._chunks, self._bitmaps = [], []
        for level, size in enumerate(level_sizes, 1):
            self._chunks.append(self._next("u1", size))
            if level < num_levels:
                num_blocks = -(-size // _BLOCK_BITS)
                num_words = num_blocks * _BLOCK_WORDS
                layout = (("<u8", num_words), ("<u4", num_blocks), ("u1", num_words))
                self._bitmaps.append(_Bitmap(*(self._next(*spec) for spec in layout)))

    def __len__(self) -> int:
        return len(self._chunks[0]) if self._chunks else 0

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``. Each lookup is linear in the levels its code spans."""
        codes = np.zeros(len(positions), np.uint32)
        active_idx = np.arange(len(positions))
        entry_idx = positions.astype(np.int64)
        for level, chunks in enumerate(self._chunks):
            codes[active_idx] |= chunks[entry_idx].astype(np.uint32) << (8 * level)
            if level < len(self._bitmaps):
                has_next, entry_idx = self._bitmaps[level].follow(entry_idx)
                active_idx = active_idx[has_next]
        return self._ids[codes]

    def all(self) -> np.ndarray:
        """Decode all ids. Levels preserve token order, so no rank lookups are needed."""
        codes = np.zeros(0, np.uint32)
        for level, chunks in reversed(list(enumerate(self._chunks))):
            high_bits, codes = codes, chunks.astype(np.uint32)
            if len(high_bits):
                flags = np.unpackbits(
                    self._bitmaps[level].words.view("u1"), bitorder="little"
                )
                codes[np.flatnonzero(flags.view(bool))] |= high_bits << 8
        return self._ids.take(codes)

    def _next(self, dtype: str, count: int) -> np.ndarray:
        array = np.frombuffer(self._content, dtype, count, self._read)
        self._read += array.nbytes + -array.nbytes % 8
        return array
