"""Vectorised word splitting and hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from isotherm.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation tables that map word separators to a space and optionally lowercase ASCII.
SPACE = ord(" ")
PRESERVE_CASE = bytes(SPACE if bytes([byte]).isspace() else byte for byte in range(256))
LOWER_CASE = PRESERVE_CASE.lower()
STRIP_PUNCTUATION = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in LOWER_CASE
)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class Words:
    """The words of a batch of non-null texts, indexed consecutively across the batch.

    Text ``i`` contains the words from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = PRESERVE_CASE
    ) -> None:
        # Prefix each text with a space so that words cannot span text boundaries.
        padded = pc.binary_replace_slice(texts, 0, 0, " ")
        raw, self._text_offsets = to_bytes_and_offsets(padded)
        self._data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        self._inside = np.append(self._data != SPACE, False)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.bounds = np.searchsorted(self._starts, self._text_offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_parent_indices(self.bounds)

    def normalised(self) -> pa.Array:
        """Return each text as a binary value with every word prefixed by a single space."""
        data, offsets = self._spaced
        return to_binary_array(data, offsets[self.bounds])

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the indices and the distinct words."""
        encoded = pc.dictionary_encode(to_binary_array(*self._spaced))
        distinct = pc.binary_replace_slice(encoded.dictionary, 0, 1, "")
        return encoded.indices.to_numpy(), distinct.view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_ids, distinct = self.encoded()
        distinct = distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[
            word_ids
        ]

    def starts_run(self, length: int) -> np.ndarray:
        """Flag the words that start a complete n-gram of ``length`` words within their text."""
        return np.arange(len(self)) + length <= self.bounds[1:][self.owners]

    def spans(self, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Map word ranges to text indices and start and end code point offsets in those texts."""
        text_idx = np.searchsorted(self.bounds, first, side="right") - 1
        origin = self._code_points(self._text_offsets + 1)[text_idx]
        starts, ends = map(
            self._code_points, (self._starts[first], self._ends[stop - 1])
        )
        return (
            text_idx,
            (starts - origin).astype(np.int32),
            (ends - origin).astype(np.int32),
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuation_bytes, byte_offsets)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self._data >> 6 == 0b10)

    @cached_property
    def _spaced(self) -> tuple[np.ndarray, np.ndarray]:
        data = self._data[self._inside[:-1] | self._inside[1:]]
        return data, lengths_to_offsets(self._ends - self._starts + 1)


def rehash(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudorandom permutation (SplitMix64) to 64-bit values."""
    mixed = hashes + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values at each position, truncating at the end of the array."""
    combined = hashes.copy()
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        combined[:-step] += rehash(combined[step:], covered)
        covered += step
    return combined
