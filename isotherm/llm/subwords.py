"""Subword tokenization using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import string
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from isotherm.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A worker clears its cache of encoded pieces once it reaches about this size.
_MAX_CACHE_BYTES = 128 * 2**20
_CACHE_ENTRY_BYTES = 110

_PIECES_PER_CALL = 64


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(string.ascii_letters.encode())
_BLANKS = _byte_mask(b" \n")
_PUNCTUATION = _byte_mask(b".,;:!?")
# UTF-8 leading bytes that cannot start whitespace or a special token.
_VISIBLE = _byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
_VISIBLE[ord("<")] = False


class Subwords(NamedTuple):
    """A tokenizer broadcast to the executors, so that only the driver needs its file."""

    definition: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Subwords":
        """Load a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), vocab_size)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, with ``end_id`` after each, and per-text offsets."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class PieceEncoder:
    """Encoder with a per-word cache. Matches the tokenizer's ids, adding no special tokens.

    Texts are split into pieces only where a byte-level tokenizer is guaranteed to split too:
    before a space or newline followed by a visible character, and before punctuation that
    follows a letter. Other tokenizer types receive the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._may_cut = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. The texts must be non-null."""
        if not self._may_cut:
            return self._ask_tokenizer(texts)
        data, text_offsets = to_bytes_and_offsets(texts)
        boundaries = _find_piece_boundaries(data, text_offsets)
        pieces = pc.dictionary_encode(to_binary_array(data, boundaries))
        ids, piece_offsets = to_bytes_and_offsets(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(np.uint32),
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces, encoding and caching any cache misses."""
        if self._memo_bytes > _MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        cached = pa.array(list(map(self._memo.get, _as_list(pieces))), pa.binary())
        misses = pieces.filter(cached.is_null())
        packed_ids = self._encode_pieces(misses)
        self._memo.update(zip(_as_list(misses), _as_list(packed_ids)))
        self._memo_bytes += (
            _CACHE_ENTRY_BYTES * len(misses) + misses.nbytes + packed_ids.nbytes
        )
        return pc.replace_with_mask(cached, cached.is_null(), packed_ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces, concatenating those the tokenizer will resplit to reduce call overhead."""
        data, offsets = to_bytes_and_offsets(pieces)
        can_merge = np.diff(offsets) > 1
        can_merge[can_merge] = _is_word_start(data, offsets[:-1][can_merge])
        can_merge[::_PIECES_PER_CALL] = False
        ids, _ = self._ask_tokenizer(
            to_binary_array(data, offsets[np.append(~can_merge, True)])
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_tokenizer(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = _as_list(texts.cast(pa.large_string()))
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


_get_encoder = lru_cache(maxsize=1)(PieceEncoder)


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    delimiter_mask = data[1:-1].tobytes().translate((_BLANKS | _PUNCTUATION).tobytes())
    positions = np.flatnonzero(np.frombuffer(delimiter_mask, bool)) + 1
    is_word_end = _PUNCTUATION.take(data.take(positions)) & _LETTERS.take(
        data.take(positions - 1)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _is_word_start(data, positions) | is_word_end
    # Reset each text's last byte, since its lookahead read the first byte of the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return _BLANKS.take(data.take(positions)) & _VISIBLE.take(data.take(positions + 1))


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
            for token in added_tokens
        )
    )
