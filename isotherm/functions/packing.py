"""Lossless packing of strings into integers plus an overflow tail, which most strings don't need."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    least,
    lit,
    lpad,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

# Large enough for a date or any double formatted at full precision.
_HEAD_BYTES = 24
_WORD_BYTES = 8
_WORD_STARTS = range(0, _HEAD_BYTES, _WORD_BYTES)

PACKED_COLUMN_COUNT = 1 + len(_WORD_STARTS)


def pack_head(text: Column) -> list[Column]:
    """Return a string's byte length, followed by its leading bytes packed into longs."""
    num_bytes = octet_length(text)

    def pack_word(start: int) -> Column:
        hex_digits = F.hex(substring(text.cast("binary"), start + 1, _WORD_BYTES))
        return when(num_bytes > start, conv(hex_digits, 16, -10).cast("long"))

    return [num_bytes, *map(pack_word, _WORD_STARTS)]


def pack_tail(text: Column) -> Column:
    """Hex-encode the bytes that do not fit in ``pack_head``; null if there are none."""
    hex_digits = substr(F.hex(text), lit(2 * _HEAD_BYTES + 1))
    return when(octet_length(text) > _HEAD_BYTES, hex_digits)


def unpack_text(tail: Column, num_bytes: Column, *words: Column) -> Column:
    """Reconstruct a string from the outputs of ``pack_tail`` and ``pack_head``."""
    hex_words = (
        lpad(F.hex(word), 2 * least(num_bytes - start, lit(_WORD_BYTES)), "0")
        for start, word in zip(_WORD_STARTS, words)
    )
    return when(
        num_bytes.isNotNull(), unhex(concat_ws("", *hex_words, tail)).cast("string")
    )
