"""Column expressions for extracting the host and visible text of web pages."""

import json
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    instr,
    left,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)

# HTML elements that introduce a line break.
_BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section"
    " summary table td th title tr ul"
).split()

# Tag matching never scans past the next "<", so it runs in linear time even on malformed HTML.
_BLOCK_NAME = rf"/?(?i:{'|'.join(_BLOCK_ELEMENTS)})(?=[\s/>])"
_TAG_REST = r"""(?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|[^<>])*+>"""
_BLOCK_TAG = f"<{_BLOCK_NAME}{_TAG_REST}"
_OTHER_TAG = f"<(?!{_BLOCK_NAME})[a-zA-Z/!?]{_TAG_REST}"
_HIDDEN_CONTENT = r"<(?is:!--.*?(?:-->|\z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z))"
_COLLAPSIBLE_WHITESPACE = r"\s(?:\s+|(?<! ))"

_ENTITY = r"^(?:([a-zA-Z][a-zA-Z0-9]{1,7})|#([0-9]{1,7})|#[xX]([0-9a-fA-F]{1,6}));"
_NAMED_CHARACTERS = {"apos": "'"} | {
    name: chr(code) for name, code in name2codepoint.items()
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Return a page's text with one line per block, excluding scripts, styles and comments."""
    stripped = regexp_replace(regexp_replace(html, _HIDDEN_CONTENT, ""), _OTHER_TAG, "")
    blocks = split(regexp_replace(stripped, _COLLAPSIBLE_WHITESPACE, " "), _BLOCK_TAG)
    text = array_join(
        array_remove(transform(blocks, lambda line: trim(line)), ""), "\n"
    )
    return array_join(transform(split(text, "&"), _decode_piece), "")


def _decode_piece(piece: Column, number: Column) -> Column:
    """Decode the leading HTML entity in a piece of text split on ``&``, or restore the ``&``.

    ``number`` is the piece's index. The first piece is returned unchanged.
    """
    prefix = left(piece, lit(9))
    name, decimal, hexadecimal = (
        regexp_extract(prefix, _ENTITY, group) for group in (1, 2, 3)
    )
    entity_map = from_json(lit(json.dumps(_NAMED_CHARACTERS)), "map<string, string>")
    code = coalesce(decimal.try_cast("int"), conv(hexadecimal, 16, 10).try_cast("int"))
    is_valid_code = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    numeric_char = when(
        is_valid_code, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    )
    character = coalesce(try_element_at(entity_map, name), numeric_char)
    decoded = concat(character, substr(piece, instr(prefix, ";") + 1))
    return when(number == 0, piece).otherwise(
        coalesce(decoded, concat(lit("&"), piece))
    )
