"""String expressions for splitting raw lines into fields and formatting report rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    when,
)


def is_non_empty(text: Column) -> Column:
    """Check that a string is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def encode_join_key(text: Column) -> Column:
    """Encode a nullable string as a non-null join key, so that plain equality matches nulls too.

    Null-safe equality would make Spark shuffle rows that are already partitioned by the key.
    """
    return coalesce(concat(lit("="), text), lit(""))


def decode_join_key(key: Column) -> Column:
    """Reverse ``encode_join_key``, returning the original string or null."""
    return when(key != "", substr(key, lit(2)))


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes, including embedded ones."""
    return replace(text, lit('"'))


def before_tab(line: Column) -> Column:
    """Return a line up to its first tab. In a station list the rest is a free-text note."""
    return substring_index(line, "\t", 1)


def split_on_whitespace(line: Column, num_fields: int) -> Column:
    """Split on runs of ASCII whitespace into ``num_fields`` fields plus the unsplit remainder.

    Leading whitespace produces an empty first field, and trailing whitespace an empty last one.
    """
    return split(line, r"\s+", num_fields + 1)


def comma_fields(line: Column) -> Column:
    """Split on every comma, even inside quotes, and drop trailing empty fields."""
    return split(rtrim(line, lit(",")), ",")


def report_label(state: Column, month_name: Column) -> Column:
    """Return the label of a report row, such as ``CA January``."""
    return concat_ws(" ", state, month_name)


def report_sort_key(state: Column, month: Column) -> Column:
    """Return the ``state:month`` key used to sort report rows in byte order.

    State ``A1`` therefore precedes state ``A``, since a digit sorts before the colon.
    """
    return concat_ws(":", state, month)
