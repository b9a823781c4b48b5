"""Parsing of raw text lines into readings and stations tables.

Every operator reads a ``line`` column and passes the other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    get,
    length,
    raise_error,
    size,
    when,
)

from isotherm.functions.dates import is_calendar_month, month_of
from isotherm.functions.numbers import to_double
from isotherm.functions.text import (
    split_on_whitespace,
    comma_fields,
    is_non_empty,
    strip_quotes,
)
from isotherm.operators.projection import with_columns_once
from isotherm.schema import READING_FIELDS

# The text that marks a header line in each kind of file.
READING_HEADER = "STN"
STATION_HEADER = "USAF"

# The zero-based field index of each column in a station line, and the minimum field count.
STATION_FIELDS = {"station_id": 0, "wban": 1, "country": 3, "state": 4}
MIN_STATION_FIELDS = 5

# A date must include at least the year and month, yyyyMM.
MIN_DATE_LENGTH = 6


def drop_header_lines(lines: DataFrame, marker: str) -> DataFrame:
    """Drop every line that contains ``marker`` anywhere, since headers recur inside files."""
    return lines.where(~col("line").contains(marker))


def split_reading_lines(lines: DataFrame) -> DataFrame:
    """Add the five reading fields as unvalidated strings; missing fields are null or empty."""
    split_df = with_columns_once(
        lines, fields=split_on_whitespace(col("line"), len(READING_FIELDS))
    )
    fields = {name: get("fields", index) for index, name in enumerate(READING_FIELDS)}
    return split_df.withColumns(fields).drop("fields")


def layout_defect() -> Column:
    """Return the reason a split line is malformed: ``too_few_fields``, ``short_date`` or null."""
    is_short_date = length("obs_date") < MIN_DATE_LENGTH
    return when(~is_non_empty(col("obs_count")), "too_few_fields").when(
        is_short_date, "short_date"
    )


def value_defect() -> Column:
    """Return the reason a report cannot use a reading: ``bad_number``, ``bad_month`` or null."""
    is_non_numeric = (
        to_double(col("temp")).isNull() | to_double(col("obs_count")).isNull()
    )
    is_invalid_month = ~is_calendar_month(month_of(col("obs_date")))
    return when(is_non_numeric, "bad_number").when(is_invalid_month, "bad_month")


def to_readings_table(lines: DataFrame, skip_malformed: bool = False) -> DataFrame:
    """Replace ``line`` with ``station_id, wban, obs_date, temp, obs_count``, all as strings.

    A line with fewer than five fields, or a date too short to include a month, fails the job
    unless ``skip_malformed`` is set. This applies even if later steps would not use the line.
    """
    split_df = split_reading_lines(lines)
    defect = layout_defect()
    if skip_malformed:
        return split_df.where(defect.isNull()).drop("line")
    error = raise_error(format_string("malformed reading (%s): '%s'", defect, "line"))
    fields = {name: col(name) for name in READING_FIELDS}
    fields["station_id"] = when(defect.isNull(), col("station_id")).otherwise(error)
    return with_columns_once(split_df, **fields).drop("line")


def parse_readings(lines: DataFrame, skip_malformed: bool = False) -> DataFrame:
    """Parse the lines of reading files into a readings table, dropping headers."""
    return to_readings_table(drop_header_lines(lines, READING_HEADER), skip_malformed)


def is_short_row(line: Column, min_fields: int = MIN_STATION_FIELDS) -> Column:
    """Check whether a station line has too few fields, ignoring trailing empty ones."""
    return size(comma_fields(line)) < min_fields


def drop_short_rows(
    lines: DataFrame, min_fields: int = MIN_STATION_FIELDS
) -> DataFrame:
    """Drop station lines with fewer than ``min_fields`` fields."""
    return lines.where(~is_short_row(col("line"), min_fields))


def station_field(line: Column, name: str) -> Column:
    """Return one of ``STATION_FIELDS`` with quotes stripped, or null if the line is too short."""
    return strip_quotes(get(comma_fields(line), STATION_FIELDS[name]))


def to_stations_table(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``station_id, wban, country, state``.

    Quoted commas still act as delimiters, so one inside a station's name shifts the later fields.
    """
    fields = {name: station_field(col("line"), name) for name in STATION_FIELDS}
    return with_columns_once(lines, **fields).drop("line")


def parse_stations(lines: DataFrame) -> DataFrame:
    """Parse the lines of a station list into a table, dropping headers and short lines."""
    return to_stations_table(drop_short_rows(drop_header_lines(lines, STATION_HEADER)))
