"""Audit how the report's naive parser handles each line of the station files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from isotherm.functions.text import before_tab
from isotherm.operators.aggregates import last_per_key
from isotherm.operators.filters import first_non_numeric_column
from isotherm.operators.parsing import (
    MIN_STATION_FIELDS,
    STATION_FIELDS,
    STATION_HEADER,
    is_short_row,
    station_field,
)
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.operators.projection import with_columns_once
from isotherm.schema import DEFAULT_COUNTRY, MEASURES

# A CSV field is either fully quoted with inner quotes doubled, or has no commas or quotes. The
# quantifiers are possessive, so that a line of any length is matched without backtracking.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE = (
    r"\A"
    + ",".join([f"({_CSV_FIELD})"] * MIN_STATION_FIELDS)
    + rf"(?:,{_CSV_FIELD})*+\z"
)


def classify_station_lines(
    station_lines: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Label each archived station line with an ``outcome``: ``used``, or its drop reason."""
    last_readings = last_per_key(
        readings.select("station_id", "seq", *MEASURES), ["station_id"]
    )
    status = when(first_non_numeric_column(*MEASURES).isNull(), "used").otherwise(
        "bad_number"
    )
    reading_statuses = last_readings.select("station_id", status.alias("verdict"))

    line = before_tab(col("line"))
    drop_reason = (
        when(line.contains(STATION_HEADER), "header")
        .when(is_short_row(line), "short")
        .when(station_field(line, "country") != country, "foreign")
        .when(station_field(line, "state") == "", "no_state")
    )
    parsed_lines = station_lines.select(
        "file_name",
        "line_no",
        station_field(line, "station_id").alias("station_id"),
        drop_reason.alias("dropped_as"),
    )
    return parsed_lines.join(
        prepare_skew_join(reading_statuses), "station_id", "left"
    ).select(
        "file_name",
        "line_no",
        coalesce("dropped_as", "verdict", lit("no_reading")).alias("outcome"),
    )


def find_misparsed_lines(station_lines: DataFrame) -> DataFrame:
    """Find well-formed CSV lines whose country or state the report drops or misparses.

    ``country`` and ``state`` come from quote-aware CSV parsing. ``job_country`` and ``job_state``
    come from the report's parser, and are null if the report drops the line.
    """
    line = col("line")
    truncated_line = before_tab(line)
    is_accepted = ~truncated_line.contains(STATION_HEADER) & ~is_short_row(
        truncated_line
    )
    parsed_lines = with_columns_once(
        station_lines.where(line.rlike(_CSV_LINE)),
        station_id=_extract_csv_field(line, "station_id"),
        country=_extract_csv_field(line, "country"),
        state=_extract_csv_field(line, "state"),
        job_country=when(is_accepted, station_field(truncated_line, "country")),
        job_state=when(is_accepted, station_field(truncated_line, "state")),
    )
    fields_match = expr("country <=> job_country AND state <=> job_state")
    return parsed_lines.where(
        (col("station_id") != STATION_HEADER) & ~fields_match
    ).drop("line")


def _extract_csv_field(line: Column, name: str) -> Column:
    field = regexp_extract(line, _CSV_LINE, STATION_FIELDS[name] + 1)
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
