"""Queries that return each report step's output for a directory of input tables.

Each query is named after the step whose output it returns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.functions import dates, numbers, text
from isotherm.operators import aggregates, filters, joins, ordering, parsing
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.plans.report import from_tables
from isotherm.schema import MEASURES, READING_FIELDS
from isotherm.sources import line_archive
from isotherm.sources import text as text_files
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.workspace import make_scratch_path

_STATION_COLUMNS = list(parsing.STATION_FIELDS)


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of the reading files, numbered in read order."""
    paths = line_archive.restore_files(read_table(spark, data_dir, "reading_lines"))
    return text_files.number_lines(text_files.scan_readings(spark, paths))


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines of the station files, truncated at the first tab."""
    folder = line_archive.restore_folder(read_table(spark, data_dir, "station_lines"))
    return text_files.scan_stations(spark, folder)


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading and station lines that do not contain their header marker."""
    return _load_reading_lines(spark, data_dir).unionByName(
        _load_station_lines(spark, data_dir)
    )


def readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed reading line into its five fields."""
    readings = parsing.to_readings_table(
        _load_reading_lines(spark, data_dir), skip_malformed=True
    )
    return readings.select("file_name", "line_no", *READING_FIELDS)


def drop_short_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-header station lines that have at least five fields."""
    return parsing.drop_short_rows(_load_station_lines(spark, data_dir))


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove double quotes from every station line."""
    lines = read_table(spark, data_dir, "station_lines")
    return lines.withColumn("line", text.strip_quotes(col("line")))


def stations_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the site key, country and state used by the report from each station line."""
    return parsing.to_stations_table(drop_short_rows(spark, data_dir))


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station rows whose country is exactly ``US``."""
    stations = read_table(spark, data_dir, "stations")
    return filters.filter_country(stations).select(_STATION_COLUMNS)


def require_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the US station rows with a non-empty state."""
    return filters.require_non_empty(filter_country(spark, data_dir), "state")


def month_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unvalidated month substring from each reading's date."""
    readings = read_table(spark, data_dir, "readings")
    return readings.select(
        "seq", "obs_date", dates.month_of(col("obs_date")).alias("month")
    )


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last reading among those that have both measures."""
    return from_tables.last_readings(read_table(spark, data_dir, "readings"))


def join_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each eligible station row to its station's last reading."""
    last_readings = prepare_skew_join(last_per_key(spark, data_dir))
    return joins.join_stations(require_non_empty(spark, data_dir), last_readings)


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the joined measures to double, dropping rows with non-numeric values."""
    return filters.cast_measures(join_stations(spark, data_dir), *MEASURES)


def weighted_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each numeric reading's temperature by its observation count."""
    readings = filters.cast_measures(read_table(spark, data_dir, "readings"), *MEASURES)
    total = numbers.weighted_total(col("temp"), col("obs_count"))
    return readings.select("seq", *MEASURES, total.alias("weighted_total"))


def grouped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the joined numeric rows into totals per state and unvalidated month."""
    joined_df = from_tables.with_month(cast_measures(spark, data_dir))
    return aggregates.aggregate_totals(joined_df, ["state", "month"])


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count-weighted mean per state and unvalidated month."""
    means = aggregates.weighted_mean(grouped_totals(spark, data_dir))
    return means.select("state", "month", "avg_temp")


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the means in byte order of ``state:month``."""
    return ordering.order_report(weighted_mean(spark, data_dir))


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the means to valid months and add the English month name."""
    means = from_tables.filter_valid_months(weighted_mean(spark, data_dir))
    return means.withColumn("month_name", dates.month_name(col("month")))


def report_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means with their report labels."""
    label = text.report_label(col("state"), col("month_name"))
    return month_name(spark, data_dir).select(label.alias("label"), "avg_temp")


def write_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report as text and read it back."""
    path = f"{output or make_scratch_path(spark, 'report')}/report"
    stations, readings = read_tables(spark, data_dir, "stations", "readings")
    text_files.write_report(from_tables.state_month_report(stations, readings), path)
    return text_files.read_report(spark, path)


def _load_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "reading_lines")
    return parsing.drop_header_lines(lines, parsing.READING_HEADER)


def _load_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = line_archive.as_station_lines(read_table(spark, data_dir, "station_lines"))
    return parsing.drop_header_lines(lines, parsing.STATION_HEADER)
