"""Entry points that run the report audits on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.operators.parsing import parse_readings
from isotherm.plans.audit import last_reading, matching, station_files
from isotherm.plans.report.from_files import CLOSED_YEAR_FILES
from isotherm.plans.report.from_tables import report_contributions
from isotherm.sources.line_archive import as_reading_lines
from isotherm.sources.tables import read_table, read_tables


def station_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each station line as used in the closed-year report or with its drop reason."""
    station_lines, reading_lines = read_tables(
        spark, data_dir, "station_lines", "reading_lines"
    )
    closed_year_lines = reading_lines.where(col("file_name").isin(*CLOSED_YEAR_FILES))
    readings = parse_readings(as_reading_lines(closed_year_lines), skip_malformed=True)
    return station_files.classify_station_lines(station_lines, readings)


def station_quote_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid CSV station lines that the report's naive parser drops or misparses."""
    return station_files.find_misparsed_lines(
        read_table(spark, data_dir, "station_lines")
    )


def station_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station id has both readings and an eligible listing."""
    return matching.compute_match_coverage(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def duplicate_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station ids whose readings the report counts more than once or in multiple states."""
    return matching.find_duplicate_ids(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def mistyped_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted station ids that match a listed id when leading zeros are ignored."""
    return matching.find_mistyped_ids(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def last_versus_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias in each state's monthly mean from using only last readings."""
    return last_reading.compute_last_reading_bias(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def stale_last_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations for which the report uses a reading older than their most recent one."""
    return last_reading.find_stale_stations(read_table(spark, data_dir, "readings"))


def report_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported mean's jackknife standard error and leave-one-station-out range."""
    contributions = report_contributions(
        *read_tables(spark, data_dir, "stations", "readings")
    )
    return last_reading.report_stability(contributions)
