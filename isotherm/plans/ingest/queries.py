"""Ingestion job entry points that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from isotherm.operators.parsing import parse_stations
from isotherm.plans.ingest.archive import ReadingArchive
from isotherm.plans.ingest.daily_table import DailyTable
from isotherm.plans.ingest.monthly_totals import MonthlyTotals
from isotherm.plans.ingest.raw_files import LastReadings, LoadedReadings, validate_lines
from isotherm.sources.line_archive import restore_files, restore_folder
from isotherm.sources.replay import split_by_range
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.text import scan_stations
from isotherm.sources.workspace import make_scratch_path, save_table


def validate_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reading file to find lines that the report would fail on or skip."""
    return validate_lines(read_table(spark, data_dir, "reading_lines"))


def load_reading_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw reading files into a table that records their input order."""
    loader = LoadedReadings(
        spark, output or make_scratch_path(spark, "loaded-readings")
    )
    loader.load(restore_files(read_table(spark, data_dir, "reading_lines")))
    return loader.readings.read()


def load_station_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw station files into a table using the same parsing rules as the report."""
    output = output or make_scratch_path(spark, "loaded-stations")
    stations_dir = restore_folder(read_table(spark, data_dir, "station_lines"))
    return save_table(
        parse_stations(scan_stations(spark, stations_dir)), f"{output}/stations"
    )


def resumable_last_reading_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw files incrementally and return each station's last reading."""
    last_readings = LastReadings(
        spark, output or make_scratch_path(spark, "last-readings")
    )
    for path in restore_files(read_table(spark, data_dir, "reading_lines")):
        last_readings.load(path)
    return last_readings.table.read()


def clean_daily_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a table of one validated, typed reading per site and day, quarantining invalid rows."""
    daily_table = DailyTable(spark, output or make_scratch_path(spark, "daily-table"))
    daily_table.rebuild(read_table(spark, data_dir, "readings"))
    return daily_table.days.read()


def merge_feed_into_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the archive in batches and return the current readings."""
    readings, feed = read_tables(spark, data_dir, "readings", "reading_feed")
    archive = ReadingArchive(spark, output or make_scratch_path(spark, "archive"))
    archive.start_from(readings)
    for batch in split_by_range(feed, unix_micros("received_at")):
        archive.merge(batch)
    return archive.current()


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed in batches and return the updated totals per state and month."""
    readings, feed, stations = read_tables(
        spark, data_dir, "readings", "reading_feed", "stations"
    )
    monthly = MonthlyTotals(
        stations, output or make_scratch_path(spark, "monthly-totals")
    )
    monthly.start_from(readings)
    for batch in split_by_range(feed, unix_micros("received_at")):
        monthly.merge(batch)
    return monthly.totals.read()
