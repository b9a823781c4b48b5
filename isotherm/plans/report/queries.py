"""Entry points for running reports on a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.concurrency import run_concurrently
from isotherm.operators import filters
from isotherm.operators.joins import join_stations
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.plans.report import from_files, from_tables
from isotherm.schema import MEASURES
from isotherm.sources.files import new_output
from isotherm.sources.line_archive import restore_files, restore_folder
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.text import read_report, write_report
from isotherm.sources.workspace import materialize, make_scratch_path, save_table


def state_month_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the mean temperature per US state and month, using each station's last reading."""
    stations, readings = read_tables(spark, data_dir, "stations", "readings")
    return from_tables.publish_report(
        stations, readings, output or make_scratch_path(spark, "report")
    )


def state_month_report_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report from the raw files of the closed years, failing on malformed input."""
    output = output or make_scratch_path(spark, "report")
    reading_paths, station_path = _restore_input_files(
        spark, data_dir, from_files.CLOSED_YEAR_FILES
    )
    from_files.run_report(spark, reading_paths, station_path, output)
    return read_report(spark, f"{output}/report")


def state_month_report_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report from all raw files, quarantining invalid lines."""
    output = output or make_scratch_path(spark, "report")
    reading_paths, station_path = _restore_input_files(spark, data_dir)
    from_files.run_report_with_quarantine(spark, reading_paths, station_path, output)
    return read_report(spark, f"{output}/report").drop("position")


def state_month_report_all_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report without deduplicating readings, and return it with each mean's totals."""
    stations, readings = read_tables(spark, data_dir, "stations", "readings")
    report = from_tables.compute_report(
        filters.filter_eligible_stations(stations), readings
    )
    return _publish_report(report, output or make_scratch_path(spark, "report"))


def country_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the last-reading report for all countries, partitioned by country."""
    reports = from_tables.build_country_reports(
        *read_tables(spark, data_dir, "stations", "readings")
    )
    return _publish_report(
        reports, output or make_scratch_path(spark, "reports"), folder_per="country"
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the last readings that the report rejects for a non-numeric measure."""
    stations, readings = read_tables(spark, data_dir, "stations", "readings")
    latest = prepare_skew_join(from_tables.last_readings(readings))
    joined = join_stations(filters.filter_eligible_stations(stations), latest)
    rejected = filters.rejected_rows(joined, *MEASURES)
    return save_table(
        rejected.select("station_id", "state", "seq", *MEASURES, "reason"),
        f"{output or make_scratch_path(spark, 'rejects')}/rejected",
    )


def last_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's last reading in input order and the number of readings it overwrote."""
    return from_tables.build_last_reading_lookup(
        read_table(spark, data_dir, "readings")
    )


def report_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations contributing to each report row, with their shares of its weight."""
    return from_tables.report_contributions(
        *read_tables(spark, data_dir, "stations", "readings")
    )


def _restore_input_files(
    spark: SparkSession, data_dir: str, file_names: Sequence[str] | None = None
) -> list:
    return run_concurrently(
        spark,
        lambda: restore_files(read_table(spark, data_dir, "reading_lines"), file_names),
        lambda: restore_folder(read_table(spark, data_dir, "station_lines")),
    )


def _publish_report(
    report: DataFrame, output: str, folder_per: str | None = None
) -> DataFrame:
    with new_output(report.sparkSession, output) as staging_dir:
        report = materialize(report, "report")
        write_report(report, f"{staging_dir}/report", folder_per)
    return report
