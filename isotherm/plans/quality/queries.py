"""Entry points for running data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.quality import clipping, deliveries, faults, gaps
from isotherm.sources.tables import read_table, read_tables


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's readings by defect type."""
    return deliveries.build_quality_profile(read_table(spark, data_dir, "readings"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-days delivered more than once, as either duplicates or revisions."""
    return deliveries.repeated_days(read_table(spark, data_dir, "readings"))


def site_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's date range, completeness and longest gap."""
    return gaps.completeness(read_table(spark, data_dir, "readings"))


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperatures for gaps of up to seven days."""
    return gaps.interpolate_gaps(read_table(spark, data_dir, "readings"))


def outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their station and month."""
    return faults.find_outliers(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a site reports the same temperature."""
    return faults.find_stuck_runs(read_table(spark, data_dir, "readings"))


def celsius_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a site appears to report Celsius instead of Fahrenheit."""
    return faults.find_celsius_runs(read_table(spark, data_dir, "readings"))


def site_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each long-running site's strongest level shift relative to its state."""
    return faults.level_shifts(*read_tables(spark, data_dir, "readings", "stations"))


def sigma_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state-month means, removing sentinels and spikes by iterative three-sigma clipping."""
    return clipping.compute_sigma_clipped_means(
        *read_tables(spark, data_dir, "readings", "stations")
    )
