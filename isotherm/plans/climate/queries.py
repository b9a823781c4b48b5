"""Entry points that compute the climate statistics from a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans.climate import (
    estimates,
    local_series,
    state_summaries,
    state_variation,
)
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.workspace import make_scratch_path, save_table


def state_extreme_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's warmest and coldest month, and rank states by ascending spread."""
    return state_summaries.find_extreme_months(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_month_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly mean with its long-term normal and the previous year."""
    return state_summaries.compute_monthly_anomalies(
        *_load_readings_and_stations(spark, data_dir)
    )


def temperature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per country, state and month, with subtotals and a grand total."""
    return state_summaries.compute_regional_rollup(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's means by year, with one column per season."""
    return state_summaries.pivot_seasonal_means(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days per state."""
    return state_summaries.compute_degree_days(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_month_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact weighted quartiles, per state and month."""
    return state_variation.compute_monthly_distribution(
        *_load_readings_and_stations(spark, data_dir)
    )


def top_stations_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three warmest and three coldest stations per state and month."""
    return state_variation.find_top_stations(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_record_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's record high and low for every calendar day."""
    return state_variation.find_daily_record_temps(
        *_load_readings_and_stations(spark, data_dir)
    )


def state_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate seasonally adjusted daily temperatures for each pair of states."""
    return state_variation.compute_anomaly_correlations(
        *_load_readings_and_stations(spark, data_dir)
    )


def station_monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly temperature normals and the range across years."""
    return local_series.compute_monthly_normals(read_table(spark, data_dir, "readings"))


def rolling_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 7-day and 30-day means."""
    return local_series.compute_rolling_means(read_table(spark, data_dir, "readings"))


def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days above a site's own 90th percentile."""
    return local_series.heat_spells(read_table(spark, data_dir, "readings"))


def frost_free_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's last spring freeze, first autumn freeze and the number of days between."""
    return local_series.compute_frost_free_seasons(
        read_table(spark, data_dir, "readings")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentile of temperature per state and month."""
    return estimates.estimate_temperature_quantiles(
        *_load_readings_and_stations(spark, data_dir)
    )


def approx_active_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct sites per month, year and overall."""
    output = output or make_scratch_path(spark, "active-sites")
    sketches = estimates.build_monthly_site_sketches(
        read_table(spark, data_dir, "readings")
    )
    return estimates.active_sites(save_table(sketches, f"{output}/sketches"))


def sampled_state_month_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a deterministic stratified sample and use it to estimate means per state and month."""
    output = output or make_scratch_path(spark, "sample")
    sample = estimates.draw_stratified_sample(
        *_load_readings_and_stations(spark, data_dir)
    )
    return estimates.estimate_means_from_sample(save_table(sample, f"{output}/sample"))


def _load_readings_and_stations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "readings", "stations")
