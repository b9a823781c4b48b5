"""Entry points that run the spatial jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.records import build_site_series
from isotherm.plans.spatial import (
    cross_check,
    daily_map,
    events,
    grid,
    homogenize,
    reconstruction,
    sites,
    thinning,
)
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.workspace import materialize, make_scratch_path, save_table


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each geolocated site."""
    return sites.find_nearest_sites(read_table(spark, data_dir, "stations"))


def infer_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing states for US sites from the nearest site that has one."""
    return sites.propose_states(read_table(spark, data_dir, "stations"))


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures that are outliers relative to the ten nearest sites."""
    return cross_check.disagreements(
        *read_tables(spark, data_dir, "readings", "stations")
    )


def gridded_monthly_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a one-degree grid and return the area-weighted US mean for each month."""
    cell_means = grid.compute_cell_means(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    return grid.compute_area_means(
        save_table(cell_means, f"{output or make_scratch_path(spark, 'grid')}/grid")
    )


def homogenize_site_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each site's daily series with artificial shifts removed."""
    output = output or make_scratch_path(spark, "homogenized")
    readings, *station_tables = read_tables(
        spark, data_dir, "readings", "stations", "station_updates"
    )
    records = materialize(build_site_series(readings), "records")
    site_shifts = save_table(
        homogenize.detect_site_shifts(records, *station_tables), f"{output}/sites"
    )
    return save_table(
        homogenize.apply_shift_adjustments(records, site_shifts), f"{output}/series"
    )


def daily_temperature_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a daily one-degree grid, interpolated from sites within 150 km."""
    points = daily_map.daily_map(*read_tables(spark, data_dir, "readings", "stations"))
    return save_table(points, f"{output or make_scratch_path(spark, 'daily-map')}/map")


def regional_temperature_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a catalogue of warm and cold waves with their duration, extent and peak."""
    anomalies = events.compute_cell_anomalies(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    path = f"{output or make_scratch_path(spark, 'events')}/events"
    return save_table(events.build_event_catalogue(anomalies), path)


def reference_network(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select reference sites over 100 km apart, then write and return each site's nearest one."""
    network = thinning.select_reference_sites(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    return save_table(
        network, f"{output or make_scratch_path(spark, 'network')}/network"
    )


def reconstruct_site_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each site's full daily series, as observed and as estimated from neighbours."""
    output = output or make_scratch_path(spark, "completed-records")
    site_days = reconstruction.reconstruct_records(
        *read_tables(spark, data_dir, "readings", "stations")
    )
    records = site_days.drop("previous_temp")
    saved_records = save_table(
        reconstruction.with_best_temp(records), f"{output}/records"
    )
    save_table(reconstruction.errors(site_days), f"{output}/errors")
    return saved_records.select(records.columns)
