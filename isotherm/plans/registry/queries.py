"""Entry points for running station registry jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from isotherm.plans.registry import history, identity
from isotherm.plans.registry.updates import StationList, restate_report
from isotherm.sources.replay import split_by_range
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.workspace import make_scratch_path, save_table


def apply_station_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all updates into the stored station list in batches and return the result."""
    stations, updates = read_tables(spark, data_dir, "stations", "station_updates")
    station_list = StationList(
        spark, output or make_scratch_path(spark, "station-list")
    )
    station_list.start_from(stations)
    for batch in split_by_range(updates, col("update_id")):
        station_list.merge(batch)
    return station_list.current()


def restate_report_after_station_updates(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare the last-reading report before and after the pending station updates."""
    return restate_report(
        *read_tables(spark, data_dir, "readings", "stations", "station_updates")
    )


def station_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the validity periods of each site's country and state."""
    output = output or make_scratch_path(spark, "station-history")
    periods = history.periods(read_table(spark, data_dir, "station_updates"))
    return save_table(periods, f"{output}/history")


def state_month_means_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means by each site's state as of the reading date."""
    tables = read_tables(spark, data_dir, "readings", "stations", "station_updates")
    return history.compute_month_means_as_of(*tables)


def site_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that represent the same location under different ids."""
    return identity.find_identity_groups(read_table(spark, data_dir, "stations"))
