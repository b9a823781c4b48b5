"""The typed archive: one validated reading per site and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from isotherm.concurrency import run_concurrently
from isotherm.operators.cleaning import (
    get_latest_daily_readings,
    filter_invalid_readings,
)
from isotherm.schema import get_table_ddl
from isotherm.sources.stored_table import StoredTable


class DailyTable:
    """The latest valid reading per site and day, plus a quarantine table of invalid readings."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.days = StoredTable(
            spark,
            f"{path}/days",
            "station_id string, wban string, obs_day date, seq bigint, temp double, "
            "obs_count double, versions bigint",
            partition_by=year("obs_day"),
        )
        self.quarantine = StoredTable(
            spark, f"{path}/quarantine", f"{get_table_ddl('readings')}, reason string"
        )

    def rebuild(self, readings: DataFrame) -> None:
        """Run a full refresh of both tables from the raw readings."""
        run_concurrently(
            readings.sparkSession,
            lambda: self.days.replace(get_latest_daily_readings(readings)),
            lambda: self.quarantine.replace(filter_invalid_readings(readings)),
        )
