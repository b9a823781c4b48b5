"""Apply upserts and deletes to the station list.

A site's latest update, ordered by ``effective_date`` and then ``update_id``, replaces all of
its rows. Deletes are kept as tombstones, so updates may arrive in any order and an older
upsert never restores a deleted site.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from isotherm.operators.aggregates import last_per_key
from isotherm.operators.filters import filter_eligible_stations
from isotherm.plans.report.from_tables import (
    filter_valid_months,
    last_readings,
    compute_region_month_means,
    compute_station_month_totals,
)
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY, TABLE_SCHEMAS, get_table_ddl
from isotherm.sources.stored_table import StoredTable

UPSERT, DELETE = "upsert", "delete"


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Keep only upserts and deletes."""
    return updates.where(col("change_kind").isin(UPSERT, DELETE))


def apply_updates(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updated station list; ``update_id`` is null for rows that were not updated."""
    return _drop_deleted(_merge_updates(_with_update_columns(stations), updates))


class StationList:
    """A persisted station list that supports incremental merges of update batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._entries = StoredTable(
            spark, f"{path}/stations", get_table_ddl("station_updates")
        )

    def start_from(self, stations: DataFrame) -> None:
        """Write the initial snapshot, unless it has already been written."""
        self._entries.replace(_with_update_columns(stations), batch="initial list")

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of updates. This operation is idempotent."""
        self._entries.replace(_merge_updates(self._entries.read(), updates))

    def current(self) -> DataFrame:
        """Return the current station list, excluding tombstones."""
        return _drop_deleted(self._entries.read())


def restate_report(
    readings: DataFrame,
    stations: DataFrame,
    updates: DataFrame,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Compare the last-reading report before and after the updates, scanning the readings once."""
    before, after = (
        filter_eligible_stations(df, country).select(
            "station_id", "state", lit(version).alias("list")
        )
        for version, df in (
            ("before", stations),
            ("after", apply_updates(stations, updates)),
        )
    )
    totals = compute_station_month_totals(last_readings(readings))
    means = filter_valid_months(
        compute_region_month_means(before.union(after), totals, ["list", "state"])
    )

    def pivot_metric(version: str, metric: str) -> Column:
        return F.max(when(col("list") == version, col(metric)))

    return means.groupBy("state", col("month").try_cast("int").alias("month")).agg(
        coalesce(pivot_metric("before", "pairs"), lit(0)).alias("pairs_before"),
        coalesce(pivot_metric("after", "pairs"), lit(0)).alias("pairs_after"),
        pivot_metric("before", "avg_temp").alias("avg_before"),
        pivot_metric("after", "avg_temp").alias("avg_after"),
    )


def _with_update_columns(stations: DataFrame) -> DataFrame:
    """Align station rows with the updates schema by adding the missing columns as nulls."""
    missing_columns = (
        TABLE_SCHEMAS["station_updates"].items() - TABLE_SCHEMAS["stations"].items()
    )
    null_columns = (
        lit(None).cast(dtype).alias(name) for name, dtype in sorted(missing_columns)
    )
    return stations.select(*TABLE_SCHEMAS["stations"], *null_columns)


def _merge_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    updates = filter_valid_updates(updates).select(*TABLE_SCHEMAS["station_updates"])
    is_original = col("update_id").isNull()
    unchanged = entries.where(is_original).join(
        updates.select(*SITE_KEY).distinct(), SITE_KEY, "anti"
    )
    all_updates = entries.where(~is_original).unionByName(updates)
    return unchanged.unionByName(
        last_per_key(all_updates, SITE_KEY, ["effective_date", "update_id"])
    )


def _drop_deleted(entries: DataFrame) -> DataFrame:
    is_active = ~col("change_kind").eqNullSafe(DELETE)
    return entries.where(is_active).select(*TABLE_SCHEMAS["stations"], "update_id")
