"""Detect warm and cold waves across consecutive days on a two-degree grid."""

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    lit,
    max_by,
    month,
    pmod,
    struct,
    unix_date,
    when,
)

from isotherm.operators.cleaning import daily_temps
from isotherm.operators.components import connected_components
from isotherm.plans.spatial.sites import get_geolocated_sites
from isotherm.schema import SITE_KEY, TEMP_TOLERANCE
from isotherm.sources.workspace import materialize

_CELL_DEGREES = 2
_LONGITUDE_CELL_COUNT = 360 // _CELL_DEGREES
_CELL_KEY = ["cell_y", "cell_x"]

# (day, row, column) offsets to adjacent cell-days. Edges are undirected, so opposites are omitted.
_NEIGHBOUR_OFFSETS = [
    list(offset)
    for offset in itertools.product((-1, 0, 1), repeat=3)
    if offset > (0, 0, 0)
]


def compute_cell_anomalies(
    readings: DataFrame, stations: DataFrame, min_baseline_days: int = 60
) -> DataFrame:
    """Average site anomalies per cell and day, relative to each site's calendar-month mean."""
    longitude_index = floor(col("longitude") / _CELL_DEGREES)
    site_cells = get_geolocated_sites(stations).select(
        *SITE_KEY,
        floor(col("latitude") / _CELL_DEGREES).cast("int").alias("cell_y"),
        when(col("longitude") < 180, longitude_index)
        .otherwise(-longitude_index)
        .cast("int")
        .alias("cell_x"),
    )
    month_window = Window.partitionBy(*SITE_KEY, month("obs_day"))
    baseline = when(
        count("*").over(month_window) >= min_baseline_days,
        avg("temp").over(month_window),
    )
    return (
        daily_temps(readings)
        .withColumn("anomaly", col("temp") - baseline)
        .where(col("anomaly").isNotNull())
        .join(site_cells, SITE_KEY)
        .groupBy(*_CELL_KEY, "obs_day")
        .agg(avg("anomaly").alias("anomaly"))
    )


def build_event_catalogue(
    anomalies: DataFrame, min_anomaly: float = 10.0, min_days: int = 3
) -> DataFrame:
    """Return one row per connected component of warm or cold cell-days lasting ``min_days`` or more.

    Cell-days are connected if they are at most one day apart in the same or adjacent cells. An
    event is identified by its start day and the minimum cell key on that day.
    """
    extremes = anomalies.where(
        F.abs("anomaly") > min_anomaly + TEMP_TOLERANCE
    ).withColumns(
        {
            "kind": when(col("anomaly") > 0, "warm").otherwise("cold"),
            "node": _build_node_id(0, 0, 0),
        }
    )
    extremes = materialize(extremes, "cell-days")
    edges = (
        extremes.withColumn("step", explode(lit(_NEIGHBOUR_OFFSETS)))
        .select(
            "kind", "node", _build_node_id(*(col("step")[axis] for axis in range(3)))
        )
        .toDF("kind", "a", "b")
        .join(extremes.selectExpr("kind", "node AS b"), ["kind", "b"])
    )
    first_cell_day = F.min(struct("obs_day", *_CELL_KEY))
    return (
        extremes.join(connected_components(edges), "node", "left")
        .groupBy("kind", coalesce("component", "node").alias("event"))
        .agg(
            first_cell_day["obs_day"].alias("start_day"),
            *(first_cell_day[name].alias(name) for name in _CELL_KEY),
            F.max("obs_day").alias("end_day"),
            count_distinct(*_CELL_KEY).alias("cells"),
            count("*").alias("cell_days"),
            max_by("anomaly", F.abs("anomaly")).alias("peak_anomaly"),
        )
        .where(datediff("end_day", "start_day") + 1 >= min_days)
        .drop("event")
    )


def _build_node_id(
    day_offset: Column | int, row_offset: Column | int, column_offset: Column | int
) -> Column:
    """Return the node ID at the given offset from the current cell-day, wrapping in longitude."""
    day_index = unix_date("obs_day").cast("long") + day_offset
    row_index = day_index * _LONGITUDE_CELL_COUNT + col("cell_y") + row_offset
    return row_index * _LONGITUDE_CELL_COUNT + pmod(
        col("cell_x") + column_offset, _LONGITUDE_CELL_COUNT
    )
