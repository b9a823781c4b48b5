"""Area-weighted means on a one-degree grid, so that densely sampled regions do not dominate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, floor, radians

from isotherm.functions.numbers import weighted_avg
from isotherm.operators.aggregates import aggregate_totals, weighted_mean
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.filters import filter_country
from isotherm.plans.spatial.sites import get_geolocated_sites
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY


def compute_cell_means(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Average a country's monthly site means per grid cell, keyed by its south-west corner."""
    site_cells = get_geolocated_sites(filter_country(stations, country)).select(
        *SITE_KEY,
        floor("latitude").cast("int").alias("cell_latitude"),
        floor("longitude").cast("int").alias("cell_longitude"),
    )
    totals = aggregate_totals(
        with_year_month(filter_valid_readings(readings)), [*SITE_KEY, "year", "month"]
    )
    return (
        weighted_mean(totals, "mean_temp")
        .join(site_cells, SITE_KEY)
        .groupBy("year", "month", "cell_latitude", "cell_longitude")
        .agg(count("*").alias("sites"), avg("mean_temp").alias("cell_mean"))
    )


def compute_area_means(grid: DataFrame) -> DataFrame:
    """Return two means per month: one weighted by site count and one by cell area."""
    area_weight = cos(radians(col("cell_latitude") + 0.5))
    return grid.groupBy("year", "month").agg(
        F.sum("sites").alias("sites"),
        count("*").alias("cells"),
        weighted_avg(col("cell_mean"), col("sites")).alias("site_mean"),
        weighted_avg(col("cell_mean"), area_weight).alias("area_mean"),
    )
