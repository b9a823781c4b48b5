"""Interpolate daily temperatures from nearby sites onto a one-degree grid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asin,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    transform,
    when,
)

from isotherm.functions.geo import EARTH_RADIUS_KM, distance_km, round_to_metres
from isotherm.functions.numbers import weighted_avg
from isotherm.operators.cleaning import daily_temps
from isotherm.operators.nearest import POSITION
from isotherm.operators.projection import with_columns_once
from isotherm.plans.spatial.sites import get_geolocated_sites
from isotherm.schema import SITE_KEY


def daily_map(
    readings: DataFrame, stations: DataFrame, radius_km: float = 150.0
) -> DataFrame:
    """Average sites within ``radius_km`` per grid point and day, weighted by inverse squared distance.

    Distances are clamped to a minimum of 1 km for weighting. Each site's few grid points are
    generated once from its coordinates, which avoids a distance join between sites and points.
    """
    weight = F.pow(greatest("km", lit(1.0)), -2)
    return (
        daily_temps(readings)
        .join(
            _find_points_within_radius(get_geolocated_sites(stations), radius_km),
            SITE_KEY,
        )
        .groupBy(*POSITION, "obs_day")
        .agg(
            count("*").alias("sites"),
            F.min("km").alias("nearest_km"),
            weighted_avg(col("temp"), weight).alias("temp"),
        )
    )


def _find_points_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    def build_degree_range(centre: Column, delta: Column | float) -> Column:
        return sequence(
            floor(centre - delta).cast("int"), ceil(centre + delta).cast("int")
        )

    angular_radius, (latitude, longitude) = radius_km / EARTH_RADIUS_KM, map(
        col, POSITION
    )
    lon_delta = degrees(asin(math.sin(angular_radius) / cos(radians(latitude))))
    covers_pole = F.abs(latitude) + math.degrees(angular_radius) > 89.99
    grid_lons = build_degree_range(
        longitude, when(covers_pole, 180).otherwise(lon_delta)
    )
    grid_lons = array_distinct(
        transform(grid_lons, lambda lon: pmod(lon + 180, 360) - 180)
    )
    points = (
        sites.withColumn(
            "north", explode(build_degree_range(latitude, math.degrees(angular_radius)))
        )
        .where(F.abs("north") < 90)
        .withColumn("east", explode(grid_lons))
    )
    distance_m = round_to_metres(
        distance_km(latitude, longitude, col("north"), col("east"))
    )
    return (
        with_columns_once(points, km=distance_m / 1000)
        .where(col("km") <= radius_km)
        .select(*SITE_KEY, "north", "east", "km")
        .toDF(*SITE_KEY, *POSITION, "km")
    )
