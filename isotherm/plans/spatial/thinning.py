"""Spatially thin the network to well-spaced reference sites, preferring the longest series.

The result matches a greedy scan in rank order that selects a site unless one is already selected
within the spacing distance. It is computed in passes, each selecting all sites that outrank every
remaining candidate within that distance. Instead of a full self-join, sites are joined only to the
top-ranked site of each nearby cube in a 3D grid, so cost stays linear in dense clusters.
"""

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    floor,
    struct,
)

from isotherm.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    unit_vector,
    round_to_metres,
)
from isotherm.operators.cleaning import filter_valid_readings
from isotherm.operators.nearest import POSITION
from isotherm.operators.projection import with_columns_once
from isotherm.plans.spatial.sites import get_geolocated_sites
from isotherm.schema import SITE_KEY
from isotherm.sources.workspace import materialize


def select_reference_sites(
    readings: DataFrame, stations: DataFrame, spacing_km: float = 100.0
) -> DataFrame:
    """Return a ``selected`` flag and the nearest reference site for each geolocated site with readings.

    Sites are ranked by days reported (descending), then by site key. The same order breaks ties
    between equidistant reference sites.
    """
    day_counts = (
        filter_valid_readings(readings)
        .groupBy(*SITE_KEY)
        .agg(count_distinct("obs_day").alias("days"))
    )
    rank = struct((-col("days")).alias("minus_days"), *SITE_KEY).alias("rank")
    sites = materialize(
        get_geolocated_sites(stations)
        .join(day_counts, SITE_KEY)
        .select(rank, *POSITION),
        "sites",
    )

    nearest = F.min(struct("km", "other")).alias("nearest")
    return (
        _join_within_distance(
            sites, _select_spaced_sites(sites, spacing_km), spacing_km
        )
        .groupBy("rank")
        .agg(nearest)
        .selectExpr(
            "rank.station_id",
            "rank.wban",
            "-rank.minus_days AS days_reported",
            "rank = nearest.other AS selected",
            "nearest.other.station_id AS reference_id",
            "nearest.other.wban AS reference_wban",
            "nearest.km AS distance_km",
        )
    )


def _select_spaced_sites(candidates: DataFrame, spacing_km: float) -> DataFrame:
    selected_dfs = [candidates.limit(0)]
    # All sites in a cube of this size are within spacing_km of each other.
    cube_key = _build_cube_key(spacing_km / math.sqrt(3) * 0.99, (0, 0, 0))
    while not candidates.isEmpty():
        top_site = F.min(struct("rank", *POSITION)).alias("leader")
        top_per_cube = candidates.groupBy(cube_key).agg(top_site).select("leader.*")
        outranked = _join_within_distance(candidates, top_per_cube, spacing_km).where(
            col("rank") < col("other")
        )
        newly_selected = top_per_cube.join(
            outranked.selectExpr("other AS rank"), "rank", "anti"
        )
        selected_dfs.append(materialize(newly_selected, "selected"))
        covered_sites = _join_within_distance(
            candidates, selected_dfs[-1], spacing_km
        ).select("rank")
        candidates = materialize(
            candidates.join(covered_sites, "rank", "anti"), "undecided"
        )
    return reduce(DataFrame.unionByName, selected_dfs)


def _join_within_distance(
    sites: DataFrame, sparse_sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each site to every ``other`` site in ``sparse_sites`` at most ``radius_km`` away.

    The cube side is twice the radius, so a point's search area intersects only the cubes that
    contain the corners of its bounding box.
    """
    half_side_km = radius_km + 0.001
    corner_keys = [
        _build_cube_key(2 * half_side_km, offset)
        for offset in itertools.product((-half_side_km, half_side_km), repeat=3)
    ]
    targets = sparse_sites.select(
        "rank", *POSITION, explode(array_distinct(array(*corner_keys)))
    )
    targets = targets.toDF("other", "other_latitude", "other_longitude", "cube")
    pairs = sites.withColumn("cube", _build_cube_key(2 * half_side_km, (0, 0, 0))).join(
        targets, "cube"
    )
    coordinates = map(col, [*POSITION, "other_latitude", "other_longitude"])
    distance_m = round_to_metres(distance_km(*coordinates))
    return with_columns_once(pairs, km=distance_m / 1000).where(col("km") <= radius_km)


def _build_cube_key(side_km: float, offset_km: tuple[float, float, float]) -> Column:
    axes = unit_vector(*map(col, POSITION)).items()
    return struct(
        *(
            floor((EARTH_RADIUS_KM * value + offset) / side_km).alias(axis)
            for (axis, value), offset in zip(axes, offset_km)
        )
    )
