"""Site coordinates and nearest-neighbour lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, posexplode, struct, when

from isotherm.functions.geo import is_valid_position, round_to_metres
from isotherm.functions.text import is_non_empty
from isotherm.operators.filters import filter_country
from isotherm.operators.nearest import POSITION, nearest, with_position_key
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY
from isotherm.sources.workspace import materialize


def site_positions(stations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each site's minimum valid (latitude, longitude) pair, or nulls if it has none.

    ``extra_aggs`` are additional aggregations over all of the site's rows.
    """
    min_position = F.min(when(_has_valid_position(), struct(*POSITION)))
    return stations.groupBy(*SITE_KEY).agg(
        *(min_position[name].alias(name) for name in POSITION),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )


def get_geolocated_sites(stations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the ``site_positions`` rows that have valid coordinates."""
    return site_positions(stations, **extra_aggs).where(col("latitude").isNotNull())


def rank_nearest_neighbours(
    sites: DataFrame, candidates: DataFrame, count: int
) -> DataFrame:
    """Rank the ``count`` nearest candidates for each geolocated site, excluding the site itself."""
    # Fetch one extra candidate, since a site may match itself.
    nearest_candidates = (
        nearest(sites, candidates, count + 1, SITE_KEY)
        .groupBy("spot")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, target, distance_km))) AS closest"
            )
        )
    )
    neighbours = F.filter(
        "closest", lambda candidate: candidate["target"] != struct(*SITE_KEY)
    )
    return (
        with_position_key(sites)
        .join(materialize(nearest_candidates, "closest"), "spot")
        .select(
            *SITE_KEY, posexplode(F.slice(neighbours, 1, count)).alias("index", "other")
        )
        .selectExpr(
            *SITE_KEY,
            "index + 1 AS position",
            "other.target.station_id AS neighbour_id",
            "other.target.wban AS neighbour_wban",
            "other.distance_km",
        )
    )


def find_nearest_sites(stations: DataFrame, count: int = 5) -> DataFrame:
    """Return each geolocated site's nearest neighbours, regardless of country or distance."""
    sites = materialize(get_geolocated_sites(stations), "sites")
    return rank_nearest_neighbours(sites, sites, count)


def propose_states(stations: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Infer missing states for a country's sites from the nearest station row that has one."""
    country_stations = filter_country(stations, country)
    has_state = is_non_empty(col("state"))
    sites_without_state = site_positions(
        country_stations, has_state=bool_or(has_state)
    ).where("NOT has_state")
    donors = nearest(
        sites_without_state.where(_has_valid_position()),
        country_stations.where(has_state & _has_valid_position()),
        1,
        ["state", "station_id"],
    )
    return (
        with_position_key(sites_without_state)
        .join(materialize(donors, "donors"), "spot", "left")
        .select(
            *SITE_KEY,
            col("target.state").alias("proposed_state"),
            col("target.station_id").alias("donor_id"),
            round_to_metres(col("distance_km")).alias("distance_m"),
        )
    )


def _has_valid_position() -> Column:
    return is_valid_position(col("latitude"), col("longitude"))
