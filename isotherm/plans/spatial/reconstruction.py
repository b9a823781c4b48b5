"""Impute gaps of any length in each site's time series from neighbouring sites."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    nanvl,
    posexplode,
    size,
)

from isotherm.functions.infilling import estimate_daily_temps
from isotherm.operators.nearest import POSITION
from isotherm.operators.records import build_site_series
from isotherm.plans.spatial.neighbours import (
    replicate_to_blocks,
    assign_blocks,
    map_sites,
    get_block_neighbours,
)
from isotherm.plans.spatial.sites import rank_nearest_neighbours, get_geolocated_sites
from isotherm.schema import NEIGHBOUR_KEY, SITE_KEY
from isotherm.sources.workspace import materialize

# A shorter series has too little data to estimate its offset from another site.
MIN_NEIGHBOUR_DAYS = 30

# Multiplier applied to the neighbour count each time the search is expanded.
_SEARCH_EXPANSION_FACTOR = 8

_RECONSTRUCTED_SCHEMA = (
    "station_id string, wban string, first_day int, "
    "observed_temp array<double>, estimated_temp array<double>, unserved array<int>"
)


def reconstruct_records(
    readings: DataFrame, stations: DataFrame, neighbours: int = 24
) -> DataFrame:
    """Return daily observed and estimated temperatures over each geolocated site's date range.

    Each estimate holds out the site's own readings for that year and month, so errors on observed
    days indicate the accuracy on missing days. Only a series confined to a single month has no
    estimates. ``previous_temp`` is the previous day's observed temperature.

    For days not covered by the nearest ``neighbours``, the search expands to more sites with no
    distance limit. It falls back to the site's own annual cycle only if no donor covers the day.
    """
    records = materialize(
        build_site_series(readings).join(get_geolocated_sites(stations), SITE_KEY),
        "records",
    )
    donors = records.where(size("days") >= MIN_NEIGHBOUR_DAYS)

    links = _find_nearest_donors(records, donors, neighbours)
    latest_pass = _impute_records(assign_blocks(records, links, neighbours), records)
    completed_dfs = []
    n_donors = donors.count()
    has_uncovered_days = size("unserved") > 0
    while neighbours < n_donors and not latest_pass.where(has_uncovered_days).isEmpty():
        neighbours = max(neighbours, 1) * _SEARCH_EXPANSION_FACTOR
        completed_dfs.append(latest_pass.where(~has_uncovered_days))
        sites = latest_pass.where(has_uncovered_days).join(
            records.select(*SITE_KEY, *POSITION), SITE_KEY
        )
        sites = materialize(sites, "open-sites")
        links = _filter_eligible_donors(
            _find_nearest_donors(sites, donors, neighbours), sites, donors
        )
        prior_estimates = sites.select(*SITE_KEY, "estimated_temp", "unserved")
        latest_pass = _impute_records(
            assign_blocks(sites, links, neighbours).join(prior_estimates, SITE_KEY),
            records,
        )

    imputed = reduce(DataFrame.unionByName, completed_dfs, latest_pass)
    lagged_temps = expr(
        "slice(array_prepend(observed_temp, NULL), 1, size(observed_temp))"
    )
    imputed = imputed.withColumn("previous_temp", lagged_temps)
    temp_columns = ("observed_temp", "estimated_temp", "previous_temp")
    return imputed.select(
        "*", posexplode(arrays_zip(*temp_columns)).alias("offset", "day")
    ).select(
        *SITE_KEY,
        date_from_unix_date(col("first_day") + col("offset")).alias("obs_day"),
        *(nanvl(col("day")[name], lit(None)).alias(name) for name in temp_columns),
    )


def with_best_temp(days: DataFrame) -> DataFrame:
    """Add ``temp`` (observed if available, otherwise estimated) and an ``is_estimated`` flag."""
    is_missing = col("observed_temp").isNull()
    return days.withColumns(
        {
            "temp": coalesce("observed_temp", "estimated_temp"),
            "is_estimated": is_missing & col("estimated_temp").isNotNull(),
        }
    )


def errors(days: DataFrame) -> DataFrame:
    """Return the mean absolute error of the estimates and of a previous-day baseline on observed days."""
    return (
        days.select("observed_temp", "estimated_temp", "previous_temp")
        .dropna()
        .selectExpr(
            "count(*) AS site_days",
            "avg(abs(estimated_temp - observed_temp)) AS error",
            "avg(abs(previous_temp - observed_temp)) AS previous_day_error",
        )
    )


def _find_nearest_donors(sites: DataFrame, donors: DataFrame, count: int) -> DataFrame:
    return rank_nearest_neighbours(
        *(df.select(*SITE_KEY, *POSITION) for df in (sites, donors)), count
    )


def _filter_eligible_donors(
    links: DataFrame, sites: DataFrame, donors: DataFrame
) -> DataFrame:
    """Keep links to donors that have a reading on at least one of the site's ``unserved`` days."""
    return (
        links.join(sites.select(*SITE_KEY, "unserved"), SITE_KEY)
        .join(
            donors.select(*SITE_KEY, "days").toDF(*NEIGHBOUR_KEY, "reported"),
            NEIGHBOUR_KEY,
        )
        .where(arrays_overlap("unserved", "reported"))
    )


def _impute_records(sites: DataFrame, records: DataFrame) -> DataFrame:
    """Impute each site's series, updating only the ``unserved`` days of previously imputed sites."""
    block_mapping = sites.select("block", *SITE_KEY).unionByName(
        get_block_neighbours(sites)
    )
    imputed = map_sites(
        sites,
        replicate_to_blocks(records.drop(*POSITION), block_mapping),
        _impute_site_record,
        _RECONSTRUCTED_SCHEMA,
    )
    return materialize(imputed, "completed")


def _impute_site_record(site: dict, nearby: list[dict]) -> tuple:
    days, temps = site["days"], site["temps"]
    estimated, uncovered_mask = estimate_daily_temps(days, temps, nearby)
    day_range = np.arange(days[0], days[-1] + 1, dtype=np.int32)
    if "unserved" in site:
        update_mask = np.isin(day_range, site["unserved"])
        estimated = np.where(update_mask, estimated, site["estimated_temp"])
        uncovered_mask = uncovered_mask & update_mask
    observed = np.full(len(estimated), np.nan)
    observed[days - days[0]] = temps
    return (
        site["station_id"],
        site["wban"],
        days[0],
        observed,
        estimated,
        day_range[uncovered_mask],
    )
