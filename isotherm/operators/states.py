"""Valid readings by state. A reading counts once in every state that lists its station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from isotherm.operators.aggregates import aggregate_totals, merge_totals, weighted_mean
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.joins import with_states
from isotherm.schema import DEFAULT_COUNTRY


def compute_station_means(
    readings: DataFrame, period_columns: Sequence[str]
) -> DataFrame:
    """Return totals and ``mean_temp`` per station and ``year``, ``month`` or both."""
    totals = aggregate_totals(
        with_year_month(filter_valid_readings(readings)),
        ["station_id", *period_columns],
    )
    return weighted_mean(totals, "mean_temp")


def compute_state_means(
    readings: DataFrame,
    stations: DataFrame,
    period_columns: Sequence[str],
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return totals and ``mean_temp`` per state and ``year``, ``month`` or both."""
    station_means = with_states(
        compute_station_means(readings, period_columns), stations, country
    )
    return weighted_mean(
        merge_totals(station_means, ["state", *period_columns]), "mean_temp"
    )


def state_readings(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the unaggregated valid readings, with ``state``, ``year`` and ``month``."""
    return with_states(
        with_year_month(filter_valid_readings(readings)), stations, country
    )


def compute_state_daily_means(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return totals and ``mean_temp`` per state and ``obs_day``, with its year and month."""
    # A station has about one reading a day, so pre-aggregating would not shrink the join.
    totals = aggregate_totals(
        state_readings(readings, stations, country), ["state", "obs_day"]
    )
    return with_year_month(weighted_mean(totals, "mean_temp"))
