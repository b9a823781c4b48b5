"""Estimate state temperatures corrected for bias from warm or cold stations opening and closing.

The model is ``station mean = monthly level + station offset``, fitted per state by least
squares. Given the levels, an offset is the station's mean residual. Substituting this gives a
linear system in the levels alone, with one equation per month. Its terms are aggregated over
stations, so the system solved in a single task does not grow with the number of stations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, inline, size, struct

from isotherm.operators.joins import with_states
from isotherm.operators.states import compute_station_means
from isotherm.schema import DEFAULT_COUNTRY

_STATE_PERIOD_KEY = ["state", "period"]


def station_series(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return a ``months`` array of ``period`` (yyyyMM) and ``mean_temp`` per station and state."""
    period = (col("year") * 100 + col("month")).alias("period")
    series = (
        compute_station_means(readings, ["year", "month"])
        .groupBy("station_id")
        .agg(
            collect_list(struct(period, "mean_temp")).alias("months"),
            avg("mean_temp").alias("station_mean"),
        )
    )
    return with_states(series, stations, country)


def fit_state_levels(series: DataFrame) -> DataFrame:
    """Return the fitted ``level_temp`` and unadjusted ``raw_mean`` for each state and month.

    Offsets sum to zero within each connected component of stations linked by shared months.
    """
    weight = 1 / col("length")
    monthly_stats = (
        series.select(
            "state", "station_mean", size("months").alias("length"), inline("months")
        )
        .groupBy(*_STATE_PERIOD_KEY)
        .agg(
            count("*").alias("station_count"),
            avg("mean_temp").alias("raw_mean"),
            F.sum(col("mean_temp") - col("station_mean")).alias("centred_sum"),
            F.sum(col("mean_temp") * weight).alias("shared_sum"),
        )
    )
    return _solve_levels_by_state(
        monthly_stats, _compute_month_coupling(series)
    ).selectExpr(
        "state",
        "int(period div 100) AS year",
        "period % 100 AS month",
        "station_count",
        "raw_mean",
        "level_temp",
    )


def offsets(series: DataFrame, levels: DataFrame) -> DataFrame:
    """Return each station's ``offset``, its mean residual from the state's monthly levels."""
    levels = levels.withColumn("period", col("year") * 100 + col("month"))
    return (
        series.select("state", "station_id", inline("months"))
        .join(levels, _STATE_PERIOD_KEY)
        .groupBy("state", "station_id")
        .agg(avg(col("mean_temp") - col("level_temp")).alias("offset"))
    )


def _compute_month_coupling(series: DataFrame) -> DataFrame:
    """For each state and pair of months, sum 1 / series length over the stations reporting both."""

    def compute_partial_coupling(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for state, station_periods in batch.groupby("state")["periods"]:
                lengths = station_periods.map(len).to_numpy()
                periods, columns = np.unique(
                    np.concatenate(list(station_periods)), return_inverse=True
                )
                incidence = np.zeros((len(station_periods), len(periods)))
                incidence[
                    np.repeat(np.arange(len(station_periods)), lengths), columns
                ] = 1
                weights = incidence.T @ (incidence / lengths[:, None])
                i, j = np.nonzero(weights)
                pairs = {
                    "period": periods[i],
                    "other": periods[j],
                    "tie": weights[i, j],
                }
                yield pd.DataFrame({"state": state, **pairs})

    return (
        series.select("state", col("months.period").alias("periods"))
        .mapInPandas(
            compute_partial_coupling, "state string, period int, other int, tie double"
        )
        .groupBy(*_STATE_PERIOD_KEY, "other")
        .agg(F.sum("tie").alias("tie"))
    )


def _solve_levels_by_state(months: DataFrame, coupling: DataFrame) -> DataFrame:
    def solve(months: pd.DataFrame, coupling: pd.DataFrame) -> pd.DataFrame:
        get_indices = pd.Index(months["period"]).get_indexer
        weights = np.zeros((len(months), len(months)))
        weights[get_indices(coupling["period"]), get_indices(coupling["other"])] = (
            coupling["tie"]
        )

        # Compute the transitive closure. Each squaring doubles the path length covered.
        connected = np.sign(weights)
        for _ in range(len(months).bit_length()):
            connected = np.sign(connected @ connected)

        # The normal equations determine each connected component only up to a constant. Adding
        # its "offsets sum to zero" constraint to each of its equations makes the solution unique.
        lhs = (
            np.diag(months["station_count"]) - weights + connected * weights.diagonal()
        )
        rhs = (
            months["centred_sum"].to_numpy()
            + connected @ months["shared_sum"].to_numpy()
        )
        fitted = months.assign(level_temp=np.linalg.solve(lhs, rhs))
        return fitted.drop(columns=["centred_sum", "shared_sum"])

    schema = "state string, period int, station_count bigint, raw_mean double, level_temp double"
    return (
        months.groupBy("state")
        .cogroup(coupling.groupBy("state"))
        .applyInPandas(solve, schema)
    )
