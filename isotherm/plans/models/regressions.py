"""Closed-form least-squares fits, computed from sums that support map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    expr,
    regr_sxx,
    regr_sxy,
    sin,
    sqrt,
    when,
)

from isotherm.functions.dates import year_angle
from isotherm.functions.numbers import weighted_avg
from isotherm.operators.cleaning import filter_valid_readings
from isotherm.operators.joins import with_states
from isotherm.operators.states import compute_station_means
from isotherm.schema import DEFAULT_COUNTRY

# Residual variance below this fraction of the mean square is rounding error from a perfect fit.
_NOISE_FLOOR = 1e-13


def fit_seasonal_curves(readings: DataFrame) -> DataFrame:
    """Fit the annual harmonic ``base_temp + cos_coef * cos + sin_coef * sin`` for each station.

    Readings are weighted by ``obs_count``. Stations missing a calendar month are excluded.
    """
    angle = year_angle(col("obs_day"))
    terms = filter_valid_readings(readings).withColumns(
        {"c": cos(angle), "s": sin(angle), "t": col("temp")}
    )
    products = ["cc", "cs", "ss", "ct", "st", "tt"]
    moments = terms.groupBy("station_id").agg(
        count("*").alias("reading_rows"),
        expr("bit_count(bit_or(shiftleft(1, month(obs_day)))) AS months"),
        *(
            weighted_avg(expr(" * ".join(factors)), col("obs_count")).alias(factors)
            for factors in ["c", "s", "t", *products]
        ),
    )
    residual_var = expr("cov_tt - cos_coef * cov_ct - sin_coef * cov_st")
    rmse = when(residual_var > _NOISE_FLOOR * col("tt"), sqrt(residual_var)).otherwise(
        0.0
    )
    return (
        moments.where(col("months") == 12)
        .withColumns({f"cov_{a}{b}": expr(f"{a}{b} - {a} * {b}") for a, b in products})
        .withColumn("det", expr("cov_cc * cov_ss - cov_cs * cov_cs"))
        .withColumn(
            "cos_coef", expr("try_divide(cov_ct * cov_ss - cov_st * cov_cs, det)")
        )
        .withColumn(
            "sin_coef", expr("try_divide(cov_st * cov_cc - cov_ct * cov_cs, det)")
        )
        .withColumns(
            {"base_temp": expr("t - cos_coef * c - sin_coef * s"), "rmse": rmse}
        )
        .select(
            "station_id", "reading_rows", "base_temp", "cos_coef", "sin_coef", "rmse"
        )
    )


def fit_state_trends(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Estimate each state's ``slope`` in degrees per year.

    Each (station, calendar month) series has its own intercept, so station openings, closures
    and missing months cannot introduce a spurious trend.
    """
    series_stats = (
        compute_station_means(readings, ["year", "month"])
        .groupBy("station_id", "month")
        .agg(
            count("*").alias("points"),
            regr_sxy("mean_temp", "year").alias("sxy"),
            regr_sxx("mean_temp", "year").alias("sxx"),
        )
        .where(col("points") >= 2)
    )
    return (
        with_states(series_stats, stations, country)
        .groupBy("state")
        .agg(
            count("*").alias("series_count"),
            F.sum("points").alias("point_count"),
            (F.sum("sxy") / F.sum("sxx")).alias("slope"),
        )
    )
