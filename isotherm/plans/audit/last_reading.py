"""Audit the impact of using only each station's last reading in the report."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    first,
    max_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from isotherm.functions.dates import day_of
from isotherm.functions.numbers import is_finite, weighted_avg
from isotherm.operators.aggregates import reading_total_aggs, weighted_mean
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.filters import require_non_empty
from isotherm.operators.joins import with_states
from isotherm.schema import DEFAULT_COUNTRY, MEASURES, STATE_MONTH_KEY

_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def compute_last_reading_bias(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compare the mean of stations' last valid readings with the full mean, per state and month."""
    station_months = (
        with_year_month(filter_valid_readings(readings))
        .groupBy("station_id", "month")
        .agg(
            *reading_total_aggs(),
            F.max("seq").alias("seq"),
            *(max_by(name, "seq").alias(name) for name in MEASURES),
        )
        .withColumn(
            "is_last", col("seq") == F.max("seq").over(Window.partitionBy("station_id"))
        )
    )
    last_weight = when(col("is_last"), col("obs_count"))
    return (
        with_states(station_months, stations, country)
        .groupBy("state", "month")
        .agg(
            F.sum("reading_rows").alias("all_readings"),
            (F.sum("total_temp") / F.sum("total_count")).alias("all_mean"),
            count_if("is_last").alias("last_readings"),
            weighted_avg(col("temp"), last_weight).alias("last_mean"),
        )
        .withColumn("bias", col("last_mean") - col("all_mean"))
    )


def find_stale_stations(readings: DataFrame) -> DataFrame:
    """Find stations whose last reading in input order is not their most recent by date."""
    station_days = (
        require_non_empty(readings, *MEASURES)
        .groupBy("station_id", day_of(col("obs_date")).alias("obs_day"))
        .agg(count("*").alias("reading_rows"), F.max("seq").alias("seq"))
        .withColumn(
            "last_day", max_by("obs_day", "seq").over(Window.partitionBy("station_id"))
        )
    )
    newer_count = when(col("obs_day") > col("last_day"), col("reading_rows"))
    return (
        station_days.groupBy("station_id")
        .agg(
            F.max("seq").alias("seq"),
            F.max("last_day").alias("last_day"),
            F.max("obs_day").alias("newest_day"),
            F.max(datediff("obs_day", "last_day")).alias("days_behind"),
            F.sum(newer_count).alias("newer_readings"),
        )
        .where(col("days_behind") > 0)
    )


def report_stability(contributions: DataFrame) -> DataFrame:
    """Measure the sensitivity of each reported mean to leaving out one station.

    ``standard_error`` is the jackknife estimate over stations. Both it and the range of the
    leave-one-out means are null when only one station contributes.
    """
    total_cols = {"total_temp": col("weighted_total"), "total_count": col("weight")}
    totals = contributions.groupBy(*STATE_MONTH_KEY).agg(
        count("*").alias("stations"),
        *(F.sum(value).alias(name) for name, value in total_cols.items()),
        *(
            _sum_finite_and_count_non_finite(value).alias(f"{name}_by_kind")
            for name, value in total_cols.items()
        ),
    )
    leave_one_out_totals = contributions.join(
        weighted_mean(totals), STATE_MONTH_KEY
    ).withColumns(
        {
            name: _sum_excluding(col(f"{name}_by_kind"), value)
            for name, value in total_cols.items()
        }
    )
    leave_one_out_mean = when(col("stations") > 1, col("others_mean"))
    return (
        weighted_mean(leave_one_out_totals, "others_mean")
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            count("*").alias("stations"),
            first("avg_temp").alias("avg_temp"),
            sqrt((count("*") - 1) * var_pop(leave_one_out_mean)).alias(
                "standard_error"
            ),
            F.min(leave_one_out_mean).alias("lowest_without_one"),
            F.max(leave_one_out_mean).alias("highest_without_one"),
        )
    )


def _sum_finite_and_count_non_finite(value: Column) -> Column:
    """Sum finite values and count non-finite ones, which cannot be subtracted from a sum."""
    counts = (count_if(value == float(kind)).alias(kind) for kind in _NON_FINITE)
    return struct(F.sum(_finite_or_zero(value)).alias("finite"), *counts)


def _sum_excluding(summary: Column, value: Column) -> Column:
    total = summary["finite"] - _finite_or_zero(value)
    for kind in _NON_FINITE:
        in_other_rows = summary[kind] > (value == float(kind)).cast("int")
        total += when(in_other_rows, float(kind)).otherwise(0.0)
    return total


def _finite_or_zero(value: Column) -> Column:
    return when(is_finite(value), value).otherwise(0.0)
