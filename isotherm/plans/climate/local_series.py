"""Climate statistics for individual stations and sites.

All windows run over rows already reduced to one per day, so window size is bounded by the number
of days, even for a skewed station id shared by thousands of sites.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    row_number,
    unix_date,
    when,
)

from isotherm.functions.numbers import weighted_avg
from isotherm.operators.aggregates import aggregate_totals
from isotherm.operators.cleaning import (
    daily_temps,
    filter_valid_readings,
    with_year_month,
)
from isotherm.operators.series import find_consecutive_day_runs
from isotherm.schema import SITE_KEY

FREEZING_TEMP = 32.0


def compute_monthly_normals(readings: DataFrame, min_days: int = 20) -> DataFrame:
    """Average each station's monthly means across years, skipping months under ``min_days``."""
    # A day-of-month bitmask counts distinct days without an extra shuffle.
    days_covered = expr("bit_count(bit_or(shiftleft(1L, dayofmonth(obs_day))))")
    mean = weighted_avg(col("temp"), col("obs_count"))
    return (
        with_year_month(filter_valid_readings(readings))
        .groupBy("station_id", "year", "month")
        .agg(mean.alias("mean_temp"), days_covered.alias("days"))
        .where(col("days") >= min_days)
        .groupBy("station_id", "month")
        .agg(
            count("*").cast("int").alias("years"),
            avg("mean_temp").alias("normal_temp"),
            F.min("mean_temp").alias("lowest_mean"),
            F.max("mean_temp").alias("highest_mean"),
        )
    )


def compute_rolling_means(readings: DataFrame) -> DataFrame:
    """Compute each station's rolling weighted means over the last 7 and 30 calendar days."""

    def trailing_window(days: int) -> WindowSpec:
        return (
            Window.partitionBy("station_id")
            .orderBy("day_number")
            .rangeBetween(1 - days, 0)
        )

    def rolling_mean(days: int) -> Column:
        return F.sum("total_temp").over(trailing_window(days)) / F.sum(
            "total_count"
        ).over(trailing_window(days))

    return (
        aggregate_totals(filter_valid_readings(readings), ["station_id", "obs_day"])
        .withColumn("day_number", unix_date("obs_day"))
        .select(
            "station_id",
            "obs_day",
            rolling_mean(7).alias("mean_7"),
            rolling_mean(30).alias("mean_30"),
            count("*").over(trailing_window(30)).cast("int").alias("days_30"),
        )
    )


def heat_spells(
    readings: DataFrame,
    percentile: int = 90,
    min_days: int = 3,
    min_record_days: int = 365,
) -> DataFrame:
    """Find runs of ``min_days`` or more above a percentile of the site's own daily temperatures."""
    rank_window = Window.partitionBy(*SITE_KEY).orderBy("temp")
    site_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hot_days = (
        daily_temps(readings)
        .withColumn("rank", row_number().over(rank_window))
        .withColumn("record_days", count("*").over(site_window))
        .where(col("record_days") >= min_record_days)
        .where(col("rank") * 100 >= col("record_days") * percentile)
        .withColumn("threshold", F.min("temp").over(site_window))
        .where(col("temp") > col("threshold"))
    )
    spells = find_consecutive_day_runs(
        hot_days,
        SITE_KEY,
        min_days,
        peak_temp=F.max("temp"),
        threshold=F.max("threshold"),
    )
    return spells.withColumnRenamed("days", "spell_days")


def compute_frost_free_seasons(readings: DataFrame, min_days: int = 300) -> DataFrame:
    """Find the last freeze before July and the first from July onward, per site and year.

    Site-years with fewer than ``min_days`` reported days are excluded.
    """
    is_freezing = col("temp") <= FREEZING_TEMP
    is_before_july = col("month") < 7
    return (
        with_year_month(daily_temps(readings))
        .groupBy(*SITE_KEY, "year")
        .agg(
            count("*").cast("int").alias("days_reported"),
            F.max(when(is_freezing & is_before_july, col("obs_day"))).alias(
                "last_freeze"
            ),
            F.min(when(is_freezing & ~is_before_july, col("obs_day"))).alias(
                "first_freeze"
            ),
        )
        .where(col("days_reported") >= min_days)
        .withColumn("free_days", datediff("first_freeze", "last_freeze") - 1)
    )
