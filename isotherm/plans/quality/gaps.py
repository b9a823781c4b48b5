"""Gap detection and interpolation for each site's daily time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from isotherm.operators.cleaning import daily_temps
from isotherm.operators.series import with_gap_days
from isotherm.schema import SITE_KEY


def completeness(readings: DataFrame) -> DataFrame:
    """Return each site's date range, fraction of days reported and gap statistics."""
    gap_days = col("gap_days")
    day = col("obs_day")
    longest_gap = F.min(
        when(gap_days > 0, struct(-gap_days, date_add(day, 1).alias("start")))
    )
    span_days = datediff(F.max(day), F.min(day)) + 1
    return (
        with_gap_days(daily_temps(readings), SITE_KEY)
        .groupBy(*SITE_KEY)
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            count("*").alias("days_reported"),
            (count("*") / span_days).alias("completeness"),
            count_if(gap_days > 0).alias("gaps"),
            coalesce(F.max(gap_days), lit(0)).alias("longest_gap"),
            longest_gap["start"].alias("longest_gap_start"),
        )
    )


def interpolate_gaps(readings: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Return linearly interpolated rows for the missing days in gaps of up to ``max_gap_days``."""
    next_temp = lead("temp").over(Window.partitionBy(*SITE_KEY).orderBy("obs_day"))
    gap_days = col("gap_days")
    step = col("step")
    temp = col("temp")
    return (
        with_gap_days(daily_temps(readings), SITE_KEY)
        .withColumn("rise", next_temp - temp)
        .where(gap_days.between(1, max_gap_days))
        .withColumn("step", explode(sequence(lit(1), gap_days)))
        .select(
            *SITE_KEY,
            date_add("obs_day", step).alias("obs_day"),
            (temp + col("rise") * step / (gap_days + 1)).alias("temp"),
            gap_days,
        )
    )
