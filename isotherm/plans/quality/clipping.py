"""Sigma-clipped means that exclude missing-value sentinels and spikes without fixed thresholds.

Clipping needs only each group's histogram, so the readings are scanned once regardless of the
number of iterations. The retained temperatures always form a range, so each iteration aggregates
the histogram within those bounds and writes one row per group.
"""

import itertools
import sys
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, max_by, sqrt

from isotherm.functions.numbers import weighted_avg
from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.operators.joins import with_states
from isotherm.schema import DEFAULT_COUNTRY, STATE_MONTH_KEY, TEMP_TOLERANCE
from isotherm.sources.workspace import materialize

# Dividing by a power of two preserves precision and prevents overflow when summing large doubles.
_HEADROOM = 2.0**256


def compute_sigma_clipped_means(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    sigmas: float = 3.0,
) -> DataFrame:
    """Return the mean per state and month after iteratively removing outliers.

    Readings more than ``sigmas`` standard deviations from the mean are dropped until none remain.
    """
    if sigmas < 1:
        raise ValueError(
            "sigmas must be at least 1, or a pass could remove every reading"
        )
    finite = with_year_month(
        filter_valid_readings(readings, max_abs_temp=sys.float_info.max)
    )
    histogram = (
        with_states(finite, stations, country)
        .groupBy(*STATE_MONTH_KEY, "temp")
        .agg(count("*").alias("rows"), F.sum("obs_count").alias("weight"))
    )
    histogram = materialize(histogram, "histogram")

    remaining, history = histogram, []
    for iteration in itertools.count():
        bounds = materialize(_compute_clip_bounds(remaining, sigmas), "clipping-ranges")
        history.append(bounds.withColumn("rounds", lit(iteration)))
        unconverged = bounds.where(~col("settled")).select(
            *STATE_MONTH_KEY, "low", "high"
        )
        if unconverged.isEmpty():
            break
        in_bounds = col("temp").between(col("low"), col("high"))
        remaining = (
            histogram.join(unconverged, STATE_MONTH_KEY)
            .where(in_bounds)
            .select(histogram.columns)
        )

    return (
        reduce(DataFrame.unionByName, history)
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            F.min("kept").alias("kept"),
            (F.max("kept") - F.min("kept")).alias("removed"),
            F.max("rounds").alias("rounds"),
            max_by("mean_temp", "rounds").alias("mean_temp"),
        )
    )


def _compute_clip_bounds(histogram: DataFrame, sigmas: float) -> DataFrame:
    """Return each group's mean, its clipping bounds, and whether all values are within them."""
    temp = col("temp")
    weight = col("weight")
    mean = col("mean_temp")
    min_temp, max_temp = F.min(temp), F.max(temp)
    average = weighted_avg(temp / _HEADROOM, weight) * _HEADROOM
    means = histogram.groupBy(*STATE_MONTH_KEY).agg(
        least(greatest(average, min_temp), max_temp).alias("mean_temp"),
        greatest(-min_temp, max_temp, lit(1.0)).alias("scale"),
    )
    # Scale deviations by the largest magnitude before squaring to avoid overflow.
    deviation = temp / col("scale") - mean / col("scale")
    margin = (
        sigmas * sqrt(weighted_avg(deviation * deviation, weight)) * F.max("scale")
        + TEMP_TOLERANCE
    )
    low = greatest(F.max(mean) - margin, min_temp)
    high = least(F.max(mean) + margin, max_temp)
    return (
        histogram.join(means, STATE_MONTH_KEY)
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            F.sum("rows").alias("kept"),
            F.max(mean).alias("mean_temp"),
            low.alias("low"),
            high.alias("high"),
            ((low == min_temp) & (high == max_temp)).alias("settled"),
        )
    )
