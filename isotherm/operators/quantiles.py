"""Exact quantiles of groups of any size, computed from histograms.

A *histogram* has one row per group and distinct ``temp``, with that value's ``weight``.
Instruments report in tenths of a degree, so even a group of billions of readings usually yields
a few thousand rows. Higher-precision values are binned first to narrow the search.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, struct, when

_BINS_PER_DEGREE = 16
MAX_ROUNDING_ERROR = 0.5 / _BINS_PER_DEGREE


def histogram(df: DataFrame, keys: Sequence[str], weight: Column) -> DataFrame:
    """Sum ``weight`` per group and distinct ``temp``."""
    return df.groupBy(*keys, "temp").agg(F.sum(weight).alias("weight"))


def weighted_quantiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    midpoint: bool = False,
) -> DataFrame:
    """Return, per group and named probability, the smallest value whose weighted CDF reaches it.

    If a quantile falls exactly between two values, ``midpoint`` returns their mean instead, as
    for the median of an even count. Groups are never fully sorted: totals per narrow temperature
    bin identify the bins that contain a quantile, and only those are searched.
    """
    bin_keys = [*keys, "band"]
    binned_df = histogram_df.withColumn("band", floor(col("temp") * _BINS_PER_DEGREE))
    window = Window.partitionBy(*keys).orderBy("band")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = binned_df.groupBy(*bin_keys).agg(F.sum("weight").alias("weight"))
    bins = bins.select(
        *bin_keys,
        _preceding_weight(window).alias("band_from"),
        F.sum("weight").over(window).alias("band_to"),
        F.sum("weight").over(full_window).alias("group_weight"),
    )
    target_weights = {
        name: probability * col("group_weight")
        for name, probability in probabilities.items()
    }
    bin_filters = (
        target.between(col("band_from"), col("band_to"))
        for target in target_weights.values()
    )
    candidates = binned_df.join(
        bins.where(reduce(or_, bin_filters)), bin_keys
    ).withColumn(
        "below",
        col("band_from")
        + _preceding_weight(Window.partitionBy(*bin_keys).orderBy("temp")),
    )

    def quantile(target: Column) -> Column:
        lower = F.max(when(col("below") < target, col("temp")))
        upper = F.max(when(col("below") <= target, col("temp")))
        return (lower + upper) / 2 if midpoint else lower

    return candidates.groupBy(*keys).agg(
        *(quantile(t).alias(name) for name, t in target_weights.items())
    )


def _preceding_weight(order: WindowSpec) -> Column:
    preceding_window = order.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum("weight").over(preceding_window), lit(0))


def median_and_mad(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``weight``, ``median_temp`` and median absolute deviation (``mad``).

    ``widest`` is the maximum absolute deviation. ``middle`` and ``middle_gap`` hold the ``low`` and
    ``high`` values averaged to get each median. A group's histogram is sorted in one task, so
    apply ``quantize_temp`` or ``quantize_temp_selectively`` to its values first.
    """
    window = Window.partitionBy(*keys)
    half_weight = F.sum("weight").over(window) / 2

    def with_median_bounds(
        df: DataFrame, value_column: str, output_column: str
    ) -> DataFrame:
        df = df.withColumn("below", _preceding_weight(window.orderBy(value_column)))
        low = F.max(when(col("below") < col("half"), col(value_column))).over(window)
        high = F.max(when(col("below") <= col("half"), col(value_column))).over(window)
        return df.withColumn(
            output_column, struct(low.alias("low"), high.alias("high"))
        )

    deviations = (
        with_median_bounds(
            histogram_df.withColumn("half", half_weight), "temp", "middle"
        )
        .withColumn("median_temp", expr("(middle.low + middle.high) / 2"))
        .withColumn("gap", F.abs(col("temp") - col("median_temp")))
    )
    return (
        with_median_bounds(deviations, "gap", "middle_gap")
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("weight"),
            F.max("median_temp").alias("median_temp"),
            F.max("gap").alias("widest"),
            *(
                expr(
                    f"struct(max({name}.low) AS low, max({name}.high) AS high) AS {name}"
                )
                for name in ("middle", "middle_gap")
            ),
        )
        .withColumn("mad", expr("(middle_gap.low + middle_gap.high) / 2"))
    )


def quantize_temp(temp: Column) -> Column:
    """Round a temperature by at most ``MAX_ROUNDING_ERROR`` to one of a few thousand values.

    The error in a median has the same bound, and the error in a deviation from it twice that.
    """
    return floor(temp * _BINS_PER_DEGREE + 0.5) / _BINS_PER_DEGREE


def quantize_temp_selectively(temp: Column) -> Column:
    """Quantize only the temperatures whose rounding cannot affect the exact median or MAD.

    Requires the ``median_and_mad`` columns computed from the fully quantized values.
    """

    def is_near_median(value: Column, bounds_column: str) -> Column:
        margin = 8 * MAX_ROUNDING_ERROR
        return value.between(
            col(f"{bounds_column}.low") - margin, col(f"{bounds_column}.high") + margin
        )

    needs_exact_value = is_near_median(temp, "middle") | is_near_median(
        F.abs(temp - col("median_temp")), "middle_gap"
    )
    return when(needs_exact_value, temp).otherwise(quantize_temp(temp))
