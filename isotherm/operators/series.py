"""Gaps, runs and change points in daily time series with at most one row per ``obs_day``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lead, unix_date

from isotherm.functions.numbers import round_for_comparison


def with_gap_days(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap_days``, the number of missing days that follow each day; null on the last."""
    next_day = lead("obs_day").over(Window.partitionBy(*keys).orderBy("obs_day"))
    return series.withColumn("gap_days", datediff(next_day, "obs_day") - 1)


def find_consecutive_day_runs(
    series: DataFrame, keys: Sequence[str], min_days: int, **aggregates: Column
) -> DataFrame:
    """Return ``start_day, end_day, days`` and ``aggregates`` for each run of consecutive days."""
    # Gaps and islands: date minus row number is constant within a run, so it serves as the run ID.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("obs_day"))
    return (
        series.withColumn("run", unix_date("obs_day") - row_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("obs_day").alias("start_day"),
            F.max("obs_day").alias("end_day"),
            count("*").cast("int").alias("days"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .where(col("days") >= min_days)
        .drop("run")
    )


def score_splits(
    series: DataFrame, keys: Sequence[str], value_column: str, min_segment_size: int
) -> DataFrame:
    """Score every split of a series into two segments of at least ``min_segment_size`` rows.

    A split is identified by the first row of the later segment. ``shift`` is the later mean of
    ``value_column`` minus the earlier, ``score`` is the sum of squares explained by that shift,
    and ``length`` is the number of rows in the series.
    """
    window = Window.partitionBy(*keys).orderBy("obs_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = series.withColumns(
        {
            "rows_before": count("*").over(preceding_window),
            "sum_before": F.sum(value_column).over(preceding_window),
            "length": count("*").over(full_window),
            "sum_all": F.sum(value_column).over(full_window),
        }
    )
    rows_before = col("rows_before")
    rows_after = col("length") - col("rows_before")
    shift = (col("sum_all") - col("sum_before")) / rows_after - col(
        "sum_before"
    ) / rows_before
    return (
        sums.where((rows_before >= min_segment_size) & (rows_after >= min_segment_size))
        .withColumns(
            {
                "shift": shift,
                "score": shift * shift * rows_before * rows_after / col("length"),
            }
        )
        .drop("rows_before", "sum_before", "sum_all")
    )


def select_best_split(splits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the highest-scoring split of each series, breaking ties by earliest date."""
    window = Window.partitionBy(*keys).orderBy(
        round_for_comparison(col("score")).desc(), "obs_day"
    )
    return (
        splits.withColumn("rank", F.row_number().over(window))
        .where("rank = 1")
        .drop("rank")
    )
