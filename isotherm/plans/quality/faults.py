"""Sensor fault detection: outliers, stuck values, unit errors and level shifts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    datediff,
    lag,
    lead,
    lit,
    when,
)

from isotherm.functions.numbers import array_median, non_null_array
from isotherm.functions.text import encode_join_key, decode_join_key
from isotherm.operators.cleaning import (
    daily_temps,
    filter_valid_readings,
    with_year_month,
)
from isotherm.operators.joins import with_states
from isotherm.operators.partitioning import prepare_hash_join, prepare_skew_join, spread
from isotherm.operators.quantiles import (
    MAX_ROUNDING_ERROR,
    histogram,
    median_and_mad,
    quantize_temp,
    quantize_temp_selectively,
)
from isotherm.operators.series import (
    select_best_split,
    find_consecutive_day_runs,
    score_splits,
)
from isotherm.schema import DEFAULT_COUNTRY, SITE_KEY, TEMP_TOLERANCE
from isotherm.sources.workspace import kept_in_place, materialize

# Upper bound on a plausible daily mean in Celsius.
_MAX_CELSIUS = 50.0

# Across a longer reporting gap, a temperature jump may be seasonal.
_MAX_JUMP_DAYS = 14


def find_outliers(
    readings: DataFrame, max_mads: float = 6.0, min_readings: int = 10
) -> DataFrame:
    """Flag readings over ``max_mads`` median absolute deviations from their station-month median.

    The first scan uses quantized values to find the few groups that may contain an outlier.
    The second fetches the readings of those groups to compute exact statistics.
    """
    keys = ["station_id", "month"]
    temp = col("temp")

    def compute_stats(df: DataFrame, values: Column, row_count: int) -> DataFrame:
        # Values rarely repeat per station-month, so map-side aggregation would buffer a whole split.
        df = spread(df.withColumn("temp", values), *keys, "temp", rows=row_count)
        return median_and_mad(
            spread(histogram(df, keys, lit(1)), *keys, rows=row_count), keys
        )

    valid_readings = with_year_month(filter_valid_readings(readings)).select(
        "seq", *keys, "temp"
    )
    candidate_groups = compute_stats(
        valid_readings, quantize_temp(temp), readings.count()
    ).where(
        (col("weight") >= min_readings)
        & (
            col("widest") + 2 * MAX_ROUNDING_ERROR
            > max_mads * (col("mad") - 2 * MAX_ROUNDING_ERROR)
        )
    )
    candidates = valid_readings.join(prepare_skew_join(candidate_groups), keys)
    candidates = materialize(
        candidates.select(
            *valid_readings.columns, quantize_temp_selectively(temp).alias("sharp")
        ),
        "suspects",
    )
    exact_stats = compute_stats(candidates, col("sharp"), candidates.count()).where(
        col("mad") > 0
    )
    threshold = max_mads * col("mad") + TEMP_TOLERANCE
    return (
        candidates.join(prepare_skew_join(exact_stats), keys)
        .where(F.abs(temp - col("median_temp")) > threshold)
        .select("seq", *keys, "temp", "median_temp", "mad")
    )


def find_stuck_runs(readings: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with the same temperature at a site."""
    runs = find_consecutive_day_runs(
        daily_temps(readings), [*SITE_KEY, "temp"], min_days
    )
    return runs.select(
        *SITE_KEY, "start_day", "end_day", col("days").alias("run_days"), "temp"
    )


def find_celsius_runs(
    readings: DataFrame, min_days: int = 3, min_gain: float = 15.0
) -> DataFrame:
    """Find runs of at least ``min_days`` reported days that appear to be in Celsius.

    A unit change is a jump that shrinks by over ``min_gain`` degrees when one side is converted to
    Fahrenheit. This must hold for the two adjacent days and, to rule out spikes, for the medians of
    the three reported days on each side. A run extends from a downward jump to the next upward one,
    with no length limit. It may instead start or end at a long gap or a boundary of the series;
    with only one jump as evidence, the run's mean must then pass the same test against the other
    side. At very low temperatures the two scales are too close to distinguish.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("obs_day")
    temp_at = {offset: col(f"temp{offset:+}") for offset in range(-3, 3)}
    median_before, median_after = (
        array_median(non_null_array([temp_at[offset] for offset in offsets]))
        for offsets in (range(-3, 0), range(3))
    )

    def is_unit_change(celsius: Column, fahrenheit: Column) -> Column:
        gain = F.abs(celsius - fahrenheit) - F.abs(_to_fahrenheit(celsius) - fahrenheit)
        return gain > min_gain + TEMP_TOLERANCE

    jump = (
        when(col("apart").isNull() | (col("apart") > _MAX_JUMP_DAYS), "silence")
        .when(
            is_unit_change(temp_at[0], temp_at[-1])
            & is_unit_change(median_after, median_before),
            "down",
        )
        .when(
            is_unit_change(temp_at[-1], temp_at[0])
            & is_unit_change(median_before, median_after),
            "up",
        )
    )
    baseline = when(col("jump") == "down", median_before).when(
        col("next") == "up", col("later")
    )
    runs = (
        daily_temps(readings)
        .withColumns(
            {
                f"temp{offset:+}": lead("temp", offset).over(site_window)
                for offset in temp_at
            }
        )
        .withColumn("apart", datediff("obs_day", lag("obs_day").over(site_window)))
        .withColumn("jump", jump)
        .withColumns(
            {
                "run": count("jump").over(site_window),
                "next": lead("jump", 1, "silence").over(site_window),
                "later": lead(when(col("jump") == "up", median_after)).over(
                    site_window
                ),
            }
        )
        .groupBy(*SITE_KEY, "run")
        .agg(
            F.min("obs_day").alias("start_day"),
            F.max("obs_day").alias("end_day"),
            count("*").cast("int").alias("run_days"),
            avg("temp").alias("reported_mean"),
            F.max("temp").alias("highest"),
            F.max(baseline).alias("outside"),
            concat_ws(" to ", F.max("jump"), F.max("next")).alias("ends"),
        )
    )
    is_half_open = col("ends").isin("down to silence", "silence to up")
    mean_is_celsius = is_unit_change(col("reported_mean"), col("outside"))
    return (
        runs.where((col("ends") == "down to up") | is_half_open & mean_is_celsius)
        .where((col("run_days") >= min_days) & (col("highest") <= _MAX_CELSIUS))
        .drop("run", "highest", "outside", "ends")
        .withColumn("converted_mean", _to_fahrenheit(col("reported_mean")))
    )


def _to_fahrenheit(celsius: Column) -> Column:
    return celsius * 1.8 + 32


def level_shifts(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    min_days: int = 365,
    min_side: int = 60,
) -> DataFrame:
    """Find each long-running site's strongest change point relative to its state's other sites.

    Daily rows stay partitioned by site. Only the site-to-state mapping and the daily state sums
    are sent to those partitions, and the number of sums does not grow with sites or readings.
    """
    keys = ["state", *SITE_KEY]
    state_day_key = ["state", "obs_day"]
    encoded = readings.withColumn("wban", encode_join_key(col("wban")))
    with kept_in_place(daily_temps(encoded)) as temps:
        sites = temps.groupBy(*SITE_KEY).agg(count("*").alias("days"))
        sites = prepare_skew_join(with_states(sites, stations, country))
        daily = temps.join(sites.hint("shuffle_hash"), SITE_KEY)
        state_day_totals = prepare_skew_join(
            daily.groupBy(*state_day_key)
            .agg(F.sum("temp").alias("state_sum"), count("*").alias("sites"))
            .where(col("sites") > 1)
        )
        other_sites_mean = (col("state_sum") - col("temp")) / (col("sites") - 1)
        departures = (
            daily.where(col("days") >= min_days)
            .join(prepare_hash_join(state_day_totals), state_day_key)
            .select(
                *keys, "obs_day", (col("temp") - other_sites_mean).alias("departure")
            )
        )
        splits = score_splits(departures, keys, "departure", min_side)
        best_splits = select_best_split(splits.where(col("length") >= min_days), keys)
        shifts = best_splits.select(
            *keys, col("obs_day").alias("shift_day"), "shift", "score"
        )
        return materialize(
            shifts.withColumn("wban", decode_join_key(col("wban"))), "level-shifts"
        )
