"""Temperature variation within and between states."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    dayofmonth,
    explode,
    first,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from isotherm.functions.numbers import round_for_comparison, weighted_avg
from isotherm.operators.joins import with_states
from isotherm.operators.ordering import top_n_per_group
from isotherm.operators.quantiles import histogram, weighted_quantiles
from isotherm.operators.states import (
    compute_state_daily_means,
    state_readings,
    compute_station_means,
)
from isotherm.schema import DEFAULT_COUNTRY, STATE_MONTH_KEY
from isotherm.sources.workspace import materialize

_QUARTILES = {"q1": 0.25, "median_temp": 0.5, "q3": 0.75}

# A series with a standard deviation below this is treated as constant, so its correlation is null.
_MIN_DEVIATION = 1e-6


def compute_monthly_distribution(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compute weighted mean, standard deviation, exact quartiles, min and max per state-month."""
    counts = histogram(
        state_readings(readings, stations, country), STATE_MONTH_KEY, col("obs_count")
    )
    counts = materialize(counts, "histogram")
    quartiles = weighted_quantiles(counts, STATE_MONTH_KEY, _QUARTILES)
    # Subtract the median before squaring to avoid catastrophic cancellation for small variances.
    deviation = col("temp") - col("median_temp")
    weight = col("weight")
    variance = (
        weighted_avg(deviation * deviation, weight)
        - weighted_avg(deviation, weight) ** 2
    )
    return (
        counts.join(quartiles, STATE_MONTH_KEY)
        .groupBy(*STATE_MONTH_KEY)
        .agg(
            weighted_avg(col("temp"), weight).alias("mean_temp"),
            sqrt(variance).alias("sd_temp"),
            F.min("temp").alias("min_temp"),
            *(first(name).alias(name) for name in _QUARTILES),
            F.max("temp").alias("max_temp"),
        )
    )


def find_top_stations(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    top_n: int = 3,
) -> DataFrame:
    """Find the ``top_n`` warmest and ``top_n`` coldest stations per state and month."""
    means = with_states(compute_station_means(readings, ["month"]), stations, country)
    candidates = means.withColumn("side", explode(lit(["warmest", "coldest"])))
    mean = round_for_comparison(col("mean_temp"))
    sort_key = when(col("side") == "warmest", -mean).otherwise(mean)
    top = top_n_per_group(
        candidates, [*STATE_MONTH_KEY, "side"], [sort_key, "station_id"], top_n
    )
    return top.select(*STATE_MONTH_KEY, "side", "position", "station_id", "mean_temp")


def find_daily_record_temps(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find each state's highest and lowest reading for every calendar day.

    Ties are broken by earliest year, then by input order.
    """

    def record_aggs(prefix: str, sort_key: Column) -> list[Column]:
        record = F.min(
            struct(sort_key.alias("rank"), "year", "seq", "station_id", "temp")
        )
        return [
            record["temp"].alias(f"{prefix}_temp"),
            record["station_id"].alias(f"{prefix}_station"),
            record["year"].alias(f"{prefix}_year"),
        ]

    return (
        state_readings(readings, stations, country)
        .groupBy(*STATE_MONTH_KEY, dayofmonth("obs_day").alias("day_of_month"))
        .agg(*record_aggs("high", -col("temp")), *record_aggs("low", col("temp")))
    )


def compute_anomaly_correlations(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    min_days: int = 30,
) -> DataFrame:
    """Correlate daily anomalies for each pair of states with at least ``min_days`` in common.

    The self-join runs after aggregating to one value per state and day, so its size does not
    grow with the number of stations or readings.
    """
    baseline = avg("mean_temp").over(Window.partitionBy(*STATE_MONTH_KEY))
    anomalies = compute_state_daily_means(readings, stations, country).select(
        "obs_day", "state", (col("mean_temp") - baseline).alias("anomaly")
    )
    anomalies = materialize(anomalies, "anomalies")
    stddev_a = stddev_pop("a")
    stddev_b = stddev_pop("b")
    correlation = when(
        least(stddev_a, stddev_b) >= _MIN_DEVIATION,
        covar_pop("a", "b") / (stddev_a * stddev_b),
    )
    return (
        anomalies.toDF("obs_day", "state_a", "a")
        .join(anomalies.toDF("obs_day", "state_b", "b"), "obs_day")
        .where(col("state_a") < col("state_b"))
        .groupBy("state_a", "state_b")
        .agg(count("*").alias("shared_days"), correlation.alias("correlation"))
        .where(col("shared_days") >= min_days)
    )
