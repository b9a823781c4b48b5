"""Count-weighted mean temperatures per state, by month, season and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from isotherm.functions.numbers import round_for_comparison, weighted_avg
from isotherm.operators.aggregates import merge_total_aggs, weighted_mean
from isotherm.operators.states import (
    compute_state_daily_means,
    compute_state_means,
    compute_station_means,
)
from isotherm.schema import DEFAULT_COUNTRY

# The months of the meteorological seasons. December belongs to the next year's winter.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def find_extreme_months(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find each state's warmest and coldest month, and rank states by ascending ``spread``."""

    def first_month_by(sort_key: Column) -> Column:
        return min_by(struct("month", "mean_temp"), struct(sort_key, "month"))

    mean = round_for_comparison(col("mean_temp"))
    warmest = first_month_by(-mean)
    coldest = first_month_by(mean)
    state_extremes = (
        compute_state_means(readings, stations, ["month"], country)
        .groupBy("state")
        .agg(
            count("*").cast("int").alias("months"),
            warmest["month"].alias("warmest_month"),
            warmest["mean_temp"].alias("warmest_temp"),
            coldest["month"].alias("coldest_month"),
            coldest["mean_temp"].alias("coldest_temp"),
        )
        .withColumn("spread", col("warmest_temp") - col("coldest_temp"))
    )
    rank_window = Window.orderBy(round_for_comparison(col("spread")), "state")
    return state_extremes.withColumn("position", row_number().over(rank_window))


def compute_monthly_anomalies(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Compare each state's monthly mean with its long-term normal and the previous year."""
    all_years_window = Window.partitionBy("state", "month")
    previous_year_window = all_years_window.orderBy("year").rangeBetween(-1, -1)
    normal = F.sum("total_temp").over(all_years_window) / F.sum("total_count").over(
        all_years_window
    )
    mean = col("mean_temp")
    return compute_state_means(readings, stations, ["year", "month"], country).select(
        "state",
        "year",
        "month",
        "reading_rows",
        "mean_temp",
        normal.alias("normal_temp"),
        (mean - normal).alias("anomaly"),
        (mean - F.max(mean).over(previous_year_window)).alias("year_change"),
    )


def compute_regional_rollup(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Roll up means from country, state and month (``depth`` 3) to the grand total (0).

    A missing country or state becomes an empty string, so null always means "all".
    """
    regions = stations.select("station_id", "country", "state").fillna("").distinct()
    levels = ["country", "state", "month"]
    depth = len(levels) - bit_count(grouping_id())
    totals = (
        compute_station_means(readings, ["month"])
        .join(regions, "station_id")
        .rollup(*levels)
        .agg(depth.alias("depth"), *merge_total_aggs())
    )
    return weighted_mean(totals, "mean_temp").select(
        "depth", *levels, col("reading_rows").alias("pairs"), "total_count", "mean_temp"
    )


def pivot_seasonal_means(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Pivot means to one row per state and ``season_year``, with one column per season."""
    mean = col("mean_temp")
    weight = col("total_count")
    month = col("month")
    season_year = col("year") + (month == 12).cast("int")
    season_aggs = [
        weighted_avg(mean, when(month.isin(*months), weight)).alias(season)
        for season, months in SEASONS.items()
    ]
    return (
        compute_state_means(readings, stations, ["year", "month"], country)
        .groupBy("state", season_year.alias("season_year"))
        .agg(*season_aggs, weighted_avg(mean, weight).alias("whole_year"))
    )


def compute_degree_days(
    readings: DataFrame,
    stations: DataFrame,
    country: str = DEFAULT_COUNTRY,
    base_temp: float = 65.0,
) -> DataFrame:
    """Sum degree days below (heating) and above (cooling) ``base_temp`` per state and month."""
    temp_diff = col("mean_temp") - base_temp
    ytd_window = Window.partitionBy("state", "year").orderBy("month")
    return (
        compute_state_daily_means(readings, stations, country)
        .groupBy("state", "year", "month")
        .agg(
            count("*").cast("int").alias("days_covered"),
            F.sum(greatest(-temp_diff, lit(0.0))).alias("heating"),
            F.sum(greatest(temp_diff, lit(0.0))).alias("cooling"),
        )
        .withColumn("heating_ytd", F.sum("heating").over(ytd_window))
        .withColumn("cooling_ytd", F.sum("cooling").over(ytd_window))
    )
