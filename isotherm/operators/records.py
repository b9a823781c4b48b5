"""Each site's daily time series as one row of arrays, with at most one element per day.

Accessing many neighbouring days is much cheaper by array index than with one window function
per offset, and a whole series can be joined to another site as a single row.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    date_from_unix_date,
    expr,
    get,
    posexplode,
    sort_array,
    struct,
    unix_date,
)

from isotherm.functions.numbers import array_median, non_null_array
from isotherm.operators.cleaning import daily_temps
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.schema import SITE_KEY


def build_site_series(readings: DataFrame) -> DataFrame:
    """Return each site's daily ``temps`` with their ``days``, as ascending epoch days."""
    entry = struct(unix_date("obs_day").alias("day"), "temp")
    return (
        daily_temps(readings)
        .groupBy(*SITE_KEY)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(*SITE_KEY, "entries.day AS days", "entries.temp AS temps")
    )


def record_days(site_series: DataFrame) -> DataFrame:
    """Explode each series into ``obs_day`` and ``temp`` rows, for use with ``nearby_temp``."""
    exploded_df = site_series.select("*", posexplode("temps").alias("index", "temp"))
    return exploded_df.withColumn("obs_day", date_from_unix_date(get("days", "index")))


def with_site_series(df: DataFrame, site_series: DataFrame) -> DataFrame:
    """Join rows to their site's series, adding the ``index`` of ``obs_day`` for ``nearby_temp``."""
    # For every day in the series' date range, forward-fill the index of the last reported day.
    indexes = expr(
        "flatten(transform(days, (day, index) ->"
        " array_repeat(index, coalesce(get(days, index + 1) - day, 1))))"
    )
    # Series are many times larger in memory than on disk, so Spark must not broadcast them.
    indexed_series = (
        prepare_skew_join(site_series).withColumn("indexes", indexes).hint("merge")
    )
    index = get("indexes", unix_date("obs_day") - get("days", 0))
    return df.join(indexed_series, SITE_KEY).withColumn("index", index).drop("indexes")


def nearby_temp(offset: int, max_days: int) -> Column:
    """Return the temperature ``offset`` observations ahead, or null if over ``max_days`` away."""
    days_apart = f"abs(get(days, index + {offset}) - get(days, index))"
    return expr(f"if({days_apart} <= {max_days}, get(temps, index + {offset}), NULL)")


def nearby_median(offsets: Iterable[int], max_days: int) -> Column:
    """Return the median of the ``nearby_temp`` values at ``offsets``, or null if there are none."""
    return array_median(
        non_null_array([nearby_temp(offset, max_days) for offset in offsets])
    )


def season_median() -> Column:
    """Return a day's seasonal baseline temperature, robust to faults lasting a week or two."""
    return nearby_median((-20, -15, -10, -5, 5, 10, 15, 20), max_days=45)
