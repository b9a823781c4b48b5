"""Joins between readings and the station list.

The list grows with the archive, so nothing here forces a broadcast: Spark broadcasts a side
only when its size is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles and
splits skewed partitions. Callers pre-aggregate readings per station where possible.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from isotherm.operators.filters import filter_eligible_stations
from isotherm.schema import DEFAULT_COUNTRY


def join_stations(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner join stations to readings on ``station_id``; ``wban`` is not part of the join key.

    Duplicate station rows each produce their own output row. If both sides have a column with
    the same name, the one from ``readings`` is kept.
    """
    overlapping_columns = set(stations.columns) & set(readings.columns) - {"station_id"}
    return stations.drop(*overlapping_columns).join(readings, "station_id")


def count_listings(stations: DataFrame, *region_columns: str) -> DataFrame:
    """Count station rows per ``station_id`` and region as ``listings``.

    Multiplying by this count is equivalent to joining a reading to each duplicate station row.
    """
    return stations.groupBy("station_id", *region_columns).agg(
        count("*").alias("listings")
    )


def with_states(
    df: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Join each row to every distinct ``state`` listed for its station in ``country``."""
    states = (
        filter_eligible_stations(stations, country)
        .select("station_id", "state")
        .distinct()
    )
    return df.join(states, "station_id")
