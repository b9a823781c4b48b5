"""Audit the join on ``station_id`` for unmatched and duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    ltrim,
    sort_array,
    struct,
    when,
)

from isotherm.functions.text import is_non_empty
from isotherm.operators.filters import filter_eligible_stations
from isotherm.schema import DEFAULT_COUNTRY
from isotherm.sources.workspace import materialize


def compute_match_coverage(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Count readings and listings per station id, with the join outcome in ``status``."""
    is_eligible = (col("country") == country) & is_non_empty(col("state"))
    listing_counts = stations.groupBy("station_id").agg(
        count("*").alias("listings"), count_if(is_eligible).alias("eligible_listings")
    )
    status = (
        when(col("listings") == 0, "unlisted")
        .when(col("reading_rows") == 0, "silent")
        .when(col("eligible_listings") == 0, "ineligible")
        .otherwise("matched")
    )
    counts = (
        _count_readings_by_station(readings)
        .join(listing_counts, "station_id", "full")
        .fillna(0)
    )
    return counts.withColumn("status", status)


def find_duplicate_ids(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find station ids with multiple eligible rows, with the join fan-out in ``extra_pairs``."""
    duplicates = (
        filter_eligible_stations(stations, country)
        .groupBy("station_id")
        .agg(
            count("*").alias("listings"),
            count_distinct("wban").alias("wbans"),
            array_join(sort_array(collect_set("state")), ",").alias("states"),
        )
        .where(col("listings") > 1)
    )
    extra_pairs = (col("listings") - 1) * coalesce("reading_rows", lit(0))
    return (
        duplicates.join(_count_readings_by_station(readings), "station_id", "left")
        .withColumn("extra_pairs", extra_pairs)
        .drop("reading_rows")
    )


def find_mistyped_ids(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Match unlisted station ids to listed ones that differ only in their leading zeros.

    When there are multiple ``candidates``, prefer one with no readings of its own.
    """
    ids = compute_match_coverage(readings, stations).withColumn(
        "number", ltrim("station_id", lit("0"))
    )
    ids = materialize(ids, "station-ids")
    best_match = F.min(
        struct((col("reading_rows") > 0).alias("has_readings"), "station_id")
    )
    listed = (
        ids.where(col("listings") > 0)
        .groupBy("number")
        .agg(
            count("*").alias("candidates"),
            best_match["station_id"].alias("proposed_id"),
            best_match["has_readings"].alias("proposed_has_readings"),
        )
    )
    unlisted = ids.where(col("listings") == 0).select(
        "number", "station_id", "reading_rows"
    )
    return unlisted.join(listed, "number").drop("number")


def _count_readings_by_station(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id").agg(count("*").alias("reading_rows"))
