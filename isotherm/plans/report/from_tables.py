"""Build the state-month report from the readings and stations tables.

Business rules, in the order applied:

1. Readings are deduplicated to the last one per station in input order, regardless of date.
2. That reading joins to every matching station row, so a station listed twice has double weight.
3. A non-numeric reading is dropped, with no fallback to an earlier one.
4. Months are aggregated across years, weighting each temperature by its observation count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from isotherm.concurrency import run_concurrently
from isotherm.functions.dates import (
    bad_month_error,
    is_calendar_month,
    month_name,
    month_of,
)
from isotherm.functions.numbers import weighted_total
from isotherm.functions.text import report_label
from isotherm.operators.aggregates import (
    aggregate_totals,
    keep_latest_per_key,
    merge_totals,
    weighted_mean,
)
from isotherm.operators.filters import (
    cast_measures,
    filter_eligible_stations,
    first_non_numeric_column,
    require_non_empty,
)
from isotherm.operators.joins import count_listings, join_stations
from isotherm.operators.ordering import order_report
from isotherm.operators.projection import with_columns_once
from isotherm.schema import DEFAULT_COUNTRY, MEASURES, require_columns
from isotherm.sources.files import new_output
from isotherm.sources.text import write_report
from isotherm.sources.workspace import materialize

REPORT_COLUMNS = ["position", "label", "avg_temp"]

_READING_COLUMNS = ["station_id", "seq", "obs_date", *MEASURES]
_STATION_COLUMNS = ["station_id", "country", "state"]


def with_month(readings: DataFrame) -> DataFrame:
    """Add ``month``, the two month characters of ``obs_date``, without validating it."""
    return readings.withColumn("month", month_of(col("obs_date")))


def last_readings(readings: DataFrame) -> DataFrame:
    """Return each station's last reading among those that have both measures."""
    non_empty = require_non_empty(readings.select(*_READING_COLUMNS), *MEASURES)
    return keep_latest_per_key(non_empty, ["station_id"])


def build_last_reading_lookup(readings: DataFrame) -> DataFrame:
    """Return each station's full last reading and the number of ``overwritten`` readings."""
    non_empty = require_non_empty(readings, *MEASURES)
    latest = with_month(
        keep_latest_per_key(non_empty, ["station_id"], counted="reading_rows")
    )
    latest = latest.withColumn("overwritten", col("reading_rows") - 1)
    return latest.select(
        "station_id", "seq", "wban", "obs_date", "month", *MEASURES, "overwritten"
    )


def compute_station_month_totals(readings: DataFrame) -> DataFrame:
    """Aggregate numeric readings by station and month, without validating the month."""
    return aggregate_totals(
        cast_measures(with_month(readings), *MEASURES), ["station_id", "month"]
    )


def compute_region_month_means(
    stations: DataFrame, totals: DataFrame, region_columns: Sequence[str] = ("state",)
) -> DataFrame:
    """Roll up station totals into ``pairs``, totals and ``avg_temp`` per region and month.

    ``pairs`` counts (station row, reading) pairs without materializing them. Both sides are
    pre-aggregated per station, so a key that is frequent in both causes no join explosion.
    """
    joined = join_stations(count_listings(stations, *region_columns), totals)
    merged = merge_totals(joined, [*region_columns, "month"], copies="listings")
    return weighted_mean(merged).withColumnRenamed("reading_rows", "pairs")


def filter_valid_months(df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rows whose ``month`` is not 01 to 12, or fail on the first such row if ``strict``."""
    month = col("month")
    if not strict:
        return df.where(is_calendar_month(month))
    validated_month = when(is_calendar_month(month), month).otherwise(
        bad_month_error(month)
    )
    return with_columns_once(df, month=validated_month)


def label_report(means: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``label`` and ``position`` to state-month rows and sort them."""
    label = report_label(col("state"), month_name(col("month")))
    return order_report(means.withColumn("label", label), within)


def compute_report(
    stations: DataFrame, readings: DataFrame, strict: bool = False
) -> DataFrame:
    """Compute the report and its totals, without filtering stations or deduplicating readings."""
    means = compute_region_month_means(stations, compute_station_month_totals(readings))
    return label_report(filter_valid_months(means, strict)).select(
        "position", "label", "pairs", "total_temp", "total_count", "avg_temp"
    )


def state_month_report(
    stations: DataFrame,
    readings: DataFrame,
    country: str = DEFAULT_COUNTRY,
    *,
    dedup: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Return a country's report as ``position, label, avg_temp``, without triggering a Spark job.

    With ``dedup=False`` every reading is included, not just each station's last. A reported month
    that is not 01 to 12 is dropped, or fails the job if ``strict``.
    """
    _check_inputs(stations, readings)
    selected = last_readings(readings) if dedup else readings
    return compute_report(
        filter_eligible_stations(stations, country), selected, strict
    ).select(REPORT_COLUMNS)


def find_rejected_pairs(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the station-reading pairs a report rejects; ``reason`` names the invalid column."""
    month_reason = when(~is_calendar_month(month_of(col("obs_date"))), "obs_date")
    flagged = readings.withColumn(
        "reason", coalesce(first_non_numeric_column(*MEASURES), month_reason)
    )
    rejected = flagged.where(col("reason").isNotNull())
    return join_stations(stations.select("station_id", "state"), rejected)


def publish_report(
    stations: DataFrame,
    readings: DataFrame,
    output: str,
    country: str = DEFAULT_COUNTRY,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write ``report`` (text) and ``rejected`` (Parquet) to a new directory; return the report."""
    _check_inputs(stations, readings)
    spark = readings.sparkSession
    eligible = filter_eligible_stations(stations, country)
    with new_output(spark, output) as staging_dir:
        latest = materialize(last_readings(readings), "last-readings")
        report, _ = run_concurrently(
            spark,
            lambda: materialize(compute_report(eligible, latest, strict), "report"),
            lambda: find_rejected_pairs(eligible, latest).write.parquet(
                f"{staging_dir}/rejected"
            ),
        )
        write_report(report, f"{staging_dir}/report")
    return report.select(REPORT_COLUMNS)


def build_country_reports(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return every country's report from one pass over the readings."""
    valid_stations = require_non_empty(stations, "country", "state")
    totals = compute_station_month_totals(last_readings(readings))
    means = filter_valid_months(
        compute_region_month_means(valid_stations, totals, ["country", "state"])
    )
    return label_report(means, within=["country"]).select("country", *REPORT_COLUMNS)


def report_contributions(
    stations: DataFrame, readings: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return each station's reading, weight and share of the total weight of its report row."""
    listings = count_listings(filter_eligible_stations(stations, country), "state")
    valid_readings = filter_valid_months(
        cast_measures(with_month(last_readings(readings)), *MEASURES)
    )
    weight = col("listings") * col("obs_count")
    contributions = join_stations(listings, valid_readings).select(
        "state",
        col("month").try_cast("int").alias("month"),
        "station_id",
        "seq",
        "temp",
        "listings",
        weight.alias("weight"),
        weighted_total(col("temp"), weight).alias("weighted_total"),
    )
    contributions = materialize(contributions, "contributions")
    row_weights = contributions.groupBy("state", "month").agg(
        F.sum("weight").alias("row_weight")
    )
    return (
        contributions.join(row_weights, ["state", "month"])
        .withColumn("weight_share", try_divide("weight", "row_weight"))
        .drop("row_weight")
    )


def _check_inputs(stations: DataFrame, readings: DataFrame) -> None:
    require_columns(stations, "stations", _STATION_COLUMNS)
    require_columns(readings, "readings", _READING_COLUMNS)
