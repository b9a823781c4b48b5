"""Type casting and validation of readings, used by every analysis other than the report.

A reading is *valid* if it has a real ``yyyyMMdd`` date, a temperature within
``MAX_ABS_TEMP`` of zero and a finite, positive count. The operators work on feed messages too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, month, when, year

from isotherm.functions.dates import parse_date_digits, date_from_digits
from isotherm.functions.numbers import is_finite, to_double
from isotherm.functions.text import is_non_empty
from isotherm.operators.partitioning import reduce_by_site
from isotherm.operators.projection import with_columns_once
from isotherm.schema import MEASURES, SITE_DAY_KEY

# Degrees Fahrenheit. Larger magnitudes are faults or missing-value sentinels such as 9999.9.
MAX_ABS_TEMP = 150.0

# Reasons a reading can fail validation, in the order checked.
DEFECTS = ["missing", "not_numeric", "bad_temp", "bad_count", "bad_date"]


def _with_parsed_values(readings: DataFrame) -> DataFrame:
    """Add ``obs_day``, ``temp_value`` and ``count_value``, null where parsing fails."""
    return with_columns_once(
        readings.withColumn("digits", parse_date_digits(col("obs_date"))),
        obs_day=date_from_digits(col("digits")),
        temp_value=col("temp").try_cast("double"),
        count_value=col("obs_count").try_cast("double"),
    ).drop("digits")


def _is_valid_weight(count: Column) -> Column:
    return (count > 0) & is_finite(count)


def filter_valid_readings(
    readings: DataFrame, max_abs_temp: float = MAX_ABS_TEMP
) -> DataFrame:
    """Keep valid readings, with ``obs_day`` as a date and ``temp`` and ``obs_count`` as doubles."""
    return (
        _with_parsed_values(readings)
        .drop("obs_date", "temp", "obs_count")
        .withColumnsRenamed({"temp_value": "temp", "count_value": "obs_count"})
        .where(
            col("obs_day").isNotNull()
            & (F.abs("temp") <= max_abs_temp)
            & _is_valid_weight(col("obs_count"))
        )
    )


def with_defect_reason(readings: DataFrame) -> DataFrame:
    """Add ``reason``: the first of ``DEFECTS`` that applies, or null for a valid reading."""
    temp, count = col("temp"), col("obs_count")
    is_valid_temp = F.abs("temp_value") <= MAX_ABS_TEMP
    date_defect = when(col("obs_day").isNull(), "bad_date")
    reason = (
        when(is_valid_temp & _is_valid_weight(col("count_value")), date_defect)
        .when(~is_non_empty(temp) | ~is_non_empty(count), "missing")
        .when(to_double(temp).isNull() | to_double(count).isNull(), "not_numeric")
        .when(~is_valid_temp, "bad_temp")
        .otherwise("bad_count")
    )
    return _with_parsed_values(readings).select(
        *readings.columns, reason.alias("reason")
    )


def filter_invalid_readings(readings: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_readings`` drops, unchanged and with their ``reason``."""
    return with_defect_reason(readings).where(col("reason").isNotNull())


def with_year_month(df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` numbers of ``obs_day``."""
    return df.withColumns({"year": year("obs_day"), "month": month("obs_day")})


def get_latest_daily_readings(readings: DataFrame) -> DataFrame:
    """Return the latest valid reading per site and day, with a count of its ``versions``."""
    versions = filter_valid_readings(readings).withColumn("versions", lit(1))
    return reduce_by_site(versions, readings, SITE_DAY_KEY, _keep_latest_versions)


def _keep_latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    return versions.groupBy(*keys).agg(
        F.max("seq").alias("seq"),
        *(max_by(name, "seq").alias(name) for name in MEASURES),
        F.sum("versions").alias("versions"),
    )


def daily_temps(readings: DataFrame) -> DataFrame:
    """Return the ``temp`` of the latest valid reading per site and ``obs_day``.

    Deduplication leaves at most one row per day however often a site resends, so windows over a
    site's daily temperatures are safe from skew.
    """
    return get_latest_daily_readings(readings).select(*SITE_DAY_KEY, "temp")
