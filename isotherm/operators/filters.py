"""The report's row filters. Strings are compared exactly, without trimming or case folding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from isotherm.functions.numbers import to_double
from isotherm.functions.text import is_non_empty
from isotherm.operators.projection import with_columns_once
from isotherm.schema import DEFAULT_COUNTRY


def filter_country(df: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Keep the rows for the given country."""
    return df.where(col("country") == country)


def require_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of ``columns`` is null or empty."""
    for name in columns:
        df = df.where(is_non_empty(col(name)))
    return df


def filter_eligible_stations(
    stations: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Keep the station rows eligible for the report: those in ``country`` that have a state."""
    return require_non_empty(filter_country(stations, country), "state")


def cast_measures(df: DataFrame, *columns: str) -> DataFrame:
    """Cast string columns to double, dropping rows where any of them is non-numeric.

    There is no range check: ``9999.9``, negative counts and ``NaN`` all pass.
    """
    typed_df = with_columns_once(df, **{name: to_double(col(name)) for name in columns})
    for name in columns:
        typed_df = typed_df.where(col(name).isNotNull())
    return typed_df


def first_non_numeric_column(*columns: str) -> Column:
    """Return the name of the first non-numeric column, or null if all ``columns`` are numeric."""
    return coalesce(*(when(to_double(col(name)).isNull(), name) for name in columns))


def rejected_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return the rows that ``cast_measures`` drops; ``reason`` names the first invalid column."""
    return df.withColumn("reason", first_non_numeric_column(*columns)).where(
        col("reason").isNotNull()
    )
