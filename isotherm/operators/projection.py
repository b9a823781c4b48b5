"""Projection of expensive columns without re-evaluation in downstream filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, evaluating each once per row.

    After a plain projection Spark inlines an expression into every filter that references it, so
    a range check on a parsed number would parse it three times. A generator that yields exactly
    one row blocks this predicate pushdown. Filters on other columns are still pushed to the scan.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
