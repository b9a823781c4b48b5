"""Column expressions for numeric parsing and count-weighted means."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    get,
    lit,
    shiftright,
    sort_array,
    try_divide,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def to_double(text: Column) -> Column:
    """Parse Java double syntax, ignoring surrounding whitespace; return null if invalid.

    Spark's cast also accepts ``nan``, ``inf`` and ``infinity`` case-insensitively. This is
    stricter: only ``NaN``, ``Infinity`` and numeric overflow give a non-finite value.
    """
    value = text.try_cast("double")
    return when(is_finite(value) | text.rlike("NaN|Infinity|[0-9]"), value)


def weighted_total(temp: Column, obs_count: Column) -> Column:
    """Convert the mean of ``obs_count`` observations back to their sum."""
    return temp * obs_count


def weighted_avg(value: Column, weight: Column) -> Column:
    """Aggregate to the weighted mean of ``value``; null if the weights sum to zero."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def non_null_array(values: Sequence[Column]) -> Column:
    """Combine double columns into an array, dropping nulls."""
    # Unlike array_compact, this supports whole-stage codegen.
    sentinel = lit(math.inf)
    return array_remove(
        array(*(coalesce(value, sentinel) for value in values)), sentinel
    )


def array_median(values: Column) -> Column:
    """Return the median of an array without nulls; null if it is empty."""
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def round_for_comparison(value: Column) -> Column:
    """Round to six decimals so that floating-point summation order does not affect ties."""
    return F.round(value, 6)
