"""Column expressions for dates and ``yyyyMMdd`` strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    floor,
    format_string,
    get,
    last_day,
    lit,
    lpad,
    make_date,
    pi,
    raise_error,
    substring,
    trunc,
    unix_seconds,
    when,
)

# Locale-independent month names for report labels.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def month_of(obs_date: Column) -> Column:
    """Extract the ``MM`` part of a ``yyyyMMdd`` string without validating it."""
    return substring(obs_date, 5, 2)


def is_calendar_month(month: Column) -> Column:
    """Check whether a string is one of ``01`` to ``12``."""
    return month.isin([f"{number:02d}" for number in range(1, 13)])


def bad_month_error(month: Column) -> Column:
    """Return an expression that fails the job and reports the invalid month."""
    return raise_error(format_string("month '%s' is not one of 01 to 12", month))


def month_name(month: Column) -> Column:
    """Return the English name of a month number; anything but 1 to 12 fails the job."""
    number = month.try_cast("int")
    name = get(lit(list(MONTH_NAMES)), number - 1)
    return when(number.between(1, 12), name).otherwise(bad_month_error(month))


def parse_date_digits(obs_date: Column) -> Column:
    """Parse a string of exactly eight digits as an integer; return null otherwise."""
    date_int = obs_date.try_cast("int")
    return when(
        (date_int >= 0) & (lpad(date_int.cast("string"), 8, "0") == obs_date), date_int
    )


def date_from_digits(date_int: Column) -> Column:
    """Convert an integer such as 20080229 to a date, or null if it is not a valid date.

    Uses arithmetic because pattern-based parsing would dominate the cost of scanning readings.
    """
    year = (date_int / 10000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    in_month = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    date = when(in_month, make_date(year, month, day))
    return when((year >= 1) & month.between(1, 12) & (day >= 1), date)


def day_of(obs_date: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date; return null if it is invalid."""
    return date_from_digits(parse_date_digits(obs_date))


def month_start(day: Column) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def year_angle(day: Column) -> Column:
    """Return a date's phase in the annual cycle, in radians."""
    return 2 * pi() * dayofyear(day) / 365.25


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(moment) / 86400).cast("int"))
