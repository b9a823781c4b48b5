"""Test column expressions against plain Python reference implementations."""

import math
import re
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from isotherm.functions import dates, geo, numbers, text

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply(spark, column_fn, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_to_double_parses_java_number_syntax(spark, either_ansi_mode):
    expected = {
        "-4.5": -4.5,
        "+3": 3,
        "4.53e1": 45.3,
        " 7\t": 7,
        "1d": 1,
        "2F": 2,
        ".5": 0.5,
    }
    expected |= {"5.": 5, "0x1p3": 8, "1e999": math.inf, "-Infinity": -math.inf}
    assert apply(spark, numbers.to_double, list(expected)) == list(expected.values())
    assert all(
        map(math.isnan, apply(spark, numbers.to_double, ["NaN", "-NaN", " NaN "]))
    )


def test_to_double_returns_null_for_invalid_input(spark, either_ansi_mode):
    values = [
        "nan",
        "NAN",
        "inf",
        "-inf",
        "infinity",
        "+INFINITY",
        "n/a",
        "12,5",
        "45.3*",
        "--",
    ]
    values += ["", " ", None, "1_0", "0x10", "1e", ".", "1 2", "NaNd", "١"]
    assert apply(spark, numbers.to_double, values) == [None] * len(values)


def test_day_of_parses_only_valid_dates(spark, either_ansi_mode):
    def expected_date(value):
        try:
            return (
                date.fromisoformat(value) if re.fullmatch("[0-9]{8}", value) else None
            )
        except ValueError:
            return None

    years = ["0000", "0001", "1900", "2000", "2007", "2008", "9999"]
    values = [
        f"{year}{m:02d}{d:02d}" for year in years for m in range(14) for d in range(33)
    ]
    values += [
        "",
        "200805",
        "2006-03-04",
        "+2007011",
        " 2007011",
        "20070101 ",
        "-2007011",
    ]
    values += ["200701011", "020070101", "2007010.", "２００７０１０１", "99999999999"]
    assert apply(spark, dates.day_of, values) == [
        expected_date(value) for value in values
    ]


def test_month_of_does_not_validate_input(spark):
    values = ["20060105", "abcd03", "2006-03-04", "20061", "2006"]
    assert apply(spark, dates.month_of, values) == ["01", "03", "-0", "1", ""]


def test_month_names(spark):
    assert apply(spark, dates.month_name, ["01", "+2", "12"]) == [
        "January",
        "February",
        "December",
    ]


@pytest.mark.parametrize("month", ["00", "13", "-1", "x", "", None])
def test_month_name_raises_on_invalid_month(spark, either_ansi_mode, month):
    with pytest.raises(PySparkException, match="is not one of 01 to 12"):
        apply(spark, dates.month_name, [month])


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    timestamps = [
        datetime(2010, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
    ]
    days = apply(spark, dates.utc_day, timestamps, pa.timestamp("us", "UTC"))
    assert days == [timestamp.date() for timestamp in timestamps]


@few_examples
@given(st.lists(st.text(' \t\x0b\x0cab,"\xa0', max_size=14), min_size=50, max_size=50))
def test_line_splitting(spark, lines):
    expected_fields = [
        re.split(r"\s+", line, maxsplit=3, flags=re.ASCII) for line in lines
    ]
    assert (
        apply(spark, lambda line: text.split_on_whitespace(line, 3), lines)
        == expected_fields
    )
    assert apply(spark, text.comma_fields, lines) == [
        line.rstrip(",").split(",") for line in lines
    ]
    assert apply(spark, text.strip_quotes, lines) == [
        line.replace('"', "") for line in lines
    ]
    assert apply(spark, text.before_tab, lines) == [
        line.partition("\t")[0] for line in lines
    ]


def test_row_wise_median_ignores_nulls(spark):
    rows = [[3, 1, 2], [4, None, 1], [None, None, -7], [None, None, None]]

    def median(row):
        return numbers.array_median(numbers.non_null_array([row[0], row[1], row[2]]))

    assert apply(spark, median, rows, pa.list_(pa.float64())) == [2, 2.5, -7, None]


def test_distance_km_handles_date_line_and_antipodes(spark):
    point_pairs = [[0, 179.5, 0, -179.5], [10, 20, -10, -160], [90, 0, 90, 100]]
    distances = apply(
        spark,
        lambda r: geo.distance_km(r[0], r[1], r[2], r[3]),
        point_pairs,
        pa.list_(pa.float64()),
    )
    assert distances == pytest.approx(
        [6371 * math.pi / 180, 6371 * math.pi, 0], abs=1e-3
    )
