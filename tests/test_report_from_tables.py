"""Tests for the options and output files of the report built from tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from isotherm.operators.filters import cast_measures, rejected_rows
from isotherm.plans.report import queries
from isotherm.plans.report.from_tables import publish_report, state_month_report
from isotherm.schema import MEASURES
from isotherm.sources.tables import read_table
from tests.building import make_df, add_row_numbers, read_report_lines, make_station
from tests.comparing import collect_sorted_rows


@pytest.fixture
def stations(spark):
    rows = [
        make_station("1"),
        make_station("2"),
        make_station("3"),
        make_station("1", "BC", country="XA"),
    ]
    return make_df(spark, "stations", rows)


@pytest.fixture
def readings(spark):
    rows = [
        ("1", "0", "20091231", "10", "2"),
        ("1", "0", "20060101", "40", "4"),
        ("1", "0", "20060201", "", "4"),
        ("2", "0", "20061301", "50", "4"),
        ("3", "0", "20060101", "50", "--"),
    ]
    return make_df(spark, "readings", add_row_numbers(rows))


def test_deduplicates_by_input_order_not_date(stations, readings):
    assert collect_sorted_rows(state_month_report(stations, readings)) == [
        (1, "CA January", 40.0)
    ]


def test_reports_other_country_without_deduplication(stations, readings):
    report_df = state_month_report(stations, readings, "XA", dedup=False)
    assert report_df.collect() == [(1, "BC January", 40.0), (2, "BC December", 10.0)]


def test_strict_mode_fails_only_when_invalid_month_is_reported(
    stations, readings, tmp_path
):
    with pytest.raises(PySparkException, match="month '13'"):
        publish_report(stations, readings, str(tmp_path / "out"), strict=True)
    assert not list(tmp_path.iterdir())
    assert state_month_report(stations, readings, "XA", strict=True).count() == 1


def test_schema_error_lists_missing_columns(stations, readings):
    with pytest.raises(ValueError, match="readings lacks the columns: seq, temp"):
        state_month_report(stations, readings.drop("seq", "temp"))
    with pytest.raises(ValueError, match="stations lacks the columns: state"):
        state_month_report(stations.drop("state"), readings)


def test_writes_report_and_rejected_rows(spark, stations, readings, tmp_path):
    publish_report(stations, readings, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out" / "report") == ["CA January\t40.0"]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    reasons = collect_sorted_rows(rejected_df.select("station_id", "reason"))
    assert reasons == [("2", "obs_date"), ("3", "obs_count")]


def test_writes_one_sorted_file_per_country(spark, sample_dir, tmp_path):
    report_rows = queries.country_reports(
        spark, sample_dir, str(tmp_path / "out")
    ).collect()
    countries = {row.country for row in report_rows}
    assert (
        len(list((tmp_path / "out" / "report").glob("country=*"))) == len(countries) > 1
    )
    for country in countries:
        lines = read_report_lines(tmp_path / "out" / "report" / f"country={country}")
        labels = [row.label for row in sorted(report_rows) if row.country == country]
        assert [line.split("\t")[0] for line in lines] == labels


def test_valid_and_rejected_rows_reconcile_with_input(spark, odd_dir):
    readings = read_table(spark, odd_dir, "readings")
    valid_df = cast_measures(readings, *MEASURES)
    rejected_df = rejected_rows(readings, *MEASURES)
    combined_df = valid_df.select("seq").union(rejected_df.select("seq"))
    assert collect_sorted_rows(combined_df) == collect_sorted_rows(
        readings.select("seq")
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from("123"), st.integers(-99, 99), st.integers(1, 24))
    )
)
def test_computes_weighted_mean_of_last_readings(spark, values):
    rows = add_row_numbers(
        (station_id, "0", "20060101", str(temp), str(count))
        for station_id, temp, count in values
    )
    stations = make_df(
        spark, "stations", [make_station(station_id) for station_id in "321"]
    )
    report_rows = state_month_report(
        stations, make_df(spark, "readings", rows[::-1])
    ).collect()

    last_readings = {
        station_id: (temp, count) for station_id, temp, count in values
    }.values()
    expected = (
        [sum(t * n for t, n in last_readings) / sum(n for _, n in last_readings)]
        if last_readings
        else []
    )
    assert [row.avg_temp for row in report_rows] == expected
