"""Tests that no task buffers an entire input split of readings in memory. All data is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import count

from isotherm.catalog import discover_queries
from isotherm.operators import partitioning
from isotherm.operators.aggregates import keep_latest_per_key, last_per_key
from isotherm.plans.ingest.monthly_totals import MonthlyTotals
from isotherm.plans.models import forecast
from isotherm.sources.tables import read_table
from tests.building import (
    make_daily_readings,
    add_row_numbers,
    make_station,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.planning import capture_job_plans, get_plan_text, extract_scan_stages


@pytest.fixture
def plans_of(spark, tmp_path, configure, monkeypatch):
    """Return a helper that plans a query with input sized for five tasks and two shuffle partitions."""
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 4)
    readings = add_row_numbers(
        row
        for station_id in "12345"
        for row in make_daily_readings(station_id, date(2006, 1, 1), range(4))
    )
    data_dir = write_tables(tmp_path, readings=readings, stations=[make_station("1")])
    return lambda query_name: capture_job_plans(
        spark, discover_queries()[query_name], data_dir
    )


@pytest.fixture
def resent_dir(tmp_path, configure, monkeypatch) -> str:
    """Set two shuffle partitions and write readings sized for seven tasks, skewed to one site."""
    configure({"spark.sql.shuffle.partitions": 2})
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 6)
    readings = add_row_numbers(
        row
        for n, station_id in enumerate("11112111311145")
        for row in make_daily_readings(
            station_id, date(2006, 1, 1), [n, 2 * n, None, 50 - n]
        )
    )
    return write_tables(tmp_path, readings=readings, stations=[make_station("1")])


def test_outlier_aggregation_and_ranking_use_bounded_partitions(plans_of):
    plans = plans_of("outlier_readings")
    assert "Aggregate" not in extract_scan_stages(plans)
    assert re.search(
        r"hashpartitioning\(station_id#\d+, month#\d+, temp#\d+, 5\)", plans
    )
    assert re.search(r"hashpartitioning\(station_id#\d+, month#\d+, 5\)", plans)


def test_deduplication_preserves_string_values(spark):
    # Synthetic strings covering every length around the packing boundaries.
    texts = [
        None,
        *(unit * size for unit in ("7", "\0", "é", "a😀", " ") for size in range(28)),
    ]
    rows = [
        (str(key), seq, texts[(key + 31 * seq) % len(texts)], seq / 2)
        for key in range(len(texts))
        for seq in (3, -1, 2)
    ]
    rows += [
        *rows[:9],
        (None, 1, "a", None),
        ("0", None, "b" * 30, 1.0),
        ("x", None, "c", 1.0),
    ]
    df = spark.createDataFrame(rows, "key string, seq long, text string, number double")
    expected_df = last_per_key(df, ["key"], rows=count("*"))
    actual_df = keep_latest_per_key(df, ["key"], counted="rows")
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


@pytest.mark.parametrize(
    "name",
    [
        "last_reading_per_station",
        "cast_measures",
        "join_stations",
        "last_per_key",
        "state_month_report",
        "month_name",
        "rejected_rows",
        "report_contributions",
        "report_label",
        "weighted_mean",
        "report_stability",
    ],
)
def test_selects_last_readings_without_sort_in_scan_stage(plans_of, name):
    stages = extract_scan_stages(plans_of(name))
    assert "partial_max_by" in stages and "Sort" not in stages


@pytest.mark.parametrize(
    "name",
    [
        "fill_missing_days",
        "next_day_forecast",
        "refresh_monthly_totals",
    ],
)
def test_site_day_aggregation_uses_bounded_partitions(plans_of, name):
    plans = plans_of(name)
    assert "Aggregate" not in extract_scan_stages(plans)
    assert re.search(r"hashpartitioning\(station_id#\d+, wban#\d+, 5\)", plans)


@pytest.mark.parametrize("name", ["fill_missing_days", "next_day_forecast"])
def test_partitions_stay_bounded_with_skewed_site(spark, resent_dir, name):
    plans = capture_job_plans(spark, discover_queries()[name], resent_dir)
    assert re.findall(r"Exchange \w+\(.*, (\d+)\),", plans) == ["7", "7"]


@pytest.mark.parametrize(
    "sites, shuffles",
    [(201, ["201", "200"]), (3, ["201", "201", "200"])],
    ids=["whole", "shared"],
)
def test_large_split_is_not_buffered_when_shuffling_to_many_partitions(
    spark, tmp_path, monkeypatch, sites, shuffles
):
    batches = (
        make_daily_readings(str(n % sites), date(2006, 1, 1), [n / 2, n % 7, n % 5])
        for n in range(201)
    )
    data_dir = write_tables(
        tmp_path, readings=add_row_numbers(row for batch in batches for row in batch)
    )
    readings = read_table(spark, data_dir, "readings")
    expected_rows = collect_sorted_rows(forecast.examples(readings))
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 3)
    actual_df = forecast.examples(readings)
    assert (
        re.findall(r"Exchange \w+\(.*, (\d+)\),", get_plan_text(actual_df)) == shuffles
    )
    assert len(expected_rows) == 2 * sites
    assert_same_rows(collect_sorted_rows(actual_df), expected_rows)


@pytest.mark.parametrize("days", [0, 4])
def test_small_split_uses_single_shuffle_to_many_partitions(
    spark, tmp_path, configure, days
):
    configure({"spark.sql.shuffle.partitions": 201})
    data_dir = write_tables(
        tmp_path,
        readings=add_row_numbers(
            make_daily_readings("1", date(2006, 1, 1), range(days))
        ),
    )
    actual_df = forecast.examples(read_table(spark, data_dir, "readings"))
    assert get_plan_text(actual_df).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["fill_missing_days", "clean_daily_table", "merge_feed_into_readings"]
)
def test_merged_partial_results_for_skewed_site_match_sql(spark, resent_dir, name):
    query = discover_queries()[name]
    assert_matches_sql(query(spark, resent_dir), query, resent_dir)


@pytest.mark.parametrize("senders", ["123456", "111111"])
def test_monthly_totals_sort_versions_only_in_bounded_partitions(
    spark, tmp_path, configure, monkeypatch, senders
):
    configure(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 4)
    readings = add_row_numbers(
        row
        for station_id in "123456"
        for row in make_daily_readings(station_id, date(2006, 1, 1), [1, 2])
    )
    updates = (
        row
        for n, station_id in enumerate(senders)
        for row in make_daily_readings(station_id, date(2006, 1, 2), [n, 9])
    )
    feed = [(n, n % 3, *row) for n, row in enumerate(updates)]
    data_dir = write_tables(
        tmp_path, readings=readings, reading_feed=feed, stations=[make_station("1")]
    )
    monthly_totals = MonthlyTotals(
        read_table(spark, data_dir, "stations"), str(tmp_path / "monthly")
    )

    def refresh_totals(spark, data_dir):
        monthly_totals.start_from(read_table(spark, data_dir, "readings"))
        monthly_totals.merge(read_table(spark, data_dir, "reading_feed"))
        return monthly_totals.totals.read()

    plans = capture_job_plans(spark, refresh_totals, data_dir)
    assert re.findall(r"Exchange .*obs_day.*, (\d+)\),", plans) == ["3", "3"]
    assert re.search(r"hashpartitioning\(station_id#\d+, wban#\d+, 6\)", plans)
    assert not re.search("SortMergeJoin .*LeftSemi", plans)
    assert_matches_sql(
        monthly_totals.totals.read(),
        discover_queries()["refresh_monthly_totals"],
        data_dir,
    )
