"""Test ingestion jobs under reruns, interruptions and out-of-order input. Raw lines are synthetic."""

import re
from datetime import UTC, date, datetime

import pytest

from isotherm.plans.ingest import queries
from isotherm.plans.ingest.archive import ReadingArchive
from isotherm.plans.ingest.daily_table import DailyTable
from isotherm.plans.ingest.monthly_totals import MonthlyTotals
from isotherm.plans.ingest.raw_files import LastReadings, LoadedReadings
from isotherm.plans.registry.queries import apply_station_updates
from isotherm.plans.registry.updates import StationList
from isotherm.sources.tables import read_table
from tests.building import (
    make_daily_readings,
    make_df,
    add_row_numbers,
    make_station,
    write_lines,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.incremental import Stopped, make_shuffled_batches, stopping_at_commit

CORRECTION = (1, datetime(2010, 1, 1, tzinfo=UTC), "1", "0", "20060101", "20", "1")


def make_batch_dfs(spark, data_dir, table_name):
    return [
        spark.createDataFrame(batch)
        for batch in make_shuffled_batches(data_dir, table_name, 3)
    ]


def test_reloading_file_overwrites_only_its_rows(spark, tmp_path):
    loader = LoadedReadings(spark, str(tmp_path / "store"))
    loader.load(
        [
            write_lines(
                tmp_path / "a.txt", ["STN", "1 0 200601 5 4", " cut", "2 0 200601 6 4"]
            ),
            write_lines(
                tmp_path / "b.txt", ["3 0 200701 7 4", "4 0 2007 8 4", "5 0 200701 9 4"]
            ),
        ]
    )
    loader.load([write_lines(tmp_path / "b.txt", ["6 0 200701 1 4"])])

    valid_rows = collect_sorted_rows(
        loader.readings.read().select("file_name", "position", "station_id")
    )
    assert valid_rows == [("a.txt", 1, "1"), ("a.txt", 2, "2"), ("b.txt", 1, "6")]
    assert collect_sorted_rows(loader.quarantine.read()) == [
        ("a.txt", " cut", "too_few_fields")
    ]


def test_last_readings_handle_interruption_replay_and_out_of_order_files(
    spark, tmp_path
):
    older_file = write_lines(
        tmp_path / "2006.txt", ["1 0 200601 5 4", "2 0 200601 6 4", "cut"]
    )
    newer_file = write_lines(
        tmp_path / "2007.txt", ["1 0 200712 7 4", "1 0 200701 8 4"]
    )
    store_path = str(tmp_path / "store")

    LastReadings(spark, store_path).load(newer_file)
    with stopping_at_commit(1), pytest.raises(Stopped):
        LastReadings(spark, store_path).load(older_file)
    resumed = LastReadings(spark, store_path)
    assert collect_sorted_rows(resumed.table.read()) == [
        ("1", "2007.txt", "200701", "8", "4", 2)
    ]

    resumed.load(str(tmp_path / "moved away" / "2007.txt"))
    resumed.load(older_file)
    resumed.load(older_file)
    assert collect_sorted_rows(resumed.table.read()) == [
        ("1", "2007.txt", "200701", "8", "4", 3),
        ("2", "2006.txt", "200601", "6", "4", 1),
    ]


def test_daily_table_row_counts_reconcile_after_rerun(spark, odd_dir, tmp_path):
    readings = read_table(spark, odd_dir, "readings")
    table = DailyTable(spark, str(tmp_path))
    table.rebuild(readings)
    table.rebuild(readings)

    quarantine = table.quarantine.read()
    version_count = sum(row.versions for row in table.days.read().collect())
    assert version_count + quarantine.count() == readings.count()
    assert quarantine.drop("reason").exceptAll(readings).isEmpty()
    assert quarantine.where("reason IS NULL").isEmpty()


def test_archive_is_unaffected_by_batching_interruptions_and_compaction(
    spark, odd_dir, tmp_path
):
    archive = ReadingArchive(spark, str(tmp_path))
    readings = read_table(spark, odd_dir, "readings")
    first_batch, second_batch, third_batch = make_batch_dfs(
        spark, odd_dir, "reading_feed"
    )
    archive.start_from(readings)
    archive.merge(third_batch)
    with stopping_at_commit(2), pytest.raises(Stopped):
        archive.compact()
    archive.merge(first_batch)
    archive.compact()
    archive.start_from(readings)
    archive.merge(second_batch)
    archive.merge(third_batch)
    assert_matches_sql(archive.current(), queries.merge_feed_into_readings, odd_dir)
    archive.compact()
    assert_matches_sql(archive.current(), queries.merge_feed_into_readings, odd_dir)


def test_monthly_totals_are_unaffected_by_batching_and_interruptions(
    spark, odd_dir, tmp_path
):
    monthly = MonthlyTotals(read_table(spark, odd_dir, "stations"), str(tmp_path))
    monthly.start_from(read_table(spark, odd_dir, "readings"))
    batches = make_batch_dfs(spark, odd_dir, "reading_feed")
    for commit, batch in enumerate(batches, 1):
        with stopping_at_commit(commit), pytest.raises(Stopped):
            monthly.merge(batch, f"batch {commit}")
        monthly.merge(batch, f"batch {commit}")
    monthly.merge(batches[0])
    assert_matches_sql(monthly.totals.read(), queries.refresh_monthly_totals, odd_dir)


def test_correction_fully_replaces_old_value_and_rewrites_only_its_partition(
    spark, tmp_path
):
    readings = [("1", "0", "20060101", "10", "1e30"), ("1", "0", "20060102", "30", "1")]
    readings += [("1", "0", "20060201", "50", "2"), ("1", "0", "20070101", "70", "2")]
    monthly = MonthlyTotals(
        make_df(spark, "stations", [make_station("1")]), str(tmp_path)
    )
    monthly.start_from(make_df(spark, "readings", add_row_numbers(readings)))
    existing_files = set(tmp_path.rglob("*.parquet"))

    monthly.merge(make_df(spark, "reading_feed", [CORRECTION]))
    assert collect_sorted_rows(monthly.totals.read()) == [
        ("CA", 2006, 1, 2, 2, 25),
        ("CA", 2006, 2, 1, 2, 50),
        ("CA", 2007, 1, 1, 2, 70),
    ]
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert {path.parent.name for path in new_files} == {"part=200601"}


def test_small_feed_is_merged_without_shuffling_archive(spark, tmp_path, capsys):
    archive = ReadingArchive(spark, str(tmp_path))
    archive.start_from(
        make_df(
            spark,
            "readings",
            add_row_numbers(make_daily_readings("1", date(2006, 1, 1), range(90))),
        )
    )
    archive.merge(make_df(spark, "reading_feed", [CORRECTION]))
    archive.current().explain()
    joins = re.findall(r"(\w+Join) .*(Left\w+)", capsys.readouterr().out)
    assert joins == [
        ("BroadcastHashJoin", "LeftAnti"),
        ("BroadcastHashJoin", "LeftSemi"),
    ]

    existing_files = set(tmp_path.glob("settled/**/*.parquet"))
    archive.compact()
    new_files = set(tmp_path.glob("settled/**/*.parquet")) - existing_files
    assert {path.parent.name for path in new_files} == {"part=2006-01-01"}


def test_rejects_processed_file_with_increased_size(spark, tmp_path):
    loader = LastReadings(spark, str(tmp_path / "store"))
    loader.load(write_lines(tmp_path / "2010.txt", ["1 0 201001 5 4"]))
    with pytest.raises(ValueError, match="2010.txt had 15 bytes"):
        loader.load(
            write_lines(tmp_path / "2010.txt", ["1 0 201001 5 4", "1 0 201002 6 4"])
        )


def test_loaded_positions_skip_malformed_lines_in_every_split(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    lines = [f"{number} 0 200601 5 4" if number % 3 else "cut" for number in range(300)]
    loader = LoadedReadings(spark, str(tmp_path / "store"))
    loader.load([write_lines(tmp_path / "a.txt", lines)])
    valid_rows = sorted(
        loader.readings.read().select("position", "station_id").collect()
    )
    assert valid_rows == add_row_numbers(
        (line.split()[0],) for line in lines if line != "cut"
    )
    assert (
        collect_sorted_rows(loader.quarantine.read())
        == [("a.txt", "cut", "too_few_fields")] * 100
    )


def test_station_list_is_unaffected_by_batching_and_replays(spark, odd_dir, tmp_path):
    station_list = StationList(spark, str(tmp_path))
    station_list.start_from(read_table(spark, odd_dir, "stations"))
    batches = make_batch_dfs(spark, odd_dir, "station_updates")
    for batch in [*batches, batches[0]]:
        station_list.merge(batch)
    assert_matches_sql(station_list.current(), apply_station_updates, odd_dir)
