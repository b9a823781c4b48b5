"""Test the command-line interface. Raw input lines are synthetic."""

import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import isotherm
from isotherm.catalog import discover_queries
from isotherm.cli import main
from isotherm.plans.ingest.raw_files import LastReadings, LoadedReadings
from isotherm.streaming.reports import AllReadingsReport
from tests.building import make_arrow_table, make_df, read_report_lines, write_lines


@pytest.fixture
def readings(tmp_path):
    return write_lines(tmp_path / "2010.txt", ["STN", "1 0 20100101 50 4", "1 0 2010"])


@pytest.fixture
def stations(tmp_path):
    return write_lines(tmp_path / "stations.csv", ["1,0,N,XA,S1"])


def test_report_exit_status(spark, tmp_path, monkeypatch, readings, stations):
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", "--conf spark.ui.enabled=false pyspark-shell"
    )
    command = [
        "report",
        "--readings",
        readings,
        "--stations",
        stations,
        "--country",
        "XA",
    ]
    command += ["--output", str(tmp_path / "out")]
    process_args = [sys.executable, "-m", "isotherm", *command]
    root = Path(isotherm.__file__).parent.parent
    failed_run = subprocess.run(
        process_args, cwd=root, capture_output=True, text=True, timeout=300
    )
    assert failed_run.returncode == 1 and "malformed reading" in failed_run.stderr

    assert main([*command, "--quarantine"]) == 0
    assert read_report_lines(tmp_path / "out" / "report") == ["S1 January\t50.0"]
    assert main(command) == 1


def test_validate_reports_first_malformed_line(spark, readings, capsys):
    assert main(["validate", readings]) == 0
    assert "2010.txt\ttoo_few_fields\t1\t3" in capsys.readouterr().out.splitlines()


def test_load(spark, tmp_path, readings):
    store = str(tmp_path / "store")
    assert main(["load", readings, "--store", store]) == 0
    assert main(["load", readings, "--store", store, "--last-only"]) == 0
    assert LoadedReadings(spark, store).readings.read().count() == 1
    assert LastReadings(spark, store).table.read().count() == 1


@pytest.mark.parametrize(
    "job", ["land", "last-reading-report", "daily-means", "record-highs", "outages"]
)
def test_watch_feed(spark, odd_dir, tmp_path, job):
    message = (
        1,
        datetime(2010, 1, 2, tzinfo=UTC),
        "000002",
        "0",
        "20100101",
        "50",
        "4",
    )
    pq.write_to_dataset(make_arrow_table("reading_feed", [message]), tmp_path / "inbox")
    path_args = ["--inbox", str(tmp_path / "inbox"), "--store", str(tmp_path / "store")]
    assert main(["watch-feed", job, "--data", odd_dir, *path_args]) == 0
    assert list((tmp_path / "store").glob("*/versions/*.json"))


def test_watch_files(spark, tmp_path, stations):
    write_lines(tmp_path / "inbox" / "2010.txt", ["1 0 20100101 50 4"])
    path_args = ["--inbox", str(tmp_path / "inbox"), "--store", str(tmp_path / "store")]
    assert (
        main(["watch-files", "--stations", stations, "--country", "XA", *path_args])
        == 0
    )
    report = AllReadingsReport(make_df(spark, "stations", []), str(tmp_path / "store"))
    assert report.result().collect() == [("S1", 1, 1, 50.0)]


@pytest.mark.parametrize("query", ["state_month_report", "station_match_coverage"])
def test_run_writes_result_and_fails_if_output_exists(spark, odd_dir, tmp_path, query):
    command = ["run", query, "--data", odd_dir, "--output", str(tmp_path / "out")]
    assert main(command) == 0
    assert spark.read.parquet(str(tmp_path / "out" / "result")).count() > 0
    assert main(command) == 1


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_queries()) and all(
        line.endswith(".") for line in lines
    )
