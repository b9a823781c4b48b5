"""Queries that replay a full input table through a streaming job and return the result."""

import math

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.parsing import parse_stations
from isotherm.sources.files import require_path_absent
from isotherm.sources.line_archive import restore_folder
from isotherm.sources.replay import REPLAY_BATCHES
from isotherm.sources.tables import read_table, read_tables
from isotherm.sources.text import scan_stations
from isotherm.sources.workspace import make_scratch_path
from isotherm.streaming.alerts import RecordHighs, StationOutages
from isotherm.streaming.job import watch_feed, watch_lines
from isotherm.streaming.landing import DailyStateMeans, FeedLanding
from isotherm.streaming.reports import AllReadingsReport, LastReadingReport


def stream_last_reading_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the last-reading report incrementally from the feed."""
    job = LastReadingReport(
        read_table(spark, data_dir, "stations"), _make_job_path(spark, output)
    )
    return job.catch_up(_replay_feed_stream(spark, data_dir)).drop("position")


def stream_daily_state_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute means per state and observation date from the deduplicated feed."""
    job = DailyStateMeans(
        read_table(spark, data_dir, "stations"), _make_job_path(spark, output)
    )
    return job.catch_up(_replay_feed_stream(spark, data_dir))


def stream_land_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the feed exactly once, flagging late messages and quarantining invalid ones."""
    return FeedLanding(spark, _make_job_path(spark, output)).catch_up(
        _replay_feed_stream(spark, data_dir)
    )


def stream_record_highs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages that set a record high for their station and calendar month."""
    job = RecordHighs(spark, _make_job_path(spark, output))
    job.start_from(read_table(spark, data_dir, "readings"))
    return job.catch_up(_replay_feed_stream(spark, data_dir))


def stream_station_outages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the start and end times of site outages longer than three days."""
    return StationOutages(spark, _make_job_path(spark, output)).catch_up(
        _replay_feed_stream(spark, data_dir)
    )


def stream_reading_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute means per state and month over all readings, updating as raw files arrive."""
    reading_lines_df, station_lines_df = read_tables(
        spark, data_dir, "reading_lines", "station_lines"
    )
    stations_df = parse_stations(scan_stations(spark, restore_folder(station_lines_df)))
    job = AllReadingsReport(stations_df, _make_job_path(spark, output))
    input_dir = restore_folder(reading_lines_df)
    return job.catch_up(
        watch_lines(spark, input_dir, _get_files_per_batch(spark, input_dir))
    )


def _make_job_path(spark: SparkSession, output: str | None) -> str:
    """Return an unused path, since an existing job would double-count a replay's new files."""
    if output is None:
        return make_scratch_path(spark, "live-job")
    require_path_absent(spark, output)
    return output


def _replay_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    feed_df = read_table(spark, data_dir, "reading_feed")
    input_dir = make_scratch_path(spark, "feed")
    feed_df.write.option(
        "maxRecordsPerFile", math.ceil(feed_df.count() / REPLAY_BATCHES)
    ).parquet(input_dir)
    return watch_feed(spark, input_dir, _get_files_per_batch(spark, input_dir))


def _get_files_per_batch(spark: SparkSession, input_dir: str) -> int:
    input_files = spark.read.text(input_dir, recursiveFileLookup=True).inputFiles()
    return math.ceil(len(input_files) / REPLAY_BATCHES)
