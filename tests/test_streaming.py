"""Tests for streaming jobs, including out-of-order input and recovery from mid-batch failures."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from isotherm.sources.tables import read_table
from isotherm.streaming import queries
from isotherm.streaming.alerts import RecordHighs, StationOutages
from isotherm.streaming.job import watch_feed, watch_lines
from isotherm.streaming.landing import DailyStateMeans, FeedLanding, MessageLog
from isotherm.streaming.reports import AllReadingsReport, LastReadingReport
from tests.building import make_arrow_table, make_df, make_station, write_lines
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.incremental import make_shuffled_batches, stopping_at_commit

NEW_YEAR = datetime(2010, 1, 1, tzinfo=UTC)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that runs a job on new ``(hour, obs_date, temp)`` messages from station 1."""

    def write_and_process(job, *messages):
        rows = [
            (hour, NEW_YEAR + timedelta(hours=hour), "1", "0", obs_date, temp, "4")
            for hour, obs_date, temp in messages
        ]
        file_name = f"{len(list(inbox.iterdir()))}.parquet"
        pq.write_table(make_arrow_table("reading_feed", rows), inbox / file_name)
        return job.catch_up(watch_feed(spark, str(inbox)))

    return write_and_process


def open_job(job_class, spark, data_dir, path):
    if job_class in (LastReadingReport, DailyStateMeans):
        return job_class(read_table(spark, data_dir, "stations"), path)
    job = job_class(spark, path)
    if job_class is RecordHighs:
        job.start_from(read_table(spark, data_dir, "readings"))
    return job


@pytest.mark.parametrize(
    ("kind", "query", "last_commit_of_second_batch"),
    [
        (LastReadingReport, queries.stream_last_reading_report, 4),
        (DailyStateMeans, queries.stream_daily_state_means, 4),
        (FeedLanding, queries.stream_land_feed, 4),
        (RecordHighs, queries.stream_record_highs, 2),
        (StationOutages, queries.stream_station_outages, 4),
    ],
)
def test_job_recovers_from_mid_batch_failure(
    spark, odd_dir, tmp_path, inbox, kind, query, last_commit_of_second_batch
):
    for batch_id, batch in enumerate(make_shuffled_batches(odd_dir, "reading_feed", 3)):
        pq.write_table(batch, inbox / f"{batch_id}.parquet")
    feed = watch_feed(spark, str(inbox), files_per_batch=1)
    store_path = str(tmp_path / "store")

    job = open_job(kind, spark, odd_dir, store_path)
    with stopping_at_commit(last_commit_of_second_batch):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(feed)
    assert not job.result().isEmpty()
    assert_matches_sql(
        open_job(kind, spark, odd_dir, store_path).catch_up(feed), query, odd_dir
    )


def test_removes_report_row_when_no_station_contributes(spark, tmp_path, deliver):
    job = LastReadingReport(
        make_df(spark, "stations", [make_station("1")]), str(tmp_path / "store")
    )
    assert collect_sorted_rows(deliver(job, (5, "20100131", "30"))) == [
        (1, "CA January", 1, 30.0)
    ]
    assert collect_sorted_rows(deliver(job, (9, "20100201", "40"))) == [
        (1, "CA February", 1, 40.0)
    ]
    assert (
        collect_sorted_rows(
            deliver(job, (12, "20100202", "n/a"), (7, "20100131", "35"))
        )
        == []
    )


def seed_job_with_station_messages(spark, job, inbox):
    rows = [
        (
            -1,
            NEW_YEAR + timedelta(day_offset),
            str(station_id),
            "0",
            "20100101",
            "10",
            "4",
        )
        for station_id in range(60)
        for day_offset in (-9, 0)
    ]
    pq.write_table(make_arrow_table("reading_feed", rows), inbox / "all.parquet")
    job.catch_up(watch_feed(spark, str(inbox)))
    return job


def files_by_partition(table):
    return {
        partition: set(table.read([partition]).inputFiles())
        for partition in table.partitions()
    }


def get_rewritten_partitions(files_before, table):
    files_after = files_by_partition(table)
    return [
        partition
        for partition in files_before
        if not files_before[partition] <= files_after[partition]
    ]


def test_single_message_rewrites_only_affected_partition(
    spark, tmp_path, inbox, deliver
):
    stations = make_df(
        spark, "stations", [make_station(str(i), "ABC"[i % 3]) for i in range(60)]
    )
    job = LastReadingReport(stations, str(tmp_path / "store"))
    files_before = files_by_partition(
        seed_job_with_station_messages(spark, job, inbox).contributions
    )
    assert collect_sorted_rows(deliver(job, (5, "20100201", "40"))) == [
        (1, "A January", 20, 10.0),
        (2, "B January", 19, 10.0),
        (3, "B February", 1, 40.0),
        (4, "C January", 20, 10.0),
    ]
    assert (
        len(files_before) == 3
        and len(get_rewritten_partitions(files_before, job.contributions)) == 1
    )


def test_single_message_does_not_rewrite_closed_outages(
    spark, tmp_path, inbox, deliver
):
    job = seed_job_with_station_messages(
        spark, StationOutages(spark, f"{tmp_path}/s"), inbox
    )
    closed_files = files_by_partition(job.closed)
    running_files = files_by_partition(job.running)
    outages_df = deliver(job, (100, "", None)).selectExpr(
        "resumed_at IS NULL AS open", "silent_hours"
    )
    counts_df = outages_df.groupBy(outages_df.columns).count()
    assert sorted(counts_df.collect()) == [
        (False, 100, 1),
        (False, 216, 60),
        (True, 100, 59),
    ]
    assert (
        get_rewritten_partitions(closed_files, job.closed) == []
        and len(get_rewritten_partitions(running_files, job.running)) == 1
    )


def test_message_log_compacts_completed_week(spark, tmp_path):
    log = MessageLog(spark, str(tmp_path), "message_id bigint, received_at timestamp")
    for batch_id, day_offset in enumerate([0] * 9 + [7]):
        message_df = make_df(
            spark, "reading_feed", [(batch_id, NEW_YEAR + timedelta(day_offset))]
        )
        log.append(message_df, ("stream", batch_id))
    assert log.read().count() == 10 and len(log.unused_folders()) == 9
    assert log.has_batch(("stream", 3)) and not log.has_batch(("stream", 10))


def test_late_message_retracts_alert(spark, tmp_path, deliver):
    job = RecordHighs(spark, str(tmp_path / "store"))
    job.start_from(make_df(spark, "readings", [(1, "1", "0", "20060115", "50", "4")]))
    alerts_df = deliver(job, (5, "20100101", "60"), (6, "20100102", "80"))
    assert collect_sorted_rows(alerts_df.select("temp", "previous_high")) == [
        (60, 50),
        (80, 60),
    ]
    alerts_df = deliver(job, (2, "20100103", "70"), (6, "20100102", "80"))
    assert collect_sorted_rows(alerts_df.select("temp", "previous_high")) == [
        (70, 50),
        (80, 70),
    ]


def test_late_messages_shorten_then_remove_outage(spark, tmp_path, deliver):
    job = StationOutages(spark, str(tmp_path / "store"))
    for hours, expected_durations in [((0, 144), [144]), ((10,), [134]), ((72,), [])]:
        outages_df = deliver(job, *((hour, "", None) for hour in hours))
        assert [row.silent_hours for row in outages_df.collect()] == expected_durations


def test_quarantines_invalid_messages_unchanged_without_duplicates(
    spark, tmp_path, deliver
):
    job = FeedLanding(spark, str(tmp_path / "store"))
    messages = (1, "20091231", "5"), (2, "20091230", "5"), (3, "20091231", " 9999.9")
    deliver(job, *messages)
    statuses = collect_sorted_rows(
        deliver(job, *messages).select("message_id", "status")
    )
    assert statuses == [(1, "on_time"), (2, "late"), (3, "quarantined")]
    assert collect_sorted_rows(job.quarantine.read().select("temp", "reason")) == [
        (" 9999.9", "bad_temp")
    ]


def test_job_with_trigger_interval_stays_active(spark, tmp_path, inbox):
    message = (1, NEW_YEAR, "1", "0", "20091231", "5", "4")
    pq.write_table(make_arrow_table("reading_feed", [message]), inbox / "first.parquet")
    job = FeedLanding(spark, str(tmp_path / "store"))
    streaming_query = job.start(watch_feed(spark, str(inbox)), interval="1 second")
    try:
        streaming_query.processAllAvailable()
        assert streaming_query.isActive and job.result().count() == 1
    finally:
        streaming_query.stop()


def test_processes_raw_files_exactly_once_across_restarts(spark, tmp_path, inbox):
    def run_job():
        job = AllReadingsReport(
            make_df(spark, "stations", [make_station("1")]), str(tmp_path / "store")
        )
        return collect_sorted_rows(
            job.catch_up(watch_lines(spark, str(inbox), files_per_batch=1))
        )

    # The lines are synthetic, and one is deliberately truncated.
    write_lines(inbox / "2007.txt", ["STN", "1 0 20070101 10 1", "1 0 2007"])
    assert run_job() == [("CA", 1, 1, 10.0)]
    write_lines(inbox / "2006.txt", ["1 0 20060101 50 3"])
    with stopping_at_commit(1), pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    assert run_job() == run_job() == [("CA", 1, 2, 40.0)]
