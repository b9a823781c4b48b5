"""Command-line interface. Every command exits with status 0 on success and 1 on failure."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from isotherm.catalog import discover_queries
from isotherm.operators.parsing import parse_stations
from isotherm.plans.ingest.raw_files import LastReadings, LoadedReadings, validate_files
from isotherm.plans.report.from_files import run_report, run_report_with_quarantine
from isotherm.schema import DEFAULT_COUNTRY
from isotherm.session import create_job_session
from isotherm.sources.files import require_path_absent
from isotherm.sources.tables import read_table
from isotherm.sources.text import scan_stations
from isotherm.sources.workspace import temporary_results
from isotherm.streaming.alerts import RecordHighs, StationOutages
from isotherm.streaming.job import StreamingJob, watch_feed, watch_lines
from isotherm.streaming.landing import DailyStateMeans, FeedLanding
from isotherm.streaming.reports import AllReadingsReport, LastReadingReport

_FEED_JOBS = ("land", "last-reading-report", "daily-means", "record-highs", "outages")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (OSError, ValueError, PySparkException, Py4JError) as error:
        print(f"isotherm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "isotherm", description="Weather-station analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    report = add_command("report", _report)
    report.add_argument(
        "--readings", nargs="+", required=True, help="files, the oldest first"
    )
    report.add_argument(
        "--stations", required=True, help="a station file or a folder of them"
    )
    report.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    report.add_argument("--country", default=DEFAULT_COUNTRY)
    report.add_argument(
        "--quarantine", action="store_true", help="set bad lines aside and go on"
    )

    add_command("validate", _validate).add_argument(
        "readings", nargs="+", help="raw reading files"
    )

    load = add_command("load", _load)
    load.add_argument("readings", nargs="+", help="raw reading files")
    load.add_argument("--store", required=True, help="the folder of the stored tables")
    load.add_argument(
        "--last-only", action="store_true", help="keep one reading per station"
    )

    feed = add_command("watch-feed", _watch_feed)
    feed.add_argument("job", choices=_FEED_JOBS)
    feed.add_argument("--data", required=True, help="the folder of the input tables")
    files = add_command("watch-files", _watch_files)
    files.add_argument(
        "--stations", required=True, help="a station file or a folder of them"
    )
    for watch in (feed, files):
        watch.add_argument(
            "--inbox", required=True, help="the folder in which files appear"
        )
        watch.add_argument(
            "--store", required=True, help="the job's folder; reuse it to resume"
        )
        watch.add_argument("--country", default=DEFAULT_COUNTRY)
        watch.add_argument(
            "--interval", help="such as '5 minutes'; by default catch up and stop"
        )

    add_command("list", _list_queries)
    run = add_command("run", _run_query)
    run.add_argument(
        "query", choices=discover_queries(), metavar="query", help="a name from 'list'"
    )
    run.add_argument("--data", required=True, help="the folder of the input tables")
    run.add_argument("--output", required=True, help="a folder that does not exist yet")
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    return create_job_session(f"isotherm {args.command}")


def _report(args: argparse.Namespace) -> None:
    """Write the state and month report from raw text files."""
    report_fn = run_report_with_quarantine if args.quarantine else run_report
    report_fn(
        _create_session(args), args.readings, args.stations, args.output, args.country
    )


def _validate(args: argparse.Namespace) -> None:
    """Count the lines of reading files by verdict, and show the first of each."""
    spark = _create_session(args)
    with temporary_results(spark):
        for row in sorted(validate_files(spark, args.readings).collect()):
            print(*row, sep="\t")


def _load(args: argparse.Namespace) -> None:
    """Load reading files into a stored table."""
    if args.last_only:
        last_readings = LastReadings(_create_session(args), args.store)
        for path in args.readings:
            last_readings.load(path)
    else:
        LoadedReadings(_create_session(args), args.store).load(args.readings)


def _watch_feed(args: argparse.Namespace) -> None:
    """Run a live job over the feed's Parquet files."""
    spark = _create_session(args)
    _build_feed_job(spark, args).start(
        watch_feed(spark, args.inbox), args.interval
    ).awaitTermination()


def _build_feed_job(spark: SparkSession, args: argparse.Namespace) -> StreamingJob:
    if args.job == "land":
        return FeedLanding(spark, args.store)
    if args.job == "outages":
        return StationOutages(spark, args.store)
    if args.job == "record-highs":
        job = RecordHighs(spark, args.store)
        job.start_from(read_table(spark, args.data, "readings"))
        return job
    job_class = DailyStateMeans if args.job == "daily-means" else LastReadingReport
    return job_class(read_table(spark, args.data, "stations"), args.store, args.country)


def _watch_files(args: argparse.Namespace) -> None:
    """Keep all-readings means current as raw reading files arrive."""
    spark = _create_session(args)
    stations = parse_stations(scan_stations(spark, args.stations))
    job = AllReadingsReport(stations, args.store, args.country)
    job.start(watch_lines(spark, args.inbox), args.interval).awaitTermination()


def _list_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and write its result as Parquet."""
    spark = _create_session(args)
    query = discover_queries()[args.query]
    require_path_absent(spark, args.output)
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    with temporary_results(spark):
        query(spark, args.data, **options).write.parquet(f"{args.output}/result")
