"""Build the state-month report directly from raw text files.

Both jobs scan the readings once and publish their output directory only when it is complete.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from isotherm.concurrency import run_concurrently
from isotherm.operators.aggregates import last_per_key
from isotherm.operators.filters import filter_eligible_stations, rejected_rows
from isotherm.operators.joins import join_stations
from isotherm.operators.parsing import (
    READING_HEADER,
    drop_header_lines,
    layout_defect,
    parse_readings,
    parse_stations,
    split_reading_lines,
    value_defect,
)
from isotherm.plans.report.from_tables import (
    label_report,
    compute_region_month_means,
    compute_report,
    compute_station_month_totals,
)
from isotherm.schema import DEFAULT_COUNTRY, MEASURES
from isotherm.sources import files
from isotherm.sources.text import scan_readings, scan_stations, write_report
from isotherm.sources.workspace import materialize, temporary_results

# Input files for the closed years covered by the standard report.
CLOSED_YEAR_FILES = ("2006.txt", "2007.txt", "2008.txt", "2009.txt")

_INPUTS_MANIFEST = "inputs.json"


def run_report(
    spark: SparkSession,
    reading_paths: Sequence[str],
    station_path: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
) -> None:
    """Write a country's ``report``, and the joined rows ``rejected`` as non-numeric, to ``output``.

    Later paths override earlier ones. The job fails, leaving no output, if ``output`` exists,
    an input is missing, any reading line is malformed or a reported month is not 1 to 12.
    """
    with files.new_output(spark, output) as staging_dir, temporary_results(spark):
        stations = filter_eligible_stations(
            parse_stations(scan_stations(spark, station_path)), country
        )
        readings = parse_readings(scan_readings(spark, reading_paths))
        latest = materialize(
            last_per_key(readings, ["station_id"]).drop("seq"), "last-readings"
        )

        means = compute_region_month_means(
            stations, compute_station_month_totals(latest)
        )
        rejected = rejected_rows(join_stations(stations, latest), *MEASURES)
        run_concurrently(
            spark,
            lambda: write_report(label_report(means), f"{staging_dir}/report"),
            lambda: rejected.write.parquet(f"{staging_dir}/rejected"),
        )


def run_report_with_quarantine(
    spark: SparkSession,
    reading_paths: Sequence[str],
    station_path: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
) -> None:
    """Write ``report`` under ``output``, routing invalid lines to ``quarantine`` alongside it.

    The quarantine holds ``file_name, line, reason`` for every malformed line, and for the last
    line of a reported station if its measures or month are invalid. The job is safe to retry:
    completed output from the same inputs is left unchanged; any other existing output is an error.
    """
    manifest = {
        "readings": [files.get_file_metadata(spark, path) for path in reading_paths],
        "stations": files.get_file_metadata(spark, station_path),
        "country": country,
    }
    manifest_path = f"{output}/{_INPUTS_MANIFEST}"
    if (
        files.exists(spark, manifest_path)
        and json.loads(files.read_text(spark, manifest_path)) == manifest
    ):
        return

    with files.new_output(spark, output) as staging_dir, temporary_results(spark):
        stations = filter_eligible_stations(
            parse_stations(scan_stations(spark, station_path)), country
        )
        lines = drop_header_lines(scan_readings(spark, reading_paths), READING_HEADER)
        selected = materialize(_select_last_and_malformed_lines(lines), "last-lines")
        malformed = selected.where("malformed")
        latest = selected.where(~col("malformed"))
        eligible_ids = stations.select("station_id").distinct()
        invalid_readings = latest.where(col("reason").isNotNull()).join(
            eligible_ids, "station_id"
        )

        quarantine = malformed.unionByName(invalid_readings).select(
            "file_name", "line", "reason"
        )
        run_concurrently(
            spark,
            lambda: write_report(
                compute_report(stations, latest), f"{staging_dir}/report"
            ),
            lambda: quarantine.write.parquet(f"{staging_dir}/quarantine"),
        )
        files.write_new_text(
            spark, f"{staging_dir}/{_INPUTS_MANIFEST}", json.dumps(manifest)
        )


def _select_last_and_malformed_lines(lines: DataFrame) -> DataFrame:
    """Keep each station's last well-formed line and every malformed one, with any ``reason``."""
    # Each malformed line gets a unique grouping key, so one pass over the files finds both kinds.
    parsed = split_reading_lines(lines).withColumn(
        "own_group", when(layout_defect().isNotNull(), col("seq"))
    )
    return (
        last_per_key(parsed, ["station_id", "own_group"])
        .withColumn("malformed", col("own_group").isNotNull())
        .withColumn("reason", coalesce(layout_defect(), value_defect()))
        .drop("own_group", "seq")
    )
