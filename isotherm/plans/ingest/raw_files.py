"""Validate raw reading files and load them into tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, sequence, when

from isotherm.concurrency import run_concurrently
from isotherm.operators.aggregates import last_per_key
from isotherm.operators.parsing import (
    READING_HEADER,
    drop_header_lines,
    layout_defect,
    parse_readings,
    split_reading_lines,
    value_defect,
)
from isotherm.sources import files
from isotherm.sources.stored_table import StoredTable
from isotherm.sources.text import (
    number_rows_per_split,
    get_file_name,
    number_lines,
    pin_scan_partitioning,
    scan_readings,
    split_sizes,
    with_positions,
)
from isotherm.sources.workspace import materialize, temporary_results


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the line count and first ``line_no`` for each file and validation result."""
    header = when(col("line").contains(READING_HEADER), "header")
    verdict = coalesce(header, layout_defect(), value_defect(), lit("ok"))
    return (
        split_reading_lines(lines)
        .groupBy("file_name", verdict.alias("verdict"))
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def validate_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Apply ``validate_lines`` to files that have not been archived."""
    lines = number_lines(scan_readings(spark, paths))
    return validate_lines(lines.withColumnRenamed("position", "line_no"))


class LoadedReadings:
    """A table of raw readings with their input order, plus a quarantine for malformed lines."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.readings = StoredTable(
            spark,
            f"{path}/readings",
            "file_name string, position bigint, station_id string, wban string, "
            "obs_date string, temp string, obs_count string",
            partition_by=col("file_name"),
        )
        self.quarantine = StoredTable(
            spark,
            f"{path}/quarantine",
            "file_name string, line string, reason string",
            partition_by=col("file_name"),
        )

    def load(self, paths: Sequence[str]) -> None:
        """Load files, overwriting any existing partitions with the same file names.

        The first pass counts the readings in each split and finds the malformed lines, so the
        second pass can assign row positions as it writes.
        """
        file_names = [get_file_name(path) for path in paths]
        if len(set(file_names)) < len(file_names):
            raise ValueError(f"the files of one load need distinct names: {file_names}")
        lines = scan_readings(self._spark, paths)
        lines = split_reading_lines(drop_header_lines(lines, READING_HEADER))
        well_formed = col("reason").isNull()
        lines = number_rows_per_split(
            lines.withColumn("reason", layout_defect()), well_formed
        )
        with temporary_results(self._spark), pin_scan_partitioning(self._spark):
            malformed_line = when(~well_formed, col("line")).alias("line")
            sizes = materialize(
                split_sizes(lines, "reason", malformed_line), "split-sizes"
            )
            numbered = with_positions(
                lines.where(well_formed), sizes.where(well_formed)
            )
            copy_index = explode(sequence(lit(1), "rows"))
            malformed = sizes.where(~well_formed).withColumn("copy", copy_index)
            run_concurrently(
                self._spark,
                lambda: self.readings.replace(numbered, partitions=file_names),
                lambda: self.quarantine.replace(malformed, partitions=file_names),
            )


class LastReadings:
    """An incrementally updated table of each station's last reading, by file name and line."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = StoredTable(
            spark,
            f"{path}/last_readings",
            "station_id string, file_name string, obs_date string, temp string, "
            "obs_count string, lines_seen bigint",
        )

    def load(self, path: str) -> None:
        """Upsert the readings from one file. Files can be loaded in any order.

        Skip a file whose name is already recorded as loaded, or raise ``ValueError`` if its size
        has changed.
        """
        name = get_file_name(path)
        loaded_bytes = self.table.batch_number(name)
        if loaded_bytes is not None and not files.exists(self._spark, path):
            return
        size = files.get_file_metadata(self._spark, path)["bytes"]
        if loaded_bytes == size:
            return
        if loaded_bytes is not None:
            raise ValueError(
                f"{name} had {loaded_bytes} bytes when it was loaded, and has {size}"
            )
        readings = parse_readings(
            scan_readings(self._spark, [path]), skip_malformed=True
        )
        updates = last_per_key(
            readings.drop("wban"), ["station_id"], lines_seen=count("*")
        )
        combined = self.table.read().unionByName(updates.drop("seq"))
        merged = last_per_key(
            combined, ["station_id"], "file_name", lines_seen=F.sum("lines_seen")
        )
        self.table.replace(merged, batch=(name, size))
