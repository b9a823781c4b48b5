"""Text I/O for raw reading files, station lists and reports."""

import posixpath
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from isotherm.functions.text import before_tab
from isotherm.session import session_setting
from isotherm.sources import files
from isotherm.sources.workspace import materialize

_MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"
_PARTITION_PREFIX = "file_name="


def get_file_name(path: str) -> str:
    """Return a path's basename, decoding partitions like ``file_name=2006.txt`` to ``2006.txt``."""
    name = posixpath.basename(path.rstrip("/"))
    if name.startswith(_PARTITION_PREFIX):
        return unquote(name.removeprefix(_PARTITION_PREFIX))
    return name


def scan_readings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Load raw reading files in a single scan as ``file_name, seq, line``.

    Each path is a text file or a directory of one file's numbered parts. Raises if a path is
    missing or Spark would skip it as hidden. ``seq`` is a sort key, not a line number: it orders
    lines by path, in the order given, and then by position in the file, regardless of how Spark
    splits and schedules the scan.
    """
    if isinstance(paths, str) or not paths:
        raise ValueError("expected a non-empty list of reading paths")
    lines_df = _scan_text_files(spark, paths)
    # The file listing already fits on the driver, so it is small enough to broadcast.
    file_ranks_df = broadcast(_rank_input_files(spark, paths, lines_df.inputFiles()))
    rank = coalesce("rank", raise_error(concat(lit("unexpected file "), "uri")))
    return (
        lines_df.selectExpr(
            "value AS line",
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS start",
            "monotonically_increasing_id() AS row",
        )
        .join(file_ranks_df, "uri", "left")
        .withColumn("split", struct(rank.alias("rank"), "start"))
        .select("file_name", struct("split", "row").alias("seq"), "line")
    )


def _scan_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    paths_by_uri = {
        files.get_qualified_uri(spark, path): files.escape_glob(path) for path in paths
    }
    return spark.read.text(list(paths_by_uri.values()), recursiveFileLookup=True)


def _rank_input_files(
    spark: SparkSession, paths: Sequence[str], input_files: list[str]
) -> DataFrame:
    """Return ``uri, rank, file_name`` for the input files, ranked in input order."""
    uris = [files.get_qualified_uri(spark, path) for path in paths]
    parts_by_uri = {uri: [] for uri in uris}
    for part in (uri.replace(":///", ":/", 1) for uri in input_files):
        matching_uris = {part, posixpath.dirname(part)} & parts_by_uri.keys()
        if len(matching_uris) != 1:
            raise ValueError(
                f"{part} lies in several folders of the input, so it has no order"
            )
        parts_by_uri[matching_uris.pop()].append(part)

    ordered_parts = []
    for path, uri in zip(paths, uris):
        if not parts_by_uri[uri]:
            _check_no_skipped_content(spark, path)
        # Sort by length first so that part-99999 precedes part-100000.
        ordered_parts += [
            (part, path)
            for part in sorted(parts_by_uri[uri], key=lambda p: (len(p), p))
        ]
    rows = [
        {"uri": uri_variant, "rank": rank, "file_name": get_file_name(path)}
        for rank, (part, path) in enumerate(ordered_parts)
        for uri_variant in (part, part.replace(":/", ":///", 1))
    ]
    schema = pa.schema(
        {"uri": pa.string(), "rank": pa.int32(), "file_name": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _check_no_skipped_content(spark: SparkSession, path: str) -> None:
    """Raise if a path where Spark found no input files is not empty."""
    if files.get_file_metadata(spark, path)["bytes"]:
        raise ValueError(
            f"{path} would not be read: Spark skips names that start with _ or ."
        )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``seq`` with ``position``, the 1-based row number per file in input order.

    ``lines_df`` must come from ``scan_readings`` and may be filtered or parsed, but not shuffled.
    Rows are numbered within their input partitions and only the per-split counts are sorted, so
    no file has to pass through a single task.
    """
    numbered_df = materialize(
        number_rows_per_split(lines_df, lit(True)), "counted-lines"
    )
    return with_positions(numbered_df, split_sizes(numbered_df))


def number_rows_per_split(lines_df: DataFrame, condition: Column) -> DataFrame:
    """Replace ``seq`` with ``split`` and a sequential ``row`` ID on rows matching ``condition``."""
    row_id = when(condition, monotonically_increasing_id())
    return lines_df.select("*", "seq.split", row_id.alias("row")).drop("seq")


def split_sizes(numbered_df: DataFrame, *extra_group_cols: str | Column) -> DataFrame:
    """Return the row count (``rows``) and maximum row ID (``last_row``) of each split."""
    size_aggs = count("*").alias("rows"), F.max("row").alias("last_row")
    return numbered_df.groupBy("file_name", "split", *extra_group_cols).agg(*size_aggs)


def with_positions(numbered_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Convert ``split`` and ``row`` to the row's ``position`` within its file."""
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offset = F.sum("rows").over(cumulative_window) - col("last_row")
    offsets_df = sizes_df.select("split", offset.alias("offset"))
    other_cols = [
        name
        for name in numbered_df.columns
        if name not in ("file_name", "split", "row")
    ]
    position = (col("row") + col("offset")).alias("position")
    # Safe to broadcast: there is one offset per split, and the driver already holds all splits.
    return numbered_df.join(broadcast(offsets_df), "split").select(
        "file_name", position, *other_cols
    )


def pin_scan_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file scan partitioning stable within the block, even if the executor count changes."""
    min_partitions = (
        spark.conf.get(_MIN_SPLITS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    return session_setting(spark, _MIN_SPLITS_SETTING, str(min_partitions))


def scan_stations(spark: SparkSession, path: str) -> DataFrame:
    """Read a station file or directory tree into a ``line`` column truncated at the first tab."""
    lines_df = _scan_text_files(spark, [path])
    if not lines_df.inputFiles():
        _check_no_skipped_content(spark, path)
    return lines_df.select(before_tab(col("value")).alias("line"))


def write_report(
    report_df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write ``label<TAB>avg_temp`` lines in ``position`` order to a new directory.

    A report has at most twelve rows per state, so it is written as a single file. If
    ``partition_by`` is set, each value of that column gets a subdirectory with one file.
    """
    partition_cols = [partition_by] if partition_by else []
    line = concat_ws("\t", "label", col("avg_temp").cast("string"))
    (
        report_df.repartition(partition_by or 1)
        .sortWithinPartitions(*partition_cols, "position")
        .select(*partition_cols, line.alias("value"))
        .write.mode("errorifexists")
        .partitionBy(*partition_cols)
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a text report as ``position, label, avg_temp``."""
    line_pattern = r"(?s)\A(.*)\t([^\t]*)\z"
    return number_lines(scan_readings(spark, [path])).select(
        col("position").cast("int"),
        regexp_extract("line", line_pattern, 1).alias("label"),
        regexp_extract("line", line_pattern, 2).cast("double").alias("avg_temp"),
    )
