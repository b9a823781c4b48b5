"""Helpers for raw files archived as tables of ``file_name, line_no, line``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from isotherm.functions.text import before_tab
from isotherm.sources.files import list_names
from isotherm.sources.text import get_file_name
from isotherm.sources.workspace import make_scratch_path


def as_reading_lines(archive_df: DataFrame) -> DataFrame:
    """Add a ``seq`` sort key to archived lines, as ``scan_readings`` does for text files."""
    return archive_df.withColumn("seq", struct("file_name", "line_no"))


def as_station_lines(archive_df: DataFrame) -> DataFrame:
    """Truncate archived lines at the first tab, as ``scan_stations`` does for text files."""
    return archive_df.withColumn("line", before_tab(col("line")))


def restore_folder(archive_df: DataFrame) -> str:
    """Write archived lines as text to a new shared scratch directory and return its path.

    Each file becomes a subdirectory of ordered part files, so large files can span many tasks.
    """
    output_dir = make_scratch_path(archive_df.sparkSession, "restored-files")
    (
        archive_df.orderBy("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .text(output_dir)
    )
    return output_dir


def restore_files(
    archive_df: DataFrame, file_names: Sequence[str] | None = None
) -> list[str]:
    """Restore the given files (default: all, sorted by name) and return their paths."""
    if file_names is not None:
        archive_df = archive_df.where(col("file_name").isin(*file_names))
    output_dir = restore_folder(archive_df)
    entries = list_names(archive_df.sparkSession, output_dir)
    paths_by_name = {get_file_name(entry): f"{output_dir}/{entry}" for entry in entries}
    requested_names = sorted(paths_by_name) if file_names is None else file_names
    missing_names = [name for name in requested_names if name not in paths_by_name]
    if missing_names:
        raise FileNotFoundError(f"the line archive lacks {', '.join(missing_names)}")
    return [paths_by_name[name] for name in requested_names]
