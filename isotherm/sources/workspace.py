"""Storage for intermediate results that lets jobs survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from isotherm.session import session_setting
from isotherm.sources.files import scratch_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate results.

    It may be unset only in local mode, which uses a temporary directory deleted when Python exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_folder().name}"


@cache
def _get_local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="isotherm-", ignore_cleanup_errors=True)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, without creating it."""
    return f"{_temporary_folder.get() or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results from the shared directory on exit.

    Intended for jobs that write their own outputs: the block's DataFrames must not be used later.
    """
    with scratch_folder(spark, get_shared_folder(spark)) as scratch_dir:
        token = _temporary_folder.set(scratch_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection.

    A job that materializes each step then only needs enough disk for its largest step.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def save_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Raise if ``path`` already exists."""
    df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, truncating its lineage.

    Unlike a cache, the table survives executor loss. It also gives the planner accurate size
    statistics, so later joins broadcast it exactly when it is small enough.
    """
    return save_table(df, make_scratch_path(df.sparkSession, prefix), partition_by)


@contextmanager
def kept_in_place(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly persist ``df`` to executor disks and unpersist it on exit.

    Unlike writing a table, this preserves partitioning, so joins and windows on the partition
    keys avoid another shuffle. Spark recomputes partitions lost with an executor. Materialize any
    result that is needed after the block.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only knows the output partitioning once the cache is populated.
        df.count()
        yield df
    finally:
        df.unpersist()
