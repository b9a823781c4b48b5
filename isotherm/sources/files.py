"""File system utilities for any storage supported by the session's Hadoop configuration."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, omitting an empty authority. Does not access the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString().replace(":///", ":/", 1)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_file_metadata(spark: SparkSession, path: str) -> dict[str, str | int]:
    """Return the path, size and modification time used to fingerprint a file or directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    return {
        "path": path,
        "bytes": fs.getContentSummary(hadoop_path).getLength(),
        "modified": fs.getFileStatus(hadoop_path).getModificationTime(),
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Return the content of a small metadata file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file."""
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    staging_path = _make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _commit_staged_path(spark, staging_path, path)


@contextmanager
def new_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``path`` if the block succeeds.

    Fails before any work is done if ``path`` already exists. On failure, the staging directory
    created by this call is deleted, so ``path`` never contains partial output.
    """
    require_path_absent(spark, path)
    staging_path = _make_staging_path(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_path
        _commit_staged_path(spark, staging_path, path)
    except BaseException:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique scratch directory under ``parent`` and delete it on exit."""
    scratch_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def _make_staging_path(path: str) -> str:
    """Return a unique sibling of ``path`` that is hidden from readers of the parent directory."""
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )


def _commit_staged_path(spark: SparkSession, draft: str, path: str) -> None:
    require_path_absent(spark, path)
    fs, source = _resolve_hadoop_path(spark, draft)
    _, target = _resolve_hadoop_path(spark, path)
    if not fs.rename(source, target):
        raise OSError(f"could not rename {draft} to {path}")
