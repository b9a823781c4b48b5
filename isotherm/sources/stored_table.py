"""Versioned Parquet tables with atomic, exactly-once commits for incremental jobs."""

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotherm.sources import files

_PARTITION = "part"
_UNPARTITIONED = ""

# A batch ID is either a name or a (series name, monotonically increasing number) pair.
BatchId = str | tuple[str, int]


class _Version(NamedTuple):
    number: int
    batches: dict[str, int]
    folders: dict[str, list[str]]


class StoredTable:
    """A table of immutable Parquet directories tracked by versioned manifests.

    A commit writes new directories and then publishes the next manifest, so it is atomic for
    readers and may be computed from the data it replaces. Commits with a ``batch`` ID are
    idempotent: the ID is recorded in the same manifest and retries are skipped. Only the highest
    number of each series is kept. Files are never deleted. Concurrent writers are not supported.

    ``partition_by`` is a non-null, low-cardinality expression that lets reads and writes target
    specific partitions, identified by their values as strings. With dozens of partitions, set
    ``gather`` to rebalance rows before writing, so that not every task writes to every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        partition_by: Column | None = None,
        gather: bool = False,
    ) -> None:
        self._spark = spark
        self._gather = gather
        self._path = path
        self._schema = StructType.fromDDL(schema_ddl)
        self._partition_by = (
            None if partition_by is None else partition_by.cast("string")
        )
        self._seen = _Version(0, {}, {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current snapshot, which is empty if the table has never been written."""
        paths = [
            f"{self._path}/{data_dir}"
            for partition, data_dirs in self._latest().folders.items()
            if partitions is None or partition in partitions
            for data_dir in data_dirs
        ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def has_batch(self, batch: BatchId) -> bool:
        """Return whether this batch, or a later one in its series, has been committed."""
        name, number = _normalize_batch_id(batch)
        return self._latest().batches.get(name, number - 1) >= number

    def batch_number(self, name: str) -> int | None:
        """Return the last committed batch number for ``name``, if any."""
        return self._latest().batches.get(name)

    def partitions(self) -> list[str]:
        """Return the partitions that contain rows."""
        return list(self._latest().folders)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch, replaced=())

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions (default: the whole table) with ``df``."""
        self._commit(df, batch, replaced=partitions)

    def compact(self, partitions: Collection[str], max_dirs: int = 8) -> None:
        """Compact any of the given partitions that span more than ``max_dirs`` directories."""
        partition_dirs = self._latest().folders
        fragmented = [
            name for name in partitions if len(partition_dirs.get(name, [])) > max_dirs
        ]
        if fragmented:
            self.replace(self.read(fragmented), partitions=fragmented)

    def unused_folders(self) -> list[str]:
        """Return the data directories not referenced by the current version, for cleanup."""
        current_dirs = self._latest().folders.values()
        referenced = {path.split("/")[1] for paths in current_dirs for path in paths}
        dir_names = files.list_names(self._spark, f"{self._path}/data")
        return [
            f"{self._path}/data/{name}" for name in dir_names if name not in referenced
        ]

    def _latest(self) -> _Version:
        """Return the latest version, listing the manifests only if no version is cached."""
        version = self._seen.number
        if version == 0:
            manifest_names = files.list_names(self._spark, f"{self._path}/versions")
            version = (
                int(manifest_names[-1].removesuffix(".json")) if manifest_names else 0
            )
        while files.exists(self._spark, self._version_path(version + 1)):
            version += 1
        if version != self._seen.number:
            manifest_json = files.read_text(self._spark, self._version_path(version))
            self._seen = _Version(**json.loads(manifest_json))
        return self._seen

    def _version_path(self, version: int) -> str:
        return f"{self._path}/versions/{version:012d}.json"

    def _commit(
        self, df: DataFrame, batch: BatchId | None, replaced: Collection[str] | None
    ) -> None:
        if batch is not None and self.has_batch(batch):
            return
        current = self._latest()
        retained = (
            []
            if replaced is None
            else [name for name in current.folders if name not in replaced]
        )
        partition_dirs = {
            partition: list(current.folders[partition]) for partition in retained
        }
        for partition, data_dir in self._write(df).items():
            partition_dirs.setdefault(partition, []).append(data_dir)
        batches = (
            current.batches
            if batch is None
            else current.batches | dict([_normalize_batch_id(batch)])
        )
        updated = _Version(current.number + 1, batches, partition_dirs)
        files.write_new_text(
            self._spark,
            self._version_path(updated.number),
            json.dumps(updated._asdict()),
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new data directory and return each partition's relative path."""
        data_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self._path}/{data_dir}"
        df = df.select(self._schema.names).to(self._schema)
        if self._partition_by is None:
            df.write.parquet(path)
            return {_UNPARTITIONED: data_dir}
        df = df.withColumn(_PARTITION, self._partition_by)
        df = df.hint("rebalance", _PARTITION) if self._gather else df
        df.write.partitionBy(_PARTITION).parquet(path)
        return {
            unquote(name.removeprefix(f"{_PARTITION}=")): f"{data_dir}/{name}"
            for name in files.list_names(self._spark, path)
        }


def _normalize_batch_id(batch: BatchId) -> tuple[str, int]:
    return (batch, 0) if isinstance(batch, str) else batch
