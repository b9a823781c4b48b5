"""Distribute this package so that Python workers in any session can import it."""

import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark.sql import SparkSession

from isotherm.sources.files import write_new_bytes
from isotherm.sources.workspace import get_shared_folder

_shipped_applications = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Jobs call this before running package code in tasks, so executors do not need it installed.
    """
    sc = spark.sparkContext
    if sc in _shipped_applications:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    path = f"{get_shared_folder(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
    write_new_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_applications.add(sc)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
