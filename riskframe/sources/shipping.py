"""Distribute this library to the executors so it does not have to be installed on them."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from riskframe.sources.folders import create_scratch_folder, write_bytes

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_to: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and make it importable on current and future executors, once per SparkContext."""
    with _lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files(_PACKAGE_NAME), _PACKAGE_NAME
            ):
                archive.writestr(name, source)
        path = f"{create_scratch_folder(spark, 'code')}/{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
