"""Utilities for the cluster's shared file system.

All access uses the Hadoop FileSystem API, so paths can point to HDFS, an object store or a local
disk. Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions can fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = Path(tempfile.mkdtemp(prefix="riskframe-")).as_uri()
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.deleteOnExit(path)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a folder from :func:`create_scratch_folder` and delete it when the context exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = _get_fs_and_path(spark, folder)
        file_system.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so plans that reuse it do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as this library's output, raising ``FileExistsError`` if it is unmarked and not empty.

    Writers call this first, so a rerun can overwrite previous or partial output, but a wrong path
    never overwrites an input table or other unrelated files.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    file_system, marker = _get_fs_and_path(spark, f"{parent}{slash}.{name}.riskframe")
    if not file_system.exists(marker):
        if list_names(spark, path):
            raise FileExistsError(
                f"{path} holds files that were not written by this library; choose another folder"
            )
        file_system.create(marker).close()


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it back."""
    claim_output_path(df.sparkSession, path)
    writer = df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder and its subfolders."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def list_completed_outputs(
    spark: SparkSession, folder: str, glob: str = "*"
) -> list[str]:
    """Return the sorted names of the subfolders that match ``glob`` and contain a ``_SUCCESS`` marker."""
    file_system, pattern = _get_fs_and_path(
        spark, f"{escape_glob(folder)}/{glob}/{SUCCESS_MARKER}"
    )
    return sorted(
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, in milliseconds since the epoch."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, millis, -1)


def write_json_record(spark: SparkSession, path: str, record: Any) -> None:
    """Write a small JSON record."""
    write_bytes(spark, path, json.dumps(record).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so readers never see a partial write."""
    file_system, target_path = _get_fs_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"Could not create {path}; it may exist already")


def read_json_record(spark: SparkSession, path: str) -> Any:
    """Read a record written by :func:`write_json_record`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
