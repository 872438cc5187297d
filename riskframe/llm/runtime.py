"""Spark helpers for the corpus operators: materialized tables that survive executor loss, and Arrow UDF wrappers."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import session_settings
from riskframe.sources.folders import create_scratch_folder
from riskframe.sources.shipping import ship_library

BATCH_BYTES = 2 * 2**20
# Smaller groups free too little memory to be worth releasing to the OS.
_LARGE_GROUP_BYTES = 4 * 2**20

# One value per output column: an Arrow array, a NumPy array or a list.
Columns = Iterable[object]

# A single row can hold megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def save(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as a new Parquet table in shared storage and clean up its shuffle files.

    The table has the same lifetime as ``folder``; by default, it lasts until the application ends.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark, 'corpus')}/{uuid.uuid4().hex}"
    with shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than at garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus, avoiding a broadcast or sort.

    Spark would otherwise plan the join from the compressed size, which can be 1/30 of the in-memory size.
    """
    return df.hint("shuffle_hash")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest hashes, ordered by hash.

    Prefilters on a threshold derived from the row count, so the sort task receives only about ``2 * max_rows`` rows.
    """
    row_hash = xxhash64(*df.columns)
    max_hash = min(2**64, 2**65 * max_rows // max(df.count(), 1)) - 2**63 - 1
    return df.where(row_hash <= max_hash).orderBy(row_hash).limit(max_rows)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, each limited to ``batch_bytes`` of ``text`` plus at most one row."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from (
                func(batch[row_slice])
                for row_slice in slice_by_size(sizes, batch_bytes)
            )

    return map_partitions(df, process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns plain columns. The caller must bound the group size."""
    ship_library(groups.session)
    arrow_schema = _arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])
        if group.nbytes > _LARGE_GROUP_BYTES:
            release_freed_memory()
        return result

    return groups.applyInArrow(process_group, schema)


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the OS.

    Spark reuses Python workers across tasks, so a worker's peak usage would otherwise count against executor memory
    in all later stages, including those that run no Python.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Transpose rows into the columns that the ``map_`` functions expect."""
    return zip(*rows)


def to_arrow_stream(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as an Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_arrow_stream(stream: bytes | pa.NativeFile) -> pa.RecordBatch:
    """Deserialize a record batch written by :func:`to_arrow_stream`, without copying."""
    return pa.ipc.open_stream(stream).read_next_batch()


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence into contiguous slices, each totalling less than ``target_size`` plus its last item's size."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns) or [[] for _ in arrow_schema], schema=arrow_schema
    )
