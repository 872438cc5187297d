"""Read-only lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

A table has one file per shard. The top bits of a hash select the shard and the next bits select a slot in its
directory, so only 32 further bits are stored per entry, for a false positive rate of about three in 10^9
lookups. A *wide* table stores all bits. Identical rows of counts are deduplicated by dictionary encoding.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned

from riskframe.llm.runtime import from_arrow_stream, shuffle_cleanup, to_arrow_stream
from riskframe.llm.tallies import top_bits
from riskframe.llm.words import hash_rows, lengths_to_offsets, run_starts
from riskframe.sources.folders import get_folder_size, qualify_path

LookUp = Callable[[np.ndarray], np.ndarray]

_ENTRIES_PER_SLOT = 16


def serialize_shard(
    hashes: np.ndarray, values: np.ndarray, shard_bits: int, wide: bool = False
) -> bytes:
    """Serialize one shard's sorted hashes and their rows as an Arrow stream with one list column per array."""
    slot_bits = (len(hashes) // _ENTRIES_PER_SLOT).bit_length()
    slots, keys = _split_hashes(
        hashes, shard_bits, slot_bits, np.dtype(np.uint64 if wide else np.uint32)
    )
    encoded = pa.array(hash_rows(values.T)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.zeros(len(encoded.dictionary), np.int64)
    row_by_code[codes] = np.arange(len(codes))
    arrays = {
        "directory": lengths_to_offsets(
            np.bincount(slots, minlength=2**slot_bits)
        ).astype(np.uint32),
        "keys": keys,
        "codes": codes.astype(np.min_scalar_type(len(row_by_code) - 1)),
        "values": values[row_by_code].astype(np.int64).ravel(),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return to_arrow_stream(pa.record_batch(columns))


@dataclass(frozen=True)
class HashTable:
    """A uniquely named table of ``n_bytes`` across ``2**shard_bits`` files, with ``n_values`` counts per entry."""

    name: str
    shard_bits: int
    n_values: int
    n_bytes: int

    @classmethod
    def write(
        cls, shards: DataFrame, folder: str, prefix: str, shard_bits: int, n_values: int
    ) -> HashTable:
        """Write each (``shard``, ``content``) row as its own file under a new subfolder."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        # The text writer preserves raw bytes and commits tasks safely. Its newline lands after the end of the stream.
        writer = shards.select(
            "shard", col("content").cast("string")
        ).write.partitionBy("shard")
        with shuffle_cleanup(shards.sparkSession):
            writer.text(f"{folder}/{name}", "none")
        return cls(
            name,
            shard_bits,
            n_values,
            get_folder_size(shards.sparkSession, f"{folder}/{name}"),
        )

    def files(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the shard files as (``shard``, ``content``) rows. The table must not be empty."""
        files = spark.read.format("binaryFile").load(f"{folder}/{self.name}")
        return files.select(col("shard").cast("long"), "content")

    def shard_of(self, hash_col: Column) -> Column:
        """Return the shard ID for a hash column of type long."""
        return shiftrightunsigned(shiftrightunsigned(hash_col, 1), 63 - self.shard_bits)

    def search(
        self, shard: pa.RecordBatch, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search a shard for hashes that map to it. Return a mask of those found, and their rows."""
        directory, keys, codes, values = (
            array.values.to_numpy() for array in shard.columns
        )
        slots, query_keys = _split_hashes(
            hashes, self.shard_bits, (len(directory) - 1).bit_length() - 1, keys.dtype
        )
        positions = directory.take(slots).astype(np.int64)
        ends = directory.take(slots + 1).astype(np.int64)
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + (2**bit - 1)
            positions += (
                (probes < ends) & (keys.take(probes, mode="clip") < query_keys)
            ) * 2**bit
        is_found = (positions < ends) & (
            keys.take(positions, mode="clip") == query_keys
        )
        return is_found, values.reshape(-1, self.n_values).take(
            codes.take(positions[is_found]), axis=0
        )

    def reader(self, spark: SparkSession, folder: str) -> LookUp:
        """Return a lookup function for use in tasks that maps each hash to its row, or to zeros if it is missing.

        A mounted folder is memory-mapped in place, so only the pages accessed are read. Spark first copies a
        table in remote storage to each executor's disk, so the caller should check ``n_bytes``.
        """
        uri = qualify_path(spark, f"{folder}/{self.name}")
        if uri.startswith("file:"):
            return lambda hashes: self._look_up(Path(uri.removeprefix("file:")), hashes)
        spark.sparkContext.addFile(uri, recursive=True)
        return lambda hashes: self._look_up(Path(SparkFiles.get(self.name)), hashes)

    def _look_up(self, folder: Path, hashes: np.ndarray) -> np.ndarray:
        if not folder.is_dir():
            raise FileNotFoundError(f"This executor cannot see {folder}")
        shard_ids = top_bits(hashes, self.shard_bits).astype(
            np.min_scalar_type(2**self.shard_bits - 1)
        )
        order = np.argsort(shard_ids, kind="stable")
        rows = np.zeros((len(hashes), self.n_values), np.int64)
        for query_indices in np.split(order, run_starts(shard_ids[order]))[1:]:
            for file in (folder / f"shard={shard_ids[query_indices[0]]}").glob(
                "part-*"
            ):
                with pa.memory_map(str(file)) as mapped:
                    is_found, found_rows = self.search(
                        from_arrow_stream(mapped), hashes[query_indices]
                    )
                rows[query_indices[is_found]] = found_rows
        return rows


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, slot_bits: int, key_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    remaining_bits = hashes << np.uint64(shard_bits)
    keys = (
        remaining_bits << np.uint64(slot_bits) >> np.uint64(64 - 8 * key_type.itemsize)
    )
    return top_bits(remaining_bits, slot_bits), keys.astype(key_type)
