"""Grouped sums over billions of short integer rows, shuffled in compressed blocks.

A *tally* is a DataFrame with ``shard`` and ``block`` columns. A block is a matrix of key columns followed by value
columns to sum, and keys are sharded by the top bits of their hash. This takes about six bytes per n-gram, a
fraction of a Spark row. Each task pre-aggregates its rows before the shuffle, which avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from riskframe.llm.runtime import Columns, map_groups
from riskframe.llm.words import hash_rows, run_starts

SCHEMA = "shard long, block binary"
# A task emits at most 2^FAN_OUT_BITS blocks, so that blocks stay large. More shards require additional shuffles.
FAN_OUT_BITS = 10

_MAX_BUFFERED_ROWS = 2**20


def deal(matrix: np.ndarray, n_keys: int, bits: int) -> Columns:
    """Sum a matrix by key and hash-partition it into ``2**bits`` shards, returning one block per non-empty shard."""
    hashes, matrix = sum_by_key(matrix, n_keys)
    shards = top_bits(hashes, bits)
    starts = run_starts(shards)
    return shards[starts], [encode(block) for block in np.split(matrix, starts)[1:]]


def finish(
    tally: DataFrame,
    n_keys: int,
    bits: int,
    process_shard: Callable[[int, np.ndarray, np.ndarray], tuple],
    schema: str,
    fan_out_bits: int = FAN_OUT_BITS,
) -> DataFrame:
    """Sum each shard by key, sort it by hash and return one row per shard: ``process_shard(shard, hashes, matrix)``.

    The tally must already be partitioned on the top ``min(bits, fan_out_bits)`` hash bits.
    """

    def make_partitioner(new_bits: int) -> Callable[[pa.Table], Columns]:
        return lambda group: deal(_merge_blocks(group, n_keys), n_keys, new_bits)

    def finalize_shard(group: pa.Table) -> Columns:
        row = process_shard(
            group["shard"][0].as_py(), *sum_by_key(_merge_blocks(group, n_keys), n_keys)
        )
        return [[value] for value in row]

    for current_bits in range(fan_out_bits, bits, fan_out_bits):
        salted = tally.withColumn(
            "salt", pmod(xxhash64("block"), lit(2 ** (bits - current_bits)))
        )
        tally = map_groups(
            salted.groupBy("shard", "salt"),
            make_partitioner(min(current_bits + fan_out_bits, bits)),
            SCHEMA,
        )
    return map_groups(tally.groupBy("shard"), finalize_shard, schema)


def iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the shard id and decoded matrix for each row of a tally."""
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            yield shard.as_py(), decode(block.as_py())


def sum_by_key(matrix: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct keys and one summed row per key."""
    hashes = hash_rows(matrix.T[:n_keys])
    order = np.argsort(hashes)
    hashes = hashes[order]
    matrix = matrix.take(order, axis=0)
    starts = run_starts(hashes)
    sums = np.add.reduceat(matrix[:, n_keys:], starts, dtype=np.uint64)
    result_dtype = np.result_type(matrix, np.min_scalar_type(sums.max(initial=0)))
    summed = matrix.take(starts, axis=0).astype(result_dtype, copy=False)
    summed[:, n_keys:] = sums
    return hashes[starts], summed


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the ``bits`` most significant bits of each hash as an integer."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).view(np.int64)


def encode(matrix: np.ndarray) -> bytes:
    """Compress a matrix of unsigned integers. It is transposed into byte planes first, as most bytes are zero."""
    planes = np.ascontiguousarray(matrix).view(np.uint8).T
    return bytes([matrix.itemsize, matrix.shape[1]]) + zstandard.compress(
        np.ascontiguousarray(planes), 1
    )


def decode(block: bytes) -> np.ndarray:
    """Decompress a block produced by :func:`encode` into a matrix."""
    planes = np.frombuffer(zstandard.decompress(block[2:]), np.uint8).reshape(
        block[0] * block[1], -1
    )
    return np.ascontiguousarray(planes.T).view(f"<u{block[0]}")


def _merge_blocks(group: pa.Table, n_keys: int) -> np.ndarray:
    """Decode and concatenate a group's blocks, summing by key whenever the row buffer exceeds its limit."""
    matrices, n_buffered = [], 0
    for block in group["block"]:
        matrices.append(decode(block.as_py()))
        n_buffered += len(matrices[-1])
        if n_buffered > _MAX_BUFFERED_ROWS:
            matrices = [sum_by_key(np.concatenate(matrices), n_keys)[1]]
            n_buffered = 0
    return np.concatenate(matrices)
