"""Map a function over texts with lookups into hash tables of any size.

Tables up to an empirical size threshold are memory-mapped by every task, which avoids a shuffle. Larger tables
would exceed an executor's disk and page cache, so the lookup keys are shuffled instead: each batch of texts sends
its distinct hashes to the tasks that hold their shards and receives the matching entries. Both strategies produce
the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
)

from riskframe.llm.hash_arrays import HashTable, LookUp
from riskframe.llm.runtime import (
    Columns,
    from_arrow_stream,
    map_groups,
    map_partitions,
    map_texts,
    save,
    to_arrow_stream,
)
from riskframe.llm.words import run_starts
from riskframe.sources.folders import temporary_folder

# About 2,000 shards. With many more, opening shard files would dominate the processing time of a batch.
MAX_MAPPED_BYTES = 4 * 2**30


def map_with_tables(
    texts: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    folder: str,
    steps: Sequence[Sequence[HashTable]],
    batch_bytes: int,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Apply ``func(batch, *lookups)`` to batches of texts, with one lookup for each table in ``steps``.

    The keys that ``func`` looks up in a table may depend only on the batch and on tables from earlier steps. For
    each step with a table larger than ``max_mapped_bytes``, one dry run of ``func`` collects the keys to fetch.
    """
    spark = texts.sparkSession
    tables = [table for step in steps for table in step]
    mmap_lookups = {
        table: table.reader(spark, folder)
        for table in tables
        if table.n_bytes <= max_mapped_bytes
    }
    if len(mmap_lookups) == len(tables):
        return map_texts(
            texts,
            lambda batch: func(batch, *mmap_lookups.values()),
            schema,
            batch_bytes,
        )

    def process_group(group: pa.Table) -> tuple[Columns, list[LookUp]]:
        """Apply ``func`` to a group with one row for the batch's texts and one row per fetched entry."""
        lookups = [
            mmap_lookups.get(table)
            or _PartialLookup(
                group.filter(pc.equal(group["table"], table_id)), table.n_values
            )
            for table_id, table in enumerate(tables)
        ]
        return (
            func(from_arrow_stream(group["texts"].drop_null()[0].as_py()), *lookups),
            lookups,
        )

    def trace_lookups(table_ids: Sequence[int], group: pa.Table) -> Columns:
        _, lookups = process_group(group)
        return (
            [group["batch"][0].as_py()] * len(table_ids),
            table_ids,
            [lookups[i].asked() for i in table_ids],
        )

    with temporary_folder(spark, "look-ups") as temp_dir:
        serialized_df = map_texts(
            texts, lambda batch: [[to_arrow_stream(batch)]], "texts binary", batch_bytes
        )
        # Materialize so that batch IDs stay stable across task retries.
        batch_inputs = save(
            serialized_df.withColumn("batch", monotonically_increasing_id()), temp_dir
        ).selectExpr(
            "*",
            "int(NULL) AS `table`",
            "bigint(NULL) AS hash",
            "cast(NULL AS array<long>) AS counts",
        )
        for step in steps:
            if table_ids := [
                tables.index(table) for table in step if table not in mmap_lookups
            ]:
                request_schema = "batch long, `table` int, hashes array<long>"
                requests = save(
                    map_groups(
                        batch_inputs.groupBy("batch"),
                        partial(trace_lookups, table_ids),
                        request_schema,
                    ),
                    temp_dir,
                )
                for table_id in table_ids:
                    lookup_keys = requests.filter(col("table") == table_id).select(
                        "batch", explode("hashes").alias("hash")
                    )
                    entries = _fetch_entries(
                        lookup_keys, tables[table_id], folder
                    ).withColumn("table", lit(table_id))
                    batch_inputs = batch_inputs.unionByName(
                        save(entries, temp_dir), allowMissingColumns=True
                    )
        return save(
            map_groups(
                batch_inputs.groupBy("batch"),
                lambda group: process_group(group)[0],
                schema,
            )
        )


def _fetch_entries(lookup_keys: DataFrame, table: HashTable, folder: str) -> DataFrame:
    """Return ``batch``, ``hash`` and ``counts`` for each lookup key found in the table.

    Each shard's file is sorted ahead of its lookup keys, which are then streamed, so a task holds one shard at
    a time regardless of key skew. Shards are replicated when there are too few to keep all tasks busy.
    """

    def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_shard, arrays = None, None
        for rows in batches:
            shards = rows["shard"].to_numpy()
            for start, end in pairwise([*run_starts(shards).tolist(), len(rows)]):
                if rows["content"][start].is_valid:
                    current_shard = shards[start]
                    arrays = from_arrow_stream(rows["content"][start].as_py())
                probe_rows = rows[start:end].select(["batch", "hash"]).drop_null()
                if len(probe_rows) and shards[start] == current_shard:
                    is_found, counts = table.search(
                        arrays, probe_rows["hash"].to_numpy().view(np.uint64)
                    )
                    offsets = np.arange(0, counts.size + 1, table.n_values)
                    yield *probe_rows.filter(
                        is_found
                    ).columns, pa.ListArray.from_arrays(offsets, counts.ravel())

    spark = lookup_keys.sparkSession
    n_replicas = math.ceil(
        int(spark.conf.get("spark.sql.shuffle.partitions")) / 2**table.shard_bits
    )
    files = table.files(spark, folder).withColumn(
        "copy", explode(sequence(lit(0), lit(n_replicas - 1)))
    )
    partition_cols = {
        "shard": table.shard_of(col("hash")),
        "copy": pmod(F.hash("batch"), lit(n_replicas)),
    }
    combined_df = files.unionByName(
        lookup_keys.withColumns(partition_cols), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("shard", "copy").sortWithinPartitions(
        "shard", col("content").isNull()
    )
    return map_partitions(
        sorted_df, probe_shards, "batch long, hash long, counts array<long>"
    )


class _PartialLookup:
    """A lookup over the table entries fetched so far for one batch. Records every requested hash."""

    def __init__(self, entries: pa.Table, n_values: int) -> None:
        self._hashes = entries["hash"].combine_chunks()
        counts = pc.list_flatten(entries["counts"]).to_numpy()
        # Append a row of zeros as the default for missing hashes.
        self._rows = np.append(counts, np.zeros(n_values, np.int64)).reshape(
            -1, n_values
        )
        self._asked: list[np.ndarray] = []

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        self._asked.append(hashes.view(np.int64))
        return self._rows[
            pc.index_in(self._asked[-1], self._hashes).fill_null(-1).to_numpy()
        ]

    def asked(self) -> np.ndarray:
        """Return the distinct hashes requested so far, as signed integers."""
        return pc.unique(pa.chunked_array(self._asked, pa.int64())).to_numpy()
