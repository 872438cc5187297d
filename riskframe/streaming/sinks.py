"""Exactly-once sinks.

Spark commits a micro-batch only after processing it, so the last batch may be replayed after a restart.
Every sink passes the batch ID to its target table, which applies each ID once, making writes idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskframe.operators.incremental import IncrementalSummary, MergeableSummary
from riskframe.session import session_settings
from riskframe.sources.stored_tables import KeyedTable

# Aggregations keep one state row per key indefinitely, so store state on disk and checkpoint only the changelog.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch handler and a reader for the current result."""

    stream: DataFrame
    folder: str
    handle: Callable[[DataFrame, str], object]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` (e.g. ``"1 minute"``) or, if unset, ``availableNow``."""
        handler = self.handle
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/position")
            .foreachBatch(
                lambda batch_df, batch_id: handler(batch_df, f"batch_{batch_id}")
            )
        )
        # A query copies the session config when it starts.
        with session_settings(self.stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.read()


def upsert_aggregate(
    aggregate_df: DataFrame, output_dir: str, key_columns: list[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a table. The state per key must have a fixed size."""
    table = KeyedTable(aggregate_df.sparkSession, f"{output_dir}/table", key_columns)

    def upsert_batch(updates_df: DataFrame, batch_id: str) -> None:
        if not table.upsert(updates_df, batch_id):
            # The batch was already applied, but the state store advances only if its rows are evaluated.
            updates_df.write.format("noop").mode("append").save()

    return StreamJob(aggregate_df, output_dir, upsert_batch, table.read, "update")


def upsert_summary(
    stream_df: DataFrame, output_dir: str, summary: MergeableSummary
) -> StreamJob:
    """Build a job that incrementally maintains a summary table with unbounded state per key.

    Partial aggregates are kept in a table rather than Spark's state store, where all values for a key would
    have to fit in a single state row.
    """
    incremental_summary = IncrementalSummary(
        stream_df.sparkSession, output_dir, summary
    )
    return StreamJob(
        stream_df, output_dir, incremental_summary.apply, incremental_summary.table.read
    )
