"""Incrementally update per-key aggregates as new batches arrive."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.stored_tables import KeyedTable


class MergeableSummary(Protocol):
    """A summary that can be computed by merging partial aggregates from separate batches."""

    @property
    def key(self) -> str:
        """The primary key column of the result."""

    @property
    def grain(self) -> list[str]:
        """The grouping columns of the partial aggregates, including the key."""

    def partials(self, df: DataFrame, /) -> DataFrame:
        """Compute partial aggregates from input rows."""

    def merge(self, partials_df: DataFrame, /) -> DataFrame:
        """Merge partial aggregates of the same grain."""

    def finish(self, partials_df: DataFrame, /) -> DataFrame:
        """Compute one result row per key from the merged partial aggregates."""


class IncrementalSummary:
    """A stored summary. Each batch upserts only the affected keys, without rereading earlier input rows."""

    def __init__(
        self, spark: SparkSession, base_path: str, summary: MergeableSummary
    ) -> None:
        self._summary = summary
        self._partials = KeyedTable(spark, f"{base_path}/partials", summary.grain)
        self.table = KeyedTable(spark, f"{base_path}/table", [summary.key])

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply a batch idempotently. Retrying after a failure at any point completes it without double counting."""
        if batch_id in self.table.batches():
            return
        summary = self._summary
        partials_df = summary.partials(batch_df)
        if self._partials.batches():
            existing_df = self._partials.look_up(batch_df.select(summary.key))
            partials_df = summary.merge(existing_df.unionByName(partials_df))
        self._partials.upsert(partials_df, batch_id)
        self.table.upsert(summary.finish(self._partials.changes(batch_id)), batch_id)
