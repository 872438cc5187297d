"""Persistent storage for predictions across runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.operators.joins import anti_join
from riskframe.sources.stored_tables import AppendOnlyTable

RUN_ID = "run_id"


def generate_run_id() -> str:
    """Return a random six-character hex ID that identifies a run's output."""
    return uuid.uuid4().hex[:6]


class PredictionStore:
    """Append-only table of ``run_id``, an entity key and scores, created on the first save.

    ``run_id`` is a data column rather than a partition column, so partition type inference cannot turn an ID
    like ``004e17`` into a number. Saves are no-ops when ``enabled`` is false.
    """

    def __init__(self, spark: SparkSession, path: str, enabled: bool = True) -> None:
        self._table = AppendOnlyTable(spark, path)
        self.enabled = enabled

    def save_runs(self, predictions: DataFrame) -> None:
        """Append complete runs, skipping any whose ``run_id`` is already stored."""
        if not self.enabled:
            return
        if self._table.batches():
            predictions = anti_join(
                predictions, self.read().select(RUN_ID), predictions.columns
            )
        self._table.append(predictions, uuid.uuid4().hex)

    def save_part(self, predictions: DataFrame, run_id: str, part_id: str) -> bool:
        """Idempotently append one part of an in-progress run. Return whether it was written."""
        run_df = predictions.select(lit(run_id).alias(RUN_ID), "*")
        return self.enabled and self._table.append(run_df, f"{run_id}-{part_id}")

    def read(self) -> DataFrame:
        """Return the predictions from all runs."""
        return self._table.read()
