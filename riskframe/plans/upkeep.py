"""Incrementally updated stores for credit card features and category dictionaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.operators.encoding import (
    ENTRY_KEY,
    Dictionaries,
    fit_dictionary_entries,
    find_new_entries,
)
from riskframe.operators.incremental import IncrementalSummary
from riskframe.plans.histories import build_credit_card_rollup
from riskframe.plans.recipe import CLASSIC_CONFIG, FeatureConfig
from riskframe.schema import ROW_NO
from riskframe.sources.stored_tables import AppendOnlyTable

LAST_BATCH = "last_batch"


class CardFeatureStore:
    """Credit card features per applicant. ``last_batch`` is the highest batch number containing the applicant."""

    def __init__(
        self,
        template_df: DataFrame,
        folder: str,
        recipe: FeatureConfig = CLASSIC_CONFIG,
    ) -> None:
        """Open or create a store for card balances with the same schema as ``template_df``."""
        self._summary = IncrementalSummary(
            template_df.sparkSession,
            folder,
            build_credit_card_rollup(template_df, recipe, [LAST_BATCH]),
        )

    def apply(self, balances: DataFrame, batch_no: int) -> None:
        """Merge a batch of card balances into the store, skipping it if already applied."""
        self._summary.apply(
            balances.withColumn(LAST_BATCH, lit(batch_no)), str(batch_no)
        )

    def applied(self) -> list[int]:
        """Return the batch numbers in the order they were applied."""
        return [int(batch) for batch in self._summary.table.batches()]

    def read(self) -> DataFrame:
        """Read the features aggregated over all applied batches."""
        return self._summary.table.read()


class DictionaryStore:
    """Append-only category dictionaries. Each entry records the ``batch`` that added it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = AppendOnlyTable(spark, folder)

    def extend(self, tables: Mapping[str, DataFrame], batch: str) -> None:
        """Assign the next available codes to unseen values. ``tables`` maps each dictionary's table name to its rows."""
        applied_batches = self._table.batches()
        if batch not in applied_batches:
            entries = (
                find_new_entries(self.read(), tables, ROW_NO)
                if applied_batches
                else fit_dictionary_entries(tables, ROW_NO)
            )
            self._table.append(entries.withColumn("batch", lit(batch)), batch)

    def read(self) -> DataFrame:
        """Read all dictionary entries."""
        return self._table.read()

    def dictionaries(self) -> Dictionaries:
        """Return the current entries as :class:`Dictionaries` for encoding."""
        return Dictionaries(self.read().select(*ENTRY_KEY, "code"))
