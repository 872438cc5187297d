"""Incremental updates of stored credits and features from new batches.

To apply later deliveries, call again with the same ``output``. A delivery is identified by its content unless it is
given a ``batch`` name. Reusing a batch name with different content is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans.deliveries import BureauFeatureStore, CreditStore
from riskframe.plans.upkeep import CardFeatureStore
from riskframe.schema import BUREAU, BUREAU_BALANCE, BUREAU_LINES, CREDIT_CARD
from riskframe.sources.folders import create_scratch_folder
from riskframe.sources.tables import read_table, read_tables

# Card balances arrive as an initial backfill followed by monthly batches.
CARD_BATCH_FILTERS = (
    "months_balance < -3 OR months_balance IS NULL",
    "months_balance = -3",
    "months_balance = -2",
    "months_balance > -2",
)


def upsert_bureau_credits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert a bureau delivery into the credit store, keeping the latest record for each credit.

    Returns one row per credit, with its ``origin``: ``kept``, ``updated`` or ``inserted``. Invalid lines are
    quarantined.
    """
    credits, lines = read_tables(spark, data_dir, (BUREAU, BUREAU_LINES)).values()
    store = CreditStore(spark, output or create_scratch_folder(spark, "credits"))
    store.load(credits)
    store.merge(lines, batch)
    return store.read()


def refresh_bureau_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Incrementally refresh stored bureau features, recomputing only the applicants affected by a delivery.

    Returns the same features as a full rebuild, with ``refreshed`` flagging the recomputed rows.
    """
    credits, balance, lines = read_tables(
        spark, data_dir, (BUREAU, BUREAU_BALANCE, BUREAU_LINES)
    ).values()
    store = BureauFeatureStore(
        spark, output or create_scratch_folder(spark, "bureau-features")
    )
    store.load(credits, balance)
    store.refresh(lines, batch)
    return store.read()


def refresh_card_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh stored card features from monthly batches, without rereading earlier batches.

    Returns the features aggregated over all batches, with the last batch in which each applicant appeared.
    """
    balances = read_table(spark, data_dir, CREDIT_CARD)
    store = CardFeatureStore(
        balances, output or create_scratch_folder(spark, "card-features")
    )
    for batch_no, batch_filter in enumerate(CARD_BATCH_FILTERS):
        store.apply(balances.filter(batch_filter), batch_no)
    return store.read()
