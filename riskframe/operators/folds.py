"""Stratified folds for cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from riskframe.operators.slicing import with_preceding_aggregates

FOLD = "fold"

# Default fold count and random seed for fold assignment.
N_FOLDS = 5
FOLD_SEED = 2018


def with_stratified_folds(
    df: DataFrame,
    key: str,
    label_col: str,
    n_folds: int = N_FOLDS,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Add a zero-based ``fold`` column such that fold sizes within each class differ by at most one row.

    Each class is ordered by a seeded hash of the unique ``key`` and assigned round-robin, so the folds
    depend on the keys and the seed but not on partitioning or row order.
    """
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    sort_key = struct(xxhash64(lit(seed), col(key).cast("string")).alias("draw"), key)
    numbered_df = with_preceding_aggregates(
        df, [label_col], sort_key, [key], sums={FOLD: lit(1)}
    )
    return numbered_df.withColumn(FOLD, expr(f"int({FOLD} % {n_folds})"))


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for one fold."""
    return df.filter(f"{FOLD} != {fold}"), df.filter(f"{FOLD} = {fold}")
