"""Feature reports on univariate predictive power and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, isnotnull, when

from riskframe.operators.bands import population_stability
from riskframe.operators.cells import UnpivotedCells
from riskframe.operators.metrics import roc_auc
from riskframe.schema import APPLICANT_ID, DATA_SET, TARGET

# Features are rounded to this many decimals so that floating-point noise in means does not break ties.
DECIMALS = 6


def compute_feature_aucs(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's univariate ROC AUC over the applicants with a non-missing value."""
    cells = UnpivotedCells(
        {"features": train}, lambda _: features, "double", keep=[TARGET]
    )
    return cells.per_column(
        roc_auc(_round_values(cells), ["column_no"], "value", TARGET),
        "coalesce(max(n_rows), 0) AS n_rows",
        "coalesce(max(n_positive), 0) AS n_positive",
        "max(auc) AS auc",
    ).selectExpr("column_name AS feature", "n_rows", "n_positive", "auc")


def restore_null_categories(
    matrix: DataFrame, applications: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Restore nulls in encoded columns. The matrix encodes null as an unseen category, which does not count as missing."""
    not_null_mask = array(*map(isnotnull, categorical_cols)).alias("_is_known")
    joined_df = matrix.join(
        applications.select(DATA_SET, APPLICANT_ID, not_null_mask),
        [DATA_SET, APPLICANT_ID],
    )
    masked_codes = {
        name: when(get("_is_known", index), col(name))
        for index, name in enumerate(categorical_cols)
    }
    return joined_df.withColumns(masked_codes).drop("_is_known")


def measure_drift(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's train and test missing rates and its population stability index (PSI) between the sets."""
    df = matrix.withColumn("_is_test", col(DATA_SET) == "test")
    cells = UnpivotedCells(
        {"features": df}, lambda _: features, "double", keep=["_is_test"]
    )
    return cells.named(
        population_stability(_round_values(cells), ["column_no"], "value", "_is_test")
    ).selectExpr(
        "column_name AS feature",
        "base_missing_share AS train_missing_share",
        "new_missing_share AS test_missing_share",
        "psi",
    )


def _round_values(cells: UnpivotedCells) -> DataFrame:
    # Rounding is slow, and most values are whole numbers that do not need it.
    return cells.rows.withColumn(
        "value", expr(f"if(value = rint(value), value, round(value, {DECIMALS}))")
    )
