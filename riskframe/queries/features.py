"""Queries for feature matrix variants and column-level feature transformations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskframe import schema
from riskframe.functions import numeric
from riskframe.operators import scaling
from riskframe.operators.columns import fill_missing
from riskframe.plans import bureau
from riskframe.plans.feature_reports import (
    measure_drift,
    compute_feature_aucs,
    restore_null_categories,
)
from riskframe.plans.features import FeatureInputs, FeatureMatrix, pack_history
from riskframe.plans.histories import union_applications
from riskframe.plans.recipe import NULL_AWARE_CONFIG, SENTINEL
from riskframe.schema import APPLICANT_ID, DATA_SET, ROW_NO, TRAIN
from riskframe.sources.folders import create_scratch_folder
from riskframe.sources.tables import read_table, read_tables

SQUARED_COLUMNS = ("amt_credit", "amt_annuity")
SCALED_COLUMNS = (
    "amt_income",
    "amt_credit",
    "amt_annuity",
    "days_birth",
    "ext_score_3",
)


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the numeric feature matrix, with one row per training and test applicant.

    Label-encodes categorical columns, fills missing numeric values with -99, and joins aggregates of four
    history tables. The written tables have one column per feature; the returned DataFrame packs the history
    features into the ``history`` array column.
    """
    inputs = FeatureInputs.prepare(read_tables(spark, data_dir, schema.FEATURE_TABLES))
    matrix = FeatureMatrix.build(
        inputs, output or create_scratch_folder(spark, "features")
    )
    return pack_history(matrix.rows, matrix.layout)


def feature_matrix_null_aware(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature matrix with ``NULL_AWARE_CONFIG``, which preserves missing values."""
    inputs = FeatureInputs.prepare(read_tables(spark, data_dir, schema.FEATURE_TABLES))
    matrix = FeatureMatrix.build(
        inputs, output or create_scratch_folder(spark, "features"), NULL_AWARE_CONFIG
    )
    return pack_history(matrix.rows, matrix.layout)


def feature_matrix_narrowed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature matrix from downcast inputs to show how downcasting affects the features.

    The result has the same types as :func:`feature_matrix`. Features derived from a dropped column are null.
    """
    tables = read_tables(spark, data_dir, schema.FEATURE_TABLES)
    inputs = FeatureInputs.prepare(tables, narrow_types=True)
    matrix = FeatureMatrix.build(
        inputs, output or create_scratch_folder(spark, "features")
    )
    upcasts = {
        name: col(name).cast(dtype)
        for name, dtype in tables[TRAIN].drop(ROW_NO).dtypes
        if dtype != "string"
    }
    return pack_history(matrix.rows.withColumns(upcasts), matrix.layout)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features by univariate AUC before fitting a model.

    Returns one row per feature, using its values as the score. An AUC below 0.5 means higher values have lower risk.
    """
    inputs = FeatureInputs.prepare(read_tables(spark, data_dir, schema.TRAINING_TABLES))
    matrix = FeatureMatrix.build(inputs, create_scratch_folder(spark, "features"))
    return compute_feature_aucs(matrix.train, matrix.layout.features)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the training and test sets.

    Returns one row per feature with its missing rate in each set and its population stability index (PSI).
    Uses ``NULL_AWARE_CONFIG`` because a sentinel would mask missing values.
    """
    inputs = FeatureInputs.prepare(read_tables(spark, data_dir, schema.FEATURE_TABLES))
    matrix = FeatureMatrix.build(
        inputs, create_scratch_folder(spark, "features"), NULL_AWARE_CONFIG
    )
    features_df = restore_null_categories(
        matrix.rows, union_applications(inputs.tables), matrix.layout.categories
    )
    return measure_drift(features_df, matrix.layout.features)


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the bureau credits for consumers that cannot handle them.

    Credit, debt and overdue amounts are filled with 0 and all other numeric columns with -99. Nulls in string
    columns are preserved.
    """
    credits_df = read_table(spark, data_dir, schema.BUREAU).drop(ROW_NO)
    return fill_missing(credits_df, SENTINEL, dict.fromkeys(bureau.TOTALS.values(), 0))


def sum_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared credit and annuity amounts as a measure of loan size.

    Returns one row per training and test applicant, with the generated feature name. Missing amounts count as 0.
    """
    return union_applications(
        read_tables(spark, data_dir, schema.APPLICATION_TABLES)
    ).select(
        DATA_SET,
        APPLICANT_ID,
        lit(numeric.sum_of_squares_name(SQUARED_COLUMNS)).alias("feature"),
        numeric.sum_of_squares(SQUARED_COLUMNS).alias("total"),
    )


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale five columns of the training applications to [0, 1].

    Missing and infinite values become null and are excluded from the minimum and maximum.
    """
    applications_df = read_table(spark, data_dir, TRAIN).select(
        APPLICANT_ID, *SCALED_COLUMNS
    )
    return scaling.min_max_scale(applications_df, SCALED_COLUMNS)
