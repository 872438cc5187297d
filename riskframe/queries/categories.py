"""Queries to fit, apply and extend the category dictionaries and estimate their cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import text_columns
from riskframe.operators.encoding import (
    Dictionaries,
    estimate_cardinalities,
    unseen_categories,
)
from riskframe.plans.histories import encode_history
from riskframe.plans.upkeep import DictionaryStore
from riskframe.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    HISTORY_TABLES,
    PREVIOUS,
    RAW_TABLES,
    ROW_NO,
    TEST,
    TRAIN,
)
from riskframe.sources.folders import create_scratch_folder, write_parquet
from riskframe.sources.tables import read_table, read_tables


def category_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and persist category dictionaries for the string columns of the training and history tables.

    Returns one row per table, column and distinct value. Codes start at 0 in order of first appearance,
    so appending rows never changes an existing code.
    """
    tables = read_tables(spark, data_dir, (TRAIN, *HISTORY_TABLES))
    folder = output or create_scratch_folder(spark, "categories")
    return Dictionaries.fit(tables, ROW_NO, f"{folder}/dictionaries").entries


def encode_test_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the test applications using dictionaries fitted on the training data.

    Returns one row per applicant. Nulls and values not seen in training are encoded as -1.
    """
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    folder = output or create_scratch_folder(spark, "categories")
    dictionaries = Dictionaries.fit(
        {TRAIN: tables[TRAIN]}, ROW_NO, f"{folder}/dictionaries"
    )
    return dictionaries.encode(
        tables[TEST].select(APPLICANT_ID, *text_columns(tables[TRAIN])),
        TRAIN,
        [APPLICANT_ID],
    )


def encode_previous_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the previous applications and persist them with the dictionaries needed to decode them.

    All rows are preserved, and each value gets a unique code, even with millions of sellers. Nulls are encoded as -1.
    """
    previous = read_table(spark, data_dir, PREVIOUS)
    folder = output or create_scratch_folder(spark, "categories")
    return write_parquet(
        encode_history(previous, PREVIOUS, f"{folder}/dictionaries"),
        f"{folder}/encoded",
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the training dictionaries cover the test applications.

    Returns one row per string column with known, null and unseen row counts and the most frequent unseen value.
    """
    tables = read_tables(spark, data_dir, APPLICATION_TABLES)
    return unseen_categories(tables[TRAIN], tables[TEST], ROW_NO)


def extend_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append unseen test values to the stored training dictionaries, preserving existing codes.

    Returns all stored entries, with ``is_new`` marking the appended ones.
    """
    store = DictionaryStore(spark, output or create_scratch_folder(spark, "categories"))
    for name, applications in read_tables(spark, data_dir, APPLICATION_TABLES).items():
        store.extend({TRAIN: applications}, batch=name)
    return store.read().selectExpr(
        "column_name", "value", "code", f"batch = '{TEST}' AS is_new"
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each dictionary using an inexpensive approximate distinct count.

    Returns one row per string column of the raw tables. Estimates are typically within one percent.
    """
    return estimate_cardinalities(read_tables(spark, data_dir, RAW_TABLES))
