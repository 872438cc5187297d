"""Queries that validate, profile and downcast the raw tables, and parse bureau CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.narrowing import (
    Candidates,
    measure_float_precision_loss,
    estimate_table_sizes,
    plan_types,
)
from riskframe.operators.profiling import profile
from riskframe.plans.deliveries import DeliveryIngestionStore
from riskframe.plans.raw_tables import (
    DEBUG_ROWS,
    write_downcast_tables,
    limit_tables,
    write_tables,
)
from riskframe.plans.validation import check_referential_integrity, validate
from riskframe.schema import BUREAU_DELIVERY_FIELDS, BUREAU_LINES, RAW_TABLES
from riskframe.sources.csv_lines import infer_field_types
from riskframe.sources.folders import create_scratch_folder
from riskframe.sources.tables import read_table, read_tables


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables so that a long run fails fast on invalid input.

    Raises ``InputError`` for a missing or mistyped column, a train/test schema mismatch, an invalid target or
    a duplicate ID. Returns non-fatal data quality metrics, one row per history table: counts of null foreign
    keys, orphan rows and duplicate rows, and the most frequent foreign key.
    """
    return validate(read_tables(spark, data_dir, RAW_TABLES))


def debug_head_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the first 10,000 rows of each input table for debugging.

    Tables are limited independently, so the result reports whether each retained row still has its parent row.
    """
    limited_tables = limit_tables(
        read_tables(spark, data_dir, RAW_TABLES, csv_head=DEBUG_ROWS)
    )
    return check_referential_integrity(
        write_tables(limited_tables, output or create_scratch_folder(spark, "heads"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables, returning each column's type category, missing count, minimum and maximum.

    Null and NaN count as missing. Infinite values do not, so they can appear as the minimum or maximum.
    """
    return profile(read_tables(spark, data_dir, RAW_TABLES)).selectExpr(
        "table_name",
        "column_name",
        "kind",
        "n_rows",
        "n_missing",
        "n_missing > 0 AS has_missing",
        "min_value",
        "max_value",
    )


def compact_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Candidates | None = None,
) -> DataFrame:
    """Write a copy of the raw tables with each numeric column downcast to the smallest type that fits.

    Returns one row per column with the action taken: ``cast``, ``skip`` (a string column or one with missing
    values) or ``drop`` (no candidate type covers its range).
    """
    return write_downcast_tables(
        read_tables(spark, data_dir, RAW_TABLES),
        output or create_scratch_folder(spark, "compact"),
        candidates,
    )


def footprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the space that downcasting would save, without applying it.

    Returns each raw table's size in bytes and MB before and after, based on type widths and string lengths.
    """
    return estimate_table_sizes(plan_types(read_tables(spark, data_dir, RAW_TABLES)))


def narrowing_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision loss that downcasting would cause, without applying it.

    Returns one row per double column, counting values that would be rounded, collide or overflow as 32-bit floats.
    """
    return measure_float_precision_loss(read_tables(spark, data_dir, RAW_TABLES))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivery file's schema to detect numeric columns that no longer parse as numbers.

    Returns one row per file and column: ``bigint``, ``double`` or ``string``, inferred from all well-formed lines.
    """
    return infer_field_types(
        read_table(spark, data_dir, BUREAU_LINES), list(BUREAU_DELIVERY_FIELDS)
    )


def ingest_bureau_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Ingest bureau CSV lines into a typed table, quarantining invalid lines instead of failing the job.

    Returns every line except blanks and headers, with its validation status (``ok``, ``bad_shape``,
    ``bad_number`` or ``no_key``). Typed fields are populated only for ``ok`` lines.
    """
    store = DeliveryIngestionStore(
        spark, output or create_scratch_folder(spark, "inbox")
    )
    store.accept(read_table(spark, data_dir, BUREAU_LINES), batch)
    return store.verdicts()
