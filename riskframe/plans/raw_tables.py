"""Jobs that load the raw tables from CSV, downcast their types and limit their rows for debug runs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.head import head
from riskframe.operators.narrowing import Candidates, narrow
from riskframe.operators.profiling import control_totals, order_checksums
from riskframe.schema import ID_COLUMNS, ROW_NO
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import read_csv
from riskframe.sources.folders import write_parquet
from riskframe.sources.tables import find_input, load_csv

# Row limit per table in a debug run.
DEBUG_ROWS = 10_000


def load_csv_tables(
    spark: SparkSession,
    folder: str,
    schemas: Mapping[str, Mapping[str, str] | None],
    output: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Load ``<name>.csv`` into the typed table ``<name>.parquet``, and return the tables' control totals.

    ``schemas`` maps each table to its ordered column names and types, or to ``None`` to infer them. The
    totals are computed from the written output, so they can be reconciled with the source system's.
    """

    def load_table(name: str) -> DataFrame:
        path = find_input(spark, folder, name, [".csv"])
        df = read_csv(
            spark,
            path,
            schemas[name],
            ids=ID_COLUMNS,
            order=ROW_NO,
            multiline=multiline,
        )
        return write_parquet(df, f"{output}/{name}.parquet")

    return control_totals(_run_per_table(spark, load_table, schemas))


def scan_csv_inputs(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    output: str,
    limit: int | None = None,
) -> DataFrame:
    """Load CSV inputs as the main jobs do, optionally only the first ``limit`` rows, and profile the written tables.

    Types and record numbers are derived from the files alone. Returns the output of ``order_checksums``.
    """

    def load_table(name: str) -> DataFrame:
        return load_csv(
            spark,
            find_input(spark, folder, name, [".csv"]),
            f"{output}/{name}.parquet",
            head=limit,
        )

    return order_checksums(_run_per_table(spark, load_table, names), ROW_NO)


def write_downcast_tables(
    tables: Mapping[str, DataFrame],
    output: str,
    candidate_types: Candidates | None = None,
) -> DataFrame:
    """Write each table as ``<name>.parquet`` with downcast types, and return the action taken for each column."""
    narrowed = narrow(tables, candidate_types)
    write_tables({name: narrowed.without_unfit(name) for name in tables}, output)
    return narrowed.plan.selectExpr(
        "table_name", "column_name", "data_type AS old_type", "new_type", "action"
    )


def limit_tables(
    tables: Mapping[str, DataFrame], n_rows: int = DEBUG_ROWS
) -> dict[str, DataFrame]:
    """Return the first ``n_rows`` rows of each table. Tables are limited independently, so rows may be orphaned."""
    spark = next(iter(tables.values())).sparkSession
    return _run_per_table(
        spark, lambda name: head(tables[name], ROW_NO, n_rows), tables
    )


def write_tables(tables: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    """Write each table as ``<name>.parquet``, so that other jobs can use ``output`` as their input folder."""
    spark = next(iter(tables.values())).sparkSession
    return _run_per_table(
        spark,
        lambda name: write_parquet(tables[name], f"{output}/{name}.parquet"),
        tables,
    )


def _run_per_table(
    spark: SparkSession, job: Callable[[str], DataFrame], names: Collection[str]
) -> dict[str, DataFrame]:
    return dict(zip(names, map_concurrently(spark, job, names)))
