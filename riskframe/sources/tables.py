"""Locate and read Parquet or CSV input tables in a directory."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import text_columns
from riskframe.schema import (
    ID_COLUMNS,
    REQUIRED_COLUMNS,
    ROW_NO,
    TEST,
    TEXT,
    TRAIN,
    InputError,
)
from riskframe.session import map_concurrently
from riskframe.sources.csv_files import normalise_column_name, read_csv
from riskframe.sources.folders import exists, list_names, write_parquet


def find_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    extensions: Sequence[str] = (".parquet", "", ".csv"),
) -> str:
    """Return the path of the file or directory matching ``name`` plus one of ``extensions``, ignoring its case."""
    default_path = f"{data_dir}/{name}{extensions[0]}"
    if exists(spark, default_path):
        return default_path
    entries = {entry.lower(): entry for entry in list_names(spark, data_dir)}
    for extension in extensions:
        if name + extension in entries:
            return f"{data_dir}/{entries[name + extension]}"
    raise InputError(
        f"{data_dir} has no input called {' or '.join(name + extension for extension in extensions)}"
    )


def load_csv(
    spark: SparkSession,
    path: str,
    output_path: str,
    text: Collection[str] = (),
    head: int | None = None,
) -> DataFrame:
    """Convert a raw CSV, or its first ``head`` records, to Parquet with inferred types and a ``row_no`` in file order."""
    return write_parquet(
        read_csv(spark, path, text=text, ids=ID_COLUMNS, order=ROW_NO, head=head),
        output_path,
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    text: Collection[str] = (),
    csv_head: int | None = None,
) -> DataFrame:
    """Read a table and normalise its column names to lowercase.

    CSV input is materialised once in the shared directory, since jobs scan their inputs several times. Columns in
    ``text``, and those that jobs require as text, are read as strings. ``csv_head`` limits a CSV to its first N records.
    """
    path = find_input(spark, data_dir, name)
    if path.lower().endswith(".csv"):
        required = (
            column
            for column, kind in REQUIRED_COLUMNS.get(name, {}).items()
            if kind == TEXT
        )
        return read_csv(
            spark,
            path,
            text={*text, *required},
            ids=ID_COLUMNS,
            order=ROW_NO,
            head=csv_head,
            stored=True,
        )
    df = spark.read.parquet(path)
    normalised_names = [normalise_column_name(column) for column in df.columns]
    return df if normalised_names == df.columns else df.toDF(*normalised_names)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    csv_head: int | None = None,
) -> dict[str, DataFrame]:
    """Read several tables concurrently and return them keyed by name."""
    tables = dict(
        zip(
            names,
            map_concurrently(
                spark,
                lambda name: read_table(spark, data_dir, name, (), csv_head),
                names,
            ),
        )
    )
    if TRAIN in tables and TEST in tables:
        # A categorical column may be all digits or empty in the test CSV, but must still be read as a string.
        categorical_columns = set(text_columns(tables[TRAIN]))
        if not categorical_columns <= set(text_columns(tables[TEST])):
            tables[TEST] = read_table(
                spark, data_dir, TEST, categorical_columns, csv_head
            )
    return tables
