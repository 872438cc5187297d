"""Lossless reading and writing of CSV files with a header."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, replace, struct

from riskframe.functions.csv_text import INFERRED_TYPES, type_rank, null_if_missing
from riskframe.operators.columns import union_all
from riskframe.operators.joins import lookup_join
from riskframe.operators.slicing import with_preceding_aggregates
from riskframe.schema import InputError
from riskframe.sources.folders import (
    checkpoint,
    claim_output_path,
    escape_glob,
    create_scratch_folder,
    write_parquet,
)

# Quotes inside a quoted field are escaped by doubling, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A line's position: its file, the byte offset of its input split, and a counter within the split.
_POSITION_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split",
    "monotonically_increasing_id() AS _line",
)


def normalise_column_name(header: str) -> str:
    """Convert a header to lower case and replace non-alphanumeric characters with underscores."""
    return re.sub(r"\W", "_", header.lower())


def write_csv(df: DataFrame, path: str, missing: str = "") -> None:
    """Write a folder of CSV part files, each with a header, overwriting any previous output."""
    claim_output_path(df.sparkSession, path)
    df.write.options(**_CSV_OPTIONS).csv(path, mode="overwrite", nullValue=missing)


def write_report(report: DataFrame, path: str) -> None:
    """Write a single part file with :func:`write_csv`, for fixed-size reports such as one row per fold or trial."""
    write_csv(report.coalesce(1), path)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    text: Collection[str] = (),
    ids: Collection[str] = (),
    order: str | None = None,
    multiline: bool | None = None,
    head: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files. Empty fields and ``NA`` variants become null.

    :param types: the name and type of every column, in order; each file's header must match. If omitted,
        an extra pass over all values infers ``bigint``, ``double`` or ``string``.
    :param text: columns to keep as strings during type inference.
    :param ids: columns inferred as ``bigint`` when entirely null; other all-null columns become ``double``.
    :param order: the name of a row number column in file order, added unless the files already contain it.
    :param multiline: allow line breaks in quoted fields, which limits parallelism to one task per file. By
        default this is detected with a quick scan for lines with unbalanced quotes.
    :param head: read only the first ``head`` records. Later records are not parsed or used for type inference.
    :param stored: materialise the typed rows as Parquet in the shared folder, for jobs that scan them repeatedly.
        Rows are always materialised when row numbers are added, as a second read might use different input splits.

    A malformed line or number fails the read instead of becoming null.
    """
    if multiline is None:
        multiline = head is None and _has_unbalanced_quotes(spark, path)
    options = _CSV_OPTIONS | {
        "multiLine": multiline,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    raw_schema = spark.read.options(**options).csv(path).schema
    names = [normalise_column_name(name) for name in raw_schema.names]
    if types is not None and names != list(types):
        raise InputError(
            f"The header of {path} is {names}, but {list(types)} was expected"
        )
    needs_row_numbers = order is not None and order not in names
    # Only multiLine mode reads a file from the start in a single task, and it accepts any valid record.
    options["multiLine"] = multiline or head is not None

    def scan(input_path: str) -> DataFrame:
        value_columns = (
            null_if_missing(raw_name).alias(name)
            for raw_name, name in zip(raw_schema.names, names)
        )
        position_columns = map(expr, _POSITION_COLUMNS if needs_row_numbers else ())
        return (
            spark.read.options(**options)
            .schema(raw_schema)
            .csv(input_path)
            .select(*value_columns, *position_columns)
        )

    df = scan(path) if head is None else _read_first_records(scan, path, head)
    if types is None:
        types = _infer_types(df, [name for name in names if name not in text], ids)
    df = df.withColumns(
        {
            name: _strict_cast(name, data_type)
            for name, data_type in types.items()
            if data_type != "string"
        }
    )
    if stored or needs_row_numbers:
        df = write_parquet(df, f"{create_scratch_folder(spark, 'parsed')}/rows")
    return (
        _add_row_numbers(df, order).select(*names, order) if needs_row_numbers else df
    )


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return not spark.read.text(path).filter(n_quotes % 2 == 1).isEmpty()


def _read_first_records(
    scan: Callable[[str], DataFrame], path: str, n_records: int
) -> DataFrame:
    """Read files sequentially, one task per file, stopping as soon as ``n_records`` records have been read."""
    parts = []
    for file in sorted(scan(path).inputFiles()):
        parts.append(checkpoint(scan(escape_glob(unquote(file))).limit(n_records)))
        n_records -= parts[-1].count()
        if not n_records:
            break
    return union_all(parts)


def _infer_types(
    df: DataFrame, names: Sequence[str], ids: Collection[str]
) -> dict[str, str]:
    if not names:
        return {}
    max_ranks = df.agg(
        *(F.max(type_rank(name, accept_infinity=True)) for name in names)
    ).first()
    default_types = {name: "bigint" if name in ids else "double" for name in names}
    return {
        name: default_types[name] if rank is None else INFERRED_TYPES[rank]
        for name, rank in zip(names, max_ranks)
    }


def _strict_cast(name: str, data_type: str) -> Column:
    error_expr = (
        f"raise_error('Column {name} must be {data_type} but holds: ' || `{name}`)"
    )
    return expr(
        f"if(`{name}` IS NULL, NULL, coalesce(try_cast(`{name}` AS {data_type}), {error_expr}))"
    )


def _add_row_numbers(df: DataFrame, order: str) -> DataFrame:
    """Add 1-based row numbers without a global sort; only one summary row per input split is sorted."""
    splits = checkpoint(
        df.groupBy("_file", "_split").agg(
            expr("min(_line) _first"), expr("count(*) _size")
        )
    )
    offsets = with_preceding_aggregates(
        splits.withColumn("_input", lit(0)),
        ["_input"],
        struct("_file", "_split"),
        ["_file", "_split"],
        sums={"_before": col("_size")},
    ).selectExpr("_file", "_split", "_before + 1 - _first AS _shift")
    return lookup_join(
        df, checkpoint(offsets), ["_file", "_split"], ["_line"]
    ).withColumn(order, expr("_line + _shift"))
