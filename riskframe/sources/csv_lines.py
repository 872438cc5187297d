"""Parsing and validation of dirty CSV deliveries, given as a table of raw lines ``(row_no, file_name, line_text)``.

Each line is validated independently, so files can be split across tasks and a malformed line cannot fail a job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
)

from riskframe.functions.csv_text import (
    INFERRED_TYPES,
    is_number,
    split_fields,
    type_rank,
    null_if_missing,
    unquote,
)

SKIPPED = "skipped"
OK = "ok"
ERROR_STATUSES = ("bad_shape", "bad_number", "no_key")


def validate_lines(lines: DataFrame, fields: Mapping[str, str], key: str) -> DataFrame:
    """Add the validation status column ``verdict`` and the typed ``fields``, which are null unless it is ``ok``.

    The first matching status applies: ``skipped`` for empty lines and headers, ``bad_shape`` for
    malformed quoting or a wrong field count, ``bad_number``, ``no_key``, otherwise ``ok``.
    """
    parsed = _parse_fields(lines, list(fields))
    number_errors = [
        ~is_number(name, dtype) & isnotnull(name)
        for name, dtype in fields.items()
        if dtype != "string"
    ]
    status = (
        when(col("_skipped"), SKIPPED)
        .when(isnull("_fields"), "bad_shape")
        .when(array_contains(array(lit(False), *number_errors), True), "bad_number")
        .when(isnull(key), "no_key")
        .otherwise(OK)
    )
    return parsed.withColumn("verdict", status).selectExpr(
        *lines.columns,
        "verdict",
        *(
            f"if(verdict = '{OK}', try_cast(`{name}` AS {dtype}), NULL) AS `{name}`"
            for name, dtype in fields.items()
        ),
    )


def infer_field_types(lines: DataFrame, names: list[str]) -> DataFrame:
    """Infer the narrowest type that fits all values per file and column, using only well-formed lines."""
    parsed = _parse_fields(lines, names)
    # Skipped and malformed lines explode to no rows. A filter would be pushed down below the split and re-evaluate it.
    type_ranks = when(
        expr("NOT _skipped AND _fields IS NOT NULL"), array(*map(type_rank, names))
    )
    return (
        parsed.select("file_name", posexplode(type_ranks).alias("column_no", "rank"))
        .groupBy("file_name", "column_no")
        .agg(
            F.max("rank").alias("rank"),
            count("rank").alias("n_values"),
            count("*").alias("n_fields"),
        )
        .select(
            "file_name",
            get(lit(names), "column_no").alias("column_name"),
            coalesce(get(lit(list(INFERRED_TYPES)), "rank"), lit("double")).alias(
                "inferred_type"
            ),
            "n_values",
            expr("n_fields - n_values AS n_missing"),
        )
    )


def _parse_fields(lines: DataFrame, names: list[str]) -> DataFrame:
    """Add ``_skipped``, ``_fields`` (null for malformed lines) and a string column per field (null if missing)."""
    header_prefix = names[0].upper()
    split_lines = lines.withColumns(
        {
            "_skipped": expr(
                f"line_text IS NULL OR line_text = '' OR startswith(line_text, '{header_prefix}')"
            ),
            "_fields": split_fields("line_text", len(names)),
        }
    )
    return (
        split_lines.selectExpr(
            "*", *(f"_fields[{index}] AS `{name}`" for index, name in enumerate(names))
        )
        .withColumns({name: unquote(name) for name in names})
        .withColumns({name: null_if_missing(name) for name in names})
    )
