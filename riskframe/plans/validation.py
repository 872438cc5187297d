"""Checks of the raw tables, so that a long run does not fail late or learn from broken input."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegralType, NumericType, StringType

from riskframe import schema
from riskframe.operators.columns import small_table, union_all
from riskframe.operators.folds import FOLD
from riskframe.operators.rollup import N_ROWS
from riskframe.schema import (
    APPLICANT,
    BUREAU,
    BUREAU_BALANCE,
    CREDIT,
    ROW_NO,
    TARGET,
    TEST,
    TRAIN,
    InputError,
)
from riskframe.session import side_by_side

_TYPE_OF_KIND = {
    schema.INTEGER: IntegralType,
    schema.NUMBER: NumericType,
    schema.TEXT: StringType,
}
_UNIQUE_KEYS = {TRAIN: APPLICANT, TEST: APPLICANT, BUREAU: CREDIT}
# The jobs add columns of these names.
_RESERVED_NAMES = (schema.DATA_SET, FOLD, N_ROWS)


def check_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`InputError` naming every column that is absent, of the wrong kind or has a reserved name."""
    problems = []
    for table_name, df in tables.items():
        problems += [
            f"{table_name}.{name} has a reserved name"
            for name in _RESERVED_NAMES
            if name in df.columns
        ]
        for name, kind in schema.REQUIRED_COLUMNS[table_name].items():
            if name not in df.columns:
                problems.append(f"{table_name} lacks the column {name}")
            elif not isinstance(df.schema[name].dataType, _TYPE_OF_KIND[kind]):
                problems.append(
                    f"{table_name}.{name} is {df.schema[name].dataType.simpleString()}, not {kind}"
                )
    if problems:
        raise InputError("; ".join(problems))


def check_target(train: DataFrame) -> None:
    """Raise :class:`InputError` if a target is missing or other than 0 and 1."""
    bad = (
        train.filter(f"{TARGET} IS NULL OR {TARGET} NOT IN (0, 1)")
        .select(APPLICANT, TARGET)
        .first()
    )
    if bad is not None:
        raise InputError(
            f"{TARGET} must be 0 or 1, but applicant {bad[APPLICANT]} has {bad[TARGET]}"
        )


def check_unique(df: DataFrame, table_name: str, key: str) -> None:
    """Raise :class:`InputError` if a value of ``key`` occurs more than once."""
    repeated = df.groupBy(key).count().filter("count > 1").first()
    if repeated is not None:
        raise InputError(
            f"{table_name}.{key} must be unique, but {repeated[key]} occurs {repeated['count']} times"
        )


def validate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fail on anything that would spoil a run, and return :func:`history_findings`, which would not."""
    check_columns(tables)
    expected = [name for name in tables[TRAIN].columns if name != TARGET]
    if tables[TEST].columns != expected:
        raise InputError(
            f"{TEST} must have the columns {expected} in this order, but has {tables[TEST].columns}"
        )
    side_by_side(
        tables[TRAIN].sparkSession,
        partial(check_target, tables[TRAIN]),
        *(
            partial(check_unique, tables[name], name, key)
            for name, key in _UNIQUE_KEYS.items()
        ),
    )
    return history_findings(tables)


def history_findings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per history table: its rows with a null or unknown parent, its repeated rows and its heaviest key."""

    def rows_per_parent(table_name: str) -> DataFrame:
        key = CREDIT if table_name == BUREAU_BALANCE else APPLICANT
        content = tables[table_name].drop(ROW_NO)
        return (
            content.groupBy(*content.columns)
            .agg(expr("count(*) AS _n_copies"))
            .groupBy(key)
            .agg(
                expr("sum(_n_copies) AS n_rows"),
                expr("sum(_n_copies - 1) AS n_repeats"),
            )
            .selectExpr(*_parent_key(table_name, key), "n_rows", "n_repeats")
        )

    parents = union_all(
        tables[table_name].selectExpr(
            f"'{key}' AS key_name", f"bigint({key}) AS key", "true AS has_parent"
        )
        for table_name, key in _UNIQUE_KEYS.items()
    ).distinct()
    keys = union_all(map(rows_per_parent, schema.HISTORY_TABLES)).join(
        parents, ["key_name", "key"], "left"
    )
    # One blank row per table keeps it in the report when it is empty.
    blanks = small_table(
        keys.sparkSession,
        (
            {"table_name": name, "n_rows": 0, "n_repeats": 0}
            for name in schema.HISTORY_TABLES
        ),
        "table_name string, n_rows bigint, n_repeats bigint",
    )
    return (
        keys.unionByName(blanks, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(if(key IS NULL, n_rows, 0)) AS n_null_key"),
            expr(
                "sum(if(key IS NOT NULL AND has_parent IS NULL, n_rows, 0)) AS n_orphans"
            ),
            expr("sum(n_repeats) AS n_repeats"),
            expr(
                "min_by(key, struct(-n_rows, key)) FILTER (WHERE key IS NOT NULL) AS top_key"
            ),
            expr("max(if(key IS NULL, 0, n_rows)) AS top_key_rows"),
        )
    )


def parent_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row of the cut tables of a trial run: whether its parent survived the cut too.

    ``has_parent`` is null for applications, which have none, and false for a null key.
    """

    def keyed(table_name: str, key: str) -> DataFrame:
        return tables[table_name].selectExpr(*_parent_key(table_name, key), ROW_NO)

    parents = union_all(keyed(name, key) for name, key in _UNIQUE_KEYS.items())
    children = union_all(
        keyed(name, CREDIT if name == BUREAU_BALANCE else APPLICANT)
        for name in schema.HISTORY_TABLES
    )
    known = parents.selectExpr("key_name", "key", "true AS has_parent").distinct()
    linked = children.join(known, ["key_name", "key"], "left").fillna(
        False, ["has_parent"]
    )
    applications = parents.filter(col("table_name").isin(*schema.APPLICATION_TABLES))
    return linked.unionByName(applications, allowMissingColumns=True).select(
        "table_name", ROW_NO, "has_parent"
    )


def _parent_key(table_name: str, key: str) -> list[str]:
    """Columns that put applicant and credit keys into one shape, so that one join serves all tables."""
    return [
        f"'{table_name}' AS table_name",
        f"'{key}' AS key_name",
        f"bigint({key}) AS key",
    ]
