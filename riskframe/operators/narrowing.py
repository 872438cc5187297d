"""Downcast numeric columns to the smallest type that fits their range."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.numeric import FLOAT_MAX
from riskframe.operators.cells import UnpivotedCells
from riskframe.operators.columns import double_columns, create_small_df
from riskframe.operators.profiling import profile

log = logging.getLogger(__name__)

BYTES_PER_MB = 2**20

# Type name -> (width in bytes, minimum finite value, maximum finite value).
NUMBER_TYPES = {
    "tinyint": (1, -(2**7), 2**7 - 1),
    "smallint": (2, -(2**15), 2**15 - 1),
    "int": (4, -(2**31), 2**31 - 1),
    "bigint": (8, -(2**63), 2**63 - 1),
    "float": (4, -FLOAT_MAX, FLOAT_MAX),
    "double": (8, -1.7976931348623157e308, 1.7976931348623157e308),
}

# Column kind -> candidate types, in order of preference.
DEFAULT_CANDIDATES = {
    "signed": ("tinyint", "smallint", "int", "bigint"),
    "unsigned": ("tinyint", "smallint", "int", "bigint"),
    "float": ("float",),
}

Candidates = Mapping[str, Sequence[str]]


def plan_types(
    tables: Mapping[str, DataFrame], candidates: Candidates | None = None
) -> DataFrame:
    """Return the column profile with a downcast ``action`` and ``new_type`` for each column.

    ``skip``: the column is non-numeric, has missing values or is empty. ``cast``: use the first candidate
    that fits its range, allowing precision loss. ``drop``: no candidate fits, and ``new_type`` is null.
    ``candidates`` overrides the default types for the kinds it specifies.
    """
    when_clauses = ""
    for kind, types in (DEFAULT_CANDIDATES | dict(candidates or {})).items():
        if kind not in DEFAULT_CANDIDATES or not set(types) <= NUMBER_TYPES.keys():
            raise ValueError(
                f"Cannot narrow {kind!r} columns to {list(types)}: "
                f"the kinds are {list(DEFAULT_CANDIDATES)} and the types {list(NUMBER_TYPES)}"
            )
        for name in types:
            _, type_min, type_max = NUMBER_TYPES[name]
            in_range = f"min_value >= double('{type_min}') AND max_value <= double('{type_max}')"
            when_clauses += f" WHEN kind = '{kind}' AND {in_range} THEN '{name}'"
    should_skip = "kind = 'other' OR n_missing > 0 OR n_rows = 0"
    return (
        profile(tables)
        .withColumn(
            "new_type",
            expr(f"CASE WHEN {should_skip} THEN data_type{when_clauses} END"),
        )
        .withColumn(
            "action",
            expr(
                f"CASE WHEN {should_skip} THEN 'skip' WHEN new_type IS NULL THEN 'drop' ELSE 'cast' END"
            ),
        )
    )


def estimate_table_sizes(plan_df: DataFrame) -> DataFrame:
    """Estimate each table's logical size before and after downcasting, from type widths and string bytes."""
    width_clauses = " ".join(
        f"WHEN '{name}' THEN {width}" for name, (width, _, _) in NUMBER_TYPES.items()
    )

    def build_size_expr(type_col: str) -> str:
        return f"sum(coalesce(text_bytes, n_rows * CASE {type_col} {width_clauses} ELSE 0 END))"

    return plan_df.groupBy("table_name", "n_rows").agg(
        expr(f"{build_size_expr('data_type')} AS bytes_before"),
        expr(f"{build_size_expr('new_type')} AS bytes_after"),
        expr(f"{build_size_expr('data_type')} / {BYTES_PER_MB} AS mb_before"),
        expr(f"{build_size_expr('new_type')} / {BYTES_PER_MB} AS mb_after"),
    )


@dataclass(frozen=True)
class Narrowed:
    """The result of downcasting a set of tables."""

    tables: dict[str, DataFrame]
    """The downcast tables with all columns retained; columns that fit no candidate type are unchanged."""
    unfit: dict[str, list[str]]
    plan: DataFrame

    def without_unfit(self, table_name: str) -> DataFrame:
        """Return a table without the columns that fit no candidate type."""
        return self.tables[table_name].drop(*self.unfit[table_name])


def narrow(
    tables: Mapping[str, DataFrame], candidates: Candidates | None = None
) -> Narrowed:
    """Profile and downcast the tables, logging size reductions and warning about columns that fit no candidate."""
    lazy_plan_df = plan_types(tables, candidates)
    column_plans = lazy_plan_df.collect()
    plan_df = create_small_df(
        lazy_plan_df.sparkSession,
        (row.asDict() for row in column_plans),
        lazy_plan_df.schema,
    )

    cast_exprs: dict[str, list[str]] = {name: [] for name in tables}
    out_of_range_cols: dict[str, list[str]] = {name: [] for name in tables}
    plans_by_column = {(row.table_name, row.column_name): row for row in column_plans}
    for table_name, df in tables.items():
        for name in df.columns:
            col_plan = plans_by_column[table_name, name]
            cast_exprs[table_name].append(
                f"CAST(`{name}` AS {col_plan.new_type or col_plan.data_type}) AS `{name}`"
            )
            if col_plan.action == "drop":
                out_of_range_cols[table_name].append(name)
                log.warning(
                    "Dropping %s.%s: no candidate type holds its minimum %s and maximum %s",
                    table_name,
                    name,
                    col_plan.min_value,
                    col_plan.max_value,
                )
    for size in estimate_table_sizes(plan_df).collect():
        log.info(
            "Narrowed %s from %.4g MB to %.4g MB",
            size.table_name,
            size.mb_before,
            size.mb_after,
        )
    return Narrowed(
        {name: df.selectExpr(*cast_exprs[name]) for name, df in tables.items()},
        out_of_range_cols,
        plan_df,
    )


def measure_float_precision_loss(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Measure the precision lost by casting each double column to float, which :func:`narrow` does not check.

    ``n_values`` are within float range and ``n_unfit`` are not. Of the former, ``n_changed`` change by at most
    ``max_abs_error``. ``n_merged`` is the number of distinct values lost to rounding collisions.
    """
    cells = UnpivotedCells(tables, double_columns, "double")
    rounding_stats_df = (
        cells.rows.filter("NOT isnan(value) AND value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
        .withColumn(
            "rounded",
            expr(f"if(abs(value) <= {FLOAT_MAX}, double(float(value)), NULL)"),
        )
        .groupBy("column_no", "rounded")
        .agg(
            expr("sum(count) AS n"),
            expr("sum(if(rounded != value, count, 0)) AS n_changed"),
            expr("count(*) - 1 AS n_merged"),
            expr("max(abs(rounded - value)) AS error"),
        )
    )
    return cells.per_column(
        rounding_stats_df,
        "sum(if(rounded IS NULL, 0, n)) AS n_values",
        "coalesce(sum(n) FILTER (WHERE rounded IS NULL), 0) AS n_unfit",
        "coalesce(sum(n_changed), 0) AS n_changed",
        "sum(if(rounded IS NULL, 0, n_merged)) AS n_merged",
        "max(error) AS max_abs_error",
    )
