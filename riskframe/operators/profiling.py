"""Column-level profiling and reconciliation statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from riskframe.operators.cells import UnpivotedCells
from riskframe.operators.columns import columns_of_type, union_all


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column, scanning each table once. Null and NaN count as missing.

    Columns: ``table_name``, ``column_name``, ``data_type``, ``kind`` (``signed``, ``unsigned``,
    ``float`` or ``other``), ``n_rows``, ``n_missing``, ``min_value``, ``max_value`` and, for strings,
    ``text_bytes``.
    """

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        struct_exprs = ", ".join(map(_column_statistics, df.schema))
        return df.selectExpr(
            "count(*) AS n_rows", f"array({struct_exprs}) AS columns"
        ).select(lit(table_name).alias("table_name"), "n_rows", inline("columns"))

    return union_all(profile_table(name, df) for name, df in tables.items())


def _column_statistics(field: StructField) -> str:
    value, kind = f"`{field.name}`", "'other'"
    min_expr = max_expr = text_bytes = "NULL"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value, kind = f"nanvl({value}, NULL)", "'float'"
        min_expr = f"min({value})"
        max_expr = f"max({value})"
    elif isinstance(field.dataType, IntegralType):
        min_expr = f"min({value})"
        max_expr = f"max({value})"
        kind = f"if({min_expr} < 0, 'signed', 'unsigned')"
    elif isinstance(field.dataType, StringType):
        text_bytes = f"coalesce(sum(octet_length({value})), 0)"
    return f"""named_struct(
        'column_name', '{field.name}', 'data_type', '{field.dataType.simpleString()}', 'kind', {kind},
        'n_missing', count(*) - count({value}), 'min_value', double({min_expr}), 'max_value', double({max_expr}),
        'text_bytes', bigint({text_bytes}))"""


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per integer, floating-point and string column, to reconcile copies of a table.

    Returns ``n_rows``, ``n_missing``, the exact ``n_distinct``, and ``total``: the sum of the finite values,
    or of the string lengths in code points.
    """

    def compute_totals(
        types: tuple[type, ...], value_type: str, value_expr: str, measure_expr: str
    ) -> DataFrame:
        cells = UnpivotedCells(
            tables, lambda df: columns_of_type(df, types), value_type
        )
        return cells.per_column(
            cells.rows.groupBy("column_no", expr(value_expr).alias("value")).count(),
            "coalesce(sum(count), 0) AS n_rows",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS n_missing",
            "count(value) AS n_distinct",
            f"coalesce(sum(double({measure_expr}) * count), 0) AS total",
        )

    return union_all(
        [
            compute_totals((IntegralType,), "bigint", "value", "value"),
            compute_totals(
                (FloatType, DoubleType),
                "double",
                "nanvl(value, NULL)",
                "if(abs(value) < double('inf'), value, 0)",
            ),
            compute_totals((StringType,), "string", "value", "length(value)"),
        ]
    )


def order_checksums(tables: Mapping[str, DataFrame], order_col: str) -> DataFrame:
    """Return ``data_type``, ``n_rows``, ``n_missing`` and an order-sensitive ``checksum`` per numeric or string column.

    The checksum sums ``order_col`` times each row's absolute value or string length. Infinities count as 0.
    """

    def build_checksum_expr(field: StructField) -> str:
        magnitude = (
            f"length(`{field.name}`)"
            if isinstance(field.dataType, StringType)
            else f"`{field.name}`"
        )
        magnitude = f"abs(nanvl(double({magnitude}), NULL))"
        return f"""named_struct(
            'column_name', '{field.name}', 'data_type', '{field.dataType.simpleString()}',
            'n_rows', count(*), 'n_missing', count(*) - count({magnitude}),
            'checksum', coalesce(sum(`{order_col}` * if({magnitude} < double('inf'), {magnitude}, 0)), 0))"""

    return union_all(
        df.selectExpr(
            f"array({', '.join(map(build_checksum_expr, df.drop(order_col).schema))}) AS columns"
        ).selectExpr(f"'{name}' AS table_name", "inline(columns)")
        for name, df in tables.items()
    )
