"""Unpivot columns from multiple tables into long format so they can be processed in a single aggregation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.operators.columns import union_all


class UnpivotedCells:
    """Selected columns in long format: ``rows`` has one ``(column_no, value, *keep)`` row per cell.

    Columns are identified by index to keep grouping keys small. Their names are restored
    after aggregation.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        column_selector: Callable[[DataFrame], Sequence[str]],
        value_type: str,
        keep: Sequence[str] = (),
    ) -> None:
        self._columns: list[tuple[str, str]] = []
        long_dfs = []
        for table_name, df in tables.items():
            names = column_selector(df)
            values = ", ".join(f"CAST(`{name}` AS {value_type})" for name in names)
            long_df = (df if names else df.limit(0)).selectExpr(
                f"posexplode(CAST(array({values}) AS ARRAY<{value_type}>)) AS (position, value)",
                *keep,
            )
            long_dfs.append(
                long_df.selectExpr(
                    f"{len(self._columns)} + position AS column_no", "value", *keep
                )
            )
            self._columns += [(table_name, name) for name in names]
        self.rows = union_all(long_dfs)

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``table_name`` and ``column_name``."""

        def build_lookup_expr(names: list[str]) -> str:
            return f"CAST(array({', '.join(map(repr, names))}) AS ARRAY<STRING>)[column_no]"

        return df.selectExpr(
            f"{build_lookup_expr([table for table, _ in self._columns])} AS table_name",
            f"{build_lookup_expr([column for _, column in self._columns])} AS column_name",
            "* EXCEPT (column_no)",
        )

    def per_column(self, df: DataFrame, *agg_exprs: str) -> DataFrame:
        """Compute SQL aggregates of ``df`` per source column, labelled with table and column name.

        A null placeholder row is added for each column so that columns without rows still appear in the result.
        """
        placeholder_df = df.sparkSession.range(
            len(self._columns), numPartitions=1
        ).selectExpr("int(id) AS column_no")
        padded_df = df.unionByName(placeholder_df, allowMissingColumns=True)
        return self.named(padded_df.groupBy("column_no").agg(*map(expr, agg_exprs)))
