"""Dictionary encoding for categorical columns, with codes assigned in order of first occurrence.

A dictionary is a table ``(table_name, column_name, value, code)`` with no size limit. Because codes
follow arrival order, later rows can add codes but never change one that a model already uses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline, lit

from riskframe.operators.cells import UnpivotedCells
from riskframe.operators.columns import text_columns, union_all
from riskframe.operators.joins import find_skewed_keys, estimate_row_bytes, salted_join
from riskframe.operators.slicing import with_preceding_aggregates
from riskframe.session import get_broadcast_threshold
from riskframe.sources.folders import checkpoint, write_parquet

UNKNOWN_CODE = -1
COLUMN_KEY = ["table_name", "column_name"]
ENTRY_KEY = [*COLUMN_KEY, "value"]

# HyperLogLog sketches with 2**14 buckets take 16 KB, have a standard error of 0.8% and are exact at low cardinality.
_SKETCH_BITS = 14


def fit_dictionary_entries(
    tables: Mapping[str, DataFrame], order_col: str
) -> DataFrame:
    """Assign zero-based codes to each string column's distinct non-null values, by minimum ``order_col``."""
    return _assign_codes(_first_occurrences(tables, order_col))


def find_new_entries(
    existing_df: DataFrame, tables: Mapping[str, DataFrame], order_col: str
) -> DataFrame:
    """Return entries for values missing from ``existing_df``, with codes continuing after the existing ones."""
    unseen_df = _assign_codes(
        _first_occurrences(tables, order_col).join(existing_df, ENTRY_KEY, "left_anti")
    )
    next_codes_df = existing_df.groupBy(*COLUMN_KEY).agg(
        expr("max(code) + 1 AS next_code")
    )
    return unseen_df.join(broadcast(next_codes_df), COLUMN_KEY, "left").selectExpr(
        *ENTRY_KEY, "code + coalesce(next_code, 0) AS code"
    )


def first_values(df: DataFrame, column: str, order_col: str, n: int) -> list[str]:
    """Return the column's first ``n`` distinct non-null values, i.e. those encoded as 0 to ``n - 1``."""
    first_seen_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_col).alias("_first"))
    )
    return [row[column] for row in first_seen_df.orderBy("_first").take(n)]


def _first_occurrences(tables: Mapping[str, DataFrame], order_col: str) -> DataFrame:
    cells = UnpivotedCells(tables, text_columns, "string", keep=[order_col])
    grouped = cells.rows.filter("value IS NOT NULL").groupBy("column_no", "value")
    return cells.named(grouped.agg(F.min(order_col).alias("_first")))


def _assign_codes(first_seen_df: DataFrame) -> DataFrame:
    codes_df = with_preceding_aggregates(
        checkpoint(first_seen_df),
        COLUMN_KEY,
        col("_first"),
        ENTRY_KEY,
        sums={"code": lit(1)},
    )
    return codes_df.selectExpr(*ENTRY_KEY, "int(code) AS code")


class Dictionaries:
    """Stored dictionaries for encoding and decoding tables. Their sizes are computed on first use and cached."""

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    @classmethod
    def fit(
        cls, tables: Mapping[str, DataFrame], order_col: str, path: str
    ) -> Dictionaries:
        """Fit a dictionary for every string column of the tables and write them all to ``path``."""
        return cls(write_parquet(fit_dictionary_entries(tables, order_col), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dictionaries:
        """Load the dictionaries written by :meth:`fit`."""
        return cls(spark.read.parquet(path))

    def encode(
        self,
        df: DataFrame,
        table_name: str,
        id_cols: Sequence[str],
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace string columns (all by default) with their codes. Null and unseen values become -1."""
        columns = text_columns(df) if columns is None else columns
        encoded_df = self._translate(df, table_name, id_cols, columns, "value", "code")
        return encoded_df.fillna(UNKNOWN_CODE, list(columns)) if columns else encoded_df

    def decode(
        self,
        df: DataFrame,
        table_name: str,
        id_cols: Sequence[str],
        columns: Sequence[str],
    ) -> DataFrame:
        """Map codes back to their string values. The code -1 becomes null."""
        return self._translate(df, table_name, id_cols, columns, "code", "value")

    @cached_property
    def _sizes(self) -> dict[tuple[str, str], int]:
        size_bytes = F.sum(estimate_row_bytes(self.entries.select("value", "code")))
        return {
            (table, column): n
            for table, column, n in self.entries.groupBy(*COLUMN_KEY)
            .agg(size_bytes)
            .collect()
        }

    def _translate(
        self,
        df: DataFrame,
        table_name: str,
        id_cols: Sequence[str],
        columns: Sequence[str],
        from_col: str,
        to_col: str,
    ) -> DataFrame:
        """Look up each column with a broadcast join if its dictionary is small, otherwise with a salted join."""
        broadcast_threshold = get_broadcast_threshold(df.sparkSession)
        entries_df = self.entries.filter(col("table_name") == table_name)
        joined_df = df
        for name in columns:
            lookup_df = entries_df.filter(col("column_name") == name).selectExpr(
                f"{from_col} AS `{name}`", f"{to_col} AS `_new_{name}`"
            )
            if self._sizes.get((table_name, name), 0) <= broadcast_threshold:
                joined_df = joined_df.join(broadcast(lookup_df), name, "left")
            else:
                joined_df = salted_join(
                    joined_df,
                    lookup_df,
                    [name],
                    id_cols,
                    find_skewed_keys(df, [name], id_cols),
                )
        return joined_df.selectExpr(
            *(
                f"`{'_new_' if name in columns else ''}{name}` AS `{name}`"
                for name in df.columns
            )
        )


def unseen_categories(
    reference_df: DataFrame, incoming_df: DataFrame, order_col: str
) -> DataFrame:
    """Count known, null and unseen incoming rows per string column, relative to the values in ``reference_df``.

    ``top_unseen`` is the most frequent unseen value, with ties broken by first occurrence.
    """
    columns = text_columns(reference_df)
    combined_df = union_all(
        df.select(
            *columns, col(order_col).alias("_order"), lit(is_incoming).alias("_arrives")
        )
        for df, is_incoming in ((reference_df, False), (incoming_df, True))
    )
    cells = UnpivotedCells(
        {"both": combined_df}, text_columns, "string", keep=["_order", "_arrives"]
    )
    value_stats_df = cells.rows.groupBy("column_no", "value").agg(
        expr("count_if(_arrives) AS n"),
        expr("min(_order) AS first_row"),
        expr("value IS NOT NULL AND NOT bool_and(_arrives) AS known"),
        expr("value IS NOT NULL AND bool_and(_arrives) AS unseen"),
    )
    return cells.per_column(
        value_stats_df,
        "count_if(known) AS dictionary_size",
        "sum(if(known, n, 0)) AS n_known",
        "coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null",
        "sum(if(unseen, n, 0)) AS n_unseen",
        "count_if(unseen) AS n_unseen_values",
        "min_by(value, struct(-n, first_row)) FILTER (WHERE unseen) AS top_unseen",
    ).drop("table_name")


def estimate_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and approximate distinct count per string column. Only sketches are shuffled."""

    def build_sketches(table_name: str, df: DataFrame) -> DataFrame:
        # Hash the values first because the sketch ignores empty strings.
        struct_exprs = ", ".join(
            f"""named_struct(
                'column_name', '{name}',
                'n_values', count(`{name}`),
                'sketch', hll_sketch_agg(if(`{name}` IS NULL, NULL, xxhash64(`{name}`)), {_SKETCH_BITS}))"""
            for name in text_columns(df)
        )
        return df.selectExpr(f"array({struct_exprs}) AS columns").select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    sketches_df = union_all(
        build_sketches(name, df) for name, df in tables.items() if text_columns(df)
    )
    return sketches_df.selectExpr(
        *COLUMN_KEY,
        "n_values",
        "least(hll_sketch_estimate(sketch), n_values) AS approx_distinct",
    )
