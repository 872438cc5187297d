"""DataFrame helpers for selecting columns by type, filling missing values and other common operations."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType


def columns_of_type(
    df: DataFrame, data_type: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns of the given type, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, which all jobs treat as categorical."""
    return columns_of_type(df, StringType, exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return columns_of_type(df, NumericType, exclude)


def double_columns(df: DataFrame) -> list[str]:
    """Return the names of the 64-bit floating-point columns."""
    return columns_of_type(df, DoubleType)


def fill_missing(
    df: DataFrame, default: float, overrides: Mapping[str, float] | None = None
) -> DataFrame:
    """Fill null and NaN in each numeric column with its override or the default. String columns are unchanged."""
    if overrides:
        df = df.fillna(dict(overrides))
    return df.fillna(default)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: expr(f"nanvl(`{name}`, NULL)") for name in float_cols})


def nullify_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Set the given columns to null, preserving their position and type. Unknown columns are ignored."""
    null_exprs = {
        name: lit(None).cast(data_type)
        for name, data_type in df.dtypes
        if name in columns
    }
    return df.withColumns(null_exprs) if null_exprs else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per fold or column) via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
