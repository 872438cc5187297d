"""Numeric expressions that treat both null and NaN as missing. Columns are passed by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

FLOAT_MAX = 3.4028234663852886e38


def null_if_nan(col_name: str) -> Column:
    """Cast the column to double and replace NaN with null."""
    return expr(f"nanvl(double(`{col_name}`), NULL)")


def fill_if_missing(col_name: str, fill_value: float | None) -> Column:
    """Cast the column to double and replace missing values with ``fill_value``; ``None`` leaves them null."""
    if fill_value is None:
        return null_if_nan(col_name)
    return expr(f"coalesce(nanvl(double(`{col_name}`), NULL), double('{fill_value}'))")


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double and replace NaN and infinite values with null."""
    return expr(
        f"CASE WHEN abs(double(`{col_name}`)) < double('inf') THEN double(`{col_name}`) END"
    )


def safe_divide(
    numerator: str, denominator: str, allow_infinity: bool = True
) -> Column:
    """Divide two columns without raising an error. Undefined results, such as 0/0, are null.

    A non-zero value divided by zero is infinity with the numerator's sign, or null if ``allow_infinity`` is false.
    """
    div_by_zero_sql = f"`{numerator}` * double('inf')" if allow_infinity else "NULL"
    return expr(
        f"nanvl(if(`{denominator}` = 0, {div_by_zero_sql}, `{numerator}` / `{denominator}`), NULL)"
    )


def sum_of_squares_name(col_names: Sequence[str]) -> str:
    """Return the name of the feature that :func:`sum_of_squares` builds, such as ``a^2+b^2``."""
    return "+".join(f"{col_name}^2" for col_name in col_names)


def sum_of_squares(col_names: Sequence[str]) -> Column:
    """Return the row-wise sum of squares, named after the input columns. Missing values count as 0."""
    if not col_names:
        raise ValueError("sum_of_squares needs at least one column")
    first, *rest = (
        value * value
        for value in (fill_if_missing(col_name, 0) for col_name in col_names)
    )
    return sum(rest, first).alias(sum_of_squares_name(col_names))
